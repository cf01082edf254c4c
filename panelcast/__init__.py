"""panelcast: a PySpark engine that prepares and forecasts many monthly price series at once.

The library turns raw futures quotes and macro indicator observations into a dense
monthly panel per instrument, derives stationary features, trains MLlib regressors
on rows pooled over all instruments, evaluates them against a zero-return baseline
and answers recursive multi-step forecast requests.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"

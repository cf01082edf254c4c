"""Price rules and forecast arithmetic as Column expressions.

Division and logarithms use forms that give null instead of raising under ANSI mode:
a zero divisor or a non-positive log argument yields null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import constants as K


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_log(c: Column | str) -> Column:
    """Natural log; null for null or non-positive input."""
    c = _col(c)
    return F.when(c > 0, F.ln(c))


def log_ratio(now: Column | str, before: Column | str) -> Column:
    """``ln(now) - ln(before)``; null when either is missing or not positive."""
    return safe_log(now) - safe_log(before)


def pct_change(now: Column | str, before: Column | str) -> Column:
    """``(now / before - 1) * 100``; null when either is missing or ``before`` is zero."""
    return (F.try_divide(_col(now), _col(before)) - F.lit(1.0)) * F.lit(100.0)


def fallback_mean(
    values: list[Column | str],
    low: float = K.FALLBACK_RANGE[0],
    high: float = K.FALLBACK_RANGE[1],
) -> Column:
    """Mean of those values lying strictly between ``low`` and ``high``; null if none."""
    inside = [F.when((_col(v) > low) & (_col(v) < high), _col(v)) for v in values]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in inside), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in inside), F.lit(0))
    return F.try_divide(total, F.when(count > 0, count))


def _band(year: Column, value: Column) -> Column:
    before = (value >= K.BAND_BEFORE[0]) & (value <= K.BAND_BEFORE[1])
    after = (value >= K.BAND_FROM[0]) & (value <= K.BAND_FROM[1])
    return F.when(year < K.BAND_CUTOVER_YEAR, before).otherwise(after)


def repair_price(price: Column | str, fallback: Column | str, date: Column | str) -> Column:
    """Keep a quoted price inside its year's band, else fall back to the open/high/low mean.

    Null date gives null. A null price takes the fallback without a band check. A price
    inside its band (inclusive) is kept; otherwise the fallback if it lies in the band;
    otherwise null.
    """
    price, fallback, date = _col(price), _col(fallback), _col(date)
    year = F.year(date)
    return (
        F.when(date.isNull(), F.lit(None).cast("double"))
        .when(price.isNull(), fallback)
        .when(_band(year, price), price)
        .when(fallback.isNotNull() & _band(year, fallback), fallback)
    )


def to_price(base: Column | str, log_return: Column | str) -> Column:
    """Price after a log return: ``base * exp(r)``."""
    return _col(base) * F.exp(_col(log_return))


def clip_return(
    log_return: Column | str, low: float = K.CLIP_LOW, high: float = K.CLIP_HIGH
) -> Column:
    """Hold a log return to ``[ln low, ln high]``; null and NaN give null."""
    r = _col(log_return)
    return F.when(r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(math.log(low))), F.lit(math.log(high))))


def confidence_score(price: Column | str, rmse: Column | str) -> Column:
    """``100 * (1 - rmse / price)`` held to 0..100 and rounded to 2 places; 50 if price <= 0.

    A heuristic for display, not a probability.
    """
    price, rmse = _col(price), _col(rmse)
    raw = F.lit(100.0) * (F.lit(1.0) - F.try_divide(rmse, price))
    held = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return F.when(price.isNull(), F.lit(None).cast("double")).when(
        price <= 0, F.lit(50.0)
    ).otherwise(F.bround(held, 2))


def round_or_null(c: Column | str, places: int = 4) -> Column:
    """Round half-even to ``places``; NaN becomes null."""
    c = _col(c)
    return F.when(~F.isnan(c), F.bround(c, places))

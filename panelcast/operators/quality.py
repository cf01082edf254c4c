"""Panel quality checks.

Each check returns rows ``(instrument_id, check, severity, observed, passed)`` (or a
richer per-check shape) instead of printing; :func:`enforce` raises on a failed
``error`` row. All checks are grouped aggregations or one window pass over the
panel, whose partitions per instrument are bounded by the number of months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.functions import pct_change

# Named multi-year ranges for the variation check, inclusive month bounds.
VARIATION_RANGES = (
    ("2017-2019", "2017-01", "2019-12"),
    ("2020-2022", "2020-01", "2022-12"),
    ("2023-2025", "2023-01", "2025-12"),
)


class QualityError(RuntimeError):
    """Raised when a quality report holds a failed ``error`` check."""


def _result(df: DataFrame, check: str, severity: str, observed: Column, passed: Column) -> DataFrame:
    return df.select(
        "instrument_id",
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        observed.cast("bigint").alias("observed"),
        passed.alias("passed"),
    )


def _with_previous(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("instrument_id").orderBy("year_month")
    return panel.withColumn("__prev", F.lag(K.TARGET).over(w))


def check_absent(df: DataFrame, forbidden: tuple[str, ...]) -> None:
    """Raise :class:`QualityError` if ``df`` carries any of the ``forbidden`` columns
    (a raw ``date`` column left in the panel, a label among the predictors)."""
    present = [c for c in forbidden if c in df.columns]
    if present:
        raise QualityError(f"columns that must be absent are present: {present}")


def check_unique_months(panel: DataFrame) -> DataFrame:
    """Rows belonging to months that occur more than once per instrument (all counted)."""
    per_month = panel.groupBy("instrument_id", "year_month").agg(F.count(F.lit(1)).alias("n"))
    per_inst = per_month.groupBy("instrument_id").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("observed")
    )
    return _result(per_inst, "unique_months", "error", F.col("observed"), F.col("observed") == 0)


def flat_and_drop_counts(panel: DataFrame, eps: float = 0.001, drop_pct: float = -50.0) -> DataFrame:
    """One window pass: flat months, large drops and the worst monthly fall per instrument."""
    p = _with_previous(panel)
    change = F.abs(F.col(K.TARGET) - F.col("__prev"))
    pct = pct_change(K.TARGET, "__prev")
    return p.groupBy("instrument_id").agg(
        F.count_if(change < eps).alias("flat_months"),
        F.count_if(pct < drop_pct).alias("large_drops"),
        F.min(pct).alias("worst_pct"),
    )


def count_flat_months(panel: DataFrame, eps: float = 0.001) -> DataFrame:
    """Months whose price moved less than ``eps`` from the previous row (info only)."""
    counts = flat_and_drop_counts(panel, eps=eps)
    return _result(counts, "flat_months", "info", F.col("flat_months"), F.lit(True))


def check_large_drops(panel: DataFrame, drop_pct: float = -50.0) -> DataFrame:
    """Months whose price fell by more than half from the previous row, and the worst fall."""
    counts = flat_and_drop_counts(panel, drop_pct=drop_pct)
    return counts.select(
        "instrument_id",
        F.col("large_drops").cast("bigint").alias("observed"),
        "worst_pct",
        (F.col("large_drops") == 0).alias("passed"),
    )


def distinct_prices_per_year(panel: DataFrame) -> DataFrame:
    """Per instrument and calendar year: months present and distinct non-null prices."""
    return panel.groupBy(
        "instrument_id", F.substring("year_month", 1, 4).cast("int").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("months"),
        F.count_distinct(K.TARGET).alias("distinct_prices"),
    )


def check_flat_years(panel: DataFrame, limit: int = 5) -> DataFrame:
    """Years whose months hold exactly one distinct price; fails above ``limit``."""
    per_year = distinct_prices_per_year(panel)
    per_inst = per_year.groupBy("instrument_id").agg(
        F.count_if(F.col("distinct_prices") == 1).alias("observed")
    )
    return _result(per_inst, "flat_years", "error", F.col("observed"), F.col("observed") <= limit)


def check_price_floor(target: DataFrame, floor: float = 1.0) -> DataFrame:
    """Months with a target price per gram below ``floor``."""
    per_inst = target.groupBy("instrument_id").agg(
        F.count_if(F.col(K.TARGET) < floor).alias("observed")
    )
    return _result(per_inst, "price_floor", "error", F.col("observed"), F.col("observed") == 0)


def check_price_variation(
    panel: DataFrame, ranges=VARIATION_RANGES, ratio: float = 0.8
) -> DataFrame:
    """Per instrument and named range holding rows: rows, distinct prices, and whether
    distinct prices reach ``ratio`` times the rows. Empty ranges give no row."""
    name = reduce(
        lambda acc, r: acc.when(F.col("year_month").between(r[1], r[2]), F.lit(r[0])),
        ranges[1:],
        F.when(F.col("year_month").between(ranges[0][1], ranges[0][2]), F.lit(ranges[0][0])),
    )
    tagged = panel.withColumn("range_name", name).where(F.col("range_name").isNotNull())
    return (
        tagged.groupBy("instrument_id", "range_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(K.TARGET).alias("distinct_prices"),
        )
        .withColumn("passed", F.col("distinct_prices") >= F.lit(ratio) * F.col("rows"))
    )


def _span(panel: DataFrame, first: str, last: str) -> DataFrame:
    start = F.to_date(F.concat(F.col("first_month"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("last_month"), F.lit("-01")))
    return (
        panel.groupBy("instrument_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(F.col("year_month").between(first, last), F.col("year_month"))).alias(
                "in_range"
            ),
            F.count_distinct("year_month").alias("distinct_months"),
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
        )
        .withColumn(
            "inner_gaps",
            (F.months_between(end, start).cast("bigint") + 1 - F.col("distinct_months")),
        )
    )


def check_calendar_complete(
    panel: DataFrame, first: str = K.FIRST_MONTH, last: str = K.LAST_MONTH, months: int = K.PANEL_MONTHS
) -> DataFrame:
    """Row count per instrument and the months of ``first..last`` without a row."""
    s = _span(panel, first, last)
    return s.select(
        "instrument_id",
        "rows",
        (F.lit(months) - F.col("in_range")).cast("bigint").alias("missing"),
        (F.col("rows") == months).alias("passed"),
    )


def check_timeline_span(panel: DataFrame, first: str = K.FIRST_MONTH, last: str = K.LAST_MONTH) -> DataFrame:
    """First and last month per instrument, whether both ends are reached, and inner gaps."""
    s = _span(panel, first, last)
    return s.select(
        "instrument_id",
        "first_month",
        "last_month",
        ((F.col("first_month") <= first) & (F.col("last_month") >= last)).alias("passed"),
        "inner_gaps",
    )


def panel_quality_report(
    panel: DataFrame,
    first: str = K.FIRST_MONTH,
    last: str = K.LAST_MONTH,
    months: int = K.PANEL_MONTHS,
    flat_year_limit: int = 5,
) -> DataFrame:
    """Every panel check per instrument: ``(instrument_id, check, severity, observed, passed)``.

    Checks: unique_months, flat_months, flat_years, large_drops, low_variation,
    price_floor, row_count and span. Each is an aggregation of the same panel, so
    pass a materialized panel (a checkpoint or a written table).
    """
    unique = check_unique_months(panel)
    counts = flat_and_drop_counts(panel)
    flat = _result(counts, "flat_months", "info", F.col("flat_months"), F.lit(True))
    drops = _result(counts, "large_drops", "error", F.col("large_drops"), F.col("large_drops") == 0)
    years = check_flat_years(panel, flat_year_limit)
    variation = (
        check_price_variation(panel)
        .groupBy("instrument_id")
        .agg(F.count_if(~F.col("passed")).alias("observed"))
    )
    low_var = _result(variation, "low_variation", "warning", F.col("observed"), F.col("observed") == 0)
    floor = check_price_floor(panel)
    span = _span(panel, first, last)
    rows = _result(span, "row_count", "warning", F.col("rows"), F.col("rows") == months)
    span_fail = ((F.col("first_month") > first) | (F.col("last_month") < last)).cast("int")
    span_check = _result(span, "span", "error", span_fail, span_fail == 0)
    parts = [unique, flat, years, drops, low_var, floor, rows, span_check]
    report = reduce(DataFrame.unionByName, parts)
    # An instrument without rows in any variation range still gets a passing row.
    instruments = panel.select("instrument_id").distinct()
    missing_var = instruments.join(variation.select("instrument_id"), "instrument_id", "left_anti")
    report = report.unionByName(
        _result(missing_var, "low_variation", "warning", F.lit(0), F.lit(True))
    )
    return report


# Error checks that a correctly built panel always passes: a failure means the build
# itself is broken. The other error checks (flat years, large drops) describe the data.
STRUCTURAL_CHECKS = ("unique_months", "price_floor", "span")


def failing_instruments(report: DataFrame) -> DataFrame:
    """Instruments that failed an ``error`` check: ``(instrument_id, checks)``, the names of those checks."""
    failed = report.where((F.col("severity") == "error") & ~F.col("passed"))
    return failed.groupBy("instrument_id").agg(F.sort_array(F.collect_set("check")).alias("checks"))


def enforce(report: DataFrame, checks: tuple[str, ...] | None = None) -> DataFrame:
    """Raise :class:`QualityError` if an ``error`` check failed; return the report otherwise.

    ``checks`` limits the stop to the named checks; ``None`` stops on any error check.
    """
    failed = report.where((F.col("severity") == "error") & ~F.col("passed"))
    if checks is not None:
        failed = failed.where(F.col("check").isin(*checks))
    bad = failed.limit(20).collect()
    if bad:
        detail = ", ".join(f"{r['instrument_id']}:{r['check']}={r['observed']}" for r in bad)
        raise QualityError(f"panel quality check failed: {detail}")
    return report

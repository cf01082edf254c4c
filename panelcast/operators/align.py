"""Building the monthly panel: align indicators to target months, complete the calendar, fill.

The panel has at most one row per instrument and month of a fixed span, so every
window here sees a bounded partition (at most one row per month) however large the
raw inputs grow; the scale is in the number of instruments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators.fill import gap_fills


def month_calendar(first: str = K.FIRST_MONTH, last: str = K.LAST_MONTH) -> F.Column:
    """An array column of every 'yyyy-MM' key from ``first`` to ``last`` inclusive."""
    start = F.to_date(F.lit(first + "-01"))
    end = F.to_date(F.lit(last + "-01"))
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))


def month_number(month: str) -> F.Column:
    """Months since year 0 of a column of 'yyyy-MM' keys."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def pack_series(monthly_values: DataFrame) -> DataFrame:
    """One row per series: ``(series_id, series)``, its values as an array by month.

    ``series`` holds the number of its first month and one value per month since then,
    null where the series has none.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("month", "value")))
    packed = (
        monthly_values.withColumn("month", month_number("year_month"))
        .groupBy("series_id")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"), entries.alias("entries"))
    )
    values = F.transform(F.sequence("first", "last"), lambda month: F.try_element_at("entries", month))
    return packed.select("series_id", F.struct("first", values.alias("values")).alias("series"))


def align_panel_inputs(
    target: DataFrame,
    links: DataFrame,
    monthly_values: DataFrame,
    roles: tuple[str, ...] = K.ROLES,
) -> DataFrame:
    """Join each instrument's target months with its configured indicator series.

    Rows are the target's months, with no range filter; indicator months without a
    target month add no row. A role that is not configured, or a series without
    that month, gives null.

    Series are joined packed, one row each, so a series that very many instruments share
    costs a row per instrument there. Months are looked up after the rows have gone to
    their instruments. Packed series take little room for the rows they turn into, which are
    sorted several times there. So instruments go to a fixed number of tasks: merged by
    packed size, tasks would hold too many rows for their memory.
    """
    tasks = int(target.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = links.join(pack_series(monthly_values), "series_id").repartition(tasks, "instrument_id")
    wide = linked.groupBy("instrument_id").agg(
        *(F.first(F.when(F.col("role") == role, F.col("series")), ignorenulls=True).alias(role) for role in roles)
    )
    month = month_number("year_month")
    return target.join(wide, "instrument_id", "left").select(
        "instrument_id",
        "year_month",
        K.TARGET,
        *(F.get(F.col(role)["values"], month - F.col(role)["first"]).alias(role) for role in roles),
    )


def missing_target_months(
    target: DataFrame, first: str = K.FIRST_MONTH, last: str = K.LAST_MONTH
) -> DataFrame:
    """Calendar months of ``first..last`` with no target row, per instrument that has any."""
    held = target.groupBy("instrument_id").agg(F.collect_set("year_month").alias("held"))
    return held.select("instrument_id", F.explode(F.array_except(month_calendar(first, last), "held")).alias("year_month"))


def complete_calendar(
    aligned: DataFrame,
    first: str = K.FIRST_MONTH,
    last: str = K.LAST_MONTH,
    value_cols: tuple[str, ...] = (K.TARGET,) + K.ROLES,
) -> DataFrame:
    """Keep months of ``first..last`` and add a null row for every missing month.

    ``added`` marks the new rows. Instruments with no row in the range are absent;
    every present instrument ends with one row per month of the range. Each row brings
    the missing months up to the next one, and the first row also those before it, so
    the input is read once.
    """
    order = Window.partitionBy("instrument_id").orderBy("year_month")
    own = F.to_date(F.concat("year_month", F.lit("-01")))
    start = F.when(F.row_number().over(order) == 1, F.to_date(F.lit(f"{first}-01"))).otherwise(own)
    end = F.coalesce(F.add_months(F.lead(own).over(order), -1), F.to_date(F.lit(f"{last}-01")))
    months = aligned.where(F.col("year_month").between(first, last)).select(
        "*", F.sequence(start, end, F.expr("INTERVAL 1 MONTH")).alias("__months")
    )
    spread = months.select("*", F.explode("__months").alias("__day")).withColumn(
        "__month", F.date_format("__day", "yyyy-MM")
    )
    present = F.col("__month") == F.col("year_month")
    return spread.select(
        "instrument_id",
        F.col("__month").alias("year_month"),
        *(F.when(present, F.col(c)).alias(c) for c in value_cols),
        (~present).alias("added"),
    )


def fill_panel_gaps(
    completed: DataFrame, roles: tuple[str, ...] = K.ROLES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fill a completed panel per instrument in month order.

    The target takes the next non-null value, else the previous one (backward, then
    forward); each indicator takes the previous value, else the next one. A column
    null for a whole instrument stays null. ``target_filled`` marks filled targets. Columns
    named in ``keep`` stay as they are.
    """
    keys = ["instrument_id"]
    marked = completed.withColumn("target_filled", F.col(K.TARGET).isNull())
    fills = gap_fills(keys, "year_month", [K.TARGET], prefer="backward") | gap_fills(keys, "year_month", roles)
    filled = marked.withColumns(fills)
    return filled.select("instrument_id", "year_month", K.TARGET, *roles, "target_filled", *keep)


def sparse_row_flags(
    filled: DataFrame, min_non_null: int = 6, roles: tuple[str, ...] = K.ROLES
) -> DataFrame:
    """Mark rows with at least ``min_non_null`` non-null cells among the month key, the
    target and the indicators (6 of 11, that is, at least four indicators)."""
    cells = ["year_month", K.TARGET, *roles]
    non_null = sum(F.col(c).isNotNull().cast("int") for c in cells)
    return filled.withColumn("kept", non_null >= F.lit(min_non_null))


def drop_sparse_rows(
    filled: DataFrame, min_non_null: int = 6, roles: tuple[str, ...] = K.ROLES
) -> DataFrame:
    """Keep rows with enough non-null cells (see :func:`sparse_row_flags`), unchanged."""
    return (
        sparse_row_flags(filled, min_non_null, roles)
        .where(F.col("kept"))
        .select(*K.PANEL_COLUMNS)
    )

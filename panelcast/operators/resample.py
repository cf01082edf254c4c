"""Resampling to one row per series and month.

Each resample is one grouped aggregation keyed by ``(series, month)``: Spark combines
partially on the map side, so a hot series (many ticks per month) costs one partial
row per task and month, not a whole group in one task. Fills run afterwards, on at
most one row per series and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.functions import month_key, pct_change
from panelcast.operators.fill import fill_gaps, interpolate_linear


def _with_class(dedup: DataFrame, catalog: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    wanted = catalog.where(F.col("grain_class").isin(*classes)).select("series_id", "grain_class")
    return dedup.join(wanted, "series_id", "inner")


def monthly_mean_with_first_date(dedup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly series: the mean of each month's non-null values and its earliest date.

    A month whose values are all null stays, with a null mean. No fill is applied.
    """
    rows = _with_class(dedup, catalog, ("monthly",))
    return rows.groupBy("series_id", month_key("obs_time").alias("year_month")).agg(
        F.min("obs_time").cast("date").alias("first_date"),
        F.avg("value").alias("value"),
    )


def first_valid_value_per_month(dedup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily and intraday series: the earliest non-null observation of each month.

    Months with only null values give no row. No fill is applied.
    """
    rows = _with_class(dedup, catalog, ("daily", "intraday")).where(F.col("value").isNotNull())
    first = F.min(F.struct("obs_time", "value"))
    return rows.groupBy("series_id", month_key("obs_time").alias("year_month")).agg(
        first["obs_time"].alias("first_time"),
        first["value"].alias("value"),
    )


def monthly_indicator_values(dedup: DataFrame, catalog: DataFrame) -> DataFrame:
    """One filled value per series and month, resampled according to the series' grain.

    Monthly series take the mean of the month's non-null values (an all-null month
    stays as null); daily and intraday series take the earliest non-null value (a
    month without one gives no row). Both are one aggregation. Then, per series in
    month order, nulls take the previous value, and leading nulls the next one.
    Months absent from a series are not added. ``dedup`` may hold each row's ``month`` (its
    first day): rows that are already dealt and sorted by series and month then stay as they
    are. After that, when there is one row per month, series go to a fixed number of tasks and
    get their grain: months pack so well on the way that tasks merged by packed size would
    hold too many for the two sorts of a fill.
    """
    rows = dedup if "month" in dedup.columns else dedup.withColumn("month", F.trunc("obs_time", "month"))
    value = F.col("value")
    tasks = int(dedup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = rows.groupBy("series_id", "month").agg(
        F.avg(value).alias("mean"),
        F.min(F.when(value.isNotNull(), F.struct("obs_time", "value")))["value"].alias("first_valid"),
        F.count(value).alias("n_valid"),
    )
    monthly = (
        _with_class(months.repartition(tasks, "series_id"), catalog, ("monthly", "daily", "intraday"))
        .dropDuplicates(["series_id", "grain_class", "month"])
        .where((F.col("grain_class") == "monthly") | (F.col("n_valid") > 0))
        .select(
            "series_id",
            month_key("month").alias("year_month"),
            F.when(F.col("grain_class") == "monthly", F.col("mean"))
            .otherwise(F.col("first_valid"))
            .alias("value"),
        )
    )
    return fill_gaps(monthly, ["series_id"], "year_month", ["value"], prefer="forward")


def monthly_means(parsed_quotes: DataFrame) -> DataFrame:
    """Mean repaired price and number of rows per instrument and month; undated rows have a null month."""
    return parsed_quotes.groupBy("instrument_id", month_key("quote_date").alias("year_month")).agg(
        F.avg("repaired_price").alias("mean_price"), F.count(F.lit(1)).alias("rows")
    )


def target_monthly_price(
    clean_quotes: DataFrame, enforce_floor: bool = True, floor: float = 1.0
) -> DataFrame:
    """Monthly target price per instrument in USD per gram (see :func:`target_from_means`)."""
    return target_from_means(monthly_means(clean_quotes), enforce_floor, floor)


def target_from_means(monthly: DataFrame, enforce_floor: bool = False, floor: float = 1.0) -> DataFrame:
    """Monthly target price per instrument in USD per gram, from the months' mean prices.

    The monthly mean of non-null repaired prices (every dated row counts, repeats
    included); months with none are filled by linear interpolation over the
    instrument's month rows in order, edges taking the nearest value; then the price
    per ounce is divided by the grams in a troy ounce. ``imputed`` marks filled months.
    Instruments without any priced month give no rows. With ``enforce_floor`` the job
    fails if any price per gram is below ``floor``.
    """
    interpolated = interpolate_linear(
        monthly, ["instrument_id"], "year_month", "mean_price", out="price_ounce"
    ).where(F.col("price_ounce").isNotNull())
    per_gram = F.col("price_ounce") / F.lit(K.TROY_OUNCE_GRAMS)
    if enforce_floor:
        per_gram = F.when(
            per_gram < floor,
            F.raise_error(F.lit(f"target price per gram below {floor}")),
        ).otherwise(per_gram)
    return interpolated.select(
        "instrument_id",
        "year_month",
        per_gram.cast("double").alias(K.TARGET),
        F.col("mean_price").isNull().alias("imputed"),
    )


def indicator_revision_impact(parsed: DataFrame, catalog: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Monthly indicator values that differ if the last delivered row of a time counts, not the first.

    ``parsed`` holds every dated observation. Both versions are resampled and filled like
    :func:`monthly_indicator_values`, side by side in one pass. One row per series and month
    whose values lie apart by more than ``tolerance`` of the larger one, or of which one is null.
    """
    order = F.struct("loaded_at", "line_no", "value")
    versions = parsed.groupBy("series_id", "obs_time").agg(
        F.min(order)["value"].alias("first"), F.max(order)["value"].alias("last")
    )
    monthly_grain = F.col("grain_class") == "monthly"

    def value(version: str) -> tuple[F.Column, F.Column]:
        held = F.col(version).isNotNull()
        earliest = F.min(F.when(held, F.struct("obs_time", version)))[version]
        found = F.when(F.first("grain_class") == "monthly", F.avg(version)).otherwise(earliest)
        return found.alias(version), F.count(version).alias(f"{version}_count")

    rows = _with_class(versions, catalog, ("monthly", "daily", "intraday"))
    months = rows.groupBy("series_id", "grain_class", month_key("obs_time").alias("year_month")).agg(
        *value("first"), *value("last")
    )
    filled = fill_gaps(months, ["series_id"], "year_month", ["first", "last"], prefer="forward")
    # A daily series has no row for a month without values, so nothing is filled there.
    first, last = (F.when(monthly_grain | (F.col(f"{v}_count") > 0), F.col(v)) for v in ("first", "last"))
    apart = F.abs(F.col("first_value") - F.col("last_value")) > tolerance * F.greatest(
        F.abs("first_value"), F.abs("last_value")
    )
    return (
        filled.select("series_id", "year_month", first.alias("first_value"), last.alias("last_value"))
        .where((F.col("first_value").isNull() != F.col("last_value").isNull()) | apart)
        .withColumn("change_pct", pct_change("last_value", F.col("first_value")))
    )

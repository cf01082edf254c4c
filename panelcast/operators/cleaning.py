"""Cleaning of delivered rows: quote text, observation dates, repeats, catalogs and requests.

Every operator here is row-local or a single grouped aggregation, so it scales with
the input and needs no ordering of rows inside a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.functions import (
    clean_number,
    date_from_parts,
    fallback_mean,
    parse_month_day_year,
    parse_month_request,
    parse_observation_time,
    repair_price,
    strip_ws,
)


def parse_quotes(quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw quote row: numbers, the parsed date, the fallback and the repaired price.

    No row is dropped; ``quote_date`` is null where the text is not a real
    month-day-year date. Columns named in ``keep`` stay as they are.
    """
    return (
        quotes.select(
            "instrument_id",
            parse_month_day_year("quote_date").alias("quote_date"),
            clean_number("price").alias("price"),
            clean_number("open").alias("open"),
            clean_number("high").alias("high"),
            clean_number("low").alias("low"),
            "loaded_at",
            "line_no",
            *keep,
        )
        .withColumn("fallback_price", fallback_mean(["open", "high", "low"]))
        .withColumn(
            "repaired_price", repair_price("price", "fallback_price", "quote_date")
        )
    )


def clean_quote_rows(quotes: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse raw quote text and repair out-of-band prices; drop rows without a date.

    Repeats are kept. When ``observation`` is given, it records ``dropped_rows``, the
    number of rows dropped for an unparsed date, as a side figure of the same job.
    """
    parsed = parse_quotes(quotes)
    if observation is not None:
        parsed = parsed.observe(
            observation, F.count_if(F.col("quote_date").isNull()).alias("dropped_rows")
        )
    return parsed.where(F.col("quote_date").isNotNull()).select(
        "instrument_id",
        "quote_date",
        "price",
        "open",
        "high",
        "low",
        "fallback_price",
        "repaired_price",
        "loaded_at",
        "line_no",
    )


def quote_date_failure_rate(quotes: DataFrame, limit: float = K.DATE_FAILURE_LIMIT) -> DataFrame:
    """Per instrument, the share of quote dates that fail to parse.

    ``use_part_fallback`` says whether the share exceeds ``limit``, in which case the
    dates of that instrument are better built part by part (:func:`clean_with_part_fallback`).
    """
    parsed = quotes.select(
        "instrument_id", parse_month_day_year("quote_date").isNull().alias("bad")
    )
    return (
        parsed.groupBy("instrument_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("unparsed"))
        .withColumn("failure_rate", F.col("unparsed") / F.col("rows"))
        .withColumn("use_part_fallback", F.col("failure_rate") > F.lit(limit))
    )


def clean_with_part_fallback(quotes: DataFrame, limit: float = K.DATE_FAILURE_LIMIT) -> DataFrame:
    """Clean quote rows, building all dates part by part where too many fail to parse.

    Like :func:`clean_quote_rows`, with ``by_parts`` for the instruments it was done for.
    The decision per instrument is a small grouped result joined back on the instrument.
    """
    decision = quote_date_failure_rate(quotes, limit).select(
        "instrument_id", F.col("use_part_fallback").alias("by_parts")
    )
    rebuilt = F.date_format(date_from_parts("quote_date"), "MM-dd-yyyy")
    dated = quotes.join(decision, "instrument_id").withColumn(
        "quote_date", F.when(F.col("by_parts"), rebuilt).otherwise(F.col("quote_date"))
    )
    return parse_quotes(dated, keep=("by_parts",)).where(F.col("quote_date").isNotNull()).select(
        "instrument_id",
        "quote_date",
        "price",
        "open",
        "high",
        "low",
        "fallback_price",
        "repaired_price",
        "by_parts",
        "loaded_at",
        "line_no",
    )


def quote_repair_audit(quotes: DataFrame) -> DataFrame:
    """Count per instrument how quote rows fared: bad date, price kept, fallback used, nulled.

    ``rows = bad_date + kept_price + from_fallback + nulled`` holds for every instrument.
    """
    p = parse_quotes(quotes)
    dated = F.col("quote_date").isNotNull()
    repaired = F.col("repaired_price")
    kept = dated & repaired.isNotNull() & F.col("price").isNotNull() & (repaired == F.col("price"))
    nulled = dated & repaired.isNull()
    return p.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~dated).alias("bad_date"),
        F.count_if(kept).alias("kept_price"),
        F.count_if(dated & repaired.isNotNull() & ~F.coalesce(kept, F.lit(False))).alias(
            "from_fallback"
        ),
        F.count_if(nulled).alias("nulled"),
    )


def parse_indicator_dates(obs: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse observation dates and drop rows whose date cannot be read.

    NaN values become null; null values are kept; repeats are kept. The count of
    dropped rows per series is :func:`unparsed_dates_per_series`; ``observation``,
    when given, records the total as ``dropped_rows``.
    """
    # The filter below would move under a plain projection and parse each text a second time.
    # It stays above an exploded array.
    parsed = obs.select(
        "series_id",
        F.explode(F.array(parse_observation_time("observation_date"))).alias("obs_time"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
        "loaded_at",
        "line_no",
    )
    if observation is not None:
        parsed = parsed.observe(
            observation, F.count_if(F.col("obs_time").isNull()).alias("dropped_rows")
        )
    return parsed.where(F.col("obs_time").isNotNull())


def unparsed_dates_per_series(obs: DataFrame) -> DataFrame:
    """Rows dropped for an unparsed observation date, per series (series with none are absent)."""
    return (
        obs.where(parse_observation_time("observation_date").isNull())
        .groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )


def dedup_indicator_observations(parsed: DataFrame) -> DataFrame:
    """Keep the first delivered row per series and observation time, even if its value is null.

    Input order is ``(loaded_at, line_no)``: the minimum of ``struct(loaded_at,
    line_no, value)`` is the first delivered row (rows equal in load time and line are
    copies, so the value never breaks a tie).
    """
    return dedup_within_months(parsed).select("series_id", "obs_time", "value")


def dedup_within_months(parsed: DataFrame) -> DataFrame:
    """Like :func:`dedup_indicator_observations`, with the first day of each row's ``month``.

    Rows are dealt by series and month. So the raw rows move once, resampling them by
    month moves none again, and a series holding a large share of all rows spreads over
    as many tasks as it has months.
    """
    first = F.min(F.struct("loaded_at", "line_no", "value"))
    dealt = parsed.withColumn("month", F.trunc("obs_time", "month")).repartition("series_id", "month")
    return dealt.groupBy("series_id", "month", "obs_time").agg(first["value"].alias("value"))


def normalize_series_catalog(series: DataFrame) -> DataFrame:
    """Clean series codes and classify the grain text as monthly, daily or intraday."""
    grain = F.lower(strip_ws("grain"))
    grain_class = (
        F.when(grain.startswith("monthly"), F.lit("monthly"))
        .when(grain.startswith("daily"), F.lit("daily"))
        .when(grain.startswith("intraday"), F.lit("intraday"))
    )
    return series.select(
        "series_id",
        strip_ws("code").alias("code"),
        "concept",
        "economy_id",
        grain_class.alias("grain_class"),
    )


def parse_forecast_months(requests: DataFrame) -> DataFrame:
    """Validate requested months: ``target_month`` is the 'yyyy-MM' key or null."""
    target = parse_month_request("month_year")
    return requests.select(
        "request_id",
        "instrument_id",
        target.alias("target_month"),
        target.isNotNull().alias("valid"),
    )


def panel_links(panel_inputs: DataFrame, roles: tuple[str, ...] = K.ROLES) -> DataFrame:
    """One linked series per instrument and known role (repeated link rows count once)."""
    return (
        panel_inputs.where(F.col("role").isin(*roles))
        .groupBy("instrument_id", "role")
        .agg(F.min("series_id").alias("series_id"))
    )

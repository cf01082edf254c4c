"""Panel-stage jobs: cleaning, resampling, alignment, filling, quality checks and profiles.

Every public function takes ``(spark, source_dir)`` and returns a DataFrame over the
delivered tables in ``source_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import align, cleaning, profile, quality, resample
from panelcast.plans.workload import Workload
from panelcast.sources import RAW_TABLES, read_raw

log = logging.getLogger(__name__)


# -- cleaning --------------------------------------------------------------------------


def clean_quote_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote rows with parsed numbers and dates and repaired prices; undated rows dropped."""
    return Workload(spark, source_dir).clean_quotes()


def quote_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each instrument's quote rows fared in cleaning and price repair."""
    return cleaning.quote_repair_audit(Workload(spark, source_dir).raw("quote_rows"))


def quote_date_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instrument, the share of unparseable quote dates and whether the part fallback applies."""
    return cleaning.quote_date_failure_rate(Workload(spark, source_dir).raw("quote_rows"))


def quote_part_fallback_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived quote rows, with dates built part by part where over a tenth fail to parse.

    Logs how many rows were dropped for want of a date.
    """
    quotes = read_raw(spark, source_dir, "archive_quotes")
    clean = cleaning.clean_with_part_fallback(quotes).checkpoint()
    log.info("archived quotes dropped for an unparsed date: %d", quotes.count() - clean.count())
    return clean


def parse_indicator_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator observations with parsed times; rows with unreadable dates dropped."""
    return Workload(spark, source_dir).parsed_obs()


def unparsed_indicator_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dropped for an unreadable observation date, per series."""
    return cleaning.unparsed_dates_per_series(Workload(spark, source_dir).raw("indicator_obs"))


def dedup_indicator_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first delivered observation per series and time."""
    return Workload(spark, source_dir).dedup_obs()


def normalize_series_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series catalog with clean codes and grain classes."""
    return Workload(spark, source_dir).catalog()


def parse_forecast_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast requests with validated month keys."""
    return Workload(spark, source_dir).requests()


# -- resampling -------------------------------------------------------------------------


def monthly_indicator_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every indicator series resampled to one filled value per month."""
    return Workload(spark, source_dir).monthly_values()


def monthly_mean_with_first_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly series: monthly mean and the month's earliest observation date."""
    wl = Workload(spark, source_dir)
    return resample.monthly_mean_with_first_date(wl.dedup_obs(), wl.catalog())


def first_valid_value_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and intraday series: the first non-null observation of each month."""
    wl = Workload(spark, source_dir)
    return resample.first_valid_value_per_month(wl.dedup_obs(), wl.catalog())


def indicator_revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly indicator values that later deliveries of the same dates would change."""
    wl = Workload(spark, source_dir)
    return resample.indicator_revision_impact(wl.parsed_obs(), wl.catalog())


def target_monthly_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each instrument's monthly target price per gram; fails on a price below one dollar."""
    return resample.target_monthly_price(Workload(spark, source_dir).clean_quotes())


# -- alignment and filling --------------------------------------------------------------


def missing_target_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the panel span without a target month, per instrument."""
    return align.missing_target_months(Workload(spark, source_dir).target())


def align_panel_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target months joined with the instrument's nine configured indicator series."""
    return Workload(spark, source_dir).aligned()


def complete_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned panels restricted to the span, with a null row for every missing month."""
    return Workload(spark, source_dir).completed()


def fill_panel_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The completed panel with target and indicator gaps filled."""
    return Workload(spark, source_dir).filled()


def drop_sparse_panel_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which filled rows are kept (enough indicator values); logs the dropped count."""
    flags = align.sparse_row_flags(Workload(spark, source_dir).filled()).checkpoint()
    log.info("rows dropped for lack of indicator values: %d", dropped_sparse_rows(flags))
    return flags.select("instrument_id", "year_month", "kept")


def dropped_sparse_rows(flags: DataFrame) -> int:
    """The number of rows a sparse-row flag table drops (one small aggregation)."""
    return flags.agg(F.count_if(~F.col("kept"))).first()[0]


def build_panel(
    wl: Workload,
    stop_checks: tuple[str, ...] | None = quality.STRUCTURAL_CHECKS,
    write: bool = True,
) -> DataFrame:
    """The panel job: build, check, stop on a failed error check, and write the tables.

    The panel is materialized once (a reliable checkpoint) and the quality report runs
    on that copy. The report is written as ``panel_quality``, and the instruments that
    failed any error check as ``panel_failures``, whatever they say. Then the job stops if
    one of ``stop_checks`` failed (``None``: any error check). A passing panel replaces the
    stored ``panel`` table.
    """
    built_here = not wl.has("panel")
    panel = wl.materialize("panel")
    quality.check_absent(panel, ("date",))
    obs = wl.observations.get("quote_dates")
    if built_here and obs is not None:
        # The observed cleaning ran inside the checkpoint job just finished.
        log.info("quote rows dropped for an unparsed date: %s", obs.get.get("dropped_rows"))
    report = quality.panel_quality_report(panel).checkpoint(eager=True)
    failures = quality.failing_instruments(report)
    if write:
        wl.store.write(report, "panel_quality")
        wl.store.write(failures, "panel_failures")
        failures = wl.store.read(wl.spark, "panel_failures")
    failed = failures.count()
    if failed:
        log.warning("panel quality: %d instruments failed an error check", failed)
    quality.enforce(report, stop_checks)
    if not write:
        return panel
    wl.store.write(panel, "panel")
    stored = wl.store.read(wl.spark, "panel")
    wl.put("panel", stored)
    return stored


def prepare_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw quotes and indicators to one validated dense monthly panel per instrument (written)."""
    return build_panel(Workload(spark, source_dir))


def panel_build_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every instrument's rows on the way to the panel: read, undated, added, dropped, kept."""
    wl = Workload(spark, source_dir)
    # The months carry their row counts, so the quotes are read and parsed once.
    months = resample.monthly_means(cleaning.parse_quotes(wl.raw("quote_rows"))).checkpoint()
    undated = F.col("year_month").isNull()
    read = months.groupBy("instrument_id").agg(
        F.sum("rows").alias("rows_read"), F.coalesce(F.sum(F.when(undated, F.col("rows"))), F.lit(0)).alias("undated_rows")
    )
    target = resample.target_from_means(months.where(~undated))
    inside = F.col("year_month").between(K.FIRST_MONTH, K.LAST_MONTH)
    targets = target.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("target_months"),
        F.count_if("imputed").alias("imputed_months"),
        F.count_if(~inside).alias("outside_months"),
    )
    completed = align.complete_calendar(align.align_panel_inputs(target, wl.links(), wl.monthly_values()))
    rows = align.sparse_row_flags(align.fill_panel_gaps(completed, keep=("added",)))
    panels = rows.groupBy("instrument_id").agg(
        F.count_if("added").alias("added_months"),
        sum((F.count(role) == 0).cast("int") for role in K.ROLES).alias("empty_indicators"),
        F.count_if(~F.col("kept")).alias("sparse_rows"),
        F.count_if("kept").alias("panel_rows"),
    )
    joined = read.join(targets, "instrument_id", "left").join(panels, "instrument_id", "left")
    counts = ("target_months", "imputed_months", "outside_months", "added_months")
    return joined.select(
        "instrument_id",
        "rows_read",
        "undated_rows",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        "empty_indicators",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("sparse_rows", "panel_rows")),
    )


# -- quality checks ---------------------------------------------------------------------


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).panel_input()


def panel_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel check per instrument, on the stored panel or one materialized copy of it."""
    wl = Workload(spark, source_dir)
    if wl.panel_input() is not wl.panel():
        return quality.panel_quality_report(wl.panel_input())
    return quality.panel_quality_report(wl.materialize("panel"))


def check_unique_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in months that occur more than once per instrument."""
    return quality.check_unique_months(_panel(spark, source_dir))


def count_flat_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose price barely moved, per instrument."""
    return quality.count_flat_months(_panel(spark, source_dir))


def check_flat_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years with one distinct price, per instrument."""
    return quality.check_flat_years(_panel(spark, source_dir))


def check_large_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly falls of more than half, and the worst fall, per instrument."""
    return quality.check_large_drops(_panel(spark, source_dir))


def check_price_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target months below one dollar per gram, per instrument."""
    target = resample.target_monthly_price(Workload(spark, source_dir).clean_quotes(), enforce_floor=False)
    return quality.check_price_floor(target)


def check_price_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct prices against rows in named multi-year ranges."""
    return quality.check_price_variation(_panel(spark, source_dir))


def check_calendar_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and missing months of the span, per instrument."""
    return quality.check_calendar_complete(_panel(spark, source_dir))


def check_timeline_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each panel reaches both ends of the span, and its inner gaps."""
    return quality.check_timeline_span(_panel(spark, source_dir))


# -- profiles ---------------------------------------------------------------------------


def distinct_prices_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months and distinct prices per instrument and year."""
    return quality.distinct_prices_per_year(_panel(spark, source_dir))


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and null counts of every column of the delivered tables."""
    wl = Workload(spark, source_dir)
    return profile.profile_tables({name: wl.raw(name) for name in RAW_TABLES})


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per indicator series: frequency and the span of its valid observations."""
    wl = Workload(spark, source_dir)
    return profile.coverage_summary(wl.dedup_obs(), wl.catalog())


def correlation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each instrument's log price with inflation, real rate and policy rate."""
    return profile.correlation_report(_panel(spark, source_dir))



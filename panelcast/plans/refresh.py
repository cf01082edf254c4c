"""Incremental panel refresh: merge newly loaded rows, rewriting only the instruments they touch.

The refreshable panel table is partitioned by ``instrument_id``; a refresh rebuilds
the panel of the affected instruments from all their rows and replaces exactly
those partitions (dynamic partition overwrite). Other instruments' files are not
rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import cleaning, quality
from panelcast.plans.workload import Workload
from panelcast.sources import TableStore

TABLE = "panel_by_instrument"
# Initial deliveries ended before this time; corrections and late rows came after it.
LOADED_UNTIL = dt.datetime(2026, 1, 10)


def write_partitioned_panel(panel: DataFrame, store: TableStore, table: str, affected: DataFrame | None = None) -> None:
    """Write panel rows into the instrument-partitioned table, replacing only their instruments.

    Instruments of ``affected`` without rows lose their old ones: a row without a month
    takes their place, which readers leave out.
    """
    panel = panel.select(*K.PANEL_COLUMNS)
    if affected is not None:
        gone = affected.select("instrument_id").join(panel, "instrument_id", "left_anti")
        panel = panel.unionByName(gone, allowMissingColumns=True)
    (
        panel
        .repartition("instrument_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("instrument_id")
        .parquet(store.path(table))
    )


def read_partitioned_panel(store: TableStore, spark, table: str) -> DataFrame:
    """The table's rows; Spark infers a narrower type for ids from the folder names."""
    panel = spark.read.parquet(store.path(table)).withColumn("instrument_id", F.col("instrument_id").cast("bigint"))
    return panel.where(F.col("year_month").isNotNull()).select(*K.PANEL_COLUMNS)


def affected_instruments(new_quotes: DataFrame, new_obs: DataFrame, panel_inputs: DataFrame) -> DataFrame:
    """Instruments with a new quote row, or linked to a series with a new observation."""
    touched_series = new_obs.select("series_id").distinct()
    linked = cleaning.panel_links(panel_inputs).join(touched_series, "series_id", "left_semi")
    return (
        new_quotes.select("instrument_id")
        .unionByName(linked.select("instrument_id"))
        .distinct()
    )


def upsert_panel(
    everything: Workload,
    new_quotes: DataFrame,
    new_obs: DataFrame,
    store: TableStore,
    table: str = TABLE,
    stop_checks: tuple[str, ...] | None = quality.STRUCTURAL_CHECKS,
) -> DataFrame:
    """Rebuild the affected instruments' panels from all their rows, check them, and merge.

    ``everything`` is the workload over all delivered rows (old and new). Its inputs are
    restricted to the affected instruments and the series they link, so the rebuild
    costs in proportion to what changed. Quality checks run on the rebuilt rows before
    the merge; a failed check in ``stop_checks`` stops the refresh.
    """
    spark = everything.spark
    affected = affected_instruments(new_quotes, new_obs, everything.raw("panel_inputs")).checkpoint(eager=True)
    links = everything.raw("panel_inputs").join(affected, "instrument_id", "left_semi")
    series = cleaning.panel_links(links).select("series_id").distinct()
    scoped = Workload(
        spark,
        everything.source_dir,
        store=store,
        tables={
            "quote_rows": everything.raw("quote_rows").join(affected, "instrument_id", "left_semi"),
            "panel_inputs": links,
            "indicator_obs": everything.raw("indicator_obs").join(series, "series_id", "left_semi"),
            "indicator_series": everything.raw("indicator_series"),
        },
    )
    rebuilt = scoped.materialize("panel")
    quality.enforce(quality.panel_quality_report(rebuilt), stop_checks)
    write_partitioned_panel(rebuilt, store, table, affected)
    return read_partitioned_panel(store, spark, table)


def refresh_panel(wl: Workload, loaded_until: dt.datetime, table: str = TABLE) -> DataFrame:
    """Merge the rows loaded after ``loaded_until`` into the panel built from those before."""
    write_partitioned_panel(wl.loaded_until(loaded_until).materialize("panel"), wl.store, table)
    since = F.col("loaded_at") > F.lit(loaded_until).cast("timestamp_ntz")
    return upsert_panel(wl, wl.raw("quote_rows").where(since), wl.raw("indicator_obs").where(since), wl.store, table)


def refresh_panel_upsert(spark: SparkSession, source_dir: str, loaded_until: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """The panel after a refresh, which rewrites only the instruments that later deliveries touch."""
    return refresh_panel(Workload(spark, source_dir), loaded_until)

"""The stage graph over one raw input folder.

:class:`Workload` builds each stage lazily from the delivered tables and keeps the
built DataFrames, so a job that needs the panel several times plans it once. Stages
that feed many downstream jobs (the panel, the feature table) can be materialized
with :meth:`Workload.materialize`, which cuts lineage by a reliable checkpoint in the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import align, cleaning, resample
from panelcast.sources import TableStore, default_store, read_raw


# The first deliveries had arrived by then; corrections and late rows came later.
FIRST_DELIVERY = dt.datetime(2026, 1, 8)


class Workload:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store: TableStore | None = None,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` replaces delivered tables by given DataFrames (for example a
        subset of deliveries, or the rows of some instruments only)."""
        self.spark = spark
        self.source_dir = source_dir
        self._store = store
        self._cache: dict[str, object] = {}
        for name, df in (tables or {}).items():
            self._cache["raw:" + name] = df
        self.observations: dict[str, Observation] = {}

    def anew(self) -> Workload:
        """The same inputs and store, with no stage built yet."""
        raw = {name.removeprefix("raw:"): df for name, df in self._cache.items() if name.startswith("raw:")}
        return Workload(self.spark, self.source_dir, self._store, raw)

    def loaded_until(self, time: dt.datetime, store: TableStore | None = None) -> Workload:
        """The workload as it was when only rows loaded up to ``time`` had arrived."""
        arrived = F.col("loaded_at") <= F.lit(time).cast("timestamp_ntz")
        early = {name: self.raw(name).where(arrived) for name in ("quote_rows", "indicator_obs")}
        rest = {name: self.raw(name) for name in ("indicator_series", "panel_inputs")}
        return Workload(self.spark, self.source_dir, store or self.store, early | rest)

    def input_key(self) -> str:
        """A key of the rows that the panel is built from, which changes when any come or go.

        Quotes and observations count by id, load time and line, so only those narrow
        columns are read.
        """
        parts = []
        for name, own in (("quote_rows", "instrument_id"), ("indicator_obs", "series_id"), ("indicator_series", None), ("panel_inputs", None)):
            table = self.raw(name)
            columns = [own, "loaded_at", "line_no"] if own else sorted(table.columns)
            total = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
            parts += list(table.agg(F.count(F.lit(1)), total).first())
        return "-".join(str(part or 0) for part in parts)

    # -- plumbing -------------------------------------------------------------------------

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = default_store(self.spark, self.source_dir)
        return self._store

    def has(self, name: str) -> bool:
        """Whether a stage (or a stored table read for it) is already built."""
        return name in self._cache

    def get(self, name: str):
        return self._cache[name]

    def put(self, name: str, value):
        """Use ``value`` for a stage from now on (a written table read back, a checkpoint,
        the loaded models)."""
        self._cache[name] = value
        return value

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._memo("raw:" + name, lambda: read_raw(self.spark, self.source_dir, name))

    def materialize(self, name: str) -> DataFrame:
        """Replace a built stage by a reliable checkpoint of it (eager)."""
        df = getattr(self, name)()
        return self.put(name, df.checkpoint(eager=True))

    # -- cleaning -------------------------------------------------------------------------

    def clean_quotes(self) -> DataFrame:
        def build():
            obs = Observation("quote_dates")
            self.observations["quote_dates"] = obs
            return cleaning.clean_quote_rows(self.raw("quote_rows"), obs)

        return self._memo("clean_quotes", build)

    def target(self) -> DataFrame:
        """Monthly target prices. A price below the floor is left to the quality checks."""
        return self._memo(
            "target", lambda: resample.target_monthly_price(self.clean_quotes(), enforce_floor=False)
        )

    def catalog(self) -> DataFrame:
        return self._memo(
            "catalog", lambda: cleaning.normalize_series_catalog(self.raw("indicator_series"))
        )

    def parsed_obs(self) -> DataFrame:
        return self._memo(
            "parsed_obs", lambda: cleaning.parse_indicator_dates(self.raw("indicator_obs"))
        )

    def dedup_obs(self) -> DataFrame:
        return self._memo(
            "dedup_obs", lambda: cleaning.dedup_indicator_observations(self.parsed_obs())
        )

    def monthly_values(self) -> DataFrame:
        return self._memo(
            "monthly_values",
            lambda: resample.monthly_indicator_values(cleaning.dedup_within_months(self.parsed_obs()), self.catalog()),
        )

    def links(self) -> DataFrame:
        return self._memo("links", lambda: cleaning.panel_links(self.raw("panel_inputs")))

    # -- panel ----------------------------------------------------------------------------

    def aligned(self) -> DataFrame:
        return self._memo(
            "aligned",
            lambda: align.align_panel_inputs(self.target(), self.links(), self.monthly_values()),
        )

    def completed(self) -> DataFrame:
        return self._memo("completed", lambda: align.complete_calendar(self.aligned()))

    def filled(self) -> DataFrame:
        return self._memo("filled", lambda: align.fill_panel_gaps(self.completed()))

    def panel(self) -> DataFrame:
        return self._memo("panel", lambda: align.drop_sparse_rows(self.filled()))

    def panel_input(self) -> DataFrame:
        """The panel as downstream jobs read it: the stored ``panel`` table when the
        panel job has written one in this store, else the panel plan itself (nothing
        is written, so a check sees the panel before any stop)."""

        def build():
            try:
                stored = self.store.exists(self.spark, "panel")
            except RuntimeError:
                stored = False
            return self.store.read(self.spark, "panel") if stored else self.panel()

        return self._memo("panel_input", build)

    def requests(self) -> DataFrame:
        return self._memo(
            "requests", lambda: cleaning.parse_forecast_months(self.raw("forecast_requests"))
        )

    # -- features -------------------------------------------------------------------------

    def features(self) -> DataFrame:
        from panelcast.operators.features import build_feature_table

        return self._memo("features", lambda: build_feature_table(self.panel_input()))

    def splits(self) -> DataFrame:
        from panelcast.operators.split import split_feature_table

        return self._memo("splits", lambda: split_feature_table(self.features()))

    def base_prices(self) -> DataFrame:
        return self.panel_input().select("instrument_id", "year_month", K.TARGET)

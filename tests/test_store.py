"""Stored stages follow their input files and outlive the application that wrote them."""

import shutil
import tempfile

from pyspark.sql import functions as F

from panelcast.plans import features
from panelcast.plans.refresh import read_partitioned_panel, write_partitioned_panel
from panelcast.plans.workload import Workload
from panelcast.sources import RAW_TABLES, TableStore, default_store


def test_new_files_change_results(spark, data_root):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", source)
    before = default_store(spark, source)
    assert default_store(spark, source).root == before.root
    assert spark.sparkContext.applicationId not in before.root
    wl = Workload(spark, source)
    wl.store.write(wl.panel(), "panel")
    old = features.log_returns(spark, source)
    old_rows = {tuple(r) for r in old.collect()}
    doubled = spark.read.parquet(f"{data_root}/sf0.001/quote_rows.parquet").where("line_no % 2 = 0")
    # The folder now holds other quotes under the same name.
    shutil.move(f"{source}/quote_rows.parquet", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    doubled.write.parquet(f"{source}/quote_rows.parquet")
    assert default_store(spark, source).root != before.root
    assert {tuple(r) for r in features.log_returns(spark, source).collect()} != old_rows


def test_partitioned_panel_keeps_types_and_other_instruments(spark):
    store = TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from panelcast import constants as K

    values = [F.lit(1.5).alias(c) for c in K.PANEL_COLUMNS if c not in ("instrument_id", "year_month")]

    def rows(*ids):
        base = spark.createDataFrame([(i, "2000-01") for i in ids], "instrument_id long, year_month string")
        return base.select("instrument_id", "year_month", *values)

    write_partitioned_panel(rows(1, 2), store, "p")
    files = {r.f for r in read_partitioned_panel(store, spark, "p").where("instrument_id = 1").select(F.input_file_name().alias("f")).collect()}
    write_partitioned_panel(rows(2, 3), store, "p")
    panel = read_partitioned_panel(store, spark, "p")
    assert dict(panel.dtypes)["instrument_id"] == "bigint"
    assert sorted(r.instrument_id for r in panel.collect()) == [1, 2, 3]
    assert files == {r.f for r in panel.where("instrument_id = 1").select(F.input_file_name().alias("f")).collect()}

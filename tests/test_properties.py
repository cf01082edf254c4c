"""Properties of the panel and feature jobs on the delivered tables with odd rows."""

from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import align, fill
from panelcast.plans.workload import Workload
from tests.compare import assert_same_rows


def test_features_do_not_depend_on_partitioning(spark, data_root):
    source = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Workload(spark, source).features().toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = Workload(spark, source).features().toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, rtol=1e-12)


def test_filling_twice_changes_nothing(spark, data_root):
    wl = Workload(spark, f"{data_root}/odd")
    once = wl.filled().drop("target_filled")
    twice = align.fill_panel_gaps(once.withColumn("added", F.lit(False))).drop("target_filled")
    assert_same_rows(once.toPandas(), twice.toPandas(), rtol=0)


def test_instruments_do_not_mix(spark, data_root):
    wl = Workload(spark, f"{data_root}/odd")
    panel = wl.panel()
    one = panel.select("instrument_id").first()[0]
    alone = fill.fill_gaps(
        wl.completed().where(F.col("instrument_id") == one), ["instrument_id"], "year_month", list(K.ROLES)
    )
    together = fill.fill_gaps(wl.completed(), ["instrument_id"], "year_month", list(K.ROLES)).where(
        F.col("instrument_id") == one
    )
    assert_same_rows(alone.toPandas(), together.toPandas(), rtol=0)

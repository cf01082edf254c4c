"""The panel is aligned and filled in tasks of bounded size, with few sorts."""

import pytest

from panelcast import constants as K
from panelcast.operators import align


@pytest.fixture
def joined_by_sorting(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_instruments_spread_over_all_tasks(spark, joined_by_sorting):
    target = spark.createDataFrame([(i, "2020-01", 50.0 + i) for i in range(40)], f"instrument_id long, year_month string, {K.TARGET} double")
    links = spark.createDataFrame([(i, "cpi", 1) for i in range(40)], "instrument_id long, role string, series_id long")
    values = spark.createDataFrame([(1, "2020-01", 3.0)], "series_id long, year_month string, value double")
    aligned = align.align_panel_inputs(target, links, values)
    assert sorted((r.instrument_id, r.cpi) for r in aligned.collect()) == [(i, 3.0) for i in range(40)]
    assert aligned.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_all_columns_are_filled_in_two_sorts(spark):
    columns = ", ".join(f"{c} double" for c in (K.TARGET, *K.ROLES))
    rows = [(1, f"2020-0{m}", value, *[value] * len(K.ROLES)) for m, value in ((1, None), (2, 5.0), (3, None), (4, 7.0), (5, None))]
    filled = align.fill_panel_gaps(spark.createDataFrame(rows, f"instrument_id long, year_month string, {columns}"))
    found = [(r[K.TARGET], r.cpi, r.target_filled) for r in filled.orderBy("year_month").collect()]
    assert found == [(5.0, 5.0, True), (5.0, 5.0, False), (7.0, 5.0, True), (7.0, 7.0, False), (7.0, 7.0, True)]
    assert filled._jdf.queryExecution().sparkPlan().toString().count("Window [") == 2

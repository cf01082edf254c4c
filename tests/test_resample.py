"""Monthly indicator values: delivered rows move once on their way to months."""

import datetime as dt

import pytest

from panelcast.operators import cleaning, resample


def test_observations_are_dealt_once(spark):
    first, later = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 20)
    rows = [
        (1, "01-02-2020", 3.0, later, 1),
        (1, "2020-02-01", 2.0, first, 2),
        (1, "2020-03-01", None, first, 3),
        (2, "2020-02-03", 5.0, first, 1),
        (2, "2020-02-02 10:00:00", 4.0, first, 2),
    ]
    obs = spark.createDataFrame(
        rows, "series_id long, observation_date string, value double, loaded_at timestamp_ntz, line_no int"
    )
    catalog = spark.createDataFrame([(1, "monthly"), (2, "intraday")], "series_id long, grain_class string").hint("broadcast")
    parsed = cleaning.parse_indicator_dates(obs)
    values = resample.monthly_indicator_values(cleaning.dedup_within_months(parsed), catalog)
    assert sorted(map(tuple, values.collect())) == [(1, "2020-02", 2.0), (1, "2020-03", 2.0), (2, "2020-02", 4.0)]
    assert sorted(map(tuple, resample.monthly_indicator_values(cleaning.dedup_indicator_observations(parsed), catalog).collect())) == sorted(
        map(tuple, values.collect())
    )
    plan = values._jdf.queryExecution().executedPlan().toString()
    # One exchange deals the observations by series and month, one the months by series.
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2


def test_each_date_is_parsed_once(spark):
    obs = spark.createDataFrame([], "series_id long, observation_date string, value double, loaded_at timestamp_ntz, line_no int")
    plan = cleaning.parse_indicator_dates(obs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp_ntz)") == 1


def test_series_listed_twice_count_once(spark):
    obs = spark.createDataFrame([(1, dt.datetime(2020, 2, 3), 5.0)], "series_id long, obs_time timestamp_ntz, value double")
    catalog = spark.createDataFrame([(1, "daily"), (1, "daily")], "series_id long, grain_class string")
    assert [tuple(r) for r in resample.monthly_indicator_values(obs, catalog).collect()] == [(1, "2020-02", 5.0)]


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_series_spread_over_all_tasks(spark, join):
    rows = [(i, dt.datetime(2020, 2, 3), 5.0 + i) for i in range(40)]
    obs = spark.createDataFrame(rows, "series_id long, obs_time timestamp_ntz, value double")
    catalog = spark.createDataFrame([(i, "daily") for i in range(40)], "series_id long, grain_class string")
    values = resample.monthly_indicator_values(obs, catalog.hint(join))
    assert sorted(map(tuple, values.collect())) == [(i, "2020-02", 5.0 + i) for i in range(40)]
    assert values.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))

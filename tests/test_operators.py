"""Operators on small literal panels: fills, interpolation, resampling, features, checks."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import align, fill, quality, resample
from panelcast.operators import features as feat


def _series(spark, values, col="v"):
    rows = [(1, f"2000-{i + 1:02d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"k int, m string, {col} double")


def _ordered(df, col):
    return [r[col] for r in df.orderBy("k", "m").collect()]


def test_fill_directions(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    fwd = fill.fill_gaps(df, ["k"], "m", ["v"], prefer="forward")
    bwd = fill.fill_gaps(df, ["k"], "m", ["v"], prefer="backward")
    assert _ordered(fwd, "v") == [1.0, 1.0, 1.0, 3.0, 3.0]
    assert _ordered(bwd, "v") == [1.0, 1.0, 3.0, 3.0, 3.0]
    # filling again changes nothing
    assert _ordered(fill.fill_gaps(fwd, ["k"], "m", ["v"]), "v") == _ordered(fwd, "v")


def test_fill_keeps_series_apart(spark):
    rows = [(1, "2000-01", 5.0), (1, "2000-02", None), (2, "2000-01", None), (2, "2000-02", None)]
    df = spark.createDataFrame(rows, "k int, m string, v double")
    out = fill.fill_gaps(df, ["k"], "m", ["v"])
    assert _ordered(out, "v") == [5.0, 5.0, None, None]


def test_interpolate_linear(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    out = fill.interpolate_linear(df, ["k"], "m", "v")
    assert _ordered(out, "v") == pytest.approx([1.0, 1.0, 2.0, 3.0, 4.0, 4.0])


def test_first_valid_month_drops_all_null(spark):
    import datetime as dt

    dedup = spark.createDataFrame(
        [
            (7, dt.datetime(2000, 1, 3), None),
            (7, dt.datetime(2000, 1, 4), 5.0),
            (7, dt.datetime(2000, 1, 5), 7.0),
            (7, dt.datetime(2000, 2, 1), None),
        ],
        "series_id long, obs_time timestamp_ntz, value double",
    )
    catalog = spark.createDataFrame([(7, "daily")], "series_id long, grain_class string")
    out = resample.first_valid_value_per_month(dedup, catalog).collect()
    assert [(r.year_month, r.value) for r in out] == [("2000-01", 5.0)]


def _panel(spark, prices, start_year=2000):
    rows = []
    for i, p in enumerate(prices):
        y, m = start_year + i // 12, i % 12 + 1
        rows.append((1, f"{y}-{m:02d}", p, 100.0 + i, 5.0))
    df = spark.createDataFrame(rows, "instrument_id long, year_month string, gold_usd_per_gram double, cpi double, fedfunds double")
    for r in ("usd_inr", "usd_aud", "usd_cad", "usd_jpy", "usd_chf", "usd_gbp", "treasury_10y"):
        df = df.withColumn(r, F.lit(1.0))
    return df


def test_volatility_warm_up(spark):
    import math

    p0 = 100.0
    prices = [p0, p0 * math.exp(0.1), p0 * math.exp(0.4)]
    out = feat.rolling_volatility(_panel(spark, prices)).orderBy("year_month").collect()
    assert out[0].gold_volatility_3m is None and out[1].gold_volatility_3m is None
    assert out[2].gold_volatility_3m == pytest.approx(0.141421356, rel=1e-6)


def test_label_and_ratio_values(spark):
    out = feat.next_month_label(_panel(spark, [4202.30, 4386.30])).orderBy("year_month").collect()
    assert out[0].gold_return_next == pytest.approx(0.0428540526610152, rel=1e-12)
    assert out[1].gold_return_next is None
    ma = feat.moving_average_ratio(_panel(spark, [3873.20, 4015.90, 4202.30])).orderBy("year_month").collect()
    assert ma[-1].gold_ma3_ratio == pytest.approx(0.959109693897786, rel=1e-12)
    lr = feat.log_returns(_panel(spark, [3873.20, 4015.90, 4202.30])).orderBy("year_month").collect()
    assert lr[-1].gold_return_1m == pytest.approx(0.0453705127673478, rel=1e-12)


def test_history_features_short_histories(spark):
    df = spark.createDataFrame([(1, "2000-01", [10.0]), (1, "2000-02", [10.0, 11.0, 12.1])],
                               "instrument_id long, year_month string, history array<double>")
    out = feat.history_features(df).orderBy("year_month").collect()
    one = out[0]
    assert (one.gold_return_1m, one.gold_return_12m, one.gold_ma3_ratio, one.gold_volatility_3m) == (0.0, 0.0, 1.0, 0.02)
    three = out[1]
    assert three.gold_return_3m == pytest.approx(three.gold_return_1m)
    assert three.gold_volatility_3m == pytest.approx(0.0, abs=1e-12)


def test_unique_months_counts_every_repeat(spark):
    rows = [(1, "2000-01", 1.0), (1, "2000-01", 1.0), (1, "2000-02", 2.0), (2, "2000-01", 3.0)]
    df = spark.createDataFrame(rows, "instrument_id long, year_month string, gold_usd_per_gram double")
    out = {r.instrument_id: (r.observed, r.passed) for r in quality.check_unique_months(df).collect()}
    assert out == {1: (2, False), 2: (0, True)}


def test_large_drop_edge(spark):
    rows = [(1, "2000-01", 100.0), (1, "2000-02", 50.0), (2, "2000-01", 100.0), (2, "2000-02", 49.0)]
    df = spark.createDataFrame(rows, "instrument_id long, year_month string, gold_usd_per_gram double")
    out = {r.instrument_id: (r.observed, r.passed) for r in quality.check_large_drops(df).collect()}
    assert out == {1: (0, True), 2: (1, False)}


def test_complete_calendar_adds_missing(spark):
    rows = [(1, "1975-01", 1.0), (1, "1980-06", 2.0), (1, "2030-01", 9.0)]
    df = spark.createDataFrame(rows, "instrument_id long, year_month string, gold_usd_per_gram double")
    for r in ("cpi", "fedfunds", "usd_inr", "usd_aud", "usd_cad", "usd_jpy", "usd_chf", "usd_gbp", "treasury_10y"):
        df = df.withColumn(r, F.lit(None).cast("double"))
    out = align.complete_calendar(df)
    assert out.count() == 612
    assert out.where(~F.col("added")).count() == 2


def test_enforce_raises_on_failed_error(spark):
    report = spark.createDataFrame(
        [(1, "span", "error", 1, False), (1, "row_count", "warning", 3, False)],
        "instrument_id long, check string, severity string, observed long, passed boolean",
    )
    with pytest.raises(quality.QualityError):
        quality.enforce(report)
    quality.enforce(report.where(F.col("check") == "row_count"))


def test_check_absent(spark):
    df = spark.createDataFrame([(1, "2000-01", 1.0)], "instrument_id long, year_month string, date double")
    with pytest.raises(quality.QualityError):
        quality.check_absent(df, ("date",))
    quality.check_absent(df.drop("date"), ("date", "gold_return_next"))

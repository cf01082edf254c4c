"""Column functions on small literal rows, including dirty and edge-case values."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions import (
    clean_number,
    clip_return,
    confidence_score,
    date_from_parts,
    fallback_mean,
    parse_month_day_year,
    parse_month_request,
    parse_observation_time,
    repair_price,
    round_or_null,
    to_price,
)


def _one_col(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_number(spark):
    values = ['"1,234.50"', " 7 ", "n/a", None, "-", "1.234.5", "#N/A", "", "\t4,950.00", "nan", "12d", '" 3.5 "']
    assert _one_col(spark, values, clean_number) == [1234.5, 7.0, None, None, None, None, None, None, 4950.0, None, None, 3.5]


def test_parse_month_day_year(spark):
    import datetime as dt

    values = ["12-01-2025", "2-3-2020", " 07-01-2013 ", "02-31-2019", "2025-12-01", "junk", None, "13-01-2020"]
    assert _one_col(spark, values, parse_month_day_year) == [
        dt.date(2025, 12, 1), dt.date(2020, 2, 3), dt.date(2013, 7, 1), None, None, None, None, None,
    ]


def test_date_from_parts(spark):
    import datetime as dt

    values = ["12-01-2025", "1-2-2020", "a-1-2020", "02-30-2020", "1-2"]
    assert _one_col(spark, values, date_from_parts) == [dt.date(2025, 12, 1), dt.date(2020, 1, 2), None, None, None]


def test_parse_observation_time(spark):
    import datetime as dt

    values = ["2020-03-04", "04-03-2020", "junk", "1-2-1947", "\t2021-05-06 10:11:12 ", "2019-13-01",
              "31-02-2019", "2021-05-06 25:11:12", "NaT", "", None, "#VALUE!"]
    got = _one_col(spark, values, parse_observation_time)
    assert got[:5] == [dt.datetime(2020, 3, 4), dt.datetime(2020, 3, 4), None, dt.datetime(1947, 2, 1),
                       dt.datetime(2021, 5, 6, 10, 11, 12)]
    assert got[5:] == [None] * 7


def test_parse_month_request(spark):
    # full-width digits and other near-misses are made up for the test
    values = ["2026-03", " 2026-03 ", "2026-13", "2026/03", "2026-3", "", None, "２０２６-04", "03-2026"]
    assert _one_col(spark, values, parse_month_request) == ["2026-03", "2026-03"] + [None] * 7


def test_fallback_and_repair(spark):
    rows = [
        # year, price, open, high, low -> expected repaired
        (2005, 18.0, 400.0, 420.0, 50.0, 410.0),
        (2005, 18.0, 100.0, 100.0, 100.0, None),
        (2005, None, 100.0, 100.0, 100.0, 100.0),
        (1999, 100.0, None, None, None, 100.0),
        (2000, 200.0, None, None, None, 200.0),
        (1999, 2000.0, None, None, None, 2000.0),
        (1999, 2000.5, 1000.0, None, None, 1000.0),
        (2010, 5000.0, None, None, None, 5000.0),
        (2010, 5000.01, 4999.0, 5001.0, None, 4999.0),
        (2010, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "y int, p double, o double, h double, l double, want double")
    df = df.withColumn("d", F.make_date("y", F.lit(6), F.lit(1)))
    out = df.select(
        repair_price("p", fallback_mean(["o", "h", "l"]), "d").alias("got"), "want"
    ).collect()
    assert [r.got for r in out] == [r.want for r in out]


def test_repair_null_date(spark):
    df = spark.createDataFrame([(None, 300.0)], "d date, p double")
    assert df.select(repair_price("p", F.lit(300.0), "d")).first()[0] is None


def test_clip_and_price(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "r double")
    got = [r[0] for r in df.select(to_price(F.lit(100.0), clip_return("r"))).collect()]
    assert got[0] == pytest.approx(95.0) and got[1] == pytest.approx(100.0) and got[2] == pytest.approx(110.0)
    assert got[3] is None


def test_confidence(spark):
    df = spark.createDataFrame([(100.0, 2.0), (1.0, 2.0), (0.0, 2.0), (-5.0, 2.0)], "p double, e double")
    assert [r[0] for r in df.select(confidence_score("p", "e")).collect()] == [98.0, 0.0, 50.0, 50.0]


def test_round_or_null(spark):
    df = spark.createDataFrame([(1.23456,), (float("nan"),), (None,), (2.00005,)], "v double")
    got = [r[0] for r in df.select(round_or_null("v", 4)).collect()]
    assert got[0] == 1.2346 and got[1] is None and got[2] is None and math.isclose(got[3], 2.0, abs_tol=1e-4)

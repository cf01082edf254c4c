"""Reading CSV deliveries and resolving varying headers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.functions import  parse_observation_time
from panelcast.operators import columns
from panelcast.sources import read_series_csv


def test_series_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "cpi.csv")
    # made-up observations
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("observation_date,CPIAUCSL\n01-05-1951,7.25\n01-06-1951,\n")
    df = read_series_csv(spark, path, "observation_date", "CPIAUCSL", key="cpi")
    rows = df.select(parse_observation_time("observation_date").alias("t"), "value", "series").collect()
    assert str(rows[0].t) == "1951-05-01 00:00:00" and rows[0].value == 7.25 and rows[1].value is None
    assert rows[0].series == "cpi"


def test_resolve_and_rename(spark):
    df = spark.createDataFrame([("2020-01-01", 1.0)], "observation_date string, EXINIJS double")
    out = columns.select_rename(df, {"date": "observation_date", "usd_inr": ["EXINUS", "EXINIJS"]})
    assert out.columns == ["date", "usd_inr"]
    with pytest.raises(KeyError):
        columns.resolve_column(df, ["EXINUS"])
    kept = columns.ensure_columns(out, {"usd_inr": F.lit(0.0), "extra": F.lit(1.0)})
    assert kept.first().usd_inr == 1.0 and kept.first().extra == 1.0


def test_earliest_periods(spark):
    df = spark.createDataFrame([(1, "2000-03"), (1, "2000-01"), (1, "2000-02"), (2, "2000-05")], "k int, m string")
    out = sorted((r.k, r.m) for r in columns.earliest_periods(df, ["k"], "m", 2).collect())
    assert out == [(1, "2000-01"), (1, "2000-02"), (2, "2000-05")]

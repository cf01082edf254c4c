"""Unreadable and missing inputs give null, never an invented value."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelcast.functions import clip_return, parse_observation_time
from panelcast.operators import cleaning
from panelcast.operators.models import LinearModel


def test_nan_return_and_second_sixty(spark):
    row = spark.range(1).select(
        clip_return(F.lit(float("nan"))).alias("r"),
        parse_observation_time(F.lit("2020-01-01 10:11:60")).alias("t"),
    ).first()
    assert row.r is None and row.t is None


def test_dates_by_parts_for_instruments_with_many_bad_ones(spark):
    # Made-up quotes: instrument 1 has more than a tenth of unusual dates, 2 has exactly a tenth.
    odd = ["05 - 17 - 1998", "05-17-1998-S", "5.0-17.0-1998.0", "05-17-98", "02-30-1999", None]
    dates = [(1, d) for d in [*odd, "01-02-2000"]] + [(2, "05 - 17 - 1998")] + [(2, "01-02-2000")] * 9
    loaded = dt.datetime(2026, 1, 1)
    rows = [(i, d, "300", "300", "300", "300", loaded, n) for n, (i, d) in enumerate(dates)]
    quotes = spark.createDataFrame(
        rows,
        "instrument_id long, quote_date string, price string, open string, high string, low string, "
        "loaded_at timestamp, line_no int",
    )
    found = cleaning.clean_with_part_fallback(quotes).collect()
    assert sorted((str(r.quote_date), r.by_parts) for r in found if r.instrument_id == 1) == [
        ("1998-05-17", True)] * 3 + [("2000-01-02", True)]
    assert [r.by_parts for r in found if r.instrument_id == 2] == [False] * 9

"""Chronological splits and train-only standardization statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import constants as K


def split_name(month: Column | str = "year_month", splits=K.SPLITS) -> Column:
    """The split a 'yyyy-MM' key falls in (inclusive bounds), else null."""
    m = F.col(month) if isinstance(month, str) else month
    first = splits[0]
    return reduce(
        lambda acc, s: acc.when(m.between(s[1], s[2]), F.lit(s[0])),
        splits[1:],
        F.when(m.between(first[1], first[2]), F.lit(first[0])),
    )


def rolling_splits(test_year: int, first: str = K.SPLITS[0][1]) -> tuple[tuple[str, str, str], ...]:
    """Splits that test one year, validate on the year before, and train on all earlier ones."""
    return (
        ("train", first, f"{test_year - 2}-12"),
        ("validation", f"{test_year - 1}-01", f"{test_year - 1}-12"),
        ("test", f"{test_year}-01", f"{test_year}-12"),
    )


def check_predictors(predictors=K.PREDICTORS, labels=K.LABEL_NAMES) -> list[str]:
    """The ordered predictor list; raises if a label column is among them."""
    leaked = [p for p in predictors if p in labels]
    if leaked:
        raise ValueError(f"label columns among predictors: {leaked}")
    return list(predictors)


def split_feature_table(features: DataFrame, splits=K.SPLITS) -> DataFrame:
    """Tag feature rows train, validation or test by month; rows outside all ranges are dropped."""
    check_predictors()
    return features.withColumn("split", split_name("year_month", splits)).where(
        F.col("split").isNotNull()
    )


def standardize_train_stats(splits: DataFrame, predictors=K.PREDICTORS) -> DataFrame:
    """Train-split mean and population deviation of every predictor, pooled over instruments.

    One aggregation over the train rows, then one row per predictor in saved order.
    """
    train = splits.where(F.col("split") == "train")
    aggs = []
    for p in predictors:
        aggs += [F.avg(p).alias(f"{p}__mean"), F.stddev_pop(p).alias(f"{p}__std")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("feature_order"),
                F.lit(p).alias("feature"),
                F.col(f"{p}__mean").alias("mean"),
                F.col(f"{p}__std").alias("std"),
            )
            for i, p in enumerate(predictors)
        ]
    )
    return wide.select(F.inline(rows))


def standardized(col: str, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``; 0 when the deviation is 0."""
    if std is None or std == 0:
        return F.lit(0.0)
    return (F.col(col) - F.lit(mean)) / F.lit(std)

"""Trees: sums over blocks of rows, and the leaves that rows reach."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import trees
from panelcast.plans import models


def test_small_sums_need_one_stage(spark):
    sc = spark.sparkContext
    sc.setJobGroup("small-sums", "sums of nine blocks")
    try:
        total = trees._sums(sc.parallelize(range(9), 9), lambda x: np.full(3, x), 3)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert total.tolist() == [36, 36, 36]
    tracker = sc.statusTracker()
    jobs = tracker.getJobIdsForGroup("small-sums")
    assert [len(tracker.getJobInfo(job).stageIds) for job in jobs] == [1]


def test_models_share_the_value_ranges(spark, monkeypatch):
    found, edges = [], trees.range_edges
    monkeypatch.setattr(trees, "range_edges", lambda *args: found.append(1) or edges(*args))
    monkeypatch.setattr(models.mdl, "DEPTHWISE", models.replace(models.mdl.DEPTHWISE, max_rounds=2))
    monkeypatch.setattr(models.mdl, "LEAFWISE", models.replace(models.mdl.LEAFWISE, max_rounds=2))
    rows = spark.range(200).select(
        *(F.sin(F.col("id") * (i + 1)).alias(p) for i, p in enumerate(K.PREDICTORS)),
        F.cos("id").alias(K.LABEL),
        F.when(F.col("id") % 5 == 0, "validation").otherwise("train").alias("split"),
    )
    fitted, _ = models.fit_all(rows)
    assert list(fitted) == list(K.FITTED_MODELS) and len(found) == 1


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_predictions_do_not_depend_on_the_number_of_rows(depth):
    random, inner = np.random.default_rng(3), 2**depth - 1
    threshold = np.where(random.random((60, inner)) < 0.1, np.inf, random.normal(size=(60, inner)))
    grown = trees.Trees(random.integers(0, 4, (60, inner)), threshold, np.zeros((60, inner)), random.normal(size=(60, inner + 1)))
    x = random.normal(size=(2 * trees.MANY_ROWS, 4))
    x[::7, 2] = np.nan

    def one(row: np.ndarray) -> float:
        total = 0.0
        for feature, threshold, value in zip(grown.feature, grown.threshold, grown.value):
            node = 0
            while node < inner:
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    expected = [one(row) for row in x]
    assert grown.predict(x).tolist() == expected
    assert grown.predict(x[:5]).tolist() == expected[:5]

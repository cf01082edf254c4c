"""Scores, ranking, skill and records against figures worked out by hand."""

import json
import math

import pytest

from panelcast import constants as K
from panelcast.operators import evaluate as ev

METRICS = "model string, split string, n_rows long, rmse double, mae double, r2 double"


@pytest.fixture
def metrics(spark):
    rows = [
        ("Boosted Depthwise", "train", 9, 1.0, 2.0, 0.1), ("Boosted Depthwise", "validation", 3, 5.0, 3.0, -0.2),
        ("Boosted Leafwise", "train", 9, 1.0, 2.5, 0.1), ("Boosted Leafwise", "validation", 3, 6.0, 3.0, 0.25),
        ("Ridge", "train", 9, 1.0, 1.0, 0.1), ("Ridge", "validation", 3, 1.0, 1.0, None),
        ("Ensemble", "train", 9, 1.0, 1.0, 0.1), ("Ensemble", "validation", 3, 1.0, 5.0, 0.0),
        ("Naive Baseline", "train", 9, 2.0, 4.0, 0.0), ("Naive Baseline", "validation", 3, 2.0, 4.0, 0.0),
        ("Naive Baseline", "test", 2, 2.00005, 4.0, math.nan),
    ]
    return spark.createDataFrame(rows, METRICS)


def test_prices_and_returns_are_scored(spark):
    rows = [("m", "test", 0.0, math.log(1.1), 100.0), ("m", "test", math.log(1.2), 0.0, 50.0), ("gap", "test", None, 0.1, 1.0)]
    schema = f"model string, split string, prediction double, {K.LABEL} double, base_price double"
    found = {r.model: r for r in ev.evaluate(spark.createDataFrame(rows, schema)).collect()}
    # Both predictions are off by ten: 110 against 100, and 50 against 60.
    assert (found["m"].rmse, found["m"].mae, found["m"].n_rows) == (pytest.approx(10), pytest.approx(10), 2)
    a, b = math.log(1.1), math.log(1.2)
    assert found["m"].r2 == pytest.approx(1 - ((a * a + b * b) / 2) / (a * a / 4))
    assert found["gap"].mae is None


def test_ranking_takes_the_first_of_equals(metrics):
    rows = ev.rank_models(metrics).orderBy("rank").collect()
    assert [(r.model, r.is_best) for r in rows] == [("Boosted Depthwise", True), ("Boosted Leafwise", False), ("Ensemble", False)]
    assert (rows[0].val_mae, rows[0].val_rmse, rows[0].val_r2) == (3.0, 5.0, -0.2)


def test_skill_and_overfit_gap(metrics):
    found = {r.model: (r.skill_pct, r.improves, r.overfit_gap) for r in ev.skill_vs_baseline(metrics).collect()}
    assert found == {
        "Boosted Depthwise": (25.0, True, 1.0),
        "Boosted Leafwise": (25.0, True, 0.5),
        "Ensemble": (-25.0, False, None),
        "Ridge": (75.0, True, 0.0),
    }


def test_scoreboard_and_records(metrics):
    board = ev.scoreboard(metrics)
    rows = {r.model: r for r in board.collect()}
    assert [r.val_r2_shown for r in (rows["Boosted Depthwise"], rows["Boosted Leafwise"], rows["Ridge"])] == [0.0, 0.25, 0.0]
    assert rows["Ridge"].test_mae is None and rows["Naive Baseline"].train_mae == 4.0
    record = {r.model: json.loads(r.record) for r in ev.records(board, ["train_mae", "test_rmse", "test_r2"]).collect()}
    assert record["Naive Baseline"] == {"model": "Naive Baseline", "train_mae": 4.0, "test_rmse": 2.0, "test_r2": None}

"""Moving splits, promotion of refitted models, and the quality bar of the fitted ones."""

import tempfile
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import models as mdl
from panelcast.plans import models as pm
from panelcast.plans.workload import Workload
from panelcast.sources import TableStore


def workload(spark, source):
    return Workload(spark, source, TableStore(tempfile.mkdtemp(prefix="run-", dir="/tmp")))


@pytest.fixture
def quick(monkeypatch):
    monkeypatch.setattr(mdl, "DEPTHWISE", mdl.BoostingSettings(max_rounds=3))
    monkeypatch.setattr(mdl, "LEAFWISE", mdl.BoostingSettings(max_rounds=3))


def test_no_fitted_model_is_worse_than_the_baseline(spark, data_root):
    metrics = pm.model_metrics(workload(spark, f"{data_root}/sf0.01")).where("split = 'train'").collect()
    errors = {r.model: r.rmse for r in metrics}
    assert set(errors) == set(K.MODEL_NAMES)
    assert all(errors[name] <= errors["Naive Baseline"] for name in K.FITTED_MODELS)
    # A constant prediction of the mean return has an R2 of 0.
    assert all(r.r2 >= 0 for r in metrics if r.model in K.FITTED_MODELS)


def test_later_years_change_no_earlier_score(spark, data_root, quick):
    wl = workload(spark, f"{data_root}/sf0.001")
    features = pm.stored_features(wl)
    found = {(r.model, r.test_year): r for r in pm.walk_forward(wl, range(2021, 2023)).collect()}
    assert set(found) == {(m, y) for m in K.MODEL_NAMES for y in (2021, 2022)}
    wl.put("features_table", features.where("year_month < '2022'").union(
        features.where("year_month >= '2022'").withColumn(K.LABEL, F.lit(9.0))))
    again = {(r.model, r.test_year): r for r in pm.walk_forward(wl, range(2021, 2022)).collect()}
    assert again == {key: r for key, r in found.items() if key[1] == 2021}

    prices = {(r.instrument_id, r.year_month): r[K.TARGET] for r in wl.get("panel_table").collect()}
    rows = features.where("year_month BETWEEN '2021-01' AND '2021-12'").collect()
    base = np.array([prices[r.instrument_id, r.year_month] for r in rows])
    errors = base * np.exp([r[K.LABEL] for r in rows]) - base
    naive = found["Naive Baseline", 2021]
    assert (naive.n_rows, naive.beats_naive) == (len(rows), False)
    assert (naive.mae, naive.rmse) == pytest.approx((np.abs(errors).mean(), np.sqrt((errors**2).mean())))


def test_only_better_models_are_promoted(spark, data_root, quick):
    wl = workload(spark, f"{data_root}/sf0.001")
    fitted = pm.train_models(wl)
    none = np.zeros(1)
    pm.save_model(wl, "Ridge", mdl.LinearModel(["yield_spread"], 0.5, none, none, none))
    found = {r.model: r for r in pm.retrain_and_promote(wl).collect()}
    assert [name for name, r in found.items() if r.promoted] == ["Ridge"]
    assert found["Ridge"].retrained_mae < found["Ridge"].stored_mae
    assert all(r.retrained_mae == r.stored_mae for name, r in found.items() if name != "Ridge")
    # The others still have one version; the replaced one has a third.
    assert wl.store.exists(spark, "models/ridge/v3") and not wl.store.exists(spark, "models/random_forest/v2")
    assert (pm.load_models(wl)["Ridge"].slope == fitted["Ridge"].slope).all()


def test_both_runs_of_a_promotion_fit_side_by_side(spark, data_root, monkeypatch):
    source, both = f"{data_root}/sf0.001", Barrier(2, timeout=300)
    none = np.zeros(1)
    fitted = {name: mdl.LinearModel(["yield_spread"], 0.5, none, none, none) for name in K.FITTED_MODELS}

    def fit(splits):
        both.wait()
        return fitted, {}

    monkeypatch.setattr(pm, "fit_all", fit)
    monkeypatch.setattr(pm, "Workload", lambda spark, source, store=None: workload(spark, source) if store is None else Workload(spark, source, store))
    found = pm.retrain_and_promote_models(spark, source).collect()
    assert [r.model for r in found] == list(K.FITTED_MODELS) and not any(r.promoted for r in found)
    assert all(r.n_rows > 0 and r.stored_mae == r.retrained_mae for r in found)


def test_genuine_rows(spark):
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(40)]
    target = [(1, m, i == 20) for i, m in enumerate(months)] + [(2, m, False) for m in months if m != months[5]]
    splits = spark.createDataFrame([(k, m) for k in (1, 2, 3) for m in months], "instrument_id long, year_month string")
    marked = pm.mark_genuine(splits, spark.createDataFrame(target, "instrument_id long, year_month string, imputed boolean"))
    found = {(r.instrument_id, months.index(r.year_month)) for r in marked.where("genuine").collect()}
    # Twelve months before and one after a row's own must be there.
    assert found == {(1, i) for i in (*range(12, 19), *range(33, 39))} | {(2, i) for i in range(18, 39)}


def test_settings_search(spark, data_root):
    wl = workload(spark, f"{data_root}/sf0.001")
    none = np.zeros(1)
    starts = {("Ridge", "a"): 0.3, ("Ridge", "b"): 0.0, ("Ridge", "c"): 0.0, ("Random Forest", "d"): 0.1}
    fits = {key: lambda v=v: mdl.LinearModel(["yield_spread"], v, none, none, none) for key, v in starts.items()}
    rows = {r.settings: r for r in pm.tune(wl, fits).collect()}
    assert [s for s, r in rows.items() if r.chosen] == ["b", "d"]
    assert all((r.test_mae is None) != r.chosen for r in rows.values())
    naive = pm.split_errors(pm.stored_splits(wl), {name: None for name in K.FITTED_MODELS}, pm.stored_panel(wl))
    naive = {r.split: r.mae for r in naive.where("model = 'Naive Baseline'").collect()}
    assert (rows["b"].train_mae, rows["b"].validation_mae, rows["b"].test_mae) == pytest.approx(
        (naive["train"], naive["validation"], naive["test"])
    )
    assert {tuple(r) for r in wl.store.read(spark, "chosen_settings").collect()} == {("Ridge", "b"), ("Random Forest", "d")}
    assert [len(pm.candidate_fits(pm.stored_splits(wl)))] == [20]

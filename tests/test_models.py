"""Model operators on rows built here: ridge against its closed form, early stopping, scoring."""

import numpy as np
import pytest

from panelcast import constants as K
from panelcast.operators import models as mdl
from panelcast.operators import split as sp
from panelcast.operators import trees as tr


def _synthetic(spark, n=400, seed=7, constant_col=None):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(K.PREDICTORS)))
    if constant_col is not None:
        x[:, constant_col] = 1.5
    w = np.linspace(-0.01, 0.01, len(K.PREDICTORS))
    y = x @ w + 0.003 + rng.normal(scale=0.01, size=n)
    split = np.where(np.arange(n) % 5 == 0, "validation", "train")
    rows = [
        (1, f"m{i:04d}", *map(float, x[i]), float(y[i]), str(split[i])) for i in range(n)
    ]
    schema = "instrument_id long, year_month string, " + ", ".join(f"{p} double" for p in K.PREDICTORS)
    schema += f", {K.LABEL} double, split string"
    return spark.createDataFrame(rows, schema), x, y, split


def test_early_stop_round():
    losses = [5.0, 4.0, 3.0, 3.5, 3.2, 3.0, 2.9, 3.1, 3.3, 3.4]
    stop = mdl.early_stop_round(losses, patience=4)
    assert stop.best_round == 7 and stop.measured == 10
    stop = mdl.early_stop_round(losses, patience=3)
    assert stop.best_round == 3 and stop.measured == 6
    stop = mdl.early_stop_round([1.0, 2.0, 3.0, 4.0, 5.0], patience=2)
    assert (stop.best_round, stop.measured) == (1, 3)
    # ties keep the earliest round
    assert mdl.early_stop_round([2.0, 1.0, 1.0, 1.0], patience=5).best_round == 2


@pytest.mark.parametrize("constant_col", [None, 3])
def test_ridge_matches_closed_form(spark, constant_col):
    df, x, y, split = _synthetic(spark, constant_col=constant_col)
    train_mask = split == "train"
    stats = [(r.feature, r.mean, r.std) for r in sp.standardize_train_stats(df).orderBy("feature_order").collect()]
    model = mdl.fit_ridge(df.where("split = 'train'"), stats, alpha=10.0)
    got = np.array([r.ridge for r in mdl.score(df, {"Ridge": model}).orderBy("year_month").collect()])

    xt, yt = x[train_mask], y[train_mask]
    mean, std = xt.mean(axis=0), xt.std(axis=0)
    safe = np.where(std == 0, 1.0, std)
    z = np.where(std == 0, 0.0, (x - mean) / safe)
    zt = z[train_mask]
    zc = zt - zt.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + 10.0 * np.eye(zt.shape[1]), zc.T @ (yt - yt.mean()))
    b = yt.mean() - zt.mean(axis=0) @ w
    want = z @ w + b
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_boosted_keeps_best_round(spark):
    df, x, y, split = _synthetic(spark, n=300)
    settings = mdl.BoostingSettings(max_rounds=25, patience=5, step_size=0.3)
    train, val = df.where("split = 'train'"), df.where("split = 'validation'")
    model, stop = mdl.fit_boosted(train, val, settings)
    assert stop == mdl.early_stop_round(stop.losses, 5) and len(model.trees.value) == stop.best_round
    held = split == "validation"
    assert np.mean((model.predict(x[held]) - y[held]) ** 2) == pytest.approx(stop.losses[stop.best_round - 1], rel=1e-9)
    # Every prefix of the trees has the loss that was measured after its last round.
    first = mdl.TreeModel(model.predictors, model.start, model.trees.first(1))
    assert np.mean((first.predict(x[held]) - y[held]) ** 2) == pytest.approx(stop.losses[0], rel=1e-9)
    again, _ = mdl.fit_boosted(train, val, settings)
    assert (again.predict(x) == model.predict(x)).all()


def test_first_tree_equals_brute_force(spark, monkeypatch):
    """One tree on all rows and predictors: the best splits that exist, scaled by the rate."""
    monkeypatch.setattr(tr, "BLOCK_ROWS", 20)
    df, x, y, split = _synthetic(spark, n=60)
    train = split == "train"
    settings = mdl.BoostingSettings(max_rounds=1, step_size=0.02, row_fraction=1.0, feature_fraction=1.0, min_rows_per_leaf=5)
    model, _ = mdl.fit_boosted(df.where("split = 'train'").repartition(4), df.where("split = 'validation'"), settings)
    xt, yt = x[train], y[train]

    def best(rows):
        found = None
        for f in range(x.shape[1]):
            for at in sorted(set(xt[rows, f])):
                left = rows & (xt[:, f] <= at)
                right = rows & ~left
                if min(left.sum(), right.sum()) >= 5:
                    error = sum(((yt[side] - yt[side].mean()) ** 2).sum() for side in (left, right))
                    found = min(found or (np.inf,), (error, f, at))
        return found

    expected = np.full(len(yt), yt.mean())
    _, f, at = best(np.ones(len(yt), bool))
    for side in (xt[:, f] <= at, xt[:, f] > at):
        split_ = best(side)
        parts = (side,) if split_ is None else (side & (xt[:, split_[1]] <= split_[2]), side & (xt[:, split_[1]] > split_[2]))
        for part in parts:
            expected[part] += 0.02 * (yt[part].mean() - yt.mean())
    assert model.predict(xt) == pytest.approx(expected, rel=1e-9)


def test_forest_leaves_and_bar(spark):
    df, x, y, _ = _synthetic(spark, n=600)
    forest = mdl.fit_forest(df, mdl.ForestSettings(trees=20, min_rows_per_leaf=50))
    trees = forest.trees
    assert trees.value.shape == (20, 8) and (trees.gain[:, 0] > 0).all()
    assert np.mean((forest.predict(x) - y) ** 2) < np.var(y)
    few = df.limit(80)
    assert len(set(mdl.fit_forest(few, mdl.ForestSettings(trees=3)).predict(x))) == 1


def test_models_survive_storage(spark):
    df, x, _, split = _synthetic(spark, n=200)
    stats = [(r.feature, r.mean, r.std) for r in sp.standardize_train_stats(df).collect()]
    for name, model in {
        "Random Forest": mdl.fit_forest(df, mdl.ForestSettings(trees=5, min_rows_per_leaf=5, min_rows_per_split=10)),
        "Ridge": mdl.fit_ridge(df.where("split = 'train'"), stats),
    }.items():
        again = mdl.from_table(mdl.to_table(spark, name, model))
        assert again.predictors == list(K.PREDICTORS)
        assert (again.predict(x) == model.predict(x)).all()


def test_importances_are_shares_of_the_gain(spark):
    trees = tr.Trees(
        np.array([[0, 1, 0], [2, 0, 1]]), np.zeros((2, 3)), np.array([[4.0, 1.0, 0.0], [2.0, 1.0, 2.0]]), np.zeros((2, 4))
    )
    found = mdl.feature_importances({"Random Forest": mdl.TreeModel(["a", "b", "c"], 0.0, trees), "Ridge": None})
    assert found == [("Random Forest", "a", 0.5), ("Random Forest", "b", 0.3), ("Random Forest", "c", 0.2)]


def constant(value):
    """A model that always predicts the same return."""
    none = np.zeros(1)
    return mdl.LinearModel(["yield_spread"], value, none, none, none)


def test_score_ensemble_and_missing(spark):
    df, _, _, _ = _synthetic(spark, n=20)
    models = {
        "Boosted Depthwise": constant(0.03),
        "Boosted Leafwise": constant(0.06),
        "Random Forest": constant(0.0),
        "Ridge": None,
    }
    row = mdl.score(df, models).first()
    assert row.ensemble == pytest.approx(0.03)
    assert row.ridge is None and row.naive_baseline == 0.0

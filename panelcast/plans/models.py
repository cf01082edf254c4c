"""Model-stage jobs: fit, save, reload, score, evaluate and compare the regressors.

:func:`ensure_models` fits once per store and saves every model with its predictor
order; later jobs in the same store load the saved models, as a staged pipeline reads
the outputs of earlier stages. Saving a model again adds a version, which counts once
it is complete, so readers never meet a half-written model.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import product
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import align
from panelcast.operators import evaluate as ev
from panelcast.operators import models as mdl
from panelcast.operators import split as sp
from panelcast.operators import trees as tr
from panelcast.plans.features import write_feature_table, write_split_table
from panelcast.plans.panel import build_panel
from panelcast.plans.workload import FIRST_DELIVERY, Workload
from panelcast.sources import TableStore

log = logging.getLogger(__name__)

Model = mdl.TreeModel | mdl.LinearModel

MODEL_TABLE = "model_index"
ROUNDS_TABLE = "boosting_rounds"


def stored_panel(wl: Workload) -> DataFrame:
    """The written panel of this store, built and written first if absent."""
    if not wl.has("panel_table"):
        if wl.store.exists(wl.spark, "panel"):
            wl.put("panel", wl.store.read(wl.spark, "panel"))
        else:
            build_panel(wl)
        wl.put("panel_table", wl.get("panel"))
    return wl.get("panel_table")


def stored_features(wl: Workload) -> DataFrame:
    """The written feature table of this store, built from the stored panel if absent."""
    if not wl.has("features_table"):
        stored_panel(wl)
        if wl.store.exists(wl.spark, "features"):
            wl.put("features", wl.store.read(wl.spark, "features"))
        else:
            write_feature_table(wl)
        wl.put("features_table", wl.get("features"))
    return wl.get("features_table")


def stored_splits(wl: Workload) -> DataFrame:
    """The written split table of this store, built from the stored panel if absent."""
    if not wl.has("splits_table"):
        stored_panel(wl)
        if wl.store.exists(wl.spark, "splits"):
            wl.put("splits", wl.store.read(wl.spark, "splits"))
        else:
            write_split_table(wl)
        wl.put(
            "splits_table",
            wl.get("splits").select("instrument_id", "year_month", *K.PREDICTORS, K.LABEL, "split"),
        )
    return wl.get("splits_table")


def save_model(wl: Workload, name: str, model: Model) -> None:
    """Store a model as the current one of its name."""
    wl.store.write_version(mdl.to_table(wl.spark, name, model), f"models/{mdl.PREDICTION_COLUMNS[name]}")


def fit_all(splits: DataFrame, parallelism: int = 4) -> tuple[dict[str, Model], dict[str, mdl.EarlyStop]]:
    """Fit the four models on the pooled train rows of a split table.

    Returns the models, and how boosting went for the two boosted ones.
    """
    train, validation = (splits.where(F.col("split") == name) for name in ("train", "validation"))
    stats = [(r.feature, r.mean, r.std) for r in sp.standardize_train_stats(splits).orderBy("feature_order").collect()]
    # The tree models see the same value ranges, which take a pass over all rows to find.
    edges = tr.range_edges(train, list(K.PREDICTORS))
    # The four fits are independent: submit them together, as MLlib's tuning does with
    # its ``parallelism`` setting. Each boosting round is two small jobs after another,
    # so concurrent fits keep the cluster busy.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        depth_job = pool.submit(mdl.fit_boosted, train, validation, mdl.DEPTHWISE, edges=edges)
        leaf_job = pool.submit(mdl.fit_boosted, train, validation, mdl.LEAFWISE, edges=edges)
        forest_job = pool.submit(mdl.fit_forest, train, edges=edges)
        ridge_job = pool.submit(mdl.fit_ridge, train, stats)
        depth, depth_stop = depth_job.result()
        leaf, leaf_stop = leaf_job.result()
        models = {
            "Boosted Depthwise": depth,
            "Boosted Leafwise": leaf,
            "Random Forest": forest_job.result(),
            "Ridge": ridge_job.result(),
        }
    return models, {"Boosted Depthwise": depth_stop, "Boosted Leafwise": leaf_stop}


def fit_on_store(wl: Workload) -> tuple[dict[str, Model], dict[str, mdl.EarlyStop]]:
    """Fit the four models on this store's splits (see :func:`fit_all`), without saving them."""
    splits = stored_splits(wl).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_all(splits)
    finally:
        splits.unpersist()


def train_models(wl: Workload) -> dict[str, Model]:
    """Fit the four models on this store's splits and save them with their predictor order."""
    models, stops = fit_on_store(wl)
    for name, model in models.items():
        save_model(wl, name, model)
    rounds = [
        (name, i + 1, float(loss) ** 0.5) for name, stop in stops.items() for i, loss in enumerate(stop.losses)
    ]
    spark = wl.spark
    wl.store.write(
        spark.createDataFrame(rounds, "model string, round int, validation_rmse double").coalesce(1),
        ROUNDS_TABLE,
    )
    index = [(name, i + 1, model.predictors) for i, (name, model) in enumerate(models.items())]
    wl.store.write(
        spark.createDataFrame(index, "model string, model_order int, predictors array<string>").coalesce(1),
        MODEL_TABLE,
    )
    wl.put("models", models)
    return models


def load_models(wl: Workload) -> dict[str, Model | None]:
    """Load the current version of every saved model; one that fails to load is ``None``."""
    out: dict[str, Model | None] = {}
    for name in K.FITTED_MODELS:
        try:
            out[name] = mdl.from_table(wl.store.read_version(wl.spark, f"models/{mdl.PREDICTION_COLUMNS[name]}"))
        except Exception as exc:
            log.warning("model %s failed to load: %s", name, exc)
            out[name] = None
    return out


def ensure_models(wl: Workload) -> dict[str, Model | None]:
    """Saved models of this store, trained and saved first if the store has none."""
    if not wl.has("models"):
        if wl.store.exists(wl.spark, MODEL_TABLE):
            wl.put("models", load_models(wl))
        else:
            train_models(wl)
    return wl.get("models")


def scored_splits(wl: Workload) -> DataFrame:
    """Every split row with one prediction column per model, ensemble and naive baseline."""
    return mdl.score(stored_splits(wl), ensure_models(wl))


def model_metrics(wl: Workload) -> DataFrame:
    """Metrics per model and split over the scored split rows (cached: several reports reuse it)."""
    if not wl.has("metrics"):
        long = mdl.to_long(scored_splits(wl).select("instrument_id", "year_month", "split", K.LABEL,
                                                     *mdl.PREDICTION_COLUMNS.values()))
        metrics = ev.evaluate(ev.with_base_price(long, stored_panel(wl)))
        wl.put("metrics", metrics.checkpoint(eager=True))
    return wl.get("metrics")


def _predictions(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wl = Workload(spark, source_dir)
    col = mdl.PREDICTION_COLUMNS[name]
    return scored_splits(wl).select("instrument_id", "year_month", "split", F.col(col).alias("prediction"))


def fit_boosted_depthwise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted returns of the depth-two boosted model for every split row."""
    return _predictions(spark, source_dir, "Boosted Depthwise")


def fit_boosted_leafwise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted returns of the leaf-wise boosted model for every split row."""
    return _predictions(spark, source_dir, "Boosted Leafwise")


def fit_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted returns of the 200-tree random forest for every split row."""
    return _predictions(spark, source_dir, "Random Forest")


def fit_ridge_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted returns of ridge regression on standardized predictors for every split row."""
    return _predictions(spark, source_dir, "Ridge")


def ensemble_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal mean of the three tree models' predicted returns for every split row."""
    return _predictions(spark, source_dir, "Ensemble")


def early_stopping_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE of returns per boosting round of the depth-two model, and the kept round."""
    wl = Workload(spark, source_dir)
    ensure_models(wl)
    rounds = wl.store.read(spark, ROUNDS_TABLE).where(F.col("model") == "Boosted Depthwise")
    # One row per measured round of one model: the window spans at most max_rounds rows.
    first_best = F.min_by("round", F.struct("validation_rmse", "round")).over(Window.partitionBy("model"))
    return rounds.withColumn("__best", first_best).select(
        "round", "validation_rmse", (F.col("round") == F.col("__best")).alias("best")
    )


def train_and_evaluate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save all models, score every split, write the scoreboard and the best model."""
    wl = Workload(spark, source_dir)
    stored_splits(wl)
    train_models(wl)
    metrics = model_metrics(wl)
    wl.store.write(metrics, "scoreboard")
    wl.store.write(ev.rank_models(metrics).where("is_best"), "best_model")
    return wl.store.read(spark, "scoreboard")


def model_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per model with train, validation and test metrics."""
    return ev.scoreboard(model_metrics(Workload(spark, source_dir)))


def rank_models_by_validation_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible models ranked by validation MAE, with the best one marked."""
    return ev.rank_models(model_metrics(Workload(spark, source_dir)))


def skill_vs_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation skill against the naive baseline and overfit gap per model."""
    return ev.skill_vs_baseline(model_metrics(Workload(spark, source_dir)))


SCOREBOARD_KEYS = [
    "train_rmse", "train_mae", "train_r2", "val_rmse", "val_mae", "val_r2", "test_rmse", "test_mae", "test_r2",
]


def export_scoreboard_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoreboard as JSON records (written as JSON lines), rounded to four places."""
    wl = Workload(spark, source_dir)
    recs = ev.records(ev.scoreboard(model_metrics(wl)), SCOREBOARD_KEYS)
    wl.store.write(recs.coalesce(1), "scoreboard_records", fmt="json")
    return wl.store.read(spark, "scoreboard_records", fmt="json").select("model", "record")


def naive_baseline_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-return baseline scores per split."""
    wl = Workload(spark, source_dir)
    return ev.naive_baseline_scores(wl.splits(), wl.panel_input())


def naive_backtest_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test months: actual next-month price against the unchanged price."""
    wl = Workload(spark, source_dir)
    return ev.naive_backtest(wl.splits(), wl.panel_input())


BACKTEST_COLUMNS = ("boosted_depthwise", "boosted_leafwise", "random_forest", "ridge", "ensemble")


def backtest_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test months: actual next-month price and every model's predicted price."""
    wl = Workload(spark, source_dir)
    scored = scored_splits(wl).where(F.col("split") == "test")
    return ev.backtest(scored, stored_panel(wl), BACKTEST_COLUMNS)


def score_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row scored by every saved model, the ensemble and the naive baseline."""
    wl = Workload(spark, source_dir)
    models = load_models(wl) if wl.store.exists(spark, MODEL_TABLE) else ensure_models(wl)
    scored = mdl.score(stored_splits(wl), models)
    return mdl.to_long(scored.select("instrument_id", "year_month", *mdl.PREDICTION_COLUMNS.values())).select(
        "instrument_id", "year_month", "model", "prediction"
    )


def _same_predictions(splits: DataFrame, name: str, a: Model, b: Model) -> bool:
    """True when two models give exactly equal predictions on every split row."""
    col = mdl.PREDICTION_COLUMNS[name]
    left = mdl.score(splits, {name: a}).select("instrument_id", "year_month", F.col(col).alias("__a"))
    right = mdl.score(splits, {name: b}).select("instrument_id", "year_month", F.col(col).alias("__b"))
    same = left.join(right, ["instrument_id", "year_month"], "full_outer").agg(
        F.bool_and(F.coalesce(F.col("__a") == F.col("__b"), F.lit(False))).alias("same")
    )
    return bool(same.first()["same"])


def save_and_reload_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save each model, reload it, and check predictor order and predictions."""
    wl = Workload(spark, source_dir)
    original = train_models(wl)
    reloaded = load_models(wl)
    splits = stored_splits(wl)
    rows = []
    for name in K.FITTED_MODELS:
        a, b = original[name], reloaded[name]
        order = b.predictors if b is not None else []
        same = b is not None and _same_predictions(splits, name, a, b)
        rows.append((name, len(order), order == list(K.PREDICTORS), same))
    return spark.createDataFrame(
        rows, "model string, n_features int, features_match boolean, same_predictions boolean"
    )


def walk_forward(wl: Workload, years: range, parallelism: int = 3) -> DataFrame:
    """Scores of all models on each year, fitted anew on the years before it.

    All fits read one stored feature table; only the split boundaries move.
    """
    features = stored_features(wl).persist(StorageLevel.MEMORY_AND_DISK)
    panel = stored_panel(wl)

    def scored(year: int) -> DataFrame | None:
        splits = sp.split_feature_table(features, sp.rolling_splits(year))
        test = splits.where(F.col("split") == "test")
        if test.isEmpty():
            return None
        models, _ = fit_all(splits)
        rows = mdl.score(test, models).select("instrument_id", "year_month", "split", K.LABEL, *mdl.PREDICTION_COLUMNS.values())
        metrics = ev.evaluate(ev.with_base_price(mdl.to_long(rows), panel))
        return metrics.withColumn("test_year", F.lit(year)).checkpoint()

    try:
        with ThreadPoolExecutor(parallelism) as pool:
            years_found = [found for found in pool.map(scored, years) if found is not None]
    finally:
        features.unpersist()
    if not years_found:
        raise ValueError(f"no feature rows in {years.start} to {years.stop - 1}")
    naive = F.max(F.when(F.col("model") == "Naive Baseline", F.col("mae"))).over(Window.partitionBy("test_year"))
    return (
        reduce(DataFrame.unionByName, years_found)
        .withColumn("beats_naive", F.col("mae") < naive)
        .select("model", "test_year", "n_rows", "rmse", "mae", "r2", "beats_naive")
    )


def walk_forward_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether any model beats the naive baseline steadily, year by year from 2020 to 2025."""
    return walk_forward(Workload(spark, source_dir), range(2020, 2026))


def retrain_and_promote(wl: Workload, refitted: dict[str, Model] | None = None) -> DataFrame:
    """Refit the saved models on this workload's rows, and replace each one that its refit beats.

    Both are scored on the validation rows. One row per model with both figures, the
    naive baseline's, and whether the refit took the saved model's place. Saved models that
    stay are not written again. One that does not load is replaced. ``refitted`` are the
    refits, for callers that have fitted them on these rows already.
    """
    saved = load_models(wl)
    refitted = refitted or fit_on_store(wl)[0]
    validation = stored_splits(wl).where(F.col("split") == "validation")

    def errors(models: dict[str, Model | None]) -> dict[str, tuple[int, float | None]]:
        rows = mdl.score(validation, models).select(
            "instrument_id", "year_month", "split", K.LABEL, *(mdl.PREDICTION_COLUMNS[n] for n in (*models, "Naive Baseline"))
        )
        long = mdl.to_long(rows, names=(*models, "Naive Baseline"))
        return {r.model: (r.n_rows, r.mae) for r in ev.evaluate(ev.with_base_price(long, stored_panel(wl))).collect()}

    before, after = errors(saved), errors(refitted)
    rows = []
    for name in K.FITTED_MODELS:
        count, old = before.get(name, (0, None))
        new = after.get(name, (0, None))[1]
        promoted = new is not None and (old is None or new < old)
        if promoted:
            save_model(wl, name, refitted[name])
        rows.append((name, count, old, new, after.get("Naive Baseline", (0, None))[1], promoted))
    return wl.spark.createDataFrame(
        rows, "model string, n_rows long, stored_mae double, retrained_mae double, naive_mae double, promoted boolean"
    )


def retrain_and_promote_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models saved after the first deliveries, against the same models fitted on all rows."""
    everything = Workload(spark, source_dir)
    models = TableStore(everything.store.path(f"promotions/{uuid4()}"))
    early = everything.loaded_until(FIRST_DELIVERY, models)
    # Neither run's fits need the other's. Boosting is many short jobs, which leave room beside them.
    with ThreadPoolExecutor(2) as pool:
        first, second = pool.submit(train_models, early), pool.submit(fit_on_store, everything)
        first.result()
        refitted, _ = second.result()
    # The job reads the earlier run's models, and its own tables hold all rows.
    later = Workload(spark, source_dir, models)
    later.put("panel_table", stored_panel(everything))
    later.put("splits_table", stored_splits(everything))
    return retrain_and_promote(later, refitted)


def split_errors(rows: DataFrame, models: dict[str, Model | None], panel: DataFrame) -> DataFrame:
    """Metrics per model and split of fitted models, the ensemble and the naive baseline."""
    scored = mdl.score(rows, models).select("instrument_id", "year_month", "split", K.LABEL, *mdl.PREDICTION_COLUMNS.values())
    return ev.evaluate(ev.with_base_price(mdl.to_long(scored), panel))


def mark_genuine(splits: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``genuine``: whether no price behind a row's features and label was filled in.

    These are the prices of the row's month, the next one and the twelve before.
    """
    observed = target.where(~F.col("imputed")).groupBy("instrument_id").agg(
        F.collect_set(align.month_number("year_month")).alias("__observed")
    )
    month = align.month_number("year_month")
    lacking = F.size(F.array_except(F.sequence(month - 12, month + 1), "__observed"))
    return splits.join(observed, "instrument_id", "left").withColumn("genuine", F.coalesce(lacking == 0, F.lit(False))).drop("__observed")


def train_on_observed_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far filled-in prices distort the models: errors on real ones, fitted with and without them."""
    wl = Workload(spark, source_dir)
    rows = mark_genuine(stored_splits(wl), wl.target()).checkpoint()
    genuine = rows.where("genuine")
    panel = stored_panel(wl)
    on_all, _ = fit_all(rows)
    on_genuine, _ = fit_all(genuine)
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("all_rows"))
    first, second = (split_errors(genuine, models, panel) for models in (on_all, on_genuine))
    both = first.select("model", "split", F.col("n_rows").alias("genuine_rows"), F.col("mae").alias("all_mae")).join(
        second.select("model", "split", F.col("mae").alias("genuine_mae")), ["model", "split"]
    )
    return both.join(counts, "split").select(
        "model", "split", "all_rows", "genuine_rows", "all_mae", "genuine_mae",
        (F.col("genuine_mae") < F.col("all_mae")).alias("improved"),
    )


def candidate_fits(splits: DataFrame) -> dict[tuple[str, str], Callable[[], Model]]:
    """The settings to try for each model, in order, and how to fit them on a split table."""
    train, validation = (splits.where(F.col("split") == name) for name in ("train", "validation"))
    stats = [(r.feature, r.mean, r.std) for r in sp.standardize_train_stats(splits).orderBy("feature_order").collect()]
    edges = tr.range_edges(train, list(K.PREDICTORS))
    fits: dict[tuple[str, str], Callable[[], Model]] = {}
    for name, settings in (("Boosted Depthwise", mdl.DEPTHWISE), ("Boosted Leafwise", mdl.LEAFWISE)):
        for depth, rate in product((1, 2, 3), (0.02, 0.1)):
            own = replace(settings, max_depth=depth, step_size=rate)
            fits[name, f"depth={depth} rate={rate}"] = lambda own=own: mdl.fit_boosted(train, validation, own, edges=edges)[0]
    for depth in (3, 6, 9):
        fits["Random Forest", f"depth={depth}"] = lambda depth=depth: mdl.fit_forest(
            train, mdl.ForestSettings(max_depth=depth), edges=edges
        )
    for penalty in (0.1, 1, 10, 100, 1000):
        fits["Ridge", f"penalty={penalty}"] = lambda penalty=penalty: mdl.fit_ridge(train, stats, penalty)
    return fits


def tune(wl: Workload, fits: dict[tuple[str, str], Callable[[], Model]], parallelism: int = 6) -> DataFrame:
    """Fit all candidates, choose each model's best on the validation rows, and store the choice.

    Test errors are only told for the chosen ones, so they don't guide the choice.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        jobs = [pool.submit(fit) for fit in fits.values()]
        models = {f"c{i}": job.result() for i, job in enumerate(jobs)}
    tags = list(models)
    scored = mdl.predict_columns(stored_splits(wl), models).select(
        "instrument_id",
        "year_month",
        "split",
        K.LABEL,
        F.inline(F.array(*(F.struct(F.lit(t).alias("model"), F.col(t).alias("prediction")) for t in tags))),
    )
    errors = ev.evaluate(ev.with_base_price(scored, stored_panel(wl))).collect()
    mae = {(r["model"], r["split"]): r["mae"] for r in errors}
    best: dict[str, tuple[float, int]] = {}
    for i, (name, _) in enumerate(fits):
        found = mae.get((f"c{i}", "validation"))
        best[name] = min(best.get(name, (math.inf, i)), (math.inf if found is None else found, i))
    rows = []
    for i, (name, settings) in enumerate(fits):
        own = {split: mae.get((f"c{i}", split)) for split in ("train", "validation", "test")}
        chosen = best[name][1] == i
        rows.append((name, settings, own["train"], own["validation"], chosen, own["test"] if chosen else None))
    result = wl.spark.createDataFrame(
        rows, "model string, settings string, train_mae double, validation_mae double, chosen boolean, test_mae double"
    )
    wl.store.write(result.where("chosen").select("model", "settings").coalesce(1), "chosen_settings")
    return result


def tune_model_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of candidate settings per model, and what the best ones achieve on the test split."""
    wl = Workload(spark, source_dir)
    splits = stored_splits(wl).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tune(wl, candidate_fits(splits))
    finally:
        splits.unpersist()


def top_feature_importances(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each tree model's ``k`` most important predictors by its own importance measure."""
    return top_importances(Workload(spark, source_dir), k)


def top_importances(wl: Workload, k: int) -> DataFrame:
    rows = mdl.feature_importances(ensure_models(wl))
    imp = wl.spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "model", "rank", "feature", "importance"
    )

"""Regressors of the next-month log return, fitted on rows pooled over instruments.

A fitted model is a small set of arrays with its own predictor order. It predicts whole
batches of rows inside tasks, so all models score a table in one pass, and a forecast
runs through all its months without a Spark step per month. Models are stored as one
row of a table each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.operators import trees as tr

# Prediction column per model name; the tree models and ridge are fitted, the other two derived.
PREDICTION_COLUMNS = {
    "Boosted Depthwise": "boosted_depthwise",
    "Boosted Leafwise": "boosted_leafwise",
    "Random Forest": "random_forest",
    "Ridge": "ridge",
    "Ensemble": "ensemble",
    "Naive Baseline": "naive_baseline",
}


@dataclass
class BoostingSettings:
    """Squared-error boosting with early stopping on validation loss."""

    max_rounds: int = 500
    patience: int = 50
    step_size: float = 0.02
    max_depth: int = 2
    row_fraction: float = 0.6
    feature_fraction: float = 0.6
    min_rows_per_leaf: int = 1
    seed: int = K.SEED


DEPTHWISE = BoostingSettings()
# Grown leaf by leaf to at most seven leaves; at depth two a tree has at most four, so
# the leaf cap never binds. Every row is used; leaves hold at least twenty rows.
LEAFWISE = BoostingSettings(row_fraction=1.0, min_rows_per_leaf=20)


@dataclass
class ForestSettings:
    trees: int = 200
    max_depth: int = 3
    min_rows_per_leaf: int = 50
    min_rows_per_split: int = 100
    seed: int = K.SEED


@dataclass
class EarlyStop:
    """Validation losses per round and the round kept."""

    losses: list[float] = field(default_factory=list)
    measured: int = 0
    best_round: int = 0


@dataclass
class TreeModel:
    """A starting value plus the sum of all trees' values."""

    predictors: list[str]
    start: float
    trees: tr.Trees

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predicted returns of rows whose columns are the predictors in order."""
        return self.start + self.trees.predict(x)


@dataclass
class LinearModel:
    """Slopes on standardized predictors; one without deviation counts as 0."""

    predictors: list[str]
    start: float
    mean: np.ndarray
    deviation: np.ndarray
    slope: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predicted returns of rows whose columns are the predictors in order."""
        flat = self.deviation == 0
        standard = np.where(flat, 0.0, (x - self.mean) / np.where(flat, 1.0, self.deviation))
        return self.start + standard @ self.slope


MODEL_SCHEMA = (
    "model string, kind string, predictors array<string>, start double, "
    "parts map<string, array<array<double>>>"
)


def to_table(spark: SparkSession, name: str, model: TreeModel | LinearModel) -> DataFrame:
    """The model as a table of one row, which :func:`from_table` reads."""
    if isinstance(model, TreeModel):
        parts = {k: getattr(model.trees, k).astype(float).tolist() for k in ("feature", "threshold", "gain", "value")}
        row = (name, "trees", model.predictors, model.start, parts)
    else:
        parts = {k: [getattr(model, k).tolist()] for k in ("mean", "deviation", "slope")}
        row = (name, "linear", model.predictors, model.start, parts)
    return spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1)


def from_table(table: DataFrame) -> TreeModel | LinearModel:
    """The model of a table written by :func:`to_table`."""
    row = table.first()
    parts = {k: np.array(v, float) for k, v in row["parts"].items()}
    if row["kind"] == "linear":
        return LinearModel(row["predictors"], row["start"], *(parts[k][0] for k in ("mean", "deviation", "slope")))
    trees = tr.Trees(parts["feature"].astype(int), parts["threshold"], parts["gain"], parts["value"])
    return TreeModel(row["predictors"], row["start"], trees)


def early_stop_round(losses: list[float], patience: int) -> EarlyStop:
    """Scan per-round losses; stop once ``patience`` rounds bring no new minimum.

    The kept round is the earliest one with the lowest loss among the measured rounds.
    """
    best, best_round, measured = math.inf, 0, 0
    for i, loss in enumerate(losses, start=1):
        measured = i
        if loss < best:
            best, best_round = loss, i
        elif i - best_round >= patience:
            break
    return EarlyStop(losses=list(losses[:measured]), measured=measured, best_round=best_round)


def fit_boosted(
    train: DataFrame,
    validation: DataFrame,
    settings: BoostingSettings,
    predictors=K.PREDICTORS,
    edges: list[np.ndarray] | None = None,
) -> tuple[TreeModel, EarlyStop]:
    """Boost trees on the train rows until the validation rows stop gaining; keep the best round."""
    both = train.select(*predictors, K.LABEL, F.lit(False).alias("held_out")).unionByName(
        validation.select(*predictors, K.LABEL, F.lit(True).alias("held_out"))
    )
    start, trees, losses = tr.fit_boosting(
        both,
        list(predictors),
        K.LABEL,
        "held_out",
        tr.Growth(settings.max_depth, settings.min_rows_per_leaf),
        settings.max_rounds,
        settings.patience,
        settings.step_size,
        settings.row_fraction,
        settings.feature_fraction,
        settings.seed,
        edges,
    )
    stop = early_stop_round(losses, settings.patience)
    return TreeModel(list(predictors), start, trees.first(stop.best_round)), stop


def fit_forest(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    predictors=K.PREDICTORS,
    edges: list[np.ndarray] | None = None,
) -> TreeModel:
    """Random forest: bootstrap rows, every predictor at each split, mean of the trees."""
    growth = tr.Growth(settings.max_depth, settings.min_rows_per_leaf, settings.min_rows_per_split)
    trees = tr.fit_forest(train, list(predictors), K.LABEL, growth, settings.trees, settings.seed, edges)
    return TreeModel(list(predictors), 0.0, trees)


def standardize_statement(stats: list[tuple[str, float | None, float | None]]) -> str:
    """A SQL projection adding ``__z_<x>`` = (x - mean) / std, or 0 where std is 0."""
    parts = []
    for name, mean, std in stats:
        if std is None or std == 0 or mean is None:
            parts.append(f"CAST(0.0 AS DOUBLE) AS __z_{name}")
        else:
            parts.append(f"(`{name}` - ({mean!r})) / ({std!r}) AS __z_{name}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_ridge(
    train: DataFrame,
    stats: list[tuple[str, float | None, float | None]],
    alpha: float = 10.0,
    predictors=K.PREDICTORS,
) -> LinearModel:
    """Ridge regression with intercept on train-standardized predictors.

    Minimizes ``sum of squared errors + alpha * sum of squared slopes``. MLlib's normal
    solver minimizes ``SSE / (2n) + regParam / 2 * |w|^2`` after scaling the label by
    its population deviation, so ``regParam = alpha * std_pop(y) / n`` gives that
    objective; the intercept is not penalized.
    """
    label_stats = train.agg(F.count(K.LABEL).alias("n"), F.stddev_pop(K.LABEL).alias("sy")).first()
    n, sy = label_stats["n"], label_stats["sy"] or 0.0
    reg = alpha * sy / n if n else 0.0
    z_cols = [f"__z_{p}" for p in predictors]
    stages = [
        SQLTransformer(statement=standardize_statement(stats)),
        VectorAssembler(inputCols=z_cols, outputCol="__x", handleInvalid="keep"),
        LinearRegression(
            featuresCol="__x",
            labelCol=K.LABEL,
            regParam=reg,
            elasticNetParam=0.0,
            solver="normal",
            standardization=False,
            fitIntercept=True,
        ),
    ]
    fitted = Pipeline(stages=stages).fit(train).stages[-1]
    known = {name: (mean or 0.0, std or 0.0) for name, mean, std in stats}
    mean, deviation = (np.array([known[p][i] for p in predictors]) for i in (0, 1))
    return LinearModel(list(predictors), fitted.intercept, mean, deviation, fitted.coefficients.toArray())


def predict_columns(df: DataFrame, models: dict[str, TreeModel | LinearModel]) -> DataFrame:
    """Add the predictions of each model in a column of its key; all models see a row together."""
    if not models:
        return df
    predictors = list(dict.fromkeys(p for model in models.values() for p in model.predictors))
    shared = df.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(", ".join(f"`{tag}` double" for tag in models))
    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({tag: m.predict(rows[m.predictors].to_numpy(float)) for tag, m in shared.value.items()})

    return df.withColumn("__found", predict(F.struct(*predictors))).select(*df.columns, "__found.*")


def score(df: DataFrame, models: dict[str, TreeModel | LinearModel | None]) -> DataFrame:
    """Add one prediction column per model (named by :data:`PREDICTION_COLUMNS`).

    A model that is ``None`` (absent or failed to load) gives a null column. The ensemble
    is the equal mean of the three tree models' returns, null if any is missing; the
    naive baseline predicts 0.
    """
    out = predict_columns(df, {PREDICTION_COLUMNS[name]: model for name, model in models.items() if model is not None})
    out = out.withColumns(
        {PREDICTION_COLUMNS[name]: F.lit(None).cast("double") for name, model in models.items() if model is None}
    )
    trees = [PREDICTION_COLUMNS[n] for n in K.TREE_MODELS]
    if all(t in out.columns for t in trees):
        out = out.withColumn("ensemble", sum(F.col(t) for t in trees) / F.lit(3.0))
    return out.withColumn("naive_baseline", F.lit(0.0))


def to_long(scored: DataFrame, keys=("instrument_id", "year_month", "split"), names=K.MODEL_NAMES) -> DataFrame:
    """One row per input row and model: ``(keys..., model, prediction)``."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("model"), F.col(PREDICTION_COLUMNS[n]).alias("prediction")) for n in names]
    )
    rest = [c for c in scored.columns if c not in {PREDICTION_COLUMNS[n] for n in names}]
    return scored.select(*rest, F.inline(pairs))


def feature_importances(models: dict[str, TreeModel | LinearModel | None]) -> list[tuple[str, str, float]]:
    """``(model, predictor, importance)`` of each tree model: its share of the error that splits removed."""
    rows = []
    for name in K.TREE_MODELS:
        model = models.get(name)
        if model is not None:
            gains = np.bincount(model.trees.feature.ravel(), model.trees.gain.ravel(), len(model.predictors))
            rows += [(name, p, float(g)) for p, g in zip(model.predictors, gains / (gains.sum() or 1.0))]
    return rows

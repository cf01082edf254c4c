"""Model evaluation: price errors, return fit, scoreboard, ranking, skill and backtests.

Metrics are one grouped aggregation over the long predictions table keyed by
``(model, split)``; R2 is on returns, RMSE and MAE on prices rebuilt from the base
price of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.functions import round_or_null, to_price

SPLIT_PREFIX = (("train", "train"), ("validation", "val"), ("test", "test"))


def model_order(col: str = "model", names=K.MODEL_NAMES) -> F.Column:
    """Position of a model name in report order (unknown names last)."""
    expr = F.lit(len(names))
    for i, n in reversed(list(enumerate(names))):
        expr = F.when(F.col(col) == n, F.lit(i)).otherwise(expr)
    return expr


def with_base_price(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Attach the month's panel price as ``base_price`` (left join on instrument and month)."""
    base = panel.select("instrument_id", "year_month", F.col(K.TARGET).alias("base_price"))
    return rows.join(base, ["instrument_id", "year_month"], "left")


def evaluate(long_predictions: DataFrame) -> DataFrame:
    """Per model and split: rows, price RMSE and MAE, and R2 on returns.

    Input rows carry ``model, split, prediction, gold_return_next, base_price``.
    A null prediction gives null metrics for that model.
    """
    y, yhat, b = F.col(K.LABEL), F.col("prediction"), F.col("base_price")
    err = to_price(b, y) - to_price(b, yhat)
    ret_err = y - yhat
    return long_predictions.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(ret_err * ret_err), F.when(F.var_pop(y) > 0, F.var_pop(y)))).alias("r2"),
        F.count(yhat).alias("__scored"),
    ).select(
        "model",
        "split",
        "n_rows",
        *[F.when(F.col("__scored") == F.col("n_rows"), F.col(c)).alias(c) for c in ("rmse", "mae", "r2")],
    )


def naive_rows(splits: DataFrame, panel: DataFrame) -> DataFrame:
    """The zero-return baseline's predictions for every split row, with base prices."""
    rows = splits.select("instrument_id", "year_month", "split", K.LABEL).withColumns(
        {"model": F.lit("Naive Baseline"), "prediction": F.lit(0.0)}
    )
    return with_base_price(rows, panel)


def naive_baseline_scores(splits: DataFrame, panel: DataFrame) -> DataFrame:
    """Scores of the zero-return baseline per split, pooled over instruments."""
    return evaluate(naive_rows(splits, panel)).select("model", "split", "n_rows", "rmse", "mae", "r2")


def next_month(col: str = "year_month") -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(col), F.lit("-01"))), 1), "yyyy-MM")


def naive_backtest(splits: DataFrame, panel: DataFrame) -> DataFrame:
    """Test months: actual next-month price against the unchanged price."""
    test = with_base_price(splits.where(F.col("split") == "test"), panel)
    actual = to_price("base_price", K.LABEL)
    return test.select(
        "instrument_id",
        "year_month",
        next_month().alias("target_month"),
        actual.alias("actual"),
        F.col("base_price").alias("predicted"),
        (actual - F.col("base_price")).alias("error"),
    )


def backtest(scored_test: DataFrame, panel: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Test months: actual next-month price and each model's predicted price, unclipped."""
    based = with_base_price(scored_test, panel)
    return based.select(
        "instrument_id",
        "year_month",
        next_month().alias("target_month"),
        to_price("base_price", K.LABEL).alias("actual"),
        *[to_price("base_price", c).alias(c) for c in columns],
    )


def scoreboard(metrics: DataFrame) -> DataFrame:
    """One row per model: train, validation and test metrics, plus validation R2 shown floored at 0."""
    wide = metrics.groupBy("model").pivot("split", [s for s, _ in SPLIT_PREFIX]).agg(
        F.first("rmse").alias("rmse"), F.first("mae").alias("mae"), F.first("r2").alias("r2")
    )
    cols = []
    for split, prefix in SPLIT_PREFIX:
        for m in ("rmse", "mae", "r2"):
            cols.append(F.col(f"{split}_{m}").alias(f"{prefix}_{m}"))
    out = wide.select("model", *cols)
    out = out.withColumn("val_r2_shown", F.greatest(F.coalesce(F.col("val_r2"), F.lit(0.0)), F.lit(0.0)))
    return out.orderBy(model_order())


def rank_models(metrics: DataFrame, eligible=K.ELIGIBLE_MODELS) -> DataFrame:
    """Rank eligible models by validation MAE, ties in listed order; mark the best."""
    val = metrics.where((F.col("split") == "validation") & F.col("model").isin(*eligible))
    w = Window.orderBy(F.col("mae").asc_nulls_last(), model_order("model", eligible))
    return val.select(
        "model",
        F.row_number().over(w).alias("rank"),
        F.col("mae").alias("val_mae"),
        F.col("rmse").alias("val_rmse"),
        F.col("r2").alias("val_r2"),
    ).select("model", "rank", (F.col("rank") == 1).alias("is_best"), "val_mae", "val_rmse", "val_r2")


def skill_vs_baseline(metrics: DataFrame) -> DataFrame:
    """Validation MAE skill against the naive baseline and the validation-minus-train gap.

    The metrics table holds one row per model and split, so the naive figure is taken
    by a window over the per-model rows (as many rows as there are models).
    """
    per_model = metrics.groupBy("model").agg(
        F.max(F.when(F.col("split") == "validation", F.col("mae"))).alias("val_mae"),
        F.max(F.when(F.col("split") == "train", F.col("mae"))).alias("train_mae"),
    )
    all_models = Window.partitionBy(F.lit(0))
    naive = F.max(F.when(F.col("model") == "Naive Baseline", F.col("val_mae"))).over(all_models)
    skill = F.lit(100.0) * F.try_divide(F.col("naive_mae") - F.col("val_mae"), F.col("naive_mae"))
    return (
        per_model.withColumn("naive_mae", naive)
        .where(F.col("model") != "Naive Baseline")
        .select(
            "model",
            skill.alias("skill_pct"),
            (skill > 0).alias("improves"),
            F.when(F.col("model") != "Ensemble", F.col("val_mae") - F.col("train_mae")).alias("overfit_gap"),
        )
        .orderBy(model_order())
    )


def records(board: DataFrame, keys: list[str]) -> DataFrame:
    """One JSON record per scoreboard row: model name and metrics rounded half-even to 4 places.

    NaN and null are written as null; keys keep the scoreboard's order.
    """
    fields = [F.col("model").alias("model")] + [round_or_null(k, 4).alias(k) for k in keys]
    return board.select(
        "model", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record")
    )

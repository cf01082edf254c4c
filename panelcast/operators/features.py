"""Feature windows over the monthly panel, per instrument.

Offsets count an instrument's panel rows in month order (the panel is dense after
calendar completion, but sparse-row removal may leave gaps; rows, not calendar
months, are what the features count). Every feature here shares one window spec,
so a whole feature table costs a single exchange and sort on the instrument key,
and each partition holds at most one row per month of the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast import constants as K
from panelcast.functions import log_ratio, pct_change, safe_log

P = K.TARGET


def series_window(keys=("instrument_id",), order: str = "year_month") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def _trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def lagged(col: str, n: int = 1, w: WindowSpec | None = None) -> Column:
    return F.lag(col, n).over(w or series_window())


def log_return(col: str, n: int, w: WindowSpec | None = None) -> Column:
    """``ln p - ln p`` ``n`` rows earlier; null without that row or for a non-positive price."""
    return log_ratio(col, lagged(col, n, w))


def year_over_year(col: str, n: int = 12, w: WindowSpec | None = None) -> Column:
    """Percentage change from ``n`` rows earlier; null without it or if it is zero."""
    return pct_change(col, lagged(col, n, w))


def _cpi_yoy(w: WindowSpec) -> Column:
    return year_over_year("cpi", 12, w)


def log_returns(panel: DataFrame) -> DataFrame:
    """One-, three-, six- and twelve-month log returns of the target price."""
    w = series_window()
    return panel.select(
        "instrument_id",
        "year_month",
        *[log_return(P, k, w).alias(f"gold_return_{k}m") for k in (1, 3, 6, 12)],
    )


def _volatility(ret: str, w: WindowSpec, n: int = 3, min_periods: int = 2) -> Column:
    frame = _trailing(w, n)
    return F.when(F.count(ret).over(frame) >= min_periods, F.stddev_samp(ret).over(frame))


def rolling_volatility(panel: DataFrame) -> DataFrame:
    """Sample deviation of the non-null one-month returns of this and the two previous rows."""
    w = series_window()
    with_ret = panel.withColumn("gold_return_1m", log_return(P, 1, w))
    return with_ret.select(
        "instrument_id", "year_month", _volatility("gold_return_1m", w).alias("gold_volatility_3m")
    )


def moving_average_ratio(panel: DataFrame) -> DataFrame:
    """Mean price of this and up to two previous rows, and that mean divided by the price."""
    w = series_window()
    ma = F.avg(P).over(_trailing(w, 3))
    return panel.withColumn("gold_ma3", ma).select(
        "instrument_id",
        "year_month",
        "gold_ma3",
        F.try_divide(F.col("gold_ma3"), F.col(P)).alias("gold_ma3_ratio"),
    )


def next_month_label(panel: DataFrame) -> DataFrame:
    """The label: log return from this row's price to the next row's."""
    w = series_window()
    return panel.select(
        "instrument_id", "year_month", log_ratio(F.lead(P).over(w), P).alias(K.LABEL)
    )


def lagged_macro_features(panel: DataFrame) -> DataFrame:
    """Previous-row policy rate, inflation (12-row CPI change) and real rate."""
    w = series_window()
    step = panel.withColumn("cpi_yoy", _cpi_yoy(w)).withColumn(
        "real_rate", F.col("fedfunds") - F.col("cpi_yoy")
    )
    return step.select(
        "instrument_id",
        "year_month",
        lagged("fedfunds", 1, w).alias("fedfunds_lag1"),
        lagged("cpi_yoy", 1, w).alias("cpi_yoy_lag1"),
        lagged("real_rate", 1, w).alias("real_rate_lag1"),
    )


def year_over_year_change(panel: DataFrame) -> DataFrame:
    """Twelve-row percentage changes of consumer prices and of the target price."""
    w = series_window()
    return panel.select(
        "instrument_id",
        "year_month",
        _cpi_yoy(w).alias("cpi_yoy"),
        year_over_year(P, 12, w).alias("gold_yoy"),
    )


def monthly_change(panel: DataFrame) -> DataFrame:
    """Absolute and percentage change of the target price from the previous row."""
    w = series_window()
    prev = lagged(P, 1, w)
    return panel.select(
        "instrument_id",
        "year_month",
        F.abs(F.col(P) - prev).alias("abs_change"),
        pct_change(P, prev).alias("pct_change"),
    )


def rate_spreads(panel: DataFrame) -> DataFrame:
    """Real rate (policy rate minus inflation) and yield spread (10-year minus policy rate)."""
    w = series_window()
    return panel.select(
        "instrument_id",
        "year_month",
        (F.col("fedfunds") - _cpi_yoy(w)).alias("real_rate"),
        (F.col("treasury_10y") - F.col("fedfunds")).alias("yield_spread"),
    )


def trailing_price_history(panel: DataFrame, n: int = 13) -> DataFrame:
    """Non-null prices of this row and the ``n - 1`` previous rows, oldest first."""
    w = series_window()
    history = F.collect_list(P).over(_trailing(w, n))
    return panel.select("instrument_id", "year_month", history.alias("history")).withColumn(
        "n_prices", F.size("history")
    )


def _array_mean(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)


def _array_stddev_samp(a: Column) -> Column:
    mean = _array_mean(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(F.try_divide(ss, F.size(a) - 1))


def price_features_from_history(history: Column | str, default_vol: float = 0.02) -> dict[str, Column]:
    """The six price features from an array of prices, oldest first.

    A lag longer than the history falls back to the next shorter one (12 to 6 to 3
    to 1 to none); the moving average uses the last up to three prices; volatility
    is the sample deviation of the last three one-step log returns (two with three
    prices) and ``default_vol`` with fewer than three prices.
    """
    h = F.col(history) if isinstance(history, str) else history
    n = F.size(h)
    c = F.element_at(h, -1)
    prev1 = F.when(n >= 2, F.element_at(h, -2)).otherwise(c)
    prev3 = F.when(n >= 4, F.element_at(h, -4)).otherwise(prev1)
    prev6 = F.when(n >= 7, F.element_at(h, -7)).otherwise(prev3)
    prev12 = F.when(n >= 13, F.element_at(h, -13)).otherwise(prev6)
    last3 = F.slice(h, F.greatest(n - 2, F.lit(1)), 3)
    first_ret = F.greatest(n - 2, F.lit(2))
    rets = F.transform(
        F.sequence(first_ret, n),
        lambda i: safe_log(F.element_at(h, i)) - safe_log(F.element_at(h, i - 1)),
    )
    vol = F.when(n >= 3, _array_stddev_samp(rets)).otherwise(F.lit(default_vol))
    return {
        "gold_return_1m": log_ratio(c, prev1),
        "gold_return_3m": log_ratio(c, prev3),
        "gold_return_6m": log_ratio(c, prev6),
        "gold_return_12m": log_ratio(c, prev12),
        "gold_ma3_ratio": F.try_divide(_array_mean(last3), c),
        "gold_volatility_3m": vol,
    }


def history_features(histories: DataFrame, history: str = "history") -> DataFrame:
    """Price features of each row's trailing history (see :func:`price_features_from_history`).

    An empty history is an error.
    """
    checked = F.when(
        F.size(history) < 1, F.raise_error(F.lit("price history is empty"))
    ).otherwise(F.col(history))
    feats = price_features_from_history(checked)
    return histories.select(
        "instrument_id", "year_month", *[v.alias(k) for k, v in feats.items()]
    )


def feature_columns(w: WindowSpec) -> list[tuple[str, Column]]:
    """The eleven predictors and the label as (name, Column), in dependency order."""
    return [
        ("gold_return_1m", log_return(P, 1, w)),
        ("gold_return_3m", log_return(P, 3, w)),
        ("gold_return_6m", log_return(P, 6, w)),
        ("gold_return_12m", log_return(P, 12, w)),
        ("gold_ma3_ratio", F.try_divide(F.avg(P).over(_trailing(w, 3)), F.col(P))),
        ("cpi_yoy", _cpi_yoy(w)),
        ("real_rate", F.col("fedfunds") - F.col("cpi_yoy")),
        ("yield_spread", F.col("treasury_10y") - F.col("fedfunds")),
        (K.LABEL, log_ratio(F.lead(P).over(w), P)),
    ]


def build_feature_table(panel: DataFrame) -> DataFrame:
    """The eleven stationary predictors and the next-month label, per instrument.

    Rows with any null among the twelve value columns are dropped, so warm-up
    months and each instrument's last month disappear.
    """
    w = series_window()
    df = panel
    for name, col in feature_columns(w):
        df = df.withColumn(name, col)
    df = df.withColumns(
        {
            "gold_volatility_3m": _volatility("gold_return_1m", w),
            "real_rate_lag1": F.lag("real_rate").over(w),
            "fedfunds_lag1": F.lag("fedfunds").over(w),
            "cpi_yoy_lag1": F.lag("cpi_yoy").over(w),
        }
    )
    cols = list(K.PREDICTORS) + [K.LABEL]
    return df.select("instrument_id", "year_month", *cols).dropna("any", subset=cols)

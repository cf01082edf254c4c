"""Feature-stage jobs over the panel: returns, volatility, ratios, macro lags, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast import constants as K
from panelcast.operators import features as feat
from panelcast.operators import profile, split
from panelcast.plans.workload import Workload


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).panel_input()


def log_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-, three-, six- and twelve-month log returns per instrument."""
    return feat.log_returns(_panel(spark, source_dir))


def rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month rolling sample volatility of one-month log returns."""
    return feat.rolling_volatility(_panel(spark, source_dir))


def moving_average_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month moving average of the price and its ratio to the price."""
    return feat.moving_average_ratio(_panel(spark, source_dir))


def next_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log return from this month's price to the next month's."""
    return feat.next_month_label(_panel(spark, source_dir))


def lagged_macro_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous-month policy rate, inflation and real rate."""
    return feat.lagged_macro_features(_panel(spark, source_dir))


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month percentage changes of consumer prices and of the target price."""
    return feat.year_over_year_change(_panel(spark, source_dir))


def monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absolute and percentage month-over-month price change."""
    return feat.monthly_change(_panel(spark, source_dir))


def rate_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real interest rate and long-minus-short yield spread."""
    return feat.rate_spreads(_panel(spark, source_dir))


def trailing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null prices of the last thirteen panel rows, oldest first."""
    return feat.trailing_price_history(_panel(spark, source_dir))


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six price features derived from each row's trailing price history."""
    return feat.history_features(feat.trailing_price_history(_panel(spark, source_dir)))


def write_feature_table(wl: Workload) -> DataFrame:
    """Build the feature table from the panel and replace the stored ``features`` table."""
    wl.store.write(wl.features(), "features")
    stored = wl.store.read(wl.spark, "features")
    wl.put("features", stored)
    return stored


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven predictors and the label per instrument and month (written)."""
    return write_feature_table(Workload(spark, source_dir))


def write_split_table(wl: Workload) -> DataFrame:
    """Tag feature rows by split, write them partitioned by split, and save the predictor order."""
    predictors = split.check_predictors()
    tagged = split.split_feature_table(wl.features())
    wl.store.write(tagged, "splits", partition_by=["split"])
    order = wl.spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(predictors)], "feature_order int, feature string"
    )
    wl.store.write(order.coalesce(1), "predictor_order")
    stored = wl.store.read(wl.spark, "splits")
    wl.put("splits", stored)
    return stored.select("instrument_id", "year_month", *K.PREDICTORS, K.LABEL, "split")


def split_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows tagged train, validation or test (written, partitioned by split)."""
    return write_split_table(Workload(spark, source_dir))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, instruments, month range and base price range per split."""
    wl = Workload(spark, source_dir)
    return profile.split_summary(wl.splits(), wl.panel_input())


def standardize_train_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train-split mean and population deviation of every predictor."""
    return split.standardize_train_stats(Workload(spark, source_dir).splits())

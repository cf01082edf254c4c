"""Column-level helpers for delivered files whose headers vary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first candidate header present in ``df``; raises if none is."""
    for name in candidates:
        if name in df.columns:
            return name
    raise KeyError(f"none of the columns {list(candidates)} is present; have {df.columns}")


def select_rename(df: DataFrame, mapping: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Keep and rename columns: ``{new_name: old_name or [candidate old names]}``."""
    cols = []
    for new, old in mapping.items():
        source = old if isinstance(old, str) else resolve_column(df, old)
        cols.append(F.col(f"`{source}`").alias(new))
    return df.select(*cols)


def ensure_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Derive each named column only where ``df`` does not already carry it."""
    missing = {name: expr for name, expr in exprs.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def earliest_periods(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """The first ``n`` rows of each series in ``order`` (a per-series head)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop("__rank")

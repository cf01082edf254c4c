"""Gap filling over ordered series: forward, backward and linear interpolation.

All fills are window functions partitioned by the series key. Frames always run from
the partition start to the current row; a backward fill uses the same frame over the
reversed order, which keeps every window linear in the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def past(keys: Sequence[str], order: str) -> WindowSpec:
    """Rows from the start of the series up to the current row, ascending order."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def future(keys: Sequence[str], order: str) -> WindowSpec:
    """Rows from the end of the series back to the current row (reversed order)."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_fill(col: str, keys: Sequence[str], order: str) -> Column:
    """The last non-null value at or before each row."""
    return F.last(col, ignorenulls=True).over(past(keys, order))


def backward_fill(col: str, keys: Sequence[str], order: str) -> Column:
    """The first non-null value at or after each row."""
    return F.last(col, ignorenulls=True).over(future(keys, order))


def gap_fills(keys: Sequence[str], order: str, cols: Sequence[str], prefer: str = "forward") -> dict[str, Column]:
    """The filled columns of :func:`fill_gaps` by name. Taken together, they share two sorts of the rows."""
    if prefer not in ("forward", "backward"):
        raise ValueError(f"prefer must be 'forward' or 'backward', not {prefer!r}")
    filled = {}
    for c in cols:
        fwd, bwd = forward_fill(c, keys, order), backward_fill(c, keys, order)
        first, second = (fwd, bwd) if prefer == "forward" else (bwd, fwd)
        filled[c] = F.coalesce(F.col(c), first, second)
    return filled


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefer: str = "forward",
) -> DataFrame:
    """Fill nulls of ``cols``: ``prefer="forward"`` takes the previous value, then the next;
    ``prefer="backward"`` takes the next value, then the previous. A column null for a
    whole series stays null; filling twice changes nothing.
    """
    return df.withColumns(gap_fills(keys, order, cols, prefer))


def interpolate_linear(
    df: DataFrame, keys: Sequence[str], order: str, col: str, out: str | None = None
) -> DataFrame:
    """Fill nulls of ``col`` by straight lines between neighbours, by row position.

    Rows of a series are numbered 1, 2, ... in ``order``; a null row takes the value on
    the line between the nearest non-null rows before and after it. Nulls before the
    first or after the last non-null row take the nearest non-null value.
    """
    out = out or col
    pos = "__pos"
    numbered = df.withColumn(
        pos, F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).asc()))
    )
    point = F.when(F.col(col).isNotNull(), F.struct(F.col(pos).alias("i"), F.col(col).alias("v")))
    prev = F.last(point, ignorenulls=True).over(past(keys, order))
    nxt = F.last(point, ignorenulls=True).over(future(keys, order))
    with_neighbours = numbered.withColumn("__prev", prev).withColumn("__next", nxt)
    p, n = F.col("__prev"), F.col("__next")
    line = p["v"] + F.try_divide((n["v"] - p["v"]) * (F.col(pos) - p["i"]), n["i"] - p["i"])
    return with_neighbours.withColumn(
        out, F.coalesce(F.col(col), line, p["v"], n["v"])
    ).drop(pos, "__prev", "__next")

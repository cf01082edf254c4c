"""Remove passages of lines that occurred before, anywhere in the corpus.

A passage is a window of consecutive lines that are not blank. Windows overlap, so a
longer repeated passage is a run of repeated windows, and their covered lines merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _windows(text: Column, size: int) -> Column:
    """Array of ``(key, check, first, last)`` for each window of a text.

    ``key`` and ``check`` are independent hashes of its lines, without outer white
    space; ``first`` and ``last`` are line positions.
    """
    lines = F.filter(
        F.transform(
            F.split(text, "\n"),
            lambda line, at: F.struct(
                at.alias("at"),
                F.length(F.btrim(line, F.lit(" \t\r"))).alias("length"),
                F.xxhash64(F.btrim(line, F.lit(" \t\r"))).alias("a"),
                F.hash(F.btrim(line, F.lit(" \t\r"))).alias("b"),
            ),
        ),
        lambda line: line["length"] > 0,
    )

    def window(lines: Column) -> Column:
        def at(i: Column, k: int) -> Column:
            return F.get(lines, i + F.lit(k))

        return F.when(
            F.size(lines) >= size,
            F.transform(
                F.sequence(F.lit(0), F.size(lines) - F.lit(size)),
                lambda i: F.struct(
                    F.xxhash64(*(at(i, k)["a"] for k in range(size))).alias("key"),
                    F.hash(*(at(i, k)["b"] for k in range(size))).alias("check"),
                    at(i, 0)["at"].alias("first"),
                    at(i, size - 1)["at"].alias("last"),
                ),
            ),
        )

    return F.get(F.transform(F.array(lines), window), F.lit(0))


def repeated_lines(documents: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Line positions to remove: ``(doc_id, text_key, covered)``, for texts that have any.

    The first occurrence of a window is the one with the smallest ``doc_id`` (null
    first), then text hash, then position. All others are covered.
    """
    windows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.explode(_windows(F.col("text"), size)).alias("w")
    ).select("doc_id", "text_key", "w.*")
    where = F.struct("doc_id", "text_key", "first")
    repeated = (
        windows.groupBy("key", "check")
        .agg(F.min(where).alias("origin"), F.max(where).alias("latest"))
        .where("origin != latest")
        .drop("latest")
    )
    return (
        windows.join(repeated, ["key", "check"])
        .where(where != F.col("origin"))
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("covered"))
    )


def drop_repeated_lines(documents: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Return the documents with the lines of every later occurrence removed.

    All columns stay; only ``text`` changes, to the empty string where no line is
    left. Texts with fewer than ``size`` lines that are not blank have no window and
    stay as they are, like null texts. Rows with the same id and text count as one
    document and keep the same lines. Of each line removed, an equal one stays.
    """
    covered = repeated_lines(documents, size).select(
        F.col("doc_id").alias("covered_id"), F.col("text_key").alias("covered_key"), "covered"
    )
    whole = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("row"),
        F.xxhash64("text").alias("row_key"),
    )
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.get(
            F.transform(
                F.array(F.struct(lines.alias("lines"), kept.alias("kept"))),
                lambda x: F.array_join(F.transform(x["kept"], lambda i: F.get(x["lines"], i)), "\n"),
            ),
            F.lit(0),
        )
    )
    return whole.join(
        covered.hint("shuffle_hash"),
        F.col("row.doc_id").eqNullSafe(F.col("covered_id")) & (F.col("row_key") == F.col("covered_key")),
        "left",
    ).select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))

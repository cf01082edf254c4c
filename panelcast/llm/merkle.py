"""Manifest of a dataset as hash trees, kept as a log of nodes in the order they complete.

Leaves are digests of rows, in a fixed order within each tree. Eight neighbours make a
node of the next level, until one is left, the root. A builder takes an aligned block
of leaves and appends every node to its log as soon as the node is complete. Where a
node stands in that log follows from the sizes of the subtrees before it, so a proof
reads the neighbours it needs by position, without any search. The roots of the blocks
are the leaves of the next round, so no builder ever holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
# Levels that one builder climbs, and the leaves below them.
LEVELS = 3
BLOCK = FANOUT**LEVELS


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, or ``-`` if it is null."""

    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """Nodes above ``leaves``, and these themselves, in the order in which they complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        append(level + 1, sha256("".join(children).encode()).hexdigest())

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, index, leaves, ceil=lambda a, b: (a + b - 1) // b, floor=lambda a, b: a // b, least=min):
    """Place in a block's log of the node with this index in its level.

    Before it come the nodes at its level or below that end no later than it does, and
    the higher ones over the subtrees before it. Works on numbers and, with the
    functions given, on columns.
    """
    first = index * FANOUT**level
    end = least(first + FANOUT**level, leaves)
    below = sum(ceil(end, FANOUT**m) for m in range(level + 1))
    above = sum(floor(first, FANOUT**m) for m in range(level + 1, LEVELS + 1))
    return below + above - 1


def _position(level: int, index: Column, leaves: Column) -> Column:
    def floor(a: Column, b: int) -> Column:
        return F.floor(a / b).cast("int")

    return log_position(level, index, leaves, lambda a, b: floor(a + F.lit(b - 1), b), floor, F.least)


def _steps(at: str) -> Column:
    """Per level, the joined digests before and after the branch of leaf ``at`` in its run."""
    log, place, leaves = F.col("log"), F.col(at), F.col("leaves")

    def step(level: int) -> Column:
        node = F.floor(place / FANOUT**level).cast("int")
        first = node - node % FANOUT
        count = F.floor((leaves + F.lit(FANOUT**level - 1)) / FANOUT**level).cast("int")

        def joined(a: Column, b: Column) -> Column:
            nodes = F.transform(F.sequence(a, b), lambda i: F.get(log, _position(level, i, leaves)))
            return F.when(a <= b, F.array_join(nodes, "")).otherwise(F.lit(""))

        return F.struct(
            joined(first, node - F.lit(1)).alias("before"),
            joined(node + F.lit(1), F.least(first + F.lit(FANOUT), count) - F.lit(1)).alias("after"),
        )

    return F.slice(F.array(*map(step, range(LEVELS))), F.lit(1), F.col("levels"))


def _levels(size: Column) -> Column:
    """Levels that a builder climbs in a tree with ``size`` nodes at the bottom."""
    return sum(((size > FANOUT**m).cast("int") for m in range(LEVELS)), F.lit(0))


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted across the cluster, and counted per sorted part, so that no task
    ever holds a whole tree.
    """
    ends = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    sorted_ = (
        leaves.repartitionByRange(*ends)
        .sortWithinPartitions(*ends)
        .withColumn("at", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("at", 33)
    parts = sorted_.groupBy(F.col("tree").alias("own"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count("*").alias("rows")
    )
    before = Window.partitionBy("own").orderBy("part")
    parts = parts.select(
        "own",
        "part",
        (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("own")).alias("size"),
    )
    return (
        sorted_.join(parts, F.col("tree").eqNullSafe(F.col("own")) & (part == F.col("part")))
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("own", "part", "shift", "at")
    )


def build_log(numbered: DataFrame) -> list[DataFrame]:
    """The blocks of every round, lowest first: ``(tree, block, size, leaves, levels, log)``.

    ``numbered`` has the ``tree``, ``place``, ``size`` and ``leaf`` of every leaf. The
    last round has one block per tree.
    """

    @F.pandas_udf("array<string>")
    def complete(leaves: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([completion_log(list(own), climb) for own, climb in zip(leaves, levels)], dtype=object)

    rounds: list[DataFrame] = []
    nodes = numbered.select("tree", "place", "size", "leaf")
    largest = numbered.agg(F.max("size")).first()[0] or 0
    while not rounds or largest > 1:
        blocks = (
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
            .agg(F.sort_array(F.collect_list(F.struct("place", "leaf")))["leaf"].alias("own"))
            .withColumn("levels", _levels(F.col("size")))
        )
        rounds.append(
            blocks.select(
                "tree", "block", "size", F.size("own").alias("leaves"), "levels", complete("own", "levels").alias("log")
            ).checkpoint()
        )
        largest = -(-largest // BLOCK)
        nodes = rounds[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.element_at("log", -1).alias("leaf"),
        )
    return rounds


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest blocks with what leads from each to the root.

    ``roots`` has for every ``tree`` its ``subroot``, the ``root`` of all trees, and in
    ``rest`` the proof between the two.
    """
    above = roots.withColumn("node", F.lit(0).cast("long"))
    for number, blocks in reversed(list(enumerate(rounds))):
        up = above.withColumnRenamed("tree", "own")
        blocks = blocks.join(up, blocks["tree"].eqNullSafe(up["own"]) & (blocks["block"] == up["node"])).drop("own", "node")
        if number:
            above = blocks.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("leaves") - 1))).select(
                "tree",
                "subroot",
                "root",
                F.concat(_steps("at"), "rest").alias("rest"),
                (F.col("block") * BLOCK + F.col("at")).alias("node"),
            )
    return blocks


def prove(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Every row with the roots above it and the proof that leads there.

    ``leaves`` has a digest ``leaf`` per row and any other columns, which stay. Rows of
    one value of ``tree``, null included, form a tree, ordered by ``order`` (null first)
    and then by digest, with ``subroot`` on top. The subroots, ordered by ``tree``, form
    the tree under ``root``. ``proof`` is an array of ``(before, after)``: the digests
    beside the row's own branch, from the lowest level to the highest. A tree of one
    leaf is its own root and adds nothing to the proof. An empty table gives no rows.
    """
    own = leaves.select(F.struct(*(leaves[c] for c in leaves.columns)).alias("row")).select(
        "row", F.col("row")[tree].alias("tree"), "row.leaf", *(F.col("row")[c].alias(f"by_{i}") for i, c in enumerate(order))
    )
    numbered = number_leaves(own, [f"by_{i}" for i in range(len(order))] + ["leaf"])
    rounds = build_log(numbered)
    subroots = rounds[-1].select("tree", F.element_at("log", -1).alias("leaf"))
    top = number_leaves(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("under"), "leaf"), ["under"])
    over = build_log(top)
    root = over[-1].select(
        "tree",
        F.lit(None).alias("subroot"),
        F.element_at("log", -1).alias("root"),
        F.array().cast("array<struct<before:string,after:string>>").alias("rest"),
    )
    roots = _prove_leaves(top, _descend(over, root)).select(
        F.col("under").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("rest")
    )
    return _prove_leaves(numbered, _descend(rounds, roots)).select("row.*", "subroot", "root", "proof")


def _prove_leaves(numbered: DataFrame, blocks: DataFrame) -> DataFrame:
    blocks = blocks.withColumnRenamed("tree", "own").drop("size")
    joined = numbered.join(
        blocks, numbered["tree"].eqNullSafe(blocks["own"]) & (F.floor(numbered["place"] / BLOCK) == blocks["block"])
    ).withColumn("at", (F.col("place") % BLOCK).cast("int"))
    return joined.withColumn("proof", F.concat(_steps("at"), "rest"))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256)
    )


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)

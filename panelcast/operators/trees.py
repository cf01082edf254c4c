"""Regression trees grown on rows spread over the cluster.

Predictors are coded as numbers of value ranges once, and the coded rows stay cached in
blocks. One job per tree level sums a histogram of the label per node, predictor and
range over all blocks; the driver reads the best split of every node off that sum,
whose size depends on the trees, not on the rows. Boosting adds one tree a round and
stops by itself; all trees of a forest grow together.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 64
# Fewest and most rows of one cached block, and rounds after which blocks store their predictions anew.
BLOCK_ROWS = 50_000
MOST_BLOCK_ROWS = 500_000
FOLD_ROUNDS = 10
# Nodes, over all trees, whose histograms one job sums.
JOB_NODES = 2048
# Numbers that the driver may add up in one job, from all blocks.
DIRECT_NUMBERS = 2_000_000
# Rows from which trees are followed one by one, and levels whose nodes are all compared with all rows.
MANY_ROWS = 512
COMPARED_LEVELS = 3


@dataclass
class Trees:
    """Complete binary trees of one depth: arrays with a row per tree and a column per node.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``. A row goes left where its
    predictor is at most the threshold, or missing. Nodes without a split send all rows left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Number of the leaf that each row of ``x`` reaches in each tree."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(self.value.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return node - self.feature.shape[1]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Sum of the trees' values for each row, added in the order of the trees."""
        if len(x) >= MANY_ROWS and len(self.value):
            return _predicted(self, np.ascontiguousarray(x.T))
        values = self.value[np.arange(len(self.value))[None, :], self.leaves(x)]
        return np.cumsum(values, axis=1)[:, -1] if len(self.value) else np.zeros(len(x))

    def first(self, count: int) -> Trees:
        return Trees(*(part[:count] for part in (self.feature, self.threshold, self.gain, self.value)))


@dataclass
class Growth:
    """What a tree's splits must keep to."""

    depth: int
    min_rows_per_leaf: int = 1
    min_rows_per_split: int = 2


@dataclass
class _Block:
    """Coded rows of one part of the data; ``codes`` has a row per predictor."""

    number: int
    codes: np.ndarray
    label: np.ndarray
    held_out: np.ndarray
    predicted: np.ndarray


def range_edges(rows: DataFrame, predictors: list[str], ranges: int = RANGES) -> list[np.ndarray]:
    """Per predictor, the values that separate ranges with about as many rows each."""
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(*(F.percentile_approx(p, shares, 10_000).alias(p) for p in predictors)).first()
    return [np.unique(np.array(found[p] or [0.0], float)) for p in predictors]


def _blocks(rows: DataFrame, predictors: list[str], label: str, held_out: str, edges: list[np.ndarray]) -> RDD:
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    # A pass is short, so each core has one block, or a few where they would get too large.
    parts = max(1, min(math.ceil(count / BLOCK_ROWS), cores * math.ceil(count / cores / MOST_BLOCK_ROWS)))

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = [np.searchsorted(e, frame[p].to_numpy(float)) for e, p in zip(edges, predictors)]
            own = (np.stack(codes, 1).astype(np.uint8), frame[label].to_numpy(float), frame[held_out].to_numpy(bool))
            yield pd.DataFrame({"part": [pickle.dumps(own)]})

    def join(number: int, coded: Iterator) -> Iterator[_Block]:
        own = [pickle.loads(row.part) for row in coded]
        if own:
            codes, labels, held = (np.concatenate(x) for x in zip(*own))
            yield _Block(number, np.ascontiguousarray(codes.T), labels, held, np.zeros(len(labels)))

    rows = rows.select(*predictors, label, held_out)
    # Every pass waits for the largest block, so rows that fill several are dealt evenly.
    dealt = rows.repartition(parts) if parts > 1 else rows.coalesce(1)
    coded = dealt.mapInPandas(code, "part binary")
    return coded.rdd.mapPartitionsWithIndex(join).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(blocks: RDD, count: Callable[[_Block], np.ndarray], size: int) -> np.ndarray:
    """Add up arrays of ``size`` numbers; only large ones are worth a step of their own in between."""
    small = size * blocks.getNumPartitions() <= DIRECT_NUMBERS

    def counted(block: _Block) -> np.ndarray:
        # Spark's Python workers collect garbage after every task. Searching the loaded
        # libraries each time would take longer than a short pass.
        gc.freeze()
        return count(block)

    return blocks.map(counted).treeReduce(np.add, depth=1 if small else 2)


def _histogram(
    codes: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray, label: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Weights and weighted labels per node, allowed predictor and range."""
    drawn = np.flatnonzero(weight)
    weight, first = weight[drawn], node.take(drawn).astype(np.int64) * RANGES
    total = weight * label[drawn]
    out = np.zeros((2, nodes, len(codes), RANGES))
    for i in np.flatnonzero(allowed):
        cell = first + codes[i].take(drawn)
        out[0, :, i] = np.bincount(cell, weight, nodes * RANGES).reshape(nodes, RANGES)
        out[1, :, i] = np.bincount(cell, total, nodes * RANGES).reshape(nodes, RANGES)
    return out


def _reached(trees: Trees, tree: int, levels: int, columns: np.ndarray) -> np.ndarray:
    """Number, within its level, of the node that each row reaches after ``levels`` levels.

    ``columns`` has a row per predictor: codes for coded trees, else values.
    """
    rows = columns.shape[1]
    node, place, steps = np.zeros(rows, np.uint8 if levels <= 8 else np.int64), None, []
    for level in range(levels):
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        feature, threshold = trees.feature[tree, here], trees.threshold[tree, here].astype(columns.dtype)
        if level <= COMPARED_LEVELS:
            # Few nodes: comparing whole columns for each one is faster than finding every row's own.
            sides = [columns[f] > t for f, t in zip(feature, threshold)]
            for step in reversed(steps):
                sides = [left ^ ((left ^ right) & step) for left, right in zip(sides[::2], sides[1::2])]
            side = sides[0]
            steps.append(side)
        else:
            place = np.arange(rows) if place is None else place
            side = columns.take(feature.take(node) * rows + place) > threshold.take(node)
        node = 2 * node + side
    return node


def _predicted(trees: Trees, columns: np.ndarray) -> np.ndarray:
    """Sum of the trees' values for each row of ``columns``, which are as for :func:`_reached`."""
    depth = trees.value.shape[1].bit_length() - 1
    return sum(value[_reached(trees, t, depth, columns)] for t, value in enumerate(trees.value))


def best_splits(histogram: np.ndarray, allowed: np.ndarray, growth: Growth) -> tuple[np.ndarray, ...]:
    """``(feature, range, gain, values)`` of the best split of each node.

    ``histogram`` holds weights and weighted labels by node, predictor and range. The
    split that lowers the squared error most wins; ``values`` are both sides' mean labels.
    """
    weights, totals = np.cumsum(histogram, axis=3)
    weight, total = weights[..., -1:], totals[..., -1:]
    right, right_total = weight - weights, total - totals
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = totals**2 / weights + right_total**2 / right - total**2 / weight
    least = max(growth.min_rows_per_leaf, 1e-9)
    fits = (weights >= least) & (right >= least) & (weight >= growth.min_rows_per_split) & allowed[None, :, None]
    gain = np.where(fits, gain, 0.0).reshape(len(gain), -1)
    best = gain.argmax(axis=1)
    nodes = np.arange(len(gain))
    split = gain[nodes, best] > 1e-12
    feature, at = np.where(split, best // RANGES, 0), np.where(split, best % RANGES, RANGES - 1)

    def mean(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
        kept = weights[nodes, feature, at]
        return np.where(kept > 1e-9, totals[nodes, feature, at] / np.maximum(kept, 1e-9), 0.0)

    return feature, at, np.where(split, gain[nodes, best], 0.0), np.stack([mean(totals, weights), mean(right_total, right)], 1)


def _coded(trees: int, depth: int) -> Trees:
    """Trees without splits, whose thresholds are numbers of ranges."""
    inner = 2**depth - 1
    return Trees(
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), float(RANGES)),
        np.zeros((trees, inner)),
        np.zeros((trees, inner + 1)),
    )


def _grow(blocks: RDD, trees: int, growth: Growth, allowed: np.ndarray, rows: Callable, side: Callable | None = None):
    """Grow trees level by level; ``rows(block)`` yields ``(weights, labels)`` of each tree.

    Returns the trees, with numbers of ranges as thresholds, and the sum of
    ``side(block, labels)``, which sees the last tree's labels.
    """
    grown, extra = _coded(trees, growth.depth), None
    for level in range(growth.depth):
        first, nodes = 2**level - 1, 2**level
        size = 2 * nodes * allowed.shape[1] * RANGES

        def count(block: _Block, grown=grown, level=level, nodes=nodes) -> np.ndarray:
            sums = []
            for t, (weight, label) in enumerate(rows(block)):
                node = _reached(grown, t, level, block.codes)
                sums.append(_histogram(block.codes, node, nodes, weight, label, allowed[t]).ravel())
            return np.concatenate([*sums, side(block, label) if side and not level else np.zeros(0)])

        found = _sums(blocks, count, trees * size)
        if level == 0:
            extra = found[trees * size :]
        for t in range(trees):
            histogram = found[t * size : (t + 1) * size].reshape(2, nodes, -1, RANGES)
            feature, at, gain, values = best_splits(histogram, allowed[t], growth)
            here = slice(first, first + nodes)
            grown.feature[t, here], grown.threshold[t, here], grown.gain[t, here] = feature, at, gain
            if level == growth.depth - 1:
                grown.value[t] = values.ravel()
    return grown, extra


def _with_thresholds(trees: Trees, edges: list[np.ndarray]) -> Trees:
    """The trees with real thresholds in place of numbers of ranges."""
    ends = np.full((len(edges), RANGES + 1), np.inf)
    for i, own in enumerate(edges):
        ends[i, : len(own)] = own
    return replace(trees, threshold=ends[trees.feature, trees.threshold.astype(int)])


def _joined(trees: list[Trees]) -> Trees:
    return Trees(*(np.concatenate([getattr(t, n) for t in trees]) for n in ("feature", "threshold", "gain", "value")))


def fit_boosting(
    rows: DataFrame,
    predictors: list[str],
    label: str,
    held_out: str,
    growth: Growth,
    rounds: int,
    patience: int,
    rate: float,
    row_share: float,
    predictor_share: float,
    seed: int,
    edges: list[np.ndarray] | None = None,
) -> tuple[float, Trees, list[float]]:
    """Boost trees on the squared error until held-out rows stop gaining.

    Returns the starting value (the mean label), the trees, every one scaled by
    ``rate``, and the mean squared error on the rows marked ``held_out`` after each
    round. Each tree sees its own sample of rows and predictors. Rounds end when
    ``patience`` of them brought no new lowest error. ``edges`` are the :func:`range_edges`
    of the fitted rows, for callers that fit several models on them.
    """
    fitted = rows.where(~F.col(held_out))
    edges = edges or range_edges(fitted, predictors)
    start = fitted.agg(F.avg(label)).first()[0] or 0.0
    blocks = _blocks(rows, predictors, label, held_out, edges)
    random = np.random.default_rng(seed)
    kept = max(1, round(predictor_share * len(predictors)))
    trees: list[Trees] = []
    losses: list[float] = []
    folded = best = 0
    older = None
    while len(trees) < rounds or len(losses) < len(trees):
        recent = _joined(trees[folded:]) if len(trees) > folded else None
        chosen = np.zeros((1, len(predictors)), bool)
        chosen[0, random.permutation(len(predictors))[:kept]] = True
        number = len(trees)

        def residual(block: _Block, recent=recent) -> np.ndarray:
            now = block.predicted + (_predicted(recent, block.codes) if recent else 0.0)
            return block.label - start - now

        def sampled(block: _Block, number=number, residual=residual) -> list[tuple[np.ndarray, np.ndarray]]:
            draw = np.random.default_rng([seed, number, block.number]).random(len(block.label))
            return [(((draw < row_share) & ~block.held_out).astype(float), residual(block))]

        def loss(block: _Block, residual: np.ndarray) -> np.ndarray:
            return np.array([(residual[block.held_out] ** 2).sum(), block.held_out.sum()])

        grown, (error, count) = _grow(blocks, 1, growth, chosen, sampled, loss)
        if older is not None:
            older.unpersist()
            older = None
        if trees:
            losses.append(error / count if count else 0.0)
            if losses[-1] < losses[best]:
                best = len(losses) - 1
            if len(losses) - 1 - best >= patience or len(losses) == rounds:
                break
        grown.value *= rate
        trees.append(grown)
        if len(trees) - folded > FOLD_ROUNDS:
            done = _joined(trees[folded:-1])
            folded, older = len(trees) - 1, blocks

            def fold(block: _Block, done=done) -> _Block:
                return replace(block, predicted=block.predicted + _predicted(done, block.codes))

            blocks = blocks.map(fold).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.unpersist()
    return start, _with_thresholds(_joined(trees), edges), losses


def fit_forest(
    rows: DataFrame,
    predictors: list[str],
    label: str,
    growth: Growth,
    trees: int,
    seed: int,
    edges: list[np.ndarray] | None = None,
) -> Trees:
    """Grow trees on bootstrap samples of the rows; their values add up to the mean of all trees.

    As many trees grow together as :data:`JOB_NODES` allows on the lowest level. ``edges`` are
    as for :func:`fit_boosting`.
    """
    edges = edges or range_edges(rows, predictors)
    blocks = _blocks(rows.withColumn("__held", F.lit(False)), predictors, label, "__held", edges)

    together = max(1, JOB_NODES >> max(0, growth.depth - 1))
    parts = []
    for first in range(0, trees, together):
        numbers = range(first, min(first + together, trees))

        def drawn(block: _Block, numbers=numbers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for tree in numbers:
                draw = np.random.default_rng([seed, tree, block.number])
                yield draw.poisson(1.0, len(block.label)).astype(float), block.label

        parts.append(_grow(blocks, len(numbers), growth, np.ones((len(numbers), len(predictors)), bool), drawn)[0])
    blocks.unpersist()
    grown = _joined(parts)
    grown.value /= trees
    return _with_thresholds(grown, edges)

"""Find near-duplicate vectors with navigable small-world graphs, one per shard.

Vectors are dealt to shards by hash. Each shard builds a hierarchical small-world
graph: its vectors enter in random order, early ones form the sparse upper layers, and
each one links with its nearest neighbours found so far. Every vector is then searched
for in every shard. A search follows links from the nearest upper-layer vector with a
beam of candidates. It goes on while what it finds still reaches the threshold, so a
large group of duplicates is found whole.

The number of shards grows with the table, so that each fits in a task. A shard's graph
goes to a few tasks, where the queries stream past it. Each batch of queries is audited:
some are compared with every vector of the shard, and the beam is doubled and the search
repeated until the average share of links found passes.
Only links whose cosine reaches the threshold in double precision count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components, spanning_stars
from panelcast.llm.hashing import mix64

# Vectors of a shard, whose graph one task holds, and the fewest shards.
SHARD_VECTORS = 200_000
SHARDS = 4
# Tasks that each shard's queries are dealt to.
STREAMS = 4
LINKS = 16
# Vectors of the top layer, which is searched whole.
TOP_LAYER = 1024
FIRST_BEAM = 24
# Queries audited per batch, four times as many if few of them have links.
AUDITED = 512
AUDIT_RECALL = 0.98
# Cosines that an exhaustive comparison holds at a time (4 bytes each).
HELD_COSINES = 16_000_000


class SmallWorld:
    """A hierarchical small-world graph over unit vectors.

    Layer ``l`` holds the first ``sizes[l]`` vectors. The top layer is small enough to
    be searched whole; each layer below has a table with the links of its vectors.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.sizes = [len(vectors)]
        while self.sizes[-1] > TOP_LAYER:
            self.sizes.append(self.sizes[-1] // 16)
        self.links = links or []
        if links is None:
            for size in reversed(self.sizes[:-1]):
                self.links.insert(0, self._link(size))

    def _link(self, size: int) -> np.ndarray:
        """Enter the first ``size`` vectors into a layer, in batches that at most double it.

        A vector's first ``LINKS`` links are its nearest earlier vectors; the other
        half holds later ones that chose it.
        """
        x, rng = self.vectors, np.random.default_rng(size)
        links = np.full((size, 2 * LINKS), -1, np.int32)
        done = 0
        while done < size:
            end = min(size, max(TOP_LAYER, min(2 * done, done + 1024)))
            batch = x[done:end]
            near = batch @ batch.T
            np.fill_diagonal(near, -2)
            count = min(LINKS, len(batch) - 1)
            ids = np.argpartition(-near, count - 1, axis=1)[:, :count] if count else np.empty((len(batch), 0), int)
            sims, ids = np.take_along_axis(near, ids, 1), ids + done
            if done:
                found, found_sims, _ = self._beam(batch, self._enter(batch, size, done), links[:done], FIRST_BEAM)
                ids, sims = np.hstack([ids, found]), np.hstack([sims, found_sims])
            best = np.argsort(-sims, axis=1)[:, :LINKS]
            ids, sims = np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1)
            ids = np.where(sims > -2, ids, -1)
            links[done:end, : ids.shape[1]] = ids
            source = np.repeat(np.arange(done, end), ids.shape[1])
            target = ids.ravel()
            links[target[target >= 0], rng.integers(LINKS, 2 * LINKS, (target >= 0).sum())] = source[target >= 0]
            done = end
        return links

    def _enter(self, queries: np.ndarray, size: int, limit: int) -> np.ndarray:
        """The nearest vectors that the layers above the one of ``size`` lead to."""
        top = min(self.sizes[-1], limit)
        near = queries @ self.vectors[:top].T
        entry = np.argpartition(-near, min(3, top - 1), axis=1)[:, :4]
        above = [(s, table) for s, table in zip(self.sizes[-2::-1], reversed(self.links)) if s < size]
        for _, table in above:
            table = table[:limit]
            entry = self._beam(queries, entry, table, 8)[0][:, :4]
        return entry

    def _beam(
        self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, width: int, least: float = 2.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow links from ``entry``, for all queries at once.

        Returns the ids and cosines of the ``width`` best vectors met, and as
        ``(query, id)`` rows all vectors met with a cosine of ``least`` or more, together
        with all that links among such vectors lead to.
        """
        n, rows = len(links), np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, n] = True

        def meet(query: np.ndarray, ids: np.ndarray) -> np.ndarray:
            seen[query, ids] = True
            return np.einsum("nd,nd->n", queries[query], self.vectors[ids])

        width = max(width, entry.shape[1])
        ids = np.full((len(queries), width), n)
        sims = np.full((len(queries), width), -2.0, np.float32)
        ids[:, : entry.shape[1]] = entry
        sims[:, : entry.shape[1]] = meet(np.repeat(rows, entry.shape[1]), entry.ravel()).reshape(entry.shape)
        opened = ids == n
        hits = [np.argwhere(sims >= least)]
        hits[0][:, 1] = ids[hits[0][:, 0], hits[0][:, 1]]
        while True:
            at = np.flatnonzero(~opened.all(axis=1))
            if not len(at):
                break
            pick = np.where(opened[at], -3, sims[at]).argmax(axis=1)
            opened[at, pick] = True
            new = links[ids[at, pick]]
            new = np.where((new >= 0) & (new < n), new, n)
            fresh = ~seen[at[:, None], new]
            new_sims = np.full(new.shape, -2.0, np.float32)
            query = np.broadcast_to(at[:, None], new.shape)[fresh]
            new_sims[fresh] = meet(query, new[fresh])
            good = new_sims[fresh] >= least
            hits.append(np.stack([query[good], new[fresh][good]], axis=1))
            all_ids, all_sims = np.hstack([ids[at], np.where(fresh, new, n)]), np.hstack([sims[at], new_sims])
            all_opened = np.hstack([opened[at], ~fresh])
            keep = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            ids[at] = np.take_along_axis(all_ids, keep, 1)
            sims[at] = np.take_along_axis(all_sims, keep, 1)
            opened[at] = np.take_along_axis(all_opened, keep, 1)
        frontier = np.concatenate(hits)
        while len(frontier):
            new = links[frontier[:, 1]]
            query = np.repeat(frontier[:, 0], new.shape[1])
            new = np.where((new >= 0) & (new < n), new, n).ravel()
            fresh = np.unique(query[~seen[query, new]] * np.int64(n) + new[~seen[query, new]])
            query, new = fresh // n, fresh % n
            good = meet(query, new) >= least
            frontier = np.stack([query[good], new[good]], axis=1)
            hits.append(frontier)
        return ids, sims, np.unique(np.concatenate(hits), axis=0)

    def compare_all(self, queries: np.ndarray, least: float) -> np.ndarray:
        """``(query, id)`` rows of all vectors with a cosine of ``least`` or more."""
        step = max(1, HELD_COSINES // len(self.vectors))
        return np.concatenate(
            [np.argwhere(queries[i : i + step] @ self.vectors.T >= least) + np.array([i, 0])
             for i in range(0, max(1, len(queries)), step)]
        )

    def near(self, queries: np.ndarray, least: float, width: int) -> np.ndarray:
        """``(query, id)`` rows of the vectors found with a cosine of ``least`` or more."""
        if not self.links:
            return self.compare_all(queries, least)
        found = []
        for i in range(0, len(queries), 512):
            part = queries[i : i + 512]
            entry = self._enter(part, self.sizes[0], len(self.vectors))
            hits = self._beam(part, entry, self.links[0], width, least)[2]
            found.append(hits + np.array([i, 0]))
        return np.concatenate(found)

    def near_audited(self, queries: np.ndarray, least: float, own: np.ndarray) -> np.ndarray:
        """Like :meth:`near`, with the beam doubled until the audit's recall passes.

        ``own`` is each query's place among the graph's vectors, or -1. Matches of a query
        with itself don't count.
        """
        size = len(self.vectors)
        order = np.random.default_rng(0).permutation(len(queries))
        for count in (AUDITED, 4 * AUDITED):
            sample = order[:count]
            true = self.compare_all(queries[sample], least)
            true[:, 0] = sample[true[:, 0]]
            true = true[own[true[:, 0]] != true[:, 1]]
            query, links = np.unique(true[:, 0], return_counts=True)
            if len(query) >= AUDITED // 16:
                break
        width = FIRST_BEAM
        while True:
            found = self.near(queries, least, width)
            hit = np.isin(true[:, 0] * size + true[:, 1], found[:, 0] * size + found[:, 1])
            share = np.bincount(np.searchsorted(query, true[:, 0]), hit, len(query)) / links
            if not len(query) or share.mean() >= AUDIT_RECALL:
                return found
            if width >= size:
                return self.compare_all(queries, least)
            width *= 2


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.iloc[np.argsort(mix64(shard.node.to_numpy().view(np.uint64)))]
    x = _matrix(shard.vector)
    graph = SmallWorld(x.astype(np.float32))
    return pd.DataFrame(
        {
            "size": shard["size"].iloc[:1],
            "shard": shard["shard"].iloc[:1],
            "nodes": [shard.node.to_numpy().tobytes()],
            "weights": [shard.weight.to_numpy().tobytes()],
            "vectors": [x.tobytes()],
            "links": [[table.tobytes() for table in graph.links]],
        }
    )


class _Shard:
    """A shard's graph as its search tasks hold it."""

    def __init__(self, row: pd.Series):
        self.nodes, self.weights = np.frombuffer(row.nodes, np.int64), np.frombuffer(row.weights, np.int64)
        self.vectors = np.frombuffer(row.vectors, np.float64).reshape(len(self.nodes), -1)
        links = [np.frombuffer(table, np.int32).reshape(-1, 2 * LINKS) for table in row.links]
        self.graph = SmallWorld(self.vectors.astype(np.float32), links)
        self.order = np.argsort(self.nodes)

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Where the nodes stand in this shard; -1 for those of other shards."""
        at = self.order[np.minimum(np.searchsorted(self.nodes, nodes, sorter=self.order), len(self.nodes) - 1)]
        return np.where(self.nodes[at] == nodes, at, -1)


def _search_stream(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Search for rows in the graph that came before them."""
    shard = None
    for frame in frames:
        graphs = frame["nodes"].notna().to_numpy()
        for part in np.split(np.arange(len(frame)), np.flatnonzero(graphs)):
            if len(part) and graphs[part[0]]:
                shard, part = _Shard(frame.iloc[part[0]]), part[1:]
            if len(part):
                yield _search(frame.iloc[part], shard, threshold)


def _search(queries: pd.DataFrame, shard: _Shard, threshold: float) -> pd.DataFrame:
    """Links found, as ``(a, b)`` that connect what they connect, and counted per query."""
    nodes, weights, x = shard.nodes, shard.weights, shard.vectors
    q, own = _matrix(queries.vector), queries.node.to_numpy()
    # Single precision may miss the threshold by a little; double precision decides.
    found = shard.graph.near_audited(q.astype(np.float32), threshold - 1e-5, shard.places(own))
    exact = np.concatenate(
        [np.einsum("nd,nd->n", q[f[:, 0]], x[f[:, 1]]) for f in np.array_split(found, len(found) // 100_000 + 1)]
    )
    found = found[(exact >= threshold) & (own[found[:, 0]] != nodes[found[:, 1]])]
    linked = np.bincount(found[:, 0], weights[found[:, 1]], len(own)).astype(np.int64)
    a, b = spanning_stars(own[found[:, 0]], nodes[found[:, 1]])
    counted = linked > 0
    return pd.DataFrame(
        {
            "a": np.concatenate([a, own[counted]]),
            "b": np.concatenate([b, own[counted]]),
            "linked": np.concatenate([np.zeros(len(a), np.int64), linked[counted]]),
        }
    )


def link_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group vectors that chains of cosines of ``threshold`` or more connect.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding`` (array of numbers). Returns
    one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach) and ``kept``, true for that
    one. Equal vectors are searched for once. Vectors that are null, empty or zero, or
    hold null or non-finite numbers, link with nothing; vectors of different lengths
    don't link.
    """
    finite = F.forall(
        "embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))
    ) & F.exists("embedding", lambda v: v != 0)
    rows = embeddings.select(
        "vec_id", F.when(finite, F.xxhash64("embedding")).alias("node"), F.when(finite, F.col("embedding")).alias("vector")
    )
    nodes = (
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("low"), F.any_value("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    shards = max(SHARDS, -(-nodes.count() // SHARD_VECTORS))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    graphs = nodes.groupBy("size", "shard").applyInPandas(
        _build, "size int, shard int, nodes binary, weights binary, vectors binary, links array<binary>"
    ).checkpoint()
    queries = nodes.select(
        "node",
        "vector",
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.hash("node"), F.lit(STREAMS)).cast("int").alias("stream"),
    )
    # Graph rows have a node as well: with nulls, pandas would round the others' keys.
    copies = graphs.withColumn("node", F.lit(0).cast("long")).withColumn(
        "stream", F.explode(F.sequence(F.lit(0), F.lit(STREAMS - 1)))
    )
    keys = ("size", "shard", "stream")
    found = (
        copies.unionByName(queries, allowMissingColumns=True)
        .repartition(*keys)
        .sortWithinPartitions(*keys, F.col("nodes").isNull())
        .mapInPandas(lambda frames: _search_stream(frames, threshold), "a long, b long, linked long")
        .checkpoint()
    )
    linked = found.where("linked > 0").groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.where("a != b"))
    known = (
        nodes.select("node", "weight", "low")
        .join(linked, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    known = known.join(lowest, "component").select("node", "weight", "linked", "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id",
        (F.coalesce("linked", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

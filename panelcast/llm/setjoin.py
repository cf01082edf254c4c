"""Similarity join of documents on their sets of word shingles, split by set size.

Two sets link when their Jaccard similarity reaches a threshold; all such links count.

*Small sets* enumerate subsets. Two sets of sizes ``a`` and ``b`` link exactly when
they share a subset of ``c`` elements with ``c / (a + b - c)`` at the threshold, and
``c`` is at most the few elements below ``a`` and ``b`` that the threshold forgives. So
each small set emits its subsets of those sizes as keys, and sets under one key need
no further comparison.

*Large sets* scan inverted lists. A set is cut into more parts than there are elements in
which linked sets of its size can differ, so linked sets agree on a whole part. Sets
that agree on a part, and whose bitmaps of elements differ little enough, fall into one
candidate group. Within a group, each set scans the inverted lists of its rarest elements
to find the sets that may be similar.

A set counts as small as long as its subsets cost less than reading it again for the
scan. Exact copies are compared once, and tasks return only the links that hold a
component together, so a group of copies never becomes a list of all its pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import keyfilter
from panelcast.llm.components import connected_components
from panelcast.llm.hashing import mix64, shingle_set

# Shingles that one block of a candidate group may hold in a task (8 bytes each).
BLOCK_SHINGLES = 1_000_000
# Places in the bitmap that stands for a large set, by the size of the set's class. From
# SAMPLED elements on, a bitmap holds only every second, fourth, ... element.
SKETCH_BITS = 512
WIDE_SKETCH_BITS = 2048
WIDE = 1000
SAMPLED = 2000


class SizeRules:
    """What a similarity threshold of ``percent`` / 100 means for sets of each size."""

    def __init__(self, percent: int):
        if not 50 < percent < 100:
            raise ValueError("the similarity threshold must be between 51 and 99 percent")
        self.percent = percent
        self.small = 1
        while self._subsets(self.small + 1) <= self._scan_cost(self.small + 1):
            self.small += 1
        # First sizes of the classes of large sets; linked sets are at most one class apart.
        self.classes = [self.small + 1]
        while self.classes[-1] < 1 << 40:
            self.classes.append(self.most(self.most(self.classes[-1]) + 1) + 1)

    def least(self, size: int) -> int:
        """Fewest elements that a linked set can share with a set of this size."""
        return -(-self.percent * size // 100)

    def most(self, size: int) -> int:
        """Size of the largest set that can link with a set of this size."""
        return 100 * size // self.percent

    def differing(self, size: int) -> int:
        """Most elements in which two linked sets of up to this size can differ."""
        union = 200 * size // (100 + self.percent)
        return (100 - self.percent) * union // 100

    def class_of(self, size: int) -> int:
        return bisect_right(self.classes, size) - 1

    def sketching(self, at: int) -> tuple[int, int]:
        """Places of the bitmaps in a size class, and which share of elements they hold (1 in n)."""
        largest = self.classes[at + 1] - 1
        return (SKETCH_BITS if largest <= WIDE else WIDE_SKETCH_BITS), 1 << max(0, (largest - 1) // SAMPLED).bit_length()

    def _subsets(self, size: int) -> int:
        return sum(comb(size, c) for c in range(self.least(size), size + 1))

    def _scan_cost(self, size: int) -> int:
        return size + 2 * (self.differing(size) + 1)


def subset_keys(items: np.ndarray, rules: SizeRules) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the subsets that the set may share with a linked small set, and their sizes."""
    size = len(items)
    mixed = mix64(items + np.uint64(1))
    whole = mixed.sum(dtype=np.uint64)
    keys, sizes = [], []
    for c in range(rules.least(size), min(size, rules.small) + 1):
        left_out = np.array(list(combinations(range(size), size - c)), np.int64)
        sums = whole - mixed[left_out].sum(axis=1, dtype=np.uint64)
        keys.append(mix64(sums + np.uint64(c)))
        sizes.append(np.full(len(sums), c))
    return np.concatenate(keys), np.concatenate(sizes)


def sketch(items: np.ndarray, places: int, every: int) -> bytes:
    """A bitmap in which each element flips the bit that its key selects.

    The bitmaps of two sets differ in no more places than the sets have elements apart.
    Only the elements whose keys are drawn, one in ``every``, take part.
    """
    drawn = items[mix64(items) % np.uint64(every) == 0] if every > 1 else items
    odd = np.bincount((drawn % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def part_keys(items: np.ndarray, rules: SizeRules) -> list[np.ndarray]:
    """Keys of a large set's parts, cut for its own size class and for the next one.

    The next class counts only if the set can link with sets of that size. A part holds the elements in one range of key values. There are half as many parts
    again as needed, and only the fullest count, as many as linked sets need to agree on
    one, with ties. Of two linked sets, the one with the higher bar agrees with the other
    on a part above it. So parts with next to no elements, which many sets share by
    chance, drop out.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(items), dtype=np.uint64)])
    own, last = rules.class_of(len(items)), rules.class_of(rules.most(len(items)))
    keys = []
    for at in range(own, last + 1):
        needed = rules.differing(rules.classes[at + 1] - 1) + 1
        parts = needed + needed // 2
        borders = (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(items, borders), [len(items)]])
        held = np.diff(ends)
        full = held >= np.partition(held, parts - needed)[parts - needed]
        place = np.arange(parts, dtype=np.uint64) + np.uint64(at << 40)
        keys.append(mix64(mix64(sums[ends[1:]] - sums[ends[:-1]]) + mix64(place))[full])
    return keys


def set_key(items: np.ndarray) -> int | None:
    """One key for the whole set; none for the empty set."""
    if not len(items):
        return None
    total = mix64(items).sum(dtype=np.uint64, keepdims=True)
    return int(mix64(total + np.uint64(len(items))).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    rules = SizeRules(percent)
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, keys, subsets, subset_sizes, parts, own, sketches, every = ([] for _ in range(8))
        for text in batch.column("text").to_pylist():
            items = shingle_set(text, shingle)
            size = len(items)
            small = subset_keys(items, rules) if 0 < size <= rules.most(rules.small) else (none, none)
            sizes.append(size)
            keys.append(set_key(items))
            subsets.append(small[0].view(np.int64))
            subset_sizes.append(small[1])
            cut = part_keys(items, rules) if size > rules.small else [none]
            drawn = [rules.sketching(rules.class_of(size) + i) for i in range(len(cut))] if size > rules.small else []
            parts.append(np.concatenate(cut).view(np.int64))
            own.append(len(cut[0]))
            sketches.append([sketch(items, *x) for x in drawn])
            every.append([x[1] for x in drawn])
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("doc_id", "text_key", "row_key")),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(subsets, longs),
                pa.array(subset_sizes, longs),
                pa.array(parts, longs),
                pa.array(own, pa.int64()),
                pa.array(sketches, pa.list_(pa.binary())),
                pa.array(every, longs),
            ],
            names=[
                "doc_id", "text_key", "row_key", "n_shingles", "set_key", "subsets", "subset_sizes", "parts",
                "own_parts", "sketches", "every",
            ],
        )


def _small_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links among sets that share an enumerated subset.

    Under each key, sets are compared with the smallest one only: if any two sets
    under the key are small enough to link, both also link with that one.
    """
    keyed = signed.select(
        "set_key", "n_shingles", F.explode(F.arrays_zip("subsets", "subset_sizes")).alias("s")
    ).select("set_key", "n_shingles", F.col("s.subsets").alias("key"), F.col("s.subset_sizes").alias("c"))
    first = (
        keyed.groupBy("key")
        .agg(
            F.min(F.struct("n_shingles", "set_key")).alias("first"),
            F.min("set_key").alias("low"),
            F.max("set_key").alias("high"),
        )
        .where("low < high")
        .select("key", F.col("first.set_key").alias("a"), F.col("first.n_shingles").alias("n"))
    )
    union = F.col("n_shingles") + F.col("n") - F.col("c")
    return (
        keyed.join(first, "key")
        .where((F.col("a") != F.col("set_key")) & (100 * F.col("c") >= percent * union))
        .select("a", F.col("set_key").alias("b"))
        .distinct()
    )


def may_link(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, every: int, percent: int) -> np.ndarray:
    """Whether sets with sketches ``a`` and ``b`` and sizes ``n`` and ``m`` can be similar enough.

    In a sketch of one in ``every`` elements, that share of the allowed differences may
    show. Seven standard deviations more also pass: the chance to miss a link is about
    that of a collision between 40-bit keys.
    """
    allowed = (100 - percent) * (n + m) // (100 + percent)
    if every > 1:
        allowed = allowed / every + 7 * np.sqrt(allowed / every) + 7
    return np.bitwise_count(a ^ b).sum(axis=1) <= allowed


def plausible_links(
    nodes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, every: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all sets whose sketches differ little enough for a link."""
    group = np.arange(len(nodes))
    a, b = [], []
    for i in range(len(nodes) - 1):
        others = np.flatnonzero(group != group[i])
        others = others[others > i]
        near = others[may_link(sketches[others], sketches[i], sizes[others], sizes[i], every, percent)]
        joined, one = np.unique(group[near], return_index=True)
        if len(joined):
            group[np.isin(group, joined)] = group[i]
            a += [nodes[i]] * len(joined)
            b += nodes[near[one]].tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def _link_runs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Plausible links among the sets under each key; rows come sorted by key."""

    def links(
        keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, every: np.ndarray, sketches: np.ndarray
    ) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        lengths = np.diff(starts, append=len(keys))
        found = [(nodes[:0], nodes[:0])]
        for drawn in np.unique(every):
            i = starts[(lengths == 2) & (every[starts] == drawn)]
            i = i[may_link(sketches[i], sketches[i + 1], sizes[i], sizes[i + 1], drawn, percent)]
            found.append((nodes[i], nodes[i + 1]))
        for start, length in zip(starts[lengths > 2], lengths[lengths > 2]):
            run = slice(start, start + length)
            found.append(plausible_links(nodes[run], sizes[run], sketches[run], every[start], percent))
        a, b = (np.concatenate(ends) for ends in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = [batch.column(name).to_numpy() for name in ("key", "node", "n_shingles", "every")]
        bits = b"".join(x.ljust(WIDE_SKETCH_BITS // 8, b"\0") for x in batch.column("sketch").to_pylist())
        rows.append(np.frombuffer(bits, np.uint64).reshape(len(batch), -1))
        held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        # The last key may go on in the next batch.
        last = np.searchsorted(held[0], held[0][-1])
        if last:
            yield links(*(column[:last] for column in held))
            held = [column[last:] for column in held]
    if held is not None:
        yield links(*held)


def _candidate_groups(signed: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the large sets that may be linked with another set.

    Such sets agree on a part, and their sketches differ little enough.
    """
    # One row of each set counts, so that copies of a text don't make its parts look shared.
    # 40 bits of a key take much less room in the shuffle than the key with its sets.
    first = keyfilter.matcher(signed.groupBy("set_key").agg(F.min("row_key").alias("row_key")), "row_key")
    slot = F.col("part").bitwiseAND(F.lit((1 << 40) - 1))
    shared = (
        signed.where(F.size("parts") > 0)
        .where(first("row_key"))
        .select(F.explode("parts").alias("part"))
        .groupBy(slot.alias("key"))
        .agg(F.count("*").alias("sets"))
        .where("sets > 1")
    )
    bits = signed.sparkSession.sparkContext.broadcast(keyfilter.build(shared, "key"))

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                parts = rows.column("parts")
                key = parts.flatten()
                counts = parts.value_lengths().to_numpy()
                kept = np.flatnonzero(keyfilter.may_hold(bits.value, key.to_numpy().view(np.uint64)))
                of = np.repeat(np.arange(len(rows)), counts)[kept]
                # A set has a sketch for its own class, and maybe one for the next.
                later = kept - (np.cumsum(counts) - counts)[of] >= rows.column("own_parts").to_numpy()[of]
                drawn = rows.column("every").value_lengths().to_numpy()
                which = pa.array((np.cumsum(drawn) - drawn)[of] + later)
                own = rows.select(["set_key", "n_shingles"]).take(pa.array(of))
                found = [rows.column(name).flatten().take(which) for name in ("every", "sketches")]
                yield pa.RecordBatch.from_arrays(
                    [key.take(pa.array(kept)), *own.columns, *found],
                    names=["key", "node", "n_shingles", "every", "sketch"],
                )

    edges = (
        signed.where(F.size("parts") > 0)
        .select("set_key", "n_shingles", "parts", "own_parts", "sketches", "every")
        .mapInArrow(keep_shared, "key long, node long, n_shingles long, every long, sketch binary")
        .repartition("key")
        .dropDuplicates(["key", "node"])
        .sortWithinPartitions("key", "node")
        .mapInArrow(lambda batches: _link_runs(batches, percent), "a long, b long")
    )
    return connected_components(edges)


def links_within(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links among the given sets connect.

    A set can lack only some of its elements in a linked set, so it scans the inverted
    lists of just one more than that, its rarest, to find candidates. Their overlap is
    then counted in full.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    holder = owner[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(items[order]) != 0]))
    length = np.diff(np.append(first, len(items)))
    list_of = np.empty(len(items), np.int64)
    list_of[order] = np.repeat(np.arange(len(first)), length)

    def holders(lists: np.ndarray) -> np.ndarray:
        n = length[lists]
        return holder[np.repeat(first[lists] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    group = np.arange(len(sets))
    a, b = [], []
    for i, lists in enumerate(np.split(list_of, np.cumsum(sizes)[:-1])):
        scanned = sizes[i] + percent * -sizes[i] // 100 + 1
        rarest = lists[np.argpartition(length[lists], scanned - 1)[:scanned]]
        rarest = rarest[length[rarest] > 1]
        if not len(rarest):
            continue
        near = np.unique(holders(rarest))
        near = near[group[near] != group[i]]
        if len(near) > 20:
            shared = np.bincount(holders(lists), minlength=len(sets))[near]
        else:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near], int)
        near = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
        joined, one = np.unique(group[near], return_index=True)
        if len(joined):
            group[np.isin(group, joined)] = group[i]
            a += [keys[i]] * len(joined)
            b += keys[near[one]].tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def _large_links(documents: DataFrame, signed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links among the large sets of each candidate group.

    One document of each set is read again, and its text goes to the tasks that compare
    it: it takes less room there than the keys of its elements. Small groups share a task. A
    group of more than ``BLOCK_SHINGLES`` is cut into blocks, and each pair of its blocks is
    a task of its own.
    """
    members = _candidate_groups(signed, percent).join(
        signed.groupBy(F.col("set_key").alias("node")).agg(
            F.min("n_shingles").alias("n"), F.min("row_key").alias("row_key")
        ),
        "node",
    )
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(sizes, "component").checkpoint()
    bundles = 1 + (members.agg(F.sum("n")).first()[0] or 0) // (BLOCK_SHINGLES // 4)
    may_be_member = keyfilter.matcher(members, "row_key")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tasks = members.select(
        "node",
        "row_key",
        F.when(F.col("blocks") > 1, F.col("component"))
        .otherwise(F.pmod(F.xxhash64("component"), F.lit(bundles)))
        .alias("bundle"),
        own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    ).select(
        "node", "row_key", "bundle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [shingle_set(text, shingle) for text in group.text]
        a, b = links_within(group.node.to_numpy(), sets, percent)
        return pd.DataFrame({"a": a, "b": b})

    return (
        documents.select("row_key", "text")
        .where(may_be_member("row_key"))
        .join(tasks, "row_key")
        .groupBy("bundle", "i", "j")
        .applyInPandas(compare, "a long, b long")
    )


def _grouped(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, row_key, n_shingles, root)`` per row; ``root`` is one key per component."""
    documents = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", "text").alias("row_key"), "text"
    )
    signed = documents.mapInArrow(
        lambda batches: _signatures(batches, shingle, percent),
        "doc_id long, text_key long, row_key long, n_shingles long, set_key long, "
        "subsets array<long>, subset_sizes array<long>, parts array<long>, own_parts long, "
        "sketches array<binary>, every array<long>",
    ).checkpoint()
    links = _small_links(signed, percent).union(_large_links(documents, signed, shingle, percent))
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    return (
        signed.select("doc_id", "text_key", "row_key", "n_shingles", "set_key")
        .join(roots, "set_key", "left")
        .select("doc_id", "text_key", "row_key", "n_shingles", F.coalesce("component", "set_key").alias("root"))
    )


def jaccard_components(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that chains of similar shingle sets connect.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not read.
    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text, which
    tells rows with one id apart), ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach. Rows without words link with nothing and are their
    own component. Repeated rows come back as often as they came. A row with a null
    ``doc_id`` links like any other; its component's id is null only if all are.
    """
    rows = _grouped(documents, shingle, percent)
    ids = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(ids, "root", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Documents without words all stay. Of rows with equal id and text, one stays.
    """
    row = F.struct("doc_id", "text_key")
    rows = _grouped(documents, shingle, percent).withColumn("root", F.coalesce("root", F.xxhash64(row)))
    copies = rows.groupBy("doc_id", "text_key", "row_key", "root").agg(F.count("*").alias("copies"))
    kept = (
        copies.groupBy("root")
        .agg(F.min_by(F.struct("doc_id", "text_key", "copies"), row).alias("kept"), F.sum("copies").alias("n"))
        .select(
            "root",
            "n",
            F.col("kept.doc_id").alias("kept_id"),
            F.col("kept.text_key").alias("kept_key"),
            "kept.copies",
        )
        .checkpoint()
    )
    # Documents that are alone in their component stay without a join.
    may_share = keyfilter.matcher(kept.where("n > 1"), "root")
    may_leave = keyfilter.matcher(rows.where(may_share("root")), "row_key")(F.xxhash64("doc_id", "text"))
    alone = documents.where(~may_leave)
    others = documents.where(may_leave).select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_key"))
    kept = kept.select("kept_id", "kept_key", "copies")
    single = others.join(kept.where("copies = 1").hint("shuffle_hash"), same, "left_semi")
    repeated = others.join(kept.where("copies > 1"), same, "left_semi").select("row.*")
    return alone.union(single.select("row.*")).union(repeated.dropDuplicates(["doc_id", "text"]))

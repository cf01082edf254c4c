"""Find benchmark passages in documents, edited ones included.

A random walk embeds a run of words so that few edits change few positions: at each
step it writes down the current word, and a coin that depends on the step and the word
decides whether it moves on. After an insertion or deletion, two walks soon meet
again. Hashing a few sampled positions therefore gives most edited copies the key of
their original, and repeating this with other coins and samples finds the rest.

Walks start at every ``STRIDE``-th word of a document and at every word of a benchmark
item, so that starts line up all along a passage, whichever of its words were edited.
Every candidate is then checked by its exact edit distance over the whole item.
Short items have to occur word for word, and are found by a hash of all their words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import keyfilter
from panelcast.llm.hashing import mix64

STRIDE = 3
WALK_STEPS = 10
SAMPLED_STEPS = 5
# With edits, shorter items could not be told from ordinary prose: they must match exactly.
MIN_ITEM_WORDS = 12
# Longer items are compared in parts of at most this many words.
PART_WORDS = 256
MAX_EDIT_SHARE = 0.2
# Passages with as many edits as allowed are found this surely.
RECALL = 0.95
# What walks meet past the end of an item and of a text. No word has these keys, so a
# walk that leaves an item matches nothing.
_PAST_ITEM, _PAST_TEXT = np.full(WALK_STEPS, 1 << 40, np.uint64), np.full(WALK_STEPS, 1 << 41, np.uint64)

_SPACES = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
_CHUNK_WORDS = 30_000
# Letters of scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, kana,
# Chinese characters), each of which counts as a word, and the punctuation used with them.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_WIDE_MARKS = re.compile("[\u3000-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def short_keys(words: list[bytes]) -> np.ndarray:
    """32-bit hashes; an exact comparison follows every match."""
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; single letters in scripts without spaces."""
    text = text or ""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "replace").translate(_SPACES).split()


def repetitions(recall: float, edit_share: float = MAX_EDIT_SHARE) -> int:
    """How many hashes one pair of starts needs to agree on one of them with ``recall``.

    A hash agrees when no sampled word was edited, and the walks are in step, which
    half of the walks past an edit are.
    """
    agree = (1 - edit_share) ** SAMPLED_STEPS / 2
    return ceil(log(1 - recall) / log(1 - agree))


def walk_keys(words: np.ndarray, starts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` keys per start, and which of them tell enough to be compared.

    ``words`` must go on for ``WALK_STEPS`` after any start. The first walk moves on at
    every step and samples its first words, so that a run of ``SAMPLED_STEPS`` equal
    words always has one equal key. A walk that lingers on fewer words tells too little.
    """
    keys = np.empty((count, len(starts)), np.uint64)
    telling = np.empty((count, len(starts)), bool)
    odd = np.uint64(0x9E3779B97F4A7C15)
    for n in range(count):
        sampled = np.random.default_rng(n).permutation(WALK_STEPS)[:SAMPLED_STEPS] if n else range(SAMPLED_STEPS)
        coins = mix64(words ^ np.uint64(n << 32))
        at, key = starts.copy(), np.full(len(starts), n, np.uint64)
        for step in range(max(sampled) + 1):
            word = coins[at]
            if step in sampled:
                key = (key + word) * odd
            at += ((word >> np.uint64(step)) & np.uint64(1)).astype(np.int64) if n else 1
        keys[n] = mix64(key)
        telling[n] = at - starts >= SAMPLED_STEPS
    return keys, telling


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    keys = np.full(count, size, np.uint64)
    for i in range(size):
        keys = mix64(keys + words[i : i + count])
    return keys


def item_parts(text: str | None) -> list[list[bytes]]:
    words = words_of(text)
    count = ceil(len(words) / PART_WORDS)
    return [words[len(words) * i // count : len(words) * (i + 1) // count] for i in range(count)]


def best_match(item: list[bytes], text: list[bytes]) -> tuple[int, int, int]:
    """Smallest edit distance in words between the item and any run of the text.

    Returns ``(edits, start, end)`` of such a run. One bit per item word holds a
    column of the distance table.
    """

    def ends(item: list[bytes], text: list[bytes]) -> tuple[int, int]:
        size = len(item)
        mask, top = (1 << size) - 1, 1 << (size - 1)
        places: dict[bytes, int] = {}
        for i, word in enumerate(item):
            places[word] = places.get(word, 0) | 1 << i
        up, down, edits = mask, 0, size
        best = (size, 0)
        for at, word in enumerate(text, 1):
            same = places.get(word, 0)
            across = (((same & up) + up) ^ up) | same
            more, fewer = down | ~(across | up) & mask, up & across
            edits += bool(more & top) - bool(fewer & top)
            if edits < best[0]:
                best = (edits, at)
            more, fewer = more << 1 & mask, fewer << 1 & mask
            same |= down
            up, down = fewer | ~(same | more) & mask, more & same
        return best

    edits, end = ends(item, text)
    _, back = ends(item[::-1], text[:end][::-1])
    return edits, end - back, end


def _benchmark_parts(benchmark: DataFrame) -> DataFrame:
    """``(item_id, words, part_key)`` for every item part; the key is a hash of the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                for words in item_parts(text):
                    ids.append(item_id)
                    parts.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.string())], names=["item_id", "words"])

    parts = benchmark.select("item_id", "text").mapInArrow(run, "item_id long, words string")
    return parts.distinct().withColumn("part_key", F.xxhash64("words"))


def _part_keys(parts: DataFrame, count: int) -> DataFrame:
    """``(key, part_key)`` for the walks from every word of the item parts, or for all words of short ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_key, words in zip(batch.column("part_key").to_pylist(), batch.column("words").to_pylist()):
                words = short_keys(words.encode().split(b" "))
                if len(words) < MIN_ITEM_WORDS:
                    keys = run_keys(words, len(words))
                else:
                    keys, telling = walk_keys(np.concatenate([words, _PAST_ITEM]), np.arange(len(words)), count)
                    keys = np.unique(keys[telling])
                keys = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), part_key, np.int64))], names=["key", "part_key"]
                )

    return parts.select("part_key", "words").distinct().mapInArrow(run, "key long, part_key long")


def find_passages(documents: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words edited.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Returns one row per document and item found: ``doc_id``, ``text_key`` (a hash of
    the text, for rows that share an id), ``item_id``, ``edits``, ``item_words`` and
    the ``passage`` in lower-case words. Exact copies are always found; ``recall``
    sets how surely edited ones are. Null and empty texts hold nothing, and repeated
    rows are reported once. Items of fewer than ``MIN_ITEM_WORDS`` words are reported
    only where they occur without edits. Of an item longer than ``PART_WORDS``, one part in a document is enough.
    """
    spark = documents.sparkSession
    count = repetitions(recall)
    parts = _benchmark_parts(benchmark).checkpoint()
    index = _part_keys(parts, count).checkpoint()
    sizes = [r[0] for r in parts.select(F.size(F.split("words", " "))).distinct().collect()]
    short_sizes = [size for size in sizes if size < MIN_ITEM_WORDS]
    longest = max(sizes, default=0)
    # A passage reaches at most this far from any of its words.
    reach = longest + ceil(MAX_EDIT_SHARE * longest)
    bits = spark.sparkContext.broadcast(keyfilter.build(index, "key"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(docs: list[tuple]) -> Iterator[tuple]:
            keys = np.concatenate([x for _, _, words in docs for x in (short_keys(words), _PAST_TEXT)])
            first = np.cumsum([0] + [len(words) + WALK_STEPS for _, _, words in docs]).tolist()
            starts = np.concatenate(
                [np.arange(at, at + len(words), STRIDE) for at, (_, _, words) in zip(first, docs)]
            )
            found, telling = walk_keys(keys, starts, count)
            hit = telling & keyfilter.may_hold(bits.value, found)
            # Matches in one stretch of a text share a region, so that it is written once.
            stretches: dict[tuple[int, int], set[int]] = {}
            matches = [(starts[hit.nonzero()[1]], found[hit])]
            for size in short_sizes:
                runs = run_keys(keys, size)
                places = np.flatnonzero(keyfilter.may_hold(bits.value, runs))
                matches.append((places, runs[places]))
            for places, matched in matches:
                for place, key in zip(places.tolist(), matched.view(np.int64).tolist()):
                    doc = bisect_right(first, place) - 1
                    stretches.setdefault((doc, (place - first[doc]) // reach), set()).add(key)
            for (doc, at), own in stretches.items():
                doc_id, text_key, words = docs[doc]
                region = b" ".join(words[max(0, at - 1) * reach : (at + 2) * reach]).decode("utf-8", "replace")
                yield doc_id, text_key, at, list(own), region

        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string()]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                names=["doc_id", "text_key", "at", "keys", "region"],
            )

        docs, held = [], 0
        for batch in batches:
            ids, text_keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            for doc_id, text_key, text in zip(ids, text_keys, batch.column("text")):
                words = words_of(text.as_py())
                if words:
                    docs.append((doc_id, text_key, words))
                    held += len(words)
                if held >= _CHUNK_WORDS:
                    if rows := list(search(docs)):
                        yield out(rows)
                    docs, held = [], 0
        if docs and (rows := list(search(docs))):
            yield out(rows)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, sizes, passages = [], [], []
            for item, region in zip(batch.column("words").to_pylist(), batch.column("region").to_pylist()):
                item, region = item.split(" "), region.split(" ")
                fewest, start, end = best_match(item, region)
                edits.append(fewest)
                sizes.append(len(item))
                passages.append(" ".join(region[start:end]))
            names = ["doc_id", "text_key", "item_id"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(edits, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(passages, pa.string())],
                names=[*names, "edits", "item_words", "passage"],
            )

    regions = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(candidates, "doc_id long, text_key long, at long, keys array<long>, region string")
        .withColumn("place", F.xxhash64("doc_id", "text_key", "at"))
        .checkpoint()
    )
    pairs = (
        regions.select("place", F.explode("keys").alias("key"))
        .join(index, "key")
        .select("place", "part_key")
        .distinct()
    )
    found = (
        pairs.join(regions.drop("keys", "at").dropDuplicates(["place"]), "place")
        .join(parts, "part_key")
        .select("doc_id", "text_key", "item_id", "words", "region")
        .mapInArrow(
            verify, "doc_id long, text_key long, item_id long, edits long, item_words long, passage string"
        )
        .where(
            (F.col("edits") == 0)
            | (F.col("item_words") >= MIN_ITEM_WORDS) & (F.col("edits") <= MAX_EDIT_SHARE * F.col("item_words"))
        )
    )
    best = F.min(F.struct("edits", "item_words", "passage")).alias("best")
    return found.groupBy("doc_id", "text_key", "item_id").agg(best).select(
        "doc_id", "text_key", "item_id", "best.*"
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_passages(documents, benchmark).select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")
    ).distinct()
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (
        F.xxhash64(documents["text"]) == found["found_key"]
    )
    return documents.join(found, same, "left_anti")

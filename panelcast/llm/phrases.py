"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Every task gathers texts into shards and indexes each shard's words by their sorted
suffixes, as an FM-index does. An interval of that order stands for a phrase, and its
length is how often the phrase occurs. The words before an interval's suffixes (the
Burrows-Wheeler transform) extend the phrase to the left, and splitting the interval
extends it to the right. Counts are summed over the shards, so they are exact.

Passes of growing length keep the sums small: words first, then pairs of frequent words,
then triples of frequent pairs, and so on. What one pass tells the next is a bitmap of
hashed keys. It may let rare phrases pass, which the sums drop again. Counted are keys, not
texts. Each phrase is spelled out at the end, by texts in which it was counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from panelcast.llm import keyfilter
from panelcast.llm.hashing import mix64, word_keys

LONGEST = 4
MIN_COUNT = 30
# A phrase is dropped if a longer one around it occurs at least so often, in percent of its count.
ABSORBED_PERCENT = 80
UNKNOWN = "und"
# Words that one shard gathers before it is indexed. A longer text makes a larger shard.
SHARD_WORDS = 1 << 21

_LETTER, _SPACE, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of all texts, A-Z in lower case, whether each one begins a new piece, and its text.

    Pieces end at punctuation, line ends and the ends of texts. A word's text is its
    place among ``texts``.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return pa.array([], pa.large_binary()), np.zeros(0, bool), np.zeros(0, np.int64)
    held = texts.buffers()[2].slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes().lower()
    letters = np.frombuffer(held, np.uint8)
    kinds = _KINDS[letters]
    first = np.zeros(len(letters) + 1, bool)
    first[ends[:-1] - ends[0]] = True
    first = first[:-1]
    inside = kinds == _LETTER
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:]
    starts = np.flatnonzero(starts)
    piece = np.cumsum(first | (kinds == _BREAK), dtype=np.int64)[starts]
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])]
    )
    return words, np.diff(piece, prepend=-1) != 0, np.searchsorted(ends - ends[0], starts, "right") - 1


class PhraseIndex:
    """Suffixes of a word sequence, sorted by as many words as phrases may have.

    ``words`` are numbers from 1; 0 stands for a break that no phrase crosses.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.words = np.append(words, 0).astype(np.int64)
        self.longest = longest
        size = len(self.words)
        ranks, depth = self.words, 1
        while True:
            after = np.zeros(size, np.int64)
            after[: max(size - depth, 0)] = ranks[depth:]
            keys = ranks * (ranks.max() + 1) + after
            self.suffixes = np.argsort(keys)
            depth *= 2
            if depth >= longest:
                break
            ordered = keys[self.suffixes]
            ranks = np.empty(size, np.int64)
            ranks[self.suffixes] = np.cumsum(np.diff(ordered, prepend=ordered[0]) != 0)
        place = np.empty(size, np.int64)
        place[self.suffixes] = np.arange(size)
        # Where the suffix extended by the word before it stands.
        self.left = place[self.suffixes - 1]
        self.first = self.words[self.suffixes]

    def phrases(self, keep: Callable[[int, np.ndarray], np.ndarray] | None = None):
        """Yield per length from 2 the phrases as ``(places, counts)``.

        ``places`` holds where in the sequence one occurrence of each phrase starts.
        ``keep(length, places)`` tells which phrases to yield and to extend.
        """
        changed = np.diff(self.first, prepend=-1) != 0
        interval, alive = np.cumsum(changed), self.first != 0
        new_word = changed
        for length in range(2, self.longest + 1):
            # The phrase without its first word, as seen from the longer phrase's suffixes.
            inner, inner_alive = np.empty_like(interval), np.empty_like(alive)
            inner[self.left], inner_alive[self.left] = interval, alive
            alive = alive & inner_alive
            begins = new_word | (np.diff(inner, prepend=-1) != 0)
            interval = np.cumsum(begins)
            starts = np.flatnonzero(begins)
            counts = np.diff(np.append(starts, len(begins)))
            found = alive[starts]
            if keep is not None:
                found[found] = keep(length, self.suffixes[starts[found]])
                alive = found[interval - 1]
            yield self.suffixes[starts[found]], counts[found]


@dataclass
class _Texts:
    """Texts of one language: distinct words, their keys, and the texts as word numbers.

    Numbers count from 0, and -1 stands before every piece. ``marks`` holds for each number
    16 bits of a hash of its text.
    """

    lang: str
    names: pa.Array
    keys: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray


class _Shard:
    """Texts of one task, by language, until there are enough to index."""

    def __init__(self):
        self.parts: dict[str, list[tuple[pa.Array, np.ndarray, np.ndarray]]] = {}
        self.held = 0

    def add(self, batch: pa.RecordBatch) -> None:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            own = batch.filter(pc.equal(langs, lang))
            words, begins, text = split_words(own.column("text"))
            marks = own.column("mark").to_numpy()[text]
            self.parts.setdefault(lang, []).append((words, begins, marks.astype(np.uint16)))
            self.held += len(words)

    def take(self) -> Iterator[_Texts]:
        parts, self.parts, self.held = self.parts, {}, 0
        for lang, own in parts.items():
            coded = pa.concat_arrays([words for words, _, _ in own]).dictionary_encode()
            begins, marks = (np.concatenate([x[i] for x in own]) for i in (1, 2))
            at = np.flatnonzero(begins)
            keys = mix64(word_keys(coded.dictionary.to_pylist()) + word_keys([lang.encode()]))
            sequence = np.insert(coded.indices.to_numpy(zero_copy_only=False), at, -1)
            yield _Texts(lang, coded.dictionary, keys, sequence, np.insert(marks, at, 0))


def _each_shard(texts: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Rows that ``use`` yields as Arrow batches for the texts of every shard and language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                shard.add(batch.slice(at, 1000))
                if shard.held >= SHARD_WORDS:
                    for part in shard.take():
                        yield from use(part)
        for part in shard.take():
            yield from use(part)

    mark = F.xxhash64("text").bitwiseAND(F.lit(0xFFFF)).alias("mark")
    return texts.select("lang", "text", mark).mapInArrow(run, schema)


def _rows(**columns) -> Iterator[pa.RecordBatch]:
    whole = pa.table({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})
    yield from whole.to_batches(max_chunksize=50_000)


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, key, count)`` of every word."""

    def count(own: _Texts) -> Iterator[pa.RecordBatch]:
        yield from _rows(
            lang=pa.array([own.lang] * len(own.names), pa.string()),
            phrase=own.names.cast(pa.binary()).cast(pa.string()),
            key=own.keys.view(np.int64),
            count=np.bincount(own.sequence + 1, minlength=len(own.names) + 1)[1:],
        )

    found = _each_shard(texts, count, "lang string, phrase string, key long, count long")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("count").alias("count"))


def _phrase_keys(keys: np.ndarray, words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Keys of the phrases of one length that start at the given places of a word sequence."""
    found = keys[words[places] - 1]
    for i in range(1, length):
        found = mix64(found + np.uint64(1)) + keys[words[places + i] - 1]
    return found


def count_phrases(texts: DataFrame, words: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``(lang, phrase, count)`` of the phrases of 2 to ``longest`` words that occur often enough.

    ``words`` is the result of :func:`count_words`.
    """
    context = texts.sparkSession.sparkContext
    often = F.col("count") >= min_count
    word_bits = context.broadcast(keyfilter.build(words.where(often), "key"))

    def frequent(own: _Texts) -> tuple[np.ndarray, np.ndarray]:
        """The texts with words counted from 1 and breaks for rare ones, and their marks."""
        numbers = np.append(np.where(keyfilter.may_hold(word_bits.value, own.keys), np.arange(1, len(own.keys) + 1), 0), 0)
        left = numbers[own.sequence]
        kept = (left != 0) | (np.append(left[1:], 0) != 0)
        return left[kept], own.marks[kept]

    counted: list[DataFrame] = []
    known: tuple = ()
    for length in range(2, longest + 1):

        def count(own: _Texts, length=length, known=known) -> Iterator[pa.RecordBatch]:
            sequence, marks = frequent(own)
            index = PhraseIndex(sequence, length)

            def keep(shorter: int, places: np.ndarray) -> np.ndarray:
                if shorter == length:
                    return np.ones(len(places), bool)
                return keyfilter.may_hold(known[shorter - 2].value, _phrase_keys(own.keys, index.words, places, shorter))

            *_, (places, counts) = index.phrases(keep)
            keys = _phrase_keys(own.keys, index.words, places, length)
            yield from _rows(key=keys.view(np.int64), count=counts, mark=marks[places].astype(np.int64))

        found = _each_shard(texts, count, "key long, count long, mark long").groupBy("key")
        shared = found.agg(F.sum("count").alias("count"), F.min("mark").alias("mark")).where(often).checkpoint()
        counted.append(shared)
        known = (*known, context.broadcast(keyfilter.build(shared, "key")))
    keys = reduce(DataFrame.union, counted)

    # A phrase is spelled by the texts with the lowest mark that it was counted with. There is
    # at least one such text, and there are few. Two bitmaps hold different bits of the keys.
    chosen = keys.select(F.col("key").bitwiseXOR(F.shiftleft("mark", 8)).alias("low"))
    chosen = chosen.withColumn("high", F.shiftrightunsigned("low", 32))
    chosen_bits = [context.broadcast(keyfilter.build(chosen, half)) for half in ("low", "high")]

    def spell(own: _Texts) -> Iterator[pa.RecordBatch]:
        sequence, marks = frequent(own)
        places = np.flatnonzero(sequence)
        for length in range(2, longest + 1):
            places = places[places + length <= len(sequence)]
            places = places[sequence[places + length - 1] != 0]
            found = _phrase_keys(own.keys, sequence, places, length)
            held = keyfilter.may_hold(known[length - 2].value, found)
            places, found = places[held], found[held]
            marked = found ^ (marks[places].astype(np.uint64) << np.uint64(8))
            mine = keyfilter.may_hold(chosen_bits[0].value, marked)
            mine &= keyfilter.may_hold(chosen_bits[1].value, marked >> np.uint64(32))
            distinct, first = np.unique(found[mine], return_index=True)
            at = places[mine][first]
            parts = [own.names.take(pa.array(sequence[at + i] - 1)) for i in range(length)]
            text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
            yield from _rows(
                key=distinct.view(np.int64),
                lang=pa.array([own.lang] * len(at), pa.string()),
                phrase=text.cast(pa.binary()).cast(pa.string()),
            )

    spelled = _each_shard(texts, spell, "key long, lang string, phrase string")
    spelled = spelled.groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("text"))
    return keys.join(spelled, "key").select("text.lang", "text.phrase", "count")


def _runs(phrase: Column, shortest: int, longest: Column) -> Column:
    """All runs of words of a phrase with ``shortest`` to ``longest`` words."""
    words = F.split(phrase, " ")
    return F.flatten(
        F.transform(
            F.sequence(F.lit(shortest), longest),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")
            ),
        )
    )


def collocations(
    documents: DataFrame,
    top: int | None = None,
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """The phrases of each language whose words belong together, best first.

    ``documents`` needs ``text`` and ``lang``; a null language is ``und``, and a null text
    has no words. Words are runs of anything but spaces and tabs within a piece, and
    pieces end at ``.,;:!?`` and line ends. A phrase that occurs ``a`` times is cut in
    two, into parts that occur ``l`` and ``r`` times, where ``2a / (l + r)`` is lowest (the
    first such cut). ``score`` is that figure in millionths. Phrases inside a longer one
    that occurs nearly as often are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. ``top`` limits the phrases per language.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = count_words(texts).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = count_phrases(texts, words, min_count, longest).checkpoint()

    absorbed = (
        phrases.select("lang", "count", F.size(F.split("phrase", " ")).alias("size"), "phrase")
        .where("size > 2")
        .select("lang", "count", F.explode(_runs(F.col("phrase"), 2, F.col("size") - 1)).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("around"))
    )
    wide = DecimalType(38, 0)
    free = phrases.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast(wide) * 100 < F.col("count").cast(wide) * absorbed_percent)
    )

    # The parts of many phrases are the same few words. Their counts are sent to several
    # places, so that no task gets all phrases that begin or end with one word.
    salts = 4
    salt = F.pmod(F.xxhash64("phrase"), F.lit(salts)).cast("int")
    known = words.where(F.col("count") >= min_count).select("lang", "phrase", "count").union(phrases)
    known = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    left = known.select("lang", "salt", F.col("phrase").alias("start"), F.col("count").alias("l"))
    right = known.select("lang", "salt", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    split = F.split("phrase", " ")
    cut = (
        free.select("lang", "phrase", F.col("count").alias("a"), salt.alias("salt"), split.alias("words"))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
        .withColumn("start", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
        .drop("words")
        .join(left, ["lang", "salt", "start"])
        .join(right, ["lang", "salt", "rest"])
    )
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cut.withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )

"""Language identification by cross-parsing.

A suffix automaton per language recognises every substring of that language's sample
words. A text is cut greedily into the longest phrases that the automaton knows. A
language in which the text needs fewer phrases per letter describes it better, and the
one needing fewest wins. Phrases end with the word, so a word's phrase count is the
same wherever it stands and is computed once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

# Bounds of the training sample: texts per language, and letters read for each automaton.
SAMPLE_TEXTS = 60
SAMPLE_LETTERS = 120_000

_WORD = re.compile(r"[^\W\d_]+")
# Words whose counts a task keeps, some 60 MB.
_CACHED_WORDS = 300_000


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters. Fractions, superscripts and Roman numerals are no letters."""
    words = _WORD.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def suffix_automaton(words: list[str]) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts every substring of the given words."""
    moves: list[dict[str, int]] = [{}]
    link, depth = [-1], [0]
    for word in words:
        last = 0
        for letter in word:
            known = moves[last].get(letter)
            if known is not None and depth[known] == depth[last] + 1:
                last = known
                continue
            new = None
            if known is None:
                new = len(moves)
                moves.append({})
                link.append(0)
                depth.append(depth[last] + 1)
            state = last
            while state >= 0 and letter not in moves[state]:
                moves[state][letter] = new
                state = link[state]
            if state >= 0:
                target = moves[state][letter]
                if depth[target] != depth[state] + 1:
                    copy = len(moves)
                    moves.append(dict(moves[target]))
                    link.append(link[target])
                    depth.append(depth[state] + 1)
                    link[target] = copy
                    while state >= 0 and moves[state].get(letter) == target:
                        moves[state][letter] = copy
                        state = link[state]
                    target = copy
                if new is not None:
                    link[new] = target
                else:
                    new = target
            last = new
    return moves


def count_phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Phrases of a greedy parse; a letter that the automaton never saw is one of its own."""
    start, state, count = moves[0], moves[0], 1
    for letter in word:
        after = state.get(letter)
        if after is None:
            count += state is not start
            after = start.get(letter)
            if after is None:
                count += 1
                state = start
                continue
        state = moves[after]
    return count - (state is start)


class PhraseCounts(dict):
    """Phrase counts of each word in every language, computed when first asked for."""

    def __init__(self, automata: list[list[dict[str, int]]]):
        super().__init__()
        self.automata = automata

    def __missing__(self, word: str) -> tuple[int, ...]:
        counts = tuple(count_phrases(word, moves) for moves in self.automata)
        if len(word) <= 40:
            self[word] = counts
        return counts


def train(documents: DataFrame) -> dict[str, list[dict[str, int]]]:
    """An automaton per value of ``lang``, learnt from a bounded sample of its texts.

    The sample takes the ``SAMPLE_TEXTS`` ids with the smallest hash in each language,
    and of their distinct words at most ``SAMPLE_LETTERS`` letters.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .drop("place")
    )
    texts = (
        labelled.select("lang", "doc_id", F.substring("text", 1, SAMPLE_LETTERS).alias("text"))
        .join(F.broadcast(chosen), ["lang", "doc_id"])
        .orderBy("lang", F.xxhash64("doc_id"), "text")
        .toLocalIterator()
    )
    words: dict[str, dict[str, None]] = {}
    letters: dict[str, int] = {}
    for row in texts:
        seen = words.setdefault(row["lang"], {})
        for word in words_of(row["text"]):
            if word not in seen and letters.get(row["lang"], 0) + len(word) <= SAMPLE_LETTERS:
                seen[word] = None
                letters[row["lang"]] = letters.get(row["lang"], 0) + len(word)
    return {lang: suffix_automaton(list(seen)) for lang, seen in sorted(words.items())}


class Parser:
    """Names the language of texts in one task."""

    def __init__(self, model: dict[str, list[dict[str, int]]]):
        self.langs = list(model)
        self.counts = PhraseCounts(list(model.values()))

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self.langs:
            return UNKNOWN, 0.0
        if len(self.counts) > _CACHED_WORDS:
            self.counts.clear()
        needed = np.array([sum(x) for x in zip(*map(self.counts.__getitem__, words))])
        best, *others = np.sort(needed)
        return self.langs[int(needed.argmin())], float((others[0] - best) / others[0]) if others else 1.0


def identify(documents: DataFrame, model: dict[str, list[dict[str, int]]]) -> DataFrame:
    """Predict the language of every text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` per row. ``score`` is how many
    fewer phrases the winner needs than the runner-up, as a share of the runner-up's.
    A null text and one without letters get ``und`` and score 0. Ties go to the
    language that sorts first. With one language learnt, its score is 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(shared.value)
        for batch in batches:
            found = [parser(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def keep_identified(documents: DataFrame, model: dict[str, list[dict[str, int]]]) -> DataFrame:
    """The documents that have letters, with all columns and the predicted language in ``lang``.

    Where several languages describe a text equally well, or none was learnt, a given
    ``lang`` stays, and a null one becomes the first of them, or ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, letters boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = Parser(shared.value)
        for texts in batches:
            found = pd.DataFrame([parser(text) for text in texts], columns=["lang", "score"])
            found["letters"] = [lang != UNKNOWN or bool(words_of(text)) for lang, text in zip(found["lang"], texts)]
            yield found

    # Declared so that Spark does not compute it once for the filter and once for the result.
    language = language.asNondeterministic()
    whole = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    found = whole.withColumn("found", language("row.text")).where("found.letters")
    lang = F.when(F.col("found.score") > 0, F.col("found.lang")).otherwise(F.coalesce("row.lang", "found.lang"))
    return found.select(
        *(
            lang.alias(c) if c == "lang" else F.col("row")[c].alias(c)
            for c in documents.columns
        )
    )

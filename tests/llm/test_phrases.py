"""Phrase counts and collocations against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import phrases


def pieces_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def test_words_and_pieces():
    rng = random.Random(1)
    texts = ["".join(rng.choice("aBÉ .,;\n\t") for _ in range(rng.randrange(12))) for _ in range(300)] + [None, ""]
    rng.shuffle(texts)
    words, begins, text = phrases.split_words(pa.array([*texts, "x"])[:-1])
    expected = [piece for text in texts for piece in pieces_of(text) if piece]
    assert [w.decode() for w in words.to_pylist()] == [w for piece in expected for w in piece]
    assert text.tolist() == [i for i, t in enumerate(texts) for piece in pieces_of(t) for _ in piece]
    assert begins.tolist() == [i == 0 for piece in expected for i in range(len(piece))]


@pytest.mark.parametrize("longest", [2, 3, 4, 5])
def test_index_counts_every_phrase(longest):
    rng = random.Random(longest)
    for size in (0, 1, 5, 400):
        words = [rng.randrange(5) for _ in range(size)]
        index = phrases.PhraseIndex(np.array(words, np.int64), longest)
        for length, (places, counts) in enumerate(index.phrases(), 2):
            runs = (tuple(words[i : i + length]) for i in range(size - length + 1))
            found = {tuple(words[i : i + length]): c for i, c in zip(places.tolist(), counts.tolist())}
            assert found == Counter(run for run in runs if 0 not in run)
            assert len(found) == len(places)


def brute_force(rows, min_count, longest):
    words, counts = {}, {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in pieces_of(text):
            words[lang or "und"] = words.get(lang or "und", 0) + len(piece)
            for n in range(1, longest + 1):
                own.update(tuple(piece[i : i + n]) for i in range(len(piece) - n + 1))
    result = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= min_count and len(p) > 1}
        inside = {}
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside.get(p[i : i + n], 0), a)
        scored = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) < 80 * a:
                cuts = [(2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)] + ["New", "york", "É"]
    rows = []
    for _ in range(300):
        parts = [rng.choice([rng.choice(vocabulary), "new York city", "a b c d e"]) for _ in range(rng.randrange(20))]
        rows.append((rng.choice(["en", "de", None]), rng.choice([" ", ", ", "\t"]).join(parts)))
    rows += [("en", None), ("fr", ""), ("en", "same words here " * 200), ("en", "x" * 100_000)] + [("de", "twin set")] * 40
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(3)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = phrases.collocations(docs, min_count=20)
    assert found.columns == columns
    expected = brute_force(rows, 20, phrases.LONGEST)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 40
    best = phrases.collocations(docs, top=3, min_count=20)
    assert sorted(tuple(r) for r in best.collect()) == [r for r in expected if r[1] <= 3]
    assert phrases.collocations(docs.limit(0)).count() == 0

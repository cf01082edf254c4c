import random

import numpy as np
import pytest

from panelcast.llm import setjoin
from panelcast.llm.hashing import shingle_set


def brute_components(rows, shingle, percent):
    """Compare every pair, then follow links; rows are (doc_id, text)."""
    sets = [set(shingle_set(t, shingle).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {
        (doc_id, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
        for i, (doc_id, _) in enumerate(rows)
    }


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(999)}"
    return " ".join(words)


def test_sketches_let_links_pass_and_hold_others_back():
    rng = np.random.default_rng(1)
    rules = setjoin.SizeRules(80)
    for size in (200, 1500, 5000, 40_000):
        at = rules.class_of(size)
        places, every = rules.sketching(at)

        def bits(items):
            found = setjoin.sketch(np.sort(items), places, every)
            return np.frombuffer(found, np.uint64)[None]

        sets = rng.integers(0, 1 << 64, (20, size), np.uint64)
        for a, b in zip(sets, sets[1:]):
            near = np.concatenate([a[rules.differing(size) // 2 :], b[: rules.differing(size) // 2]])
            n = np.array([size])
            assert setjoin.may_link(bits(a), bits(near), n, n, every, 80)[0]
            assert not setjoin.may_link(bits(a), bits(b), n, n, every, 80)[0]


@pytest.mark.parametrize("shingle,percent,blocks", [(3, 90, 1_000_000), (5, 80, 1_000_000), (3, 90, 700)])
def test_components_equal_brute_force(spark, monkeypatch, shingle, percent, blocks):
    monkeypatch.setattr(setjoin, "BLOCK_SHINGLES", blocks)
    rng = random.Random(shingle)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  TWO"), (905, "one")]
    for size in (4, 9, 11, 16, 21, 23, 24, 30, 60, 150, 400, 2500, 7000):
        base = [f"w{rng.randrange(max(60, size))}" for _ in range(size)]
        rows += [(len(rows), edited(base, e, rng)) for e in (0, 0, 1, 1, 2, 3, size // 40, size // 30, size // 20)]
        rows.append((len(rows), " ".join(base[1:])))
        rows.append((len(rows), " ".join([*base, "a", "b"])))
    found = setjoin.jaccard_components(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shingle, percent
    ).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_components(rows, shingle, percent)
    assert len(found) == len(rows)


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, parts string")
    assert setjoin.jaccard_components(none).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here"), (None, "a b c d e f")]
    found = setjoin.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (2, 1)]


def test_keep_one_of_each(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [
        (5, " ".join(words), "a"),
        (3, " ".join([*words, "end"]), "b"),
        (3, " ".join([*words, "end"]), "c"),
        (7, "a text that no other document shares", "d"),
        (8, None, "e"),
        (8, None, "f"),
        (9, "", "g"),
        (10, "", "h"),
        (None, " ".join(words[::-1]), "i"),
    ]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, root string, kept_id int")
    kept = setjoin.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 7, 8, 9, 10]
    assert setjoin.keep_one_of_each(documents.limit(0)).count() == 0

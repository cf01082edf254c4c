"""Document fingerprints against a plain version, and the promise about shared passages."""

import random

from pyspark.sql import functions as F

from panelcast.llm import winnowing


def prints(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", winnowing.fingerprint(F.col("text"), **settings).alias("found")).collect()
    return [[(p.hash, p["at"]) for p in r.found] for r in sorted(rows)]


def test_windows_keep_their_rightmost_minimum(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (1, 4, 5, 6, 9, 10, 11, 12, 40, 200)]
    # With a window of one, every run is kept: these are the hashes to choose from.
    for text, every, found in zip(texts, prints(spark, texts, window=1), prints(spark, texts)):
        runs = [h for h, _ in every]
        assert len(runs) == max(1, len(text.split()) - winnowing.WORDS + 1)
        places = set()
        for first in range(max(1, len(runs) - winnowing.WINDOW + 1)):
            window = runs[first : first + winnowing.WINDOW]
            places.add(first + max(i for i, h in enumerate(window) if h == min(window)))
        assert found == [(runs[at], at) for at in sorted(places)]


def test_shared_passages_show_in_place(spark):
    rng = random.Random(2)
    size = winnowing.WORDS + winnowing.WINDOW - 1

    def prose(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    texts, starts = [], []
    for _ in range(50):
        passage, before, after = prose(size), prose(rng.randrange(30)), prose(rng.randrange(30))
        texts += [" ".join([*before, *passage, *prose(5)]), "\n".join([*after, *passage]).upper()]
        starts += [len(before), len(after)]
    found = prints(spark, texts)
    for i in range(0, len(texts), 2):
        inside = [{(h, at - starts[k]) for h, at in found[k]} for k in (i, i + 1)]
        assert any(0 <= at <= size - winnowing.WORDS for _, at in inside[0] & inside[1])


def test_odd_texts(spark):
    japanese = "日本の首都はどこですか東京です"
    texts = [None, "", " \n\t ", "One", "one ", "a b c", "A\n b  c", japanese, japanese + "x", "w " * 50_000]
    found = prints(spark, texts)
    assert found[0] == found[1] == found[2] == []
    assert found[3] == found[4] and len(found[3]) == 1
    assert found[5] == found[6] != found[3]
    assert {h for h, _ in found[7]} & {h for h, _ in found[8]}
    assert len({h for h, _ in found[9]}) == 1 and len(found[9]) > 40_000


def test_likeness(spark):
    words = [f"w{i}" for i in range(300)]
    pairs = [(" ".join(words), " ".join(words[:200] + ["x"] * 100)), ("a b", "a b"), (None, ""), (None, "a"), ("a b", "a c")]
    docs = spark.createDataFrame(pairs, "a string, b string")
    same = docs.select(
        winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))).alias("x")
    ).collect()
    assert 0.5 < same[0].x < 0.8
    assert [r.x for r in same[1:]] == [1.0, 1.0, 0.0, 0.0]
    listed = docs.select(winnowing.listed(winnowing.fingerprint(F.col("a"))).alias("x")).collect()
    assert listed[2].x == "" and listed[1].x.endswith("@0")

"""Each corpus operator on small rows, against a brute-force version or a known answer."""

import math
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (
    decontaminate,
    langid,
    licenses,
    linededup,
    packing,
    privacy,
    queries,
    sharding,
    urlfilter,
    vectordedup,
)

DOCS = "doc_id long, text string, lang string, row string, covered string"


def words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_best_match_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        item = [b"%d" % rng.randrange(4) for _ in range(rng.randrange(1, 9))]
        text = [b"%d" % rng.randrange(4) for _ in range(rng.randrange(0, 12))]
        runs = [(i, j) for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
        edits, start, end = decontaminate.best_match(item, text)
        assert edits == min(edit_distance(item, text[i:j]) for i, j in runs)
        assert edits == edit_distance(item, text[start:end])


def test_passages_are_found_with_edits(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, 12 + 3 * i))) for i in range(20)]
    items += [(90, None), (91, ""), (92, "too short"), (93, " ".join(words(rng, 700)))]
    rows, planted = [(None, None), (900, ""), (901, " ".join(words(rng, 3000)))], set()
    for item_id, text in items:
        if len((text or "").split()) < decontaminate.MIN_ITEM_WORDS:
            continue
        for share in (0, 0, 0.05):
            passage = text.split()
            for _ in range(int(share * len(passage))):
                passage[rng.randrange(len(passage))] = "edited"
            before, after = words(rng, rng.randrange(40)), words(rng, rng.randrange(40))
            planted.add((len(rows), item_id, share))
            rows.append((len(rows), " ".join([*before, *passage, *after]).upper() + "!"))
    docs = spark.createDataFrame([(*r, None, "x", None) for r in rows], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found <= {(d, i) for d, i, _ in planted}
    assert {(d, i) for d, i, share in planted if not share} <= found
    assert len(found) >= 0.95 * len(planted)
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in found}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_passages_are_found_wherever_they_were_edited(spark):
    rng = random.Random(7)
    items = [(i, words(rng, size)) for i, size in enumerate([12, 15, 20, 38, 59, 200] * 10)]
    rows, opening = [], set()
    for item_id, item in items:
        allowed = int(decontaminate.MAX_EDIT_SHARE * len(item))
        scattered = list(item)
        for at in rng.sample(range(len(item)), allowed):
            scattered[at] = rng.choice(["", "edited", f"{item[at]} added"])
        for passage in (item[allowed:], ["new"] * allowed + item[allowed:], scattered):
            rows.append((len(rows), " ".join([*words(rng, rng.randrange(9)), *passage, *words(rng, 30)]), item_id))
        opening |= {len(rows) - 3, len(rows) - 2}
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found <= {(d, i) for d, _, i in rows}
    assert opening <= {d for d, _ in found}
    assert len(found) >= decontaminate.RECALL * len(rows)


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote Middlemarch?"), (2, "日本の首都はどこですか。"), (3, "中国最长的河流是哪一条河，它流经多少个省份？")]
    rows = [
        (1, "Quiz: who wrote  Middlemarch? An easy one."),
        (2, "Who really wrote Middlemarch?"),
        (3, "問題です。日本の首都はどこですか？東京です。"),
        (4, "日本の都はどこですか"),
        (5, "请问中国最长的河是哪一条河，它流经多少个省份？谢谢"),
        (6, "wrote Middlemarch"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (3, 2, 0), (5, 3, 1)]


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(3)
    known = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(12)]
    moves = langid.suffix_automaton(known)
    inside = {w[i:j] for w in known for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    for _ in range(500):
        word = "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 8)))
        state, accepted = 0, True
        for letter in word:
            state = moves[state].get(letter) if accepted else None
            accepted = state is not None
        assert accepted == (word in inside)
        count, rest = 0, word
        while rest:
            rest = rest[max([n for n in range(1, len(rest) + 1) if rest[:n] in inside], default=1) :]
            count += 1
        assert langid.count_phrases(word, moves) == count


def test_languages_on_held_out_documents(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    held = queries.identify_languages(spark, source).where("held_out").join(truth, "doc_id").collect()
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat sat", "en"), (2, "die Katze sitzt", "de"), (3, None, "en"), (4, "12 + ½ ² Ⅷ", None), (None, "the", None)]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], DOCS)
    model = langid.train(docs)
    found = {r.doc_id: r.lang_pred for r in langid.identify(docs, model).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", None: "en"}
    kept = langid.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.lang) for r in kept.collect()) == [(0, "en"), (1, "en"), (2, "de")]
    assert langid.identify(docs, langid.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_languages_come_from_the_text(spark):
    rows = [(i, "the cat sat on the mat with a friend", "en") for i in range(5)]
    rows += [(i, "die Katze sitzt auf der Matte und schläft", "de") for i in range(5, 10)]
    model = langid.train(spark.createDataFrame([(*r, "x", None) for r in rows], DOCS))
    new = [(1, "die Katze schläft", "en"), (2, "qqq", "en"), (3, "the friend", None), (4, "12", "en"), (5, None, "en")]
    docs = spark.createDataFrame([(*r, "x", None) for r in new], DOCS)
    assert {r.doc_id: r.lang for r in langid.keep_identified(docs, model).collect()} == {1: "de", 2: "en", 3: "en"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = langid.keep_identified(unlabelled, langid.train(unlabelled)).collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "und", 2: "und", 3: "und"}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [None, "", "  \n", "Don't stop\tnow", "é é <|endoftext|> x", "a" * 300]
    texts += [" ".join(words(rng, rng.choice([3, 40, 400, 9000]))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    docs = docs.checkpoint()
    size = 1024
    pieces = packing.pack(docs, queries.tokenizer_json(), 2, size).collect()
    tokenizer = Tokenizer.from_str(queries.tokenizer_json())
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert total <= size and total & (total - 1) == 0


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(20)]
    owner = sharding.fill_table(shards, 2003)
    counts = np.bincount(owner)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_table(shards[:-1], 2003)
    moved = sum(a != b for a, b in zip(owner, fewer) if a != 19)
    assert moved < 0.15 * 2003
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (7, None)], "doc_id long, slot string")
    placed = sharding.assign_shards(rows, "doc_id", shards, 2003).collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 2000)


def test_repeated_lines(spark):
    passage = "one\ntwo\n\nthree\nfour"
    rows = [
        (5, "x\n" + passage + "\ny"),
        (1, passage),
        (2, "three\nfour\nfive"),
        (3, "\n\n\n\n"),
        (4, None),
        (6, "a\na\na\na\na"),
        (7, " one \r\ntwo\nthree\nmore"),
        (8, "same"),
        (8, "same"),
    ]
    docs = spark.createDataFrame([(*r, None, "x", "y") for r in rows], DOCS)
    kept = linededup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id, r.text) for r in kept.collect())
    assert found == [
        (1, passage), (2, "three\nfour\nfive"), (3, "\n\n\n\n"), (4, None), (5, "x\ny"), (6, "a"), (7, "more"),
        (8, "same"), (8, "same"),
    ]
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0


RULES = [("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/ok/"), ("allow", "fine.org", "/")]


def test_address_verdicts_and_aliases(spark):
    canonical = '<html><link rel="canonical" href="{}"></html>'
    rows = [
        (1, "http://Bad.com/x/1?q#f", ""),
        (2, "https://www.bad.com/x/ok/2", None),
        (3, "http://alias.net/a", canonical.format("https://bad.com/x/9")),
        (4, "http://alias.net/b", "<META http-equiv='refresh' content='0; URL=/a'>"),
        (5, "http://mixed.net/", canonical.format("http://fine.org/page")),
        (6, "http://alias.net/c", canonical.format("relative")),
        (7, None, "canonical"),
        (8, "no address", None),
        (9, "http://notbad.com/x/1", None),
    ]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, node string")
    moved = spark.createDataFrame([("http://mixed.net/", "http://bad.com/x/2")], "source string, target string")
    found = {r.page_id: r for r in urlfilter.judge_pages(pages, RULES, moved).collect()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "allow",
    }
    assert (found[1].host, found[1].path, found[1].rule) == ("bad.com", "/x/1", "bad.com/x/")
    assert (found[7].host, found[7].path, found[7].rule) == ("", "", None)


def test_license_rules(spark):
    mit, keep = (licenses.SENTENCES[name][0] for name in ("mit-grant", "mit-keep"))
    rows = [
        (1, "Prose without a stop\nReleased under the MIT License."),
        (2, f"{mit.replace(' ', chr(10), 9)}\n\n{keep}"),
        (3, keep),
        (4, None),
        (5, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
        (6, "It was not released under the MIT License, they said."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {
        1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: ["Apache-2.0", "CC-BY-NC-4.0"], 6: [],
    }
    assert rows[0][1][found[0].spans[0].start : found[0].spans[0].end] == "Released under the MIT License."


@pytest.mark.parametrize("rule,licence", licenses.RULES)
def test_every_license_notice_is_found(rule, licence):
    """Each way to write a notice, wrapped at any width, between prose that is no notice."""
    for variant in range(max(len(licenses.SENTENCES[name]) for name in rule)):
        texts = [licenses.SENTENCES[name] for name in rule]
        notice = "\n\n".join(own[min(variant, len(own) - 1)].replace("{}", "Some Body, Inc. and others") for own in texts)
        for width in (40, 72, 10_000):
            wrapped = "\n\n".join(textwrap.fill(part, width) for part in notice.split("\n\n"))
            text = f"A heading\n{wrapped}\n\nMore prose. It is free software: try it."
            assert [x[0] for x in licenses.match_rules(licenses.sentence_ids(text))] == [licence], (variant, width)


def test_many_notices_take_linear_time():
    text = "Released under the MIT License.\n" * 50_000
    assert len(licenses.match_rules(licenses.sentence_ids(text))) == 50_000


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectordedup, "TOP_LAYER", 32)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 24))
    x[100:400] = x[0] + 0.12 * rng.normal(size=(300, 24))
    x[500:560] = x[440:500] + 0.2 * rng.normal(size=(60, 24))
    x[600:605] = 3 * x[599]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [math.nan] * 24), (9003, [None, 1.0]), (9004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectordedup.link_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert len(found) == len(rows) + len(odd)
    linked = np.array([found[i].n_links for i in range(len(x))])
    assert (linked <= true).all() and linked.sum() >= 0.97 * true.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


def test_personal_data(spark):
    # All addresses and numbers here are made up for the test.
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("ab1@.. %\n") for _ in range(rng.randrange(25)))
        emails = [m.span() for m in re.finditer(PATTERNS["email"], text)]
        assert [(s, e) for s, e, k in privacy.find_entities(text) if k == "email"] == emails

    def prose(count):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(count)]

    rows = [(i, " ".join([*prose(9), "zorblatt", *prose(3), "q.z@mail.example", *prose(9)])) for i in range(12)]
    rows += [(i, " ".join(prose(40))) for i in range(20, 60)]
    rows += [(70, "call zorblatt or +1 (555) 010-9999 at 10.0.0.256, card 4111 1111 1111 1111"), (71, None)]
    rows += [(72, "zorblatt 10.0.0.1@x.example"), (73, "10.0.0.1@x.example")]
    docs = spark.createDataFrame([(*r, None, "x", None) for r in rows], DOCS)
    findings = privacy.find_personal_data(docs)
    found = {r.doc_id: [s.kind for s in r.spans] for r in findings.collect()}
    assert found[0] == ["term", "email"] and found[71] == [] and found[20] == []
    assert found[70] == ["term", "phone", "card"]
    assert found[72] == ["term", "email", "ip"] and found[73] == ["email", "ip"]
    clean = {r.doc_id: r.text for r in privacy.redact(docs, findings).collect()}
    assert clean[70] == "call [term] or [phone] at 10.0.0.256, card [card]"
    assert clean[20] == dict(rows)[20] and clean[71] is None


def test_names_beside_an_address_with_few_mentions(spark):
    # People and addresses here are made up for the test.
    rng = random.Random(8)
    filler = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}s" for _ in range(200)]
    rows = [(i, " ".join(rng.choices(filler, k=60))) for i in range(40)]
    rows += [
        (50, "Please ask Mira Quell mq@mail.example about it"),
        (51, "We heard from Mira Quell mq@mail.example last week"),
        (52, "Only Quell would know"),
        (53, "Nobody saw Tavish near tav@mail.example that day"),
        (54, "Nobody saw Tavish near tav@mail.example that day"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts, found = dict(rows), {}
    for r in privacy.find_personal_data(docs).collect():
        found[r.doc_id] = {texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"}
    assert {"Mira", "Quell"} <= found[50] and {"Mira", "Quell"} <= found[51] and found[52] == {"Quell"}
    # Copies of one text are a single mention, which says too little.
    assert not found[53] and not found[54] and not any(found[i] for i in range(40))


def test_piece_checksums(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/odd"
    row = queries.pack_documents(spark, source).where("length = doc_tokens AND doc_tokens = 1").first()
    assert row.ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())

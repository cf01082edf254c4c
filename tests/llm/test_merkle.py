"""The manifest's trees and proofs against a plain recursive version."""

import random
from hashlib import sha256

import pytest

from panelcast.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a list of nodes, and each one's siblings, level by level."""
    siblings, branch = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, at in zip(siblings, branch):
            run = at - at % 8
            own += [x for i, x in enumerate(nodes[run : run + 8], run) if i != at]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        branch = [at // 8 for at in branch]
    return nodes[0], siblings


@pytest.mark.parametrize("count", [1, 2, 8, 9, 63, 65, 100, 511, 512])
def test_log_positions(count):
    leaves = [str(i) for i in range(count)]
    log = merkle.completion_log(leaves, merkle.LEVELS)
    nodes = leaves
    for level in range(merkle.LEVELS + 1):
        assert [log[merkle.log_position(level, i, count)] for i in range(len(nodes))] == nodes
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]


def test_proofs_lead_to_the_root(spark):
    rng = random.Random(1)
    sizes = {None: 1, "a": 9, "b": 700, "é": 64, "z": 4200}
    rows = [(i, lang, rng.choice([None, "", "text é", "x" * 50])) for i, lang in enumerate(sorted(
        (lang for lang, size in sizes.items() for _ in range(size)), key=lambda _: rng.random()))]
    rows += [(7, "b", "again"), (7, "b", "again"), (None, "b", None)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, lang string, text string, place string")
    leaves = docs.select("*", merkle.row_digest("doc_id", "lang", "text").alias("leaf")).repartition(5)
    proved = merkle.prove(leaves, "lang", ["doc_id"])
    found = proved.select(
        "doc_id", "lang", "text", "place", "leaf", "subroot", "root",
        merkle.proof_digest("proof").alias("proof"), merkle.fold("leaf", "proof").alias("folded"),
        merkle.fold(merkle.row_digest("doc_id", "lang", "place"), "proof").alias("forged"),
    ).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf(row)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    proofs, subroots = {}, []
    for lang in order:
        own = [x for _, x in sorted(trees[lang])]
        subroot, siblings = climb(own)
        subroots.append(subroot)
        for x, y in zip(own, siblings):
            proofs.setdefault((lang, x), set()).add("".join(y))
    root, above = climb(subroots)
    assert len(found) == len(rows)
    for r in found:
        at = order.index(r.lang)
        assert r.leaf == leaf((r.doc_id, r.lang, r.text)) and r.place == "kept"
        assert (r.subroot, r.root, r.folded) == (subroots[at], root, root)
        assert r.proof in {digest(x, *above[at]) for x in proofs[r.lang, r.leaf]}
        assert r.forged != root


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, "en", "ab")], "doc_id long, lang string, leaf string")
    row = merkle.prove(one, "lang", ["doc_id"]).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])
    assert merkle.prove(one.limit(0), "lang", ["doc_id"]).count() == 0

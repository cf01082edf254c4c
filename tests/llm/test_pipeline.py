"""The whole corpus pipeline on documents made for the test, and operators on empty tables."""

import random
import tempfile

import corpus_pipeline
from panelcast.llm import licenses, packing, privacy, queries, sharding, urlfilter, vectordedup


def test_each_stage_takes_effect(spark):
    rng = random.Random(1)

    def prose(count):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))

    texts = {i: prose(120) for i in range(20)}
    passage = "\n".join(prose(20) for _ in range(4))
    item, near = prose(40), texts[0].split()
    near[60] = "changed"
    texts |= {
        20: "12 + 30",
        21: f"{prose(100)}\n{passage}",
        22: f"{prose(100)}\n{passage}\n{prose(9)}",
        23: passage,
        24: " ".join(near),
        25: f"{prose(30)} {item} {prose(30)}",
        26: None,
        27: "",
    }
    rows = [(i, text, rng.choice(["en", None]), "src", len(text or "")) for i, text in texts.items()]
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{source}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, source).collect()
    tokens = {}
    for p in pieces:
        tokens[p.doc_id] = tokens.get(p.doc_id, 0) + p.length
        assert p.length * 4 == len(p.tokens)
    # Without letters: 20, 26, 27. Nothing left of 23. A near copy of 0: 24. With the item: 25.
    assert set(tokens) == {*range(20), 21, 22}
    whole = {p.doc_id: p.doc_tokens for p in packing.pack(docs, queries.tokenizer_json(), 2).collect()}
    assert tokens[21] == whole[21] and tokens[22] < whole[22]
    assert all(tokens[i] == whole[i] for i in range(20))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    found = privacy.find_personal_data(docs)
    for table in (
        packing.pack(docs, queries.tokenizer_json(), 2),
        sharding.assign_shards(docs, "doc_id", ["a", "b"], 101),
        urlfilter.judge_pages(pages, queries.URL_RULES),
        licenses.scan_licenses(docs),
        vectordedup.link_vectors(vectors),
        found,
        privacy.redact(docs, found),
    ):
        assert table.count() == 0

"""The operators applied to the tables of a corpus folder, with production settings.

Every query takes ``(spark, source_dir)`` and covers the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    decontaminate,
    langid,
    licenses,
    linededup,
    packing,
    phrases,
    privacy,
    setjoin,
    sharding,
    urlfilter,
    vectordedup,
)

SHARDS = [f"shard-{i:03d}" for i in range(256)]
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Verdict, host and path prefix.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = langid.train(documents.where(~held_out))
    found = langid.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_json(tokenizer_dir: str | None = None) -> str:
    """Content of the tokenizer file; its folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, source_dir, "documents"), tokenizer_json(), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document among 256."""
    return sharding.assign_shards(read_table(spark, source_dir, "documents"), "doc_id", SHARDS)


def drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that occurred before."""
    return linededup.drop_repeated_lines(read_table(spark, source_dir, "documents"))


def link_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 percent the same."""
    return setjoin.jaccard_components(
        read_table(spark, source_dir, "documents"), shingle=3, percent=90
    ).select("doc_id", "n_shingles", "component_id")


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    return decontaminate.find_passages(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    ).drop("text_key")


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return urlfilter.judge_pages(read_table(spark, source_dir, "pages"), URL_RULES)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = privacy.find_personal_data(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, privacy.KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def link_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectordedup.link_vectors(read_table(spark, source_dir, "embeddings"))


def find_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, source_dir, "documents"), top=2000)

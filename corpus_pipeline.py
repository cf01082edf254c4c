"""Prepare a corpus for language-model training, stage by stage.

The stages name languages, remove passages that occurred before, keep one document of
each group of near duplicates, remove documents that hold benchmark passages, and pack
the rest into training sequences. Each stage is written as Parquet before the next one
reads it, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontaminate, langid, linededup, packing, queries, setjoin


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; name the language of the others by their text."""
    return langid.keep_identified(docs, langid.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; drop documents of which nothing is left."""
    left = linededup.drop_repeated_lines(docs).where(F.btrim("text", F.lit(" \t\r\n")) != "")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that share at least 80 percent of their five-word shingles."""
    return setjoin.keep_one_of_each(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, queries.tokenizer_json(), queries.END_OF_DOCUMENT)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces.

    Stage tables go to a new folder under the session's checkpoint folder.
    """
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("spark.checkpoint.dir is not set: stage tables need a shared folder")
    folder = f"{shared}/corpus-{uuid4()}"
    docs = queries.read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

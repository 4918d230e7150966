"""Turn the document table into packed training sequences.

Toxic documents go, one document stays of every group of equal and then of
near-equal texts, the sources are mixed to their target weights, and what the
mix takes is tokenised and packed. Every stage reads all that the one before it
kept, from a table, so a lost executor never costs more than one stage's tasks.

A null text counts as empty and is packed as a lone end mark if it is kept. An
empty table of documents gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from tickloom.session import read_table, scratch_path


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled examples mark as toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until each has its target share of the words."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of at most 2,048 tokens."""
    return queries.with_checksums(packing.pack_documents(docs, queries.byte_tokenizer()))


STAGES = [
    ("toxicity", keep_civil),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's table is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

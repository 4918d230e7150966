"""Named jobs over a corpus: each takes the folder of tables and returns its rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    exact_dedup,
    licences,
    line_dedup,
    mixing,
    packing,
    page_text,
    ranked_search,
    repeated_text,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
)
from tickloom.session import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stands for its text, compared without ASCII case."""
    return exact_dedup.mark_duplicates(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of half as many words again, weighted by source, takes from every document."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names, as JSON."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2,048 tokens, with a checksum of their ids."""
    return with_checksums(packing.pack_documents(read_table(spark, root, "documents"), byte_tokenizer())).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each piece's token ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's labels are kept from training: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out())))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, forms and comments."""
    return page_text.page_texts(read_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one, by inner product over the whole table."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), most=20, reach=1.0)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all findings lie."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.fit(docs))
    known = F.filter("found", lambda f: f["kind"] != "random")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = repeated_text.remove_repeats(read_table(spark, root, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["begin"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most words with each benchmark item, to judge whether it has leaked."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), most=10)


def without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that other documents share."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

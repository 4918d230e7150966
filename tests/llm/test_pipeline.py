"""The whole corpus pipeline on made-up tables: toxic texts, copies, near copies, nulls and no rows at all."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in "nrst"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(rng, number, length=60):
    return [" ".join(rng.choice(WORDS, length)) for _ in range(number)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents and labels, the first 40 of them toxic by one made-up insult."""
    rng = np.random.default_rng(6)
    texts = [f"{t} grobnik {t[:20]} grobnik" for t in _texts(rng, 40)] + _texts(rng, 160)
    texts[100] = texts[101].upper()
    texts[103], = _texts(rng, 1, 5000)
    texts[102] = texts[103] + " more"
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "a", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part_on_what_the_last_one_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    every, civil, once, versions, mixed = kept
    assert every - civil == set(range(40))
    assert civil - once == {100, 900}  # of equal texts the largest id stays, and null counts as empty
    assert once - versions in ({102}, {103})
    assert mixed <= versions and mixed


def test_packed_pieces_hold_every_token_of_the_mix_once(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert not {p.doc_id for p in pieces} & set(range(40))
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048


def test_no_documents_give_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

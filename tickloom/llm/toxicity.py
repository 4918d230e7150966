"""Toxicity scores from the nearest labelled examples.

Labelled texts become TF-IDF vectors over terms that speak for or against the
label: words and the beginnings of words, so inflected forms support each
other. A text is scored by the votes of the examples with the largest cosine,
closer ones counting more, and by the share of toxic texts among examples
without any of the terms. The examples lie in an inverted index cut into
blocks; the largest weight of each term in each block bounds what a block can
score, so blocks that cannot hold a nearer example are skipped and the search
stays exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows
from tickloom.session import cut_lineage

#: Lengths of the beginnings of words that count as terms of their own.
HEADS = (4, 5, 6)
#: Examples in a block of the index.
BLOCK = 256

_WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class Settings:
    """Bounds and parameters of the classifier.

    ``max_examples`` labelled texts at most are used, chosen by a hash of their
    id, and ``max_terms`` terms. A term must occur in ``least_count`` examples,
    be ``least_ratio`` times as frequent in one class as in the other, and reach
    ``least_chi2``. The count does not grow with the examples, so more labels
    bring rarer insults; terms below it would only recall single texts.
    """

    max_examples: int = 20_000
    max_terms: int = 4_000
    least_chi2: float = 20.0
    least_count: int = 5
    least_ratio: float = 10.0
    neighbours: int = 15


def word_terms(word: str) -> list[str]:
    """A word and, marked with a star, its beginnings."""
    return [word, *(word[:n] + "*" for n in HEADS if len(word) > n)]


@dataclass
class ExampleIndex:
    """Distinct example vectors with their labels, and the block-max inverted index over them."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    base: float  #: share of toxic texts among examples without terms
    toxic: np.ndarray = field(default_factory=lambda: np.empty(0))
    count: np.ndarray = field(default_factory=lambda: np.empty(0))
    example: list = field(default_factory=list)

    def __post_init__(self) -> None:
        self.heads = {term.rstrip("*")[: HEADS[0]] for term in self.vocabulary}

    def vector(self, text: bytes) -> tuple[tuple[int, ...], np.ndarray]:
        """Terms of a text and their weights, scaled to length one."""
        found: Counter[int] = Counter()
        for word in _WORDS.findall(text.decode().lower()):
            if word[: HEADS[0]] in self.heads:
                for term in word_terms(word):
                    if term in self.vocabulary:
                        found[self.vocabulary[term]] += 1
        places = tuple(sorted(found))
        weights = np.array([(1 + np.log(found[p])) * self.idf[p] for p in places])
        return places, weights / max(1e-12, np.sqrt((weights**2).sum()))

    def fill(self, examples: list[tuple[tuple[int, ...], np.ndarray, int, object]]) -> None:
        """Index vectors with their label and id; equal vectors become one entry with their votes."""
        merged: dict[tuple, list] = {}
        for places, weights, toxic, key in examples:
            entry = merged.setdefault((places, weights.round(6).tobytes()), [places, weights, 0, 0, key])
            entry[2] += toxic
            entry[3] += 1
        # Examples led by the same term lie side by side, which keeps the blocks' bounds tight.
        rows = sorted(merged.values(), key=lambda e: (e[0][int(np.argmax(e[1]))], -e[1].max(), e[0]))
        self.toxic, self.count = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        self.example = [r[4] for r in rows]
        self.blocks = -(-len(rows) // BLOCK)
        term = np.concatenate([np.array(r[0], np.int64) for r in rows]) if rows else np.empty(0, np.int64)
        owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        weight = np.concatenate([r[1] for r in rows]) if rows else np.empty(0)
        order = np.lexsort((owner, term))
        term, self.owner, self.weight = term[order], owner[order], weight[order]
        cells = term * self.blocks + self.owner // BLOCK
        self.starts = np.searchsorted(cells, np.arange(len(self.vocabulary) * self.blocks + 1))
        self.largest = np.zeros(len(self.vocabulary) * self.blocks)
        np.maximum.at(self.largest, cells, self.weight)
        self.largest = self.largest.reshape(len(self.vocabulary), self.blocks)

    def nearest(self, places: tuple[int, ...], weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries with the largest cosine, exactly, and those cosines; entries without a shared term are left out."""
        bounds = weights @ self.largest[list(places)]
        entries, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(scores) >= most and bounds[block] < scores[-1]:
                break
            found = np.zeros(BLOCK)
            for place, weight in zip(places, weights.tolist(), strict=True):
                cell = place * self.blocks + block
                low, high = self.starts[cell], self.starts[cell + 1]
                found[self.owner[low:high] - block * BLOCK] += weight * self.weight[low:high]
            inside = np.flatnonzero(found)
            entries, scores = np.append(entries, inside + block * BLOCK), np.append(scores, found[inside])
            best = np.lexsort((entries, -scores))[:most]
            entries, scores = entries[best], scores[best]
        return entries, scores

    def score(self, text: bytes, most: int) -> tuple[float, list]:
        """The chance that a text is toxic, and the nearest examples' ids."""
        places, weights = self.vector(text)
        if not places or not len(self.count):
            return self.base, []
        entries, cosines = self.nearest(places, weights, most)
        votes = cosines / (1.05 - np.minimum(cosines, 1.0))
        toxic, count = (votes * self.toxic[entries]).sum(), (votes * self.count[entries]).sum()
        return float((toxic + self.base) / (count + 1)), [self.example[e] for e in entries[:3].tolist()]


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ExampleIndex:
    """Index labelled examples: ``labels`` has ``doc_id`` and ``toxic``, ``docs`` has ``doc_id`` and ``text``.

    Labels that are null or without a document are left out. Only the bounded
    sample of examples, as short vectors, reaches the driver.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    texts = cut_lineage(docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text"))  # max_examples rows
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = float(totals.get(1, 0)), float(totals.get(0, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch.column(1).to_pylist(), utf8_rows(batch.column(2)), strict=True):
                words = set(_WORDS.findall(text.decode().lower()))
                seen[label].update({term for word in words for term in word_terms(word)})
        found = sorted(seen[0].keys() | seen[1].keys())
        for start in range(0, len(found), 50_000):
            part = found[start : start + 50_000]
            counts = [pa.array([seen[label][t] for t in part], pa.int64()) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *counts], ["term", "toxic", "clean"])

    a, b = F.col("toxic"), F.col("clean")
    c, d, rows = toxic - a, clean - b, toxic + clean
    chi2 = rows * (a * d - b * c) ** 2 / ((a + b) * (c + d) * toxic * clean)
    ratio = ((a + 0.5) / (toxic + 1)) / ((b + 0.5) / (clean + 1))
    chosen = []
    if toxic and clean:
        chosen = (
            texts.mapInArrow(count, "term string, toxic long, clean long")
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((c + d > 0) & (a + b >= settings.least_count))
            .withColumns({"chi2": chi2, "ratio": F.greatest(ratio, 1 / ratio)})
            .where((F.col("chi2") >= settings.least_chi2) & (F.col("ratio") >= settings.least_ratio))
            .orderBy(F.desc("chi2"), "term")
            .limit(settings.max_terms)
            .collect()
        )
    idf = np.array([np.log(1 + rows / (r["toxic"] + r["clean"])) for r in chosen])
    index = ExampleIndex({r["term"]: i for i, r in enumerate(chosen)}, idf, 0.0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.vector(t) for t in utf8_rows(batch.column(2))]
            columns = [pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1].tolist() for f in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "toxic", "places", "weights"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, toxic int, places array<long>, weights array<double>"
    examples = texts.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(vectors, schema).orderBy("doc_id").collect()
    bare = [r["toxic"] for r in examples if not r["places"]]
    index.base = (sum(bare) + 0.5 * bool(toxic)) / (len(bare) + 1)
    index.fill([(tuple(r["places"]), np.array(r["weights"]), r["toxic"], r["doc_id"]) for r in examples if r["places"]])
    return index


def score(docs: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` from 0 to 1 and ``evidence``, the ids of the nearest examples.

    Null and empty texts get the share of toxic texts among examples without
    terms; without labelled examples every score is 0. Repeated rows each give
    a row, other columns are ignored, an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by max_examples and max_terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.score(t, settings.neighbours) for t in utf8_rows(batch.column(1))]
            scores, evidence = pa.array([f[0] for f in found], pa.float64()), pa.array([[str(e) for e in f[1]] for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, evidence], ["doc_id", "score", "evidence"])

    return rows.mapInArrow(run, f"doc_id {id_type}, score double, evidence array<string>")


def drop_toxic(docs: DataFrame, index: ExampleIndex, text: str = "text", threshold: float = 0.5, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns and without a shuffle."""
    shared, place = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            clean = [model.score(t, settings.neighbours)[0] < threshold for t in utf8_rows(batch.column(place))]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

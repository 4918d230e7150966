"""Ranked search for words, by lists of documents sorted by impact.

A document's score is the weighted sum of the impacts of the item's terms in it.
Every task turns a batch of documents into one list per term, highest impact
first, and reads the lists from the top. A document read in some of an item's
lists has a lower bound, the sum so far, and an upper bound, which adds the next
unread impact of the other lists. Reading goes on only in lists that can still
change the result, until every document that may rank is fully known.

Scores are fixed-point BM25 (saturation 0.8, length share 0.9) in 64-bit
integers, so they are equal on every machine. Documents are never shuffled: only
counts and each task's best documents are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows

#: Terms of items, repeats between items included, that are searched in one pass over the documents.
TERMS_AT_ONCE = 1_000_000
#: Entries read from a list before bounds are first compared; doubled each time.
FIRST_READ = 256
#: Letters, digits and all bytes of characters beyond ASCII form terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What ``counts`` occurrences are worth in documents of these lengths, up to a million."""
    norm = np.array([10 + 90 * int(n) * documents // words for n in lengths], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def impact_lists(texts: list[bytes], vocabulary: dict[bytes, int], documents: int, words: int) -> dict[int, tuple]:
    """For every term of the vocabulary in these texts, the rows that hold it and their impacts, highest first."""
    found = [terms(text) for text in texts]
    lengths = np.array([len(f) for f in found], np.int64)
    codes = np.concatenate([np.fromiter(map(vocabulary.get, f, repeat(-1)), np.int64, len(f)) for f in found])
    places = codes * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    places, counts = np.unique(places[codes >= 0], return_counts=True)
    code, row = np.divmod(places, len(texts))
    worth = impacts(counts, lengths[row], documents, words)
    order = np.lexsort((-worth, code))
    code, row, worth = code[order], row[order], worth[order]
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    return {int(code[a]): (row[a:b], worth[a:b]) for a, b in zip(starts, [*starts[1:], len(code)])}


def best_rows(lists: list[tuple], n_rows: int, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the ``most`` highest sums over all lists, and those sums.

    Each list holds rows and their shares of the sum, highest first. Rows that
    tie with the last one are all returned; sums below ``least`` are not.
    """
    lower, seen = np.zeros(n_rows, np.int64), np.zeros((len(lists), n_rows), bool)
    heads = np.array([shares[0] for _, shares in lists], np.int64)
    depth, wanted, step = [0] * len(lists), heads > 0, FIRST_READ
    while True:
        for i in np.flatnonzero(wanted):
            rows, shares = lists[i]
            read = slice(depth[i], depth[i] + step)
            lower[rows[read]] += shares[read]
            seen[i, rows[read]] = True
            depth[i] += step
            heads[i] = shares[depth[i]] if depth[i] < len(shares) else 0
        step *= 2
        if n_rows > most:
            least = max(least, int(np.partition(lower, -most)[-most]))
        open_rows = np.flatnonzero(lower + heads.sum() >= least)
        missing = np.where(seen[:, open_rows], 0, heads[:, None])
        may_rank = lower[open_rows] + missing.sum(axis=0) >= least
        wanted = missing[:, may_rank].any(axis=1)
        if not wanted.any():
            return open_rows[may_rank], lower[open_rows[may_rank]]


def _asked(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Every item with its distinct terms."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t))) for t in utf8_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    rows = items.select(F.col(item_id).cast("long").alias("item_id"), text).mapInArrow(split, "item_id long, terms array<binary>")
    return rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, dict[bytes, int]]:
    """The documents with a term, the terms of all documents, and the documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        documents = words = 0
        for batch in batches:
            for text in utf8_rows(batch.column(0)):
                found = terms(text)
                documents += bool(found)
                words += len(found)
                holding.update(shared.value.intersection(found))
        columns = [[None, *holding], [documents, *holding.values()], [words, *[0] * len(holding)]]
        types = [pa.binary(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["term", "documents", "words"])

    counted = docs.select("text").mapInArrow(count, "term binary, documents long, words long")
    totals = counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    holding = {None if r["term"] is None else bytes(r["term"]): r for r in totals}
    every = holding.pop(None, None)
    return (every["documents"], every["words"], {t: r["documents"] for t, r in holding.items()}) if every else (0, 0, {})


def _search_block(docs: DataFrame, asked: list, most: int) -> DataFrame:
    """Each task's best documents for every item of a block."""
    vocabulary = {term: code for code, term in enumerate({bytes(t) for item in asked for t in item["terms"]})}
    documents, words, holding = _statistics(docs, vocabulary)
    weights = {vocabulary[t]: term_weight(documents, n) for t, n in holding.items()}
    weighed = [(i["item_id"], [(vocabulary[bytes(t)], weights[vocabulary[bytes(t)]]) for t in i["terms"] if bytes(t) in holding]) for i in asked]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weighed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, items = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]  # per item: negated score and document, in order
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = impact_lists(utf8_rows(batch.column(1)), vocabulary, documents, words) if words else {}
            for (_, item), top in zip(items, best):
                own = [(lists[code][0], lists[code][1] * weight) for code, weight in item if code in lists and weight]
                if own:
                    rows, scores = best_rows(own, len(ids), most, -top[-1][0] if len(top) == most else 1)
                    top[:] = sorted([*top, *zip((-scores).tolist(), ids[rows].tolist())])[:most]
        found = [(item_id, doc, -score) for (item_id, _), top in zip(items, best) for score, doc in top]
        columns = zip(*found) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def search(
    docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` documents with the highest scores for every item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by the smaller id, and only scores above zero do. Items are searched in
    blocks of :data:`TERMS_AT_ONCE` terms, each in two passes over ``docs``.

    A null text has no terms. Rows that repeat an item's id are one item with
    the terms of all. Every row of ``docs`` is a document of its own; one
    without an id counts in the statistics but cannot rank. Empty tables give an
    empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = _asked(items, item_id, item_text)
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE) or 1
    own_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(rows, asked.where(own_block == block).collect(), most) for block in range(blocks)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    merged = found[0]
    for block in found[1:]:
        merged = merged.unionAll(block)
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")

"""Ranked search against the score of every document, and made-up odd rows."""

import math
import re
from collections import Counter

import numpy as np

from tickloom.llm import ranked_search
from tickloom.llm.ranked_search import best_rows, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(docs: list[tuple], items: dict[int, str], most: int = 10) -> list[tuple]:
    counts = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    documents, words = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items.items():
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in set(plain_terms(text))}
        scores = []
        for (doc, c), n in zip(counts, lengths):
            norm = 10 + 90 * n * documents // words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weights.items() if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


def test_search_equals_the_score_of_every_document(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], {r.item_id: r.text for r in items.collect()})
    assert sorted(map(tuple, search(docs, items).collect())) == expected
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 500)  # several blocks of items
    assert sorted(map(tuple, search(docs.repartition(3), items).collect())) == expected


def test_odd_rows(spark):
    rows = [
        (5, "Red fox", "a"), (3, "red FOX", "b"), (3, "red fox", "c"), (4, "fox, fox! fox?", None), (None, "red red red", "d"),
        (6, None, "e"), (7, "", "f"), (8, "... \n\t", "g"), (9, "Éclair éclair x", "h"), (10, "word " * 50_000, "i"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    asked = {1: "red fox", 2: None, 3: "éclair", 4: "Fox fox FOX", 5: "nothing alike"}
    items = spark.createDataFrame([*asked.items(), (1, "RED")], "item_id long, text string")
    for most in (2, 10):
        assert sorted(map(tuple, search(docs, items, most).collect())) == plain([r[:2] for r in rows], asked, most)
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []


def test_lists_are_read_until_the_best_sums_are_certain():
    rng = np.random.default_rng(5)
    for _ in range(100):
        n_rows, sums, lists = int(rng.integers(1, 3000)), None, []
        sums = np.zeros(n_rows, np.int64)
        for _ in range(rng.integers(1, 8)):
            rows = rng.choice(n_rows, rng.integers(1, n_rows + 1), replace=False)
            shares = np.sort(rng.integers(0, 30, len(rows)))[::-1]
            sums[rows] += shares
            lists.append((rows, shares))
        rows, scores = best_rows(lists, n_rows, 5)
        worst = max(1, np.sort(sums)[-5:][0] if n_rows > 5 else 1)
        assert dict(zip(rows.tolist(), scores.tolist())) == {i: s for i, s in enumerate(sums.tolist()) if s >= worst}

"""Shared lines against a plain count, and made-up odd rows."""

from collections import defaultdict

import pytest

from tickloom.llm.line_dedup import SPACES, drop_repeated_lines

LINE = "A line that many documents share"


def plain(texts: dict[int, str], min_chars: int = 20, min_docs: int = 3) -> dict[int, tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    result = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or doc == max(holders[key(line)])
        ]
        result[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


@pytest.mark.parametrize("hot_share", [1 / 4096, 1.0])  # repeated lines settled as frequent ones, and by ranges
def test_documents_lose_the_same_lines_as_by_a_plain_count(spark, sf0001, hot_share):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = drop_repeated_lines(docs, hot_share=hot_share).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == plain(texts)


@pytest.mark.parametrize("hot_share", [1 / 4096, 1.0])
def test_odd_rows(spark, hot_share):
    long = "\n".join([LINE, *(f"{n}" for n in range(150)), f"\t{LINE.upper()} \r", "ÄRGER " * 10, "end"])
    rows = [
        (1, long, 0), (1, long, 0), (1, f"{LINE}\n", 1), (2, f"x\n{LINE}\n{LINE}", 2), (3, f"{LINE}\n{LINE}", 3),
        (None, LINE, 4), (4, None, 5), (5, "", 6), (6, "ärger " * 10, 7), (7, "ärger " * 10, 8), (None, "short\nshort", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep int")
    found = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, hot_share=hot_share).collect())
    without = "\n".join(line for line in long.split("\n") if LINE.lower() not in line.lower())
    assert found == sorted([
        (1, without, 154, 2), (1, without, 154, 2), (1, "", 2, 1), (2, "x", 3, 2), (3, f"{LINE}\n{LINE}", 2, 0),
        (0, "", 1, 1), (4, "", 1, 0), (5, "", 1, 0), (6, "ärger " * 10, 1, 0), (7, "ärger " * 10, 1, 0), (0, "short\nshort", 2, 0),
    ])
    assert drop_repeated_lines(docs.limit(0), hot_share=hot_share).collect() == []

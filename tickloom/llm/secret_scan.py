"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are assignments to telling names, access keys and long hexadecimal
numbers. For everything else two Markov models of character pairs are compared:
one learnt from random strings, one from the ordinary strings of all documents. A
string whose log-likelihood under the first exceeds that under the second by enough
per character is reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: The kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
#: Strings that the models judge, and the ordinary ones they learn from: names, paths and words, or parts of them.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_ORDINARY = re.compile(r"[A-Za-z0-9]{4,}")
#: Which ASCII codes are letters or digits; separators say nothing about chance.
_WORD = np.array([chr(code).isalnum() for code in range(128)])
#: Alphabets of the random samples: hexadecimal, letters and digits, and base 64.
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
_ALPHABETS += (_ALPHABETS[1] + "+/", _ALPHABETS[1][:26] + "0123456789")


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Findings of the known forms, as kind, start and end."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m.group()) >= 16]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def overlaps(known: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A test of whether a range overlaps any finding, in logarithmic time."""
    spans = sorted((start, end) for _, start, end in known)
    starts, reached = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reached[before - 1] > start

    return test


def pair_counts(strings: list[str]) -> np.ndarray:
    """How often each letter or digit follows another in the strings, as a matrix by ASCII code."""
    codes = np.frombuffer(" ".join(strings).encode("ascii", "replace"), np.uint8).astype(np.int64)
    counts = np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)
    return counts * _WORD[:, None] * _WORD


def pair_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each letter or digit after another, with one added to every count; 0 for other characters."""
    counts = (counts + 1.0) * _WORD[:, None] * _WORD
    return np.log(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), out=np.zeros_like(counts), where=counts > 0)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of random against ordinary for each pair of characters."""

    ratio: np.ndarray
    threshold: float

    def score(self, string: str) -> float:
        """Mean ratio per pair; above zero the string looks random."""
        codes = np.frombuffer(string.encode("ascii", "replace"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0

    def findings(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Random-looking strings that no known form covers; they must mix letters and digits."""
        found, is_known = [], overlaps(known)
        for match in _STRING.finditer(text):
            start, end, string = *match.span(), match.group()
            if is_known(start, end) or not re.search(r"\d", string) or not re.search(r"[A-Za-z]", string):
                continue
            if self.score(string) > self.threshold:
                found.append(("random", start, end))
        return found


def fit(docs: DataFrame, text: str = "text", samples: int = 20_000, threshold: float = 0.5, seed: int = 5) -> RandomnessModel:
    """Learn the two models from labelled strings.

    Ordinary strings are those of all documents outside known secrets, each
    counted once a text. Random ones are ``samples`` generated strings and the
    known secrets' values, which together weigh no more than the generated ones.
    Tasks return sums by pair of characters, whose number is fixed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 128, 128), np.int64)
        for batch in batches:
            ordinary, secret = [], []
            for content in (t.decode() for t in utf8_rows(batch.column(0))):
                known = known_secrets(content)
                is_known = overlaps(known)
                secret += [re.split("[=:]", content[a:b])[-1].strip(" \"'") for _, a, b in known]
                ordinary += {m.group() for m in _ORDINARY.finditer(content) if not known or not is_known(*m.span())}
            totals += np.stack([pair_counts(ordinary), pair_counts(secret)])
        pairs = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals.ravel()[pairs])], ["pair", "n"])

    sums = docs.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    totals = np.zeros(2 * 128 * 128)
    for row in sums.collect():  # at most one row per pair of characters and side
        totals[row["pair"]] = row["n"]
    ordinary, secret = totals.reshape(2, 128, 128)
    rng, drawn = np.random.default_rng(seed), []
    for alphabet in _ALPHABETS:
        places = rng.integers(0, len(alphabet), (samples // len(_ALPHABETS), 32))
        drawn += ["".join(row) for row in np.array(list(alphabet))[places]]
    random = pair_counts(drawn)
    random = random + secret * min(1.0, random.sum() / max(1.0, secret.sum()))
    return RandomnessModel(pair_model(random) - pair_model(ordinary), threshold)


def scan_secrets(docs: DataFrame, model: RandomnessModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in every whole text: ``doc_id`` and ``found``, an array of kind, start and end.

    Findings are ordered by start, then kind; positions count code points, the
    end is exclusive. Null and empty texts give an empty array; repeated rows
    each give a row; other columns are ignored; an empty table gives an empty
    result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def findings(text: str) -> list[dict]:
        known = known_secrets(text)
        every = sorted(known + model.findings(text, known), key=lambda f: (f[1], KINDS.index(f[0])))
        return [dict(zip(("kind", "start", "end"), f, strict=True)) for f in every]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([findings(t.decode()) for t in utf8_rows(batch.column(1))], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "found"])

    return rows.mapInArrow(scan, f"doc_id {id_type}, found array<struct<kind: string, start: long, end: long>>")

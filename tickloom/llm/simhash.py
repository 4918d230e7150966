"""Near duplicates by SimHash fingerprints within a few bits of each other.

A fingerprint takes, for each of 64 bits, the majority over the hashes of a
text's word shingles, so texts that share most shingles differ in few bits. To
link all fingerprints within ``max_bits`` without comparing all pairs, the bits
are cut into parts, each with a threshold of its own. If the thresholds plus
one sum to ``max_bits + 1``, any two linked fingerprints agree in at least one
part up to that part's threshold. Bits that tend to be set together go into
the same part, and the thresholds come from a dynamic program over the number
of candidate pairs that each choice is expected to yield, estimated from the
bit statistics of all fingerprints. Every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import extended, lower_ascii, utf8_rows
from tickloom.llm.components import connected_components
from tickloom.session import cut_lineage

BITS = 64
#: Seed of the shingle hashes.
HASH_SEED = 42
#: Cost of moving one probe between tasks, in compared pairs.
PROBE_COST = 500
#: Fingerprints of one bucket that are compared in one task; larger buckets are split into blocks.
BUCKET_ROWS = 20_000


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words, after lower-casing A-Z.

    Words are runs without ASCII white space. A text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    found = lower_ascii(text).split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and its text's 64-bit ``fingerprint`` as a signed long; null texts count as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in utf8_rows(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, in how many both are set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            both, rows = both + bits.T @ bits, rows + len(values)
        first, second = np.triu_indices(BITS)
        columns = [np.append(first, -1), np.append(second, -1), np.append(both[first, second], rows)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["i", "j", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n"))
    both, total = np.zeros((BITS, BITS)), 0
    for i, j, n in sums.collect():  # 2,081 rows at any size
        if i < 0:
            total = n
        else:
            both[i, j] = both[j, i] = n
    return total, both


def _disagreement(total: int, both: np.ndarray) -> np.ndarray:
    """For each two bits, the chance that two random fingerprints differ in both."""
    share = both / max(1, total)
    one = np.diag(share)
    only_first, only_second = one[:, None] - share, one[None, :] - share
    return 2 * (share * (1 - share - only_first - only_second) + only_first * only_second)


def _expected_share(differ: np.ndarray, part: list[int], most: int) -> float:
    """The share of pairs that differ in at most ``most`` bits of a part.

    The distance is taken as binomial with the mean and variance that the bit
    statistics give, so correlated bits count as fewer independent ones.
    """
    chosen = differ[np.ix_(part, part)]
    singles = np.diag(chosen)
    mean = singles.sum()
    if mean <= 1e-9:
        return 1.0
    variance = max(1e-9, chosen.sum() - mean**2)
    chance = min(0.99, max(0.01, 1 - variance / mean))
    trials = mean / chance
    term = share = (1 - chance) ** trials
    for k in range(1, most + 1):
        term *= max(0.0, trials - k + 1) / k * chance / (1 - chance)
        share += term
    return min(1.0, share)


def _grouped_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Cut the bits into parts of equal size, correlated bits together."""
    share = both / max(1, total)
    one = np.diag(share)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-12))
    strength = np.abs(share - np.outer(one, one)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    free, grouped = list(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(free, key=lambda b: (strength[b, free].max(), -b))]
        free.remove(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (strength[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        grouped.append(sorted(group))
    return grouped


def plan_parts(total: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the least expected work; a part with threshold -1 is not probed.

    For every number of parts, a dynamic program hands out ``max_bits + 1``
    units: a part with threshold t takes t + 1 of them.
    """
    differ, pairs = _disagreement(total, both), total * max(0, total - 1) / 2
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(2, max(2, max_bits + 1) + 1):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in _grouped_bits(both, total, parts):
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in table.items():
                for most in range(-1, max_bits - used + 1):
                    probes = sum(comb(len(part), k) for k in range(most + 1))
                    more = cost + total * probes * PROBE_COST + (pairs * _expected_share(differ, part, most) if most >= 0 else 0)
                    if used + most + 1 not in grown or more < grown[used + most + 1][0]:
                        grown[used + most + 1] = (more, [*chosen, (part, most)])
            table = grown
        if table[max_bits + 1][0] < best[0]:
            best = table[max_bits + 1]
    return best[1]


def _probes(values: np.ndarray, plan: list[tuple[list[int], int]]) -> Iterator[np.ndarray]:
    """Bucket numbers of the fingerprints, for every part and every change of up to its threshold."""
    for number, (part, most) in enumerate(plan):
        code = np.full(len(values), number << 32, np.uint64)
        for place, bit in enumerate(part):
            code |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
        for changed in range(most + 1):
            for places in combinations(range(len(part)), changed):
                yield code ^ np.uint64(sum(1 << p for p in places))


def link_block(buckets: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``max_bits`` among fingerprints of the same bucket, reduced to a spanning forest.

    Rows come sorted by bucket. Row i is compared with row i + d for growing d
    while both are in one bucket; rows that are linked already are joined
    under their smallest row, so a dense bucket yields one link per row.
    """
    root, rows, step = np.arange(len(values)), np.arange(len(values)), 1
    while len(rows := rows[rows + step < len(values)]):
        rows = rows[buckets[rows] == buckets[rows + step]]
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= max_bits]
        while True:
            a, b = root[near], root[near + step]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root != (up := root[root])).any():
                root = up
        step += 1
    linked = np.flatnonzero((root != np.arange(len(root))) & (values != values[root]))
    return values[linked], values[root[linked]]


def near_links(prints: DataFrame, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    plan = plan_parts(*bit_statistics(prints), max_bits)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for buckets in _probes(values.view(np.uint64), plan):
                yield pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), pa.array(values)], ["bucket", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0  # the last bucket may go on
            yield linked(held[:, :whole])
            held = held[:, whole:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        ends = link_block(rows[0], rows[1].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

    probes = prints.select("fingerprint").mapInArrow(probe, "bucket long, fingerprint long")
    crowded = probes.groupBy("bucket").agg(F.ceil(F.count("*") / bucket_rows).alias("blocks")).where("blocks > 1")
    # A crowded bucket is cut into blocks, and every two blocks meet in a bucket of their own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = (
        probes.join(crowded, "bucket", "left")
        .select("bucket", "fingerprint", "blocks", own.alias("own"), other.alias("other"))
        .select(
            F.when(F.col("blocks").isNull(), F.col("bucket"))
            .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .alias("bucket"),
            "fingerprint",
        )
    )
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; groups are what links connect. Returns ``doc_id``,
    ``fingerprint`` (a signed long) and ``component_id``, the group's smallest
    ``doc_id``; a group without any id gets null. Null texts count as empty,
    texts without words are linked with each other, repeated rows each give a
    row, other columns are ignored, and an empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, doc_id, text, words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Rows without an id cannot be told apart and all stay, as do rows that
    share the id that is kept. Where an id is repeated with other texts, only
    the texts that are near copies go.
    """
    groups = near_duplicates(docs, doc_id, text, words, max_bits)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id), F.col("fingerprint").alias("__fingerprint")).distinct()
    place, names = docs.columns.index(text), [*docs.columns, "__fingerprint"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in utf8_rows(batch.column(place))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.view(np.int64))], names)

    marked = docs.mapInArrow(mark, extended(docs.schema, __fingerprint="long"))
    return marked.join(dropped, [doc_id, "__fingerprint"], "left_anti").select(docs.columns)

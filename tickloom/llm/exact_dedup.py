"""Exact duplicates by an exchange of compressed fingerprints.

Texts are equal when they are identical after lower-casing A-Z. Most texts
have no copy, so moving all of them to find the few that do is wasteful. The
search therefore runs in three steps:

1. Every task fingerprints its texts and sends each owner of a hash range the
   sorted, Golomb-coded fingerprints that fall into that range. A fingerprint
   seen several times by one task travels once, with a mark, so a text that
   fills a third of the table costs one entry per task.
2. Each owner answers with a bitmap of the slots in its range that hold a
   fingerprint seen more than once. Slots and owners grow with the table, so few
   slots are shared by chance and no owner holds more than some million entries.
3. Tasks keep the texts whose slot is marked. Only those are shuffled and
   grouped by their bytes, which settles equality exactly: a false mark merely
   moves a text that turns out to be alone.

All bitmaps together are at most 128 MB. Beyond some ten million rows slots are
shared more often and more texts move; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import extended, lower_ascii, utf8_rows

#: Slots per row and the most slots of the duplicate bitmap, as powers of two: 2**30 bits are 128 MB.
SPARE_BITS, MOST_SLOT_BITS = 6, 30
#: Rows whose fingerprints one owner compares, as a power of two.
OWNED_BITS = 22
#: Fingerprints a task gathers before it sends them, which bounds its memory.
SEND_ROWS = 1 << 20

_MESSAGE = "owner int, items long, low_bits int, high binary, low binary, again binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending unsigned integers by their gaps.

    Each gap is split into its low bits, stored as they are, and the rest,
    stored in unary; the number of low bits follows from the mean gap. Returns
    that number and the two bit streams.
    """
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    low_bits = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> np.uint64(low_bits)).astype(np.int64) + 1) - 1
    high = np.zeros(ends[-1] + 1, np.uint8)
    high[ends] = 1
    low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    return low_bits, np.packbits(high).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(items: int, low_bits: int, high: bytes, low: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` coded."""
    if not items:
        return np.empty(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:items]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=items * low_bits).reshape(items, low_bits)
    for place in range(low_bits):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(lower_ascii(t)) for t in texts), np.uint64, len(texts))


def _messages(owner_bits: int, found: np.ndarray) -> pa.RecordBatch:
    """One message per owner: its range's distinct fingerprints and which came again."""
    values, counts = np.unique(found, return_counts=True)
    owners = (values >> np.uint64(64 - owner_bits)).astype(np.int64) if owner_bits else np.zeros(len(values), np.int64)
    rows = []
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
        base = np.uint64(int(owners[start]) << (64 - owner_bits) if owner_bits else 0)
        low_bits, high, low = golomb_encode(values[start:end] - base)
        rows.append((int(owners[start]), int(end - start), low_bits, high, low, np.packbits(counts[start:end] > 1).tobytes()))
    types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    names = ["owner", "items", "low_bits", "high", "low", "again"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _owned_duplicates(owner_bits: int, slot_bits: int, messages: pa.Table) -> tuple[int, np.ndarray]:
    """The owner and its bitmap of slots with a fingerprint that occurs more than once."""
    rows = messages.to_pylist()
    parts = [golomb_decode(r["items"], r["low_bits"], r["high"], r["low"]) for r in rows]
    marks = [np.unpackbits(np.frombuffer(r["again"], np.uint8), count=r["items"]) for r in rows]
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    values, again = values[order], np.concatenate(marks)[order].astype(bool)
    again[1:] |= values[1:] == values[:-1]
    slots = np.zeros(1 << (slot_bits - owner_bits), np.uint8)
    within = np.int64(len(slots) - 1)
    slots[(values[again] >> np.uint64(64 - slot_bits)).astype(np.int64) & within] = 1
    return rows[0]["owner"], np.packbits(slots)


def duplicate_slots(docs: DataFrame, text: str = "text") -> tuple[int, bytes]:
    """The bitmap of hash slots that hold a text occurring more than once, and its number of slots as a power of two."""
    size_bits = docs.count().bit_length()
    slot_bits = min(MOST_SLOT_BITS, max(16, size_bits + SPARE_BITS))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = min(slot_bits - 3, max((partitions - 1).bit_length(), size_bits - OWNED_BITS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            found.append(_fingerprints(utf8_rows(batch.column(0))))
            held += batch.num_rows
            if held >= SEND_ROWS:
                yield _messages(owner_bits, np.concatenate(found))
                found, held = [], 0
        if held:
            yield _messages(owner_bits, np.concatenate(found))

    def answer(messages: pa.Table) -> pa.Table:
        owner, bitmap = _owned_duplicates(owner_bits, slot_bits, messages)
        return pa.table({"owner": pa.array([owner], pa.int32()), "bitmap": pa.array([bitmap.tobytes()], pa.binary())})

    sent = docs.select(text).mapInArrow(send, _MESSAGE)
    answers = sent.groupBy("owner").applyInArrow(answer, "owner int, bitmap binary")
    size = (1 << slot_bits) // 8 >> owner_bits
    slots = bytearray((1 << slot_bits) // 8)
    for row in answers.collect():  # bounded in total by the most slots
        slots[row["owner"] * size : (row["owner"] + 1) * size] = row["bitmap"]
    return slot_bits, bytes(slots)


def _with_suspicion(docs: DataFrame, text: str) -> DataFrame:
    """Append ``__key``: the normalised text where its slot is marked, else null."""
    slot_bits, bitmap = duplicate_slots(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    place = docs.columns.index(text)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            texts = utf8_rows(batch.column(place))
            at = (_fingerprints(texts) >> np.uint64(64 - slot_bits)).astype(np.int64)
            marked = (slots[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            keys = pa.array([lower_ascii(t) if m else None for t, m in zip(texts, marked, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "__key"])

    return docs.mapInArrow(mark, extended(docs.schema, __key="binary"))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Say for every row whether it stays and which row stands for its text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id
    among the equal texts), ``group_size`` (their number), ``kept`` and
    ``text_sha256`` (of the normalised text). A null text counts as empty. A
    null id is smaller than any other. Rows that repeat both id and text count
    in the group's size, and one of them is kept. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hashlib.sha256(lower_ascii(t)).hexdigest() for t in utf8_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.string())], ["doc_id", "text_sha256"])

    digests = rows.mapInArrow(digest, extended(rows.select("doc_id").schema, text_sha256="string"))
    rows_by_text = digests.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    groups = (
        _with_suspicion(rows, "text")
        .where("__key is not null")
        .groupBy("__key")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("__key", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    joined = rows_by_text.join(groups, "text_sha256", "left")
    each = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of every group of equal texts, the one with the largest id.

    All columns of ``docs`` are kept. Texts without a possible copy stay where
    they are and are not shuffled. Of rows that repeat both id and text one
    stays. Column types must be orderable, so that ties are settled by the
    remaining columns and reruns agree.
    """
    marked = _with_suspicion(docs, text)
    rest = [c for c in docs.columns if c != doc_id]
    whole = F.struct(F.col(doc_id), *[F.col(c) for c in rest])
    chosen = marked.where("__key is not null").groupBy("__key").agg(F.max(whole).alias("__row"))
    return marked.where("__key is null").select(docs.columns).unionByName(chosen.select("__row.*"))

"""Remove passages that occur elsewhere, found by ordering suffixes to a limited depth.

A passage of ``length`` bytes repeats if two suffixes agree in their first
``length`` bytes. Sorting all suffixes by most-significant digits, no deeper
than that, leaves equal suffixes in equal groups. Two things keep the passes
small. The first digit is taken at places that the text itself chooses: the
least hash among the short strings within reach, which equal passages choose
alike. Only places whose short string occurs again go on, so text without a
repeat is never moved. The second digit covers the rest of the depth, for
every suffix that starts within reach before such a place; suffixes that agree
in both digits are exactly the repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows
from tickloom.session import scratch_path

#: Bytes of the short strings that make the first digit.
GRAM = 40
#: Texts with the same short string that are compared in one task; more of them are compared suffix by suffix.
GROUP_ROWS = 20_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = (first ^ (first >> np.uint64(31))) * _A + (second ^ (second >> np.uint64(29))) * _B
    return value ^ (value >> np.uint64(32))


def string_hashes(text: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes (8 or more) at every position, by joining ever longer strings."""
    if len(text) < width:
        return np.empty(0, np.uint64)
    hashes, size = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).astype(np.uint64), 8
    while 2 * size <= width:
        hashes, size = _mixed(hashes[:-size], hashes[size:]), 2 * size
    return _mixed(hashes[: len(hashes) - (width - size)], hashes[width - size :]) if size < width else _mixed(hashes, hashes)


def _sliding(values: np.ndarray, width: int, choose: np.ufunc, filler: int) -> np.ndarray:
    """``choose`` over every ``width`` neighbouring values, from running ones forwards and backwards in blocks."""
    padded = np.full(-(-len(values) // width) * width, filler, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = choose.accumulate(blocks, axis=1).ravel()
    back = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose short string has the least hash in some passage of ``length`` bytes, and those hashes."""
    hashes, reach = string_hashes(text, GRAM), length - GRAM + 1
    if len(hashes) < reach:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _sliding(hashes, reach, np.minimum, np.iinfo(np.uint64).max)
    edge = np.zeros(reach - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), reach, np.maximum, 0) == hashes)
    return places, hashes[places]


def _suffixes(grams: np.ndarray, lefts: np.ndarray, contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every suffix in the contexts its context's number, start in it, and digits down to ``length``."""
    sizes = np.array([len(c) for c in contexts], np.int64)
    hashes = string_hashes(b"".join(contexts), length)
    counts = sizes - length + 1
    number = np.repeat(np.arange(len(contexts)), counts)
    start = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    digits = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + start]
    place = (lefts[number] - start).astype(np.uint64)
    return number, start, _mixed(_mixed(digits, grams[number]), place)


def repeated_ranges(grams: np.ndarray, lefts: np.ndarray, contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each context that repeated passages cover; the end is 0 where there is none.

    All passages of a context hold its anchor, so what they cover is one range.
    Equal contexts are compared once and cover each other whole.
    """
    names = np.array([xxhash.xxh64_intdigest(c) for c in contexts], np.uint64) ^ grams * _A + lefts.astype(np.uint64)
    _, first, same, copies = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    number, start, digits = _suffixes(grams[first], lefts[first], [contexts[i] for i in first], length)
    ordered = np.sort(digits)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(again, digits), max(0, len(again) - 1))
    hit = (copies[number] > 1) | (again[at] == digits if len(again) else False)
    low, high = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
    np.minimum.at(low, number[hit], start[hit])
    np.maximum.at(high, number[hit], start[hit] + length)
    return low[same], high[same]


def _surroundings(content: bytes, row: int, places: list[int], crowded: bool, length: int) -> Iterator[tuple]:
    """What lies within reach of the places of one short string in a text.

    Surroundings that the text holds twice, as in runs of one word, are settled
    here: their ranges are merged and given without content, and one copy goes
    on to meet other texts.
    """
    gram = xxhash.xxh64_intdigest(content[places[0] : places[0] + GRAM]) - (1 << 63)
    alike: dict[tuple[int, bytes], list[int]] = {}
    for at in places:
        begin = max(0, at - length + GRAM)
        alike.setdefault((at - begin, content[begin : at + length]), []).append(begin)
    settled: list[list[int]] = []
    for (left, context), begins in alike.items():
        if len(context) >= length:
            yield gram, crowded, row, begins[0], begins[0] + len(context), left, context
            for begin in begins if len(begins) > 1 else ():
                if settled and settled[-1][0] <= begin <= settled[-1][1]:
                    settled[-1][1] = max(settled[-1][1], begin + len(context))
                else:
                    settled.append([begin, begin + len(context)])
    for begin, end in settled:
        yield gram, False, row, begin, end, 0, None


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Take every byte out of the texts that lies in a passage of ``length`` bytes starting anywhere else too.

    Passages are judged on the texts as given, may overlap, and may repeat
    within one text; they never cross texts. Returns one row per input row:
    ``doc_id``, ``kept`` (the remaining UTF-8 bytes, which may begin or end
    inside a character) and ``removed`` (ranges of bytes, none touching the
    next). A null text counts as empty; rows that repeat id and text remove
    each other; other columns are ignored; an empty table gives an empty result.
    """
    spark, reach = docs.sparkSession, length - GRAM
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [])
            for content, row in zip(utf8_rows(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                places, grams = anchors(content, length)
                order = np.argsort(grams, kind="stable")
                values, starts = np.unique(grams[order], return_index=True)
                columns[0].extend(values.view(np.int64).tolist())
                columns[1].extend([row] * len(values))
                columns[2].extend(np.split(places[order], starts[1:]) if len(values) else [])
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["gram", "row", "places"])

    path = scratch_path(spark, "anchors")
    rows.select("text", "row").mapInArrow(find, "gram long, row long, places array<long>").write.parquet(path)
    placed = spark.read.parquet(path)
    counted = placed.groupBy("gram").agg(F.sum(F.size("places")).alias("all"), F.count("*").alias("texts"))
    shared = counted.where("all > 1").select("gram", (F.col("texts") > group_rows).alias("crowded"))
    suspects = placed.join(shared, "gram").groupBy("row").agg(F.collect_set(F.struct("places", "crowded")).alias("found"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "crowded", "row", "begin", "end", "left", "context"]
        types = [pa.int64(), pa.bool_(), *[pa.int64()] * 4, pa.binary()]
        for batch in batches:
            for content, row, found in zip(utf8_rows(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                around = [piece for group in found for piece in _surroundings(content, row, group["places"], group["crowded"], length)]
                if around:
                    columns = [pa.array(c, t) for c, t in zip(zip(*around, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = "gram long, crowded boolean, row long, begin long, end long, left long, context binary"
    contexts = rows.join(suspects, "row").select("doc_id", "text", "row", "found").mapInArrow(surround, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            if table.num_rows >= 10_000:
                grams = table["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))  # the last group may go on
                yield from ranges(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        yield from ranges(pa.Table.from_batches(held)) if held else ()

    def ranges(table: pa.Table) -> Iterator[pa.RecordBatch]:
        settled = table.filter(pc.is_null(table["context"]))
        yield from settled.select(["row", "begin", "end"]).to_batches()
        table = table.filter(pc.is_valid(table["context"]))
        if table.num_rows:
            low, high = repeated_ranges(
                table["gram"].to_numpy().view(np.uint64), table["left"].to_numpy(), table["context"].to_pylist(), length
            )
            begin, hit = table["begin"].to_numpy(), high > 0
            columns = [table["row"].to_numpy()[hit], (begin + low)[hit], (begin + high)[hit]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "begin", "end"])

    ordered = contexts.where("not crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram")
    covered = ordered.mapInArrow(compare, "row long, begin long, end long")
    if not shared.where("crowded").isEmpty():
        covered = covered.unionByName(_crowded_ranges(contexts.where("crowded"), length))
    spans = covered.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            for content, found in zip(utf8_rows(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                merged: list[dict] = []
                for span in sorted(found or [], key=lambda s: s["begin"]):
                    if merged and span["begin"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                starts, ends = [0, *(s["end"] for s in merged)], [*(s["begin"] for s in merged), len(content)]
                kept.append(b"".join(content[a:b] for a, b in zip(starts, ends, strict=True)))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, kind)], ["doc_id", "kept", "removed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    joined = rows.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {id_type}, kept binary, removed array<struct<begin: long, end: long>>")


def _crowded_ranges(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated passages around short strings that occur very often: counted one by one, so no task holds a group."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owner, begin, left = (batch.column(i).to_numpy() for i in range(4))
            number, start, digits = _suffixes(grams.view(np.uint64), left, batch.column(4).to_pylist(), length)
            columns = [digits.view(np.int64), owner[number], begin[number] + start]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digits", "row", "begin"])

    suffixes = contexts.select("gram", "row", "begin", "left", "context").mapInArrow(spell, "digits long, row long, begin long")
    again = suffixes.groupBy("digits").agg(F.count("*").alias("copies")).where("copies > 1")
    return suffixes.join(again, "digits").select("row", "begin", (F.col("begin") + length).alias("end"))

"""Mix sources to target weights by drawing fixed-length blocks.

The documents of a source are laid end to end as one stream of words and cut
into blocks of equal length. The output is a sequence of slots, split into
shards. Every shard draws how many of its slots each source fills; the draws
are multinomial, given that all shards together meet each source's target
exactly. A source's slots walk through a pseudorandom permutation of its
blocks, so no block comes a second time before all have come once. Shards need
no shared state: each finds its draws and the number of slots before it by
halving the sequence with seeds that depend only on the position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows
from tickloom.session import cut_lineage

#: A word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that are ordered together when documents are laid end to end.
ROWS_IN_ORDER = 4096
#: Largest population that NumPy's hypergeometric draw takes.
_EXACT_DRAW = 10**9


@dataclass(frozen=True)
class Mix:
    """What the mix should hold.

    ``share``: words of the mix as a share of all words. ``weights``: of the
    sources by code point, null last, repeating. ``most``: how often a source
    may be repeated at most; what that cuts off goes to the other sources by
    weight.
    """

    share: float = 1.5
    weights: tuple[float, ...] = (5, 2, 1)
    most: float = 2.0
    block_words: int = 128
    shard_slots: int = 4096
    seed: int = 17


def source_targets(sizes: Sequence[int], mix: Mix) -> list[float]:
    """Words to take from each source, given the sources' sizes in their order."""
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    left, targets = mix.share * sum(sizes), [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        total = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / total > mix.most * sizes[i]]
        for i in over or free:
            targets[i] = mix.most * sizes[i] if over else left * weights[i] / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free = [i for i in free if i not in set(over)]
    return targets


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, computed for each index alone.

    A four-round Feistel network permutes the next even power of two; indexes
    that land outside the range are permuted again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((seed * 1_000_003 + turn * 7919 + 1) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) & mask
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= size
    return out.astype(np.int64)


def _split(quotas: np.ndarray, slots: int, seed: Sequence[int]) -> np.ndarray:
    """Draw how many of each source's remaining blocks fall into the first ``slots`` slots."""
    rng, rest, drawn = np.random.default_rng(seed), int(quotas.sum()), np.zeros_like(quotas)
    for i, quota in enumerate(quotas.tolist()):
        rest -= quota
        low, high = max(0, slots - rest), min(quota, slots)
        if low == high:
            drawn[i] = low
        elif quota + rest < _EXACT_DRAW:
            drawn[i] = rng.hypergeometric(quota, rest, slots)
        else:
            chance, population = quota / (quota + rest), quota + rest
            spread = (slots * chance * (1 - chance) * (population - slots) / (population - 1)) ** 0.5
            drawn[i] = min(high, max(low, round(rng.normal(slots * chance, spread))))
        slots -= int(drawn[i])
    return drawn


def shard_draws(quotas: Sequence[int], shard: int, shards: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that each source gives before a shard, and those it gives to the shard."""
    before, here, low, high = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        first = _split(here, (middle - low) * shard_slots, [seed, low, high])
        if shard < middle:
            here, high = first, middle
        else:
            before, here, low = before + first, here - first, middle
    return before, here


def draw_blocks(spark: SparkSession, blocks: Sequence[int], quotas: Sequence[int], mix: Mix) -> DataFrame:
    """The mix as a table of slots: ``shard``, ``slot``, ``source_no``, ``block`` and ``turn``.

    ``blocks`` are the sources' block counts, ``quotas`` how many are drawn.
    ``turn`` counts how often the block has come before.
    """
    shards = -(-sum(quotas) // mix.shard_slots)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, here = shard_draws(quotas, shard, shards, mix.shard_slots, mix.seed)
                numbers = np.repeat(np.arange(len(here)), here)
                index = np.concatenate([np.arange(b, b + n) for b, n in zip(before, here, strict=True)])
                turn = index // np.array(blocks)[numbers]
                block = np.empty_like(index)
                for i in np.flatnonzero(here).tolist():
                    own = numbers == i
                    block[own] = permute(index[own] % blocks[i], blocks[i], mix.seed + i)
                slot = np.random.default_rng([mix.seed, shard]).permutation(len(index))
                columns = [np.full(len(index), shard), slot, numbers, block, turn]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "slot", "source_no", "block", "turn"])

    return spark.range(shards).mapInArrow(draw, "shard long, slot long, source_no long, block long, turn long")


def _laid_out(docs: DataFrame, order: list[str]) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Add ``__no`` (the source's number) and ``__start`` (words before the row in its source)."""
    totals = docs.groupBy("__source").agg(F.sum("__size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["__source"] is None, r["__source"] or ""))  # one row per source
    numbers = docs.sparkSession.createDataFrame(
        [(r["__source"], i) for i, r in enumerate(totals)], "__name string, __no long"
    )
    buckets = max(1, sum(r["rows"] for r in totals) // ROWS_IN_ORDER)
    numbered = docs.join(F.broadcast(numbers), F.col("__source").eqNullSafe(F.col("__name"))).drop("__name")  # one row per source
    spread = numbered.withColumn("__bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)))
    before = Window.partitionBy("__no").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        spread.groupBy("__no", "__bucket")
        .agg(F.sum("__size").alias("__sum"))
        .select("__no", "__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    )
    inside = Window.partitionBy("__no", "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = spread.withColumn("__start", F.sum("__size").over(inside) - F.col("__size"))
    placed = running.join(bases, ["__no", "__bucket"]).withColumn("__start", F.col("__start") + F.col("__base"))
    return placed.drop("__bucket", "__base"), [r["size"] for r in totals]


def _taken_pieces(laid: DataFrame, sizes: Sequence[int], targets: Sequence[float], mix: Mix) -> DataFrame:
    """The words of each row that the mix takes: ``__no``, ``__start``, ``turn`` and the range ``from`` to ``to``."""
    blocks = [-(-size // mix.block_words) for size in sizes]
    quotas = [round(t * n / s) if s else 0 for t, n, s in zip(targets, blocks, sizes, strict=True)]
    slots = draw_blocks(laid.sparkSession, blocks, quotas, mix)
    width, end = F.lit(mix.block_words), F.col("__start") + F.col("__size")
    covered = F.sequence(F.floor(F.col("__start") / width), F.floor((end - 1) / width))
    pieces = laid.where("__size > 0").select("__no", "__start", "__size", F.explode(covered).alias("block"))
    # The planner takes the slots for a small range, so it is told not to broadcast them.
    return pieces.join(slots.withColumnRenamed("source_no", "__no").hint("merge"), ["__no", "block"]).select(
        "__no",
        "__start",
        "turn",
        (F.greatest(F.col("block") * width, "__start") - F.col("__start")).alias("from"),
        (F.least((F.col("block") + 1) * width, end) - F.col("__start")).alias("to"),
    )


def _sized(docs: DataFrame, source: str, text: str) -> list[F.Column]:
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return [F.col(source).cast("string").alias("__source"), words.alias("__size")]


def mix_report(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", mix: Mix = Mix()) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per input row: ``doc_id``, ``size`` (its words; null text:
    0), ``source_size`` and ``target`` (of its source) and ``taken``, repeats
    counted. No document gives more than ``mix.most`` times its words. Rows
    without a source form one of their own. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), *_sized(docs, source, text)))
    laid, sizes = _laid_out(rows, ["doc_id", "__size"])
    laid, targets = cut_lineage(laid), source_targets(sizes, mix)
    taken = _taken_pieces(laid, sizes, targets, mix).groupBy("__no", "__start").agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    stated = docs.sparkSession.createDataFrame(
        list(zip(range(len(sizes)), sizes, targets, strict=True)), "__no long, source_size long, target double"
    )
    counted = laid.where("__size > 0").join(taken, ["__no", "__start"], "left").unionByName(
        laid.where("__size = 0").withColumn("taken", F.lit(0).cast("long"))
    )
    return counted.join(stated, "__no").select(
        "doc_id", F.col("__size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def cut_words(text: bytes, ranges: list[tuple[int, int]]) -> str:
    """The given word ranges of a text, with the white space between their words as it was."""
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and merged[-1][1] == low:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    words = text.split()
    if merged == [[0, len(words)]]:
        return text.decode()
    ends, at = [], 0
    for word in words:
        at = text.index(word, at) + len(word)
        ends.append(at)
    return "\n".join(text[ends[a] - len(words[a]) : ends[b - 1]].decode() for a, b in merged)


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", mix: Mix = Mix()) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``.

    A document gives one row for each time that blocks of it come, holding the
    words taken that time; documents of which nothing is taken, and texts
    without words, give none. Rows that repeat an id are separate documents.
    """
    rows = docs.select("*", *_sized(docs, source, text), F.xxhash64(text).alias("__hash"))
    laid, sizes = _laid_out(rows, [doc_id, "__size", "__hash"])
    laid = cut_lineage(laid)
    pieces = _taken_pieces(laid, sizes, source_targets(sizes, mix), mix)
    turns = pieces.groupBy("__no", "__start", "turn").agg(F.collect_list(F.struct("from", "to")).alias("__ranges"))
    place = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(len(docs_columns)).to_pylist()
            cuts = [cut_words(t, [(r["from"], r["to"]) for r in taken]) for t, taken in zip(utf8_rows(batch.column(place)), ranges, strict=True)]
            columns = list(batch.columns[: len(docs_columns)])
            columns[place] = pa.array(cuts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    joined = laid.where("__size > 0").join(turns, ["__no", "__start"]).select(*docs_columns, "__ranges")
    return joined.mapInArrow(cut, docs.schema)

"""Drop lines that many documents share, comparing hashes instead of text.

Every line is hashed once, and the hashes are stored with their document and
position. They are then partitioned by ranges of the hash and sorted by document
and position, so that one pass over each partition meets a line's documents from
the largest id down: the first keeps the line, the others lose it. What returns
is a bitmap of the lines that each document keeps, which its text meets once.

A line that fills a large share of the corpus would weigh down one range. The few
such hashes are found first and settled by an aggregate with partial sums; their
number is bounded, so the answer is broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import scratch_path

#: Hashes that may be settled apart: those with at least this share of all lines.
HOT_SHARE = 1 / 4096
SPACES = " \t\n\x0b\x0c\r"
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """What equal lines share: the line without outer ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: str = "text") -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Two independent 64-bit hashes of every line that is long enough, with its row and position."""
    lines = docs.select("doc_id", "row", F.posexplode(text_lines()).alias("pos", "line")).withColumn("key", line_key(F.col("line")))
    return lines.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "row", "pos"
    )


def _frequent_hashes(lines: DataFrame, share: float) -> DataFrame:
    """The hashes that hold at least ``share`` of all lines: 1 / ``share`` rows at most."""
    most = max(1, round(1 / share))
    top = lines.agg(F.expr(f"approx_top_k(hash, {most}, {16 * most})").alias("top"), F.count("*").alias("n_lines"))
    return top.select("n_lines", F.inline("top")).where(F.col("count") >= share * F.col("n_lines")).select(F.col("item").alias("hash"))


def _dropped_if_frequent(lines: DataFrame, hot: DataFrame, min_docs: int) -> DataFrame:
    """Lines with a frequent hash that go; no row of them is shuffled but for the count of their documents."""
    found = lines.join(F.broadcast(hot), "hash", "left_semi")
    without_id = F.max(F.col("doc_id").isNull().cast("int"))
    keepers = (
        found.groupBy("hash", "check")
        .agg(F.max("doc_id").alias("keeper"), (F.count_distinct("doc_id") + without_id).alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )
    return found.join(F.broadcast(keepers), ["hash", "check"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))


def _dropped_in_ranges(lines: DataFrame, hot: DataFrame, min_docs: int) -> DataFrame:
    """All other lines that go, met in the order of hash, document and position."""
    documents = Window.partitionBy("hash", "check").orderBy(F.desc_nulls_last("doc_id"))
    every = documents.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranged = lines.join(F.broadcast(hot), "hash", "left_anti").repartitionByRange("hash", "check")
    ordered = ranged.sortWithinPartitions("hash", "check", F.desc_nulls_last("doc_id"), "pos")
    placed = ordered.withColumn("place", F.dense_rank().over(documents)).withColumn("n_docs", F.max("place").over(every))
    return placed.where((F.col("place") > 1) & (F.col("n_docs") >= min_docs))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, hot_share: float = HOT_SHARE) -> DataFrame:
    """A bitmap of the lines that stay, for every document that loses any.

    ``docs`` has ``doc_id``, ``text`` and ``row``, which tells rows of one id
    apart. ``keep`` lists 64-bit words in order; words of which all lines stay
    are left out.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "line-hashes")
    _hashed_lines(docs, min_chars).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    _frequent_hashes(lines, hot_share).write.parquet(f"{path}/frequent")
    hot = spark.read.parquet(f"{path}/frequent")
    columns = ["doc_id", "row", "pos"]
    dropped = _dropped_in_ranges(lines, hot, min_docs).select(columns).unionAll(_dropped_if_frequent(lines, hot, min_docs).select(columns))
    word = F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    words = dropped.repartition("doc_id", "row").groupBy("doc_id", "row", word).agg(F.bitwise_not(F.bit_or(bit)).alias("lines"))
    return words.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("word", "lines"))).alias("keep"))


def _kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set or beyond the bitmap."""

    def filled(entry: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get(keep, at - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1), F.array(entry["lines"]))

    def bits(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda at: F.getbit(word, at))

    every_bit = F.flatten(F.transform(F.flatten(F.transform(keep, filled)), bits))
    marked = F.zip_with(lines, every_bit, lambda line, bit: F.when(F.coalesce(bit, F.lit(1)) == 1, line))
    return F.filter(marked, lambda line: line.isNotNull())


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3, hot_share: float = HOT_SHARE
) -> DataFrame:
    """Every document without the lines that a document with a larger id also has.

    Lines are equal when they agree but for outer white space and the case of
    A-Z. Those of at least ``min_chars`` characters that ``min_docs`` documents
    hold stay in the largest id alone, there as often as they occur. Returns
    ``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``,
    one row per input row.

    A null or empty text is one empty line. Rows that repeat an id count as one
    document, and so do all rows without an id, whose id is the smallest. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("text"))
    keep = keep_bitmaps(rows, min_chars, min_docs, hot_share).withColumnsRenamed({"doc_id": "of", "row": "of_row"})
    same_row = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row"))
    lines = text_lines()
    kept = F.when(F.col("keep").isNull(), lines).otherwise(_kept_lines(lines, F.col("keep")))
    return (
        rows.join(keep.hint("shuffle_hash"), same_row, "left")
        .select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
        .select("doc_id", F.array_join("kept", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
    )

"""Groups of tickers that move together, from the closest pair up to the whole list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that a task gathers before it drops those that close a ring.
GATHERED = 1 << 20
#: Parts whose links are merged into one part at a time.
MERGED_PARTS = 16
PAIR = pa.schema([("ticker_a", pa.string()), ("ticker_b", pa.string()), ("correlation", pa.float64())])


def strongest_links(pairs: pa.Table) -> tuple[pa.Table, list[int]]:
    """The pairs that connect tickers not yet connected, from the highest correlation down.

    Also returns how many tickers each link connects. A pair that closes a ring
    here closes one among more pairs too, so links of parts can be merged.
    """
    pairs = pairs.sort_by([("correlation", "descending"), ("ticker_a", "ascending"), ("ticker_b", "ascending")])
    names, ends = np.unique(np.array(pairs["ticker_a"].to_pylist() + pairs["ticker_b"].to_pylist(), object), return_inverse=True)
    parent, size = list(range(len(names))), [1] * len(names)

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    kept, sizes = [], []
    for i, (a, b) in enumerate(ends.reshape(2, -1).T.tolist()):
        a, b = root(a), root(b)
        if a != b:
            a, b = (a, b) if size[a] >= size[b] else (b, a)
            parent[b], size[a] = a, size[a] + size[b]
            kept.append(i)
            sizes.append(size[a])
    return pairs.take(pa.array(kept, pa.int64())), sizes


def _links_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, waiting, held = PAIR.empty_table(), [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held >= GATHERED:
            links, _ = strongest_links(pa.concat_tables([links, pa.Table.from_batches(waiting).cast(PAIR)]))
            waiting, held = [], 0
    if waiting:
        links, _ = strongest_links(pa.concat_tables([links, pa.Table.from_batches(waiting).cast(PAIR)]))
    yield from links.to_batches()


def correlation_groups(correlations: DataFrame) -> DataFrame:
    """The links of a strongest spanning tree over all pairs, numbered from the highest correlation.

    ``correlations`` has ``ticker_a``, ``ticker_b`` and ``correlation``; null
    ones are ignored. ``group_size`` counts the tickers connected once the link
    is made. Each part of the pairs keeps its own links, at most one per ticker,
    and parts are merged step by step, so that the last task holds few more links
    than there are tickers.
    """
    pairs = correlations.where(F.col("correlation").isNotNull()).select("ticker_a", "ticker_b", F.round("correlation", 8).alias("correlation"))
    schema = "ticker_a string, ticker_b string, correlation double"
    links = pairs.mapInArrow(_links_of_part, schema).repartition(MERGED_PARTS, "ticker_a").mapInArrow(_links_of_part, schema)

    def number(merged: pa.Table) -> pa.Table:
        tree, sizes = strongest_links(merged.select(PAIR.names))
        columns = {"link_no": pa.array(range(1, len(sizes) + 1), pa.int64())} | {name: tree[name] for name in PAIR.names}
        return pa.table(columns | {"group_size": pa.array(sizes, pa.int64())})

    return links.withColumn("tree", F.lit(0)).groupBy("tree").applyInArrow(number, f"link_no bigint, {schema}, group_size bigint")

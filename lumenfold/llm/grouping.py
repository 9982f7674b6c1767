"""Work on groups of rows without letting one task hold a large group, and components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize


def in_blocks(rows: DataFrame, key: str, spread: str, size: int) -> DataFrame:
    """Drop groups of one row and deal larger ones out in blocks: adds ``home`` and ``other``.

    A group of up to ``size`` rows is one block, paired with itself. A larger one is
    cut into n blocks by a hash of ``spread``, and every pair of blocks becomes a task
    of its own: each row is then present n times, and each pair of rows meets in
    exactly one pair of blocks (rows of one block meet where home and other agree).
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / size).cast("int")
    dealt = rows.join(counts, key).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(spread), F.col("blocks")).cast("int"))
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("partner", meets)
    return dealt.select(
        *[c for c in rows.columns],
        F.least("block", "partner").alias("home"),
        F.greatest("block", "partner").alias("other"),
        F.col("block"),
    )


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``function`` on Arrow tables made of whole groups, many small groups at a time.

    Rows reach it sorted by ``keys``, so it can find the groups' edges with array operations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            edge = _last_edge(batch, keys)
            if held and (edge or not _same_group(held[-1], batch, keys)):
                held.append(batch.slice(0, edge))
                yield from function(pa.Table.from_batches(held).combine_chunks())
                held = []
            elif edge:
                yield from function(pa.Table.from_batches([batch.slice(0, edge)]))
            held.append(batch.slice(edge))
        if held:
            yield from function(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _last_edge(batch: pa.RecordBatch, keys: list[str]) -> int:
    """Where the last group of a sorted batch begins."""
    edge = 0
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changed = np.flatnonzero(values[1:] != values[:-1])
        edge = max(edge, int(changed[-1]) + 1 if len(changed) else 0)
    return edge


def _same_group(before: pa.RecordBatch, after: pa.RecordBatch, keys: list[str]) -> bool:
    return all(before.column(k)[-1] == after.column(k)[0] for k in keys)


def group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Offsets of the groups in a table sorted by ``keys``, with its length at the end."""
    changed = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        root = new[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (a, b): rows (id, component), the smallest id reachable.

    Alternates two steps until nothing changes: every id hands its larger neighbours
    to the smallest one it knows, then its smaller ones. Links become stars around
    the smallest ids in a logarithmic number of steps. Minima are aggregated before
    rows move, so an id with very many links costs no task more than others.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(spark, links, "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = materialize(spark, small.select("link.*").where("a <> b").distinct(), "links")

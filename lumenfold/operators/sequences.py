"""Ordered per-key sequences that stay distributed when one key is very large.

A ``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a large share of the table (a long-running unit, say) becomes one
huge, skewed task.  These operators never partition by the key alone:

* :func:`with_positions` numbers rows 0, 1, 2, ... within each key in sort
  order.  Rows are first grouped by (key, bucket), where the bucket is a
  coarse, order-preserving function of the sort column; each bucket is
  numbered locally and shifted by the running count of the key's earlier
  buckets, which comes from a small per-bucket count table.
* :func:`halo_chunks` cuts each key's positions into chunks of fixed size and
  copies the last ``halo`` rows of every chunk into the next one.  Any window
  frame reaching at most ``halo`` rows back can then be evaluated per
  (key, chunk), a partition of bounded size, and the copies are dropped after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of a key's sequence; window partitions hold at most CHUNK + halo rows.
DEFAULT_CHUNK = 8192
# Width of a position bucket, in units of the leading sort column.
DEFAULT_BUCKET_WIDTH = 4096


def with_positions(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column | None = None,
    pos_col: str = "pos",
) -> DataFrame:
    """``df`` with ``pos_col``: the 0-based rank of each row within its key, by ``order``.

    ``bucket`` must be non-decreasing along ``order`` (by default the leading
    order column divided by :data:`DEFAULT_BUCKET_WIDTH`).  Ties in ``order``
    are broken arbitrarily but consistently within one evaluation.
    """
    key, order = list(key), list(order)
    if bucket is None:
        bucket = F.floor(F.col(order[0]) / F.lit(DEFAULT_BUCKET_WIDTH))
    b = f"__{pos_col}_bucket"
    staged = df.withColumn(b, bucket)
    local = staged.withColumn(
        f"__{pos_col}_local", F.row_number().over(Window.partitionBy(*key, b).orderBy(*order)) - 1
    )
    counts = staged.groupBy(*key, b).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, b, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(f"__{pos_col}_offset"))
    return (
        local.join(offsets, [*key, b])
        .withColumn(pos_col, (F.col(f"__{pos_col}_offset") + F.col(f"__{pos_col}_local")).cast("long"))
        .drop(b, f"__{pos_col}_local", f"__{pos_col}_offset")
    )


def halo_chunks(
    df: DataFrame, halo: int, chunk: int = DEFAULT_CHUNK, pos_col: str = "pos", chunk_col: str = "chunk"
) -> DataFrame:
    """Rows tagged with ``chunk_col`` and ``home``; each chunk also holds the previous chunk's last ``halo`` rows.

    Rows with ``home`` false are the copies; evaluate frames per (key, chunk)
    ordered by ``pos_col`` and keep only ``home`` rows.
    """
    if halo >= chunk:
        raise ValueError("halo must be smaller than the chunk")
    own = F.floor(F.col(pos_col) / F.lit(chunk))
    copies = F.when((F.col(pos_col) % F.lit(chunk)) >= F.lit(chunk - halo), own + 1)
    tagged = df.withColumn("__chunks", F.filter(F.array(own, copies), lambda c: c.isNotNull()))
    return (
        tagged.withColumn(chunk_col, F.explode("__chunks"))
        .withColumn("home", F.col(chunk_col) == own)
        .drop("__chunks")
    )


def chunk_window(key: Sequence[str], pos_col: str = "pos", chunk_col: str = "chunk") -> Window:
    """The window of one key's chunk in sequence order."""
    return Window.partitionBy(*key, chunk_col).orderBy(pos_col)

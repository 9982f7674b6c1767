"""Near-duplicate embeddings by lattice hashing, with exact cosines.

Each of ``TABLES`` random projections maps a unit vector to eight dimensions, where
it is decoded to the nearest point of the E8 lattice. A vector is filed under that
cell and under the ``PROBES`` - 1 next nearest cells, so two close vectors on either
side of a border still meet. Vectors that share a cell and a label are compared by
their exact cosine.

A pair may meet in several cells. It counts only in the first one that the two
share, which both rows' cell lists tell, so links are counted without ever being
listed. Cells of any size are compared in blocks.

Defined cases: vectors that are null, zero, or hold a null or non-finite component,
and vectors without a label, link with nothing. Vectors of another length than most
are compared only with their own kind. Rows that repeat an id count as one vector.
An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.grouping import components, group_edges, in_blocks, map_groups, roots

COSINE = 0.93
TABLES = 16
PROBES = 4
# Finer cells hold fewer strangers but miss more pairs: with these values pairs at the threshold meet with a
# chance of about 0.9, pairs at 0.96 nearly always.
SCALE = 1.4
BLOCK = 1024
VECTOR_SCHEMA = "id long, unit binary, cells array<long>"


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    found = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1, -1), repeat=2):
            row = np.zeros(8)
            row[i], row[j] = a, b
            found.append(row)
    found += [np.array(s) / 2 for s in itertools.product((1, -1), repeat=8) if np.prod(s) == 1]
    return np.array(found)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    point = np.rint(x)
    error = x - point
    worst = np.abs(error).argmax(axis=1)
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    point[odd, worst[odd]] += np.where(error[odd, worst[odd]] >= 0, 1, -1)
    return point


def decode(x: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice: even points, or even points moved by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells_of(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Hashed cells of unit vectors: an array (vectors, tables, probes)."""
    steps = _minimal_vectors()
    factors = np.random.default_rng(11).integers(0, 1 << 62, 9, np.int64) * 2 + 1
    out = np.empty((len(units), tables, probes), np.int64)
    for t in range(tables):
        projection = np.random.default_rng([5, t, units.shape[1]]).normal(size=(units.shape[1], 8)) * scale
        x = units @ projection
        home = decode(x)
        near = np.argsort(-((x - home) @ steps.T), axis=1, kind="stable")[:, : probes - 1]
        points = np.concatenate([home[:, None], home[:, None] + steps[near]], axis=1)
        with np.errstate(over="ignore"):
            out[:, t] = ((2 * points).astype(np.int64) * factors[:8]).sum(axis=2) ^ (factors[8] * (t + 1))
    return out


def _file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vector and labelled cells of every vector that can link."""
    for batch in batches:
        rows = batch.to_pylist()
        sound = []
        for row in rows:
            values = row["embedding"]
            if values and None not in values:
                vector = np.array(values, np.float64)
                size = np.sqrt(vector @ vector)
                if np.isfinite(size) and size > 0:
                    sound.append((row["vec_id"], row["label"], vector / size))
        for width, group in itertools.groupby(sorted(sound, key=lambda r: len(r[2])), key=lambda r: len(r[2])):
            ids, labels, vectors = zip(*group, strict=True)
            units = np.array(vectors)
            salt = np.array([hash((int(x), width)) for x in labels], np.int64)
            with np.errstate(over="ignore"):
                cells = cells_of(units).reshape(len(units), -1) ^ (salt[:, None] * np.int64(-7046029254386353131))
            bounds = pa.array(np.arange(len(units) + 1) * cells.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(cells.reshape(-1)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([u.tobytes() for u in units], pa.binary()), lists], ["id", "unit", "cells"])


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First cell, by table and then by number, that two rows share; arrays (pairs, tables, probes)."""
    shared = np.where((a[:, :, :, None] == b[:, :, None, :]).any(axis=3), a, np.iinfo(np.int64).max)
    lowest = shared.min(axis=2)
    table = (lowest != np.iinfo(np.int64).max).argmax(axis=1)
    return lowest[np.arange(len(a)), table]


def _count_links(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links of each row within each cell: how many, and the first row of its cluster there."""
    edges = group_edges(table, ["cell", "home", "other"])
    ids, cell = table.column("id").to_numpy(), table.column("cell").to_numpy()
    home, other = table.column("home").to_numpy(), table.column("other").to_numpy()
    side = table.column("block").to_numpy() == home
    units = table.column("unit").to_pylist()
    cells = np.array(table.column("cells").combine_chunks().flatten()).reshape(table.num_rows, TABLES, PROBES)
    out: list[tuple[np.ndarray, ...]] = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1)
        i, j = np.nonzero(np.triu(own @ own.T >= COSINE, 1))
        if home[a] != other[a]:
            apart = side[a:b][i] != side[a:b][j]
            i, j = i[apart], j[apart]
        if not len(i):
            continue
        first = np.concatenate([_first_shared(cells[a + i[k : k + 20_000]], cells[a + j[k : k + 20_000]]) for k in range(0, len(i), 20_000)])
        i, j = i[first == cell[a]], j[first == cell[a]]
        counts = np.bincount(i, minlength=b - a) + np.bincount(j, minlength=b - a)
        linked = np.flatnonzero(counts)
        out.append((ids[a:b][linked], counts[linked], ids[a:b][roots(b - a, i, j)[linked]]))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], ["a", "n", "b"])


def similar_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept."""
    single = vectors.select("vec_id", "embedding", "label").where("label is not null").dropDuplicates(["vec_id"])
    filed = materialize(spark, single.mapInArrow(_file_vectors, VECTOR_SCHEMA), "lattice-cells")
    met = materialize(spark, in_blocks(filed.select("id", F.explode("cells").alias("cell")), "cell", "id", BLOCK), "lattice-meetings")
    links = map_groups(met.join(filed, "id"), ["cell", "home", "other"], _count_links, "a long, n long, b long")
    links = materialize(spark, links, "lattice-links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    found = components(spark, links.select("a", "b")).withColumnRenamed("id", "vec_id")
    rows = vectors.select("vec_id").join(counts, "vec_id", "left").join(found, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

"""Isolation forest over array features (Liu, Ting and Zhou 2008).

Fitting: every tree draws its own sample of at most ``max_samples`` keys by a
seeded hash (a filter, no global sort), so features are built for chosen rows
only; each tree is grown by a grouped pandas function on its bounded sample, and
the forest comes back as a small node table.  Scoring: the node table, bounded by
``trees * (2 * max_samples - 1)`` rows, is shipped to every task, which scores the
windows of many units at a time where their rows lie and returns their keys and scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772157
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left_child int, right_child int, size long, depth int"


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _features(pdf_col: pd.Series) -> np.ndarray:
    mat = np.array([np.asarray(v, dtype=float) for v in pdf_col], dtype=float)
    return np.nan_to_num(mat, nan=0.0)


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node_id] = (-1, 0.0, -1, -1, len(idx), depth)
            return node_id
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes[node_id] = (-1, 0.0, -1, -1, len(idx), depth)
            return node_id
        f = int(rng.choice(candidates))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        nodes[node_id] = (f, thr, -1, -1, len(idx), depth)
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (f, thr, left, right, len(idx), depth)
        return node_id

    build(np.arange(len(x)), 0)
    return nodes


def draw_samples(
    keys: DataFrame, key_cols: list[str], trees: int = 100, max_samples: int = 256, seed: int = 42
) -> tuple[DataFrame, int]:
    """Choose every tree's rows by their keys alone: one row of ``keys`` per tree and choice, and the sample size."""
    total = keys.count()
    sample_size = int(min(max_samples, total))
    # Keep each row for a tree with probability about 8x the share needed, then
    # take the sample_size smallest hash draws of that tree.
    keep = min(1.0, 8.0 * sample_size / max(total, 1))
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols])
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))

    def draw(t, k):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), t, k), 11) / F.lit(float(2**53))

    # Exploded, the key is put together once for a row and not once for each tree, and the draws run as compiled code.
    keyed = keys.select("*", F.explode(F.array(key)).alias("key"))
    drawn = keyed.select("*", F.explode(tree_ids).alias("tree")).withColumn("u", draw(F.col("tree"), F.col("key")))
    candidates = drawn.where(F.col("u") < keep).drop("key")
    ranked = candidates.withColumn("r", F.row_number().over(Window.partitionBy("tree").orderBy("u", *key_cols)))
    return ranked.where(F.col("r") <= sample_size).drop("u", "r"), sample_size


def grow_trees(sample: DataFrame, sample_size: int, features_col: str = "features", seed: int = 42) -> DataFrame:
    """Grow one isolation tree on each tree's rows (tree, features) and return the node table."""
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(_features(pdf[features_col]), rng, max_depth)
        return pd.DataFrame(
            {
                "tree": tree,
                "node": np.arange(len(nodes), dtype=np.int32),
                "feature": [n[0] for n in nodes],
                "threshold": [n[1] for n in nodes],
                "left_child": [n[2] for n in nodes],
                "right_child": [n[3] for n in nodes],
                "size": [n[4] for n in nodes],
                "depth": [n[5] for n in nodes],
            }
        )

    return sample.select("tree", features_col).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def forest_arrays(nodes: DataFrame) -> list[tuple]:
    """Each tree as (levels, paths): every level's features and thresholds, and the path lengths below the last level.

    A leaf is carried down to the last level, so a row's place on the next level follows from its place and its side:
    right children stand on even places and left ones on odd.
    """
    table = nodes.orderBy("tree", "node").toPandas()
    forest = []
    for _, t in table.groupby("tree"):
        t = t.sort_values("node")
        leaf_extra = np.array([average_path(s) for s in t["size"]], dtype=float)
        children = t[["right_child", "left_child"]].to_numpy(np.int64)
        children = np.where(children < 0, np.arange(len(t))[:, None], children)
        feature, threshold = np.maximum(t["feature"].to_numpy(np.int64), 0), t["threshold"].to_numpy(float)
        levels, at = [], np.array([0])
        for _ in range(int(t["depth"].max())):
            levels.append((feature[at], threshold[at]))
            at = children[at].ravel()
        forest.append((levels, (t["depth"].to_numpy(float) + leaf_extra)[at]))
    return forest


def raw_scores(x: np.ndarray, forest: list[tuple], norm: float) -> np.ndarray:
    """-2^(-mean path length / norm) for every row of ``x``."""
    return scores_at(np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1], forest, norm)


def scores_at(values: np.ndarray, starts: np.ndarray, forest: list[tuple], norm: float) -> np.ndarray:
    """The raw score of each run of features that begins at ``starts`` in ``values``; runs may overlap."""
    total = np.zeros(len(starts))
    for levels, paths in forest:
        place = np.zeros(len(starts), dtype=np.int64)
        for feature, threshold in levels:
            go_left = values.take(starts + feature.take(place)) < threshold.take(place)
            place += place
            place += go_left
        total += paths.take(place)
    mean_path = total / max(len(forest), 1)
    return -np.power(2.0, -mean_path / norm)


def score_windows(chunks: DataFrame, columns: list[str], length: int, nodes: DataFrame, sample_size: int) -> DataFrame:
    """Score every window of ``length`` consecutive rows: (unit, end_cycle, end_ts, pos, raw), raw in [-1, 0].

    ``chunks`` holds (unit, chunk, pos, cycle, ts) and ``columns``, each chunk with the ``length - 1`` rows before it,
    so every window lies whole in the chunk of its last row. Tasks read their chunks in order, a batch of rows at a
    time with the last rows of the batch before it, so neither a small unit nor a large one costs more for each row.
    """
    forest = forest_arrays(nodes)
    norm = average_path(sample_size) or 1.0

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            held = rows.iloc[len(rows) - min(len(rows), length - 1) :]
            unit, chunk = rows["unit"].to_numpy(), rows["chunk"].to_numpy()
            # A chunk has no gaps: if the row length - 1 places before is of the same chunk, the window is whole.
            first = np.arange(max(len(rows) - length + 1, 0))
            last = first + length - 1
            first = first[(unit[first] == unit[last]) & (chunk[first] == chunk[last])]
            values = np.nan_to_num(rows[columns].to_numpy(dtype=float), nan=0.0).ravel()
            ends = rows.iloc[first + length - 1]
            raw = scores_at(values, first * len(columns), forest, norm)
            yield pd.DataFrame({"unit": ends["unit"], "end_cycle": ends["cycle"], "end_ts": ends["ts"], "pos": ends["pos"], "raw": raw})

    kept = chunks.select("unit", "chunk", "pos", "cycle", "ts", *columns)
    ordered = kept.repartition("unit", "chunk").sortWithinPartitions("unit", "chunk", "pos")
    return ordered.mapInPandas(score, "unit long, end_cycle int, end_ts timestamp, pos long, raw double")

"""Budgeted 0/1 selection per group by local search (annealing and tabu search).

Each group's items are gathered into one row (a selection problem needs all of
its items), the rows are spread over tasks by group, and every run of a group is
solved where its items are, so items are never copied for each run.  Runs are
seeded from (seed, group, run), so every record is reproducible and independent
of the partitioning.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Annealing schedule: start temperature, geometric cooling, floor; step cap.
INITIAL_TEMPERATURE = 1000.0
COOLING_RATE = 0.95
MIN_TEMPERATURE = 0.1
MAX_ITERATIONS = 1000
TABU_SIZE = 10
TABU_PATIENCE = 20
RUNS = 10
SEED = 42

RUN_SCHEMA = (
    "store_id long, run int, param_value double, chosen array<long>, total_weight long, value long, "
    "seconds double, trace array<long>"
)
# Run records that a task holds before it hands them on.
RECORDS_AT_ONCE = 1000
# Stores whose tabu searches a task moves on together.
STORES_AT_ONCE = 8
# Tasks per core for the searches: their input is small, their work is not.
TASKS_PER_CORE = 4


def _start(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(0, 2, size=n).astype(np.int8)


def anneal(
    weights: np.ndarray,
    values: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
    initial_temperature: float = INITIAL_TEMPERATURE,
    cooling_rate: float = COOLING_RATE,
    max_iterations: int = MAX_ITERATIONS,
):
    """Simulated annealing over single-item flips; returns (best selection mask, trace)."""
    n = len(weights)
    start = _start(rng, n)
    cur_w = int(weights @ start)
    cur_v = int(values @ start)
    cur_f = best_f = cur_v if cur_w <= capacity else 0
    # Plain numbers are much faster than array elements in a loop of single steps.
    w, v, signs = weights.tolist(), values.tolist(), (1 - 2 * start).tolist()
    flips: list[int] = []
    best_flips = 0 if cur_w <= capacity else None
    temperature = initial_temperature
    trace = []
    # Drawing all steps' numbers at once costs a small part of drawing them one by one.
    items = rng.integers(n, size=max_iterations).tolist() if n else []
    for i, chance in zip(items, rng.random(max_iterations).tolist()):
        nw, nv = cur_w + signs[i] * w[i], cur_v + signs[i] * v[i]
        nf = nv if nw <= capacity else 0
        if nf > cur_f or chance < math.exp((nf - cur_f) / temperature):
            signs[i] = -signs[i]
            flips.append(i)
            cur_w, cur_v, cur_f = nw, nv, nf
            if cur_w <= capacity and cur_f > best_f:
                best_flips, best_f = len(flips), cur_f
        temperature *= cooling_rate
        trace.append(best_f)
        if temperature < MIN_TEMPERATURE:
            break
    if best_flips is None:
        return np.zeros(n, dtype=np.int8), trace
    flipped = np.bincount(np.array(flips[:best_flips], dtype=np.int64), minlength=n) % 2
    return start ^ flipped.astype(np.int8), trace


def tabu_search(
    weights: np.ndarray,
    values: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
    tabu_size: int = TABU_SIZE,
    max_iterations: int = MAX_ITERATIONS,
    patience: int = TABU_PATIENCE,
):
    """Best non-tabu single flip per step (aspiration when it beats the best); returns (best mask, trace)."""
    start = _start(rng, len(weights))
    return tabu_searches(weights, values, capacity, start[None], np.array([tabu_size]), max_iterations, patience)[0]


def tabu_searches(
    weights: np.ndarray,
    values: np.ndarray,
    capacity: int | np.ndarray,
    starts: np.ndarray,
    tabu_sizes: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
    patience: int = TABU_PATIENCE,
    counts: np.ndarray | None = None,
) -> list[tuple[np.ndarray, list[int]]]:
    """One tabu search per row of ``starts``, all moved on together; a search's result doesn't depend on the others.

    ``weights``, ``values`` and ``capacity`` hold for all searches or have a row for each. With ``counts``, only so many
    items of a row are real. Searches from the same start are one until an item is best that only some of their
    ``tabu_sizes`` allow.
    """
    n = starts.shape[1]
    weights, values = np.broadcast_to(weights, starts.shape), np.broadcast_to(values, starts.shape)
    all_w, all_v = weights.sum(axis=1, dtype=np.int64), values.sum(axis=1, dtype=np.int64)
    capacity = np.minimum(capacity, all_w)
    best = starts.copy()
    best[(starts * weights).sum(axis=1, dtype=np.int64) > capacity] = 0
    found: list[tuple[np.ndarray, list[int]]] = [(mask, []) for mask in best]
    if n == 0:
        return found
    alike: dict[tuple, list[int]] = {}
    for search in np.argsort(tabu_sizes, kind="stable").tolist():
        alike.setdefault((starts[search].tobytes(), weights[search].tobytes(), values[search].tobytes(), capacity[search]), []).append(search)
    members, traces = list(alike.values()), [[] for _ in alike]
    firsts = [searches[0] for searches in members]
    cur, best = starts[firsts], best[firsts]
    # Half as wide numbers, where all sums fit, make the steps of large stores faster.
    kind = np.int32 if max(all_w.max(), all_v.max()) < 2**30 else np.int64
    weights, values, sign = weights[firsts].astype(kind), values[firsts].astype(kind), 1 - 2 * cur.astype(kind)
    # What flipping each item adds, and the step of its last flip: it is tabu for the next ``tabu_size`` steps.
    add_w, add_v = sign * weights, sign * values
    flipped = np.full(cur.shape, np.iinfo(np.int32).min, dtype=np.int32)
    if counts is not None:
        flipped[np.arange(n) >= counts[firsts][:, None]] = np.iinfo(np.int32).max
    room, cur_v = (capacity[firsts] - (cur * weights).sum(axis=1)).astype(kind), (cur * values).sum(axis=1, dtype=kind)
    best_f = np.where(room >= 0, cur_v, kind(0))
    stale = np.zeros(len(cur), dtype=np.int64)
    least, most = (np.array([tabu_sizes[searches[i]] for searches in members], dtype=np.int32) for i in (0, -1))
    lowest = np.iinfo(kind).min
    step = 0
    while step < max_iterations and members:
        # A flip is worth the value it leads to or, if that is overweight, less than nothing by its excess.
        left = room[:, None] - add_w
        worth = (cur_v[:, None] + add_v) * (left >= 0) + np.minimum(left, 0)
        barred = (flipped >= step - least[:, None]) & (worth <= best_f[:, None])
        np.putmask(worth, barred, lowest)
        at = np.arange(len(members)), worth.argmax(axis=1)
        stuck = barred[at]
        parting = np.flatnonzero(~stuck & (flipped[at] >= step - most) & (worth[at] <= best_f))
        if len(parting):
            for row, last in zip(parting.tolist(), flipped[at][parting].tolist()):
                members.append([search for search in members[row] if last >= step - tabu_sizes[search]])
                members[row] = [search for search in members[row] if last < step - tabu_sizes[search]]
                traces.append(traces[row].copy())
            rows = np.concatenate([np.arange(len(cur)), parting])
            cur, best, add_w, add_v, flipped = cur[rows], best[rows], add_w[rows], add_v[rows], flipped[rows]
            room, cur_v, best_f, stale = room[rows], cur_v[rows], best_f[rows], stale[rows]
            least, most = (np.array([tabu_sizes[searches[i]] for searches in members], dtype=np.int32) for i in (0, -1))
            continue
        lighter = (room < 0) & (left[at] > room)
        room, cur_v = left[at], cur_v + add_v[at]
        cur[at] ^= 1
        add_w[at] *= -1
        add_v[at] *= -1
        flipped[at] = step
        better = ~stuck & (room >= 0) & (cur_v > best_f)
        best[better] = cur[better]
        best_f = np.where(better, cur_v, best_f)
        # Shedding excess weight is progress too.
        stale = np.where(better, 0, stale + ~lighter)
        for trace, value, ended in zip(traces, best_f.tolist(), stuck.tolist()):
            if not ended:
                trace.append(value)
        step += 1
        going = ~stuck & (stale < patience) & (step < max_iterations)
        if not going.all():
            for row in np.flatnonzero(~going).tolist():
                for search in members[row]:
                    found[search] = best[row], traces[row]
            kept = np.flatnonzero(going)
            members, traces = [members[row] for row in kept], [traces[row] for row in kept]
            cur, best, add_w, add_v, flipped = cur[kept], best[kept], add_w[kept], add_v[kept], flipped[kept]
            room, cur_v, best_f, stale, least, most = room[kept], cur_v[kept], best_f[kept], stale[kept], least[kept], most[kept]
    return found


def problems(items: DataFrame, group: str = "store_id") -> DataFrame:
    """One row per group: its items (sorted by id) and capacity."""
    return items.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "weight", "value"))).alias("items"),
        F.first("capacity").alias("capacity"),
    )


def solve_runs(
    items: DataFrame,
    algorithm: str,
    runs: int = RUNS,
    param_values: list[float] | None = None,
    seed: int = SEED,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Run ``algorithm`` ('annealing' or 'tabu') ``runs`` times per store and parameter value.

    The parameter is the cooling rate for annealing and the tabu list size for
    tabu search; ``None`` uses the default. With ``stores`` (store_id, capacity) a
    store without items has its runs too, each with nothing chosen.
    """
    if algorithm not in ("annealing", "tabu"):
        raise ValueError("algorithm must be 'annealing' or 'tabu'")
    default = COOLING_RATE if algorithm == "annealing" else float(TABU_SIZE)
    params = [float(p) for p in (param_values or [default])]
    gathered = problems(items)
    if stores is not None:
        none = F.array().cast(gathered.schema["items"].dataType)
        gathered = stores.join(gathered.drop("capacity"), "store_id", "left").withColumn("items", F.coalesce("items", none))
    tasks = gathered.select("store_id", "capacity", "items.item_id", "items.weight", "items.value")
    tasks = tasks.repartition(TASKS_PER_CORE * items.sparkSession.sparkContext.defaultParallelism, "store_id")
    settings = [(run, p) for run in range(1, runs + 1) for p in params]

    def generators(store: int) -> list[np.random.Generator]:
        return [np.random.default_rng([seed, store, run]) for run, _ in settings]

    def annealed(store: int, capacity: int, ids: np.ndarray, w: np.ndarray, v: np.ndarray):
        for rng, (_, rate) in zip(generators(store), settings):
            begin = time.perf_counter()
            mask, trace = anneal(w, v, capacity, rng, cooling_rate=rate)
            yield mask, trace, time.perf_counter() - begin

    def tabu_searched(stores: list[tuple]):
        """Each store's results; the searches of all ``stores`` share their time evenly."""
        begin = time.perf_counter()
        each, counts = len(settings), np.array([len(ids) for _, _, ids, _, _ in stores])
        starts = np.zeros((len(stores) * each, counts.max()), dtype=np.int8)
        weights, values = np.zeros(starts.shape, dtype=np.int64), np.zeros(starts.shape, dtype=np.int64)
        for i, (store, _, ids, w, v) in enumerate(stores):
            mine = slice(i * each, (i + 1) * each), slice(len(ids))
            starts[mine], weights[mine], values[mine] = [_start(rng, len(ids)) for rng in generators(store)], w, v
        capacities = np.repeat([capacity for _, capacity, *_ in stores], each)
        sizes = np.tile([int(size) for _, size in settings], len(stores))
        found = tabu_searches(weights, values, capacities, starts, sizes, counts=np.repeat(counts, each))
        seconds = (time.perf_counter() - begin) / len(found)
        for i, count in enumerate(counts):
            yield [(mask[:count], trace, seconds) for mask, trace in found[i * each : (i + 1) * each]]

    types = [pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
    names = ["store_id", "run", "param_value", "chosen", "total_weight", "value", "seconds", "trace"]

    def records(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)

    def solve(batches):
        out = []
        for batch in batches:
            stores = [
                (store.as_py(), capacity.as_py(), *(cells.values.to_numpy().astype(np.int64) for cells in lists))
                for store, capacity, *lists in zip(*batch.columns)
            ]
            # Stores of like size are searched together.
            stores.sort(key=lambda store: len(store[2]))
            for first in range(0, len(stores), STORES_AT_ONCE):
                some = stores[first : first + STORES_AT_ONCE]
                results = tabu_searched(some) if algorithm == "tabu" else (annealed(*store) for store in some)
                for (store, _, ids, w, v), found in zip(some, results):
                    for (run, param), (mask, trace, seconds) in zip(settings, found):
                        chosen = mask.astype(bool)
                        out.append((store, run, param, ids[chosen], int(w[chosen].sum()), int(v[chosen].sum()), seconds, np.array(trace or [0])))
                        if len(out) == RECORDS_AT_ONCE:
                            yield records(out)
                            out = []
        if out:
            yield records(out)

    return tasks.mapInArrow(solve, RUN_SCHEMA)


def best_value(weights: np.ndarray, values: np.ndarray, capacity: int) -> int:
    """Exact best total value within ``capacity`` by dynamic programming over capacities."""
    best = np.zeros(max(capacity, 0) + 1, dtype=np.int64)
    for w, v in zip(weights.astype(np.int64), values.astype(np.int64)):
        if 0 < w <= capacity:
            best[w:] = np.maximum(best[w:], best[:-w] + v)
    return int(best[-1])


def exact_optima(items: DataFrame, group: str = "store_id") -> DataFrame:
    """Per group: item count, total weight, capacity and the exact best value within capacity.

    Work per group is items x capacity, so this is meant for the bounded
    per-store problems the local searches solve, as their quality floor.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        capacity = int(pdf["capacity"].iloc[0])
        return pd.DataFrame(
            {
                group: [int(pdf[group].iloc[0])],
                "items": [len(pdf)],
                "total_weight": [int(pdf["weight"].sum())],
                "capacity": [capacity],
                "optimum": [best_value(pdf["weight"].to_numpy(), pdf["value"].to_numpy(), capacity)],
            }
        )

    schema = f"{group} long, items long, total_weight long, capacity long, optimum long"
    return items.select(group, "weight", "value", "capacity").groupBy(group).applyInPandas(solve, schema)

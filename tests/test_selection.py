"""Laws every selection run must satisfy, and a bound from exact dynamic programming."""

from __future__ import annotations

import numpy as np

from lumenfold.plans import selection


def _optimum(weights, values, capacity):
    best = np.zeros(capacity + 1, dtype=np.int64)
    for w, v in zip(weights, values):
        if w <= capacity:
            best[w:] = np.maximum(best[w:], best[:-w] + v if w > 0 else best[w:])
    return int(best[capacity])


def test_runs_are_feasible_and_consistent(spark, small_dir):
    items = selection.clean_items(spark, small_dir).toPandas()
    for algorithm in ("annealing", "tabu"):
        job = selection.store_selection_annealing if algorithm == "annealing" else selection.store_selection_tabu
        runs = job(spark, small_dir).toPandas()
        assert set(runs.run) == set(range(1, 11))
        for r in runs.itertuples():
            store = items[items.store_id == r.store_id]
            chosen = list(r.chosen)
            assert len(chosen) == len(set(chosen))
            picked = store[store.item_id.isin(chosen)]
            assert len(picked) == len(chosen)
            assert int(picked.weight.sum()) == r.total_weight
            assert int(picked.value.sum()) == r.value
            capacity = int(store.capacity.iloc[0])
            assert r.total_weight <= capacity
            trace = list(r.trace)
            assert all(a <= b for a, b in zip(trace, trace[1:]))
            assert trace[-1] == r.value
            assert r.value <= _optimum(store.weight.astype(int), store.value.astype(int), capacity)


def test_runs_are_reproducible(spark, small_dir):
    a = selection.store_selection_tabu(spark, small_dir).select("store_id", "run", "chosen", "value").toPandas()
    b = selection.store_selection_tabu(spark, small_dir).select("store_id", "run", "chosen", "value").toPandas()
    key = ["store_id", "run"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert (a.value == b.value).all()
    assert all(list(x) == list(y) for x, y in zip(a.chosen, b.chosen))


def test_exact_optimum_matches_brute_force(spark):
    from itertools import combinations

    from lumenfold.operators.selection import exact_optima

    # Made-up stores: a tiny one, one with an item over capacity, one with ties.
    rows = [(1, 1, 3, 4, 5), (1, 2, 4, 5, 5), (1, 3, 2, 3, 5)]
    rows += [(2, 4, 10, 100, 6), (2, 5, 6, 7, 6), (2, 6, 1, 1, 6)]
    rows += [(3, 7, 2, 2, 4), (3, 8, 2, 2, 4), (3, 9, 2, 2, 4)]
    df = spark.createDataFrame(rows, "store_id long, item_id long, weight int, value int, capacity long")
    got = {r.store_id: r.optimum for r in exact_optima(df).collect()}
    for store in (1, 2, 3):
        items = [(w, v) for s, _, w, v, _ in rows if s == store]
        cap = [c for s, *_, c in rows if s == store][0]
        best = max(
            sum(v for _, v in combo)
            for k in range(len(items) + 1)
            for combo in combinations(items, k)
            if sum(w for w, _ in combo) <= cap
        )
        assert got[store] == best


def test_store_selection_optimum_bounds_the_searches(spark, small_dir):
    out = selection.store_selection_optimum(spark, small_dir).toPandas()
    assert len(out) > 0
    assert (out.best_annealing <= out.optimum).all()
    assert (out.best_tabu <= out.optimum).all()


def test_stores_without_valid_items_keep_their_rows(spark, tmp_path):
    # Made-up stores: 1 has an item, 2 only an invalid one, 3 none at all, 4 no budget.
    items = [(1, 10, 2, 5), (2, 11, -1, 5), (4, 12, 1, 1)]
    spark.createDataFrame(items, "store_id long, item_id long, weight int, value int").write.parquet(f"{tmp_path}/pack_items.parquet")
    spark.createDataFrame([(1, 3), (2, 3), (3, 0)], "store_id long, capacity long").write.parquet(f"{tmp_path}/pack_budgets.parquet")
    for job, rows in (
        (selection.random_selection_scores, 10),
        (selection.store_selection_annealing, 10),
        (selection.store_selection_tabu, 10),
        (selection.selection_parameter_sweep, 10),
        (selection.store_selection_optimum, 1),
    ):
        found = [r["store_id"] for r in job(spark, str(tmp_path)).collect()]
        assert {s: found.count(s) for s in found} == {1: rows, 2: rows, 3: rows}, job.__name__
    empty = selection.store_selection_tabu(spark, str(tmp_path)).where("store_id = 3").first()
    assert (empty["chosen"], empty["value"], empty["trace"]) == ([], 0, [0])


def test_overweight_start_reaches_a_feasible_selection():
    from lumenfold.operators.selection import tabu_search

    weights, values = np.full(40, 10), np.arange(1, 41)
    for seed in range(20):
        mask, _ = tabu_search(weights, values, 50, np.random.default_rng(seed))
        assert 0 < int(weights @ mask) <= 50


def test_searches_moved_on_together_equal_single_ones():
    from lumenfold.operators.selection import _start, tabu_search, tabu_searches

    generator = np.random.default_rng(3)
    weights, values = generator.integers(1, 60, 50), generator.integers(0, 50, 50)
    sizes = np.array([0, 1, 5, 10, 25])
    starts = np.array([_start(np.random.default_rng(seed), 50) for seed in range(5)])
    for seed, (mask, trace) in enumerate(tabu_searches(weights, values, 400, starts, sizes)):
        alone, alone_trace = tabu_search(weights, values, 400, np.random.default_rng(seed), tabu_size=int(sizes[seed]))
        assert mask.tolist() == alone.tolist() and trace == alone_trace
        assert trace[-1] == values @ mask and weights @ mask <= 400


def test_items_are_not_copied_for_each_run(spark, capsys):
    from lumenfold.operators.selection import solve_runs

    # A made-up store of three items.
    items = spark.createDataFrame([(1, i, 2, 3, 4) for i in range(3)], "store_id long, item_id long, weight int, value int, capacity long")
    runs = solve_runs(items, "annealing", runs=7, param_values=[0.8, 0.9])
    runs.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted((r.run, r.param_value) for r in runs.collect()) == [(run, p) for run in range(1, 8) for p in (0.8, 0.9)]


def test_annealing_draws_its_numbers_at_once():
    from lumenfold.operators.selection import anneal

    class Counted:
        """A generator that counts how often it is asked."""

        def __init__(self):
            self.generator, self.calls = np.random.default_rng(5), 0

        def __getattr__(self, name):
            self.calls += 1
            return getattr(self.generator, name)

    weights, values, rng = np.arange(1, 41), np.arange(41, 1, -1), Counted()
    mask, trace = anneal(weights, values, 300, rng)
    assert weights @ mask <= 300 and trace[-1] == values @ mask and len(trace) == 180
    assert rng.calls <= 3


def test_stores_searched_together_find_what_each_finds_alone():
    from lumenfold.operators.selection import _start, tabu_searches

    generator = np.random.default_rng(8)
    counts, sizes = np.repeat([30, 12, 0], 5), np.tile([5, 10, 15, 20, 25], 3)
    weights, values, starts = np.zeros((15, 30), dtype=np.int64), np.zeros((15, 30), dtype=np.int64), np.zeros((15, 30), dtype=np.int8)
    for first, count in ((0, 30), (5, 12)):
        weights[first : first + 5, :count] = generator.integers(1, 50, count)
        values[first : first + 5, :count] = generator.integers(0, 90, count)
        starts[first : first + 5, :count] = _start(np.random.default_rng(first), count)
    together = tabu_searches(weights, values, np.full(15, 200), starts, sizes, counts=counts)
    for i, (mask, trace) in enumerate(together):
        real = slice(counts[i])
        alone, alone_trace = tabu_searches(weights[i, real], values[i, real], 200, starts[i : i + 1, real], sizes[i : i + 1])[0]
        assert mask[real].tolist() == alone.tolist() and not mask[counts[i] :].any() and trace == alone_trace

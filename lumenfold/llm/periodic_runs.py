"""Find stretches of a text that repeat with a fixed period, and keep one period of each.

A run is a stretch of words in which words ``period`` apart are identical, which no neighbouring word continues,
and which holds its smallest period at least twice and ``LEAST`` words. Every run is found:

* Periods below ``SHORT`` are scanned directly: the text is compared with itself, moved by the period.
* Longer ones are searched scale by scale, each covering periods from a power of two to the next. Grams of a
  quarter of the scale are hashed, and those with the smallest hash of their neighbourhood are kept. Neighbourhoods
  a period apart are equal within a run, so they keep equal grams one period apart. Such pairs seed the search; the
  texts themselves are then compared to both sides.
* Grams that repeat within themselves lie in runs already found and are left out, so equal grams are never dense.
  A run made of two such stretches is found where they meet.

All texts of a batch are searched at once, with a word of its own between two texts.

Defined cases: a null or empty text has no words and no runs. Repeated rows each have their own. An empty table gives an
empty result. Words are all characters but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumenfold.llm.word_arrays import distinct_words, small_batches

LEAST = 12
SHORT = 64
RUNS = "array<struct<start: long, length: long, period: long>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` values in a row; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _scan(words: np.ndarray, period: int) -> np.ndarray:
    """Runs (start, end, period) by comparing the words with those ``period`` later."""
    same = np.flatnonzero(words[:-period] == words[period:])
    first = np.flatnonzero(np.append(True, np.diff(same) > 1)) if len(same) else same
    start, length = same[first], np.diff(np.append(first, len(same)))
    long = length >= max(LEAST, 2 * period) - period
    return np.stack([start[long], start[long] + length[long] + period, np.full(long.sum(), period)], axis=1)


def _equal(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and from ``b`` on are equal, going up or down."""
    done, size = 0, 32
    while True:
        room = min(size, len(words) - b if step > 0 else a + 1)
        if room <= 0:
            return done
        one, two = (words[a : a + room], words[b : b + room]) if step > 0 else (words[a - room + 1 : a + 1][::-1], words[b - room + 1 : b + 1][::-1])
        differ = one != two
        if differ.any():
            return done + int(differ.argmax())
        done, a, b, size = done + room, a + step * room, b + step * room, size * 4


def _meeting_runs(words: np.ndarray, runs: np.ndarray, scale: int) -> Iterator[tuple[int, int, int, int]]:
    """Seeds where two stretches of the same short period meet, which a longer period can join.

    Yields a place, the longer period, and how many words before and after the place are known to be equal to those one
    period later.
    """
    runs = runs[(runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 2] <= scale // 8)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    for (a, end, p), (b, last, q) in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
        if p != q or b > end:
            continue
        # The later stretch spells the earlier one's period from one place on; longer periods differ by whole short ones.
        spelled = end - 2 * p + 1 + np.flatnonzero(words[end - 2 * p + 1 : end - p + 1] == words[b])
        for x in spelled[::-1].tolist():
            if (words[x : x + p] == words[b : b + p]).all():
                least = b - x + max(0, -(-(scale - b + x) // p)) * p
                for period in range(least, min(2 * scale, end - a + 1, last - b + 1), p):
                    yield end - period, period, min(end - period - a, end - b), min(period, last - end)
                break


def _seeds(words: np.ndarray, grams: np.ndarray, runs: np.ndarray, scale: int) -> Iterator[tuple[int, int, int, int]]:
    """Places and periods, from ``scale`` to its double, at which a run may lie; see ``_meeting_runs``."""
    size = scale // 4
    value = grams.copy()
    inner = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(inner):
        edge = np.bincount(inner[:, 0], minlength=len(words) + 1) - np.bincount(inner[:, 1] - size + 1, minlength=len(words) + 1)
        value[np.cumsum(edge)[: len(value)] > 0] = np.iinfo(np.uint64).max
        yield from _meeting_runs(words, runs, scale)
    if len(value) < 2 * size:
        return
    lowest = _slide(value, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    chosen = np.flatnonzero((_slide(np.concatenate([edge, lowest, edge]), size, np.maximum) == value) & (value < np.iinfo(np.uint64).max))
    chosen = chosen[np.argsort(value[chosen], kind="stable")]
    # Equal grams lie more than half their length apart, so few fit between two that are one period apart.
    for step in range(1, 16):
        one, two = chosen[:-step], chosen[step:]
        equal = value[one] == value[two]
        if not equal.any():
            break
        period = two - one
        at = equal & (period >= scale) & (period < 2 * scale)
        one, two = one[at], two[at]
        # A run goes on from here for at least half of the scale to one side.
        after = grams[np.minimum(one + size, len(grams) - 1)] == grams[np.minimum(two + size, len(grams) - 1)]
        before = (one >= size) & (grams[one - size] == grams[two - size])
        for a, b in zip(one[after | before].tolist(), two[after | before].tolist(), strict=True):
            yield a, b - a, 0, 0


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) of a row of numbers in which no text has more than ``longest`` words."""
    found = np.concatenate([np.zeros((0, 3), np.int64), *[_scan(words, p) for p in range(1, min(SHORT, longest // 2 + 1))]])
    found = _smallest(found)
    grams, size = _scramble(words.astype(np.uint64) * _MIX + np.uint64(1)), 1
    scale = SHORT
    while 2 * scale <= longest:
        while size < scale // 4:
            grams = _scramble(grams[:-size] * _MIX + grams[size:])
            size *= 2
        more, reached = [], {}
        for at, period, before, after in sorted(_seeds(words, grams, found, scale)):
            if at < reached.get(period, 0):
                continue
            start, end = at - before, at + after
            start -= _equal(words, start - 1, start - 1 + period, -1)
            end += period + _equal(words, end, end + period, 1)
            reached[period] = end - period
            if end - start >= 2 * period:
                more.append((start, end, period))
        if more:
            found = _smallest(np.concatenate([found, np.array(more, np.int64)]))
        scale *= 2
    return found


def _smallest(runs: np.ndarray) -> np.ndarray:
    """One run for each stretch, with its smallest period, by start and then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    with np.errstate(over="ignore"):
        for batch in small_batches(batches):
            words, index, begins = distinct_words(batch.column("text"))
            sizes = np.diff(begins)
            # A number of its own after every text.
            row = np.insert(index, begins[1:], len(words) + np.arange(len(sizes)))
            starts = begins[:-1] + np.arange(len(sizes))
            runs = find_runs(row, int(sizes.max(initial=0)))
            edge = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(row) + 1) - np.bincount(runs[:, 1], minlength=len(row) + 1)
            kept = np.cumsum(edge)[: len(row)] == 0
            doc = np.searchsorted(starts, runs[:, 0], "right") - 1
            found: list[list] = [[] for _ in sizes]
            for d, a, b, p in zip(doc.tolist(), (runs[:, 0] - starts[doc]).tolist(), (runs[:, 1] - runs[:, 0]).tolist(), runs[:, 2].tolist(), strict=True):
                found[d].append({"start": a, "length": b, "period": p})
            spelled = np.array([*words, ""], object)
            left = [" ".join(spelled[row[a : a + n][kept[a : a + n]]]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            columns = [pa.array(sizes), pa.array(found, kind), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Add to every row of ``docs`` (with a text), as the struct ``doc``, its periodic runs.

    ``runs`` has start and length in words and the period, by start and period. ``collapsed`` is the text with single
    spaces, without the words that repeat an earlier period of a run; ``n_words`` counts the words of the whole text.
    """
    given = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    found = StructType.fromDDL(f"n_words long, runs {RUNS}, collapsed string")
    return given.mapInArrow(_search, StructType([given.schema["doc"], *found]))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its longest run, and digests that show whether runs or collapsed texts changed.

    Of equally long runs the first counts, then the one with the smallest period. ``exponent_milli`` is how many thousandths
    of a period the run has; without a run its columns are null. ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("brevity"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.brevity")
    return found.select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

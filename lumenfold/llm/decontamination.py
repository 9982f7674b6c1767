"""Find passages of benchmark items in training documents, by suffix arrays over the training texts.

A suffix array lists all places of a piece of the corpus in the alphabetical order of what follows
them, so all places where a given passage begins stand side by side. Each task builds one for every
piece of its documents and binary-searches it for every suffix of the benchmark, one word after
another. That gives all places of a passage, and the longest passage with its place.

An item's windows are its runs of ``window`` words; an item of fewer words, but not none, is one
window. Words of a document within any occurrence of a window are hit, and a document with hit
words is contaminated. Places followed by words that no item has can't begin a passage and are left
out of the suffix arrays. The benchmark is sent to the tasks in blocks of ``BLOCK_CHARS`` characters, or of one longer item.

Words are letters and digits, with all characters beyond ASCII; A-Z are lower-cased. Defined cases: a null or
empty text has no words, hits nothing and is never hit. Rows of items that share an id count as one item; a null
id counts as an empty one. Repeated documents are judged one by one. Without documents or items there are no hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import number_rows
from lumenfold.llm.word_arrays import LETTERS_AND_DIGITS, distinct_words, small_batches

WINDOW = 10
PIECE_BYTES = 16 << 20
BLOCK_CHARS = 16 << 20
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
HIT_SCHEMA = "row long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
LONGEST_SCHEMA = "item_id string, item_word long, row long, doc_word long, n_words long"


@dataclass
class Suffixes:
    """Benchmark items as numbered words, and their suffixes that begin a window."""

    vocabulary: pa.Array
    words: np.ndarray  # numbers from 1, all items in a row with a 0 after each
    begin: np.ndarray  # where each suffix begins in ``words``
    end: np.ndarray
    window: np.ndarray  # length of the window at each suffix's begin
    item: np.ndarray  # position of the suffix's item in ``item_ids``
    item_word: np.ndarray
    item_ids: list[str]


def benchmark_suffixes(items: list[tuple[str, str]], window: int) -> Suffixes:
    """Suffixes of the given (id, text) pairs that hold at least one window."""
    words, index, begins = distinct_words(pa.array([t for _, t in items], pa.string()), lower=True, in_word=LETTERS_AND_DIGITS)
    sizes = np.diff(begins)
    numbered = np.insert(index + 1, begins[1:], 0)
    begins = begins[:-1] + np.arange(len(items))
    width = np.minimum(sizes, window)
    per_item = np.where(sizes > 0, sizes - width + 1, 0)
    item = np.repeat(np.arange(len(items)), per_item)
    item_word = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    begin = begins[item] + item_word
    return Suffixes(pa.array(words, pa.string()), numbered, begin, begins[item] + sizes[item], width[item], item, item_word, [i for i, _ in items])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` in the order of the ``depth`` words (or more) that follow each."""
    order = np.argsort(words, kind="stable")
    fresh = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(len(words) + 1, np.int64)
    rank[-1] = -1  # nothing follows the last word
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    known = 1
    while known < depth:
        # Only places that still share a rank are sorted on, by the rank of what follows the words already compared.
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        after = rank[np.minimum(at + known, len(words))]
        by = np.lexsort((after, rank[at]))
        at, after = at[by], after[by]
        order[tied] = at
        fresh[tied[1:]] |= after[1:] != after[:-1]
        rank[at] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))[tied]
        known *= 2
    return order


def _narrow(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search in each range of the suffix array for the places whose word at ``depth`` is the given one."""
    edges = []
    for wanted in (word, word + 1):  # the first place with this word or a later one, then with a later one
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            before = open_ & (text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)] < wanted)
            a, b = np.where(before, middle + 1, a), np.where(open_ & ~before, middle, b)
        edges.append(a)
    return edges[0], edges[1]


@dataclass
class Matches:
    """Where benchmark suffixes occur in a piece of the corpus."""

    places: np.ndarray  # the suffix array, as word numbers of the piece
    low: np.ndarray  # range of each suffix's window in it
    high: np.ndarray
    length: np.ndarray  # words of each suffix's longest match
    longest: np.ndarray  # word number where it begins


def find_suffixes(index: np.ndarray, begins: np.ndarray, words: list[str], tests: Suffixes) -> Matches:
    """Search the texts of a piece for every suffix."""
    none = np.zeros(len(tests.begin), np.int64)
    if not len(index):
        return Matches(none[:0], none, none, none, none)
    known = pc.fill_null(pc.index_in(pa.array(words, pa.string()), tests.vocabulary), -1).to_numpy()[index] + 1
    # Runs of known words within a text; one shorter than every window can hold none.
    cut = np.union1d(np.flatnonzero(np.diff(known > 0)) + 1, begins)
    size = np.diff(cut)
    run = np.flatnonzero((size >= tests.window.min(initial=2**62)) & (known[cut[:-1]] > 0))
    if not len(run):
        return Matches(none[:0], none, none, none, none)
    # Each run with one more place, a 0, so that no passage crosses its end.
    size = size[run] + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - cut[run], size)
    text = np.append(known, 0)[place]
    text[np.cumsum(size) - 1] = 0
    order = suffix_array(text, int((tests.end - tests.begin).max()))
    low, high = none.copy(), np.full(len(none), len(order))
    found_low, found_high, length, longest = none.copy(), none.copy(), none.copy(), none.copy()
    alive, depth = np.arange(len(none)), 0
    while len(alive):
        low[alive], high[alive] = _narrow(text, order, low[alive], high[alive], depth, tests.words[tests.begin[alive] + depth])
        depth += 1
        alive = alive[low[alive] < high[alive]]
        length[alive], longest[alive] = depth, place[order[low[alive]]]
        whole = alive[tests.window[alive] == depth]
        found_low[whole], found_high[whole] = low[whole], high[whole]
        alive = alive[tests.begin[alive] + depth < tests.end[alive]]
    return Matches(place[order], found_low, found_high, length, longest)


def _hits(batches: Iterator[pa.RecordBatch], tests: Broadcast) -> Iterator[pa.RecordBatch]:
    """Number of words, hit spans and items found, for every document."""
    tests = tests.value
    item_ids = np.array(tests.item_ids, object)
    for batch in small_batches(batches, limit=PIECE_BYTES):
        words, index, begins = distinct_words(batch.column("text"), lower=True, in_word=LETTERS_AND_DIGITS)
        found = find_suffixes(index, begins, words, tests)
        # Equal windows have the same range of places, which is read once however many items have this window.
        some = np.flatnonzero(found.low < found.high)
        ranges, which = np.unique([found.low[some], found.high[some], tests.window[some]], axis=1, return_inverse=True)
        items_of = np.split(tests.item[some][np.argsort(which, kind="stable")], np.cumsum(np.bincount(which))[:-1])
        size = ranges[1] - ranges[0]
        passage = np.repeat(np.arange(len(size)), size)
        place = found.places[np.arange(len(passage)) - np.repeat(np.cumsum(size) - size - ranges[0], size)]
        edges = np.bincount(place, minlength=len(index) + 1) - np.bincount(place + ranges[2][passage], minlength=len(index) + 1)
        hit = np.cumsum(edges) > 0
        doc, passage = np.unique([np.searchsorted(begins, place, "right") - 1, passage], axis=1)
        spans, items = ([[] for _ in range(batch.num_rows)] for _ in range(2))
        for own in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1) if len(doc) else []:
            d = doc[own[0]]
            turns = np.flatnonzero(np.diff(hit[begins[d] : begins[d + 1]], prepend=False, append=False))
            spans[d] = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
            items[d] = sorted(set(item_ids[np.concatenate([items_of[w] for w in passage[own]])]))
        columns = [batch.column("row"), pa.array(np.diff(begins)), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "spans", "items"])


def _longest(batches: Iterator[pa.RecordBatch], tests: Broadcast) -> Iterator[pa.RecordBatch]:
    """The longest match of every item in each piece of the corpus."""
    tests = tests.value
    for batch in small_batches(batches, limit=PIECE_BYTES):
        words, index, begins = distinct_words(batch.column("text"), lower=True, in_word=LETTERS_AND_DIGITS)
        found = find_suffixes(index, begins, words, tests)
        best = np.lexsort((tests.item_word, -found.length, tests.item))
        best = best[np.unique(tests.item[best], return_index=True)[1]]
        best = best[found.length[best] > 0]
        place = found.longest[best]
        doc = np.searchsorted(begins, place, "right") - 1
        columns = [
            pa.array([tests.item_ids[i] for i in tests.item[best]], pa.string()),
            pa.array(tests.item_word[best]),
            batch.column("row").take(pa.array(doc)),
            pa.array(place - begins[doc]),
            pa.array(found.length[best]),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in LONGEST_SCHEMA.split(", ")])


def _blocks(spark: SparkSession, benchmark: DataFrame, window: int) -> Iterator[Broadcast]:
    """The benchmark's suffixes, one block of items at a time."""
    items, size = [], 0
    for item_id, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        if items and size + len(text) > BLOCK_CHARS:
            yield spark.sparkContext.broadcast(benchmark_suffixes(items, window))
            items, size = [], 0
        items.append((item_id, text))
        size += len(text)
    yield spark.sparkContext.broadcast(benchmark_suffixes(items, window))


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every row of ``docs``, as the struct ``doc``, what it shares with ``benchmark`` (item_id, text).

    ``n_words`` and ``n_hit`` count its words and those hit, ``spans`` are the hit stretches (word numbers, end exclusive),
    ``items`` the ids of the items found in it, in order.
    """
    numbered = number_rows(spark, docs, "numbered-documents")
    texts = numbered.select("row", F.col("doc.text").alias("text"))
    passes = [texts.mapInArrow(partial(_hits, tests=block), HIT_SCHEMA) for block in _blocks(spark, benchmark, window)]
    found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Spans of different blocks can overlap: each adds what lies beyond the ones before it.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate(
        "spans",
        start,
        lambda seen, s: F.struct((seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], seen["end"]).alias("end")),
        lambda seen: seen["n"],
    )
    return numbered.join(found, "row").select("doc", "n_words", n_hit.alias("n_hit"), "spans", "items")


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark."""
    return find_passages(spark, docs, benchmark, window).where("n_hit = 0").select("doc.*")


def longest_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every item of ``benchmark`` with a word in ``docs``: its longest passage found there, and where.

    Returns item_id, item_word and doc_word (where the passage begins), doc_id and n_words. Of equally long ones the
    first in the item counts.
    """
    numbered = number_rows(spark, docs, "numbered-documents")
    texts = numbered.select("row", F.col("doc.text").alias("text"))
    passes = [texts.mapInArrow(partial(_longest, tests=block), LONGEST_SCHEMA) for block in _blocks(spark, benchmark, 1)]
    best = F.max_by(F.struct("item_word", "row", "doc_word", "n_words"), F.struct("n_words", -F.col("item_word"), -F.col("row"), -F.col("doc_word")))
    best = reduce(DataFrame.unionByName, passes).groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")
    return best.join(numbered.select("row", F.col("doc.doc_id").alias("doc_id")), "row").drop("row")

"""How the sources of a language differ in their words: a table of distances and the terms that mark each source.

Every (lang, source) group is compared with the other sources of its language and with
the whole language. A term's share in a group is given in billionths, with one added to
every count, and a difference counts as its square over the expected share. All of this is
whole-number arithmetic, so reruns agree to the last digit.

The terms that mark a source are found by dominance. A term with a higher count in the group,
a lower count in the language and an earlier place in the alphabet than another always ranks
before it. So each part of the vocabulary passes on only the terms that fewer than ``top`` others
of that part dominate (its skyband); the skybands are put together and ranked exactly.

Defined cases: a null text, lang or source counts as an empty one. Each row is a document of its own, repeated
ones too. A group without terms is compared like any other. Without a term in ``least_docs``
documents, a language has distances of 0 and no marking terms; a language with one source has no distances.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.word_arrays import LETTERS, distinct_words, small_batches

PIECE_BYTES = 16 << 20
PART_COUNTS = 400_000
# Cells of the tables of shares that a task holds at once.
CELLS = 1 << 20
COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"
FOUND_SCHEMA = "lang string, source string, part string, item string, value long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in each group of a piece; an empty term stands for the group itself."""
    for batch in small_batches(batches, limit=PIECE_BYTES):
        words, index, begins = distinct_words(batch.column("text"), lower=True, in_word=LETTERS)
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        groups, row = np.unique(pair, return_inverse=True)
        width = len(words) + 1
        doc = np.repeat(np.arange(batch.num_rows), np.diff(begins))
        cell, n = np.unique(row[doc] * width + index, return_counts=True)
        once = np.sort(doc * width + index)
        once = once[np.append(True, once[1:] != once[:-1])] if len(once) else once
        docs = np.bincount(np.searchsorted(cell, row[once // width] * width + once % width), minlength=len(cell))
        # The last column of each group belongs to the empty term.
        cell = np.concatenate([cell, np.arange(len(groups)) * width + len(words)])
        n, docs = (np.append(x, np.zeros(len(groups), np.int64)) for x in (n, docs))
        pair = groups[cell // width]
        columns = [
            lang.dictionary.take(pa.array(pair // len(source.dictionary))),
            source.dictionary.take(pa.array(pair % len(source.dictionary))),
            pa.array([*words, ""], pa.string()).take(pa.array(cell % width)),
            pa.array(n),
            pa.array(docs),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / size), three digits at a time so that no product leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def skyband(high: np.ndarray, low: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows dominated by fewer than ``k`` others, which have no lower ``high``, no higher ``low`` and no later ``place``."""
    rows = np.lexsort((place, low, -high))  # a row comes after all that dominate it
    band = rows[:0]
    for at in range(0, len(rows), 256):
        new = rows[at : at + 256]
        above = np.concatenate([band, new])
        ahead = (low[above][:, None] <= low[new]) & (place[above][:, None] <= place[new])
        ahead[len(band) :] = np.triu(ahead[len(band) :], 1)
        band = np.concatenate([band, new[np.count_nonzero(ahead, axis=0) < k]])
    return band


def _compare(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """For a part of a language's vocabulary: its share in the distances, and the skyband of every group."""
    names = groups.column("source")
    sizes = groups.column("size").to_numpy()
    lang, whole = groups.column("lang")[0], groups.column("lang_size")[0].as_py()
    total = terms.column("total").to_numpy()
    lists = terms.column("counts").combine_chunks()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    source = pc.index_in(flat.field("source"), names.combine_chunks()).to_numpy(zero_copy_only=False)
    n = flat.field("n").to_numpy(zero_copy_only=False)
    term = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    distance = np.zeros((len(sizes), len(sizes)), np.int64)
    step = max(1, CELLS // len(sizes))
    for at in range(0, len(ends), step):
        a, b = np.searchsorted(term, [at, at + step])
        counts = np.zeros((len(sizes), min(step, len(ends) - at)), np.int64)
        counts[source[a:b], term[a:b] - at] = n[a:b]
        share = shares(counts, sizes[:, None])
        for own in range(len(sizes)):
            distance[own] += ((share[own] - share) ** 2 // share).sum(axis=1)
    own, other = np.nonzero(~np.eye(len(sizes), dtype=bool))
    found = [(pa.array(own), "pair", names.take(pa.array(other)), distance[own, other])]

    place = np.empty(len(ends), np.int64)
    place[pc.sort_indices(terms.column("term")).to_numpy()] = np.arange(len(ends))
    expected = shares(total, whole)[term]
    share = shares(n, sizes[source])
    order = np.argsort(source, kind="stable")
    order = order[share[order] > expected[order]]
    for rows in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
        best = rows[skyband(n[rows], total[term[rows]], place[term[rows]], top)]
        found.append((pa.array(source[best]), "term", terms.column("term").take(pa.array(term[best])), (share[best] - expected[best]) ** 2 // expected[best]))
    tables = [
        pa.table([pa.array([lang.as_py()] * len(item), pa.string()), names.take(group), pa.array([part] * len(item), pa.string()), item, pa.array(value)], [c.split()[0] for c in FOUND_SCHEMA.split(", ")])
        for group, part, item, value in found
    ]
    return pa.concat_tables(tables)


def compare_sources(spark: SparkSession, docs: DataFrame, top: int = 200, least_docs: int = 3) -> DataFrame:
    """Distances between the sources of each language and the ``top`` terms that mark each source.

    ``docs`` has text, lang and source. Returns lang, source, part, item, value and rank: with part 'pair' the item is
    another source, with part 'term' a term more frequent in the source than in the language. Terms of fewer than
    ``least_docs`` documents of a language don't count.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = given.mapInArrow(_count, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = F.collect_list(F.struct("source", "n")).alias("counts")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), counts)
    terms = materialize(spark, terms.where((F.col("term") == "") | (F.col("docs") >= least_docs)), "term-counts")

    kept = terms.where("term <> ''")
    held = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("held"), F.count(F.lit(1)).alias("entries"))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_held"))
    groups = terms.where("term = ''").select("lang", F.inline("counts")).drop("n").join(held, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0)
    groups = materialize(spark, groups, "source-sizes")

    parts = max(1, -(-(groups.agg(F.sum("entries")).first()[0] or 0) // PART_COUNTS))
    sizes = groups.select("lang", "source", (F.col("held") + F.col("terms")).alias("size"), (F.col("lang_held") + F.col("terms")).alias("lang_size"))
    sizes = sizes.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    found = dealt.groupBy("lang", "slice").cogroup(sizes.groupBy("lang", "slice")).applyInArrow(partial(_compare, top=top), FOUND_SCHEMA)
    found = materialize(spark, found, "source-differences")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    distances = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    marks = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return distances.withColumn("rank", F.row_number().over(order)).unionByName(marks)

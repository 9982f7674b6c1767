"""Near-duplicate documents by b-bit MinHash over word shingles, with exact confirmation.

1. Each document becomes the set of its five-word shingles. Documents with equal
   sets form a class, and one of them stands for the class from here on.
2. ``HASHES`` minima per set; groups of ``ROWS`` minima are band keys, and sets that
   share a band key are candidates. All minima are kept as their low ``BITS`` bits,
   packed into one short signature.
3. Within a band bucket the share of equal low bits, corrected for chance agreement,
   estimates the similarity. Estimates within ``SLACK`` standard errors of the threshold
   count, so a true link is lost with a chance of a few in a million at most. Candidates
   that hang together form a family.
4. Families are small; their texts are read again, and every pair within a family is
   confirmed on the full sets.

Buckets and families of any size are compared in blocks, and a task returns at most
one link per row, never all pairs of a group.

Defined cases: a null or empty text has an empty set and no links. Repeated texts
share a component. With fewer than five words the whole sequence is the only
shingle. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.grouping import components, group_edges, in_blocks, map_groups, roots
from lumenfold.llm.word_arrays import small_batches

SHINGLE = 5
PERCENT = 85
HASHES = 128
BITS = 4
ROWS = 4
# Chance that two sets right at the threshold share no band key; it sets the number of bands.
UNMET = 4e-7
SLACK = 5.2
BLOCK = 1024
SET_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, signature binary"

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    x = (x ^ (x >> np.uint64(33))) * _MIX2
    return x ^ (x >> np.uint64(33))


def _random(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every text, sorted within each, and where each text's begin.

    Works on the UTF-8 bytes of the whole batch at once: every byte contributes a
    random number times a power of an odd base, so sums give word hashes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, end - begin, begin)
    offsets = offsets - begin
    value = _random(256, 1)
    value[65:91] = value[97:123]
    in_word = np.ones(256, bool)
    in_word[[9, 10, 11, 12, 13, 32]] = False
    inside = in_word[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    first_word = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    owner = np.maximum(np.cumsum(inside & fresh) - 1, 0)
    place = np.maximum(np.arange(len(data)) - starts[owner], 0)
    powers = np.full(int(place.max()) + 1, np.uint64(0x9E3779B97F4A7C15))
    powers[0] = 1
    powers = np.cumprod(powers)
    terms = np.where(inside, value[data] * powers[place], np.uint64(0))
    word = _mix(np.add.reduceat(terms, starts))
    counts = np.diff(first_word)
    base = np.uint64(0xD6E8FEB86659FD93)
    # A shingle at every word that has enough words after it in its text.
    rolled = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * base + word[k : k + len(rolled)]
    rolled = _mix(rolled)
    sets, sizes = [], np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(counts):
        a, n = int(first_word[i]), int(counts[i])
        if n >= size:
            shingles = np.sort(rolled[a : a + n - size + 1])
            keep = np.ones(len(shingles), bool)
            keep[1:] = shingles[1:] != shingles[:-1]
            shingles = shingles[keep]
        else:
            total = np.uint64(n)
            for w in word[a : a + n]:
                total = total * base + w
            shingles = _mix(np.array([total], np.uint64) ^ np.uint64(n))
        sets.append(shingles)
        sizes[i] = len(shingles)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def band_count(percent: int) -> int:
    """Bands needed for sets of this similarity to meet in one of them."""
    return min(HASHES // ROWS, math.ceil(math.log(UNMET) / math.log(1 - (percent / 100) ** ROWS)))


def _describe(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    """Size, identity, band keys and packed signature of every document's set."""
    factor = (_random(HASHES, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    offset = (_random(HASHES, 3) >> np.uint64(32)).astype(np.uint32)
    names = [c.split()[0] for c in SET_SCHEMA.split(", ")]
    with np.errstate(over="ignore"):
        for batch in small_batches(batches):
            shingles, edges = shingle_sets(batch.column("text"))
            minima = np.zeros((batch.num_rows, HASHES), np.uint32)
            identity = np.zeros((batch.num_rows, 2), np.uint64)
            for i in np.flatnonzero(np.diff(edges)):
                own = shingles[edges[i] : edges[i + 1]]
                identity[i] = _mix(own).sum(), _mix(own ^ _MIX).sum()
                short = (own >> np.uint64(32)).astype(np.uint32)
                best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
                for at in range(0, len(short), 256):  # small enough for the processor's cache
                    part = short[at : at + 256, None] * factor + offset
                    np.minimum(best, (part ^ (part >> np.uint32(15))).min(axis=0), out=best)
                minima[i] = best
            bands = np.zeros((batch.num_rows, n_bands), np.uint64)
            for k in range(ROWS):
                bands = _mix(bands * _MIX + minima[:, k : n_bands * ROWS : ROWS] + np.uint64(1))
            bands = _mix(bands + np.arange(n_bands, dtype=np.uint64))
            # The low bits of a scrambled minimum; a minimum itself is small, its low bits are not biased by that.
            low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
            packed = low[:, 0::2] | (low[:, 1::2] << 4)
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(edges)),
                pa.array(identity[:, 0].view(np.int64)),
                pa.array(identity[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * n_bands, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
                pa.array([row.tobytes() for row in packed], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def _agreement(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of a signature to others, corrected for low bits that agree by chance."""
    differ = one ^ many
    equal = ((differ & 15) == 0).sum(axis=-1) + ((differ >> 4) == 0).sum(axis=-1)
    chance = 1 / (1 << BITS)
    return (equal / HASHES - chance) / (1 - chance)


def least_agreement(percent: int) -> float:
    """Smallest estimate that a pair of this similarity can be expected to have."""
    chance = 1 / (1 << BITS)
    equal = percent / 100 * (1 - chance) + chance
    return percent / 100 - SLACK * math.sqrt(equal * (1 - equal) / HASHES) / (1 - chance)


def _link_signatures(table: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Candidates of each block pair that hang together, as links to the first row of each cluster."""
    keys = ["band", "home", "other"]
    edges = group_edges(table, keys)
    ids = table.column("id").to_numpy()
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)
    side = table.column("block").to_numpy() == table.column("home").to_numpy()
    across = (table.column("home").to_numpy() != table.column("other").to_numpy())[edges[:-1]] if table.num_rows else []
    least = least_agreement(percent)
    out_a, out_b = [], []
    # Most groups are pairs; they are compared all at once.
    size = np.diff(edges)
    two = edges[:-1][(size == 2)]
    close = _agreement(signatures[two], signatures[two + 1]) >= least
    out_a.append(ids[two[close]])
    out_b.append(ids[two[close] + 1])
    for g in np.flatnonzero(size > 2):
        a, b = edges[g], edges[g + 1]
        own, left = signatures[a:b], side[a:b]
        found_a, found_b = [], []
        joined = np.zeros(b - a, bool)  # rows that hang on the first row need no comparison with each other
        for i in range(b - a):
            if joined[i] and i:
                continue
            others = left != left[i] if across[g] else np.arange(b - a) != i
            near = np.flatnonzero(others & (_agreement(own[i], own) >= least))
            found_a.append(np.full(len(near), i))
            found_b.append(near)
            if i == 0 and not across[g]:
                joined[near] = True
        root = roots(b - a, np.concatenate(found_a), np.concatenate(found_b))
        linked = np.flatnonzero(root != np.arange(b - a))
        out_a.append(ids[a:b][linked])
        out_b.append(ids[a:b][root[linked]])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_a), pa.int64()), pa.array(np.concatenate(out_b), pa.int64())], ["a", "b"])


def _link_sets(table: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each block pair that pass on their full sets, as links to the first row of each cluster."""
    edges = group_edges(table, ["family", "home", "other"])
    ids, side = table.column("id").to_numpy(), table.column("block").to_numpy() == table.column("home").to_numpy()
    across = table.column("home").to_numpy() != table.column("other").to_numpy()
    out_a, out_b = [], []
    with np.errstate(over="ignore"):
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            shingles, bounds = shingle_sets(table.column("text").slice(a, b - a).combine_chunks())
            i, j = _similar_pairs(shingles, np.diff(bounds), percent)
            if across[a]:
                apart = side[a:b][i] != side[a:b][j]
                i, j = i[apart], j[apart]
            root = roots(b - a, i, j)
            linked = np.flatnonzero(root != np.arange(b - a))
            out_a.append(ids[a:b][linked])
            out_b.append(ids[a:b][root[linked]])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_a), pa.int64()), pa.array(np.concatenate(out_b), pa.int64())], ["a", "b"])


def _similar_pairs(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union, counted exactly."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    number = np.cumsum(fresh) - 1
    shared = np.bincount(number)[number] > 1  # a shingle of one set is in no intersection
    number, owner = number[shared], owner[shared]
    common = np.zeros((n, n), np.float32)
    if len(number):
        number = np.cumsum(np.concatenate([[True], number[1:] != number[:-1]])) - 1
        width = 4096
        for low in range(0, int(number[-1]) + 1, width):  # the sets as rows of 0 and 1, a slice of shingles at a time
            a, b = np.searchsorted(number, [low, low + width])
            incidence = np.zeros((n, width), np.float32)
            incidence[owner[a:b], number[a:b] - low] = 1
            common += incidence @ incidence.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * union, 1) & (common > 0))


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate component of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets share ``percent`` of their union or more.
    """
    sets = materialize(spark, docs.select("doc_id", "text").mapInArrow(partial(_describe, n_bands=band_count(percent)), SET_SCHEMA), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(spark, classes, "set-classes")

    # One document of each class, by its own row: the smallest id.
    first = filled.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    first = first.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "bands", "signature")
    first = materialize(spark, first, "class-signatures")
    banded = first.select("id", F.explode("bands").alias("band"))
    met = materialize(spark, in_blocks(banded, "band", "id", BLOCK), "band-buckets")
    candidates = met.join(first.select("id", "signature"), "id")
    families = components(spark, map_groups(candidates, ["band", "home", "other"], partial(_link_signatures, percent=percent), "a long, b long"))
    families = materialize(spark, families.withColumnRenamed("component", "family"), "families")

    members = in_blocks(families, "family", "id", BLOCK // 2)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(families.select("id"), "id", "left_semi").dropDuplicates(["id"])
    links = map_groups(members.join(texts, "id"), ["family", "home", "other"], partial(_link_sets, percent=percent), "a long, b long")
    found = materialize(spark, components(spark, links), "near-duplicates")

    named = classes.join(found, "id", "left").select("set_high", "set_low", F.coalesce("component", "id").alias("component_id"))
    rows = sets.select("doc_id", "n_shingles", "set_high", "set_low").join(named, ["set_high", "set_low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))

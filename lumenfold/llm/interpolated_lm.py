"""Language-model scores by deleted interpolation of n-gram estimates.

A word's probability after another mixes three estimates: how often the pair occurs
after that context, how often the word occurs at all, and an equal share for every
word of the vocabulary and one unknown word. The mixture weights depend on how
frequent the context is. They are learned by expectation-maximisation on deleted
counts: every training word is predicted from the counts of all others, so the
weights are fitted on held-out evidence although all training text is counted.
Pairs are counted after every context. One seen only once leaves no other occurrence
to learn from, so it shares a class with unseen ones; they mix the other two estimates.

Counting works on pieces of the corpus of about ``small_batches`` size. Each piece
sends its distinct n-grams, as sorted arrays of hashes, to the task that owns their
part of the hash range, and gets the corpus counts back. Rows in the exchange are
arrays and frequent words travel once per piece, so neither volume nor any one task
depends on how common a word is.

Defined cases: a null or empty text is the end token alone. Repeated documents count
and score each on their own. Without training text every count is 0 and all words
are equally likely. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.grouping import group_edges, map_groups
from lumenfold.llm.word_arrays import distinct_words, small_batches
from lumenfold.session import new_output_dir

PART_ENTRIES = 2_000_000
# Within a part of the hash range, this many bits tell n-grams apart.
PLACE_BITS = 40
# Words are told apart by the high 48 bits of their hash.
WORD_BITS = np.uint64(0xFFFFFFFFFFFF0000)
END = np.uint64(0x1D8E4E27C47D0000)
BASE_ADDED = 0.1
PIECE_SCHEMA = "piece long, doc_ids array<long>, training binary, sizes binary, words binary, tokens binary, n_words long, n_tokens long, n_training long"
REQUEST_SCHEMA = "part int, piece long, grams binary, times binary"
ANSWER_SCHEMA = "piece long, part int, totals binary, n_distinct long"
COUNT_SCHEMA = "doc_id long, held_out boolean, words binary, pairs binary"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# Ratios of estimates are counted on a logarithmic grid, which bounds what the weights are learned from.
GRID, STEPS, SHIFT = 256, 8, 64


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers byte by byte of their width, since the high bytes are mostly zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _pack_places(places: np.ndarray) -> bytes:
    """Ascending numbers of up to ``PLACE_BITS``, stored as their differences with equal bytes side by side."""
    steps = np.diff(places, prepend=np.uint64(0))
    return zlib.compress(steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : PLACE_BITS // 8].T.tobytes(), 1)


def _unpack_places(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(PLACE_BITS // 8, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, : PLACE_BITS // 8] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _cut_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece: its distinct words as sorted hashes (the end token among them) and its texts as indexes into them."""
    from pyspark import TaskContext

    piece = TaskContext.get().partitionId() << 32
    for batch in small_batches(batches):
        words, index, begins = distinct_words(batch.column("text"), lower=True)
        hashes = np.append(pd.util.hash_array(np.array(words, object), categorize=False), END).astype(np.uint64) & WORD_BITS
        hashes, place = np.unique(hashes, return_inverse=True)
        tokens = np.insert(place[index], begins[1:], place[-1]).astype("<u4")
        sizes = (np.diff(begins) + 1).astype("<u4")
        training = np.array(batch.column("training").to_pylist(), bool)
        row = [piece, batch.column("doc_id").to_pylist(), training.tobytes(), sizes.tobytes(), _high_bytes(hashes), _pack(tokens), len(hashes), len(tokens), int(sizes[training].sum())]
        types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4, *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])
        piece += 1


def _high_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view("<u2").reshape(-1, 4)[:, 1:].tobytes()


def _open(row: dict) -> tuple[np.ndarray, ...]:
    """Hashes of the distinct words, token indexes, document sizes, and whether each token is for training."""
    sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
    training = np.repeat(np.frombuffer(row["training"], bool), sizes)
    words = np.zeros((len(row["words"]) // 6, 4), "<u2")
    words[:, 1:] = np.frombuffer(row["words"], "<u2").reshape(-1, 3)
    return words.view("<u8").ravel(), _unpack(row["tokens"]).astype(np.int64), sizes, training


def _pairs(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first word follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = np.searchsorted(words, END)
    with np.errstate(over="ignore"):
        mixed = (words[before] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[tokens] + np.uint64(0x632BE59BD9B4E019))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def _ask(pieces: DataFrame, parts: int, paired: bool) -> DataFrame:
    """Every piece's distinct words, or distinct pairs, with their training counts, by part of the hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, sizes, training = _open(row)
                grams, place = np.unique(_pairs(words, tokens, sizes), return_inverse=True) if paired else (words, tokens)
                times = np.bincount(place[training], minlength=len(grams))
                part, place_in = _places(grams, parts)
                edges = np.searchsorted(part, np.arange(parts + 1))
                used = np.flatnonzero(np.diff(edges))
                columns = [
                    pa.array(used, pa.int32()),
                    pa.array(np.full(len(used), row["piece"])),
                    pa.array([_pack_places(place_in[edges[p] : edges[p + 1]]) for p in used], pa.binary()),
                    pa.array([_pack(times[edges[p] : edges[p + 1]]) for p in used], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "piece", "grams", "times"])

    return pieces.mapInArrow(run, REQUEST_SCHEMA)


def _places(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part of the hash range that each n-gram falls into, and its place there; both ascend with the hash."""
    width = np.uint64((1 << 64) // parts + 1)
    part = grams // width
    spare = max(0, int(width).bit_length() - PLACE_BITS)
    return part.astype(np.int64), (grams - part * width) >> np.uint64(spare)


def _count(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part and answer every request."""
    edges = group_edges(table, ["part"])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        asked = table.slice(a, b - a)
        grams = [_unpack_places(g) for g in asked.column("grams").to_pylist()]
        sizes = [len(g) for g in grams]
        times = np.concatenate([_unpack(t) for t in asked.column("times").to_pylist()])
        known, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, times, len(known))
        answers = np.split(totals[place].astype("<u4"), np.cumsum(sizes)[:-1])
        columns = [
            asked.column("piece").combine_chunks(),
            asked.column("part").combine_chunks(),
            pa.array([_pack(x) for x in answers], pa.binary()),
            pa.array([int((totals > 0).sum()), *[0] * (b - a - 1)]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "part", "totals", "n_distinct"])


def count_tokens(spark: SparkSession, docs: DataFrame, training: Column) -> tuple[DataFrame, int, int]:
    """Corpus counts for every token of every document, the number of training tokens, and of distinct ones.

    Each row holds two compressed arrays over the document's tokens: ``words``, how often the token occurs, and
    ``pairs``, how often it follows the token before it.
    """
    cut = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training")).mapInArrow(_cut_corpus, PIECE_SCHEMA)
    path = new_output_dir(spark, "lm-pieces")
    cut.write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)
    size = pieces.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_training")).first()
    n_words, n_tokens, n_training = (n or 0 for n in size)
    word_parts, pair_parts = (max(8, -(-n // PART_ENTRIES)) for n in (n_words, n_tokens))
    answers = materialize(spark, map_groups(_ask(pieces, word_parts, False), ["part"], _count, ANSWER_SCHEMA), "lm-words")
    vocabulary = answers.agg(F.sum("n_distinct")).first()[0] or 0
    pairs = map_groups(_ask(pieces, pair_parts, True), ["part"], _count, ANSWER_SCHEMA)
    both = answers.select("piece", F.lit(1).alias("n"), "part", "totals").unionByName(pairs.select("piece", F.lit(2).alias("n"), "part", "totals"))
    both = both.groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("n", "part", "totals"))).alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                words, tokens, sizes, _ = _open(row)
                word_counts, pair_counts = (np.concatenate([_unpack(a["totals"]) for a in row["answers"] if a["n"] == n]) for n in (1, 2))
                ends = np.cumsum(sizes)
                own, after = word_counts[tokens], pair_counts[np.unique(_pairs(words, tokens, sizes), return_inverse=True)[1]]
                arrays = [pa.array([_pack(x[a:b]) for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()) for x in (own, after)]
                held = pa.array(~np.frombuffer(row["training"], bool))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), held, *arrays], ["doc_id", "held_out", "words", "pairs"])

    counted = pieces.join(both, "piece").mapInArrow(run, COUNT_SCHEMA)
    return materialize(spark, counted, "lm-counts"), n_training, vocabulary


def _counts_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Per document: count of each token, of its pair, and of its context."""
    for words, pairs in zip(batch.column("words").to_pylist(), batch.column("pairs").to_pylist(), strict=True):
        own = _unpack(words).astype(np.float64)
        # A text's first word follows an end, which is also its last token.
        yield own, _unpack(pairs).astype(np.float64), np.roll(own, 1)


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Frequency class of a context: 0 where it was seen once at most, then one class for each doubling of its count."""
    return np.floor(np.log2(np.maximum(contexts, 1))).astype(np.int64)


def learn_weights(counted: DataFrame, n_training: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, equal share) of each context class from deleted counts."""

    def place(ratio: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(ratio > 0, np.clip(np.rint(STEPS * np.log(ratio)) + SHIFT, 1, GRID - 1), 0).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for words, pairs, contexts in _counts_of(batch):
                alone = (words - 1) / max(n_training - 1, 1) * (vocabulary + 1)
                paired = np.where(contexts > 1, (pairs - 1) / np.maximum(contexts - 1, 1) * (vocabulary + 1), 0)
                cell = (_bucket(contexts) * GRID + place(paired)) * GRID + place(alone)
                for c, n in zip(*map(np.ndarray.tolist, np.unique(cell, return_counts=True)), strict=True):
                    seen[c] = seen.get(c, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["cell", "n"])

    cells = counted.where("not held_out").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    table = np.array([tuple(r) for r in cells], np.int64).reshape(-1, 2)
    weights = np.tile([0.3, 0.6, 0.1], (66, 1))
    weights[0] = 0, 0.9, 0.1
    bucket, paired, alone = table[:, 0] // GRID**2, table[:, 0] // GRID % GRID, table[:, 0] % GRID
    ratios = np.stack([np.where(p > 0, np.exp((p - SHIFT) / STEPS), 0) for p in (paired, alone)] + [np.ones(len(table))], axis=1)
    for _ in range(rounds):
        shares = weights[bucket] * ratios
        shares *= (table[:, 1] / shares.sum(axis=1))[:, None]
        for b in np.unique(bucket):
            total = shares[bucket == b].sum(axis=0) + [0.0, 0.0, 1e-3]  # an unknown word never becomes impossible
            weights[b] = total / total.sum()
    return weights


def score_documents(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of those for which ``training`` holds.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of single words with
    ``BASE_ADDED`` added to every count.
    """
    counted, n_training, vocabulary = count_tokens(spark, docs, training)
    weights = learn_weights(counted, n_training, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, pairs, contexts in _counts_of(batch):
                w = weights[_bucket(contexts)]
                p = w[:, 0] * pairs / np.maximum(contexts, 1) + w[:, 1] * words / max(n_training, 1) + w[:, 2] / (vocabulary + 1)
                base = np.log10((words + BASE_ADDED) / (n_training + BASE_ADDED * (vocabulary + 1)))
                rows.append((len(words), int((words > 0).sum()), n_training, float(base.sum()), float(np.log10(p).sum())))
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], [c.split()[0] for c in SCORE_SCHEMA.split(", ")])

    return counted.mapInArrow(run, SCORE_SCHEMA)

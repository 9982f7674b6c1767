"""Token ids as entropy-coded blocks (static range asymmetric numeral system).

A token file is a folder of Parquet files whose rows are independent blocks, in
ascending order of document id. All blocks share one frequency table, stored
beside them, so any block can be decoded alone, by any task. Within a block the
ids are dealt over interleaved lanes that advance together as arrays, and every
``CHECKPOINT`` steps the lanes' states are stored, so the parts of a block decode
side by side. Two checksums guard a block: one of its bytes, one of its ids.

Defined cases: a null or empty text is a document with the end id only. Repeated
document ids stay separate documents, next to each other. A null id sorts first.
An empty table makes a file without blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.tokenizing import tokenizer_json, worker_encoder
from lumenfold.llm.word_arrays import small_batches
from lumenfold.session import new_output_dir

VOCABULARY = 1 << 16
PIECE_BYTES = 8 << 20
PRECISION = 20
LANES = 1024
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEADER = "<4sIHHII"  # magic, ids, lanes, checkpoints, words, checksum of the ids
MAGIC = b"RTB1"

BLOCK_SCHEMA = "block_id long, part int, first_doc long, n_tokens long, doc_ids array<long>, sizes array<int>, payload binary, checksum long"
DOCUMENT_SCHEMA = "doc_id long, block_id long, skipped long, n_tokens long, ids_crc32 long"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**PRECISION, at least 1 for every id that occurs."""
    total = 1 << PRECISION
    used = counts > 0
    if not used.any():
        return np.zeros(len(counts), np.uint64)
    spare = total - int(used.sum())
    table = np.where(used, 1 + np.floor(counts * (spare / counts.sum())), 0).astype(np.int64)
    table[np.argmax(table)] += total - int(table.sum())
    return table.astype(np.uint64)


def encode_block(ids: np.ndarray, table: np.ndarray) -> bytes:
    """Code an array of ids with the shared frequency table."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, ids[0], np.int64)
    padded[: len(ids)] = ids
    below = np.cumsum(table) - table
    state = np.full(lanes, LOW)
    words: list[np.ndarray] = []
    states: list[np.ndarray] = []
    for step in range(steps - 1, -1, -1):
        symbols = padded[step * lanes : (step + 1) * lanes]
        f = table[symbols]
        full = state >= f << np.uint64(63 - PRECISION)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        state = np.where(full, state >> WORD, state)
        quotient = state // f
        state = (quotient << np.uint64(PRECISION)) + (state - quotient * f) + below[symbols]
        if step % CHECKPOINT == 0:
            states.append(state)
    sizes = np.fromiter(map(len, reversed(words)), np.int64, steps)
    offsets = (np.cumsum(sizes) - sizes)[::CHECKPOINT].astype("<u4")
    stream = np.concatenate(words[::-1])
    header = struct.pack(HEADER, MAGIC, len(ids), lanes, len(states), len(stream), zlib.crc32(ids.astype("<u4").tobytes()))
    return header + offsets.tobytes() + np.concatenate(states[::-1]).astype("<u8").tobytes() + stream.tobytes()


def decode_block(payload: bytes, table: np.ndarray, symbol_of: np.ndarray) -> np.ndarray:
    """The ids of a block; ``symbol_of`` maps each of the 2**PRECISION slots to its id."""
    magic, n, lanes, parts, n_words, checksum = struct.unpack_from(HEADER, payload)
    if magic != MAGIC:
        raise ValueError("not a token block")
    at = struct.calcsize(HEADER)
    position = np.frombuffer(payload, "<u4", parts, at).astype(np.int64)
    at += 4 * parts
    state = np.frombuffer(payload, "<u8", parts * lanes, at).reshape(parts, lanes).astype(np.uint64)
    at += 8 * parts * lanes
    stream = np.append(np.frombuffer(payload, "<u4", n_words, at), np.uint32(0)).astype(np.uint64)
    below = np.cumsum(table) - table
    steps = -(-n // lanes)
    out = np.zeros((parts, CHECKPOINT, lanes), np.uint32)
    for step in range(min(CHECKPOINT, steps)):
        live = parts if (parts - 1) * CHECKPOINT + step < steps else parts - 1
        x = state[:live]
        slot = x & np.uint64((1 << PRECISION) - 1)
        symbols = symbol_of[slot]
        out[:live, step] = symbols
        x = table[symbols] * (x >> np.uint64(PRECISION)) + slot - below[symbols]
        short = x < LOW
        rank = np.cumsum(short, axis=1)
        index = np.where(short, position[:live, None] + rank - 1, n_words)
        state[:live] = np.where(short, (x << WORD) | stream[index], x)
        position[:live] += rank[:, -1]
    ids = out.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a token block does not match its checksum")
    return ids


def tokenize_sorted(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every document with the end id, in ascending document order within each part: part, doc_id, ids."""
    definition = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in small_batches(batches, limit=PIECE_BYTES):
            ids, edges = encoder.encode(batch.column("text"))
            joined = np.insert(ids, edges[1:], end_id)
            if joined.max(initial=0) >= VOCABULARY:
                raise ValueError("this format holds ids below 65536")
            ends = 2 * (edges + np.arange(len(edges)))
            buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined.astype("<u2"))]
            data = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), data], ["part", "doc_id", "ids"])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    tokens = rows.select("part", "doc_id", "text").mapInArrow(encode, "part int, doc_id long, ids binary")
    path = new_output_dir(spark, "token-ids")
    tokens.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(tokens.schema).parquet(path)


def count_ids(tokens: DataFrame, size: int = VOCABULARY) -> np.ndarray:
    """How often each id occurs, as one array as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) into a new token file at ``path``."""
    tokens = tokenize_sorted(spark, docs, tokenizer, end_id)
    table = frequency_table(count_ids(tokens))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        part, doc_ids, texts, held = None, [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            payload = encode_block(ids, table)
            row = [block, part, doc_ids[0], len(ids), doc_ids, [len(t) for t in texts], payload, zlib.crc32(payload)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int64()]
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for at, doc_id, ids in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if texts and (at != part or held >= BLOCK_TOKENS):
                    yield close()
                    block, doc_ids, texts, held = block + 1, [], [], 0
                part = at
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_buffer(), "<u2"))
                held += len(texts[-1])
        if texts:
            yield close()

    tokens.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    used = np.flatnonzero(table)
    spark.createDataFrame([(int(i), int(table[i])) for i in used], "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: doc_id, start, n_tokens, ids_crc32 for every document.

    ``start`` counts the ids of all documents before. It comes from sums per part and
    per block, so no task sees the whole list of documents.
    """
    table = np.zeros(VOCABULARY, np.uint64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():
        table[row["id"]] = row["frequency"]
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of = np.repeat(np.arange(len(table), dtype=np.uint16), table.astype(np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["payload"]) != row["checksum"]:
                    raise ValueError("a token block is damaged")
                ids = decode_block(row["payload"], table, symbol_of).astype("<u4")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                n = len(sums)
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["block_id"]] * n, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "block_id", "skipped", "n_tokens", "ids_crc32"])

    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    earlier = Window.partitionBy("part").orderBy("first_doc", "block_id")
    starts = blocks.select("block_id", "part", "first_doc", "n_tokens").withColumn("before", F.sum("n_tokens").over(earlier) - F.col("n_tokens"))
    starts = materialize(spark, starts.join(parts, "part").select("block_id", (F.col("before") + F.col("before_part")).alias("block_start")), "token-starts")
    documents = blocks.select("block_id", "doc_ids", "sizes", "payload", "checksum").mapInArrow(decode, DOCUMENT_SCHEMA)
    return documents.join(starts, "block_id").select("doc_id", (F.col("block_start") + F.col("skipped")).alias("start"), "n_tokens", "ids_crc32")

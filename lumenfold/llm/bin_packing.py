"""Best-fit packing of token sequences by bin completion.

Documents are tokenized, only those longer than a sequence are cut, and the
pieces are packed into as few sequences as possible. Pieces are dealt by hash into
groups of about ``GROUP`` pieces, which is large enough for nearly every sequence
to be filled to the last token and small enough for one task.

Within a group a best-fit packing comes first. Bin completion then looks for one with fewer sequences: the longest piece
left opens a sequence, fillings complete it in order of their waste, and the search goes on with the next longest.
Fillings that another dominates are left out: there, an unused longer piece could take the place of one or two. A branch ends where
the sequences so far and the least number for the pieces left can't beat the best packing known. That is nearly always
met at once by fillings without waste. Where it isn't, the search stops after ``STEPS`` fillings for each piece with
the best packing found.

Defined cases: a null or empty text is a document with the end id only. Repeated
documents are packed each on their own. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.common import materialize
from lumenfold.llm.tokenizing import tokenizer_json, worker_encoder
from lumenfold.llm.word_arrays import small_batches

CAPACITY = 2048
GROUP = 8192
BATCH_BYTES = 3 << 19
STEPS = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
ID_SCHEMA = "row long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``: one row per piece.

    ``with_ids`` adds the piece's ids as little-endian 32-bit numbers, and a number that the pieces of one row of ``docs``
    share, since a document may come several times.
    """
    definition = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, before = worker_encoder(definition), TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, limit=BATCH_BYTES):
            ids, edges = encoder.encode(batch.column("text"))
            joined = np.insert(ids, edges[1:], end_id).astype("<u4")
            first = (edges + np.arange(len(edges)))[:-1]
            sizes = np.diff(edges) + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            begin = first[row] + start
            sums = [zlib.crc32(joined[a : a + n]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if with_ids:
                buffers = [None, pa.py_buffer((4 * np.append(begin, len(joined))).astype(np.int32)), pa.py_buffer(joined)]
                columns += [pa.array(before + row), pa.Array.from_buffers(pa.binary(), len(row), buffers)]
                before += len(sizes)
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    schema = f"{PIECE_SCHEMA}, {ID_SCHEMA}" if with_ids else PIECE_SCHEMA
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _reachable(room: int, left: np.ndarray) -> tuple[list[int], list[int], int]:
    """The lengths that fit into ``room``, for each the sums that shorter ones can reach, and those of all; as bits."""
    sizes = np.flatnonzero(left[: room + 1]).tolist()
    within = (1 << (room + 1)) - 1
    sums = 1  # bit k is set where pieces seen so far can add up to k
    shorter = []
    for n in sizes:
        shorter.append(sums)
        copies, step = min(int(left[n]), room // n), 1
        while copies:
            step = min(step, copies)
            sums |= sums << (n * step) & within
            copies -= step
            step *= 2
    return sizes, shorter, sums


def complete(room: int, left: np.ndarray) -> list[int]:
    """Lengths that fill ``room`` with the least waste, long ones first; ``left[n]`` pieces of length n are available."""
    if left[room]:
        return [room] if room else []
    sizes, shorter, sums = _reachable(room, left)
    fill = sums.bit_length() - 1
    chosen: list[int] = []
    for n, reachable in zip(reversed(sizes), reversed(shorter), strict=True):
        copies = min(int(left[n]), fill // n)
        while not reachable >> (fill - copies * n) & 1:
            copies -= 1
        chosen += [n] * copies
        fill -= copies * n
    return chosen


def _dominated(filling: list[int], waste: int, left: np.ndarray, available: int) -> bool:
    """Whether an unused piece could take the place of none, one or two shorter ones of the filling and still fit.

    Bit n of ``available`` is set where there are pieces of length n.
    """
    for n in set(filling):
        if left[n] == filling.count(n):
            available ^= 1 << n
    near = (1 << (waste + 1)) - 1
    if available & near & ~1 or any(available >> (n + 1) & near >> 1 for n in filling):
        return True
    return any(available >> (a + b) & near for i, a in enumerate(filling) for b in filling[i + 1 :])


def fillings(room: int, left: np.ndarray) -> Iterator[list[int] | None]:
    """All undominated sets of lengths that fit into ``room``, those with the least waste first; None for each other one."""
    first = complete(room, left)
    yield first
    sizes, shorter, sums = _reachable(room, left)
    available = sum(1 << n for n in np.flatnonzero(left).tolist())
    for fill in range(sums.bit_length() - 1, -1, -1):
        if not sums >> fill & 1:
            continue
        open_: list[tuple[int, int, list[int]]] = [(len(sizes), fill, [])]
        while open_:
            at, rest, chosen = open_.pop()
            if not rest:
                yield None if chosen == first or _dominated(chosen, room - fill, left, available) else chosen
            elif at:
                n = sizes[at - 1]
                for copies in range(min(int(left[n]), rest // n) + 1):
                    if shorter[at - 1] >> (rest - copies * n) & 1:
                        open_.append((at - 1, rest - copies * n, chosen + [n] * copies))


def best_fit(left: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, long ones first, into the fullest sequence with room for it."""
    rooms: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    used, packed = 0, []  # bit k of ``used`` is set where a sequence has room for k
    for n in np.repeat(np.arange(len(left)), left)[::-1].tolist():
        enough = used >> n
        if enough:
            room = n + (enough & -enough).bit_length() - 1
            sequence = rooms[room].pop()
            used ^= 0 if rooms[room] else 1 << room
        else:
            room, sequence = capacity, []
            packed.append(sequence)
        sequence.append(n)
        rooms[room - n].append(sequence)
        used |= 1 << (room - n)
    return packed


def fewest_sequences(left: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack ``left[n]`` pieces of each length n into as few sequences as the search finds."""
    left = left.copy()
    best = best_fit(left, capacity)
    total, steps = int(left @ np.arange(len(left))), max(10_000, STEPS * int(left.sum()))

    def least() -> int:
        return max(-(-total // capacity), int(left[capacity // 2 + 1 :].sum()))

    bound = least()
    levels: list[tuple[int, Iterator[list[int] | None], list[int]]] = []
    while len(best) > bound:
        if not total:
            best = [[longest, *filling] for longest, _, filling in levels]
            if len(best) == bound:
                break
        elif len(levels) + least() < len(best):
            longest = int(np.flatnonzero(left)[-1])
            left[longest] -= 1
            total -= longest
            levels.append((longest, fillings(capacity - longest, left), []))
        # Take the next filling of the last sequence, or of one before if it has no other.
        while levels:
            longest, more, filling = levels.pop()
            np.add.at(left, np.array(filling, int), 1)
            total += sum(filling)
            for following in more:
                steps -= 1
                if following is not None or steps <= 0:
                    break
            else:
                following = None
            if following is not None and steps > 0:
                np.subtract.at(left, np.array(following, int), 1)
                total -= sum(following)
                levels.append((longest, more, following))
                break
            left[longest] += 1
            total += longest
        else:
            break
    return best


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of one group."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.cumsum(left) - left  # where the pieces of each length begin in ``order``
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    for number, filling in enumerate(fewest_sequences(left, capacity)):
        at = 0
        for n in filling:
            piece = order[next_of[n]]
            next_of[n] += 1
            sequence[piece], offset[piece] = number, at
            at += n
    return sequence, offset


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to every piece (doc_id, piece, length, ...)."""
    pieces = materialize(spark, pieces, "pieces")
    groups = max(1, -(-pieces.count() // group))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    # Full pieces fill a sequence alone; they are dealt like the others.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text): one row per piece with its place in a sequence, and its ids if wanted."""
    return pack_pieces(spark, cut_documents(docs, tokenizer, end_id, capacity, with_ids), capacity)


def read_sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, from pieces packed with their ids: sequence_id, ids array<int>."""

    @F.arrow_udf("array<int>")
    def numbers(pieces: pa.Array) -> pa.Array:
        data = [b"".join(p["ids"] for p in own) for own in pieces.to_pylist()]
        ends = np.cumsum([0, *map(len, data)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(data), "<i4")))

    pieces = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", numbers("pieces").alias("ids"))

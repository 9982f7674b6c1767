"""The words of a batch of texts as arrays: distinct words once, and where they occur."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes of words made of lower-case letters and all characters beyond ASCII, without and with digits.
LETTERS = np.arange(256) >= 128
LETTERS[97:123] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True
# Array work on texts needs many times their size in memory.
BATCH_BYTES = 4 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, or a single row."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def distinct_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in order of the texts, and where each text's words begin.

    A null text has no words. With ``lower``, A-Z are lower-cased first. ``in_word`` tells for each byte whether it belongs to a word.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return [], np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, last - first, first)
    data = _LOWER[data] if lower else data
    offsets = offsets - first
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)  # a word or a gap begins here
    edge[0] = edge[-1] = True
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    is_word = inside[edges[:-1]]
    coded = pieces.filter(pa.array(is_word)).dictionary_encode()
    begins = np.searchsorted(edges[:-1][is_word], offsets)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), begins


def sum_by_text(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` (one per word) over the words of each text."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[begins[1:]] - total[begins[:-1]]

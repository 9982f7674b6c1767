"""Fast batch tokenization inside Spark tasks: every distinct piece of text is encoded once.

Both kinds of tokenizer used here split a text into words, punctuation and white
space before they merge characters, so a text may be cut wherever white space
follows another character, or punctuation an ASCII letter, without changing its ids. A batch of texts is cut there with array operations,
the distinct pieces go through the ``tokenizers`` library, and the ids are put
together again in order. Pieces stay cached for the Python worker's later tasks.
"""

from __future__ import annotations

import itertools
import os
import sys
import types
import zlib

import numpy as np
import pyarrow as pa

# Distinct pieces kept for later batches. Frequent ones come early, so a full cache stays as it is.
MAX_CACHED = 800_000

_KIND = np.zeros(256, np.uint8)  # 1 white space, 2 letter, 3 punctuation, 0 anything else
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[[*range(65, 91), *range(97, 123)]] = 2
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_KIND[[ord(c) for c in "<|>"]] = 0  # they appear in special tokens such as <|endoftext|>, which must stay whole


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file, read once on the driver and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offsets at which a text may be cut, and the start of every text."""
    kind = _KIND[data]
    space = kind == 1
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | ((kind[1:] == 3) & (kind[:-1] == 2))
    # The character before may itself be white space outside ASCII; no cut there.
    wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
    if len(wide):
        c, b, a = data[wide - 1], data[wide - 2], data[np.maximum(wide - 3, 0)]
        blank = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
        blank |= (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80) | (a == 0xE2) & (b == 0x81) & (c == 0x9F)
        blank |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
        cut[wide[blank]] = False
    cut[bounds] = True  # an empty text shares its offset with the next one
    return np.flatnonzero(cut[:-1])


class BatchEncoder:
    """Encodes Arrow string arrays with one tokenizer, caching the ids of distinct pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._slots: dict[str, int] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _slots_of(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each of these distinct pieces lie."""
        slots = self._slots
        self._ends = self._ends[: len(slots) + 1]  # without what the last batch could not keep
        at = np.fromiter(map(slots.get, pieces, itertools.repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(at < 0)
        new = [pieces[i] for i in unknown.tolist()]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        used, more = int(self._ends[-1]), int(sizes.sum())
        if used + more > len(self._ids):
            self._ids = np.concatenate([self._ids[:used], np.empty(max(used // 2, more), np.uint32)])
        self._ids[used : used + more] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, more)
        self._ends = np.concatenate([self._ends, used + np.cumsum(sizes)])
        at[unknown] = np.arange(len(slots), len(slots) + len(new))
        if len(slots) + len(new) <= MAX_CACHED:
            slots.update(zip(new, at[unknown].tolist(), strict=True))
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets at which each text's ids begin; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if texts.offset:
            texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8, last - first, first)
        bounds = offsets - first
        starts = _piece_starts(data, bounds)
        edges = np.append(starts, last - first)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        slots = self._slots_of(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        begin = self._ends[slots]
        sizes = self._ends[slots + 1] - begin
        ends = np.cumsum(sizes)
        at = np.repeat(begin - (ends - sizes), sizes)
        at += np.arange(len(at))
        ids = self._ids[at]
        before = np.concatenate([[0], ends])
        return ids, before[np.searchsorted(starts, bounds)]


def worker_encoder(definition: str) -> BatchEncoder:
    """The encoder that this Python worker keeps for a tokenizer, made at its first use.

    Functions reach the workers as copies, without module state, so the encoders live in a module of their own.
    """
    kept = sys.modules.setdefault("lumenfold_worker_state", types.ModuleType("lumenfold_worker_state"))
    key = f"encoder_{zlib.crc32(definition.encode())}"
    if not hasattr(kept, key):
        setattr(kept, key, BatchEncoder(definition))
    return getattr(kept, key)

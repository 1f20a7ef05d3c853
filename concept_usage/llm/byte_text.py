"""Texts of an Arrow batch as one byte array, with words found and hashed in bulk.

Operators that look at every word of a corpus cannot afford a Python object
per word. Here a batch of texts becomes one UTF-8 byte array, words become
pairs of offsets into it, and word hashes come from one running polynomial
hash, so each step is a NumPy call over the whole batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int, of: str = "base") -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse), modulo 2**64."""
    have = _powers[of]
    if len(have) < n:
        step = BASE if of == "base" else _INVERSE
        have = np.full(n + n // 8, step, np.uint64)
        have[0] = 1
        _powers[of] = np.multiply.accumulate(have)
    return _powers[of][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words between white space: [^\x20\x09-\x0D]+
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of letters and digits, with every non-ASCII byte counted as a letter.
ALPHANUMERIC = ~byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and len + 1 offsets into them. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def release_memory() -> None:
    """Return memory that a finished task has freed to the system: Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``most`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        lengths = np.diff(text_bytes(sizes)[1])
        group = np.cumsum(lengths) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    release_memory()


@dataclass
class Words:
    """Words of a batch: byte offsets, the text each is in, and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of each text: index of its first word; len(texts) + 1 entries
    hash: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def running_hash(data: np.ndarray) -> np.ndarray:
    """H with H[j] - H[i] = sum of (byte + 1) * BASE**position over data[i:j]."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=total[1:])
    return total


def span_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal for equal bytes wherever they stand."""
    return mix((total[end] - total[start]) * powers(len(total), "inverse")[start])


def find_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``inside`` bytes; runs never cross texts."""
    flag = np.zeros(len(data) + 2, np.int8)
    flag[1:-1] = inside[data]
    begins = flag[1:] > flag[:-1]
    ends = flag[1:] < flag[:-1]
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[(flag[inner] == 1) & (flag[inner + 1] == 1)]
    begins[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def find_words(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    """Every word of every text: maximal runs of bytes in the class ``inside``, after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    data = LOWER[data] if lower else data
    start, end, first = find_spans(data, offsets, inside)
    total = running_hash(data)
    return Words(start, end, first, span_hash(total, start, end))


def window_hash(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, by index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= BASE
        total += words[k : k + n]
    return mix(total)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def binary_rows(items: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per run of items; run i is items[first[i]:first[i + 1]]."""
    ends = (first * items.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(items)])


def joined_rows(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All items of a binary column, and how many each row has."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize

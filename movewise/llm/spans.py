"""Words of Arrow text columns as NumPy arrays: bounds, hashes and n-grams.

All texts of a slice lie in one byte buffer, so each step is one pass over the buffer.
Hashes depend only on the bytes, never on where a text stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that one step works on at once, in bytes; a longer text is taken alone.
SLICE = 2 << 20
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: An odd multiplier, and one random number for each byte value.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the whole value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed."""

    def __init__(self, base: int):
        self.factors = base, pow(base, -1, 1 << 64)
        self.tables = (np.ones(1, np.uint64),) * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = tuple(np.full(n, f, np.uint64) for f in self.factors)
            for table in self.tables:
                table[0] = 1
                np.cumprod(table, out=table)
        return self.tables


POWERS = Powers(BASE)


def span_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * POWERS.upto(len(codes) + 1)[0][: len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each span."""
    return mix((sums[ends] - sums[starts]) * POWERS.upto(len(sums))[1][starts])


@dataclass
class Texts:
    """Some texts of a column: rows ``first`` and on, text i being data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts: bytes starts[i]:ends[i]; those of text k are first[k]:first[k + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def texts_of(column: pa.Array | pa.ChunkedArray, limit: int = SLICE) -> Iterator[Texts]:
    """The texts of a column in slices of about ``limit`` bytes; null counts as empty."""
    first = 0
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(array):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
            yield Texts(first + lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            lo = hi
        first += len(array)


def words_of(texts: Texts) -> Words:
    """All maximal runs of bytes that are not white space; no word crosses texts."""
    word = np.zeros(len(texts.data) + 2, bool)
    word[1:-1] = ~SPACE[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.offsets] = True
    starts = np.flatnonzero(word[1:-1] & (cut[:-1] | ~word[:-2]))
    ends = np.flatnonzero(word[1:-1] & (cut[1:] | ~word[2:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    data = LOWER[texts.data] if lower else texts.data
    return span_hash(span_sums(BYTE_CODES[data]), words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring values; runs may cross texts."""
    count = max(0, len(hashes) - n + 1)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= np.uint64(BASE)
        out += hashes[k : k + count]
    return mix(out)


def binary_pieces(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as one binary value each."""
    flat = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * flat.itemsize).astype(np.int64)), pa.py_buffer(flat)]).cast(pa.binary())


def binary_values(column: pa.Array | pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values packed in a binary column, and the row of each."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column if x.is_valid]
    sizes = [len(x) for x in parts]
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), np.repeat(np.arange(len(sizes)), sizes)

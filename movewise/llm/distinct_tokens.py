"""Tokens of whole texts, made once for each distinct stretch of text.

Most words of a corpus repeat, and a tokenizer never looks across the blank between two
words.  So the distinct stretches of a slice go through the tokenizer, and every text
takes its tokens from theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Text whose stretches are told apart together, in bytes; a longer text is taken alone.
SLICE = 8 << 20


def text_slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """The texts of a column in slices of about ``limit`` bytes, each with its first row; null stays null."""
    texts = column.cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(texts):
        begun = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, begun + limit, side="right")))
        yield lo, texts.slice(lo, hi - lo)
        lo = hi


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


@dataclass
class Lists:
    """Many lists of numbers in one array: list i is values[first[i]:first[i + 1]]."""

    values: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, lists: Iterable[list[int]], kind: type = np.int32) -> Lists:
        lists = list(lists)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        values = np.fromiter(chain.from_iterable(lists), kind, int(sizes.sum()))
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def take(self, which: np.ndarray) -> np.ndarray:
        """The values of the lists named, one after another."""
        return self.values[runs(self.first[which], self.sizes[which])]


@lru_cache(maxsize=2)
def tokenizer_of(definition: str, specials_as_text: bool = False) -> Tokenizer:
    """A tokenizer from the text of its JSON file, made once in a worker process."""
    made = Tokenizer.from_str(definition)
    made.encode_special_tokens = specials_as_text
    return made


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; null counts as empty."""
    filled = pc.fill_null(texts, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def parts_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cut: np.ndarray | None = None) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The runs of bytes that are ``inside``, and where in ``data`` each starts; new ones start at texts and at ``cut``."""
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    if cut is not None:
        begin |= cut
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begin[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    kept = data[inside]
    bounds = np.append(np.flatnonzero(begin[inside]), len(kept))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)]), starts

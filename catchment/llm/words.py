"""Words of whole texts as flat numpy arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13.  All words of a batch of
texts lie in one array, with 64-bit hashes that are the same in every process, so that steps on
words, lines and word windows run without a Python loop over documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def series(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants; a longer series starts with the shorter one."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTES = series(1, 256)


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each non-empty, ordered and disjoint segment."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    inside = np.arange(int(lengths.sum()), dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    inside -= np.repeat(first, lengths)
    values = series(2, int(lengths.max()))[inside]
    inside += np.repeat(starts, lengths)
    values *= _BYTES[data[inside]]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """A hash of each run of ``size`` consecutive entries (``len(hashes) - size + 1`` of them)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i, factor in enumerate(series(seed, size)):
        out += hashes[i:i + n] * factor
    return mix(out)


@dataclass
class Words:
    """The words of a batch of texts; ``doc`` is the row of each word in the batch."""

    data: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE) -> "Words":
        """Split texts (NULL: none) at the bytes marked in ``space``; ``lower`` first folds the letters A to Z."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if texts.offset:
            texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        solid = ~space[data]
        begin, end = solid.copy(), solid.copy()
        begin[1:] &= ~solid[:-1]
        end[:-1] &= ~solid[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begin[cuts] = solid[cuts]
        end[cuts - 1] = solid[cuts - 1]
        return cls(data, offsets[:-1], offsets[1:], np.flatnonzero(begin), np.flatnonzero(end) + 1)

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.append(np.searchsorted(self.starts, self.text_starts), len(self.starts))

    @cached_property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.searchsorted(self.starts, self.text_ends) - self.first[:-1]

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text_starts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return segment_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of ``size`` words within one text."""
        hashes = window_hashes(self.hashes, size)
        at = np.flatnonzero(self.doc[:len(hashes)] == self.doc[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
        return at, hashes[at]

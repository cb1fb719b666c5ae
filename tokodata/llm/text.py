"""Vectorised word handling for whole texts inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 these separators are single bytes that
occur in no other character, so words are found and hashed on the text's bytes
with numpy, a slice of documents at a time, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text handled at once; a longer document is a slice of its own
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: ASCII characters other than letters; bytes of other characters count as letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_CODES = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit values, each in constant time; equal ranges have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        power, self.inverse = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHashes:
        return cls(_CODES[data])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """The words of some documents: where each starts and ends in `data`, its hash, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry per document and the total at the end
    ranges: RangeHashes

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hash of each word's first n bytes."""
        return self.ranges.between(self.starts, np.minimum(self.starts + n, self.ends))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), in place."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first n powers and their inverses, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:  # a very long text's powers aren't kept
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `size` bytes: first row, end row, bytes, offsets of the rows in them.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Find and hash the words of the documents that lie back to back in `data`."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two documents whose texts touch
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    ranges = RangeHashes.of_bytes(data)
    return Words(data, starts, ends, ranges.between(starts, ends), np.searchsorted(starts, offsets), ranges)


def characters_before(data: np.ndarray) -> np.ndarray:
    """How many characters of UTF-8 text begin before each byte, and in total."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words, by first word; the last n - 1 words have none."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix(out)

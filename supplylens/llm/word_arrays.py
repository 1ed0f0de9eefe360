"""Words of many texts at once, as numpy arrays of 64-bit hashes.

The texts of an Arrow column lie in one buffer. Word boundaries and hashes come from
array operations over that buffer, with no Python step per word or text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """The bits of 64-bit numbers well mixed (the finalizer of SplitMix64), differently for each salt."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words (ASCII letters and digits, all of other characters), and a code for each."""
    codes = np.arange(256)
    word = (codes >= 128) | np.array([chr(c).isalnum() for c in codes])
    return word, mixed(codes.astype(np.uint64), 7) | np.uint64(1)


#: First two bytes of characters of scripts without spaces between words, each a word of its own: Thai and Lao,
#: Burmese, Khmer, kana and Chinese characters, and rarer Chinese ones.
UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE387), (0xE390, 0xE9BF), (0xF0A0, 0xF0B3)]
#: First two bytes of punctuation: dashes and curly quotes, and marks of Chinese and Japanese.
PUNCTUATION = [(0xE280, 0xE281), (0xE380, 0xE380)]


@lru_cache(maxsize=1)
def _pair_kinds() -> np.ndarray:
    """For each pair of bytes that may begin a character: 1 if that is a word of its own, 2 if it is punctuation, else 0."""
    kinds = np.zeros(1 << 16, np.uint8)
    for kind, ranges in ((1, UNSPACED), (2, PUNCTUATION)):
        for first, last in ranges:
            kinds[first: last + 1] = kind
    return kinds


_powers: list[np.ndarray] = []


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (BASE, inverse)]
    return _powers[0][:n], _powers[1][:n]


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole, bounds


def row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``slice_bytes`` together, so that arrays stay small; a longer text is alone."""
    _, bounds = text_buffer(texts)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1
        last = min(n, max(last, first + 1), first + 4096)
        yield first, last
        first = last


class Words:
    """The words of some texts: ``hash``, ``row`` (the text of each), ``start`` and ``end`` in ``data``."""

    def __init__(self, texts: pa.Array):
        whole, bounds = text_buffer(texts)
        self.data = whole[bounds[0]: bounds[-1]]
        bounds = bounds - bounds[0]
        self.texts = len(bounds) - 1
        word, codes = _byte_tables()
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = word[self.data]
        high = np.flatnonzero(self.data[:-1] >= 0xE0)
        kinds = _pair_kinds()[self.data[high].astype(np.int64) << 8 | self.data[high + 1]]
        marks, alone = high[kinds == 2], high[kinds == 1]
        inside[(marks[:, None] + np.arange(3)).reshape(-1)] = False
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        edges = np.concatenate([bounds[1:-1], alone[alone > 0], alone + np.where(self.data[alone] >= 0xF0, 4, 3)])
        edges = edges[edges < len(self.data)]
        begins[edges] = inside[edges]
        ends = inside[:-1] & ~inside[1:]
        edges = edges[edges > 0]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _powers_of_base(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:-1], out=sums[1:])
        self.hash = mixed((sums[self.end] - sums[self.start]) * down[self.start])
        #: The first word of each text, and the number of all.
        self.bounds = np.searchsorted(self.start, bounds)
        self.row = np.repeat(np.arange(self.texts), np.diff(self.bounds))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes before each place in ``data``, from place ``width`` on."""
    up, down = _powers_of_base(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_tables()[1][data] * up[:-1], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``start`` to its ``end``, in order, from the hashes of single words."""
    up, down = _powers_of_base(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64), 5)

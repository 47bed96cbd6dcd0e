"""Words of whole texts as 64-bit numbers, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the running sums, and their inverses modulo 2**64.
BYTES, WORDS = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_POWERS: dict[int, np.ndarray] = {}

# Bytes of text worked on at once; a longer text is worked on alone.
SLICE = 1 << 18

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``.

    A worker keeps them for one slice of text; those for a longer text are made anew.
    """
    if base in _POWERS and n <= len(_POWERS[base]):
        return _POWERS[base][:n]
    steps = np.full(max(n, SLICE + 1), base, np.uint64)
    steps[0] = 1
    found = np.multiply.accumulate(steps)
    if n <= SLICE + 1:
        _POWERS[base] = found
    return found[:n]


class RangeHashes:
    """Hashes of any ranges of a series, each from two running sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.back = powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))


class Words:
    """Word hashes of several texts in a row; ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        edges = edges - edges[0]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        filled = np.zeros(len(data) + 2, bool)
        filled[1:-1] = ~_BLANK[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[edges] = True
        starts = np.flatnonzero(filled[1:] & (~filled[:-1] | cut))
        stops = np.flatnonzero(filled[:-1] & (~filled[1:] | cut))
        self.hashes = RangeHashes(data.astype(np.uint64) + np.uint64(1), BYTES).of(starts, stops)
        self.first = np.searchsorted(starts, edges)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE`` bytes of text each, in column ``text``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + SLICE, "right")))
        yield batch.slice(start, stop - start)
        start = stop

"""Words of a column of texts as numpy arrays, found without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts are handled in slices of about a megabyte, so memory
stays constant however many rows an Arrow batch holds; a single longer text is one
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((BASE, INVERSE)):
            factors = np.full(max(n, SLICE_BYTES) + 1, base)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


class SpanHash:
    """Hashes any byte span of ``data`` in constant time; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers_up_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


@dataclass
class TextSlice:
    """Some consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` are the bytes of text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of all words, in order."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~IS_SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[self.bounds] = inside[self.bounds]
        start = np.flatnonzero(begins)
        begins[self.bounds] = True
        ends = inside[:-1] & (~inside[1:] | begins[1:])
        return start, np.flatnonzero(ends) + 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Bounds of each text's run within ascending byte ``positions``."""
        return np.searchsorted(positions, self.bounds)


def text_slices(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[TextSlice]:
    """The texts (null counts as empty) in slices; ``lower`` folds A-Z."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        held = chunk.buffers()[2]
        whole = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            data = whole[offsets[first] : offsets[last]]
            yield TextSlice(first, LOWER[data] if lower else data, offsets[first : last + 1] - offsets[first])
            first = last


def following(values: np.ndarray, bounds: np.ndarray, at_end: int = 0) -> np.ndarray:
    """For each value the next one of its text, or ``at_end`` for a text's last."""
    shifted = np.append(values[1:], values[:1])
    shifted[bounds[1:][np.diff(bounds) > 0] - 1] = at_end
    return shifted


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's run of ``values``; it does not depend on the other texts, not even in its last bits."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=float)
    return sums


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word windows.

    A text with fewer words has one window, the whole sequence; without words, none.
    """
    joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * BASE + hashes[k : k + len(joined)]
    joined = mix(joined)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * int(BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)

"""Words and lines of whole Arrow columns as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

FACTOR = 0x9E3779B97F4A7C15
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Strings are hashed as polynomials modulo this prime, at two fixed places.
PRIME = (1 << 31) - 1
PLACES = (1_103_515_245, 630_360_016)
_powers: dict[int, np.ndarray] = {}


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` modulo PRIME, by adding up their lower and upper bits."""
    prime, bits = np.uint64(PRIME), np.uint64(31)
    values = (values & prime) + (values >> bits)
    values = (values & prime) + (values >> bits)
    return np.minimum(values, values - prime)  # the difference wraps round to a large number below PRIME


def _power(n: int, base: int) -> np.ndarray:
    """base**i modulo PRIME for i below n."""
    if base not in _powers or len(_powers[base]) < n:
        powers = np.ones(1, np.uint64)
        while len(powers) < max(n, 1 << 20):
            powers = np.concatenate((powers, _reduced(powers * np.uint64(pow(base, len(powers), PRIME)))))
        _powers[base] = powers
    return _powers[base][:n]


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that a task turns few texts into Python objects at once."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.slice(k, rows)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread a sum-like hash over all 64 bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class Texts:
    """Some rows of a column of UTF-8 texts, laid end to end.

    ``words`` are runs without ASCII white space. Arrays about words or lines
    hold those of all texts in order; ``*_text`` says which text each is in.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.count = data, offsets, len(offsets) - 1

    @classmethod
    def blocks(cls, column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
        """The column in runs of rows of up to ``max_bytes``, or one longer text. NULL counts as empty."""
        column = column.cast(pa.binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(column):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
            yield cls(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
            start = stop

    def of(self, places: np.ndarray) -> np.ndarray:
        """The text that each byte place lies in."""
        return np.searchsorted(self.offsets, places, "right") - 1

    def per_text(self, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(texts, weights, self.count)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start up to its end."""
        low, high = (_reduced(_reduced(sums[ends] + np.uint64(PRIME) - sums[starts]) * _power(len(self.data) + 1, pow(base, -1, PRIME))[starts])
                     for base, sums in zip(PLACES, self._sums))
        return mixed((high << np.uint64(31) | low) + (ends - starts).astype(np.uint64) * np.uint64(FACTOR))

    @cached_property
    def _sums(self) -> list[np.ndarray]:
        """For each of PLACES, the polynomials of all beginnings of the data."""
        values = self.data.astype(np.uint64) + np.uint64(1)
        return [np.concatenate((np.zeros(1, np.uint64), _reduced(np.cumsum(_reduced(values * _power(len(values), base)))))) for base in PLACES]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        black = np.concatenate(([False], ~WHITE[self.data], [False]))
        inner = np.zeros(len(self.data) + 1, bool)
        inner[self.offsets] = True
        starts = np.flatnonzero(black[1:] & (~black[:-1] | inner))
        ends = np.flatnonzero(black[:-1] & (~black[1:] | inner))
        return starts, ends

    @cached_property
    def word_text(self) -> np.ndarray:
        return self.of(self.word_spans[0])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.word_spans)

    def repeats(self, texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each item, whether it equals an earlier one of its text (1), only a later one (2) or none (0)."""
        keys = mixed(hashes + texts.astype(np.uint64) * np.uint64(FACTOR))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        out = np.zeros(len(keys), np.int8)
        out[order[:-1][same]] = 2
        out[order[1:][same]] = 1
        return out

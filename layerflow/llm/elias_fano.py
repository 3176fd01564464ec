"""Elias-Fano coding of non-decreasing numbers, with a select structure."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SAMPLE = 256


class Bounds(NamedTuple):
    """``count`` non-decreasing numbers in about 2 + log2(largest / count) bits each.

    ``low`` holds the lowest ``low_bits`` bits of each number, ``high`` one set bit per
    number at place (number >> low_bits) + index, and ``samples`` the place of every
    256th set bit, from which ``select`` finds any other.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, numbers: np.ndarray) -> Bounds:
        numbers = np.asarray(numbers, dtype=np.int64)
        count = len(numbers)
        if count == 0:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(numbers[-1]) // count).bit_length() - 1 if numbers[-1] >= count else 0
        bits = (numbers[:, None] >> np.arange(low_bits)) & 1
        places = (numbers >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        return cls(
            count,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            places[::SAMPLE].astype("<u8").tobytes(),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_bits, last * self.low_bits
        raw = np.frombuffer(self.low, dtype=np.uint8)[start // 8 : -(-end // 8)]
        bits = np.unpackbits(raw, bitorder="little")[start % 8 : start % 8 + end - start]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        """All numbers."""
        if self.count == 0:
            return np.zeros(0, dtype=np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return ((places - np.arange(self.count)) << self.low_bits) | self._low(0, self.count)

    def select(self, index: int) -> int:
        """The number at ``index`` without decoding the others."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        places = np.frombuffer(self.samples, dtype="<u8")
        start = int(places[index // SAMPLE])
        end = int(places[index // SAMPLE + 1]) if index // SAMPLE + 1 < len(places) else 8 * len(self.high)
        raw = np.frombuffer(self.high, dtype=np.uint8)[start // 8 : end // 8 + 1]
        ones = np.flatnonzero(np.unpackbits(raw, bitorder="little")[start % 8 :])
        place = start + int(ones[index % SAMPLE])
        return ((place - index) << self.low_bits) | int(self._low(index, index + 1)[0])

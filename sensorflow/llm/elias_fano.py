"""Elias-Fano coding of rising numbers, with random access."""

from __future__ import annotations

import numpy as np

BLOCK = 256


class EliasFano:
    """n rising numbers up to u in about 2 + log2(u / n) bits each.

    The low bits of the numbers stand side by side. The high bits form a bit string that
    has its i-th one at (high part of number i) + i; select finds that place through a count
    of ones for each 256 bits.
    """

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.size, self.low_bits, self.low, self.high = size, low_bits, low, high
        self._low = np.unpackbits(np.frombuffer(low, np.uint8), count=size * low_bits).reshape(size, low_bits)
        bits = np.unpackbits(np.frombuffer(high, np.uint8))
        self._high = np.pad(bits, (0, -len(bits) % BLOCK)).reshape(-1, BLOCK)
        self._ones = np.concatenate([[0], np.cumsum(self._high.sum(axis=1, dtype=np.int64))])

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        size = len(numbers)
        low_bits = max(0, int(numbers[-1]) // size).bit_length() - 1 if size and numbers[-1] >= size else 0
        places = np.arange(low_bits)[::-1]
        low = ((numbers[:, None] >> places) & 1).astype(np.uint8)
        high = np.zeros(int(numbers[-1] >> low_bits) + size if size else 0, np.uint8)
        high[(numbers >> low_bits) + np.arange(size)] = 1
        return cls(size, low_bits, np.packbits(low).tobytes(), np.packbits(high).tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        index = np.asarray(index, np.int64)
        block = np.searchsorted(self._ones, index, side="right") - 1
        within = np.cumsum(self._high[block], axis=1, dtype=np.int32) > (index - self._ones[block])[:, None]
        high = block * BLOCK + within.argmax(axis=1) - index
        return (high << self.low_bits) + self._low[index] @ (1 << np.arange(self.low_bits, dtype=np.int64)[::-1])

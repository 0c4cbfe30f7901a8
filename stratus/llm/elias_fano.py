"""Elias-Fano coding of non-decreasing integers, with direct access to any of them.

The low bits of all values stand side by side; the high parts are a bit string in which the k-th set
bit lies at (high part + k). That takes about 2 + log2(universe / count) bits a value. The place of
every SAMPLE-th set bit is stored, so that ``select`` scans a few bytes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


@dataclass(frozen=True)
class EliasFano:
    """count values; each has low_bits bits in low, the rest in high."""

    count: int
    low_bits: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Codes a non-decreasing array of values from 0 to 2**64 - 1."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)).astype(np.uint8) & 1
        return cls(n, bits, places[::SAMPLE].copy(), np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"))

    def values(self) -> np.ndarray:
        """All values."""
        if not self.count:
            return np.zeros(0, np.uint64)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        out = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        for k in range(self.low_bits):
            out |= low[:, k].astype(np.uint64) << np.uint64(k)
        return out

    def select(self, k: int) -> int:
        """The k-th value, from 0, without decoding the others."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        place, skip = int(self.samples[k // SAMPLE]), k % SAMPLE
        byte = place // 8
        skip += int(_ONES[self.high[byte] & ((1 << place % 8) - 1)])
        while skip >= _ONES[self.high[byte]]:
            skip -= int(_ONES[self.high[byte]])
            byte += 1
        bit = int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[skip])
        start = k * self.low_bits
        some = np.unpackbits(self.low[start // 8 : (start + self.low_bits + 7) // 8], bitorder="little")
        low = some[start % 8 : start % 8 + self.low_bits]
        return ((byte * 8 + bit - k) << self.low_bits) | sum(int(b) << i for i, b in enumerate(low))

    def to_bytes(self) -> bytes:
        sizes = np.array([self.count, self.low_bits, len(self.samples), len(self.low), len(self.high)], "<i8")
        return b"".join((sizes.tobytes(), self.samples.astype("<i8").tobytes(), self.low.tobytes(), self.high.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, bits, samples, low, high = (int(x) for x in np.frombuffer(data, "<i8", 5))
        at = 40 + 8 * samples
        return cls(
            count,
            bits,
            np.frombuffer(data, "<i8", samples, 40),
            np.frombuffer(data, np.uint8, low, at),
            np.frombuffer(data, np.uint8, high, at + low),
        )

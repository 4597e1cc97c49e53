"""Elias-Fano code of a rising sequence: near-minimal space, any value found without decoding the rest."""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE = 512
_HEAD = struct.Struct("<qqB")


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing values >= 0.

    Each value's low bits are packed side by side. The rest goes to a bit
    array that has, for the i-th value, a one at (value >> low bits) + i.
    The place of every 512th one is kept for ``select``.
    """
    values = np.asarray(values, np.int64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (top // max(n, 1)).bit_length() - 1)
    bits = (values[:, None] >> np.arange(low)) & 1
    ones = (values >> low) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    samples = ones[::_SAMPLE].astype("<u4").tobytes()
    return _HEAD.pack(n, top, low) + samples + packed + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads a coded sequence."""

    def __init__(self, data: bytes):
        self.n, self.top, self.low = _HEAD.unpack_from(data)
        raw, at = np.frombuffer(data, np.uint8), _HEAD.size
        size = 4 * -(-self.n // _SAMPLE)
        self.samples, at = raw[at : at + size].view("<u4"), at + size
        size = -(-self.n * self.low // 8)
        self.lows, self.high = raw[at : at + size], raw[at + size :]

    def _low(self, start: int, stop: int) -> np.ndarray:
        """Low parts of the values from ``start`` to ``stop``."""
        first = start * self.low
        piece = np.unpackbits(self.lows[first // 8 : -(-stop * self.low // 8)], bitorder="little")
        piece = piece[first % 8 :][: (stop - start) * self.low].reshape(stop - start, self.low)
        return (piece.astype(np.int64) << np.arange(self.low)).sum(axis=1)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest kept place before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // _SAMPLE])
        rest, byte = i % _SAMPLE + 1, at // 8
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 256], bitorder="little")[skip:]) + skip
            if len(ones) >= rest:
                return (byte * 8 + int(ones[rest - 1]) - i << self.low) + int(self._low(i, i + 1)[0])
            rest, byte, skip = rest - len(ones), byte + 256, 0

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return (ones - np.arange(self.n) << self.low) + self._low(0, self.n)

"""Anchors: places in a byte string that any two copies of a long enough string have in common."""

from __future__ import annotations

import numpy as np

from furrow.llm.shingles import mix

# Length of the strings looked for, and of the grams that mark them.
LENGTH = 400
GRAM = 64
# Grams that begin and end within a string of LENGTH bytes.
_WINDOW = LENGTH - GRAM + 1
# An anchor sees at most this much before it and LENGTH from it on: all strings of LENGTH bytes that hold its gram.
BEFORE = LENGTH - GRAM

_PLACE_BITS = np.uint64(31)
_MASK = np.uint64((1 << 31) - 1)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


class Hashed:
    """Hashes of any parts of a byte string, from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        _POWERS.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _POWERS.up[: len(data)], out=self.sums[1:])

    def parts(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each part from ``start`` to ``stop``."""
        return mix((self.sums[stop] - self.sums[start]) * _POWERS.down[start] + (stop - start).astype(np.uint64))

    def grams(self) -> np.ndarray:
        """Hash of the gram at every place."""
        n = len(self.sums) - GRAM
        return mix((self.sums[GRAM:] - self.sums[:n]) * _POWERS.down[:n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places, gram hashes, hashes of what each anchor sees, and how far its strings begin before it: least and most.

    Every string of LENGTH bytes picks the gram in it with the least hash,
    the first among equals; so equal strings pick the same one. The strings
    that pick an anchor begin at neighbouring places, and it sees their bytes.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.uint64)
        return none.astype(np.int64), none, none, none.astype(np.int64), none.astype(np.int64)
    hashed = Hashed(data)
    grams = hashed.grams()
    keys = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    padded = np.append(keys, np.full(-len(keys) % _WINDOW, ~np.uint64(0)))
    rows = padded.reshape(-1, _WINDOW)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(grams) - _WINDOW + 1
    picked = (np.minimum(behind[:count], ahead[_WINDOW - 1 : _WINDOW - 1 + count]) & _MASK).astype(np.int64)
    places, first = np.unique(picked, return_index=True)
    last = np.append(first[1:], count) - 1
    return places, grams[places], hashed.parts(first, last + LENGTH), places - last, places - first

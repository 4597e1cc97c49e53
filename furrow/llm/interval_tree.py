"""Repeats among the surroundings of equal grams, from the common-prefix intervals of their suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from furrow.llm.anchors import LENGTH


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    other = a != b
    return np.where(other.any(axis=1), other.argmax(axis=1), a.shape[1])


def _order(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Order of byte strings filled with zeros; of those that then look alike, shorter ones come first."""
    by_length = np.argsort(lengths, kind="stable")
    return by_length[np.argsort(np.ascontiguousarray(rows[by_length]).view(f"S{rows.shape[1]}").ravel(), kind="stable")]


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common length, first, last) of every interval of a suffix array, inner ones first.

    One scan with a stack: an interval opens where the common prefix with
    the next suffix grows and closes where it falls.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, -1]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def repeated_reach(before: np.ndarray, after: np.ndarray, n_before: np.ndarray, n_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated strings of LENGTH bytes around each gram begin before it: least and most; (LENGTH, -1) for none.

    ``after`` has the bytes from each gram on, ``before`` those in front of
    it, nearest first, with the numbers of bytes that exist. The suffixes
    from the grams on are sorted; each interval of the array holds all
    occurrences of one common string. It is a repeat of its own where
    occurrences differ in what stands before them, so within the interval
    the occurrences are compared leftwards, each with those most like it.
    """
    m = len(after)
    least, most = np.full(m, LENGTH), np.full(m, -1)
    order = _order(after, n_after)
    left_rank = np.empty(m, np.int64)
    left_rank[_order(before, n_before)] = np.arange(m)
    a, b = order[:-1], order[1:]
    prefixes = np.minimum(_common(after[a], after[b]), np.minimum(n_after[a], n_after[b]))
    for depth, first, last in intervals(prefixes.tolist()):
        members = order[first : last + 1]
        members = members[np.argsort(left_rank[members])]
        a, b = members[:-1], members[1:]
        same = np.minimum(_common(before[a], before[b]), np.minimum(n_before[a], n_before[b]))
        reach = np.maximum(np.append(same, -1), np.append(-1, same))
        enough = reach >= LENGTH - depth
        hit = members[enough]
        most[hit] = np.maximum(most[hit], reach[enough])
        least[hit] = np.minimum(least[hit], LENGTH - depth)
    return least, most

"""A minimal acyclic transducer from words to token ids, laid out as flat arrays that can be memory-mapped.

Words that end alike share their last states. Every arc carries the number
of words that sort before it, so the sum along a word's path is the word's
place in the lexicon, and its ids are found at that place.
"""

from __future__ import annotations

import numpy as np

_MAGIC = 0x4C455849


def build(entries: dict[bytes, list[int]]) -> bytes:
    """Compile words and their ids; words are added in sorted order and finished suffixes are merged at once."""
    words = sorted(w for w in entries if w)
    arcs: list[list[tuple[int, int]]] = [[]]
    final = [False]
    merged: dict[tuple, int] = {}
    path = [0]

    def settle(depth: int) -> None:
        """Replace the states of the last word below ``depth`` by equal earlier ones where there are any."""
        while len(path) > depth + 1:
            state = path.pop()
            key = (final[state], tuple(arcs[state]))
            same = merged.setdefault(key, state)
            label = arcs[path[-1]][-1][0]
            arcs[path[-1]][-1] = (label, same)

    previous = b""
    for word in words:
        common = 0
        while common < min(len(word), len(previous)) and word[common] == previous[common]:
            common += 1
        settle(common)
        for label in word[common:]:
            arcs.append([])
            final.append(False)
            arcs[path[-1]].append((label, len(arcs) - 1))
            path.append(len(arcs) - 1)
        final[path[-1]] = True
        previous = word
    settle(0)

    reached, order = {0: 0}, [0]
    for state in order:
        for _, target in arcs[state]:
            if target not in reached:
                reached[target] = len(order)
                order.append(target)
    size: dict[int, int] = {}
    stack = [0]
    while stack:  # words below each state, targets first
        state = stack[-1]
        missing = [t for _, t in arcs[state] if t not in size]
        if missing:
            stack.extend(missing)
        else:
            size[state] = final[state] + sum(size[t] for _, t in arcs[state])
            stack.pop()
    keys, targets, before = [], [], []
    for state in order:
        count = int(final[state])
        for label, target in arcs[state]:
            keys.append(reached[state] << 8 | label)
            targets.append(reached[target])
            before.append(count)
            count += size[target]
    ends = np.cumsum([0] + [len(entries[w]) for w in words])
    ids = [i for w in words for i in entries[w]]
    head = np.array([_MAGIC, len(keys), len(order), len(words), len(ids)], np.int64)
    parts = [head, np.array(keys, np.int64), ends.astype(np.int64), np.array(targets, np.int32), np.array(before, np.int32)]
    parts += [np.array(ids, np.uint32), np.array([final[s] for s in order], np.uint8)]
    return b"".join(p.tobytes() for p in parts)


class Lexicon:
    """Looks up many words at once in a compiled lexicon (bytes or a memory map)."""

    def __init__(self, data):
        raw = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        magic, n_arcs, n_states, n_words, n_ids = raw[:40].view(np.int64).tolist()
        if magic != _MAGIC:
            raise ValueError("not a lexicon file")
        at = 40
        for name, count, kind in (
            ("keys", n_arcs, np.int64),
            ("ends", n_words + 1, np.int64),
            ("targets", n_arcs, np.int32),
            ("before", n_arcs, np.int32),
            ("ids", n_ids, np.uint32),
            ("final", n_states, np.uint8),
        ):
            size = count * np.dtype(kind).itemsize
            setattr(self, name, raw[at : at + size].view(kind))
            at += size

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the lexicon, or -1; all words advance one byte at a time together."""
        out = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return out
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        live = np.flatnonzero(lengths > 0)
        state, place, depth = np.zeros(len(live), np.int64), np.zeros(len(live), np.int64), 0
        while len(live):
            key = state << 8 | text[starts[live] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            live, arc = live[known], arc[known]
            state, place = self.targets[arc].astype(np.int64), place[known] + self.before[arc]
            depth += 1
            over = lengths[live] == depth
            hit = over & (self.final[state] == 1)
            out[live[hit]] = place[hit]
            live, state, place = live[~over], state[~over], place[~over]
        return out

"""Exact byte-pair merging of many words at once, from a tokenizer's published vocabulary file."""

from __future__ import annotations

import heapq
import json

import numpy as np

_NONE = np.int64(1 << 40)
_BATCH_CELLS = 2_000_000
# Words longer than this are merged one by one with a heap, in n log n steps.
_LONG = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out, extra = [""] * 256, 256
    for b in range(256):
        if b in shown:
            out[b] = chr(b)
        else:
            out[b] = chr(extra)
            extra += 1
    return out


class Merger:
    """Merges the bytes of a word in rank order, the leftmost pair first among equals."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.size = max(vocab.values()) + 1
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.table: dict[int, int] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; a large number where the pair is never merged."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], _NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(lengths > _LONG).tolist():
            out[i] = self._one(words[i])
        order = np.argsort(lengths, kind="stable")
        order = order[(lengths[order] > 0) & (lengths[order] <= _LONG)]
        while len(order):
            take = min(len(order), max(1, _BATCH_CELLS // int(lengths[order[-1]])))
            rows, order = order[-take:], order[:-take]
            self._many(words, rows, lengths[rows], out)
        return out

    def _many(self, words: list[bytes], rows: np.ndarray, lengths: np.ndarray, out: list[bytes]) -> None:
        n, width = len(rows), int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        flat = np.frombuffer(b"".join([words[i] for i in rows.tolist()]), np.uint8)
        ids[:, :width][inside] = self.inner[flat]
        ends = np.cumsum(lengths) - 1
        ids[np.arange(n), lengths - 1] = self.last[flat[ends]]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        live, now, here = np.arange(n), ids.copy(), np.arange(width)
        while len(live):
            k = np.arange(len(live))
            at = ranks.argmin(axis=1)
            best = ranks[k, at]
            able = best < _NONE
            if not able.all():
                ids[live[~able]] = now[~able]
                live, now, ranks, at, best = live[able], now[able], ranks[able], at[able], best[able]
                k = np.arange(len(live))
            if not len(live):
                break
            now[k, at] = self.made[best]
            move = here > at[:, None]
            now[:, :-1] = np.where(move, now[:, 1:], now[:, :-1])
            ranks[:, :-1] = np.where(move[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[k, at] = self.rank(now[k, at], now[k, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self.rank(now[left, at[left] - 1], now[left, at[left]])
        used = ids[:, :width] >= 0
        packed = ids[:, :width][used].astype("<u4").tobytes()
        stops = (4 * np.cumsum(used.sum(axis=1))).tolist()
        start = 0
        for i, stop in zip(rows.tolist(), stops):
            out[i] = packed[start:stop]
            start = stop

    def _one(self, word: bytes) -> bytes:
        raw = np.frombuffer(word, np.uint8)
        ids = self.inner[raw]
        ids[-1] = self.last[raw[-1]]
        first = self.rank(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first.tolist()) if r < _NONE]
        heapq.heapify(heap)
        known = self.table = self.table or dict(zip(self.keys.tolist(), self.ranks.tolist()))
        ids = ids.tolist()
        after = [*range(1, len(ids)), -1]
        prior = list(range(-1, len(ids) - 1))
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else -1
            if j < 0 or known.get(ids[i] * self.size + ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] >= 0:
                prior[after[i]] = i
            for a, b in ((prior[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := known.get(ids[a] * self.size + ids[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def load_tokenizer(path: str) -> dict:
    """The tokenizer file as a dict."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)

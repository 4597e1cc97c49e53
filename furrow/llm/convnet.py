"""A small convolutional text classifier in numpy: hashed word embeddings, several filter widths, max pooling."""

from __future__ import annotations

import re

import numpy as np
import xxhash

BUCKETS = 1 << 17
DIM = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
# Longest word start that has an embedding of its own, so that inflected forms share one.
PREFIX = 5
BATCH_DOCS = 64
# Texts set aside for calibration are scored about so many words at a time.
SLICE_WORDS = 100_000
MIN_STEPS = 150
_CACHE_WORDS = 150_000
_EDGE = re.compile(r"[\W_]+")


class _WordIds(dict):
    """Embedding rows of each written form: the bare lower-case word's and its start's, packed into one number."""

    def __missing__(self, form: str) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        word = _EDGE.sub("", form.lower())
        whole, start = (xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) + 1 for w in (word, "^" + word[:PREFIX]))
        value = self[form] = whole << 20 | start if word else 0
        return value


_IDS = _WordIds()


def word_ids(text: str | None) -> np.ndarray:
    """Packed embedding rows of every word of a whole text; marks without letters or digits are left out."""
    forms = (text or "").split()
    ids = np.fromiter(map(_IDS.__getitem__, forms), np.int64, len(forms))
    return ids[ids > 0]


class ConvNet:
    """Scores word sequences; ``fit`` trains it, arrays hold all its state."""

    def __init__(self, seed: int = 13):
        r = np.random.default_rng(seed)
        self.words = (r.standard_normal((BUCKETS, DIM)) * 0.1).astype(np.float32)
        self.words[0] = 0
        self.filters = [(r.standard_normal((w * DIM, FILTERS)) * (2 / (w * DIM)) ** 0.5).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = (r.standard_normal(len(self.bias)) * 0.3).astype(np.float32)
        self.scale = np.array([1.0, 0.0])
        self.base = np.float32(0)

    def _features(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Largest response of each filter at the words of each text; texts lie side by side with empty words between."""
        pad = np.zeros(max(WIDTHS) - 1, np.int64)
        ids = np.concatenate([x for d in docs for x in (d if len(d) else pad[:1], pad)])
        sizes = np.array([max(len(d), 1) for d in docs])
        starts = np.cumsum(sizes + len(pad)) - sizes - len(pad)
        spans = np.stack([starts, starts + sizes], axis=1)
        x = self.words[ids >> 20] + self.words[ids & 0xFFFFF]
        responses = []
        for width, weight in zip(WIDTHS, self.filters):
            r = x @ weight[:DIM]
            for k in range(1, width):
                r[:-k] += x[k:] @ weight[k * DIM : (k + 1) * DIM]
            responses.append(r)
        pooled = np.concatenate([np.maximum.reduceat(r, spans.ravel())[::2] for r in responses], axis=1) + self.bias
        return pooled, ids, spans, responses

    def logits(self, docs: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self._features(docs)[0], 0) @ self.out + self.base

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability of each text, between 0 and 1."""
        return self.probability(self.logits(docs).astype(np.float64))

    def probability(self, logits: np.ndarray) -> np.ndarray:
        z = self.scale[0] * logits + self.scale[1]
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch_words: int = 80_000, rate: float = 0.02) -> None:
        """Minimise the log loss by adaptive gradient steps; only the pooled windows carry gradients."""
        self._start(docs, labels)
        r = np.random.default_rng(5)
        epochs = max(epochs, -(-MIN_STEPS * BATCH_DOCS // max(len(docs), 1)))
        dense = [*self.filters, self.bias, self.out]
        seen = [np.full_like(p, 1e-6) for p in dense]
        seen_words = np.full(BUCKETS, 1e-6, np.float32)
        sizes = np.array([len(d) for d in docs])
        for _ in range(epochs):
            order = r.permutation(len(docs))
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order] + batch_words // BATCH_DOCS) // batch_words)) + 1
            for rows in np.split(order, cuts):
                grads, touched, moves = self._gradients([docs[i] for i in rows], labels[rows])
                for p, g, s in zip(dense, grads, seen):
                    s += g * g
                    p -= rate * 0.5 * g / np.sqrt(s)
                unique, place = np.unique(touched, return_inverse=True)
                g = np.zeros((len(unique), DIM), np.float32)
                np.add.at(g, place, moves)
                seen_words[unique] += (g * g).mean(axis=1)
                self.words[unique] -= rate * g / np.sqrt(seen_words[unique])[:, None]
                self.words[0] = 0

    def _start(self, docs: list[np.ndarray], labels: np.ndarray) -> None:
        """Begin from how far each word's texts lean to label 1, as the first embedding dimension.

        The lean is in standard deviations, so a word seen once says little
        however it is labelled. Half of the single-word filters look at it.
        """
        total, toxic, share = np.zeros(BUCKETS), np.zeros(BUCKETS), labels.mean()
        for doc, label in zip(docs, labels):
            words = np.unique(np.concatenate([doc >> 20, doc & 0xFFFFF]))
            total[words] += 1
            toxic[words] += label
        lean = (toxic - share * total) / np.sqrt(share * (1 - share) * total + 1)
        self.words *= 0.3
        self.words[:, 0] = np.clip(lean / 4, -0.5, 1.5)
        self.words[0] = 0
        half = FILTERS // 2
        self.filters[0][0, :half] = 1
        self.bias[:half] = -0.8
        self.out[:half] = 2
        self.base = np.float32(-2)

    def _gradients(self, docs: list[np.ndarray], labels: np.ndarray):
        pooled, ids, spans, responses = self._features(docs)
        active = np.maximum(pooled, 0)
        z = np.clip(active @ self.out + self.base, -30, 30)
        error = ((1 / (1 + np.exp(-z)) - labels) / len(docs)).astype(np.float32)
        self.base -= np.float32(0.05 * error.sum())
        back = error[:, None] * self.out * (pooled > 0)
        grads, touched, moves = [], [], []
        for n, (width, weight, r) in enumerate(zip(WIDTHS, self.filters, responses)):
            at = np.stack([r[a:b].argmax(axis=0) + a for a, b in spans])
            spots = np.minimum(at[:, :, None] + np.arange(width), len(ids) - 1)
            rows = ids[spots]
            x = (self.words[rows >> 20] + self.words[rows & 0xFFFFF]).reshape(len(docs), FILTERS, width * DIM)
            g = back[:, n * FILTERS : (n + 1) * FILTERS]
            grads.append(np.einsum("dfx,df->xf", x, g))
            dx = (g[:, :, None] * weight.T[None]).reshape(-1, DIM)
            for part in (rows >> 20, rows & 0xFFFFF):
                touched.append(part.ravel())
                moves.append(dx)
        grads += [back.sum(axis=0), active.T @ error]
        return grads, np.concatenate(touched), np.concatenate(moves)

    def calibrate(self, docs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Fit slope and offset of the score on rows not used in training, by bounded Newton steps with a prior.

        ``weights`` has the weight of a row of label 0 and of label 1; only
        their ratio counts. Returns the calibrated scores of ``docs``, which
        are read a slice at a time.
        """
        cuts = np.flatnonzero(np.diff(np.cumsum([len(d) for d in docs]) // SLICE_WORDS)) + 1
        starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(docs)]
        logits = np.concatenate([self.logits(docs[a:b]) for a, b in zip(starts, ends)]).astype(np.float64)
        x = np.stack([np.clip(logits, -15, 15), np.ones(len(docs))], axis=1)
        target, w = np.where(labels > 0, 0.98, 0.02), np.array([1.0, 0.0])
        share = weights[labels] / weights[labels].mean()
        for _ in range(100):
            p = 1 / (1 + np.exp(-x @ w))
            gradient = x.T @ (share * (p - target)) + 4 * (w - [1, 0])
            curve = (x * (share * p * (1 - p))[:, None]).T @ x + 4 * np.eye(2)
            step = np.clip(np.linalg.solve(curve, gradient), -0.3, 0.3)
            w -= step
            if np.abs(step).max() < 1e-6:
                break
        self.scale = np.array([max(w[0], 0.05), w[1]])
        return self.probability(logits)

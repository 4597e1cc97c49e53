"""Exact top-k inner products over integer vectors, a block of documents at a time.

A document's terms are its vector's components. Each block of documents
keeps the largest and smallest weight of every term; with a query's weights
they bound the score of every document in the block. A query visits blocks
from the highest bound down and stops when a bound falls below its k-th
score, so blocks left out cannot hold a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.store import Store
from furrow.llm.vectors import SHARD_ROWS, packed, search, unpack, usable

BLOCK_DOCS = 64
SCALE = 256
# Directions whose signs order the documents, so that a block holds documents alike.
_DIRECTIONS = 7


def arrange(weights: np.ndarray) -> np.ndarray:
    """Order of documents in which neighbours have similar weights: by the signs along the main directions."""
    centred = weights - weights.mean(axis=0)
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_DIRECTIONS]
    side = centred @ main
    code = ((side > 0) << np.arange(main.shape[1])[::-1]).sum(axis=1)
    return np.lexsort((side[:, 0], code))


class BlockIndex:
    """Forward index of a shard's documents in blocks, with the term bounds of each block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block: int = BLOCK_DOCS):
        order = arrange(weights.astype(np.float64))
        gap = -len(ids) % block
        # The last block is filled with repeats of its last document; -1 marks them.
        filled = np.append(order, np.repeat(order[-1:], gap))
        self.places = np.append(order, np.full(gap, -1)).reshape(-1, block)
        self.ids = ids
        self.forward = weights[filled].reshape(-1, block, weights.shape[1])
        self.high, self.low = self.forward.max(axis=1), self.forward.min(axis=1)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of each query's k best documents, its own id left out; -1 where there are fewer.

        Queries advance together, each to the next block of its own order.
        Also returns how many blocks were scored.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        lowest = np.iinfo(np.int64).min
        scores, places = np.full((len(queries), k), lowest), np.full((len(queries), k), -1)
        live, visited = np.arange(len(queries)), 0
        for step in range(order.shape[1]):
            block = order[live, step]
            more = bounds[live, block] >= scores[live, -1]
            live, block = live[more], block[more]
            if not len(live):
                break
            visited += len(live)
            found = self.places[block]
            dots = np.matmul(self.forward[block], queries[live][:, :, None])[:, :, 0]
            dots[(found < 0) | (self.ids[found] == own[live][:, None])] = lowest
            dots = np.concatenate([scores[live], dots], axis=1)
            found = np.concatenate([places[live], found], axis=1)
            pick = np.lexsort((found, -np.maximum(dots, lowest + 1)), axis=1)[:, :k]
            scores[live] = np.take_along_axis(dots, pick, 1)
            places[live] = np.where(scores[live] == lowest, -1, np.take_along_axis(found, pick, 1))
        return places, scores, visited


def _find(k: int):
    def find(row: dict, own: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        ids, weights = unpack(row["ids"], row["vectors"])
        places, scores, _ = BlockIndex(ids, weights.astype(np.int64)).top(own, queries.astype(np.int64), k)
        for query, p, s in zip(own.tolist(), places, scores):
            yield query, ids[p[p >= 0]], s[p >= 0]

    return find


def top_k(spark: SparkSession, vectors: DataFrame, queries: Column | str, k: int) -> DataFrame:
    """The k documents with the largest integer inner product for each query row.

    ``vectors`` has vec_id and embedding; components become floor(256 * x).
    ``queries`` is a condition that names the query rows; every row but the
    query's own is a candidate. Returns query_id, rank, vec_id, score (long),
    ties by smaller vec_id. See ``vectors.usable`` for rows left out.
    """
    store = Store(spark, "block-topk")
    whole = usable(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    whole = store.save(whole, "weights")
    blocks, shards = packed(whole, SHARD_ROWS)
    return search(store.save(blocks, "shards"), shards, whole.where(queries), _find(k), store, k, "long")

"""Approximate nearest neighbours by a hierarchical navigable small-world graph for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from furrow.llm.store import Store, map_columns
from furrow.llm.vectors import SHARD_ROWS, packed, search, unpack, usable

LINKS = 16
# Nearest nodes among which a node's links are chosen.
CANDIDATES = 64
BEAM = 64
_CHUNK = 1_024


def lift(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all vectors the same length; near ones then have large inner products."""
    squares = (vectors * vectors).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1).astype(np.float32)


def link(points: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Neighbours of each node as one flat array of 2 * ``links`` places a node, -1 where unused.

    A candidate becomes a link when it is nearer to the node than to every
    link chosen before, which keeps some links to far regions. Then links
    are returned, as far as there is room.
    """
    n = len(points)
    near = min(CANDIDATES, n - 1)
    out = np.full((n, 2 * links), -1, np.int32)
    used = np.zeros(n, np.int64)
    for start in range(0, n if near > 0 else 0, _CHUNK):
        rows = np.arange(start, min(start + _CHUNK, n))
        close = points[rows] @ points.T
        close[np.arange(len(rows)), rows] = -np.inf
        top = np.argpartition(-close, near - 1, axis=1)[:, :near]
        score = np.take_along_axis(close, top, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        top, score = np.take_along_axis(top, order, 1), np.take_along_axis(score, order, 1)
        group = points[top]
        between = group @ group.transpose(0, 2, 1)
        chosen = np.zeros(top.shape, bool)
        for c in range(near):
            rival = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            chosen[:, c] = (rival < score[:, c]) & (chosen.sum(axis=1) < links)
        r, c = np.nonzero(chosen)
        place = np.arange(len(r)) - np.searchsorted(r, r)
        out[rows[r], place] = top[r, c]
        used[rows] = chosen.sum(axis=1)
    source, slot = np.nonzero(out >= 0)
    target = out[source, slot]
    one_way = ~(out[target, :links] == source[:, None]).any(axis=1)
    source, target = source[one_way], target[one_way]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target) + used[target]
    room = place < out.shape[1]
    out[target[room], place[room]] = source[room]
    return out


class SmallWorld:
    """A shard's graph: ``levels`` holds the nodes and flat neighbour array of each level, the whole shard first."""

    def __init__(self, points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.points, self.levels = points, levels

    @classmethod
    def build(cls, points: np.ndarray) -> SmallWorld:
        """Each level keeps one node in ``LINKS`` of the level below, until few are left."""
        order = np.random.default_rng(11).permutation(len(points))
        levels, size = [], len(points)
        while True:
            nodes = np.sort(order[:size])
            levels.append((nodes, link(points[nodes])))
            if size <= LINKS:
                return cls(points, levels)
            size = -(-size // LINKS)

    def search(self, queries: np.ndarray, keep: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of about the ``keep`` nearest points; all queries advance together."""
        start = np.repeat(self.levels[-1][0][:1], len(queries))
        for nodes, links in self.levels[:0:-1]:
            start = nodes[self._beam(queries, nodes, links, np.searchsorted(nodes, start), 4)[0][:, 0]]
        nodes, links = self.levels[0]
        places, scores = self._beam(queries, nodes, links, start, min(max(beam, keep), len(nodes)))
        return places[:, :keep], scores[:, :keep]

    def _beam(self, queries: np.ndarray, nodes: np.ndarray, links: np.ndarray, start: np.ndarray, width: int):
        """Best-first search: expand the best open entry of each query's beam until none is open."""
        n = len(queries)
        points = self.points if len(nodes) == len(self.points) else self.points[nodes]
        found, score = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
        done = np.zeros((n, width), bool)
        seen = np.zeros((n, len(nodes) + 1), bool)
        seen[:, -1] = True
        found[:, 0], score[:, 0] = start, (points[start] * queries).sum(axis=1)
        seen[np.arange(n), start] = True
        live = np.arange(n)
        while True:
            waiting = np.where(done[live] | (found[live] < 0), -np.inf, score[live])
            at = waiting.argmax(axis=1)
            open_ = waiting[np.arange(len(live)), at] > -np.inf
            live, at = live[open_], at[open_]
            if not len(live):
                break
            done[live, at] = True
            near = links[found[live, at]]
            fresh = ~seen[live[:, None], near]
            seen[live[:, None], near] = True
            s = np.matmul(points[near], queries[live][:, :, None])[:, :, 0]
            s[~fresh] = -np.inf
            s = np.concatenate([score[live], s], axis=1)
            pick = np.argpartition(-s, width - 1, axis=1)[:, :width]
            score[live] = np.take_along_axis(s, pick, 1)
            ids = np.take_along_axis(np.concatenate([found[live], near], axis=1), pick, 1)
            found[live] = np.where(score[live] == -np.inf, -1, ids)
            closed = np.concatenate([done[live], np.zeros(near.shape, bool)], axis=1)
            done[live] = np.take_along_axis(closed, pick, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def _build(cols: dict) -> dict:
    """Graph of each shard; equal vectors share one node, so that copies do not wall each other in."""
    sizes, links = [], []
    for ids, vectors in zip(cols["ids"].to_pylist(), cols["vectors"].to_pylist()):
        graph = SmallWorld.build(lift(distinct(unpack(ids, vectors)[1])[0]))
        sizes.append([len(nodes) for nodes, _ in graph.levels])
        links.append(b"".join(nodes.astype(np.int32).tobytes() + flat.tobytes() for nodes, flat in graph.levels))
    return {**cols, "sizes": pa.array(sizes, pa.list_(pa.int32())), "links": pa.array(links, pa.binary())}


def distinct(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and the place of each row among them."""
    vectors = vectors + 0.0
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, first, place = np.unique(rows, return_index=True, return_inverse=True)
    return vectors[first], place


def _find(keep: int):
    def find(row: dict, own: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        ids, vectors = unpack(row["ids"], row["vectors"])
        nodes, place = distinct(vectors)
        levels, at, raw = [], 0, row["links"]
        for size in row["sizes"]:
            rows = np.frombuffer(raw, np.int32, size, at)
            flat = np.frombuffer(raw, np.int32, size * 2 * LINKS, at + 4 * size).reshape(size, 2 * LINKS)
            levels.append((rows, flat))
            at += 4 * size * (1 + 2 * LINKS)
        flat_queries = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        hits, _ = SmallWorld(lift(nodes), levels).search(flat_queries, keep + 1)
        members = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[members], np.arange(len(nodes) + 1))
        for query, vector, nearest in zip(own.tolist(), queries, hits):
            nearest = nearest[nearest >= 0]
            scores = nodes[nearest] @ vector
            # A node's rows are in id order, and no more than the wanted number of them can count.
            groups = [members[starts[i] : min(starts[i + 1], starts[i] + keep + 1)] for i in nearest]
            rows = np.concatenate(groups)
            scores = np.repeat(scores, [len(g) for g in groups])
            rows, scores = rows[ids[rows] != query], scores[ids[rows] != query]
            order = np.lexsort((ids[rows], -scores))[:keep]
            yield query, ids[rows[order]], scores[order]

    return find


def nearest(spark: SparkSession, vectors: DataFrame, queries: Column | str, keep: int) -> DataFrame:
    """About the ``keep`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition that
    names the query rows; every row but the query's own is a candidate.
    Returns query_id, rank, vec_id, score (double, on the original vectors),
    nearest first, ties by smaller vec_id. Null, zero and non-finite vectors
    take no part. Every row is in the graph of its shard; the graphs are
    stored, so a lost executor costs no rebuild.
    """
    store = Store(spark, "small-world")
    whole = store.save(usable(vectors, nonzero=True), "vectors")
    shards, count = packed(whole, SHARD_ROWS)
    graphs = map_columns(shards, _build, "block int, ids binary, vectors binary, sizes array<int>, links binary")
    return search(store.save(graphs, "graphs"), count, whole.where(queries), _find(keep), store, keep, "double")

"""Hard negatives for training vectors: near rows of other labels whose scores lie in a window below a positive's.

Anchors and candidates are cut into tiles of whole numbers. A pair of tiles
is multiplied by Strassen's recursion, which is exact in integers, and only
the best few scores of each anchor leave a task. These short lists merge in
any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.store import Store
from furrow.llm.vectors import best

SCALE = 256
ANCHOR_ROWS = 256
TILE_ROWS = 4_096
# Tiles whose lists for an anchor are merged in one step.
MERGE_TILES = 64
# Products this narrow are taken directly.
LEAF = 16
_LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices by seven half-size products; odd sides get a row or column of zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (n // 2 for n in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = m1 + m4 - m5 + m7
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[r:, c:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def highest(scores: np.ndarray, allowed: np.ndarray, keep: int) -> np.ndarray:
    """Mask of the ``keep`` highest allowed scores of every row; among equal ones the leftmost."""
    masked = np.where(allowed, scores, _LOWEST)
    if scores.shape[1] <= keep:
        return allowed
    last = np.partition(masked, -keep, axis=1)[:, -keep][:, None]
    above = masked > last
    equal = (masked == last) & allowed
    return above | equal & (np.cumsum(equal, axis=1) <= keep - above.sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and weights (array<long>, floor(256 * x)) of the rows that can take part.

    Left out: rows without vec_id or label, and null or empty vectors or
    those with null or non-finite components. Rows that repeat a vec_id
    count once, with the least label and vector.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & finite, F.lit(False))
    one = vectors.where(good).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), v.alias("v"))).alias("row"))
    return one.select("vec_id", "row.label", F.transform("row.v", lambda x: F.floor(x * SCALE).cast("long")).alias("weights"))


def tiles(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal rows by a hash of the id into tiles of about ``size`` rows, one output row each, with every column packed by vec_id."""
    count = max(1, -(-rows.count() // size))
    names = rows.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        columns = [table[n].combine_chunks() for n in names]
        flat = [c.flatten() if pa.types.is_list(c.type) else c for c in columns]
        packed = [pa.array([c.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]) for c in flat]
        return pa.Table.from_arrays([table["tile"].combine_chunks()[:1], *packed], names=["tile", *names])

    dealt = rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return dealt.groupBy("tile").applyInArrow(pack, "tile int, " + ", ".join(f"{n} binary" for n in names)), count


def _lists(anchors: DataFrame, index: DataFrame, count: int, pick: Callable, keys: list[str], keep: int) -> DataFrame:
    """Multiply every anchor tile with every candidate tile, and merge the best scores that ``pick`` leaves of each.

    ``pick(row, scores, ids)`` yields (key values, scores, ids). Every tile pair is a row of its own, so a task
    holds one pair at a time.
    """
    asked = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "tile"], F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("at"))
    hits = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):
                row = {n: batch.column(n)[one].as_py() for n in batch.schema.names}
                part = row.pop("tile") // MERGE_TILES
                row.pop("at")
                row = {n: np.frombuffer(v, np.int64) for n, v in row.items()}
                ids, own = row["vec_id"], row["a_vec_id"]
                scores = strassen(row["a_weights"].reshape(len(own), -1), row["weights"].reshape(len(ids), -1).T)
                found = list(pick(row, scores, ids))
                columns = [pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(keys))]
                lists = [[{"score": s, "vec_id": v} for s, v in zip(f[1].tolist(), f[2].tolist())] for f in found]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([part] * len(found), pa.int32()), pa.array(lists, hits)], names=[*keys, "part", "hits"])

    # Spark judges the anchors by their stored size, not by their copies, and would gather them on the driver.
    pairs = asked.hint("merge").join(index, F.col("at") == F.col("tile"))
    merged = pairs.mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", part int, hits array<struct<score:long,vec_id:long>>")
    for by in ([*keys, "part"], keys):
        merged = merged.groupBy(*by).agg(best(F.flatten(F.collect_list("hits")), keep).alias("hits"))
    return merged


def _positives(keep: int) -> Callable:
    def pick(row: dict, scores: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        own = row["a_vec_id"]
        same = (row["a_label"][:, None] == row["label"]) & (own[:, None] != ids)
        chosen = highest(scores, same, keep)
        for n in np.flatnonzero(chosen.any(axis=1)).tolist():
            yield (int(own[n]),), scores[n, chosen[n]], ids[chosen[n]]

    return pick


def _negatives(keep: int, low: int, high: int, positives: int) -> Callable:
    def pick(row: dict, scores: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        own = row["a_vec_id"]
        other = row["a_label"][:, None] != row["label"]
        partners, levels = (row[n].reshape(len(own), positives) for n in ("a_positives", "a_levels"))
        for k in range(positives):
            level = levels[:, k : k + 1]
            window = other & (low * level <= 100 * scores) & (100 * scores <= high * level)
            chosen = highest(scores, window, keep)
            for n in np.flatnonzero(chosen.any(axis=1)).tolist():
                yield (int(own[n]), int(partners[n, k])), scores[n, chosen[n]], ids[chosen[n]]

    return pick


def mine(
    spark: SparkSession, vectors: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives of every anchor row for each of its positives.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition
    on vec_id that names the anchors. A score is the inner product of
    floor(256 * x) components, exact while it and 100 times it fit in 64 bits.
    An anchor's positives are its ``positives`` highest-scored other rows of
    the same label. The negatives of a positive are the ``negatives``
    highest-scored rows of other labels with scores from ``low`` to ``high``
    percent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without such rows has none. See ``usable``
    for rows left out.
    """
    store = Store(spark, "hard-negatives")
    whole = store.save(usable(vectors), "weights")
    index, count = tiles(whole, TILE_ROWS)
    index = store.save(index, "tiles")
    asked = whole.where(anchors)
    near = _lists(store.save(tiles(asked, ANCHOR_ROWS)[0], "anchors"), index, count, _positives(positives), ["anchor_id"], positives)
    near = store.save(near, "positives")

    # Each anchor goes on with the ids and scores of its positives; places left open hold -1, below which no score lies.
    fill = F.array_repeat(F.lit(-1).cast("long"), positives)
    filled = [F.slice(F.concat(F.col(f"hits.{n}"), fill), 1, positives).alias(a) for n, a in (("vec_id", "positives"), ("score", "levels"))]
    again = asked.join(near.select(F.col("anchor_id").alias("vec_id"), *filled), "vec_id")
    again = store.save(tiles(again, ANCHOR_ROWS)[0], "windows")
    keys = ["anchor_id", "positive_id"]
    found = _lists(again, index, count, _negatives(negatives, low, high, positives), keys, negatives)
    scores = near.select("anchor_id", F.explode("hits").alias("p")).select("anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    each = found.select(*keys, F.posexplode("hits").alias("rank", "n")).join(scores, keys)
    return each.select(*keys, (F.col("rank") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"), "positive_score", F.col("n.score").alias("negative_score"))

"""Vector tables in packed blocks: shards to search in, blocks of queries, and the merge of their results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.store import Store

SHARD_ROWS = 8_192
QUERY_ROWS = 512
# Shards whose results for a query are merged in one step.
MERGE_SHARDS = 64

_PACK = "block int, ids binary, vectors binary"


def usable(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """vec_id and vector (array<double>) of the rows that can take part.

    Left out: rows without vec_id, null or empty vectors, and those with
    null or non-finite components; zero vectors too where ``nonzero``. Rows
    that repeat a vec_id count once, with the least of their vectors.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite
    if nonzero:
        good &= F.exists(v, lambda x: x != 0)
    return vectors.where(F.coalesce(good, F.lit(False))).groupBy("vec_id").agg(F.min(v).alias("vector"))


def _pack(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy().astype(np.int64)
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = [pa.array([table["block"][0].as_py()], pa.int32()), pa.array([ids.tobytes()]), pa.array([flat.tobytes()])]
    return pa.Table.from_arrays(row, names=["block", "ids", "vectors"])


def packed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal ``rows`` (vec_id, vector) by a hash of the id into blocks of about ``size`` rows, one output row each."""
    blocks = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInArrow(_pack, _PACK), blocks


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def search(index: DataFrame, shards: int, queries: DataFrame, find: Callable, store: Store, keep: int, score: str) -> DataFrame:
    """Ask every query of every shard, and keep the ``keep`` best results of each.

    ``index`` has one row per shard (block, and what ``find`` needs);
    ``queries`` (vec_id, vector) are packed and each block is sent once to
    each shard, so only queries travel. ``find(row, ids, vectors)`` yields
    (query id, hit ids, scores). Returns query_id, rank, vec_id, score; ties
    go to the smaller vec_id.
    """
    asked = store.save(packed(queries, QUERY_ROWS)[0], "queries").select(
        F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    )
    kind = pa.int64() if score == "long" else pa.float64()
    hits_type = pa.list_(pa.struct([("score", kind), ("vec_id", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, hits = [], []
                for query, found, scores in find(row, *unpack(row["q_ids"], row["q_vectors"])):
                    ids.append(query)
                    hits.append([{"score": s, "vec_id": v} for s, v in zip(scores.tolist(), found.tolist())])
                part = pa.array([row["shard"] // MERGE_SHARDS] * len(ids), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), part, pa.array(hits, hits_type)], names=["query_id", "part", "hits"])

    # Spark judges the queries by their stored size, not by their copies, and would gather them on the driver.
    pairs = asked.hint("merge").join(index, F.col("shard") == F.col("block"))
    found = pairs.mapInArrow(run, f"query_id long, part int, hits array<struct<score:{score},vec_id:long>>")
    for keys in (["query_id", "part"], ["query_id"]):
        found = found.groupBy(*keys).agg(best(F.flatten(F.collect_list("hits")), keep).alias("hits"))
    each = found.select("query_id", F.posexplode("hits").alias("rank", "hit"))
    return each.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def best(hits: Column, keep: int) -> Column:
    """The ``keep`` highest scores, ties by the smaller vec_id."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct((-h["score"]).alias("low"), h["vec_id"].alias("vec_id"), h["score"].alias("score"))))
    return F.transform(F.slice(ordered, 1, keep), lambda h: F.struct(h["score"].alias("score"), h["vec_id"].alias("vec_id")))

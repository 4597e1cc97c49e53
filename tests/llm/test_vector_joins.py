"""Queries are multiplied for the shards they visit; these copies go to the shards and never to the driver."""

from __future__ import annotations

from furrow.llm import block_topk, hard_negatives


def test_copies_of_queries_are_not_broadcast(spark):
    # Vectors made up for the test.
    rows = [(i, [i / 50.0, 1.0 - i / 50.0], i % 2) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")
    top = block_topk.top_k(spark, vectors, "vec_id % 10 = 0", 3)
    mined = hard_negatives.mine(spark, vectors, "vec_id % 10 = 0")
    for result, key in ((top, "shard"), (mined, "at")):
        assert f"SortMergeJoin [{key}#" in result._jdf.queryExecution().executedPlan().toString()
    assert top.count() == 12

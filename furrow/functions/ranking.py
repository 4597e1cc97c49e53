"""Global row numbers without gathering the data into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_row_number(spark: SparkSession, df: DataFrame, order: list, path: str, name: str = "rn") -> DataFrame:
    """Number rows 1..n in ``order`` across the whole DataFrame.

    The data is range-partitioned and sorted once, each row takes its
    partition index and position from ``monotonically_increasing_id``, and
    the result is written to ``path`` so those ids are fixed. Per-partition
    counts (one row per partition) become offsets; no task ever holds more
    than its own partition.
    """
    sorted_df = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    with_pos = stored.withColumn("__part", F.shiftright("__mid", _ROW_BITS)).withColumn(
        "__pos", F.col("__mid").bitwiseAND((1 << _ROW_BITS) - 1)
    )
    counts = sorted(with_pos.groupBy("__part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "__part long, __offset long")
    return (
        with_pos.join(F.broadcast(off_df), "__part")
        .withColumn(name, F.col("__offset") + F.col("__pos") + 1)
        .drop("__mid", "__part", "__pos", "__offset")
    )

"""Parquet readers for the farm tables and replay-collapsing helpers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_KEY = ["unit", "farm", "zone", "field"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str | None, schema) -> DataFrame:
    """Read a table written by an earlier run, or an empty one with ``schema``."""
    if path:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def collapse_replays(df: DataFrame, key: str) -> DataFrame:
    """Drop replayed copies: rows equal in ``key`` are identical, keep one.

    Finding copies sorts whole rows. They are dealt out by key first, so a
    task sorts its share of the keys and not all that it read from a file.
    """
    return df.repartition(key).dropDuplicates([key])


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_col``.

    Uses a ``max_by`` aggregate over a struct of all columns, which combines
    map-side, instead of a window that would gather a key into one task.
    """
    packed = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key)])
        .agg(F.max_by(packed, F.col(order_col)).alias("__row"))
        .select("__row.*")
    )


def by_month(df: DataFrame, column: str) -> Iterator[tuple[dt.date, DataFrame]]:
    """The UTC months of a timestamp column that have rows, in order, each with its rows."""
    month = F.trunc(F.to_date(column), "month")
    for row in df.where(F.col(column).isNotNull()).select(month.alias("m")).distinct().orderBy("m").collect():
        lo = dt.datetime(row.m.year, row.m.month, 1, tzinfo=dt.timezone.utc)
        hi = (lo + dt.timedelta(days=31)).replace(day=1)
        yield row.m, df.where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))

"""Writers: each job writes its tables to a folder it is given."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return it read back, which cuts its lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """As ``write_and_read``, but what an earlier try has fully written at ``path`` stays and is read."""
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else write_and_read(spark, df, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_version(spark: SparkSession, path: str, schema) -> tuple[int, DataFrame]:
    """Number and rows of the newest finished version of the table at ``path``; 0 and no rows before the first."""
    if not path_exists(spark, f"{path}/finished"):
        return 0, spark.createDataFrame([], schema)
    number = spark.read.parquet(f"{path}/finished").groupBy().max("id").first()[0]
    return number, spark.read.schema(schema).parquet(f"{path}/v={number}")


def write_version(spark: SparkSession, df: DataFrame, path: str, number: int) -> DataFrame:
    """Write version ``number`` of the table at ``path``; it counts once it is complete."""
    written = write_and_read(spark, df, f"{path}/v={number}")
    write_table(spark.range(number, number + 1), f"{path}/finished", mode="append")
    return written


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by ``rows``; all others stay as they are.

    ``rows`` must not read the table itself. A partition can be replaced but
    not removed, so one left without rows keeps a single row of nulls.
    Repeating a broken replacement gives the same table.
    """
    present = spark.createDataFrame([(v,) for v in values], f"{column} {rows.schema[column].dataType.simpleString()}")
    full = present.join(rows, column, "left").select(*rows.columns).repartition(F.col(column))
    full.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)

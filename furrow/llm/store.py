"""Small helpers shared by the corpus operators: intermediate tables and Arrow output."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from furrow.session import new_store
from furrow.sources.sinks import write_and_read


# Rows go to Python tasks in batches of about this size, however long their texts are.
BATCH_BYTES = 8_000_000


class Store:
    """Tables of one run under the cluster's shared folder; writing one cuts its lineage.

    Opening one also bounds the bytes of the session's Arrow batches.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_store(spark, job)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a table of its own and return it read back."""
        self._count += 1
        return write_and_read(self.spark, df, f"{self.path}/{self._count:03d}-{name}")


def without_clashes(df: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """``df`` with all columns but ``used`` renamed by position, so that they clash with no name an operator takes.

    ``toDF(*df.columns)`` gives a result with the same columns its names back.
    """
    return df.toDF(*[c if c in used else f"_{i}" for i, c in enumerate(df.columns)])


# Python objects made from a slice of rows take several times its Arrow size.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES``."""
    step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_columns(df: DataFrame, function: Callable, schema: str | StructType, *args) -> DataFrame:
    """Apply ``function(columns, *args) -> columns`` to runs of rows; both are dicts of Arrow arrays by column name."""
    fields = (DataType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = function(dict(zip(part.schema.names, part.columns)), *args)
                yield pa.RecordBatch.from_arrays([_array(out[f]) for f in fields], names=fields)

    return df.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to a path of any file system that Spark knows."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()

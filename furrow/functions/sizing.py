"""Derived dimension tables whose size Spark can see when it plans a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from furrow.session import new_store
from furrow.sources.sinks import write_and_read


def sized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark knows the bytes of a stored table, so it broadcasts it while it is
    small and shuffles it when it has grown, without a limit of our own.
    """
    return write_and_read(df.sparkSession, df, f"{new_store(df.sparkSession, 'dimensions')}/table")

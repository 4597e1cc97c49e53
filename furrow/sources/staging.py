"""Staging shape: rows as an outside loader writes them into a staging table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.timefmt import TEXT_TS_FORMAT

SCRIPT_VERSION = "V1"


def stage_rows(df: DataFrame, now: dt.datetime, first_id: int = 1, version: str = SCRIPT_VERSION) -> DataFrame:
    """Put ``df`` in staging shape: every time column as 'yyyy-MM-dd HH:mm:ss' text, then the bookkeeping columns.

    Adds staging_id (unique, from ``first_id`` up, not contiguous),
    script_version, processed = false and created_at = ``now``. Other
    columns keep their type, fractions included.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            cols.append(F.date_format(F.col(f.name), TEXT_TS_FORMAT).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("staging_id"),
        *cols,
        F.lit(version).alias("script_version"),
        F.lit(False).alias("processed"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )

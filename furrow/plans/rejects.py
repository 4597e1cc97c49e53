"""The shared error log: one row per rejected staging row, with a code and severity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons with their log code and severity (0 debug .. 6 fatal).
REASON_CODES = {
    "bad_time": (11, 4),
    "unknown_polygon": (12, 4),
    "arity": (21, 5),
    "bad_value": (22, 4),
    "null_id": (23, 4),
    "no_counter": (31, 3),
    "end_before_start": (41, 4),
    "no_end_position": (42, 4),
    "too_long": (51, 4),
    "rollover_drop": (32, 3),
}

REJECT_COLUMNS = ["source", "row_id", "reason", "code", "severity", "detail"]


def _lookup(reason: Column, idx: int) -> Column:
    expr = None
    for name, values in REASON_CODES.items():
        cond = reason == F.lit(name)
        expr = F.when(cond, F.lit(values[idx])) if expr is None else expr.when(cond, F.lit(values[idx]))
    return expr.otherwise(F.lit(99 if idx == 0 else 6))


def error_rows(df: DataFrame, source: str, id_col: str, detail: Column | None = None) -> DataFrame:
    """Shape rejected rows (with a ``reason`` column) as error-log rows."""
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("bigint").alias("row_id"),
        F.col("reason"),
        _lookup(F.col("reason"), 0).cast("int").alias("code"),
        _lookup(F.col("reason"), 1).cast("int").alias("severity"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )

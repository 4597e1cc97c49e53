"""Parsing and formatting of text times and epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TEXT_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_text_ts(col: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp; anything else is null.

    Empty text, words such as 'n/a' and impossible dates (February 30th) give
    null instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TEXT_TS_SHAPE), F.try_to_timestamp(c, F.lit(TEXT_TS_FORMAT)))


def text_ts_is_bad(col: Column | str) -> Column:
    """True when a non-null time text does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_text_ts(c).isNull()


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c.cast("timestamp"))

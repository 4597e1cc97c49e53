"""Daily reports: an account of every machine's day, and one record per field and day from all sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import agronomy, daily
from furrow.operators import feeds as feed_ops
from furrow.operators import telemetry as tel_ops
from furrow.plans import gauges
from furrow.plans.telemetry import curated_segments
from furrow.session import new_store
from furrow.sources.sinks import write_and_read
from furrow.sources.tables import read_table

FIRST_DAY = dt.date(2026, 1, 1)
LAST_DAY = dt.date(2026, 6, 30)
MAX_CLOUD_PCT = 20


def machine_days(spark: SparkSession, base: str) -> DataFrame:
    """What every machine did on each day: for fleet reports and for finding idle machines."""
    segments = write_and_read(spark, curated_segments(spark, base)[0], f"{new_store(spark, 'machine_days')}/segments")
    drawn = tel_ops.draw(segments)
    pieces = tel_ops.clip(drawn.where(drawn["state"] == daily.WORK), read_table(spark, base, "field_polygons"))
    return daily.machine_days(segments, drawn, pieces.select("segment_id", "field_id"))


def field_days(
    spark: SparkSession, base: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY, max_cloud: float = MAX_CLOUD_PCT
) -> DataFrame:
    """Rain, weather, soil, ultraviolet and vegetation index and field work of every field on every day."""
    fields = read_table(spark, base, "field_polygons")
    staged, polygons = read_table(spark, base, "feed_staged"), read_table(spark, base, "feed_polygons")
    resolved = feed_ops.resolve_polygons(staged, polygons)
    histories = {feed: feed_ops.latest_staged(resolved, feed) for feed in feed_ops.FEEDS if feed != "ndvi"}
    histories["ndvi"] = feed_ops.merge_ndvi(read_table(spark, base, "ndvi_history"), resolved, 1)
    midnight = dt.time()
    rain = gauges.daily_rain(
        gauges.hourly_weather(spark, base), read_table(spark, base, "gauge_devices"), fields,
        dt.datetime.combine(first, midnight), dt.datetime.combine(last, dt.time(23)),
    )
    days = agronomy.operation_days(read_table(spark, base, "work_log"))
    return daily.field_days(fields, rain, histories, days, first, last, max_cloud)

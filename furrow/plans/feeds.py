"""Feed jobs: resolve staged rows to fields, upsert the five histories, drain staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.operators import feeds as ops
from furrow.plans.rejects import error_rows
from furrow.session import new_store
from furrow.sources.sinks import write_and_read, write_table
from furrow.sources.tables import read_or_empty, read_table

_KEY_FIELDS = [T.StructField(c, T.StringType()) for c in ops.FIELD_KEY] + [T.StructField("ts", T.TimestampType())]
HISTORY_SCHEMAS = {
    "precipitation": T.StructType(_KEY_FIELDS + [T.StructField("rain_total", T.DoubleType()), T.StructField("samples", T.LongType())]),
    "uv": T.StructType(_KEY_FIELDS + [T.StructField("uv_index", T.DoubleType())]),
    "soil": T.StructType(_KEY_FIELDS + [T.StructField(c, T.DoubleType()) for c in ["temp_surface", "temp_10cm", "moisture"]]),
    "weather": T.StructType(
        _KEY_FIELDS
        + [T.StructField("condition_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ["temperature", "pressure", "humidity", "temp_min", "temp_max", "wind_speed", "wind_dir", "cloud_pct"]]
    ),
}

_RESOLVED = """
  SELECT s.*, p.unit, p.farm, p.zone, p.field, try_strptime(s.ts, '%Y-%m-%d %H:%M:%S') AS ts_parsed
  FROM feed_staged s JOIN feed_polygons p USING (polygon_id)
"""

RESOLVE_POLYGONS_SQL = f"""
SELECT staging_id, feed, unit, farm, zone, field, ts_parsed AS ts FROM ({_RESOLVED})
"""


def _merge_sql(feed: str, measures: str) -> str:
    ts = "date_trunc('hour', ts_parsed)" if feed == "weather" else "ts_parsed"
    return f"""
SELECT unit, farm, zone, field, ts, {measures} FROM (
  SELECT staging_id, unit, farm, zone, field, {ts} AS ts, {measures}
  FROM ({_RESOLVED}) WHERE feed = '{feed}' AND ts_parsed IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY unit, farm, zone, field, ts ORDER BY staging_id DESC) = 1
"""


MERGE_PRECIPITATION_SQL = _merge_sql("precipitation", "rain_total, samples")
MERGE_UV_SQL = _merge_sql("uv", "uv_index")
MERGE_SOIL_SQL = _merge_sql("soil", "temp_surface, temp_10cm, moisture")
MERGE_WEATHER_SQL = _merge_sql(
    "weather", "condition_id, temperature, pressure, humidity, temp_min, temp_max, wind_speed, wind_dir, cloud_pct"
)

# The NDVI history after the merge, without obs_id (new ids are not fixed).
MERGE_NDVI_SQL = f"""
WITH staged AS (
  SELECT unit, farm, zone, field, ts_parsed AS ts, source, zoom, pixels, usable_area, cloud_pct,
         min, q1, median, q3, max, mean, stddev
  FROM ({_RESOLVED}) WHERE feed = 'ndvi' AND ts_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit, farm, zone, field, ts_parsed, source, zoom ORDER BY staging_id DESC) = 1
)
SELECT * FROM staged
UNION ALL
SELECT unit, farm, zone, field, ts, source, zoom, pixels, usable_area, cloud_pct, min, q1, median, q3, max, mean, stddev
FROM ndvi_history h
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.unit = h.unit AND s.farm = h.farm AND s.zone = h.zone
                  AND s.field = h.field AND s.ts = h.ts AND s.source = h.source AND s.zoom = h.zoom)
"""

DRAIN_FEED_STAGING_SQL = """
SELECT staging_id, feed, polygon_id, ts,
       CASE WHEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time' ELSE 'unknown_polygon' END AS reason
FROM feed_staged
WHERE try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL
   OR polygon_id NOT IN (SELECT polygon_id FROM feed_polygons)
"""

ROUTE_FEEDS_SQL = "SELECT feed, staging_id FROM feed_staged"


def _restated_sql() -> str:
    """Every measure of every feed beside the version before, from all versions of its key."""
    parts = []
    for feed, names in ops.FEED_MEASURES.items():
        ndvi = feed == "ndvi"
        extra = "source, zoom" if ndvi else "NULL AS source, NULL AS zoom"
        measures = [m for m in names if m not in ("source", "zoom")]
        ts = "date_trunc('hour', ts_parsed)" if feed == "weather" else "ts_parsed"
        rows = f"SELECT staging_id, unit, farm, zone, field, {ts} AS t, {extra}, {', '.join(measures)} FROM ({_RESOLVED}) WHERE feed = '{feed}' AND ts_parsed IS NOT NULL"
        if ndvi:
            rows += f""" UNION ALL SELECT -1, unit, farm, zone, field, CAST(ts AS TIMESTAMP), source, zoom, {', '.join(measures)} FROM ndvi_history
  QUALIFY row_number() OVER (PARTITION BY unit, farm, zone, field, ts, source, zoom ORDER BY obs_id DESC) = 1"""
        parts += [f"""
SELECT staging_id, '{feed}' AS feed, unit, farm, zone, field, t AS ts, source, zoom, '{m}' AS measure, old_value, new_value FROM (
  SELECT *, CAST({m} AS DOUBLE) AS new_value, lag(CAST({m} AS DOUBLE)) OVER w AS old_value, row_number() OVER w AS version
  FROM ({rows}) WINDOW w AS (PARTITION BY unit, farm, zone, field, t, source, zoom ORDER BY staging_id)
) WHERE version > 1 AND old_value IS DISTINCT FROM new_value""" for m in measures]
    return " UNION ALL ".join(parts)


RESTATED_VALUES_SQL = _restated_sql()


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "feed_staged"), read_table(spark, base, "feed_polygons")


def resolve_polygons(spark: SparkSession, base: str) -> DataFrame:
    """Staged feed rows with their field keys."""
    staged, polygons = _inputs(spark, base)
    return ops.resolve_polygons(staged, polygons).select("staging_id", "feed", *ops.FIELD_KEY, "ts")


def drain_after_merge(spark: SparkSession, staged: DataFrame, polygons: DataFrame, store: str, feed: str | None = None) -> DataFrame:
    """Write the rows left in staging and their error-log rows; return the remaining rows.

    With ``feed``, only rows of that feed are consumed; those of the other
    feeds stay for their own merges, without a reason.
    """
    own = staged if feed is None else staged.where(F.col("feed") == feed)
    remaining = ops.drain_feed_staging(own, polygons)
    if feed is not None:
        remaining = remaining.unionByName(staged.where(~F.col("feed").eqNullSafe(feed)), allowMissingColumns=True)
    remaining = write_and_read(spark, remaining, f"{store}/feed_staged_remaining")
    write_table(
        error_rows(remaining.where("reason is not null"), "feed_staged", "staging_id", F.concat_ws(" ", F.lit("ts="), F.col("ts"))),
        f"{store}/error_log/source=feed_staged",
    )
    return remaining


def merge_history(spark: SparkSession, base: str, feed: str, history_path: str | None = None, store: str | None = None) -> DataFrame:
    """Upsert one feed into its history, write it, and drain staging.

    ``history_path`` names the history from earlier runs (empty when absent).
    """
    store = store or new_store(spark, f"merge_{feed}")
    staged, polygons = _inputs(spark, base)
    resolved = ops.resolve_polygons(staged, polygons)
    target = read_or_empty(spark, history_path, HISTORY_SCHEMAS[feed])
    merged = write_and_read(spark, ops.merge_feed(target, resolved, feed), f"{store}/{feed}_history")
    drain_after_merge(spark, staged, polygons, store, feed)
    return merged


def merge_precipitation(spark: SparkSession, base: str) -> DataFrame:
    """Satellite precipitation history after upserting the staged rows."""
    return merge_history(spark, base, "precipitation")


def merge_uv(spark: SparkSession, base: str) -> DataFrame:
    """UV-index history after upserting the staged rows."""
    return merge_history(spark, base, "uv")


def merge_soil(spark: SparkSession, base: str) -> DataFrame:
    """Soil history after upserting the staged rows."""
    return merge_history(spark, base, "soil")


def merge_weather(spark: SparkSession, base: str) -> DataFrame:
    """Weather history after upserting the staged rows."""
    return merge_history(spark, base, "weather")


def merge_ndvi(spark: SparkSession, base: str) -> DataFrame:
    """The stored NDVI history after upserting the staged images."""
    store = new_store(spark, "merge_ndvi")
    staged, polygons = _inputs(spark, base)
    history = read_table(spark, base, "ndvi_history")
    top = history.agg(F.max("obs_id")).first()[0]
    merged = ops.merge_ndvi(history, ops.resolve_polygons(staged, polygons), (top or 0) + 1)
    out = write_and_read(spark, merged, f"{store}/ndvi_history")
    drain_after_merge(spark, staged, polygons, store, "ndvi")
    return out


def drain_feed_staging(spark: SparkSession, base: str) -> DataFrame:
    """Staging rows left after all feed merges, with reasons (also written with their log)."""
    staged, polygons = _inputs(spark, base)
    remaining = drain_after_merge(spark, staged, polygons, new_store(spark, "drain_feeds"))
    return remaining.select("staging_id", "feed", "polygon_id", "ts", "reason")


def route_feeds(spark: SparkSession, base: str, enabled: list[str] | None = None) -> DataFrame:
    """Write one staging table per enabled feed and list which ids went where."""
    store = new_store(spark, "route_feeds")
    staged = read_table(spark, base, "feed_staged")
    routed = ops.route_feeds(staged, enabled)
    for feed, rows in routed.items():
        write_table(rows, f"{store}/staging_{feed}")
    listed = [spark.read.parquet(f"{store}/staging_{feed}").select("feed", "staging_id") for feed in routed]
    out = listed[0]
    for other in listed[1:]:
        out = out.unionByName(other)
    return out


def restated_values(spark: SparkSession, base: str) -> DataFrame:
    """Satellite, soil and weather values that a later delivery changed: to tell users of earlier figures."""
    staged, polygons = _inputs(spark, base)
    return ops.restated_values(ops.resolve_polygons(staged, polygons), read_table(spark, base, "ndvi_history"))

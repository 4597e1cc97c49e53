"""Field analysis reports over the stored tables: NDVI trend, image search, worked periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import agronomy as ops
from furrow.sources.tables import FIELD_KEY, read_table

UTC = dt.timezone.utc

# Report parameters used when the jobs run with their defaults.
NDVI_MAX_CLOUD = 30.0
NDVI_FROM = dt.datetime(2026, 1, 1, tzinfo=UTC)
NDVI_TO = dt.datetime(2026, 7, 1, tzinfo=UTC)
NDVI_FIRST_ROW = 101
NDVI_LAST_ROW = 600
PERIOD_MAX_GAP_DAYS = 5
EFFECT_MAX_CLOUD = 20.0
SEARCH_FROM = dt.datetime(2026, 1, 1, tzinfo=UTC)
SEARCH_TO = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=UTC)
SEARCH_CLOUD_LO = 0.0
SEARCH_CLOUD_HI = 60.0

SEARCH_NDVI_IMAGES_SQL = """
WITH counts AS (
  SELECT p.polygon_id, count(*) AS images
  FROM feed_polygons p JOIN ndvi_history n USING (unit, farm, zone, field)
  GROUP BY p.polygon_id
), chosen AS (
  SELECT polygon_id FROM counts ORDER BY images DESC, polygon_id LIMIT 1
), fields AS (
  SELECT DISTINCT unit, farm, zone, field FROM feed_polygons WHERE polygon_id = (SELECT polygon_id FROM chosen)
)
SELECT n.unit, n.farm, n.field, strftime(n.ts, '%Y-%m-%d') AS day, n.source, n.zoom, n.usable_area, n.cloud_pct
FROM ndvi_history n JOIN fields f USING (unit, farm, zone, field)
WHERE n.ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  AND n.cloud_pct BETWEEN 0 AND 60 AND n.usable_area >= 90
"""

NDVI_EVOLUTION_SQL = """
WITH kept AS (
  SELECT unit, farm, zone, field, ts, source, zoom, mean, stddev
  FROM ndvi_history
  WHERE cloud_pct <= 30
    AND ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), firsts AS (
  SELECT unit, farm, zone, field, mean AS baseline,
         row_number() OVER (PARTITION BY unit, farm, zone, field ORDER BY ts, source, zoom) AS k
  FROM kept
), daily AS (
  SELECT unit, farm, zone, field, source, CAST(timezone('UTC', ts) AS DATE) AS day,
         avg(stddev) AS stddev, avg(mean) AS mean
  FROM kept GROUP BY ALL
), calc AS (
  SELECT d.*, CASE WHEN d.mean IS NULL OR f.baseline IS NULL THEN 0.0
                   WHEN d.mean = f.baseline THEN 0.0
                   WHEN f.baseline = 0 THEN NULL
                   ELSE 100.0 * (d.mean - f.baseline) / f.baseline END AS change,
         row_number() OVER (ORDER BY d.unit, d.farm, d.zone, d.field, d.day, d.source) AS rn
  FROM daily d JOIN firsts f USING (unit, farm, zone, field) WHERE f.k = 1
)
SELECT CAST(rn AS BIGINT) AS rn, unit, farm, zone, field, source, day, stddev, mean, change
FROM calc WHERE rn BETWEEN 101 AND 600
"""

OPERATION_DAYS_SQL = """
SELECT DISTINCT unit, farm, zone, field, operation_id, label,
       CASE WHEN starts_with(color, '0x') THEN '#' || substr(color, 3) ELSE color END AS color,
       CAST(timezone('UTC', start_ts) AS DATE) AS day
FROM work_log
WHERE state = 'E' AND activity_group IS NOT NULL AND activity_group <> 999
"""

OPERATION_PERIODS_SQL = """
WITH days AS (
  SELECT DISTINCT unit, farm, zone, field, operation_id, CAST(timezone('UTC', start_ts) AS DATE) AS day
  FROM work_log
  WHERE state = 'E' AND activity_group IS NOT NULL AND activity_group <> 999
), flagged AS (
  SELECT *, CASE WHEN lag(day) OVER w IS NULL OR day - lag(day) OVER w > 5 THEN 1 ELSE 0 END AS s
  FROM days WINDOW w AS (PARTITION BY unit, farm, zone, field, operation_id ORDER BY day)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY unit, farm, zone, field, operation_id ORDER BY day) AS p FROM flagged
)
SELECT unit, farm, zone, field, operation_id, min(day) AS start_day, max(day) AS end_day,
       count(*) AS days,
       CAST(epoch(CAST(min(day) AS TIMESTAMP)) AS BIGINT) AS start_epoch,
       CAST(epoch(CAST(max(day) AS TIMESTAMP)) AS BIGINT) AS end_epoch
FROM numbered GROUP BY unit, farm, zone, field, operation_id, p
"""

OPERATION_EFFECTS_SQL = f"""
WITH periods AS ({OPERATION_PERIODS_SQL}), daily AS (
  SELECT unit, farm, zone, field, CAST(timezone('UTC', ts) AS DATE) AS day, avg(mean) AS ndvi
  FROM ndvi_history WHERE cloud_pct <= 20 AND mean IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT p.unit, p.farm, p.zone, p.field, p.operation_id, p.start_day, p.end_day,
         max(d.day) FILTER (d.day < p.start_day) AS before_day,
         arg_max(d.ndvi, d.day) FILTER (d.day < p.start_day) AS ndvi_before,
         min(d.day) FILTER (d.day > p.end_day) AS after_day,
         arg_min(d.ndvi, d.day) FILTER (d.day > p.end_day) AS ndvi_after
  FROM periods p LEFT JOIN daily d USING (unit, farm, zone, field) GROUP BY ALL
)
SELECT *, CASE WHEN ndvi_before <> 0 THEN 100 * (ndvi_after - ndvi_before) / ndvi_before END AS change FROM pairs
"""


def _busiest_polygon(spark: SparkSession, base: str) -> str:
    """The provider polygon the search report is run for: the one with the most stored images (smallest id on ties)."""
    images = read_table(spark, base, "ndvi_history").groupBy(*FIELD_KEY).count()
    per_polygon = read_table(spark, base, "feed_polygons").join(images, FIELD_KEY).groupBy("polygon_id").agg(
        F.sum("count").alias("images")
    )
    row = per_polygon.orderBy(F.col("images").desc(), F.col("polygon_id")).first()
    return row.polygon_id if row is not None else ""


def ndvi_evolution(spark: SparkSession, base: str) -> DataFrame:
    """NDVI trend report over the stored NDVI history (one page of the ranking)."""
    return ops.ndvi_evolution(
        read_table(spark, base, "ndvi_history"), NDVI_MAX_CLOUD, NDVI_FROM, NDVI_TO, NDVI_FIRST_ROW, NDVI_LAST_ROW
    )


def ndvi_features(spark: SparkSession, base: str) -> DataFrame:
    """GeoJSON features of the NDVI trend page, drawn on the field polygons."""
    return ops.ndvi_features(ndvi_evolution(spark, base), read_table(spark, base, "field_polygons"))


def search_ndvi_images(spark: SparkSession, base: str) -> DataFrame:
    """Images of the busiest provider polygon in the first half of 2026 with at most 60% cloud."""
    return ops.search_ndvi_images(
        read_table(spark, base, "ndvi_history"),
        read_table(spark, base, "feed_polygons"),
        _busiest_polygon(spark, base),
        SEARCH_FROM,
        SEARCH_TO,
        SEARCH_CLOUD_LO,
        SEARCH_CLOUD_HI,
    )


def operation_days(spark: SparkSession, base: str) -> DataFrame:
    """Distinct worked days per field and operation."""
    return ops.operation_days(read_table(spark, base, "work_log"))


def operation_periods(spark: SparkSession, base: str) -> DataFrame:
    """Worked periods per field and operation, split by gaps over five days."""
    return ops.operation_periods(operation_days(spark, base), PERIOD_MAX_GAP_DAYS)


def operation_effects(
    spark: SparkSession, base: str, max_gap: int = PERIOD_MAX_GAP_DAYS, max_cloud: float = EFFECT_MAX_CLOUD
) -> DataFrame:
    """Vegetation index before and after every worked period of a field."""
    periods = ops.operation_periods(operation_days(spark, base), max_gap)
    return ops.operation_effects(periods, read_table(spark, base, "ndvi_history"), max_cloud)

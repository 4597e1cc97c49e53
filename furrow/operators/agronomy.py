"""Vegetation-index trends and worked-day periods per field.

All operators are DataFrame to DataFrame. Aggregations use built-in partial
aggregates (``min_by``, ``avg``) so a field with many images is combined
map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.timefmt import epoch_seconds

FIELD_KEY = ["unit", "farm", "zone", "field"]


def ndvi_evolution(
    ndvi: DataFrame,
    max_cloud: float,
    date_from: dt.datetime,
    date_to: dt.datetime,
    first: int,
    last: int,
) -> DataFrame:
    """Daily NDVI per field and source with its change from the field's baseline.

    Images with ``cloud_pct <= max_cloud`` and ``date_from <= ts <= date_to``
    are kept. The baseline of a field is the mean of its first kept image by
    (ts, source, zoom), across sources. Per (field, source, day) the mean and
    the standard deviation are averaged; ``change`` is the percentage change
    from the baseline (0 when equal or either is null, null for a zero
    baseline). Rows are ranked by (field key, day, source) and rows
    ``first..last`` of that ranking are returned, numbered ``rn``.
    """
    kept = ndvi.where(
        (F.col("cloud_pct") <= F.lit(max_cloud))
        & (F.col("ts") >= F.lit(date_from))
        & (F.col("ts") <= F.lit(date_to))
    ).select(*FIELD_KEY, "ts", "source", "zoom", "mean", "stddev")
    baseline = kept.groupBy(*FIELD_KEY).agg(
        F.min_by(F.col("mean"), F.struct("ts", "source", "zoom")).alias("baseline")
    )
    daily = (
        kept.withColumn("day", F.to_date("ts"))
        .groupBy(*FIELD_KEY, "source", "day")
        .agg(F.avg("stddev").alias("stddev"), F.avg("mean").alias("mean"))
        .join(baseline, FIELD_KEY)
    )
    change = (
        F.when(F.col("mean").isNull() | F.col("baseline").isNull(), F.lit(0.0))
        .when(F.col("mean") == F.col("baseline"), F.lit(0.0))
        .otherwise(F.try_divide(100.0 * (F.col("mean") - F.col("baseline")), F.col("baseline")))
    )
    order = [*FIELD_KEY, "day", "source"]
    # A page of a global ranking: each partition keeps its best `last` rows
    # (TakeOrderedAndProject), so the cost is a sort of bounded size.
    page = (
        daily.withColumn("change", change)
        .orderBy(*order)
        .offset(first - 1)
        .limit(last - first + 1)
    )
    ranked = page.withColumn(
        "rn", (F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1)).cast("bigint")
    )
    return ranked.select("rn", *FIELD_KEY, "source", "day", "stddev", "mean", "change")


def search_ndvi_images(
    ndvi: DataFrame,
    feed_polygons: DataFrame,
    polygon_id: str,
    ts_from: dt.datetime,
    ts_to: dt.datetime,
    cloud_lo: float,
    cloud_hi: float,
    source: str | None = None,
) -> DataFrame:
    """Stored NDVI images of one provider polygon within date, cloud and source ranges."""
    fields = feed_polygons.where(F.col("polygon_id") == F.lit(polygon_id)).select(*FIELD_KEY).distinct()
    cond = (
        F.col("ts").between(F.lit(ts_from), F.lit(ts_to))
        & F.col("cloud_pct").between(F.lit(cloud_lo), F.lit(cloud_hi))
        & (F.col("usable_area") >= 90)
    )
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return (
        ndvi.where(cond)
        .join(fields, FIELD_KEY)
        .select(
            "unit", "farm", "field",
            F.date_format("ts", "yyyy-MM-dd").alias("day"),
            "source", "zoom", "usable_area", "cloud_pct",
        )
    )


def operation_days(work_log: DataFrame) -> DataFrame:
    """Distinct worked days per field and operation, with label and colour.

    Rows in state 'E' whose activity group is neither null nor 999 count.
    A leading '0x' in the colour becomes '#'.
    """
    color = F.when(F.col("color").startswith("0x"), F.concat(F.lit("#"), F.substring("color", 3, 1 << 20))).otherwise(
        F.col("color")
    )
    return (
        work_log.where(
            (F.col("state") == "E") & F.col("activity_group").isNotNull() & (F.col("activity_group") != 999)
        )
        .select(*FIELD_KEY, "operation_id", "label", color.alias("color"), F.to_date("start_ts").alias("day"))
        .distinct()
    )


def operation_periods(days: DataFrame, max_gap: int) -> DataFrame:
    """Runs of worked days per (field key, operation) split where the gap exceeds ``max_gap``.

    The input is ``operation_days``. Distinct days per key are bounded by the
    calendar, so the per-key window below holds at most one row per day.
    """
    key = [*FIELD_KEY, "operation_id"]
    per_day = days.groupBy(*key, "day").agg(F.min("label").alias("label"), F.min("color").alias("color"))
    w = Window.partitionBy(*key).orderBy("day")
    flagged = per_day.withColumn(
        "new_period",
        F.coalesce((F.datediff("day", F.lag("day").over(w)) > F.lit(max_gap)).cast("int"), F.lit(1)),
    ).withColumn("period_no", F.sum("new_period").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = flagged.groupBy(*key, "period_no").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count("*").alias("days"),
        F.min_by("label", "day").alias("label"),
        F.min_by("color", "day").alias("color"),
    )
    return periods.select(
        *key,
        "start_day",
        "end_day",
        "days",
        epoch_seconds(F.col("start_day")).cast("bigint").alias("start_epoch"),
        epoch_seconds(F.col("end_day")).cast("bigint").alias("end_epoch"),
        "label",
        "color",
    )


def ndvi_features(evolution: DataFrame, fields: DataFrame) -> DataFrame:
    """One GeoJSON Feature per NDVI evolution row, drawn on its field polygon.

    ``fields`` is ``field_polygons``; its rings become the Polygon coordinates
    and the evolution columns the feature properties (nulls omitted).
    """
    coords = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    geoms = fields.select(*FIELD_KEY, "field_id", coords.alias("coordinates"))
    joined = evolution.join(geoms, FIELD_KEY, "left")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.col("coordinates").alias("coordinates")).alias("geometry"),
        F.struct(
            *FIELD_KEY, "source", F.date_format("day", "yyyy-MM-dd").alias("day"), "mean", "stddev", "change"
        ).alias("properties"),
    )
    return joined.select("rn", *FIELD_KEY, "source", "day", "field_id", F.to_json(feature).alias("feature"))


def operation_effects(periods: DataFrame, ndvi: DataFrame, max_cloud: float) -> DataFrame:
    """The field's vegetation index on the last day before and the first day after each worked period.

    A day's index is the mean over its images with at most ``max_cloud``
    percent cloud. A field's days are gathered into one list, which is
    bounded by the calendar. ``change`` is in percent of the index before;
    it is null without both days or where the index before is 0.
    """
    clear = ndvi.where((F.col("cloud_pct") <= F.lit(max_cloud)) & F.col("mean").isNotNull())
    daily = clear.groupBy(*FIELD_KEY, F.to_date("ts").alias("day")).agg(F.avg("mean").alias("ndvi"))
    days = daily.groupBy(*FIELD_KEY).agg(F.array_sort(F.collect_list(F.struct("day", "ndvi"))).alias("ndvi_days"))
    before = F.try_element_at(F.filter("ndvi_days", lambda d: d["day"] < F.col("start_day")), F.lit(-1))
    after = F.try_element_at(F.filter("ndvi_days", lambda d: d["day"] > F.col("end_day")), F.lit(1))
    found = periods.join(days, FIELD_KEY, "left").withColumn("b", before).withColumn("a", after)
    change = F.try_divide(100.0 * (F.col("a.ndvi") - F.col("b.ndvi")), F.col("b.ndvi"))
    return found.select(
        *FIELD_KEY, "operation_id", "start_day", "end_day",
        F.col("b.day").alias("before_day"), F.col("b.ndvi").alias("ndvi_before"),
        F.col("a.day").alias("after_day"), F.col("a.ndvi").alias("ndvi_after"), change.alias("change"),
    )

"""Daily accounts: what each machine did in a day, and what each field saw of weather, growth and work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators import coverage as cov
from furrow.operators.strips import covered_intervals
from furrow.sources.tables import FIELD_KEY

MACHINE_DAY = ["tenant_id", "machine_id", "day"]
WORK, TRAVEL, STOP = "E", "D", "P"


def covered_seconds(spans: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: seconds that the spans [start_ts, end_ts] cover, overlaps counted once.

    A span adds what lies beyond the latest end before it. That end is sought
    within the hour in which the span starts, and carried over from the hours
    before, so a key with very many spans is spread over its hours.
    """
    rows = spans.select(
        *key, F.date_trunc("hour", "start_ts").alias("chunk"),
        F.unix_micros("start_ts").alias("lo"), F.unix_micros("end_ts").alias("hi"),
    )
    earlier = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*key, "chunk").agg(F.max("hi").alias("chunk_hi"))
    carried = ends.withColumn("carried", F.max("chunk_hi").over(earlier)).drop("chunk_hi")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*key, "chunk"]]
    rows = rows.alias("r").join(carried.alias("c"), same).select("r.*", "c.carried")
    before = Window.partitionBy(*key, "chunk").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.max("hi").over(before), F.col("carried"), F.col("lo"))
    fresh = rows.withColumn("fresh", F.greatest(F.col("hi") - reach, F.lit(0)))
    return fresh.groupBy(*key).agg((F.sum("fresh") / 1e6).alias("seconds"))


def machine_times(segments: DataFrame) -> DataFrame:
    """Per machine and day: seconds worked, travelled, stopped and silent, and the reason of most stopped time.

    A segment belongs to the day on which it starts. Silent is the time
    between the day's first start and last end that no segment covers.
    """
    spans = segments.withColumn("day", F.to_date("start_ts"))
    none = F.lit(None).cast("long")
    # Each segment counts for the whole day, for its state, and for its stop reason.
    roles = F.array(
        F.struct(F.lit("any").alias("role"), none.alias("reason")),
        F.when(F.col("state").isin(WORK, TRAVEL, STOP), F.struct(F.col("state").alias("role"), none.alias("reason"))),
        F.when(
            (F.col("state") == STOP) & F.col("stop_reason_id").isNotNull(),
            F.struct(F.lit("reason").alias("role"), F.col("stop_reason_id").cast("long").alias("reason")),
        ),
    )
    rows = spans.select(*MACHINE_DAY, "start_ts", "end_ts", F.explode(F.array_compact(roles)).alias("r"))
    covered = covered_seconds(rows.select(*MACHINE_DAY, "r.role", "r.reason", "start_ts", "end_ts"), [*MACHINE_DAY, "role", "reason"])

    def of(role: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col("seconds"))), F.lit(0.0))

    times = covered.groupBy(*MACHINE_DAY).agg(
        of(WORK).alias("work_s"), of(TRAVEL).alias("travel_s"), of(STOP).alias("stop_s"), of("any").alias("busy_s"),
        F.max(F.when(F.col("role") == "reason", F.struct("seconds", (-F.col("reason")).alias("low")))).alias("longest"),
    )
    length = (F.unix_micros(F.max("end_ts")) - F.unix_micros(F.min("start_ts"))) / 1e6
    whole = spans.groupBy(*MACHINE_DAY).agg(length.alias("length_s"))
    return whole.join(times, MACHINE_DAY).select(
        *MACHINE_DAY, "work_s", "travel_s", "stop_s", (F.col("length_s") - F.col("busy_s")).alias("silent_s"),
        (-F.col("longest.low")).alias("main_stop"),
    )


def machine_coverage(drawn: DataFrame, step: float = cov.DEFAULT_STEP_M) -> DataFrame:
    """Per machine and day: the area (m2) that its working swaths cover, overlaps counted once.

    The pieces of a segment make up the whole of it, so its swath is drawn
    at once. All swaths of a day lie on one plane, at their mean latitude
    weighted by length.
    """
    lat = (F.col("y0") + F.col("y1")) / 2
    swaths = drawn.where(
        (F.col("kind") == "line") & F.col("state").isin("E", "S") & (F.col("implement_width_m") > 0)
    ).withColumns({"day": F.to_date("start_ts"), "lat": lat, "length": F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))})
    planes = swaths.groupBy(*MACHINE_DAY).agg((F.sum(F.col("lat") * F.col("length")) / F.sum("length")).alias("lat_ref"))
    ref = F.col("lat_ref")
    planar = swaths.join(planes, MACHINE_DAY).select(
        *MACHINE_DAY, cov.plane_x(F.col("x0"), ref).alias("ax"), cov.plane_y(F.col("y0")).alias("ay"),
        cov.plane_x(F.col("x1"), ref).alias("bx"), cov.plane_y(F.col("y1")).alias("by"), (F.col("implement_width_m") / 2).alias("r"),
    )
    covered = covered_intervals(planar, MACHINE_DAY, step)
    return covered.groupBy(*MACHINE_DAY).agg((F.sum(F.col("xr") - F.col("xl")) * F.lit(step)).alias("covered_m2"))


def machine_days(segments: DataFrame, drawn: DataFrame, related: DataFrame) -> DataFrame:
    """One row per machine and day with a segment: times, main stop reason, fields worked in and area covered.

    ``related`` names the fields (segment_id, field_id) that segments have a piece in.
    """
    worked = segments.where(F.col("state") == WORK).select("segment_id", "tenant_id", "machine_id", F.to_date("start_ts").alias("day"))
    fields = worked.join(related.where("field_id is not null"), "segment_id").groupBy(*MACHINE_DAY).agg(
        F.count_distinct("field_id").alias("fields")
    )
    out = machine_times(segments).join(fields, MACHINE_DAY, "left").join(machine_coverage(drawn), MACHINE_DAY, "left")
    return out.fillna(0, ["fields"]).fillna(0.0, ["covered_m2"])


def _daily(rows: DataFrame, **measures: Column) -> DataFrame:
    return rows.groupBy(*FIELD_KEY, F.to_date("ts").alias("day")).agg(*[c.alias(n) for n, c in measures.items()])


def field_days(
    fields: DataFrame, gauge_rain: DataFrame, feeds: dict[str, DataFrame], work_days: DataFrame,
    first: dt.date, last: dt.date, max_cloud: float,
) -> DataFrame:
    """One row per field and day from ``first`` to ``last``, whether or not anything is known of it.

    Rain comes from the field's gauges, else from the satellite. The
    vegetation index is that of the latest day, up to this one, with an image
    of at most ``max_cloud`` percent cloud. ``feeds`` holds the feed histories
    by name, ``work_days`` the days worked per field and operation.
    """
    key = [*FIELD_KEY, "day"]
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    grid = fields.select(*FIELD_KEY).distinct().select(*FIELD_KEY, calendar)

    clear = feeds["ndvi"].where((F.col("cloud_pct") <= max_cloud) & F.col("mean").isNotNull())
    images = _daily(clear, seen=F.avg("mean")).where(F.col("day") <= F.lit(last))
    upto = Window.partitionBy(*FIELD_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    image = F.when(F.col("seen").isNotNull(), F.struct("seen", "day"))
    out = grid.withColumn("wanted", F.lit(True)).join(images, key, "full")
    out = out.withColumn("image", F.last(image, ignorenulls=True).over(upto)).where("wanted")

    weather = _daily(feeds["weather"], temperature=F.avg("temperature"), humidity=F.avg("humidity"))
    others = [
        weather, _daily(feeds["soil"], moisture=F.avg("moisture")), _daily(feeds["uv"], uv_index=F.avg("uv_index")),
        _daily(feeds["precipitation"], satellite=F.sum("rain_total")),
        work_days.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("operation_id").cast("long"))).alias("operations")),
    ]
    for part in others:
        out = out.join(part, key, "left")
    out = out.join(gauge_rain.select("farm", "zone", "field", "day", "gauge_rain_mm"), ["farm", "zone", "field", "day"], "left")
    source = F.when(F.col("gauge_rain_mm").isNotNull(), "gauge").when(F.col("satellite").isNotNull(), "satellite")
    return out.select(
        *key, F.coalesce("gauge_rain_mm", "satellite").alias("rain_mm"), source.alias("rain_source"),
        "temperature", "humidity", "moisture", "uv_index", F.col("image.seen").alias("ndvi"), F.col("image.day").alias("ndvi_day"),
        F.coalesce("operations", F.array().cast("array<long>")).alias("operations"),
    )

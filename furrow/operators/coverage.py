"""Covered, worked and missed area of field events, by horizontal scan strips.

The union of an event's swaths is a set of disjoint intervals on strips (see
``strips``); its area is their length times the height of a strip. Work is
partitioned by event and band of strips, so an event with a third of all
pieces is still spread.

Coordinates are metres on an equirectangular plane per event:
x = lon * 111320 * cos(lat_ref), y = lat * 110540, where lat_ref is the
latitude of the first vertex of the event's field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import geo
from furrow.functions.sizing import sized
from furrow.operators.strips import between, covered_intervals

# Strip spacing in metres: the union tolerance of the coverage maps.
DEFAULT_STEP_M = 0.5
# Extra radius of the worked area, in metres.
WORKED_GROWTH_M = 2.0


def plane_x(lon: Column, lat_ref: Column) -> Column:
    return lon * F.lit(geo.METRES_PER_DEG_LON) * F.cos(F.radians(lat_ref))


def plane_y(lat: Column) -> Column:
    return lat * F.lit(geo.METRES_PER_DEG_LAT)


def field_frames(fields: DataFrame) -> DataFrame:
    """field_id, lat_ref, planar rings and the field's area in m2 (holes excluded)."""
    lat_ref = F.col("rings")[0][0]["y"]
    planar = F.transform(
        "rings",
        lambda r: F.transform(r, lambda p: F.struct(plane_x(p["x"], lat_ref).alias("x"), plane_y(p["y"]).alias("y"))),
    )
    df = fields.select("field_id", "tenant_id", lat_ref.alias("lat_ref"), planar.alias("plane"))

    def ring_area(r: Column) -> Column:
        shoelace = F.aggregate(
            F.sequence(F.lit(0), F.greatest(F.size(r) - 2, F.lit(0))),
            F.lit(0.0),
            lambda acc, i: acc + r[i]["x"] * r[i + 1]["y"] - r[i + 1]["x"] * r[i]["y"],
        )
        return F.abs(shoelace) / 2

    areas = F.transform("plane", lambda r, i: F.when(i == 0, ring_area(r)).otherwise(-ring_area(r)))
    return df.withColumn("field_area_m2", F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a))


def _upto(hi: Column) -> Column:
    return F.when(hi >= 0, F.sequence(F.lit(0), hi)).otherwise(F.array().cast("array<int>"))


def planar_swaths(swaths: DataFrame, frames: DataFrame, grow_m: float = 0.0) -> DataFrame:
    """Swaths (event_id, field_id, px0, py0, px1, py1, implement_width_m) on their event field's plane."""
    j = swaths.join(frames.select("field_id", "lat_ref"), "field_id")
    lat = F.col("lat_ref")
    return j.select(
        "event_id", "field_id",
        plane_x(F.col("px0"), lat).alias("ax"), plane_y(F.col("py0")).alias("ay"),
        plane_x(F.col("px1"), lat).alias("bx"), plane_y(F.col("py1")).alias("by"),
        (F.col("implement_width_m") / 2 + F.lit(grow_m)).alias("r"),
    )


def union_area(swaths: DataFrame, frames: DataFrame, grow_m: float = 0.0, step: float = DEFAULT_STEP_M) -> DataFrame:
    """event_id and the area (m2) of the union of its swaths, each radius grown by ``grow_m``."""
    covered = covered_intervals(planar_swaths(swaths, frames, grow_m), ["event_id"], step)
    return covered.groupBy("event_id").agg((F.sum(F.col("xr") - F.col("xl")) * F.lit(step)).alias("area_m2"))


def field_strips(frames: DataFrame, step: float = DEFAULT_STEP_M) -> DataFrame:
    """(field_id, k, fl, fr): the field's inside intervals on each strip line (even-odd rule)."""
    edges = geo.ring_edges(F.col("plane"))
    ys = F.transform(F.col("plane")[0], lambda p: p["y"])
    lo = F.ceil(F.array_min(ys) / step - 0.5).cast("long")
    hi = F.floor(F.array_max(ys) / step - 0.5).cast("long")
    # A field becomes thousands of strips, so the few field rows are dealt out first.
    dealt = frames.repartition("field_id")
    rows = dealt.select("field_id", edges.alias("edges"), F.explode(between(lo, hi)).alias("k"))
    c = (F.col("k") + 0.5) * F.lit(step)
    xs = F.array_sort(
        F.transform(
            F.filter("edges", lambda e: (e["y0"] > c) != (e["y1"] > c)),
            lambda e: e["x0"] + (c - e["y0"]) * (e["x1"] - e["x0"]) / (e["y1"] - e["y0"]),
        )
    )
    none = F.array().cast("array<struct<fl:double,fr:double>>")
    # Sorted crossings pair up as (enter, leave); the list is passed through a
    # one-element array so that it is computed once.
    spans = F.aggregate(
        F.array(xs),
        none,
        lambda acc, v: F.when(
            F.size(v) >= 2,
            F.transform(
                _upto(F.floor(F.size(v) / 2).cast("int") - 1),
                lambda i: F.struct(v[2 * i].alias("fl"), v[2 * i + 1].alias("fr")),
            ),
        ).otherwise(none),
    )
    return rows.select("field_id", "k", F.explode(spans).alias("s")).select("field_id", "k", "s.fl", "s.fr")


def missed_area(swaths: DataFrame, events: DataFrame, frames: DataFrame, step: float = DEFAULT_STEP_M) -> DataFrame:
    """Per event with a field: field area and the part of it its (ungrown) swaths left uncovered."""
    strips = covered_intervals(planar_swaths(swaths, frames), ["event_id", "field_id"], step)
    inside = sized(field_strips(frames, step))
    length = F.greatest(F.least("xr", "fr") - F.greatest("xl", "fl"), F.lit(0.0))
    covered = strips.join(inside, ["field_id", "k"]).groupBy("event_id").agg((F.sum(length) * F.lit(step)).alias("covered_m2"))
    ev = events.where(F.col("field_id").isNotNull()).select("event_id", "field_id").join(
        frames.select("field_id", "field_area_m2"), "field_id"
    )
    return ev.join(covered, "event_id", "left").select(
        "event_id", "field_id", "field_area_m2",
        F.greatest(F.lit(0.0), F.col("field_area_m2") - F.coalesce(F.col("covered_m2"), F.lit(0.0))).alias("missed_area_m2"),
    )


def layer_intervals(swaths: DataFrame, frames: DataFrame, step: float = DEFAULT_STEP_M) -> DataFrame:
    """(event_id, field_id, layer, k, xl, xr): union of the swaths as they are (covered) and grown by 2 m (worked_area)."""
    grown = F.array(
        F.struct(F.lit("covered").alias("layer"), F.lit(0.0).alias("grow")),
        F.struct(F.lit("worked_area").alias("layer"), F.lit(WORKED_GROWTH_M).alias("grow")),
    )
    planar = planar_swaths(swaths, frames).withColumn("g", F.explode(grown))
    planar = planar.withColumns({"layer": F.col("g.layer"), "r": F.col("r") + F.col("g.grow")}).drop("g")
    return covered_intervals(planar, ["event_id", "field_id", "layer"], step).drop("twice")


def missed_intervals(covered: DataFrame, events: DataFrame, frames: DataFrame, step: float = DEFAULT_STEP_M) -> DataFrame:
    """(event_id, field_id, k, xl, xr): the parts of each event's field strips outside ``covered`` (event_id, k, xl, xr)."""
    per_line = covered.groupBy("event_id", "k").agg(F.array_sort(F.collect_list(F.struct("xl", "xr"))).alias("cov"))
    ev = events.where(F.col("field_id").isNotNull()).select("event_id", "field_id")
    lines = ev.join(sized(field_strips(frames, step)), "field_id").join(per_line, ["event_id", "k"], "left")
    span = "struct<xl:double,xr:double>"

    def cut(acc: Column, c: Column) -> Column:
        gap = F.struct(acc["pos"].alias("xl"), F.least(c["xl"], F.col("fr")).alias("xr"))
        return F.struct(
            F.greatest(acc["pos"], c["xr"]).alias("pos"),
            F.when(c["xl"] > acc["pos"], F.concat(acc["out"], F.array(gap))).otherwise(acc["out"]).alias("out"),
        )

    def close(acc: Column) -> Column:
        tail = F.array(F.struct(acc["pos"].alias("xl"), F.col("fr").alias("xr")))
        return F.filter(
            F.when(acc["pos"] < F.col("fr"), F.concat(acc["out"], tail)).otherwise(acc["out"]),
            lambda g: g["xr"] > g["xl"],
        )

    start = F.struct(F.col("fl").alias("pos"), F.array().cast(f"array<{span}>").alias("out"))
    gaps = F.aggregate(F.coalesce(F.col("cov"), F.array().cast(f"array<{span}>")), start, cut, close)
    return lines.select("event_id", "field_id", "k", F.explode(gaps).alias("g")).select(
        "event_id", "field_id", "k", "g.xl", "g.xr"
    )


def overlap_area(swaths: DataFrame, frames: DataFrame, step: float = DEFAULT_STEP_M) -> DataFrame:
    """event_id, the area its swaths cover twice or more (overlap_area_m2) and their union (covered_area_m2)."""
    covered = covered_intervals(planar_swaths(swaths, frames), ["event_id"], step)
    return covered.groupBy("event_id").agg(
        (F.sum("twice") * F.lit(step)).alias("overlap_area_m2"),
        (F.sum(F.col("xr") - F.col("xl")) * F.lit(step)).alias("covered_area_m2"),
    )

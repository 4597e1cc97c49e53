"""Single steps of the farm jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from furrow.operators import agronomy, events, feeds, gauges
from furrow.plans import gauges as gauge_plans
from furrow.plans import telemetry

UTC = dt.timezone.utc
KEY = "unit string, farm string, zone string, field string"
A, B = ("u", "f", "z", "1"), ("u", "f", "z", "2")
STATS = feeds.FEED_MEASURES["ndvi"][2:]
FIELDS = f"field_id long, tenant_id long, {KEY}, rings array<array<struct<x:double,y:double>>>"


def day(n: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def square(x, y, size):
    return [Row(x=x, y=y), Row(x=x + size, y=y), Row(x=x + size, y=y + size), Row(x=x, y=y + size), Row(x=x, y=y)]


@pytest.fixture(scope="module")
def fields(spark):
    return spark.createDataFrame([(1, 1, *A, [square(0.0, 0.0, 0.01)]), (2, 1, *B, [square(0.01, 0.0, 0.01)])], FIELDS)


def test_merged_ndvi_keeps_ids_and_takes_nulls(spark):
    stats = ", ".join(f"{m} double" for m in STATS)
    target = spark.createDataFrame(
        [(5, *A, day(0), "s", 1, *[0.1] * len(STATS)), (6, *B, day(0), "s", 1, *[0.2] * len(STATS))],
        f"obs_id long, {KEY}, ts timestamp, source string, zoom int, {stats}",
    )
    staged = spark.createDataFrame(
        # Delivered twice, the newer one without values; then a new zoom, and a row without a time.
        [(1, "ndvi", *A, day(0), "s", 1, *[0.3] * len(STATS)), (2, "ndvi", *A, day(0), "s", 1, *[None] * len(STATS)),
         (3, "ndvi", *A, day(0), "s", 2, *[0.4] * len(STATS)), (4, "ndvi", *A, None, "s", 1, *[0.9] * len(STATS))],
        f"staging_id long, feed string, {KEY}, ts timestamp, source string, zoom int, {stats}",
    )
    rows = {(r.field, r.zoom): (r.obs_id, r["mean"], r["min"]) for r in feeds.merge_ndvi(target, staged, 100).collect()}
    assert rows["1", 1] == (5, None, None) and rows["2", 1] == (6, 0.2, 0.2)
    assert rows["1", 2][0] >= 100 and rows["1", 2][1:] == (0.4, 0.4) and len(rows) == 3


def test_gauges_lie_in_the_lowest_field_that_holds_them(spark, fields):
    points = spark.createDataFrame([("in", 0.005, 0.005), ("border", 0.01, 0.005), ("out", 0.5, 0.5), ("none", 0.005, None)], "device_id string, lon double, lat double")
    assert {r.device_id: r.field_id for r in gauges.locate_points(points, fields).collect()} == {"in": 1, "border": 1, "out": None, "none": None}


def test_field_rain_averages_the_sums_of_its_gauges(spark, fields):
    def hour(d, h):
        return dt.datetime(2026, 1, d, h)

    hourly = spark.createDataFrame(
        [("a", hour(1, 0), 1.0), ("a", hour(1, 23), 2.0), ("b", hour(1, 5), 5.0), ("b", hour(2, 0), 4.0), ("far", hour(1, 1), 99.0)],
        "device_id string, hour timestamp_ntz, rain_mm double",
    )
    devices = spark.createDataFrame([("a", 0.001, 0.001), ("b", 0.002, 0.002), ("far", 3.0, 3.0)], "device_id string, lon double, lat double")
    daily = gauge_plans.daily_rain(hourly, devices, fields, hour(1, 0), hour(2, 23))
    assert {(r.field, r.day.day): (r.gauge_rain_mm, r.gauges) for r in daily.collect()} == {("1", 1): (4.0, 2), ("1", 2): (4.0, 1)}
    satellite = spark.createDataFrame([(*A, day(0), 3.5), (*A, day(1.5), 8.0), (*B, day(0), 7.0)], f"{KEY}, ts timestamp, rain_total double")
    compared = gauge_plans.compare_with_satellite(daily, satellite).collect()
    assert [(r.day.day, r.gauge_rain_mm, r.satellite_rain_mm) for r in compared] == [(1, 4.0, 3.5), (2, 4.0, None)]


def test_changed_keys_count_new_and_updated_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 1, 1, day(0), day(0), day(9)), (1, 1, 1, day(3), day(9), day(9)), (1, 1, 1, day(-5), day(0), day(0)), (1, None, 1, day(0), day(9), day(9))],
        "tenant_id long, field_id long, event_operation_id long, start_ts timestamp, created_at timestamp, updated_at timestamp",
    )
    [row] = events.changed_keys(pieces, day(9)).select("field_id", F.unix_seconds("from_ts").alias("s"), "pieces").collect()
    assert tuple(row) == (1, int(day(0).timestamp()), 2)


def test_invalidated_pieces_leave_with_their_keys(spark):
    segments = spark.createDataFrame(
        [(1, 1, day(0), day(1), 5), (2, 1, day(0), day(1), None), (3, 2, day(0), day(1), 5), (4, 1, day(8), day(9), 5)],
        "segment_id long, tenant_id long, start_ts timestamp, end_ts timestamp, operation_id long",
    )
    pieces = segments.select("segment_id", "tenant_id", F.col("segment_id").alias("field_id"), F.lit(7).alias("event_operation_id"))
    kept, keys = telemetry.invalidate(pieces, segments, 1, day(1), day(5))
    assert sorted(r.segment_id for r in kept.collect()) == [2, 3, 4]
    assert [tuple(r) for r in keys.collect()] == [(1, 1, 7)]


def test_swaths_have_round_ends(spark):
    east = 100 / 111320
    row = ("line", "E", 10.0, 0.0, 0.0, east, 0.0, 0.5, 1.0)
    rows = spark.createDataFrame(
        [row, (row[0], "D", *row[2:]), ("point", *row[1:]), (*row[:2], None, *row[3:])],
        "kind string, state string, implement_width_m double, x0 double, y0 double, x1 double, y1 double, frac_start double, frac_end double",
    )
    got = telemetry.swath_rows(rows).collect()
    assert all(r.length_m == pytest.approx(50) for r in got)
    assert got[0].area_m2 == pytest.approx(50 * 10 + math.pi * 25) and [r.area_m2 for r in got[1:]] == [None] * 3


def test_ndvi_features_are_drawn_on_their_field(spark, fields):
    rows = spark.createDataFrame(
        [(1, *A, "s", dt.date(2026, 1, 2), 0.5, None, 10.0), (2, "u", "f", "z", "9", "s", dt.date(2026, 1, 2), 0.5, 0.1, None)],
        f"rn long, {KEY}, source string, day date, mean double, stddev double, change double",
    )
    known, unknown = agronomy.ndvi_features(rows, fields).orderBy("rn").collect()
    feature = json.loads(known.feature)
    assert feature["geometry"]["coordinates"] == [[[p.x, p.y] for p in square(0.0, 0.0, 0.01)]]
    assert feature["properties"] == {"unit": "u", "farm": "f", "zone": "z", "field": "1", "source": "s", "day": "2026-01-02", "mean": 0.5, "change": 10.0}
    assert unknown.field_id is None and "coordinates" not in json.loads(unknown.feature).get("geometry", {})

"""Relate, clip and nearby on small fields with closed-form answers.

Fields lie near the equator: A is the square (0,0)-(0.001,0.001), B its
neighbour sharing the border x = 0.001, and C a square with a square hole.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from furrow.operators import telemetry as ops


def square(x0, y0, x1, y1):
    return [Row(x=x0, y=y0), Row(x=x1, y=y0), Row(x=x1, y=y1), Row(x=x0, y=y1), Row(x=x0, y=y0)]


@pytest.fixture(scope="module")
def fields(spark):
    rows = [
        (1, 1, "u", "f", "z", "A", [square(0.0, 0.0, 0.001, 0.001)]),
        (2, 1, "u", "f", "z", "B", [square(0.001, 0.0, 0.002, 0.001)]),
        (3, 1, "u", "f", "z", "C", [square(0.0, 0.002, 0.001, 0.003), square(0.0004, 0.0024, 0.0006, 0.0026)]),
    ]
    return spark.createDataFrame(
        rows, "field_id long, tenant_id long, unit string, farm string, zone string, field string, "
        "rings array<array<struct<x:double,y:double>>>",
    )


SEGMENTS = [
    (10, 1, 0.0002, 0.0002, 0.0008, 0.0007),  # inside A
    (11, 1, 0.0005, 0.0004, 0.0015, 0.0006),  # A to B across the shared border
    (12, 1, 0.003, 0.003, 0.0035, 0.0032),  # outside every field
    (13, 1, -0.0005, 0.0003, 0.0, 0.0005),  # ends on A's border
    (14, 1, 0.0003, 0.0003, 0.0003, 0.0006),  # meridian move: drawn as the point (0.0003, 0.0006)
    (15, 1, 0.0005, 0.0005, 5.0, 5.0),  # stray end far away: box too large for the fine grid
    (16, 2, 0.0002, 0.0002, 0.0008, 0.0007),  # another tenant, no fields
    (17, 1, 0.0001, 0.0025, 0.0009, 0.00251),  # through C's hole
    (18, 1, -5.0 / 111320, 0.0002, -4.9 / 111320, 0.0008),  # about 5 m west of A
    (19, 1, -15.0 / 111320, 0.0002, -14.9 / 111320, 0.0008),  # about 15 m west of A
]


@pytest.fixture(scope="module")
def drawn(spark):
    df = spark.createDataFrame(SEGMENTS, "segment_id long, tenant_id long, start_lon double, start_lat double, end_lon double, end_lat double")
    return ops.draw(df)


def test_relate(drawn, fields):
    got = {(r.segment_id, r.field_id): r.relation for r in ops.relate(drawn, fields).collect()}
    assert got[(10, 1)] == "inside"
    assert got[(11, 1)] == "overlap" and got[(11, 2)] == "overlap"
    assert got[(12, None)] is None
    assert got[(13, 1)] == "touch"
    assert got[(14, 1)] == "inside"
    assert got[(15, 1)] == "overlap"
    assert got[(16, None)] is None
    assert got[(17, 3)] == "overlap"
    assert got[(18, None)] is None and got[(19, None)] is None
    assert len(got) == 12


def test_clip_intervals_cover_each_line(drawn, fields):
    rows = ops.clip(drawn, fields).collect()
    by_seg: dict[int, list] = {}
    for r in rows:
        by_seg.setdefault(r.segment_id, []).append(r)
    for seg, parts in by_seg.items():
        parts.sort(key=lambda r: r.part_no)
        assert [r.part_no for r in parts] == list(range(1, len(parts) + 1))
        if seg != 14:
            assert math.isclose(sum(r.frac_end - r.frac_start for r in parts), 1.0, abs_tol=1e-9)
    a, b = sorted(by_seg[11], key=lambda r: r.part_no)
    assert (a.field_id, b.field_id) == (1, 2)
    assert math.isclose(a.frac_end, 0.5, abs_tol=1e-9) and math.isclose(b.frac_start, 0.5, abs_tol=1e-9)
    hole = sorted(by_seg[17], key=lambda r: r.part_no)
    assert [r.field_id for r in hole] == [3, None, 3]
    assert math.isclose(hole[1].frac_start, 0.375, abs_tol=1e-6) and math.isclose(hole[1].frac_end, 0.625, abs_tol=1e-6)
    (point,) = by_seg[14]
    assert (point.field_id, point.frac_start, point.frac_end) == (1, 0.0, 0.0)
    (touch,) = by_seg[13]
    assert touch.field_id is None and (touch.frac_start, touch.frac_end) == (0.0, 1.0)
    stray = sorted(by_seg[15], key=lambda r: r.part_no)
    assert [r.field_id for r in stray] == [1, None]


def test_nearby_distances(drawn, fields):
    got = {(r.segment_id, r.field_id): r.distance_m for r in ops.nearby(drawn, fields).collect()}
    assert got[(10, 1)] == 0.0
    assert math.isclose(got[(18, 1)], 4.9, abs_tol=0.05)
    assert (19, 1) not in got
    assert (12, 1) not in got and (16, 1) not in got


def test_nearby_at_high_latitude(spark):
    schema = "field_id long, tenant_id long, unit string, farm string, zone string, field string, rings array<array<struct<x:double,y:double>>>"
    north = spark.createDataFrame([(1, 1, "u", "f", "z", "N", [square(10.0, 85.0, 10.001, 85.001)])], schema)
    west = 10.0 - 8.0 / (111320 * math.cos(math.radians(85.0002)))
    rows = [(1, 1, west, 85.0002, west, 85.0008), (2, 1, west - 0.0005, 85.0002, west - 0.0005, 85.0008)]
    drawn = ops.draw(spark.createDataFrame(rows, "segment_id long, tenant_id long, start_lon double, start_lat double, end_lon double, end_lat double"))
    got = {r.segment_id: r.distance_m for r in ops.nearby(drawn, north).collect()}
    assert set(got) == {1} and math.isclose(got[1], 8.0, abs_tol=0.05)


def test_segments_that_end_on_a_slanted_border_touch(spark):
    # A triangle far from the origin; no point of its slanted side can be written exactly.
    a, b, c = (-49.7213, -21.4307), (-49.7121, -21.4239), (-49.7213, -21.4239)
    ring = [Row(x=x, y=y) for x, y in (a, b, c, a)]
    field = spark.createDataFrame(
        [(1, 1, "u", "f", "z", "T", [ring])],
        "field_id long, tenant_id long, unit string, farm string, zone string, field string, rings array<array<struct<x:double,y:double>>>",
    )
    rows = []
    for i in range(1, 40):
        x, y = a[0] + (b[0] - a[0]) * i / 40, a[1] + (b[1] - a[1]) * i / 40
        rows.append((i, 1, "line", x + 0.001, y - 0.002, x, y))
        # A centimetre short of the border.
        rows.append((100 + i, 1, "line", x + 0.001, y - 0.002, x + 1e-7, y - 1e-7))
    drawn = spark.createDataFrame(rows, "segment_id long, tenant_id long, kind string, x0 double, y0 double, x1 double, y1 double")
    got = {r.segment_id: r.relation for r in ops.relate(drawn, field).collect()}
    assert {got[i] for i in range(1, 40)} == {"touch"}
    assert {got[100 + i] for i in range(1, 40)} == {None}

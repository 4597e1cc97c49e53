"""Union areas by scan strips against closed forms: capsules, repeats, growth and field remainder."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from furrow.operators import coverage as cov

M_LON = 111320.0
M_LAT = 110540.0


@pytest.fixture(scope="module")
def frames(spark):
    # A 200 m x 100 m field at the equator (lat_ref 0), made up for the test.
    w, h = 200.0 / M_LON, 100.0 / M_LAT
    ring = [Row(x=0.0, y=0.0), Row(x=w, y=0.0), Row(x=w, y=h), Row(x=0.0, y=h), Row(x=0.0, y=0.0)]
    fields = spark.createDataFrame(
        [(1, 1, [ring])], "field_id long, tenant_id long, rings array<array<struct<x:double,y:double>>>"
    )
    return cov.field_frames(fields)


def swath(event_id, x0_m, y0_m, x1_m, y1_m, width):
    return (event_id, 1, x0_m / M_LON, y0_m / M_LAT, x1_m / M_LON, y1_m / M_LAT, width)


@pytest.fixture(scope="module")
def swaths(spark):
    rows = [
        swath(1, 20.0, 50.0, 120.0, 50.0, 10.0),  # one 100 m pass, 10 m wide
        swath(2, 20.0, 50.0, 120.0, 50.0, 10.0),  # the same pass twice
        swath(2, 20.0, 50.0, 120.0, 50.0, 10.0),
        swath(3, 20.0, 20.0, 100.0, 80.0, 6.0),  # a diagonal pass
        swath(4, 0.0, 25.0, 200.0, 25.0, 50.0),  # covers the lower half of the field and spills out
    ]
    return spark.createDataFrame(
        rows, "event_id long, field_id long, px0 double, py0 double, px1 double, py1 double, implement_width_m double"
    )


def areas(df, col="area_m2"):
    return {r.event_id: r[col] for r in df.collect()}


def test_field_area(frames):
    (row,) = frames.collect()
    assert math.isclose(row.field_area_m2, 20000.0, rel_tol=1e-9)


def test_union_matches_capsule_area(swaths, frames):
    got = areas(cov.union_area(swaths, frames))
    capsule = 100.0 * 10.0 + math.pi * 25.0
    assert math.isclose(got[1], capsule, rel_tol=0.01)
    assert math.isclose(got[2], capsule, rel_tol=0.01)
    assert math.isclose(got[3], 100.0 * 6.0 + math.pi * 9.0, rel_tol=0.01)


def test_worked_area_grows_radius(swaths, frames):
    got = areas(cov.union_area(swaths, frames, grow_m=2.0))
    assert math.isclose(got[1], 100.0 * 14.0 + math.pi * 49.0, rel_tol=0.01)


def test_missed_area_is_field_minus_cover(spark, swaths, frames):
    events = spark.createDataFrame([(1, 1), (4, 1), (9, 1)], "event_id long, field_id long")
    got = areas(cov.missed_area(swaths, events, frames), "missed_area_m2")
    assert math.isclose(got[1], 20000.0 - (1000.0 + math.pi * 25.0), rel_tol=0.01)
    assert math.isclose(got[4], 10000.0, rel_tol=0.01)
    assert got[9] == pytest.approx(20000.0)


def test_overlap_area(spark, swaths, frames):
    got = {r.event_id: (r.overlap_area_m2, r.covered_area_m2) for r in cov.overlap_area(swaths, frames).collect()}
    capsule = 100.0 * 10.0 + math.pi * 25.0
    assert got[1][0] == pytest.approx(0.0, abs=1e-6)
    # The same pass twice is covered twice everywhere.
    assert math.isclose(got[2][0], capsule, rel_tol=0.01) and math.isclose(got[2][1], capsule, rel_tol=0.01)


def test_overlap_of_crossing_passes(spark, frames):
    # Two 10 m passes crossing at right angles overlap in a 10 m x 10 m square.
    rows = [swath(5, 50.0, 50.0, 150.0, 50.0, 10.0), swath(5, 100.0, 0.0, 100.0, 100.0, 10.0)]
    df = spark.createDataFrame(
        rows, "event_id long, field_id long, px0 double, py0 double, px1 double, py1 double, implement_width_m double"
    )
    (r,) = cov.overlap_area(df, frames).collect()
    assert math.isclose(r.overlap_area_m2, 100.0, rel_tol=0.05)

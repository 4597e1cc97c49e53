"""Daily accounts of machines and fields, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from furrow.operators import daily

UTC = dt.timezone.utc


def at(minute: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, 8, tzinfo=UTC) + dt.timedelta(minutes=minute)


def test_machine_times_count_overlaps_once(spark):
    rows = [
        # Work from 0 to 10 and 5 to 70, the second inside two hours; travel within it; a gap; two stops.
        (1, "m", "E", None, at(0), at(10)),
        (1, "m", "E", None, at(5), at(70)),
        (1, "m", "E", None, at(65), at(68)),
        (1, "m", "D", None, at(60), at(80)),
        (1, "m", "P", 7, at(100), at(110)),
        (1, "m", "P", 7, at(100), at(110)),
        (1, "m", "P", 3, at(105), at(115)),
        (1, "m", "P", None, at(115), at(150)),
        (1, "m", None, 9, at(150), at(151)),
        # One moment only, without a reason.
        (1, "m", "P", None, at(0, 2), at(0, 2)),
    ]
    schema = "tenant_id long, machine_id string, state string, stop_reason_id long, start_ts timestamp, end_ts timestamp"
    got = {r.day.day: r for r in daily.machine_times(spark.createDataFrame(rows, schema)).collect()}
    first, second = got[1], got[2]
    assert (first.work_s, first.travel_s, first.stop_s) == (70 * 60, 20 * 60, 50 * 60)
    assert first.silent_s == 20 * 60
    assert first.main_stop == 3
    assert (second.work_s, second.stop_s, second.silent_s, second.main_stop) == (0, 0, 0, None)


def test_machine_coverage_counts_area_once(spark):
    east = 100 / (111320 * math.cos(math.radians(-20.0)))
    line = ("m", "line", "E", at(0), 10.0, -50.0, -20.0, -50.0 + east, -20.0 + 1e-9)
    rows = [(1, *line), (1, *line), (1, "m", "line", "D", *line[3:]), (1, "n", "line", "E", at(0), 0.0, *line[5:])]
    schema = "tenant_id long, machine_id string, kind string, state string, start_ts timestamp, implement_width_m double, x0 double, y0 double, x1 double, y1 double"
    [row] = daily.machine_coverage(spark.createDataFrame(rows, schema)).collect()
    assert row.machine_id == "m"
    assert row.covered_m2 == pytest.approx(100 * 10 + math.pi * 25, rel=0.02)


def test_field_days_take_the_best_source_of_each_day(spark):
    key = "unit string, farm string, zone string, field string"
    a, b = ("u", "f", "z", "1"), ("u", "f", "z", "2")
    frame = spark.createDataFrame
    feeds = {
        # An early clear image, a cloudy one, and two on one day.
        "ndvi": frame(
            [(*a, at(0, 1), 5.0, 0.4), (*a, at(0, 3), 90.0, 0.1), (*a, at(0, 4), 0.0, 0.5), (*a, at(9, 4), 20.0, 0.7), (*a, at(0, 5), 0.0, None)],
            f"{key}, ts timestamp, cloud_pct double, mean double",
        ),
        "weather": frame([(*a, at(0, 3), 20.0, None), (*a, at(60, 3), 30.0, 50.0)], f"{key}, ts timestamp, temperature double, humidity double"),
        "soil": frame([(*a, at(0, 3), 0.25)], f"{key}, ts timestamp, moisture double"),
        "uv": frame([(*b, at(0, 3), 9.0)], f"{key}, ts timestamp, uv_index double"),
        "precipitation": frame([(*a, at(0, 3), 1.0), (*a, at(9, 3), 2.0), (*a, at(0, 4), 5.0)], f"{key}, ts timestamp, rain_total double"),
    }
    rain = frame([("f", "z", "1", dt.date(2026, 3, 4), 7.5), ("f", "z", "1", dt.date(2026, 3, 3), None)], "farm string, zone string, field string, day date, gauge_rain_mm double")
    work = frame([(*a, 12, dt.date(2026, 3, 3)), (*a, 4, dt.date(2026, 3, 3)), (*a, 4, dt.date(2026, 3, 3))], f"{key}, operation_id long, day date")
    fields = frame([a, a, b], key)
    out = daily.field_days(fields, rain, feeds, work, dt.date(2026, 3, 2), dt.date(2026, 3, 5), 20).collect()
    got = {(r.field, r.day.day): r for r in out}
    assert len(out) == 8
    names = ["rain_mm", "rain_source", "temperature", "humidity", "moisture", "uv_index", "operations"]
    assert [got["1", 3][n] for n in names] == [3.0, "satellite", 25.0, 50.0, 0.25, None, [4, 12]]
    assert (got["1", 4].rain_mm, got["1", 4].rain_source) == (7.5, "gauge")
    assert [(got["1", d].ndvi, got["1", d].ndvi_day.day) for d in (2, 3)] == [(0.4, 1), (0.4, 1)]
    assert [(got["1", d].ndvi, got["1", d].ndvi_day.day) for d in (4, 5)] == [(pytest.approx(0.6), 4)] * 2
    assert [got["2", 3][n] for n in names] == [None, None, None, None, None, 9.0, []]
    assert got["2", 5].ndvi is None and got["2", 5].ndvi_day is None

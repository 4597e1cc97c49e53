"""Jobs that are run again, and the small rules of gaps, null values and drained rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import events, gauges
from furrow.plans import feeds
from furrow.plans import gauges as gauge_plan
from furrow.session import new_store
from furrow.sources.tables import read_table


def test_a_merge_drains_only_its_own_feed(spark, sf0001):
    staged, polygons = feeds._inputs(spark, sf0001)
    left = feeds.drain_after_merge(spark, staged, polygons, new_store(spark, "test"), "uv")
    others = staged.where("feed != 'uv'").select("staging_id")
    assert others.exceptAll(left.select("staging_id")).isEmpty()
    assert left.where("feed = 'uv' and reason is null").isEmpty()


def test_gap_is_compared_below_the_second(spark):
    start = dt.datetime(2026, 1, 1, 10, 0, 0)
    late = start + dt.timedelta(days=30)
    key = (1, 7, 3)
    rows = [(*key, start - dt.timedelta(hours=1), start + dt.timedelta(microseconds=700_000)), (*key, late, late + dt.timedelta(hours=1))]
    names = [*events.EVENT_KEY, "start_ts", "end_ts"]
    assert events.sessions(spark.createDataFrame(rows, names)).count() == 1
    rows[0] = (*key, start - dt.timedelta(hours=1), start)
    assert events.sessions(spark.createDataFrame(rows, names)).count() == 2


def test_null_predecessor_does_not_count_as_zero(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(i, "g", day + dt.timedelta(hours=i), c, day + dt.timedelta(hours=i)) for i, c in enumerate([5, None, 9, 11])]
    readings = spark.createDataFrame(rows, "reading_id long, device_id string, ts timestamp, counter int, received_at timestamp")
    state = gauges.seed_state(readings, day + dt.timedelta(hours=3)).first()
    assert (state.held, state.last_raw) == (5, 0)


def test_gauge_tables_do_not_depend_on_the_split_into_runs(spark, sf0001):
    raw = gauge_plan.readings(spark, sf0001)
    devices, fields = read_table(spark, sf0001, "gauge_devices"), read_table(spark, sf0001, "field_polygons")
    early = raw.where(F.col("received_at") < F.lit(dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)))
    tables = []
    for runs in ([raw], [early, raw, early]):
        store = new_store(spark, "test")
        for part in runs:
            gauge_plan.run_gauge_job(spark, part, devices, fields, store)
        state = spark.read.parquet(f"{store}/gauge_state/run={len(runs)}").drop("since_run")
        found = gauge_plan.current_readings(spark, store), gauge_plan.current_hourly(spark, store), gauge_plan.current_errors(spark, store), state
        tables.append(found)
    for once, split in zip(*tables):
        assert once.count() == split.count()
        assert once.exceptAll(split.select(*once.columns)).isEmpty()


def test_seeded_state_is_held_against_the_first_reading(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(i, "g", day + dt.timedelta(hours=i), c) for i, c in enumerate([7, 12])]
    readings = spark.createDataFrame(rows, "reading_id long, device_id string, ts timestamp, counter int")
    state = spark.createDataFrame([("g", 10, 5, False)], "device_id string, held int, last_raw int, faulty boolean")
    got = gauges.fold_counters(readings, state).orderBy("ts").collect()
    assert [(r.counter, r.faulty, r.prev_counter) for r in got] == [(10, True, 10), (10, False, 10)]


def test_unlocated_piece_takes_the_latest_event_then_the_highest_id(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    found = [(1, 1, 10, 5, at(1), at(9)), (2, 1, 11, 5, at(3), at(9)), (3, 1, 12, 5, at(3), at(8)), (4, 1, 13, 5, at(4, 12), at(9)), (5, 2, 14, 5, at(4), at(9))]
    stored = spark.createDataFrame(found, "event_id long, tenant_id long, field_id long, event_operation_id long, start_ts timestamp, end_ts timestamp")
    rows = [(1, 0, 1, None, 5, at(4), at(4, 1)), (2, 0, 1, None, 5, at(8, 23), at(9)), (3, 0, 1, None, 5, at(9), at(9, 1)), (4, 0, 1, 10, 5, at(4), at(4, 1))]
    pieces = spark.createDataFrame(rows, "segment_id long, part_no int, tenant_id long, field_id long, event_operation_id long, start_ts timestamp, end_ts timestamp")
    assert {r.segment_id: r.event_id for r in events.assign_events(pieces, stored).collect()} == {1: 3, 2: 4, 3: None, 4: 1}

"""Gauge rules on hand-made readings, and the replay law on the smallest sample tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import gauges as ops
from furrow.plans import gauges as plan
from furrow.session import new_store

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def readings(spark, device, counters, start_id=1, hours_apart=1):
    rows = [(start_id + i, device, T0 + dt.timedelta(hours=i * hours_apart), c) for i, c in enumerate(counters)]
    return spark.createDataFrame(rows, "reading_id long, device_id string, ts timestamp, counter int")


def repaired(spark, counters):
    out = ops.tips_from(ops.fold_counters(readings(spark, "G1", counters))).orderBy("ts").collect()
    return [r.counter for r in out], [r.tips for r in out], [r.rejected for r in out]


def test_drop_is_held_until_recovery(spark):
    counters, tips, _ = repaired(spark, [10, 12, 5, 6, 13, 14])
    # 5 is a drop: 12 is held; 6 climbs from 5, so the old 12 is still output and 6 becomes good.
    assert counters == [10, 12, 12, 12, 13, 14]
    assert tips == [0, 2, 0, 0, 1, 1]


def test_rollover_and_rejected_drop(spark):
    # The wrap to 4 is held as a fault; once it climbs, the repaired counter falls back past 65535.
    counters, tips, rejected = repaired(spark, [65530, 4, 5, 6])
    assert counters == [65530, 65530, 65530, 6]
    assert tips == [0, 0, 0, 12] and rejected == [False] * 4
    # The same fall from 30000 would be 35542 tips, too many for a wrap: rejected with 0 tips.
    counters, tips, rejected = repaired(spark, [30000, 4, 5, 6])
    assert tips == [0, 0, 0, 0] and rejected == [False, False, False, True]


def test_day_chunks_carry_state(spark):
    # Readings 7 hours apart cross several days; the fold must carry state across them.
    df = readings(spark, "G2", [1, 3, 2, 2, 4, 9, 9, 10], hours_apart=7)
    out = [r.counter for r in ops.fold_counters(df).orderBy("ts").collect()]
    assert out == [1, 3, 3, 3, 3, 9, 9, 10]


def test_calibration(spark):
    tips = spark.createDataFrame([(1, "G1", 10), (2, "G1", 0), (3, "G9", 5)], "reading_id long, device_id string, tips int")
    factors = spark.createDataFrame([("G1", 0.25)], "device_id string, factor double")
    got = {r.reading_id: (r.rain_mm, r.reason) for r in ops.calibrate(tips, factors).collect()}
    assert got[1] == (2.81, None)
    assert got[2] == (0.0, None)
    assert got[3] == (0.0, "no_factor")


def test_replay_equals_full_run(spark, sf0001):
    raw = plan.readings(spark, sf0001)
    devices = spark.read.parquet(f"{sf0001}/gauge_devices.parquet")
    fields = spark.read.parquet(f"{sf0001}/field_polygons.parquet")
    store = new_store(spark, "test_replay")
    first = raw.where(F.col("received_at") < F.lit(plan.FIRST_RUN_RECEIVED_BEFORE))
    plan.run_gauge_job(spark, first, devices, fields, store)
    late = raw.where(F.col("received_at") >= F.lit(plan.FIRST_RUN_RECEIVED_BEFORE)).select("device_id").distinct()
    after = plan.replay(spark, raw, devices, fields, store, late, plan.REPLAY_SINCE_LOCAL)
    full, _ = plan.process(raw, devices, fields)
    start = dt.datetime(2026, 4, 1)
    cols = ["reading_id", "counter", "tips", "rejected", "rain_mm"]
    scope = F.col("local_ts") >= F.lit(start).cast("timestamp_ntz")
    chosen = [r.device_id for r in late.collect()]
    want = full.where(scope & F.col("device_id").isin(chosen)).select(*cols)
    got = after.where(scope & F.col("device_id").isin(chosen)).select(*cols)
    assert sorted(got.collect()) == sorted(want.collect())
    old = spark.read.parquet(f"{store}/gauge_readings_curated")
    untouched = old.where(~F.col("device_id").isin(chosen)).select(*cols)
    assert sorted(after.where(~F.col("device_id").isin(chosen)).select(*cols).collect()) == sorted(untouched.collect())

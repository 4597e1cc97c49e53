"""Streams over small made-up feeds: what they keep, and what they leave unread."""

from __future__ import annotations

import datetime as dt
import shutil

from furrow.operators import events as ev_ops
from furrow.operators import gauges as ops
from furrow.session import new_store
from furrow.streaming import gauges as stream

UTC = dt.timezone.utc
PIECES = "tenant_id long, field_id long, event_operation_id long, start_ts timestamp, end_ts timestamp"


def day(n: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_session_windows_give_the_events_of_a_stream(spark):
    root = new_store(spark, "test")
    waves = [
        # The second piece is long and keeps the event open; 30 days after its end a new event begins.
        [(1, 1, 1, day(0), day(1)), (1, 1, 1, day(2), day(20)), (1, 1, None, day(2), day(3)), (2, 1, 1, day(5), day(5))],
        [(1, 1, 1, day(45), day(46)), (1, 1, 1, day(76), day(77)), (2, 1, 1, day(34.9), day(35))],
        # Only moves the watermark on.
        [(9, 9, 9, day(400), day(400))],
    ]
    for rows in waves:
        spark.createDataFrame(rows, PIECES).coalesce(1).write.mode("append").parquet(f"{root}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{root}/pieces")
    want = {tuple(r) for r in ev_ops.sessions(pieces).collect() if r.tenant_id != 9}
    assert {r[-1] for r in want} == {3, 1, 2}
    assert {tuple(r) for r in ev_ops.windowed_sessions(pieces, "60 days").collect() if r.tenant_id != 9} == want

    source = spark.readStream.schema(PIECES).option("maxFilesPerTrigger", 1).parquet(f"{root}/pieces")
    query = ev_ops.windowed_sessions(source, "60 days").writeStream.format("parquet").option("path", f"{root}/events")
    query.option("checkpointLocation", f"{root}/marks").trigger(availableNow=True).start().awaitTermination()
    assert {tuple(r) for r in spark.read.parquet(f"{root}/events").collect()} == want


def test_rain_of_on_time_readings_needs_no_history(spark, sf0001):
    root = new_store(spark, "test")
    devices = spark.read.parquet(f"{sf0001}/gauge_devices.parquet")
    readings = spark.read.parquet(f"{sf0001}/gauge_readings.parquet").dropDuplicates(["reading_id"])
    cut = dt.datetime(2026, 3, 1, tzinfo=UTC)
    stream.rain_batch(spark, readings.where(readings.ts < cut), devices, root, 0)
    # The second batch runs in a folder that holds the first one's state and none of its readings.
    shutil.copytree(f"{root}/state", f"{root}/next/state")
    stream.rain_batch(spark, readings.where(readings.ts >= cut), devices, f"{root}/next", 1)
    whole = ops.calibrate(ops.tips_from(ops.fold_counters(readings)), ops.rain_factor(devices))
    columns = ["reading_id", "counter", "tips", "rejected", "rain_mm"]
    got = stream.current_rain(spark, root).select(*columns).unionByName(stream.current_rain(spark, f"{root}/next").select(*columns))
    assert got.count() == whole.count() and got.exceptAll(whole.select(*columns)).isEmpty()

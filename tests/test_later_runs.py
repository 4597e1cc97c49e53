"""Jobs that go on from stored tables: withdrawals, refreshed maps, take-overs, monthly loads, translated orders."""

from __future__ import annotations

import datetime as dt
from furrow.plans import gauges
from furrow.session import new_store
from furrow.sources.sinks import replace_partitions, write_table

UTC = dt.timezone.utc


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_gauges_taken_over_in_mid_history(spark):
    start = dt.datetime(2026, 4, 30, 21, tzinfo=UTC)
    rows = [(i, "g", start + dt.timedelta(hours=i), c, start + dt.timedelta(hours=i)) for i, c in enumerate([100, 105, 0, 0, 106, 108])]
    raw = spark.createDataFrame(rows, "reading_id long, device_id string, ts timestamp, counter int, received_at timestamp")
    devices = spark.createDataFrame([("g", 0.2)], "device_id string, rain_factor double")
    out = gauges.take_over(spark, raw, devices, new_store(spark, "test"), dt.datetime(2026, 5, 1, tzinfo=UTC))
    found = [(r.counter, r.tips, r.rain_mm) for r in out.orderBy("reading_id").collect()]
    assert found == [(105, 0, 0.0), (105, 0, 0.0), (108, 3, 0.75)]


def test_replaced_partitions_leave_the_others(spark):
    path = f"{new_store(spark, 'test')}/table"
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id long, part int")
    write_table(rows, path, ["part"])
    for _ in range(2):
        replace_partitions(spark, spark.createDataFrame([(9, 2)], rows.schema), path, "part", [2, 3])
    assert sorted(map(tuple, spark.read.parquet(path).where("id is not null").collect())) == [(1, 1), (9, 2)]

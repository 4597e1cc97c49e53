"""Operational reports and feeds on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from furrow.operators import admin

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_run_history_does_not_wrap_hours(spark):
    runs = spark.createDataFrame(
        [(1, "a", T0, T0 + dt.timedelta(hours=30, minutes=5, seconds=7)), (2, "a", T0 + dt.timedelta(days=2), None)],
        "run_id long, job string, started_at timestamp, finished_at timestamp",
    )
    now = T0 + dt.timedelta(days=2, seconds=59)
    got = admin.run_history(runs, now).collect()
    assert [r.run_id for r in got] == [2, 1]
    assert got[0].elapsed == "00:00:59" and got[0].running
    assert got[1].elapsed == "30:05:07"


def test_running_counts(spark):
    runs = spark.createDataFrame(
        [(1, "a", T0, None), (2, "a", T0, None), (3, "b", T0, T0)], "run_id long, job string, started_at timestamp, finished_at timestamp"
    )
    limits = spark.createDataFrame([("a", 2, False), ("b", 1, False), ("c", 1, True)], "job string, max_running int, blocked boolean")
    got = {r.job: (r.running, r.can_start) for r in admin.running_counts(runs, limits).collect()}
    assert got == {"a": (2, False), "b": (0, True), "c": (0, False)}


def test_register_tenants_keeps_known_ids(spark):
    registry = spark.createDataFrame([(4, "B")], "tenant_id long, owner string")
    owners = spark.createDataFrame([("C",), ("A",), ("B",), ("A",), (None,)], "owner string")
    got = {r.owner: r.tenant_id for r in admin.register_tenants(registry, owners).collect()}
    assert got == {"B": 4, "A": 5, "C": 6}


def test_flatten_changes_keeps_every_row(spark):
    schema = (
        "notification_id long, event_type int, "
        "queries array<struct<query_id:long, tables:array<struct<table_name:string, operation:int, rows:array<long>>>>>"
    )
    rows = [
        (1, 7, [(10, [("t1", 2, [100, 101]), ("t2", 3, [200])])]),
        (2, 6, None),
    ]
    events, queries, tables, changed = admin.flatten_changes(spark.createDataFrame(rows, schema))
    assert events.count() == 2 and queries.count() == 1 and tables.count() == 2
    assert sorted(r.row_id for r in changed.collect()) == [100, 101]


def test_tile_stats_flatten(spark):
    # A tile statistics document as a tile tool would write it, made up for the test.
    stats = {"tilestats": {"layers": [{"layer": "map", "attributes": [
        {"attribute": "speed", "count": 3, "type": "number", "min": 1.5, "max": 9.0, "values": []},
        {"attribute": "state", "count": 2, "type": "string", "values": ['"E"', '"D"']},
    ]}]}}
    maps = spark.createDataFrame([(1, json.dumps({"json": json.dumps(stats)}))], "map_id long, document string")
    attributes, values = admin.flatten_tile_stats(maps)
    got = {r.attribute: (r.type, r.distinct_values, r.min_value, r.max_value) for r in attributes.collect()}
    assert got == {"speed": ("number", 3, 1.5, 9.0), "state": ("string", 2, None, None)}
    assert [(r.position, r.value) for r in values.orderBy("position").collect()] == [(1, "E"), (2, "D")]

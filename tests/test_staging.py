"""Staging shape round trip, segment reload and cascading deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.functions.timefmt import parse_text_ts
from furrow.plans import telemetry as tel
from furrow.sources.staging import stage_rows

T0 = dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc)


def test_stage_rows_round_trip(spark):
    df = spark.createDataFrame([(1, T0, 2.75, "a"), (2, None, None, None)], "id long, ts timestamp, rain double, note string")
    staged = stage_rows(df, T0, first_id=100)
    assert staged.columns == ["staging_id", "id", "ts", "rain", "note", "script_version", "processed", "created_at"]
    rows = {r.id: r for r in staged.collect()}
    assert rows[1].ts == "2026-02-28 23:59:59" and rows[1].rain == 2.75 and rows[2].ts is None
    assert len({r.staging_id for r in rows.values()}) == 2 and min(r.staging_id for r in rows.values()) >= 100
    back = staged.select("id", parse_text_ts("ts").alias("ts")).collect()
    assert {r.id: r.ts for r in back} == {1: T0.replace(tzinfo=None), 2: None}


def test_reload_and_cascade(spark, sf0001):
    valid, _ = tel.curated_segments(spark, sf0001)
    # Segments a source reported as changed: those updated after creation, plus an unknown id.
    changed = F.col("updated_at") > F.col("created_at")
    ids = valid.where(changed).select("segment_id").union(spark.createDataFrame([(-1,)], "segment_id long"))
    reloaded = tel.reload_segments(valid, ids)
    assert reloaded.count() == valid.where(changed).count()
    kept = tel.cascade_delete(ids, valid, ["segment_id"])
    assert kept.count() + reloaded.count() == valid.count()

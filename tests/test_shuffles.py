"""Rows of the large tables travel between tasks no more often than a job needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow.operators import events as ev_ops
from furrow.operators import gauges as gauge_ops
from furrow.operators import telemetry as ops
from furrow.plans import gauges
from furrow.plans import telemetry as tel
from furrow.sources.tables import read_table


def shuffles(df) -> int:
    """Exchanges of the plan, those that send a whole small table aside."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange ") - plan.count("BroadcastExchange ")


def test_segments_are_located_where_replays_were_dropped(spark, sf0001):
    valid, _ = tel.curated_segments(spark, sf0001)
    located = tel.piece_rows(ops.draw(valid), read_table(spark, sf0001, "field_polygons"))
    assert shuffles(located) == shuffles(valid) == 1


def test_copies_are_sought_among_the_rows_of_a_share_of_the_keys(spark, sf0001):
    for rows in (tel.curated_segments(spark, sf0001)[0], gauges.readings(spark, sf0001)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        # Below the exchange a task has all rows of a file's split, which it must not sort.
        assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange ") :]


def test_readings_are_dealt_out_by_day_once_for_each_use(spark):
    start = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 3600)
    rows = spark.range(100).select(F.col("id").alias("reading_id"), F.lit("G1").alias("device_id"), start.alias("ts"), F.lit(5).alias("counter"))
    # The readings themselves, the readings as the states of their days, and those states by device.
    assert shuffles(gauge_ops.fold_counters(rows)) <= 4


def test_new_pieces_travel_once(spark, sf0001):
    pieces = tel.pieces_table(spark, sf0001).select(*tel.PIECE_COLUMNS, *tel.PIECE_EXTRA)
    stored, again = pieces.where("segment_id % 3 = 0"), pieces.withColumn("segment_id", F.col("segment_id") + 10**9)
    new = tel.insert_new_pieces(stored, pieces.unionByName(again))
    assert shuffles(new) == 1
    # Of two segments with the same pieces the lower one counts, and what is stored is not stored again.
    assert sorted(new.collect(), key=str) == sorted(pieces.where("segment_id % 3 != 0").collect(), key=str)


def test_pieces_stay_where_they_are_when_events_are_chosen(spark, sf0001):
    pieces = tel.pieces_table(spark, sf0001)
    events = ev_ops.sessions(pieces).withColumn("event_id", F.xxhash64(*ev_ops.EVENT_KEY, "start_ts"))
    assert shuffles(ev_ops.assign_events(pieces, events)) == 0

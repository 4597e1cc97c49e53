"""Field event sessions: the 30-day rule, nested pieces, incremental upkeep equal to a full rebuild."""

from __future__ import annotations

import datetime as dt

from furrow.operators import events as ev_ops
from furrow.plans import telemetry as tel
from furrow.session import new_store

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def pieces(spark, rows):
    return spark.createDataFrame(
        [(1, 7, 3, s, e) for s, e in rows], "tenant_id long, field_id long, event_operation_id long, start_ts timestamp, end_ts timestamp"
    )


def test_exactly_thirty_days_splits(spark):
    got = ev_ops.sessions(pieces(spark, [(day(0), day(1)), (day(31), day(32))])).collect()
    assert len(got) == 2


def test_one_second_less_joins(spark):
    later = day(31) - dt.timedelta(seconds=1)
    got = ev_ops.sessions(pieces(spark, [(day(0), day(1)), (later, day(33))])).collect()
    assert len(got) == 1 and got[0].pieces == 2


def test_nested_piece_does_not_end_event(spark):
    # A long piece with a short one inside it; the third starts 20 days after the long one ends.
    got = ev_ops.sessions(pieces(spark, [(day(0), day(40)), (day(1), day(2)), (day(60), day(61))])).collect()
    assert len(got) == 1 and got[0].end_ts == day(61).replace(tzinfo=None)


def test_storing_pieces_twice_adds_nothing(spark, sf0001):
    store = new_store(spark, "test_pieces_twice")
    first = tel.pieces_table(spark, sf0001, store).count()
    again = tel.pieces_table(spark, sf0001, store)
    assert again.count() == first
    key = ["segment_id", "part_no"]
    assert again.select(*key).distinct().count() == first

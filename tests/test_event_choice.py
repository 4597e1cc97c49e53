"""The event of every piece, where many events contain it."""

from __future__ import annotations

import datetime as dt

from furrow.operators.events import assign_events


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_latest_containing_event_without_a_row_per_candidate(spark):
    span = "start_ts timestamp, end_ts timestamp"
    # Events and pieces are made up for the test.
    events = [(1, 1, 1, 7, at(1), at(20)), (2, 1, 2, 7, at(2), at(5)), (3, 1, 3, 7, at(2), at(5)), (4, 1, 4, 7, at(4, 6), at(4, 9)), (5, 2, 5, 7, at(1), at(28))]
    pieces = [
        (10, 1, 1, None, 7, at(4, 7), at(4, 8)), (11, 1, 1, None, 7, at(4, 1), at(4, 2)), (12, 1, 1, None, 7, at(4, 7), at(4, 10)),
        (13, 1, 1, None, 7, at(4, 7), at(6)), (14, 1, 1, None, 7, at(19), at(21)), (15, 1, 1, 2, 7, at(4, 7), at(4, 8)),
        (16, 1, 1, 2, 7, at(4, 7), at(6)), (17, 1, 1, None, None, at(4, 7), at(4, 8)),
    ]
    stored = spark.createDataFrame(events, f"event_id long, tenant_id long, field_id long, event_operation_id long, {span}")
    found = assign_events(
        spark.createDataFrame(pieces, f"segment_id long, part_no int, tenant_id long, field_id long, event_operation_id long, {span}"), stored
    )
    assert {r.segment_id: r.event_id for r in found.collect()} == {10: 4, 11: 3, 12: 3, 13: 1, 14: None, 15: 2, 16: None, 17: None}
    # No sorting of candidates by piece.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()

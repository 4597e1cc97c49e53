"""Field events: sessions of located pieces per (tenant, field, grouping operation).

A piece starts a new event when its start is at least ``gap`` after the
greatest end of all earlier pieces of its key. The running maximum is taken
per (key, day) chunk with the carry-in from earlier chunks read from a small
per-chunk table, so a key holding a third of all pieces is still split over
its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.sizing import sized

EVENT_KEY = ["tenant_id", "field_id", "event_operation_id"]
DEFAULT_GAP = dt.timedelta(days=30)


def sessions(pieces: DataFrame, gap: dt.timedelta = DEFAULT_GAP, key: list[str] = EVENT_KEY) -> DataFrame:
    """Events over pieces: key, start_ts, end_ts and piece count.

    Pieces need non-null key columns; the others are ignored.
    """
    gap_us = gap // dt.timedelta(microseconds=1)
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    p = pieces.where(cond)
    p = p.select(*key, "start_ts", "end_ts").withColumn("chunk", F.to_date("start_ts"))
    wc = Window.partitionBy(*key).orderBy("chunk")
    before_c = wc.rowsBetween(Window.unboundedPreceding, -1)
    w = Window.partitionBy(*key, "chunk").orderBy("start_ts", "end_ts")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    carry = (
        p.groupBy(*key, "chunk")
        .agg(F.max("end_ts").alias("chunk_end"))
        .withColumn("carry_end", F.max("chunk_end").over(before_c))
        .select(*key, "chunk", "carry_end")
    )
    flagged = p.join(carry, [*key, "chunk"])
    prev_end = F.greatest(F.max("end_ts").over(before), F.col("carry_end"))
    flagged = flagged.withColumn(
        "is_start",
        prev_end.isNull() | (F.unix_micros("start_ts") - F.unix_micros(prev_end) >= gap_us),
    )
    flagged = flagged.withColumn("own_start", F.last(F.when(F.col("is_start"), F.col("start_ts")), ignorenulls=True).over(upto))
    carry_start = (
        flagged.groupBy(*key, "chunk")
        .agg(F.max(F.when(F.col("is_start"), F.col("start_ts"))).alias("chunk_start"))
        .withColumn("carry_start", F.last("chunk_start", ignorenulls=True).over(before_c))
        .select(*key, "chunk", "carry_start")
    )
    tagged = flagged.join(carry_start, [*key, "chunk"]).withColumn(
        "event_start", F.coalesce(F.col("own_start"), F.col("carry_start"))
    )
    return tagged.groupBy(*key, "event_start").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("pieces")
    ).select(*key, "start_ts", "end_ts", "pieces")


def windowed_sessions(pieces: DataFrame, lateness: str, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Events as ``sessions`` finds them, by session windows, for a stream of pieces as well as for a table.

    A stream gives each event once, when no piece can join it any more. A
    piece that comes later than ``lateness`` after newer ones is dropped, so
    this is for sources that keep to that; ``update_events`` takes any.
    """
    # A window still takes a piece that starts at its very end, where a new event has to begin.
    gap_us = gap // dt.timedelta(microseconds=1) - 1
    open_for = F.make_interval(secs=(F.unix_micros("end_ts") - F.unix_micros("start_ts") + gap_us) / 1e6)
    window = F.session_window("start_ts", open_for)
    groups = pieces.where(_key_not_null()).withWatermark("start_ts", lateness).groupBy(*EVENT_KEY, window)
    found = groups.agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("end_ts"), F.count(F.lit(1)).alias("pieces"))
    return found.select(*EVENT_KEY, F.col("first").alias("start_ts"), "end_ts", "pieces")


def changed_keys(pieces: DataFrame, since) -> DataFrame:
    """Event keys with pieces whose segment was created or updated since ``since``.

    ``since`` is the start of the last clean run, or None for all pieces.
    from_ts is the earliest start among those pieces.
    """
    p = pieces.where(F.col("tenant_id").isNotNull() & F.col("field_id").isNotNull() & F.col("event_operation_id").isNotNull())
    if since is not None:
        p = p.where((F.col("created_at") >= F.lit(since)) | (F.col("updated_at") >= F.lit(since)))
    return p.groupBy(*EVENT_KEY).agg(F.min("start_ts").alias("from_ts"), F.count(F.lit(1)).alias("pieces"))


def _latest_first(events: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: its events (e_start, event_id, e_end), the latest start first, then the highest event_id.

    They are far fewer than the pieces, which stay where they lie while Spark can send this table to them.
    """
    event = F.struct("e_start", "event_id", "e_end")
    return sized(events.groupBy(*key).agg(F.sort_array(F.collect_list(event), asc=False).alias("events")))


def assign_events(pieces: DataFrame, events: DataFrame, keep_columns: bool = False) -> DataFrame:
    """The event containing each piece; pieces with null field may join any field's event.

    Candidates share tenant and grouping operation and contain the piece's
    [start, end]; the latest event start wins, then the highest event_id.
    Located pieces look among the events of their full key, unlocated ones
    among those of their tenant, operation and day. A piece meets these as one
    list, so it stays one row. Returns (segment_id, part_no, event_id), or
    every piece column plus event_id with ``keep_columns``.
    """
    ev = events.select("event_id", *EVENT_KEY, F.col("start_ts").alias("e_start"), F.col("end_ts").alias("e_end"))
    daily = ["tenant_id", "event_operation_id", "day"]
    days = ev.where("e_start <= e_end").select("*", F.explode(F.sequence(F.to_date("e_start"), F.to_date("e_end"))).alias("day"))
    # Of the events that began before a day, one counts only if it ends after all that began later.
    old = F.to_date("e_start") < F.col("day")
    later = Window.partitionBy(*daily).orderBy(F.desc("e_start"), F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(old, F.col("e_end"))).over(later)
    days = days.withColumn("counts", ~old | reach.isNull() | (F.col("e_end") > reach)).where("counts")

    holds = F.filter("events", lambda e: (e["e_start"] <= F.col("start_ts")) & (F.col("end_ts") <= e["e_end"]))
    kept = pieces.columns if keep_columns else ["segment_id", "part_no"]
    found = [*kept, F.get(holds, 0)["event_id"].alias("event_id")]
    located = pieces.where(F.col("field_id").isNotNull()).join(_latest_first(ev, EVENT_KEY), EVENT_KEY, "left")
    loose = pieces.where(F.col("field_id").isNull()).withColumn("day", F.to_date("start_ts"))
    loose = loose.join(_latest_first(days, daily), daily, "left")
    return located.select(*found).unionByName(loose.select(*found))


def rebuild_scope(changed: DataFrame, stored: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Per touched key, the time range [lo, hi] whose sessions a change can alter.

    ``changed`` holds the new or changed pieces (key, start_ts, end_ts). A
    stored event can merge with them only when it ends less than ``gap``
    before their earliest start or starts less than ``gap`` after their
    latest end; the scope spans those events and the changed pieces. Stored
    events are separated by at least ``gap``, so sessions outside the scope
    cannot change, and rebuilding the pieces that start inside it is exact.
    """
    gap_us = gap // dt.timedelta(microseconds=1)
    span = changed.where(_key_not_null()).groupBy(*EVENT_KEY).agg(
        F.min("start_ts").alias("t_min"), F.max("end_ts").alias("t_max")
    )
    ev = stored.select(*EVENT_KEY, F.col("start_ts").alias("s"), F.col("end_ts").alias("e"))
    near = (F.unix_micros("e") > F.unix_micros("t_min") - gap_us) & (F.unix_micros("s") < F.unix_micros("t_max") + gap_us)
    j = span.join(ev, EVENT_KEY, "left").groupBy(*EVENT_KEY, "t_min", "t_max").agg(
        F.min(F.when(near, F.col("s"))).alias("s_min"), F.max(F.when(near, F.col("e"))).alias("e_max")
    )
    return j.select(
        *EVENT_KEY, F.least("t_min", "s_min").alias("lo"), F.greatest("t_max", "e_max").alias("hi")
    )


def _key_not_null() -> Column:
    cond = F.lit(True)
    for k in EVENT_KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def reconcile_scoped(stored: DataFrame, rebuilt: DataFrame, scope: DataFrame, next_id: int) -> DataFrame:
    """Merge rebuilt events into the stored ones, replacing those inside their key's [lo, hi] scope.

    Each rebuilt event takes the lowest stored id among the events it covers
    (absorbed events disappear). Events with bounds unchanged are 'UPTODATE',
    others 'CHANGED'; those that cover no stored one get new ids from
    ``next_id`` up.
    """
    inside = stored.join(scope, EVENT_KEY).where((F.col("start_ts") >= F.col("lo")) & (F.col("end_ts") <= F.col("hi")))
    replaced = inside.select("event_id")
    kept = stored.join(replaced, "event_id", "left_anti").withColumn("status", F.lit("UPTODATE"))
    old = inside.select(
        *EVENT_KEY, F.col("event_id").alias("old_id"), F.col("start_ts").alias("o_start"), F.col("end_ts").alias("o_end")
    )
    covers = rebuilt.join(old, EVENT_KEY).where((F.col("o_start") >= F.col("start_ts")) & (F.col("o_end") <= F.col("end_ts")))
    best = covers.groupBy(*EVENT_KEY, "start_ts").agg(
        F.min("old_id").alias("old_id"),
        F.max(((F.col("o_start") == F.col("start_ts")) & (F.col("o_end") == F.col("end_ts"))).cast("int")).alias("same"),
    )
    merged = rebuilt.join(best, [*EVENT_KEY, "start_ts"], "left")
    fresh = merged.where(F.col("old_id").isNull()).withColumn("event_id", F.lit(next_id) + F.monotonically_increasing_id())
    again = merged.where(F.col("old_id").isNotNull()).withColumn("event_id", F.col("old_id"))
    out = fresh.unionByName(again).withColumn(
        "status", F.when(F.col("same") == 1, F.lit("UPTODATE")).otherwise(F.lit("CHANGED"))
    )
    cols = ["event_id", *EVENT_KEY, "start_ts", "end_ts", "status"]
    return kept.select(*cols).unionByName(out.select(*cols))

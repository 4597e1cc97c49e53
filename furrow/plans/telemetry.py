"""Telemetry jobs: curate segments, locate them in fields, store pieces, group them into events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.ranking import global_row_number
from furrow.functions.sizing import sized
from furrow.operators import events as ev_ops
from furrow.operators import telemetry as ops
from furrow.plans.rejects import REJECT_COLUMNS, error_rows
from furrow.session import new_store
from furrow.sources.sinks import path_exists, write_and_read, write_table
from furrow.sources.tables import read_table

UTC = dt.timezone.utc
PIECE_COLUMNS = [
    "segment_id", "part_no", "tenant_id", "field_id", "frac_start", "frac_end", "start_ts", "end_ts",
    "event_operation_id", "state", "duration_s", "distance_m",
]
# Piece attributes stored beside the listed columns: the rest of the piece key and the segment's times.
PIECE_ATTRIBUTES = [
    "operation_id", "stop_reason_id", "shift_id", "machine_type", "machine_id", "implement_id", "crew_id",
    "operator_id", "created_at", "updated_at",
]
# The piece's own drawn line (lon/lat) and the sensors the map layers show.
PIECE_SHAPE = ["kind", "px0", "py0", "px1", "py1", "implement_width_m", "speed", "wind_speed", "rpm"]
PIECE_EXTRA = PIECE_ATTRIBUTES + PIECE_SHAPE
NUMERIC_KEY = ["field_id", "operation_id", "stop_reason_id", "shift_id", "machine_type", "crew_id", "operator_id"]
TEXT_KEY = ["machine_id", "implement_id", "state"]
BACKFILL_TENANT = 1
BACKFILL_FROM = dt.datetime(2026, 3, 1, tzinfo=UTC)
BACKFILL_TO = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC)
BACKFILL_BATCH = 10000
CHANGED_SINCE = dt.datetime(2026, 5, 1, tzinfo=UTC)

INGEST_SEGMENTS_SQL = """
SELECT DISTINCT * FROM machine_segments
WHERE NOT (end_ts < start_ts) AND end_lon IS NOT NULL AND end_lat IS NOT NULL
"""

SEGMENT_GEOMETRY_SQL = f"""
SELECT segment_id,
       CASE WHEN end_lon <> start_lon AND end_lat <> start_lat THEN 'line' ELSE 'point' END AS kind,
       start_lon AS x0,
       CASE WHEN end_lon <> start_lon AND end_lat <> start_lat THEN start_lat ELSE end_lat END AS y0,
       CASE WHEN end_lon <> start_lon AND end_lat <> start_lat THEN end_lon ELSE start_lon END AS x1,
       end_lat AS y1
FROM ({INGEST_SEGMENTS_SQL})
"""

BACKFILL_SEGMENTS_SQL = f"""
SELECT segment_id, tenant_id,
       CAST((row_number() OVER (ORDER BY start_ts, segment_id) - 1) // 10000 AS BIGINT) AS batch_no,
       start_ts, end_ts, operation_id
FROM ({INGEST_SEGMENTS_SQL})
WHERE tenant_id = 1 AND operation_id IS NOT NULL
  AND start_ts <= TIMESTAMPTZ '2026-03-31 23:59:59+00' AND end_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""


def curated_segments(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(valid distinct segments, quarantine) from the raw machine segments."""
    return ops.validate_segments(read_table(spark, base, "machine_segments"))


def ingest_segments(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated segment table and the quarantine; return the curated table."""
    store = new_store(spark, "ingest_segments")
    valid, bad = curated_segments(spark, base)
    write_table(error_rows(bad, "machine_segments", "segment_id"), f"{store}/segment_quarantine")
    return write_and_read(spark, valid, f"{store}/segments").select(*ops.SEGMENT_COLUMNS)


def segment_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Kind and drawn coordinates of every valid segment."""
    return ops.draw(curated_segments(spark, base)[0]).select("segment_id", "kind", "x0", "y0", "x1", "y1")


def _drawn_and_fields(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return ops.draw(curated_segments(spark, base)[0]), read_table(spark, base, "field_polygons")


def nearby_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields of the segment's tenant within 10 m of each segment."""
    drawn, fields = _drawn_and_fields(spark, base)
    return ops.nearby(drawn, fields)


def relate_segments(spark: SparkSession, base: str) -> DataFrame:
    """Fields each segment touches or crosses."""
    drawn, fields = _drawn_and_fields(spark, base)
    return ops.relate(drawn, fields)


def clip_segments(spark: SparkSession, base: str) -> DataFrame:
    """Inside and outside pieces of every segment."""
    drawn, fields = _drawn_and_fields(spark, base)
    return ops.clip(drawn, fields)


def piece_rows(drawn: DataFrame, fields: DataFrame) -> DataFrame:
    """Clip rows with their segment's attributes and geometry (all candidate pieces).

    The attributes ride along with each segment through the spatial step,
    so no join back to the segments is needed.
    """
    seg = drawn.select(
        "segment_id", "tenant_id", "start_ts", "end_ts", "event_operation_id", "state", "duration_s", "distance_m",
        *PIECE_ATTRIBUTES, "kind", "x0", "y0", "x1", "y1", "implement_width_m", "speed", "wind_speed", "rpm",
    )
    clipped = ops.clip_located(ops.locate(seg, fields))
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    return clipped.withColumns(
        {
            "px0": F.col("x0") + dx * F.col("frac_start"),
            "py0": F.col("y0") + dy * F.col("frac_start"),
            "px1": F.col("x0") + dx * F.col("frac_end"),
            "py1": F.col("y0") + dy * F.col("frac_end"),
        }
    )


def swath_rows(pieces: DataFrame) -> DataFrame:
    """Add length_m and area_m2 (null unless the piece is a working swath)."""
    lat = (F.col("y0") + F.col("y1")) / 2
    dx = (F.col("x1") - F.col("x0")) * (F.lit(111320.0) * F.cos(F.radians(lat)))
    dy = (F.col("y1") - F.col("y0")) * F.lit(110540.0)
    length = F.sqrt(dx * dx + dy * dy) * (F.col("frac_end") - F.col("frac_start"))
    w = F.col("implement_width_m")
    is_swath = (F.col("kind") == "line") & F.col("state").isin("E", "S") & (w > 0) & (F.col("frac_end") > F.col("frac_start"))
    return pieces.withColumn("length_m", length).withColumn(
        "area_m2", F.when(is_swath, F.col("length_m") * w + F.lit(3.141592653589793) * (w / 2) * (w / 2))
    )


def swath_areas(spark: SparkSession, base: str) -> DataFrame:
    """Swath area of every clipped piece (null when it is not a working swath)."""
    drawn, fields = _drawn_and_fields(spark, base)
    return swath_rows(piece_rows(drawn, fields)).select("segment_id", "part_no", "field_id", "length_m", "area_m2")


def _piece_key() -> list:
    return (
        [F.col("tenant_id")]
        + [F.coalesce(F.col(c), F.lit(0)).alias(f"k_{c}") for c in NUMERIC_KEY]
        + [F.coalesce(F.col(c), F.lit("0")).alias(f"k_{c}") for c in TEXT_KEY]
        + [F.col("start_ts"), F.col("end_ts"), F.col("part_no")]
    )


def insert_new_pieces(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pieces whose key is not stored yet; per key the lowest segment_id wins (columns of ``candidates``).

    A key holds the piece's start, so rows dealt out by ranges of start time
    meet all others of their key. They travel once, without a copy of the key,
    and the result lies in runs of whole days.
    """
    cols = candidates.columns
    known = stored.select("tenant_id", *NUMERIC_KEY, *TEXT_KEY, "start_ts", "end_ts", "part_no", F.lit(True).alias("known"))
    rows = candidates.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True).repartitionByRange("start_ts")
    first = F.min_by(F.struct(*cols), F.col("segment_id")).alias("p")
    return rows.groupBy(*_piece_key()).agg(F.max("known").alias("known"), first).where("not known").select("p.*")


def store_pieces(spark: SparkSession, segments: DataFrame, fields: DataFrame, pieces_path: str, quarantine_path: str) -> DataFrame:
    """Locate raw segments and append their new pieces to the pieces table (insert-only).

    The pieces table is partitioned by the day of start_ts. A piece's key
    holds its start, so new pieces are checked only against the stored
    partitions of the days they start on (a list bounded by the calendar),
    not against the whole table. Candidates are written once to a scratch
    folder under the shared folder, which also cuts their lineage.

    Invalid segments go to the quarantine. The append is one job, so a
    stopped run leaves either all or none of its pieces; a rerun finds the
    stored keys and inserts nothing twice. Returns the stored table.
    """
    valid, bad = ops.validate_segments(segments)
    rejected = error_rows(bad, "machine_segments", "segment_id")
    if path_exists(spark, quarantine_path):
        rejected = rejected.join(spark.read.parquet(quarantine_path).select("row_id", "reason"), ["row_id", "reason"], "left_anti")
    write_table(rejected.select(*REJECT_COLUMNS), quarantine_path, mode="append")
    located = piece_rows(ops.draw(valid), fields).select(*PIECE_COLUMNS, *PIECE_EXTRA)
    candidates = write_and_read(
        spark, located.withColumn("start_day", F.to_date("start_ts")), f"{new_store(spark, 'piece_candidates')}/candidates"
    )
    if path_exists(spark, pieces_path):
        days = [r.start_day for r in candidates.select("start_day").distinct().collect()]
        stored = spark.read.schema(candidates.schema).parquet(pieces_path).where(F.col("start_day").isin(days))
    else:
        stored = candidates.limit(0)
    # Each task holds a run of days, so a day is written as a few files instead of one small file per task.
    write_table(insert_new_pieces(stored, candidates), pieces_path, partition_by=["start_day"], mode="append")
    # A partitioned table without rows has no file to take the schema from.
    return spark.read.schema(candidates.schema).parquet(pieces_path)


def pieces_table(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Run the telemetry job into ``store`` (a fresh folder by default) and return the stored pieces."""
    store = store or new_store(spark, "process_telemetry")
    return store_pieces(
        spark, read_table(spark, base, "machine_segments"), read_table(spark, base, "field_polygons"),
        f"{store}/pieces", f"{store}/segment_quarantine",
    )


def process_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """The stored pieces table after locating every machine segment."""
    return pieces_table(spark, base).select(*PIECE_COLUMNS)


def field_events(spark: SparkSession, base: str) -> DataFrame:
    """Field work events over all stored pieces."""
    return ev_ops.sessions(pieces_table(spark, base))


def numbered_events(spark: SparkSession, pieces: DataFrame, path: str) -> DataFrame:
    """Field events numbered 1..n by (tenant, field, operation, start)."""
    # Sorting reads its rows twice, so the events are built before.
    events = sized(ev_ops.sessions(pieces))
    return global_row_number(spark, events, [*ev_ops.EVENT_KEY, "start_ts"], path, "event_id")


def tag_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Event of every stored piece."""
    store = new_store(spark, "tag_pieces")
    pieces = pieces_table(spark, base, store)
    events = numbered_events(spark, pieces, f"{store}/events_numbered")
    return ev_ops.assign_events(pieces, events)


def backfill(valid: DataFrame, tenant: int, lo, hi, operations: list[int] | None = None) -> DataFrame:
    """Segments of one tenant touching [lo, hi] with a non-null operation (optionally in ``operations``)."""
    cond = (
        (F.col("tenant_id") == tenant)
        & (F.col("start_ts") <= F.lit(hi))
        & (F.col("end_ts") >= F.lit(lo))
        & F.col("operation_id").isNotNull()
    )
    if operations:
        cond = cond & F.col("operation_id").isin(list(operations))
    return valid.where(cond)


def backfill_segments(spark: SparkSession, base: str) -> DataFrame:
    """Tenant 1's March segments staged in numbered batches of 10,000."""
    store = new_store(spark, "backfill_segments")
    kept = backfill(curated_segments(spark, base)[0], BACKFILL_TENANT, BACKFILL_FROM, BACKFILL_TO)
    ranked = global_row_number(
        spark, kept.select("segment_id", "tenant_id", "start_ts", "end_ts", "operation_id"),
        ["start_ts", "segment_id"], f"{store}/ranked",
    )
    staged = ranked.withColumn("batch_no", F.floor((F.col("rn") - 1) / BACKFILL_BATCH).cast("bigint"))
    staged = write_and_read(spark, staged.drop("rn"), f"{store}/staged_segments", ["batch_no"])
    return staged.select("segment_id", "tenant_id", "batch_no", "start_ts", "end_ts", "operation_id")


def reload_segments(valid: DataFrame, ids: DataFrame) -> DataFrame:
    """The named segments again (a semi-join on segment_id), to be restaged like a backfill.

    ``ids`` holds the segment_id of rows to reload, for instance rows a
    source reported as changed; ids not found are ignored.
    """
    return valid.join(ids.select("segment_id").distinct(), "segment_id", "left_semi")


def cascade_delete(removed: DataFrame, child: DataFrame, key: list[str]) -> DataFrame:
    """``child`` without the rows whose ``key`` appears among the removed parents."""
    return child.join(removed.select(*key).distinct(), key, "left_anti")


def invalidate(pieces: DataFrame, segments: DataFrame, tenant: int, lo, hi, operations=None) -> tuple[DataFrame, DataFrame]:
    """(pieces without those of the backfill scope, removed event keys)."""
    scope = backfill(segments, tenant, lo, hi, operations).select("segment_id")
    removed = pieces.join(scope, "segment_id", "left_semi")
    kept = cascade_delete(scope, pieces, ["segment_id"])
    keys = removed.select(*ev_ops.EVENT_KEY).distinct()
    return kept, keys


def invalidate_segments(spark: SparkSession, base: str) -> DataFrame:
    """Pieces table after removing tenant 1's March pieces; the removed event keys are written."""
    store = new_store(spark, "invalidate_segments")
    pieces = pieces_table(spark, base, store)
    kept, keys = invalidate(pieces, curated_segments(spark, base)[0], BACKFILL_TENANT, BACKFILL_FROM, BACKFILL_TO)
    write_table(keys, f"{store}/removed_event_keys")
    return write_and_read(spark, kept, f"{store}/pieces_after_invalidate").select(*PIECE_COLUMNS)


def changed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Event keys touched by segments created or updated since May 2026."""
    return ev_ops.changed_keys(pieces_table(spark, base), CHANGED_SINCE)

"""Gauge jobs: ingest the queue, repair counters, compute rain, label, locate and roll up hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import gauges as ops
from furrow.plans.rejects import error_rows
from furrow.session import new_store
from furrow.sources.queue import Queue
from furrow.sources.sinks import path_exists, write_and_read, write_table
from furrow.sources.tables import collapse_replays, latest_per_key, read_table

UTC = dt.timezone.utc
SEED_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=UTC)
RAIN_FROM_LOCAL = dt.datetime(2026, 1, 1)
RAIN_TO_LOCAL = dt.datetime(2026, 7, 1)
PROCESS_COLUMNS = [
    "reading_id", "device_id", "ts", "local_ts", "counter", "tips", "rejected", "rain_mm", "reason",
    "leaf_flag", "soil_1_flag", "soil_2_flag", "label", "field_id",
]
HOURLY_SUMMARY_COLUMNS = [
    "device_id", "hour", "readings", "rain_mm", "avg_temperature", "min_temperature",
    "max_temperature", "avg_humidity", "avg_wind_speed",
]

# Per-device repair as a recursive fold, one reading per step (the definition of the repair).
GAUGE_FOLD_CTE = """
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS n
  FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings)
), f AS (
  SELECT r.device_id, r.n, r.reading_id, r.ts, r.counter AS counter_raw,
         CASE WHEN r.counter >= coalesce(r.counter, 0) THEN r.counter ELSE coalesce(r.counter, 0) END AS counter,
         CASE WHEN r.counter >= coalesce(r.counter, 0) THEN r.counter ELSE coalesce(r.counter, 0) END AS held,
         r.counter AS last_raw,
         NOT coalesce(r.counter >= coalesce(r.counter, 0), false) AS faulty
  FROM r WHERE r.n = 1
  UNION ALL
  SELECT r.device_id, r.n, r.reading_id, r.ts, r.counter,
         CASE WHEN NOT f.faulty AND r.counter >= f.held THEN r.counter ELSE f.held END,
         CASE WHEN NOT f.faulty AND r.counter >= f.held THEN r.counter
              WHEN f.faulty AND r.counter > f.last_raw THEN r.counter ELSE f.held END,
         r.counter,
         CASE WHEN NOT f.faulty THEN NOT coalesce(r.counter >= f.held, false)
              ELSE NOT coalesce(r.counter > f.last_raw, false) END
  FROM f JOIN r ON r.device_id = f.device_id AND r.n = f.n + 1
), d AS (
  SELECT f.*, coalesce(counter - lag(counter) OVER (PARTITION BY device_id ORDER BY n), 0) AS delta FROM f
), t AS (
  SELECT d.*,
         CASE WHEN delta >= 0 THEN delta WHEN 65536 + delta < 10000 THEN 65536 + delta ELSE 0 END AS tips,
         delta < 0 AND 65536 + delta >= 10000 AS rejected
  FROM d
), c AS (
  SELECT t.*, coalesce(CAST(g.rain_factor AS DOUBLE), 0.0) AS factor FROM t LEFT JOIN gauge_devices g USING (device_id)
), rain AS (
  SELECT c.*,
         CASE WHEN tips = 0 OR factor = 0 THEN 0.0
              ELSE greatest(0.0, CAST(round(CAST(tips * factor * abs(1 - (0.0862 * ln(abs(tips * factor)) - 0.2037))
                                                 AS DECIMAL(38, 12)), 2) AS DOUBLE)) END AS rain_mm,
         CASE WHEN factor = 0 THEN 'no_factor' END AS reason
  FROM c
)
"""

REPAIR_COUNTERS_SQL = GAUGE_FOLD_CTE + "SELECT reading_id, device_id, ts, counter_raw, counter, faulty FROM f"
COUNTER_DELTAS_SQL = GAUGE_FOLD_CTE + "SELECT reading_id, device_id, ts, CAST(tips AS INTEGER) AS tips, rejected FROM t"
CALIBRATE_RAIN_SQL = GAUGE_FOLD_CTE + "SELECT reading_id, device_id, CAST(tips AS INTEGER) AS tips, rain_mm, reason FROM rain"


def _avg(m: str) -> str:
    return (
        f"(sum(CAST(coalesce({m}, 0) * 100000 AS BIGINT)) // (1000 * count(*))) / 100.0 AS avg_{m}"
    )


_MEASURES = ["wind_dir", "wind_speed", "wind_peak", "temperature", "humidity", "radiation", "dew_point", "pressure"]
HOURLY_WEATHER_SQL = (
    GAUGE_FOLD_CTE
    + "SELECT g.device_id, date_trunc('hour', g.local_ts) AS hour, count(*) AS readings, "
    + "greatest(round(sum(coalesce(rain.rain_mm, 0)), 2), 0) AS rain_mm, "
    + ", ".join(_avg(m) for m in _MEASURES)
    + ", "
    + ", ".join(f"CAST(min(coalesce({m}, 0)) AS DOUBLE) AS min_{m}" for m in _MEASURES if m != "wind_peak")
    + ", "
    + ", ".join(f"CAST(max(coalesce({m}, 0)) AS DOUBLE) AS max_{m}" for m in _MEASURES if m != "wind_peak")
    + " FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings) g JOIN rain USING (reading_id) GROUP BY ALL"
)

INGEST_GAUGE_READINGS_SQL = """
SELECT DISTINCT reading_id, device_id, ts, local_ts, counter, received_at, counter IS NULL AS counter_missing
FROM gauge_readings
"""

LATEST_READINGS_SQL = """
SELECT device_id, CAST(rank AS INTEGER) AS rank, reading_id, ts, counter FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) AS rank
  FROM (SELECT DISTINCT reading_id, device_id, ts, counter FROM gauge_readings)
) WHERE rank <= 10
"""

THRESHOLD_FLAGS_SQL = """
SELECT r.reading_id,
       CASE WHEN r.leaf_wetness > coalesce(d.leaf_threshold, 0) THEN 1 ELSE 0 END AS leaf_flag,
       CASE WHEN r.soil_1 > coalesce(d.soil_threshold, 0) THEN 1 ELSE 0 END AS soil_1_flag,
       CASE WHEN r.soil_2 > coalesce(d.soil_threshold, 0) THEN 1 ELSE 0 END AS soil_2_flag,
       r.soil_3
FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings) r LEFT JOIN gauge_devices d USING (device_id)
"""

ENRICH_GAUGES_SQL = """
WITH ok AS (SELECT * FROM gauge_devices WHERE model_label IS NOT NULL AND icon IS NOT NULL AND group_id IS NOT NULL)
SELECT r.reading_id, r.device_id,
       coalesce(ok.label, 'NÃO CADASTRADO') AS label,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.type_label END AS type_label,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.model_label END AS model_label,
       CASE WHEN ok.device_id IS NULL THEN 'i_default' ELSE ok.icon END AS icon,
       ok.group_id,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.group_label END AS group_label,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.unit_label END AS unit_label,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.region_label END AS region_label,
       CASE WHEN ok.device_id IS NULL THEN 'NÃO CADASTRADO' ELSE ok.corporation_label END AS corporation_label
FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings) r LEFT JOIN ok USING (device_id)
"""

CLAMP_VARIABLES_SQL = """
SELECT reading_id,
       CASE WHEN humidity < 0 THEN 0 WHEN humidity > 100 THEN 100 ELSE humidity END AS humidity,
       CASE WHEN wind_speed < 0 THEN 0 WHEN wind_speed > 300 THEN 300 ELSE wind_speed END AS wind_speed
FROM (SELECT DISTINCT ON (reading_id) * FROM gauge_readings)
"""

SEED_COUNTER_STATE_SQL = """
WITH g AS (SELECT DISTINCT ON (reading_id) * FROM gauge_readings),
p AS (
  SELECT device_id, arg_min(counter, (ts, reading_id)) AS first_counter, min(ts) AS t
  FROM g WHERE received_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY device_id
), h AS (
  SELECT g.*, p.t FROM g JOIN p USING (device_id)
  WHERE g.received_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' AND g.ts <= p.t
), top AS (
  SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) <= 10
), pred AS (
  SELECT *, lag(counter, 1, 0) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS pr FROM top
), best AS (
  SELECT * FROM pred WHERE counter IS NOT NULL AND counter >= pr
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) = 1
)
SELECT p.device_id,
       CAST(CASE WHEN b.device_id IS NULL THEN p.first_counter ELSE b.counter END AS INTEGER) AS held,
       CAST(CASE WHEN b.device_id IS NULL THEN p.first_counter ELSE b.pr END AS INTEGER) AS last_raw,
       false AS faulty
FROM p LEFT JOIN best b USING (device_id)
"""


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Gauge readings with replayed copies collapsed."""
    return collapse_replays(read_table(spark, base, "gauge_readings"), "reading_id")


def _devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gauge_devices")


def ingest_gauge_readings(spark: SparkSession, base: str) -> DataFrame:
    """Write the pending queue (replays dropped) and the report of readings without a counter."""
    store = new_store(spark, "ingest_gauge_readings")
    queue = readings(spark, base).withColumn("counter_missing", F.col("counter").isNull())
    queue = write_and_read(spark, queue, f"{store}/gauge_pending")
    report = queue.where("counter_missing").withColumn("reason", F.lit("no_counter"))
    write_table(error_rows(report, "gauge_readings", "reading_id"), f"{store}/validation_report")
    return queue.select("reading_id", "device_id", "ts", "local_ts", "counter", "received_at", "counter_missing")


def repair_counters(spark: SparkSession, base: str) -> DataFrame:
    """Repaired tip counters of every reading."""
    return ops.fold_counters(readings(spark, base)).select(
        "reading_id", "device_id", "ts", "counter_raw", "counter", "faulty"
    )


def counter_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Tips per reading; rejected drops are also written to an error table."""
    store = new_store(spark, "counter_deltas")
    tips = write_and_read(spark, ops.tips_from(ops.fold_counters(readings(spark, base))), f"{store}/deltas")
    write_table(tips.where("rejected").select("reading_id", "device_id", "delta"), f"{store}/delta_errors")
    return tips.select("reading_id", "device_id", "ts", "tips", "rejected")


def calibrate_rain(spark: SparkSession, base: str) -> DataFrame:
    """Millimetres of rain per reading."""
    tips = ops.tips_from(ops.fold_counters(readings(spark, base)))
    return ops.calibrate(tips, ops.rain_factor(_devices(spark, base))).select(
        "reading_id", "device_id", "tips", "rain_mm", "reason"
    )


def threshold_flags(spark: SparkSession, base: str) -> DataFrame:
    """Leaf and soil flags per reading."""
    return ops.threshold_flags(readings(spark, base), _devices(spark, base)).select(
        "reading_id", "leaf_flag", "soil_1_flag", "soil_2_flag", "soil_3"
    )


def enrich_gauges(spark: SparkSession, base: str) -> DataFrame:
    """Device labels per reading."""
    return ops.enrich(readings(spark, base), _devices(spark, base)).select(
        "reading_id", "device_id", *ops.LABEL_COLUMNS
    )


def locate_gauges(spark: SparkSession, base: str) -> DataFrame:
    """Field of each reading's position."""
    return ops.locate_points(readings(spark, base), read_table(spark, base, "field_polygons")).select(
        "reading_id", "field_id", "unit", "farm", "zone", "field"
    )


def clamp_variables(spark: SparkSession, base: str) -> DataFrame:
    """Humidity and wind speed clamped into their ranges."""
    return ops.clamp(readings(spark, base)).select("reading_id", "humidity", "wind_speed")


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest readings of every gauge."""
    return ops.latest_n(readings(spark, base), 10).select(
        "device_id", F.col("rank").cast("int").alias("rank"), "reading_id", "ts", "counter"
    )


def seed_counter_state(spark: SparkSession, base: str) -> DataFrame:
    """Counter state bootstrapped from readings received before April 2026."""
    return ops.seed_state(readings(spark, base), SEED_CUTOFF)


def process(
    readings_df: DataFrame,
    devices: DataFrame,
    fields: DataFrame,
    state: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The gauge job as DataFrames: (curated readings with rain and labels, folded counters)."""
    folded = ops.fold_counters(readings_df, state)
    tips = ops.calibrate(ops.tips_from(folded), ops.rain_factor(devices))
    base = ops.threshold_flags(readings_df.drop("counter"), devices)
    base = ops.enrich(base, devices)
    base = ops.locate_points(base, fields)
    cur = base.join(
        tips.select("reading_id", "counter_raw", "counter", "faulty", "held", "delta", "tips", "rejected", "rain_mm", "reason"),
        "reading_id",
    )
    return cur, folded


def last_run(spark: SparkSession, store: str) -> int:
    """Number of the last finished run on the gauge tables in ``store``; 0 before the first."""
    if not path_exists(spark, f"{store}/runs"):
        return 0
    return spark.read.parquet(f"{store}/runs").agg(F.max("run")).first()[0] or 0


def _state(spark: SparkSession, store: str, run: int) -> DataFrame:
    return spark.read.parquet(f"{store}/gauge_state/run={run}")


def _parts(spark: SparkSession, store: str, name: str, run: int) -> DataFrame:
    """Rows of a table that device refolds have not replaced."""
    valid = _state(spark, store, run).select("device_id", "since_run")
    rows = spark.read.parquet(f"{store}/{name}").where(F.col("run") <= run)
    return rows.join(valid, "device_id").where("run >= since_run").drop("run", "since_run")


def current_readings(spark: SparkSession, store: str) -> DataFrame:
    """Curated readings after the last finished run."""
    return _parts(spark, store, "gauge_readings_curated", last_run(spark, store))


def current_errors(spark: SparkSession, store: str) -> DataFrame:
    """Rejected deltas after the last finished run."""
    return _parts(spark, store, "delta_errors", last_run(spark, store))


def current_hourly(spark: SparkSession, store: str, name: str = "hourly_weather") -> DataFrame:
    """Hourly weather after the last finished run: of each device and hour the row written last."""
    rows = spark.read.parquet(f"{store}/{name}").where(F.col("run") <= last_run(spark, store))
    return latest_per_key(rows, ["device_id", "hour"], "run").drop("run")


def _finish(spark: SparkSession, store: str, run: int, cur: DataFrame, hourly: DataFrame, state: DataFrame) -> DataFrame:
    """Write what a run adds beside its readings, and log the run last, which makes its rows count."""
    hourly = write_and_read(spark, hourly, f"{store}/hourly_weather/run={run}")
    write_table(hourly.select(*HOURLY_SUMMARY_COLUMNS), f"{store}/hourly_summary/run={run}")
    write_table(cur.where("rejected").select("reading_id", "device_id", "ts", "delta"), f"{store}/delta_errors/run={run}")
    write_table(state, f"{store}/gauge_state/run={run}")
    write_table(spark.range(run, run + 1).select(F.col("id").alias("run")), f"{store}/runs", mode="append")
    return current_readings(spark, store)


def run_gauge_job(
    spark: SparkSession,
    readings_df: DataFrame,
    devices: DataFrame,
    fields: DataFrame,
    store: str,
    state: DataFrame | None = None,
) -> DataFrame:
    """Add readings to the gauge tables in ``store`` and return all curated readings there.

    The tables are the curated readings, the full and summary hourly tables,
    the rejected deltas and the counter state of every device. Each run adds
    a part of its own, so a stopped run leaves no trace. However readings are
    split into runs, the tables end up the same: stored readings are not
    added again, devices go on from their stored state, hours are computed
    from all their readings, and a device with a reading older than its
    newest stored one is folded again from its first. ``state`` seeds the
    counters of the first run.
    """
    last = last_run(spark, store)
    run = last + 1
    if last == 0:
        cur = write_and_read(spark, process(readings_df, devices, fields, state)[0], f"{store}/gauge_readings_curated/run={run}")
        ends = ops.end_state(cur).withColumn("since_run", F.lit(run))
        return _finish(spark, store, run, cur, ops.hourly_weather(cur), ends)

    stored, known = current_readings(spark, store), _state(spark, store, last)
    ends = known.select("device_id", F.struct(F.col("last_ts").alias("ts"), F.col("last_reading_id").alias("reading_id")).alias("end"))
    behind = F.coalesce(F.struct(*ops.ORDER) <= F.col("end"), F.lit(False))
    placed = readings_df.join(ends, "device_id", "left").withColumn("behind", behind).drop("end")
    # Only readings behind their device's newest can be stored already.
    old = placed.where("behind").join(stored.select("reading_id"), "reading_id", "left_anti")
    new = write_and_read(spark, placed.where("not behind").unionByName(old), f"{store}/queue/run={run}")
    late = new.where("behind").select("device_id").distinct()
    new = new.drop("behind")

    columns = [F.col("counter_raw").alias("counter") if c == "counter" else F.col(c) for c in readings_df.columns]
    history = stored.join(late, "device_id", "left_semi").select(*columns)
    cur, _ = process(new.unionByName(history), devices, fields, known.join(late, "device_id", "left_anti"))
    cur = write_and_read(spark, cur, f"{store}/gauge_readings_curated/run={run}")

    hour = F.date_trunc("hour", "local_ts").cast("timestamp_ntz")
    touched = new.join(late, "device_id", "left_anti").select("device_id", hour.alias("hour")).distinct()
    since = F.lit(touched.agg(F.min("hour").cast("string")).first()[0]).cast("timestamp_ntz")
    earlier = stored.where(F.col("local_ts") >= since).withColumn("hour", hour).join(touched, ["device_id", "hour"], "left_semi")
    hourly = ops.hourly_weather(cur.unionByName(earlier.select(*cur.columns)))

    since_run = known.join(late, "device_id", "left_anti").select("device_id", "since_run")
    moved = ops.end_state(cur).join(since_run, "device_id", "left").withColumn("since_run", F.coalesce("since_run", F.lit(run)))
    absent = known.join(moved.select("device_id"), "device_id", "left_anti")
    return _finish(spark, store, run, cur, hourly, moved.unionByName(absent))


def finished_runs(spark: SparkSession, store: str) -> range:
    """Numbers of the runs logged in ``store``."""
    return range(1, last_run(spark, store) + 1)


def work_queue_off(spark: SparkSession, queue: Queue, devices: DataFrame, fields: DataFrame, store: str) -> DataFrame:
    """Claim the pending readings, add them to the gauge tables in ``store``, and return all curated readings there.

    The claimed readings leave the queue when the run is logged. After a
    break the next run has the same number, claims them again and overwrites
    what the broken one wrote.
    """
    finished = finished_runs(spark, store)
    return run_gauge_job(spark, queue.claim(len(finished) + 1, finished), devices, fields, store)


def process_gauges(spark: SparkSession, base: str) -> DataFrame:
    """The whole gauge job: queue the readings, work the queue off, and leave it empty."""
    store = new_store(spark, "process_gauges")
    rows = readings(spark, base)
    queue = Queue(spark, f"{store}/gauge_pending", rows.schema)
    queue.add(rows)
    return work_queue_off(spark, queue, _devices(spark, base), read_table(spark, base, "field_polygons"), store).select(*PROCESS_COLUMNS)


def load_month(spark: SparkSession, rows: DataFrame, queue: Queue, devices: DataFrame, fields: DataFrame, store: str) -> tuple[int, int, int, int, float]:
    """Queue the readings of a month, work the queue off and report (claimed, late, stored, rejected, rain_mm).

    Late readings precede one of their device that was stored before the
    run; the last three figures cover all stored readings. Readings that are
    pending already, as after a break, are not queued again.
    """
    finished = finished_runs(spark, store)
    waiting = queue.pending(finished)
    queue.add(rows.join(waiting.select("reading_id"), "reading_id", "left_anti"))
    claimed = queue.pending(finished)
    late = F.lit(False)
    if finished:
        ends = _state(spark, store, finished[-1]).select("device_id", F.struct(F.col("last_ts").alias("ts"), F.col("last_reading_id").alias("reading_id")).alias("end"))
        claimed = claimed.join(ends, "device_id", "left")
        late = F.coalesce(F.struct(*ops.ORDER) < F.col("end"), F.lit(False))
    counts = claimed.agg(F.count_distinct("reading_id"), F.count_distinct(F.when(late, F.col("reading_id")))).first()
    stored = work_queue_off(spark, queue, devices, fields, store)
    totals = stored.agg(F.count(F.lit(1)), F.count_if("rejected"), F.coalesce(F.sum("rain_mm"), F.lit(0.0))).first()
    return (*counts, *totals)


def hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather per gauge, written as a full and a summary table."""
    store = new_store(spark, "hourly_weather")
    rdf = readings(spark, base)
    tips = ops.calibrate(ops.tips_from(ops.fold_counters(rdf)), ops.rain_factor(_devices(spark, base)))
    rows = rdf.join(tips.select("reading_id", "rain_mm"), "reading_id")
    hourly = write_and_read(spark, ops.hourly_weather(rows), f"{store}/hourly_weather")
    write_table(hourly.select(*HOURLY_SUMMARY_COLUMNS), f"{store}/hourly_summary")
    return hourly


def daily_rain(hourly: DataFrame, devices: DataFrame, fields: DataFrame, hour_from, hour_to) -> DataFrame:
    """Daily gauge rain per field: summed per gauge and local day, then averaged over the field's gauges.

    A gauge's field is the one holding its registered position; gauges with
    no position or outside every field are left out. Carries ``unit``.
    """
    located = ops.locate_points(
        devices.select("device_id", "lon", "lat").where(F.col("lat").isNotNull()), fields
    ).where(F.col("field_id").isNotNull())
    per_gauge = (
        hourly.where((F.col("hour") >= F.lit(hour_from)) & (F.col("hour") <= F.lit(hour_to)))
        .groupBy("device_id", F.to_date("hour").alias("day"))
        .agg(F.sum("rain_mm").alias("rain"))
    )
    return (
        per_gauge.join(located.select("device_id", "unit", "farm", "zone", "field"), "device_id")
        .groupBy("unit", "farm", "zone", "field", "day")
        .agg(F.avg("rain").alias("gauge_rain_mm"), F.count(F.lit(1)).alias("gauges"))
    )


def _hourly_rows(spark: SparkSession, base: str) -> DataFrame:
    rdf = readings(spark, base)
    tips = ops.calibrate(ops.tips_from(ops.fold_counters(rdf)), ops.rain_factor(_devices(spark, base)))
    return ops.hourly_weather(rdf.join(tips.select("reading_id", "rain_mm"), "reading_id"))


def daily_field_rain(spark: SparkSession, base: str) -> DataFrame:
    """Daily gauge rain per field over the first half of 2026 (local time)."""
    out = daily_rain(
        _hourly_rows(spark, base), _devices(spark, base), read_table(spark, base, "field_polygons"),
        RAIN_FROM_LOCAL, RAIN_TO_LOCAL,
    )
    return out.select("farm", "zone", "field", "day", "gauge_rain_mm", "gauges")


def compare_with_satellite(daily: DataFrame, precipitation: DataFrame, field_key: tuple[str, str, str] | None = None) -> DataFrame:
    """Daily gauge rain beside the satellite rain of the same field at that day's midnight (UTC)."""
    if field_key is not None:
        farm, zone, field = field_key
        daily = daily.where((F.col("farm") == farm) & (F.col("zone") == zone) & (F.col("field") == field))
    sat = precipitation.select(
        "unit", "farm", "zone", "field", F.col("ts").alias("midnight"), F.col("rain_total").alias("satellite_rain_mm")
    )
    j = daily.withColumn("midnight", F.to_timestamp(F.col("day"))).join(
        sat, ["unit", "farm", "zone", "field", "midnight"], "left"
    )
    return j.select("farm", "zone", "field", "day", "gauge_rain_mm", "satellite_rain_mm").orderBy("day", "farm", "zone", "field")


def gauge_vs_satellite(spark: SparkSession, base: str) -> DataFrame:
    """Gauge rain per field and day beside the merged satellite precipitation."""
    from furrow.plans.feeds import merge_precipitation

    daily = daily_rain(
        _hourly_rows(spark, base), _devices(spark, base), read_table(spark, base, "field_polygons"),
        RAIN_FROM_LOCAL, RAIN_TO_LOCAL,
    )
    return compare_with_satellite(daily, merge_precipitation(spark, base))


REPLAY_SINCE_LOCAL = dt.datetime(2026, 4, 1)
FIRST_RUN_RECEIVED_BEFORE = dt.datetime(2026, 5, 1, tzinfo=UTC)


def replay(
    spark: SparkSession,
    raw: DataFrame,
    devices: DataFrame,
    fields: DataFrame,
    store: str,
    chosen: DataFrame,
    since_local: dt.datetime,
) -> DataFrame:
    """Rewrite the gauge tables in ``store`` for the ``chosen`` devices from the hour of ``since_local`` on.

    Each chosen device is refolded from its first raw reading (never reseeded
    mid-series), so late and corrected readings take their place in order.
    Readings, hourly and error rows of those devices at or after the start of
    the hour are replaced; all other rows are kept. The device state becomes
    the refolded end state. The replay is a run of its own on the tables, and
    later runs build on it. Returns the readings after the replay.
    """
    start = F.lit(since_local.replace(minute=0, second=0, microsecond=0)).cast("timestamp_ntz")
    ids = chosen.select("device_id").distinct()
    last = last_run(spark, store)
    run = last + 1
    refolded, _ = process(raw.join(ids, "device_id", "left_semi"), devices, fields, None)
    refolded = write_and_read(spark, refolded, f"{store}/refolded/run={run}")
    in_scope = F.coalesce(F.col("local_ts") >= start, F.lit(False))

    fresh = refolded.where(in_scope)
    kept = current_readings(spark, store).join(ids, "device_id", "left_semi").where(~in_scope)
    cur = write_and_read(spark, fresh.unionByName(kept), f"{store}/gauge_readings_curated/run={run}")
    others = _state(spark, store, last).join(ids, "device_id", "left_anti")
    ends = ops.end_state(refolded).withColumn("since_run", F.lit(run))
    return _finish(spark, store, run, cur, ops.hourly_weather(fresh), ends.unionByName(others))


def replay_gauges(spark: SparkSession, base: str) -> DataFrame:
    """A first gauge run over readings received before May 2026, then a replay from April 2026 (local)
    of every gauge that received late readings after that run."""
    store = new_store(spark, "replay_gauges")
    raw = readings(spark, base)
    devices, fields = _devices(spark, base), read_table(spark, base, "field_polygons")
    first = raw.where(F.col("received_at") < F.lit(FIRST_RUN_RECEIVED_BEFORE))
    run_gauge_job(spark, first, devices, fields, store)
    late = raw.where(F.col("received_at") >= F.lit(FIRST_RUN_RECEIVED_BEFORE)).select("device_id").distinct()
    return replay(spark, raw, devices, fields, store, late, REPLAY_SINCE_LOCAL).select(*PROCESS_COLUMNS)


def take_over(spark: SparkSession, raw: DataFrame, devices: DataFrame, store: str, cutoff: dt.datetime) -> DataFrame:
    """Rain of the readings received from ``cutoff`` on; earlier ones only seed each gauge's counter.

    Writes the rain rows, the rejected readings and every gauge's end state,
    from which the next run goes on, into ``store``.
    """
    seed = ops.seed_state(raw, cutoff).fillna(0, ["held", "last_raw"])
    folded = ops.fold_counters(raw.where(F.col("received_at") >= F.lit(cutoff)), seed)
    rain = write_and_read(spark, ops.calibrate(ops.tips_from(folded), ops.rain_factor(devices)), f"{store}/rain")
    write_table(rain.where("rejected").select("reading_id", "device_id", "ts", "delta"), f"{store}/delta_errors")
    write_table(ops.end_state(rain), f"{store}/gauge_state")
    return rain


def take_over_gauges(spark: SparkSession, base: str, cutoff: dt.datetime = FIRST_RUN_RECEIVED_BEFORE) -> DataFrame:
    """Start measuring rain in May 2026: counters seeded from earlier readings, then the pending ones."""
    rain = take_over(spark, readings(spark, base), _devices(spark, base), new_store(spark, "take_over_gauges"), cutoff)
    return rain.select("reading_id", "device_id", "ts", "counter", "tips", "rejected", "rain_mm")

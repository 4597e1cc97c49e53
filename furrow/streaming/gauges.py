"""Streaming rain gauges: rain per reading with counter state carried across batches, and hourly weather.

Tables are append-only and versioned by micro-batch: every table under the
job's folder has a ``batch`` partition, and the current content is, per key,
the row of the highest batch. A batch writes its own partitions with
overwrite, so a batch replayed after a failure replaces its earlier partial
output instead of adding to it. Readings and rain rows are divided by local
day as well, so that a reader of some days leaves the others alone.

Counter repair is a fold in (ts, reading_id) order per device. The state
table of a batch holds where the fold of every device stands. New readings
that come after their device's last one continue from there, and no earlier
reading is looked at, however long the history. Only a reading behind the
last one can be a replay of a stored one; if it is new, its device is
refolded from its first reading and all its rows are written again, so late
readings are never dropped and the result equals one run over the whole table.

Hourly weather is a second query that reads the rain rows as they are
written: the (device, local hour) pairs they touch are recomputed from the
current readings of those days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators import gauges as ops
from furrow.sources.sinks import path_exists, write_table

RAIN_COLUMNS = ["reading_id", "device_id", "ts", "local_ts", "counter", "tips", "rejected", "rain_mm", "reason"]


def current(spark: SparkSession, path: str, key: list[str], days: list | None = None) -> DataFrame | None:
    """Latest row per ``key`` of a batch-versioned table, of the given local ``days`` or all; None without a table."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col("day").isin(days))
    cols = [c for c in df.columns if c not in key]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select(*key, "r.*")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    if "local_ts" not in df.columns:
        write_table(df, f"{path}/batch={batch_id}")
        return
    # In order of time a task holds whole days, which makes few files.
    by_day = df.withColumn("day", F.to_date("local_ts")).repartitionByRange("local_ts")
    write_table(by_day, f"{path}/batch={batch_id}", ["day"])


def device_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Where the fold of every device stood before batch ``batch_id``; None before the first."""
    path = f"{root}/state/batch={batch_id - 1}"
    return spark.read.parquet(path) if batch_id > 0 and path_exists(spark, path) else None


def _place(fresh: DataFrame, state: DataFrame | None) -> DataFrame:
    """``fresh`` with ``late``: whether a reading is not after the last one of its device."""
    if state is None:
        return fresh.withColumn("late", F.lit(False))
    last = F.struct(F.col("last_ts").alias("ts"), F.col("last_reading_id").alias("reading_id"))
    placed = fresh.join(state.select("device_id", last.alias("last")), "device_id", "left")
    return placed.withColumn("late", F.coalesce(F.struct(*ops.ORDER) <= F.col("last"), F.lit(False))).drop("last")


def rain_batch(spark: SparkSession, batch: DataFrame, devices: DataFrame, root: str, batch_id: int) -> None:
    """Process one micro-batch of raw readings into rain rows, errors and device state under ``root``."""
    raw_path, rain_path = f"{root}/raw", f"{root}/rain"
    state = device_state(spark, root, batch_id)
    fresh = _place(batch.dropDuplicates(["reading_id"]), state)
    if not fresh.where("late").isEmpty():
        seen = spark.read.parquet(raw_path).where(F.col("batch") < batch_id).select("reading_id")
        fresh = fresh.where("not late").unionByName(fresh.where("late").join(seen, "reading_id", "left_anti"))
    _write_batch(fresh, raw_path, batch_id)
    fresh = spark.read.schema(fresh.schema).parquet(f"{raw_path}/batch={batch_id}")

    late_devices = fresh.where("late").select("device_id").distinct()
    parts = [(fresh.join(late_devices, "device_id", "left_anti"), state)]
    if not late_devices.isEmpty():
        history = spark.read.parquet(raw_path).where(F.col("batch") <= batch_id).select(*fresh.columns)
        parts.append((history.join(late_devices, "device_id", "left_semi"), None))
    factors = ops.rain_factor(devices)
    rows = [
        ops.calibrate(ops.tips_from(ops.fold_counters(readings, carried)), factors).join(readings.select("reading_id", "local_ts"), "reading_id")
        for readings, carried in parts
    ]
    out = reduce(DataFrame.unionByName, rows).select(*RAIN_COLUMNS, "counter_raw", "faulty", "held", "delta")
    _write_batch(out, rain_path, batch_id)
    written = spark.read.schema(out.schema).parquet(f"{rain_path}/batch={batch_id}")
    _write_batch(written.where("rejected").select("reading_id", "device_id", "ts", "delta"), f"{root}/errors", batch_id)
    moved = ops.end_state(written)
    if state is not None:
        moved = moved.unionByName(state.join(moved.select("device_id"), "device_id", "left_anti"))
    _write_batch(moved, f"{root}/state", batch_id)


def stream_rain(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    devices: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    trigger_seconds: int = 60,
) -> None:
    """Run the rain stream over reading files landing in ``landing``; tables go under ``root``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rain_batch(batch.sparkSession, batch, devices, root, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def current_rain(spark: SparkSession, root: str) -> DataFrame:
    """Rain rows after every batch so far: the latest version of each reading."""
    df = current(spark, f"{root}/rain", ["reading_id"])
    if df is None:
        raise FileNotFoundError(f"no rain rows under {root}")
    return df


def hourly_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Recompute the (device, local hour) pairs touched by a batch of rain rows."""
    hour = F.date_trunc("hour", F.col("local_ts")).cast("timestamp_ntz")
    touched = batch.select("device_id", hour.alias("hour")).distinct()
    # No more than the days of the calendar.
    days = [r.day for r in touched.select(F.to_date("hour").alias("day")).distinct().collect()]
    raw = spark.read.parquet(f"{root}/raw").where(F.col("day").isin(days)).drop("batch", "day", "late").withColumn("hour", hour)
    raw = raw.join(touched, ["device_id", "hour"], "left_semi")
    rain = current(spark, f"{root}/rain", ["reading_id"], days)
    rows = raw.join(rain.select("reading_id", "rain_mm"), "reading_id", "left").drop("hour")
    _write_batch(ops.hourly_weather(rows), f"{root}/hourly", batch_id)


def stream_hourly(
    spark: SparkSession,
    root: str,
    schema: StructType,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 60,
) -> None:
    """Keep ``root/hourly`` current from the stream of rain rows under ``root/rain``."""
    stream = spark.readStream.schema(schema).parquet(f"{root}/rain")

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly_batch(batch.sparkSession, batch, root, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def current_hourly(spark: SparkSession, root: str) -> DataFrame:
    df = current(spark, f"{root}/hourly", ["device_id", "hour"])
    if df is None:
        raise FileNotFoundError(f"no hourly rows under {root}")
    return df

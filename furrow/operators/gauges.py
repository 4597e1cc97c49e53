"""Rain gauges: counter repair, tips, calibrated rain, flags, labels, location, hourly roll-up.

The counter repair is an order-dependent fold per device. It is expressed
with window functions over (device, day) chunks plus a small per-chunk table
that carries the state from one day to the next, so a device with a third
of all readings is spread over its days instead of landing in one task. The
chunk table has one row per device and day, which grows with the calendar,
not with the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions import geo
from furrow.functions.numeric import round_half_away2, truncate2

ORDER = ["ts", "reading_id"]
ROLLOVER = 65536
MAX_WRAP_TIPS = 10000
NOT_REGISTERED = "NÃO CADASTRADO"
DEFAULT_ICON = "i_default"
LABEL_COLUMNS = [
    "label", "type_label", "model_label", "icon", "group_id",
    "group_label", "unit_label", "region_label", "corporation_label",
]
# Clamping bounds of weather measures: (column, minimum, maximum).
CLAMP_BOUNDS = [("humidity", 0, 100), ("wind_speed", 0, 300)]
WEATHER_MEASURES = [
    "wind_dir", "wind_speed", "wind_peak", "temperature",
    "humidity", "radiation", "dew_point", "pressure",
]

STATE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("held", T.IntegerType()),
        T.StructField("last_raw", T.IntegerType()),
        T.StructField("faulty", T.BooleanType()),
        T.StructField("last_counter", T.IntegerType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("last_reading_id", T.LongType()),
    ]
)


def _initial_state(chunks: DataFrame, state: DataFrame | None) -> DataFrame:
    """``chunks`` with the state of their device before its first reading of this run.

    A device without carried state starts healthy with held = last_raw = its
    first counter (0 when null) and no predecessor for the tips. A healthy
    device compares with held, a faulty one with last_raw. A seeded state has
    no last counter; its tips start from held.
    """
    days = Window.partitionBy("device_id").orderBy("chunk")
    fresh = F.coalesce(F.first("first_x").over(days), F.lit(0))
    if state is None:
        none = F.lit(None).cast("int")
        return chunks.withColumns({"init_p": fresh, "init_state": F.lit(1), "init_held": fresh, "init_prev": none})
    last_counter = F.col("last_counter" if "last_counter" in state.columns else "held").alias("last_counter")
    carried = state.select("device_id", "held", "last_raw", "faulty", last_counter, F.lit(True).alias("has_state"))
    has = F.col("has_state").isNotNull()
    return chunks.join(carried, "device_id", "left").withColumns(
        {
            "init_p": F.when(has & F.col("faulty"), F.col("last_raw")).when(has, F.col("held")).otherwise(fresh),
            "init_state": F.when(has & F.col("faulty"), F.lit(0)).otherwise(F.lit(1)),
            "init_held": F.when(has, F.col("held")).otherwise(fresh),
            "init_prev": F.when(has, F.col("last_counter")),
        }
    )


def _decision(x: Column, before: Column) -> Column:
    """1 where the raw counter rose, 0 where it fell or either is null, null where it stayed."""
    return F.when(x > before, F.lit(1)).when(x == before, F.lit(None)).otherwise(F.lit(0))


def _counter(row: Column) -> Column:
    """Repaired counter of a reading, from what its chunk tells (``row``) and what came before the chunk."""
    first = row["first"]
    decided = F.when(first, F.col("first_d")).otherwise(row["d"])
    state = F.when(first, F.col("state_in")).otherwise(F.coalesce(row["state"], F.col("first_state")))
    held = F.when(first, F.col("held_in")).otherwise(F.coalesce(row["held"], F.col("first_held")))
    not_down = F.coalesce(decided, F.lit(1)) == 1
    return F.when((state == 1) & not_down, row["x"]).otherwise(held)


def _fold_chunks(rows: DataFrame) -> DataFrame:
    """Each reading with what its own chunk tells of the fold.

    A reading's decision ``d`` compares it with its predecessor. Until the
    first decision after a chunk's first reading the raw counter does not
    change, so ``state_own`` and ``held_own`` are null there: they are those
    after the first reading. ``row`` packs the reading with the state before it.
    """
    w = Window.partitionBy("device_id", "chunk").orderBy(*ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    out = rows.withColumns({"first": first, "p": F.lag("x").over(w)})
    out = out.withColumn("d", F.when(~F.col("first"), _decision(F.col("x"), F.col("p"))))
    out = out.withColumn("state_own", F.last("d", ignorenulls=True).over(upto))
    out = out.withColumn("held_own", F.last(F.when(F.col("state_own") == 1, F.col("x")), ignorenulls=True).over(upto))
    before = [F.lag(f"{c}_own").over(w).alias(c) for c in ("state", "held")]
    return out.withColumn("row", F.struct("first", "x", "d", *before))


def _chunk_states(folded: DataFrame, state: DataFrame | None) -> DataFrame:
    """Per device and chunk: the state before its first reading and after it, and the repaired counter before it."""
    w = Window.partitionBy("device_id", "chunk").orderBy(*ORDER)
    ends = folded.withColumns({"first_x": F.first("x").over(w), "next": F.lead("reading_id").over(w)})
    ends = ends.where("next is null").select("device_id", "chunk", "first_x", "x", "state_own", "held_own", "row")

    days = Window.partitionBy("device_id").orderBy("chunk")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.row_number().over(days) == 1
    out = _initial_state(ends, state)
    out = out.withColumn("entry_p", F.when(is_first, F.col("init_p")).otherwise(F.lag("x").over(days)))
    out = out.withColumn("first_d", _decision(F.col("first_x"), F.col("entry_p")))
    last_state = F.last(F.coalesce("state_own", "first_d"), ignorenulls=True).over(before)
    out = out.withColumn("state_in", F.coalesce(last_state, F.col("init_state")))
    out = out.withColumn("first_state", F.coalesce("first_d", "state_in"))
    risen = F.when(F.col("first_state") == 1, F.col("first_x"))
    last_held = F.last(F.coalesce(F.col("held_own"), risen), ignorenulls=True).over(before)
    out = out.withColumn("held_in", F.coalesce(last_held, F.col("init_held")))
    out = out.withColumn("first_held", F.coalesce(risen, F.col("held_in")))
    out = out.withColumn("last_counter", _counter(F.col("row")))
    out = out.withColumn("prev_in", F.when(is_first, F.col("init_prev")).otherwise(F.lag("last_counter").over(days)))
    return out.select("device_id", "chunk", "first_d", "state_in", "first_state", "held_in", "first_held", "prev_in")


def fold_counters(readings: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Repair tip counters by holding the last good value, per device in (ts, reading_id) order.

    State (held, last_raw, faulty): healthy and x >= held gives x; healthy
    otherwise (null included) gives held and turns faulty; faulty and
    x > last_raw gives the old held and recovers with held = x; faulty
    otherwise gives held. In the healthy state held always equals last_raw,
    so the faulty flag after a row depends only on the last row whose raw
    counter differs from its predecessor, and held is the counter of the last
    healthy row. Both are "last non-null value" scans. Every chunk is scanned
    once by itself; the last row of each then gives the small table of states
    that pass from chunk to chunk, which is joined back once.

    Returns reading_id, device_id, ts, counter_raw, counter, faulty, held
    (after the row) and prev_counter (the repaired counter of the previous
    reading, null for a device's first reading without carried state).
    """
    rows = readings.select("reading_id", "device_id", "ts", F.col("counter").alias("x")).withColumn("chunk", F.to_date("ts"))
    folded = _fold_chunks(rows)
    w = Window.partitionBy("device_id", "chunk").orderBy(*ORDER)
    own = folded.withColumn("previous", F.lag("row").over(w))
    joined = own.join(_chunk_states(folded, state), ["device_id", "chunk"])
    previous = F.when(F.col("row.first"), F.col("prev_in")).otherwise(_counter(F.col("previous")))
    return joined.select(
        "reading_id",
        "device_id",
        "ts",
        F.col("x").alias("counter_raw"),
        _counter(F.col("row")).cast("int").alias("counter"),
        (F.coalesce("state_own", "first_state") == 0).alias("faulty"),
        F.coalesce("held_own", "first_held").cast("int").alias("held"),
        previous.cast("int").alias("prev_counter"),
    )


def end_state(folded: DataFrame) -> DataFrame:
    """Per-device state after its last reading, to carry into the next run."""
    last = folded.groupBy("device_id").agg(
        F.max(F.struct(*ORDER, "held", "counter_raw", "faulty", "counter")).alias("s")
    )
    return last.select(
        "device_id",
        F.col("s.held").alias("held"),
        F.col("s.counter_raw").alias("last_raw"),
        F.col("s.faulty").alias("faulty"),
        F.col("s.counter").alias("last_counter"),
        F.col("s.ts").alias("last_ts"),
        F.col("s.reading_id").alias("last_reading_id"),
    )


def tips_from(folded: DataFrame) -> DataFrame:
    """Tips since the previous reading, with 16-bit rollover and implausible drops rejected.

    d = counter - previous counter (0 for a first reading). d >= 0 gives d
    tips; otherwise w = 65536 + d gives w tips when w < 10000, else 0 tips
    and the reading is rejected.
    """
    d = F.when(F.col("prev_counter").isNull(), F.lit(0)).otherwise(F.col("counter") - F.col("prev_counter"))
    wrapped = F.lit(ROLLOVER) + F.col("delta")
    return (
        folded.withColumn("delta", d.cast("int"))
        .withColumn(
            "tips",
            F.when(F.col("delta") >= 0, F.col("delta"))
            .when(wrapped < MAX_WRAP_TIPS, wrapped)
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .withColumn("rejected", (F.col("delta") < 0) & (wrapped >= MAX_WRAP_TIPS))
    )


def rain_factor(devices: DataFrame) -> DataFrame:
    """device_id with its rain factor as a double (0 when null)."""
    return devices.select("device_id", F.coalesce(F.col("rain_factor").cast("double"), F.lit(0.0)).alias("factor"))


def calibrate(tips: DataFrame, factors: DataFrame) -> DataFrame:
    """Millimetres of rain from tips with the gauge factor and a logarithmic correction.

    r = tips * factor, c = 0.0862 * ln|r| - 0.2037, rain = max(0, round(r * |1 - c|, 2)).
    A device that is unregistered or has factor 0 gets 0 with reason 'no_factor'.
    """
    j = tips.join(factors, "device_id", "left").withColumn("factor", F.coalesce(F.col("factor"), F.lit(0.0)))
    r = F.col("tips").cast("double") * F.col("factor")
    c = F.lit(0.0862) * F.log(F.abs(r)) - F.lit(0.2037)
    rain = F.when((F.col("tips") == 0) | (F.col("factor") == 0), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), round_half_away2(r * F.abs(F.lit(1.0) - c)))
    )
    reason = F.when(F.col("factor") == 0, F.lit("no_factor"))
    return j.withColumn("rain_mm", rain).withColumn("reason", reason).drop("factor")


def threshold_flags(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """0/1 flags of leaf wetness and soil probes 1 and 2 strictly above the device thresholds."""
    t = devices.select("device_id", "leaf_threshold", "soil_threshold")
    j = readings.join(t, "device_id", "left")
    leaf_t = F.coalesce(F.col("leaf_threshold"), F.lit(0))
    soil_t = F.coalesce(F.col("soil_threshold"), F.lit(0))

    def flag(v: str, th: Column) -> Column:
        return F.when(F.col(v) > th, F.lit(1)).otherwise(F.lit(0))

    return (
        j.withColumn("leaf_flag", flag("leaf_wetness", leaf_t))
        .withColumn("soil_1_flag", flag("soil_1", soil_t))
        .withColumn("soil_2_flag", flag("soil_2", soil_t))
        .drop("leaf_threshold", "soil_threshold")
    )


def enrich(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Device labels for each reading; devices not fully registered get default labels."""
    registered = devices.where(
        F.col("model_label").isNotNull() & F.col("icon").isNotNull() & F.col("group_id").isNotNull()
    ).select("device_id", *[F.col(c).alias(f"__{c}") for c in LABEL_COLUMNS], F.lit(True).alias("__ok"))
    j = readings.join(registered, "device_id", "left")
    ok = F.col("__ok").isNotNull()
    for c in LABEL_COLUMNS:
        default = (
            F.lit(None).cast("bigint") if c == "group_id" else F.lit(DEFAULT_ICON) if c == "icon" else F.lit(NOT_REGISTERED)
        )
        j = j.withColumn(c, F.when(ok, F.col(f"__{c}")).otherwise(default))
    return j.drop(*[f"__{c}" for c in LABEL_COLUMNS], "__ok")


def clamp(readings: DataFrame, bounds: list[tuple[str, float, float]] = CLAMP_BOUNDS) -> DataFrame:
    """Clamp configured columns into [min, max]; nulls stay null."""
    out = readings
    for col, lo, hi in bounds:
        c = F.col(col)
        typ = readings.schema[col].dataType
        out = out.withColumn(
            col, F.when(c < lo, F.lit(lo).cast(typ)).when(c > hi, F.lit(hi).cast(typ)).otherwise(c)
        )
    return out


def field_shapes(fields: DataFrame) -> DataFrame:
    """field_polygons with flattened edges and the grid cells of their boxes."""
    box = geo.bbox(F.col("rings"))
    return fields.select(
        "field_id", "tenant_id", "unit", "farm", "zone", "field",
        geo.ring_edges(F.col("rings")).alias("edges"),
        F.explode(geo.cells_of_box(box["min_x"], box["min_y"], box["max_x"], box["max_y"])).alias("cell"),
    )


def locate_points(points: DataFrame, fields: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Field containing each distinct (x, y); boundary counts as inside; lowest field_id wins.

    Distinct positions are located once with an equi-join on grid cells and
    an exact even-odd test, then joined back. Points without a position match
    nothing; a hash of the row spreads them over the tasks of that join.
    """
    positions = points.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()).distinct()
    cand = positions.withColumn("cell", geo.cell_of_point(F.col(x), F.col(y))).join(field_shapes(fields), "cell")
    hit = cand.where(geo.point_state(F.col(x), F.col(y), F.col("edges")) > 0)
    best = hit.groupBy(x, y).agg(F.min(F.struct("field_id", "unit", "farm", "zone", "field")).alias("f"))
    located = best.select(x, y, F.lit(0).cast("long").alias("__spread"), "f.field_id", "f.unit", "f.farm", "f.zone", "f.field")
    spread = F.when(F.col(x).isNull() | F.col(y).isNull(), F.xxhash64(*points.columns)).otherwise(0)
    return points.withColumn("__spread", spread).join(located, [x, y, "__spread"], "left").drop("__spread")


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Per device and local hour: rain total and weather means (truncated), minima and maxima.

    Nulls count as 0 throughout. Means are computed in decimals and truncated
    toward zero to two decimals; rain is floored at 0.
    """
    hour = F.date_trunc("hour", F.col("local_ts")).cast("timestamp_ntz")
    z = {m: F.coalesce(F.col(m), F.lit(0).cast(readings.schema[m].dataType)) for m in WEATHER_MEASURES}
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.coalesce(F.col("rain_mm"), F.lit(0.0))).alias("rain_sum")]
    aggs += [F.sum(z[m]).alias(f"sum_{m}") for m in WEATHER_MEASURES]
    aggs += [F.min(z[m]).alias(f"min_{m}") for m in WEATHER_MEASURES if m != "wind_peak"]
    aggs += [F.max(z[m]).alias(f"max_{m}") for m in WEATHER_MEASURES if m != "wind_peak"]
    g = readings.groupBy("device_id", hour.alias("hour")).agg(*aggs)
    cols = [
        "device_id",
        "hour",
        "readings",
        F.greatest(F.round(F.col("rain_sum"), 2), F.lit(0.0)).alias("rain_mm"),
    ]
    cols += [truncate2(F.col(f"sum_{m}") / F.col("readings")).alias(f"avg_{m}") for m in WEATHER_MEASURES]
    cols += [F.col(f"min_{m}").cast("double").alias(f"min_{m}") for m in WEATHER_MEASURES if m != "wind_peak"]
    cols += [F.col(f"max_{m}").cast("double").alias(f"max_{m}") for m in WEATHER_MEASURES if m != "wind_peak"]
    return g.select(*cols)


def latest_n(readings: DataFrame, n: int = 10) -> DataFrame:
    """The n newest readings per device by (ts, reading_id) descending, ranked from 1.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which keeps only
    n rows per device in each task before the shuffle.
    """
    w = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    return readings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def seed_state(readings: DataFrame, cutoff) -> DataFrame:
    """Bootstrap counter state for devices with readings received at or after ``cutoff``.

    Among a device's 10 newest history readings at or before its earliest
    pending time, the newest whose counter is not below its predecessor's in
    that list (the oldest compares with 0; null never qualifies) gives held
    and last_raw; otherwise the first pending reading seeds both.
    """
    is_hist = F.col("received_at") < F.lit(cutoff)
    pending = readings.where(~is_hist).groupBy("device_id").agg(
        F.min(F.struct(*ORDER, "counter")).alias("first_pending")
    )
    hist = readings.where(is_hist).join(pending.select("device_id", F.col("first_pending.ts").alias("t")), "device_id")
    hist = hist.where(F.col("ts") <= F.col("t"))
    top = latest_n(hist, 10)
    w = Window.partitionBy("device_id").orderBy(*ORDER)
    top = top.withColumn("pred", F.lag("counter", 1, 0).over(w))
    good = top.where(F.col("counter").isNotNull() & (F.col("counter") >= F.col("pred")))
    chosen = good.groupBy("device_id").agg(F.max(F.struct(*ORDER, "counter", "pred")).alias("c"))
    j = pending.join(chosen, "device_id", "left")
    has = F.col("c").isNotNull()
    return j.select(
        "device_id",
        F.when(has, F.col("c.counter")).otherwise(F.col("first_pending.counter")).cast("int").alias("held"),
        F.when(has, F.col("c.pred")).otherwise(F.col("first_pending.counter")).cast("int").alias("last_raw"),
        F.lit(False).alias("faulty"),
    )

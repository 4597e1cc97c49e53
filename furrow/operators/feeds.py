"""Satellite and weather feeds: resolve provider polygons, upsert five histories, drain staging.

Merges return the next state of a history table. Plain Parquet has no MERGE,
so an upsert keeps the newest staged row per key (a ``max_by`` aggregate that
combines map-side) and then replaces matching target rows with an anti-join
plus a union; both joins are on the full key, so a hot field spreads over
its many timestamps.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.timefmt import parse_text_ts
from furrow.sources.tables import latest_per_key

FIELD_KEY = ["unit", "farm", "zone", "field"]

# Measure columns of each staged feed, in target-table order.
FEED_MEASURES = {
    "ndvi": ["source", "zoom", "pixels", "usable_area", "cloud_pct", "min", "q1", "median", "q3", "max", "mean", "stddev"],
    "precipitation": ["rain_total", "samples"],
    "uv": ["uv_index"],
    "soil": ["temp_surface", "temp_10cm", "moisture"],
    "weather": ["condition_id", "temperature", "pressure", "humidity", "temp_min", "temp_max", "wind_speed", "wind_dir", "cloud_pct"],
}
FEEDS = list(FEED_MEASURES)
BOOKKEEPING = ["staging_id", "feed", "polygon_id", "ts", "script_version", "processed", "created_at"]
# Extra key columns beyond (field key, ts) per feed.
FEED_EXTRA_KEY = {"ndvi": ["source", "zoom"]}


def resolve_polygons(staged: DataFrame, polygons: DataFrame) -> DataFrame:
    """Staged feed rows joined to the field keys of their provider polygon.

    Inner equi-join on the exact polygon id; a polygon serving two fields
    gives two rows. ``ts`` is parsed from text (null when it does not parse).
    All staged columns are kept, so the merges can read their measures.
    """
    return staged.withColumn("ts", parse_text_ts("ts")).join(polygons.select("polygon_id", *FIELD_KEY), "polygon_id")


def feed_key(feed: str) -> list[str]:
    return [*FIELD_KEY, "ts", *FEED_EXTRA_KEY.get(feed, [])]


def latest_staged(resolved: DataFrame, feed: str) -> DataFrame:
    """Newest staged row (highest staging_id) per key of ``feed`` with a valid time."""
    rows = resolved.where((F.col("feed") == feed) & F.col("ts").isNotNull())
    if feed == "weather":
        rows = rows.withColumn("ts", F.date_trunc("hour", "ts"))
    key = feed_key(feed)
    measures = [m for m in FEED_MEASURES[feed] if m not in key]
    return latest_per_key(rows.select("staging_id", *key, *measures), key, "staging_id")


def _same_key(right: DataFrame, key: list[str]) -> tuple[DataFrame, Column]:
    """``right`` with its key columns renamed, and the condition that joins them; nulls are equal."""
    cond = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])
    return right.withColumnsRenamed({k: f"__{k}" for k in key}), cond


def upsert(target: DataFrame, latest: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Replace target rows whose key is staged and insert new keys; keep the rest."""
    kept = target.join(*_same_key(latest.select(*key), key), "left_anti")
    return kept.select(*columns).unionByName(latest.select(*columns))


def merge_feed(target: DataFrame, resolved: DataFrame, feed: str) -> DataFrame:
    """Upsert one feed's staged rows into its history (precipitation, uv, soil, weather)."""
    key = feed_key(feed)
    columns = [*key, *[m for m in FEED_MEASURES[feed] if m not in key]]
    return upsert(target, latest_staged(resolved, feed), key, columns)


def merge_ndvi(target: DataFrame, resolved: DataFrame, next_id: int) -> DataFrame:
    """Upsert staged NDVI image statistics into the NDVI history.

    Stored keys keep their ``obs_id`` and take the staged statistics, nulls
    included; new keys get ids from ``next_id`` up, unique but not dense
    (partition-offset ids assigned without a shuffle).
    """
    key = feed_key("ndvi")
    columns = ["obs_id", *key, *[m for m in FEED_MEASURES["ndvi"] if m not in key]]
    latest = latest_staged(resolved, "ndvi")
    ids = target.select(*key, "obs_id")
    matched = latest.join(*_same_key(ids, key), "left").select(*latest.columns, "obs_id")
    new_rows = matched.where(F.col("obs_id").isNull()).withColumn(
        "obs_id", F.lit(next_id) + F.monotonically_increasing_id()
    )
    staged = matched.where(F.col("obs_id").isNotNull()).unionByName(new_rows)
    return upsert(target, staged, key, columns)


def drain_feed_staging(staged: DataFrame, polygons: DataFrame) -> DataFrame:
    """Staging rows no feed merge can consume, with the reason.

    A row is consumed when its time parses and its polygon is known (rows
    outvoted by a newer staging id are consumed too). The rest remain, with
    reason 'bad_time' or else 'unknown_polygon'.
    """
    known = polygons.select("polygon_id").distinct()
    tagged = staged.join(known.withColumn("known", F.lit(True)), "polygon_id", "left")
    reason = F.when(parse_text_ts("ts").isNull(), F.lit("bad_time")).when(
        F.col("known").isNull(), F.lit("unknown_polygon")
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("known")


def route_feeds(staged: DataFrame, enabled: list[str] | None = None) -> dict[str, DataFrame]:
    """One staging set per enabled feed: its measures plus the bookkeeping columns."""
    feeds = FEEDS if enabled is None else [f for f in FEEDS if f in set(enabled)]
    return {
        f: staged.where(F.col("feed") == f).select(*BOOKKEEPING, *FEED_MEASURES[f])
        for f in feeds
    }


def _measures(feed: str) -> list[str]:
    return [m for m in FEED_MEASURES[feed] if m not in feed_key(feed)]


def _values(feed: str) -> Column:
    return F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in _measures(feed)])


# Versions of a key are compared within runs of this many staging ids.
VERSION_CHUNK = 1_000_000


def restated_values(resolved: DataFrame, ndvi_history: DataFrame) -> DataFrame:
    """Measures that a later delivery of the same key changed, with the value before and after.

    A key's versions follow each other by staging_id; a stored NDVI row comes
    before all of them. Each version is compared with the one before it,
    which is the last of an earlier chunk of ids where the chunk has none, so
    a key that is delivered very often is spread over its chunks.
    """
    key = ["feed", *FIELD_KEY, "ts", *FEED_EXTRA_KEY["ndvi"]]
    ndvi = F.col("feed") == "ndvi"
    by_feed = F.when(ndvi, _values("ndvi"))
    for feed in FEEDS:
        by_feed = by_feed if feed == "ndvi" else by_feed.when(F.col("feed") == feed, _values(feed))
    ts = F.when(F.col("feed") == "weather", F.date_trunc("hour", "ts")).otherwise(F.col("ts"))
    staged = resolved.where(F.col("ts").isNotNull() & F.col("feed").isin(FEEDS)).select(
        "staging_id", "feed", *FIELD_KEY, ts.alias("ts"), *[F.when(ndvi, F.col(c)).alias(c) for c in FEED_EXTRA_KEY["ndvi"]],
        by_feed.alias("vals"),
    )
    stored = latest_per_key(ndvi_history, feed_key("ndvi"), "obs_id").withColumn("feed", F.lit("ndvi"))
    stored = stored.select(F.lit(None).cast("long").alias("staging_id"), *key, _values("ndvi").alias("vals"))
    versions = stored.unionByName(staged).withColumn("chunk", F.coalesce(F.floor(F.col("staging_id") / VERSION_CHUNK), F.lit(-1)))

    earlier = Window.partitionBy(*key).orderBy("chunk")
    order = F.coalesce("staging_id", F.lit(-1))
    carried = versions.groupBy(*key, "chunk").agg(F.max_by("vals", order).alias("newest"))
    carried = carried.withColumn("carried", F.lag("newest").over(earlier)).drop("newest")
    right, same = _same_key(carried, [*key, "chunk"])
    within = Window.partitionBy(*key, "chunk").orderBy("staging_id")
    compared = versions.join(right, same).withColumn("old", F.coalesce(F.lag("vals").over(within), F.col("carried")))
    changes = F.filter(
        F.zip_with("old", "vals", lambda a, b: F.struct(b["measure"].alias("measure"), a["value"].alias("old_value"), b["value"].alias("new_value"))),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    return compared.select("staging_id", *key, F.explode(changes).alias("c")).select("staging_id", *key, "c.*")

"""Operational reports and feeds: job runs, concurrency, tenant registry, change notifications, tile statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Notification event type of query-result changes (the only type with query records).
QUERY_CHANGE_EVENT = 7
# Operation bit saying that all rows of a table changed, so no row records follow.
ALL_ROWS_BIT = 1

TILE_STATS_SCHEMA = T.StructType(
    [
        T.StructField(
            "tilestats",
            T.StructType(
                [
                    T.StructField(
                        "layers",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("layer", T.StringType()),
                                    T.StructField(
                                        "attributes",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("attribute", T.StringType()),
                                                    T.StructField("count", T.LongType()),
                                                    T.StructField("type", T.StringType()),
                                                    T.StructField("min", T.DoubleType()),
                                                    T.StructField("max", T.DoubleType()),
                                                    T.StructField("values", T.ArrayType(T.StringType())),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def run_history(runs: DataFrame, now) -> DataFrame:
    """Runs newest first with elapsed time as 'hh:mm:ss' up to ``now`` when still running.

    ``runs`` has run_id, job, started_at, finished_at (null while running).
    Hours are not wrapped at 24.
    """
    end = F.coalesce(F.col("finished_at"), F.lit(now).cast("timestamp"))
    secs = F.greatest(F.unix_seconds(end) - F.unix_seconds(F.col("started_at")), F.lit(0))
    elapsed = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("long"), ((secs % 3600) / 60).cast("long"), secs % 60)
    return runs.select(
        "run_id", "job", "started_at", "finished_at",
        F.col("finished_at").isNull().alias("running"), secs.alias("elapsed_s"), elapsed.alias("elapsed"),
    ).orderBy(F.col("started_at").desc(), F.col("run_id").desc())


def running_counts(runs: DataFrame, limits: DataFrame) -> DataFrame:
    """Active runs per job beside the job's concurrency limit and block flag (jobs without runs show 0)."""
    active = runs.where(F.col("finished_at").isNull()).groupBy("job").agg(F.count(F.lit(1)).alias("running"))
    running = F.coalesce(F.col("running"), F.lit(0))
    return limits.join(active, "job", "left").select(
        "job", running.alias("running"), "max_running", "blocked",
        ((running < F.col("max_running")) & ~F.col("blocked")).alias("can_start"),
    )


def register_tenants(registry: DataFrame, owners: DataFrame) -> DataFrame:
    """Registry (tenant_id, owner) after giving every new owner name the next ids in name order.

    Known owners keep their id; ids continue after the largest one. New
    owners are few (one per tenant), so they are numbered in one ordered
    window over the distinct new names only.
    """
    known = registry.select("tenant_id", "owner")
    new = owners.select("owner").where(F.col("owner").isNotNull()).distinct().join(known, "owner", "left_anti")
    top = known.agg(F.max("tenant_id")).first()[0] or 0
    numbered = new.withColumn("n", F.row_number().over(Window.orderBy("owner")))
    created = numbered.select((F.lit(top) + F.col("n")).cast("long").alias("tenant_id"), "owner")
    return known.unionByName(created)


def flatten_changes(notifications: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(events, queries, tables, rows) records of change notifications.

    A notification has notification_id, event_type, queries: array of
    (query_id, tables: array of (table_name, operation, rows: array of
    row_id)). Only query-change events have query records, and a table whose
    operation has the all-rows bit gets no row records. Every row is kept.
    """
    events = notifications.select("notification_id", "event_type", F.size(F.coalesce("queries", F.array())).alias("queries"))
    q = notifications.where(F.col("event_type") == QUERY_CHANGE_EVENT).select(
        "notification_id", F.explode("queries").alias("q")
    )
    queries = q.select("notification_id", F.col("q.query_id").alias("query_id"))
    t = q.select("notification_id", F.col("q.query_id").alias("query_id"), F.explode("q.tables").alias("t"))
    tables = t.select(
        "notification_id", "query_id", F.col("t.table_name").alias("table_name"), F.col("t.operation").alias("operation"),
        (F.col("t.operation").bitwiseAND(ALL_ROWS_BIT) != 0).alias("all_rows"),
    )
    rows = t.where(F.col("t.operation").bitwiseAND(ALL_ROWS_BIT) == 0).select(
        "notification_id", "query_id", F.col("t.table_name").alias("table_name"), F.explode("t.rows").alias("row_id")
    )
    return events, queries, tables, rows


def flatten_tile_stats(maps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(attributes, values) of each map's tile statistics, read from the JSON text at ``$.json``.

    Attributes come from the first layer: name, type, count, min and max;
    values are its distinct values with their double quotes removed.
    """
    doc = F.from_json(F.get_json_object(F.col("document"), "$.json"), TILE_STATS_SCHEMA)
    first = maps.select("map_id", doc["tilestats"]["layers"][0]["attributes"].alias("attrs"))
    attrs = first.select("map_id", F.explode("attrs").alias("a"))
    attributes = attrs.select(
        "map_id", F.col("a.attribute").alias("attribute"), F.col("a.type").alias("type"),
        F.col("a.count").alias("distinct_values"), F.col("a.min").alias("min_value"), F.col("a.max").alias("max_value"),
    )
    values = attrs.select("map_id", F.col("a.attribute").alias("attribute"), F.posexplode("a.values").alias("pos", "value"))
    values = values.select("map_id", "attribute", (F.col("pos") + 1).alias("position"),
                           F.regexp_replace("value", '"', "").alias("value"))
    return attributes, values

"""Checks of stored and staged tables against lists of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.rules import Rule, broken_rules
from furrow.sources.tables import read_table

FIELD = ("unit", "farm", "zone", "field")

DEFAULT_RULES = [
    Rule("order_snapshot", "crew_filled", "filled", ("crew_id",)),
    Rule("order_snapshot", "status_allowed", "allowed", ("status",), allowed=("0", "1", "2")),
    Rule("order_snapshot", "line_unique", "unique", ("order_id", *FIELD, "supply_id")),
    Rule("order_snapshot", "crew_parent", "parent", ("crew_id",), parent="crews"),
    Rule("order_snapshot", "field_parent", "parent", FIELD, parent="field_polygons"),
    Rule("feed_staged", "polygon_parent", "parent", ("polygon_id",), parent="feed_polygons"),
    Rule("feed_staged", "value_unique", "unique", ("feed", "polygon_id", "ts", "source", "zoom")),
    Rule("ndvi_history", "image_unique", "unique", (*FIELD, "ts", "source", "zoom")),
    Rule("ndvi_history", "field_parent", "parent", FIELD, parent="field_polygons"),
    Rule("work_log", "state_allowed", "allowed", ("state",), allowed=("E", "S", "P", "D", "M")),
    Rule("work_log", "group_filled", "filled", ("activity_group",)),
    Rule("work_log", "field_parent", "parent", FIELD, parent="field_polygons"),
]


def validate_rows(spark: SparkSession, base: str, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Every rule that a row of the order, feed and history tables breaks."""
    names = {r.table for r in rules} | {r.parent for r in rules if r.parent}
    return broken_rules({n: read_table(spark, base, n) for n in names}, rules)

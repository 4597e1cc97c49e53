"""The claimed queue through breaks, and one hand-made case per kind of rule."""

from __future__ import annotations

from furrow.operators.rules import Rule, broken_rules
from furrow.plans import gauges


def values(df) -> list[int]:
    return sorted(r[0] for r in df.collect())


def test_every_kind_of_rule(spark):
    schema = "id long, a string, b int, doc string"
    rows = [(1, "x", 1, "{}"), (2, "x", 1, '{"k": [1, null]}'), (3, None, None, "null"), (4, None, None, "{"), (5, "X", 7, None), (6, "y", None, "")]
    tables = {"t": spark.createDataFrame(rows, schema), "p": spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "a string, b int")}
    rules = [
        Rule("t", "filled", "filled", ("a", "b")),
        Rule("t", "allowed", "allowed", ("a",), allowed=("x", "y")),
        Rule("t", "json", "json", ("doc",)),
        Rule("t", "unique", "unique", ("a", "b")),
        Rule("t", "parent", "parent", ("a", "b"), parent="p"),
    ]
    found = {(r.rule, r.row_id) for r in broken_rules(tables, rules).collect()}
    want = {"filled": [3, 4, 6], "allowed": [5], "json": [4, 6], "unique": [1, 2, 3, 4], "parent": [5]}
    assert found == {(rule, i) for rule, ids in want.items() for i in ids}
    assert found == {(r.rule, r.row_id) for r in broken_rules(tables, rules[::-1]).collect()}

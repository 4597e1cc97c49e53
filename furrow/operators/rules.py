"""Rules about table rows, given as data, and the rules that each row breaks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One rule of a table.

    Kinds: filled (no column is null), allowed (a value is null or among
    ``allowed``), json (a text is null or valid JSON), unique (no other row
    has the same values, nulls being equal) and parent (a row of table
    ``parent`` has the same values in the columns of the same names; rows
    with a null among them pass). Text compares exactly.
    """

    table: str
    name: str
    kind: str
    columns: tuple[str, ...]
    allowed: tuple = ()
    parent: str | None = None


def _by_row(rule: Rule) -> Column:
    """Whether a row breaks a rule that needs no other row."""
    columns = [F.col(c) for c in rule.columns]
    if rule.kind == "filled":
        broken = [c.isNull() for c in columns]
    elif rule.kind == "allowed":
        broken = [c.isNotNull() & ~c.isin(*rule.allowed) for c in columns]
    elif rule.kind == "json":
        broken = [c.isNotNull() & F.try_parse_json(c).isNull() for c in columns]
    else:
        raise ValueError(f"rule {rule.name}: unknown kind {rule.kind}")
    return reduce(lambda a, b: a | b, broken)


def _by_others(rows: DataFrame, rule: Rule, flag: str, tables: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with a column ``flag``: whether the row breaks a rule about other rows.

    The other rows are reduced to one per value first, so rows are never multiplied and a common value costs one row.
    """
    names = [f"{flag}_{i}" for i in range(len(rule.columns))]
    if rule.kind == "unique":
        others = rows.groupBy(*rule.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    else:
        others = tables[rule.parent].select(*rule.columns).dropna().distinct()
    others = others.toDF(*names).withColumn(flag, F.lit(True))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(rule.columns, names)])
    joined = rows.join(others, same, "left").drop(*names)
    found = F.col(flag).isNotNull()
    if rule.kind == "parent":
        found = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rule.columns]) & ~found
    return joined.withColumn(flag, found)


def broken_rules(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """table_name, row_id (the table's first column) and rule: one row per row and rule that it breaks."""
    parts = []
    for table in sorted({r.table for r in rules}):
        own = [r for r in rules if r.table == table]
        rows = tables[table]
        used = sorted({c for r in own for c in r.columns})
        rows = rows.select(F.col(rows.columns[0]).cast("long").alias("row_id"), *used)
        flags = {}
        for i, rule in enumerate(own):
            if rule.kind in ("unique", "parent"):
                rows = _by_others(rows, rule, f"broken_{i}", tables)
                flags[rule.name] = F.col(f"broken_{i}")
            else:
                flags[rule.name] = _by_row(rule)
        names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in flags.items()]))
        parts.append(rows.select(F.lit(table).alias("table_name"), "row_id", F.explode(names).alias("rule")))
    return reduce(DataFrame.unionByName, parts)

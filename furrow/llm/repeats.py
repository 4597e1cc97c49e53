"""Removal of long byte strings that occur more than once, over a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.anchors import BEFORE, LENGTH, Hashed, anchors
from furrow.llm.interval_tree import repeated_reach
from furrow.llm.store import Store, map_columns, slices

# Surroundings of one gram compared in one task; larger groups are dealt out and then split by what they share.
GROUP = 20_000

_ANCHOR = "doc long, print long, place int, gram long, seen long, low int, high int"
# An open anchor: covered already are strings that begin least to most bytes before it; asked are those from low to high.
_OPEN = "doc long, print long, place int, least int, most int, wanted boolean, low int, high int, core long, before binary, after binary"
_KINDS = [pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.bool_(), *[pa.int32()] * 2, pa.int64(), *[pa.binary()] * 2]


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, the UTF-8 bytes of the text, and what tells documents apart: the id and a hash of the text."""
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("print")
    return docs.select("doc_id", *key, F.col("text").cast("binary").alias("data"))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every text; low and high say how far the strings that pick one begin before it."""
    for batch in batches:
        for part in slices(batch):
            columns: list[list[np.ndarray]] = [[] for _ in range(7)]
            for doc, mark, text in zip(*(part.column(n).to_pylist() for n in ("doc", "print", "data"))):
                places, grams, seen, low, high = anchors(np.frombuffer(text or b"", np.uint8))
                if len(places):
                    own = np.full(len(places), doc), np.full(len(places), mark), places, grams.view(np.int64), seen.view(np.int64), low, high
                    for column, values in zip(columns, own):
                        column.append(values)
            if columns[0]:
                kinds = [np.int64, np.int64, np.int32, np.int64, np.int64, np.int32, np.int32]
                arrays = [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "print", "place", "gram", "seen", "low", "high"])


def _surroundings(cols: dict) -> dict:
    """The bytes that each open anchor of a text sees, before it (nearest first) and from it on."""
    out: dict[str, list] = {n.split()[0]: [] for n in _OPEN.split(", ")}
    for doc, mark, text, spots in zip(*(cols[n].to_pylist() for n in ("doc", "print", "data", "spots"))):
        for s in spots:
            place = s["place"]
            covered = (LENGTH, -1) if s["wanted"] else (0, BEFORE)
            before, after = text[place - s["high"] : place][::-1], text[place : place - s["low"] + LENGTH]
            row = doc, mark, place, *covered, s["wanted"], 0, BEFORE, s["gram"], before, after
            for column, value in zip(out.values(), row):
                column.append(value)
    return {n: pa.array(v, k) for (n, v), k in zip(out.items(), _KINDS)}


def _rows(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of one array, filled with zeros, and their lengths."""
    flat = b"".join([p.ljust(width, b"\0") for p in parts])
    return np.frombuffer(flat, np.uint8).reshape(len(parts), width), np.fromiter(map(len, parts), np.int64, len(parts))


def _core(before: bytes, after: bytes, low: int, high: int) -> int | None:
    """Hash of what all strings that begin ``low`` to ``high`` bytes before the gram share; None where the anchor has no such string."""
    if len(before) < low or len(after) < LENGTH - high:
        return None
    data = np.frombuffer(before[:low][::-1] + after[: LENGTH - high], np.uint8)
    return int(Hashed(data).parts(np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _decide(members: list[dict]) -> Iterator[tuple]:
    """Newly covered ranges of a group's members, and for groups in several parts the halves that are still open.

    A member whose half is covered goes on only for others to be compared
    with, so one of those that look alike there is enough.
    """
    before, n_before = _rows([m["before"] for m in members], BEFORE)
    after, n_after = _rows([m["after"] for m in members], LENGTH)
    low, high, whole = members[0]["low"], members[0]["high"], members[0]["parts"] == 1
    if low == high:  # the shared core is the string itself
        least, most = np.full(len(members), low), np.full(len(members), low)
    else:
        least, most = repeated_reach(before, after, n_before, n_after)
    middle, shown = (low + high) // 2, set()
    for m, a, b in zip(members, least.tolist(), most.tolist()):
        key = m["doc"], m["print"], m["place"]
        known = min(a, m["least"]), max(b, m["most"])
        if known != (m["least"], m["most"]):
            yield *key, m["place"] - b, m["place"] - a + LENGTH, *[None] * 8
        if not whole and low < high:
            for x, y in ((low, middle), (middle + 1, high)):
                core = _core(m["before"], m["after"], x, y)
                if core is None:
                    continue
                sight = m["before"][:y], m["after"][: LENGTH - x]
                wanted = known[0] > LENGTH - len(sight[1]) or known[1] < len(sight[0])
                if wanted or (x, sight) not in shown:
                    shown.add((x, sight))
                    yield *key, None, None, *known, wanted, x, y, core, *sight


_STEP = _OPEN.replace("place int, ", "place int, start int, stop int, ")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group; each group is decided as a whole."""
    names = [f.split()[0] for f in _STEP.split(", ")]
    kinds = [*_KINDS[:3], pa.int32(), pa.int32(), *_KINDS[3:]]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    held, group, rows = [], None, []
    for batch in batches:
        for row in batch.to_pylist():
            key = row["core"], row["low"], row["part"]
            if key != group and held:
                rows += _decide(held)
                held = []
                if len(rows) > 10_000:
                    yield table(rows)
                    rows = []
            group = key
            held.append(row)
    if held:
        rows += _decide(held)
    if rows:
        yield table(rows)


def repeated_ranges(docs: DataFrame, store: Store) -> DataFrame:
    """(doc, print, start, stop): byte ranges made up of strings of LENGTH bytes that also start elsewhere.

    Copies of such a string have an anchor in common, so only anchors with
    an equal partner matter. Where all that an anchor sees occurs again, all
    of it is covered, and only one of the copies goes on. Different
    surroundings of the same gram are sorted and compared.
    """
    found = store.save(_keyed(docs).drop("doc_id").mapInArrow(_anchors, _ANCHOR), "anchors")
    one = [F.first(c).alias(c) for c in ("doc", "print", "place", "low", "high")]
    kinds = store.save(found.groupBy("gram", "seen").agg(F.count("*").alias("n"), *one), "surroundings")
    whole = found.join(kinds.where("n > 1").select("gram", "seen"), ["gram", "seen"])
    ranges = [whole.selectExpr("doc", "print", "place - high as start", f"place - low + {LENGTH} as stop")]
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    spots = kinds.join(mixed, "gram").groupBy("doc", "print").agg(
        F.collect_list(F.struct("place", "low", "high", "gram", (F.col("n") == 1).alias("wanted"))).alias("spots")
    )
    texts = _keyed(docs).drop("doc_id").join(spots, ["doc", "print"])
    rows = store.save(map_columns(texts.dropDuplicates(["doc", "print"]), _surroundings, _OPEN), "open")
    while not rows.isEmpty():
        groups = rows.groupBy("core", "low", "high").agg(F.count("*").alias("n"), F.max("wanted").alias("any")).where("n > 1 and any")
        groups = groups.select("core", "low", "high", F.ceil(F.col("n") / GROUP).alias("parts"))
        dealt = rows.join(groups, ["core", "low", "high"]).withColumn("part", F.pmod(F.xxhash64("doc", "place"), "parts"))
        dealt = dealt.repartition("core", "low", "part").sortWithinPartitions("core", "low", "part")
        step = store.save(dealt.mapInArrow(_compare, _STEP), "decided")
        ranges.append(step.where("start is not null").select("doc", "print", "start", "stop"))
        rows = step.where("core is not null").drop("start", "stop")
    return reduce(DataFrame.union, ranges)


def _cut(cols: dict) -> dict:
    """Take the ranges out of each text."""
    sizes, removed, spans, kept = [], [], [], []
    for text, ranges in zip(cols["data"].to_pylist(), cols["ranges"].to_pylist()):
        text, at, parts, count = text or b"", 0, [], 0
        for r in sorted(ranges or (), key=lambda r: r["start"]):
            if r["start"] > at or not count:
                parts.append(text[at : r["start"]])
                count += 1
            at = max(at, r["stop"])
        parts.append(text[at:])
        rest = b"".join(parts)
        for column, value in ((sizes, len(text)), (removed, len(text) - len(rest)), (spans, count), (kept, rest)):
            column.append(value)
    numbers = {n: pa.array(v, pa.int64()) for n, v in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans))}
    return {**cols, **numbers, "kept": pa.array(kept, pa.binary())}


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Take every byte out that lies in a string of 400 bytes that also starts anywhere else.

    ``docs`` has doc_id and text, taken as UTF-8 bytes; strings never cross
    documents and are judged on the input. Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (runs taken out) and kept (the bytes
    left, joined). A null text is empty. Rows that repeat an id and a text
    are copies of each other.
    """
    store = Store(spark, "repeats")
    ranges = store.save(repeated_ranges(docs, store), "ranges")
    per_doc = ranges.groupBy("doc", "print").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    joined = _keyed(docs).join(per_doc, ["doc", "print"], "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_columns(joined.select("doc_id", "data", "ranges"), _cut, schema)

"""Machine telemetry: validate segments, draw them, and relate and clip them against fields.

Every spatial step is one job over the segments, with no shuffle beyond the
replay dedupe by ``segment_id``:

1. Candidate fields come from an equi-join on (tenant, grid cell) between
   the cells of each segment's box and a stored table of field cells
   (Spark broadcasts it while it is small). A segment whose box covers more than
   ``MAX_CELLS`` fine cells (a stray position far off) is matched on a
   coarse grid, or failing that on one cell per tenant, so no segment is
   lost and none explodes into many cells.
2. Each (segment, field) pair is analysed by one column expression over the
   field's edges. A segment is straight, so its intersection with a field
   is a set of intervals of the fraction t in [0, 1]: the crossings with
   the edges are sorted, and the midpoint of each span is tested with the
   even-odd rule. Concave fields and holes need nothing special.
3. The pairs of a segment are gathered back (the data is still clustered by
   ``segment_id``), and the outside remainder and part numbers are derived
   from that small per-segment array.

Each heavy expression is used exactly once, and no filter is placed
on a derived column, so Catalyst never copies the edge loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import geo
from furrow.functions.sizing import sized
from furrow.sources.tables import collapse_replays

SEGMENT_COLUMNS = [
    "segment_id", "tenant_id", "machine_id", "machine_type", "implement_id", "crew_id", "operator_id",
    "shift_id", "operation_id", "event_operation_id", "stop_reason_id", "state", "start_ts", "end_ts",
    "start_lon", "start_lat", "end_lon", "end_lat", "duration_s", "distance_m", "implement_width_m",
    "speed", "wind_speed", "rpm", "fuel_rate", "created_at", "updated_at",
]
# Crossing fractions are rounded to this many digits, so cuts closer than about
# 0.2 micrometres on a 200 m segment are one cut.
T_DIGITS = 9
NEARBY_METRES = 10.0
# A segment's box is matched on the finest grid level where it covers at most this many cells.
MAX_CELLS = 64

SPAN = "struct<a:double,b:double>"
PAIR_TYPE = f"struct<relation:string,spans:array<{SPAN}>,distance_m:double>"


def validate_segments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct segments, quarantine with segment_id and reason).

    Replays are identical rows and collapse to one. A row ending before it
    starts ('end_before_start') or lacking an end position
    ('no_end_position') is quarantined.
    """
    distinct = collapse_replays(raw, "segment_id")
    reason = F.when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start")).when(
        F.col("end_lon").isNull() | F.col("end_lat").isNull(), F.lit("no_end_position")
    )
    tagged = distinct.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull()).select(
        "segment_id", "reason"
    )


def draw(segments: DataFrame) -> DataFrame:
    """Add kind ('line' or 'point') and drawn coordinates x0, y0, x1, y1.

    A line needs both longitude and latitude to change; otherwise the
    segment is the point (start_lon, end_lat).
    """
    is_line = (F.col("end_lon") != F.col("start_lon")) & (F.col("end_lat") != F.col("start_lat"))
    return segments.withColumns(
        {
            "kind": F.when(is_line, F.lit("line")).otherwise(F.lit("point")),
            "x0": F.col("start_lon"),
            "y0": F.when(is_line, F.col("start_lat")).otherwise(F.col("end_lat")),
            "x1": F.when(is_line, F.col("end_lon")).otherwise(F.col("start_lon")),
            "y1": F.col("end_lat"),
        }
    )


def field_shapes(fields: DataFrame) -> DataFrame:
    """field_polygons with flattened edges and the outer ring's box."""
    box = geo.bbox(F.col("rings"))
    return fields.select(
        "field_id", "tenant_id", "unit", "farm", "zone", "field", "rings",
        geo.ring_edges(F.col("rings")).alias("edges"),
        box["min_x"].alias("f_min_x"), box["max_x"].alias("f_max_x"),
        box["min_y"].alias("f_min_y"), box["max_y"].alias("f_max_y"),
    )


def _levelled_cells(lo_x: Column, lo_y: Column, hi_x: Column, hi_y: Column) -> Column:
    """Cells of a box on the finest grid level where it covers at most ``MAX_CELLS`` cells.

    Level 0 is the fine grid, level 1 the coarse one, and level 2 a single
    cell holding all of a tenant's fields, so every box, however large,
    gets a bounded number of cells.
    """
    def count(size: float) -> Column:
        return (F.floor(hi_x / size) - F.floor(lo_x / size) + 1) * (F.floor(hi_y / size) - F.floor(lo_y / size) + 1)

    def tagged(level: int, size: float) -> Column:
        return F.transform(
            geo.cells_of_box(lo_x, lo_y, hi_x, hi_y, size),
            lambda c: F.struct(F.lit(level).alias("level"), c["cx"].alias("cx"), c["cy"].alias("cy")),
        )

    whole = F.array(F.struct(F.lit(2).alias("level"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy")))
    return (
        F.when(count(geo.GRID_DEG) <= MAX_CELLS, tagged(0, geo.GRID_DEG))
        .when(count(geo.COARSE_GRID_DEG) <= MAX_CELLS, tagged(1, geo.COARSE_GRID_DEG))
        .otherwise(whole)
    )


def field_cells(fields: DataFrame) -> DataFrame:
    """(tenant_id, cell, field_id, box, edges) for each field at every grid level (a small table)."""
    shapes = field_shapes(fields)
    box = [F.col("f_min_x"), F.col("f_min_y"), F.col("f_max_x"), F.col("f_max_y")]
    levels = F.concat(
        F.transform(geo.cells_of_box(*box, geo.GRID_DEG), lambda c: F.struct(F.lit(0).alias("level"), c["cx"].alias("cx"), c["cy"].alias("cy"))),
        F.transform(geo.cells_of_box(*box, geo.COARSE_GRID_DEG), lambda c: F.struct(F.lit(1).alias("level"), c["cx"].alias("cx"), c["cy"].alias("cy"))),
        F.array(F.struct(F.lit(2).alias("level"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))),
    )
    return shapes.select("tenant_id", "field_id", "edges", "f_min_x", "f_min_y", "f_max_x", "f_max_y", F.explode(levels).alias("cell"))


def _owning_cell(cell: Column) -> Column:
    """The one cell of ``cell``'s level holding the low corner of the segment and field boxes' overlap.

    Keeping a candidate only in that cell finds each (segment, field) once,
    however many cells they share.
    """
    size = F.when(cell["level"] == 0, F.lit(geo.GRID_DEG)).otherwise(F.lit(geo.COARSE_GRID_DEG))
    cx = F.floor(F.greatest(F.col("lo_x"), F.col("f_min_x")) / size).cast("long")
    cy = F.floor(F.greatest(F.col("lo_y"), F.col("f_min_y")) / size).cast("long")
    return (cell["level"] == 2) | ((cell["cx"] == cx) & (cell["cy"] == cy))


def candidates(drawn: DataFrame, fields: DataFrame, margin_m: float = 0.0) -> DataFrame:
    """Each drawn segment once per field whose box meets the segment's box (grown by ``margin_m``).

    Columns: segment_id, the segment's other columns packed as ``seg``, field_id
    and edges (null for a segment's cells that meet no field). One pass over the segments:
    their cells are exploded and equi-joined to the stored field cells on
    (tenant, level, cell); while Spark broadcasts those, the result keeps
    the segments' partitioning by segment_id.
    """
    mx, my = geo.margin_deg(margin_m, F.col("y0")) if margin_m else (0.0, 0.0)
    lo_x, lo_y = F.least("x0", "x1") - mx, F.least("y0", "y1") - my
    hi_x, hi_y = F.greatest("x0", "x1") + mx, F.greatest("y0", "y1") + my
    cells = sized(field_cells(fields))
    exploded = drawn.select(
        "segment_id", "tenant_id", F.struct(*[F.col(c) for c in drawn.columns if c != "segment_id"]).alias("seg"),
        lo_x.alias("lo_x"), lo_y.alias("lo_y"), hi_x.alias("hi_x"), hi_y.alias("hi_y"),
        F.explode(_levelled_cells(lo_x, lo_y, hi_x, hi_y)).alias("cell"),
    )
    meets = (
        (exploded["tenant_id"] == cells["tenant_id"]) & (exploded["cell"] == cells["cell"])
        & (F.col("f_min_x") <= F.col("hi_x")) & (F.col("f_max_x") >= F.col("lo_x"))
        & (F.col("f_min_y") <= F.col("hi_y")) & (F.col("f_max_y") >= F.col("lo_y"))
        & _owning_cell(exploded["cell"])
    )
    return exploded.join(cells, meets, "left").select("segment_id", "seg", "field_id", "edges")


def _crossing_ts(x0: Column, y0: Column, dx: Column, dy: Column, e: Column) -> Column:
    """Fractions t at which the segment meets edge ``e`` (one, two for collinear overlap, or none)."""
    ex = e["x1"] - e["x0"]
    ey = e["y1"] - e["y0"]
    denom = dx * ey - dy * ex
    wx = e["x0"] - x0
    wy = e["y0"] - y0
    t = (wx * ey - wy * ex) / denom
    u = (wx * dy - wy * dx) / denom
    len2 = dx * dx + dy * dy
    ta = (wx * dx + wy * dy) / len2
    tb = ((e["x1"] - x0) * dx + (e["y1"] - y0) * dy) / len2
    collinear = (wx * dy - wy * dx) == 0
    none = F.array().cast("array<double>")
    proper = F.when((t >= 0) & (t <= 1) & (u >= 0) & (u <= 1), F.array(t)).otherwise(none)
    overlap = F.filter(F.array(ta, tb), lambda v: (v >= 0) & (v <= 1))
    return F.when(denom != 0, proper).when(collinear, overlap).otherwise(none)


def _point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    vx, vy = bx - ax, by - ay
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * vx + (py - ay) * vy) / len2))).otherwise(
        F.lit(0.0)
    )
    qx, qy = ax + t * vx, ay + t * vy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def _edge_distance_m(edges: Column) -> Column:
    """Least distance in metres between the drawn segment and the field's edges.

    The local plane has its origin at the segment's start, and metres per
    degree of longitude at its latitude come from the ``kx`` column, so the
    per-edge work is plain arithmetic.
    """
    kx, ky = F.col("kx"), F.lit(geo.METRES_PER_DEG_LAT)
    bx, by = (F.col("x1") - F.col("x0")) * kx, (F.col("y1") - F.col("y0")) * ky
    zero = F.lit(0.0)

    def one(e: Column) -> Column:
        cx, cy = (e["x0"] - F.col("x0")) * kx, (e["y0"] - F.col("y0")) * ky
        dx, dy = (e["x1"] - F.col("x0")) * kx, (e["y1"] - F.col("y0")) * ky
        return F.least(
            _point_segment_distance(zero, zero, cx, cy, dx, dy),
            _point_segment_distance(bx, by, cx, cy, dx, dy),
            _point_segment_distance(cx, cy, zero, zero, bx, by),
            _point_segment_distance(dx, dy, zero, zero, bx, by),
        )

    return F.array_min(F.transform(edges, one))


def _line_analysis(edges: Column, with_distance: bool) -> Column:
    """Relation, inside spans and distance of a line segment against one field.

    Pieces between consecutive cuts are classified by their midpoint
    (2 interior, 1 boundary, 0 outside); adjacent pieces in the closed area
    merge into spans. 'inside' needs an interior piece and no outside one,
    'overlap' an interior piece, 'touch' any shared point.
    """
    x0, y0, x1, y1 = F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1")
    dx, dy = x1 - x0, y1 - y0
    cuts = F.array_sort(
        F.array_distinct(
            F.transform(
                F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.flatten(F.transform(edges, lambda e: _crossing_ts(x0, y0, dx, dy, e)))),
                lambda t: F.round(t, T_DIGITS),
            )
        )
    )
    piece_type = "array<struct<a:double,b:double,s:int>>"
    start = F.struct(
        F.lit(None).cast("double").alias("prev"), F.lit(0).alias("n"), F.array().cast(piece_type).alias("pieces")
    )

    def add_cut(acc: Column, t: Column) -> Column:
        mid = (acc["prev"] + t) / 2
        piece = F.struct(acc["prev"].alias("a"), t.alias("b"), geo.point_state(x0 + dx * mid, y0 + dy * mid, edges).alias("s"))
        return F.struct(
            t.alias("prev"),
            (acc["n"] + 1).alias("n"),
            F.when(acc["prev"].isNull(), acc["pieces"]).otherwise(F.concat(acc["pieces"], F.array(piece))).alias("pieces"),
        )

    summary_start = F.struct(
        F.lit(False).alias("interior"), F.lit(True).alias("whole"), F.lit(False).alias("any_in"),
        F.array().cast(f"array<{SPAN}>").alias("spans"),
    )

    def add_piece(acc: Column, p: Column) -> Column:
        spans = acc["spans"]
        last = F.element_at(spans, -1)
        extend = (F.size(spans) > 0) & (last["b"] == p["a"])
        grown = F.when(
            extend,
            F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(1))), F.array(F.struct(last["a"].alias("a"), p["b"].alias("b")))),
        ).otherwise(F.concat(spans, F.array(F.struct(p["a"].alias("a"), p["b"].alias("b")))))
        return F.struct(
            (acc["interior"] | (p["s"] == 2)).alias("interior"),
            (acc["whole"] & (p["s"] >= 1)).alias("whole"),
            (acc["any_in"] | (p["s"] >= 1)).alias("any_in"),
            F.when(p["s"] >= 1, grown).otherwise(spans).alias("spans"),
        )

    def finish(acc: Column) -> Column:
        def summarise(s: Column) -> Column:
            ends_on_edge = F.exists(edges, lambda e: geo.on_edge(x0, y0, e) | geo.on_edge(x1, y1, e))
            relation = (
                F.when(s["interior"] & s["whole"], F.lit("inside"))
                .when(s["interior"], F.lit("overlap"))
                .when((acc["n"] > 2) | s["any_in"] | ends_on_edge, F.lit("touch"))
            )
            dist = F.when(relation.isNotNull(), F.lit(0.0)).otherwise(_edge_distance_m(edges)) if with_distance else F.lit(None)
            return F.struct(relation.alias("relation"), s["spans"].alias("spans"), dist.cast("double").alias("distance_m"))

        return F.aggregate(acc["pieces"], summary_start, add_piece, summarise)

    return F.aggregate(cuts, start, add_cut, finish)


def _point_analysis(edges: Column, with_distance: bool) -> Column:
    def classify(state: Column) -> Column:
        relation = F.when(state == 2, F.lit("inside")).when(state == 1, F.lit("touch"))
        dist = F.when(state > 0, F.lit(0.0)).otherwise(_edge_distance_m(edges)) if with_distance else F.lit(None)
        return F.struct(relation.alias("relation"), F.array().cast(f"array<{SPAN}>").alias("spans"), dist.cast("double").alias("distance_m"))

    # One state per point, passed through a one-element array so it is computed once.
    return F.aggregate(F.array(geo.point_state(F.col("x0"), F.col("y0"), edges)), F.lit(0), lambda acc, s: s, classify)


def locate(drawn: DataFrame, fields: DataFrame, margin_m: float = 0.0, with_distance: bool = False) -> DataFrame:
    """One row per drawn segment with its columns and ``pairs``: its analysed candidate fields.

    ``pairs`` is ``array<struct<field_id, relation, spans, distance_m>>``;
    relation is null for a candidate the segment does not meet. The
    per-segment array is bounded by the number of fields near one segment.
    The final aggregation is clustered by segment_id like its input, so it
    adds no shuffle. For that, segment_id stays a column of its own all the way.
    """
    cand = candidates(drawn, fields, margin_m).select("segment_id", "seg.*", "field_id", "edges")
    if with_distance:
        cand = cand.withColumn("kx", geo.lon_scale(F.col("y0")))
    analysed = cand.withColumn(
        "a",
        F.when(F.col("kind") == "line", _line_analysis(F.col("edges"), with_distance)).otherwise(
            _point_analysis(F.col("edges"), with_distance)
        ),
    )
    pair = F.when(
        F.col("field_id").isNotNull(),
        F.struct(
            F.col("field_id"), F.col("a")["relation"].alias("relation"), F.col("a")["spans"].alias("spans"),
            F.col("a")["distance_m"].alias("distance_m"),
        ),
    )
    seg_cols = [c for c in drawn.columns if c != "segment_id"]
    packed = F.struct(*[F.col(c) for c in seg_cols])
    return analysed.groupBy("segment_id").agg(F.any_value(packed).alias("seg"), F.collect_list(pair).alias("pairs")).select(
        "segment_id", "seg.*", "pairs"
    )


def relate(drawn: DataFrame, fields: DataFrame) -> DataFrame:
    """Fields each segment touches or crosses; a segment meeting none appears once with nulls."""
    located = locate(drawn.select("segment_id", "tenant_id", "kind", "x0", "y0", "x1", "y1"), fields)
    met = F.filter("pairs", lambda p: p["relation"].isNotNull())
    return located.select("segment_id", F.explode_outer(met).alias("p")).select(
        "segment_id", F.col("p.field_id").alias("field_id"), F.col("p.relation").alias("relation")
    )


def nearby(drawn: DataFrame, fields: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """(segment, field) pairs of one tenant within ``metres`` on the local plane, with the distance.

    The distance is 0 when the drawn segment meets the field's closed area,
    otherwise the least distance between the segment and the field's edges.
    """
    located = locate(
        drawn.select("segment_id", "tenant_id", "kind", "x0", "y0", "x1", "y1"), fields, margin_m=metres, with_distance=True
    )
    near = F.filter("pairs", lambda p: p["distance_m"] <= metres)
    return located.select("segment_id", F.explode(near).alias("p")).select(
        "segment_id", F.col("p.field_id").alias("field_id"), F.col("p.distance_m").alias("distance_m")
    )


def clip_parts(pairs: Column, kind: Column) -> Column:
    """A segment's clip rows, ``array<struct<part_no, field_id, frac_start, frac_end>>``.

    Lines give one row per inside span per field and one null-field row per
    maximal gap of [0, 1] outside all of them; a point gives a (0, 0) row per
    field containing it, or one null-field row. Rows are numbered by
    frac_start, then field_id with nulls last.
    """
    met = F.filter(pairs, lambda p: p["relation"].isNotNull())
    row_type = "struct<a:double,missing:boolean,field_id:bigint,b:double>"
    inside = F.flatten(
        F.transform(
            met,
            lambda p: F.transform(
                p["spans"], lambda s: F.struct(s["a"].alias("a"), F.lit(False).alias("missing"), p["field_id"].alias("field_id"), s["b"].alias("b"))
            ),
        )
    )

    def line_rows(ins: Column) -> Column:
        def gap(acc: Column, s: Column) -> Column:
            return F.struct(
                F.greatest(acc["pos"], s["b"]).alias("pos"),
                F.when(
                    s["a"] > acc["pos"],
                    F.concat(acc["out"], F.array(F.struct(acc["pos"].alias("a"), F.lit(True).alias("missing"),
                                                           F.lit(None).cast("bigint").alias("field_id"), s["a"].alias("b")))),
                ).otherwise(acc["out"]).alias("out"),
            )

        def close(acc: Column) -> Column:
            tail = F.array(F.struct(acc["pos"].alias("a"), F.lit(True).alias("missing"),
                                    F.lit(None).cast("bigint").alias("field_id"), F.lit(1.0).alias("b")))
            return F.concat(ins, F.when(acc["pos"] < 1.0, F.concat(acc["out"], tail)).otherwise(acc["out"]))

        start = F.struct(F.lit(0.0).alias("pos"), F.array().cast(f"array<{row_type}>").alias("out"))
        return F.aggregate(F.array_sort(ins), start, gap, close)

    lone = F.array(F.struct(F.lit(0.0).alias("a"), F.lit(True).alias("missing"), F.lit(None).cast("bigint").alias("field_id"), F.lit(0.0).alias("b")))
    point_rows = F.aggregate(
        F.array(F.transform(met, lambda p: F.struct(F.lit(0.0).alias("a"), F.lit(False).alias("missing"),
                                                   p["field_id"].alias("field_id"), F.lit(0.0).alias("b")))),
        F.array().cast(f"array<{row_type}>"),
        lambda acc, rows: rows,
        lambda rows: F.when(F.size(rows) > 0, rows).otherwise(lone),
    )
    rows = F.array_sort(F.when(kind == "line", F.aggregate(F.array(inside), F.array().cast(f"array<{row_type}>"), lambda acc, i: i, line_rows)).otherwise(point_rows))
    return F.transform(
        rows,
        lambda r, i: F.struct(
            (i + 1).alias("part_no"), r["field_id"].alias("field_id"), r["a"].alias("frac_start"), r["b"].alias("frac_end")
        ),
    )


def clip_located(located: DataFrame) -> DataFrame:
    """Explode located segments into clip rows, keeping the segment's other columns."""
    cols = [c for c in located.columns if c != "pairs"]
    return located.select(*cols, F.explode(clip_parts(F.col("pairs"), F.col("kind"))).alias("r")).select(
        *cols, F.col("r.part_no").cast("int").alias("part_no"), F.col("r.field_id").alias("field_id"),
        F.col("r.frac_start").alias("frac_start"), F.col("r.frac_end").alias("frac_end"),
    )


def clip(drawn: DataFrame, fields: DataFrame) -> DataFrame:
    """Cut segments at field borders: inside pieces per field plus the outside remainder.

    One row per maximal inside interval per field, and one row (null
    field_id) per maximal interval of [0, 1] outside every field. A point
    gives a (0, 0) row per field containing it, or one null row. part_no
    numbers a segment's rows by frac_start, then field_id (nulls last).
    """
    located = locate(drawn.select("segment_id", "tenant_id", "kind", "x0", "y0", "x1", "y1"), fields)
    return clip_located(located).select("segment_id", "part_no", "field_id", "frac_start", "frac_end")

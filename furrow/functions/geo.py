"""Planar geometry as Spark column expressions over field rings.

A field is ``rings: array<array<struct<x, y>>>`` (lon/lat, closed rings, the
first outer, later ones holes, even-odd rule). Its edges are flattened once
into ``array<struct<x0, y0, x1, y1>>`` and every test below is a
higher-order function over that array, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local metric plane: metres per degree of latitude and of longitude at the equator.
METRES_PER_DEG_LAT = 110540.0
METRES_PER_DEG_LON = 111320.0
# Grid cell size, in degrees, for candidate pairs of points or segments and fields.
GRID_DEG = 0.01
# Coarse grid cell size, in degrees, for boxes too large for the fine grid.
COARSE_GRID_DEG = 1.0

# Bound on the relative rounding error of a computed coordinate: four units in the last place.
COORDINATE_ROUNDING = 2.0**-50


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as ``array<struct<x0, y0, x1, y1>>``."""
    per_ring = F.transform(
        rings,
        lambda r: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(r) - 2, F.lit(0))),
            lambda i: F.named_struct(
                F.lit("x0"), r[i]["x"], F.lit("y0"), r[i]["y"], F.lit("x1"), r[i + 1]["x"], F.lit("y1"), r[i + 1]["y"]
            ),
        ),
    )
    return F.filter(F.flatten(per_ring), lambda e: e["x1"].isNotNull())


def bbox(rings: Column) -> dict[str, Column]:
    """Bounding box of the outer ring (holes lie inside it)."""
    outer = rings[0]
    return {
        "min_x": F.array_min(F.transform(outer, lambda p: p["x"])),
        "max_x": F.array_max(F.transform(outer, lambda p: p["x"])),
        "min_y": F.array_min(F.transform(outer, lambda p: p["y"])),
        "max_y": F.array_max(F.transform(outer, lambda p: p["y"])),
    }


def on_edge(x: Column, y: Column, e: Column) -> Column:
    """True when (x, y) lies on edge ``e``, endpoints included, as far as its rounded coordinates can tell.

    A point on a slanted edge can seldom be written exactly. The orientation
    test therefore takes for zero what the rounding of the coordinates can
    make of it, some nanometres; on upright and level edges the test is exact.
    """
    ex, ey = e["x1"] - e["x0"], e["y1"] - e["y0"]
    cross = ex * (y - e["y0"]) - ey * (x - e["x0"])
    slack = F.when((ex != 0) & (ey != 0), (F.abs(ex * y) + F.abs(ey * x)) * F.lit(COORDINATE_ROUNDING)).otherwise(F.lit(0.0))
    return (
        (F.abs(cross) <= slack)
        & (x >= F.least(e["x0"], e["x1"]))
        & (x <= F.greatest(e["x0"], e["x1"]))
        & (y >= F.least(e["y0"], e["y1"]))
        & (y <= F.greatest(e["y0"], e["y1"]))
    )


def crossings(x: Column, y: Column, edges: Column) -> Column:
    """Number of edges a ray from (x, y) towards +x crosses (even-odd rule)."""
    return F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e["y0"] > y) != (e["y1"] > y))
            & (x < e["x0"] + (y - e["y0"]) * (e["x1"] - e["x0"]) / (e["y1"] - e["y0"])),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )


def point_state(x: Column, y: Column, edges: Column) -> Column:
    """2 when (x, y) is in the interior, 1 on the boundary, 0 outside."""
    return (
        F.when(F.exists(edges, lambda e: on_edge(x, y, e)), F.lit(1))
        .when(crossings(x, y, edges) % 2 == 1, F.lit(2))
        .otherwise(F.lit(0))
    )


def cells_of_box(min_x: Column, min_y: Column, max_x: Column, max_y: Column, grid: float = GRID_DEG) -> Column:
    """Grid cells (``struct<cx, cy>``) covered by a box, for an equi-join on cells."""
    return F.flatten(
        F.transform(
            F.sequence(F.floor(min_x / grid).cast("long"), F.floor(max_x / grid).cast("long")),
            lambda cx: F.transform(
                F.sequence(F.floor(min_y / grid).cast("long"), F.floor(max_y / grid).cast("long")),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def cell_of_point(x: Column, y: Column, grid: float = GRID_DEG) -> Column:
    return F.struct(F.floor(x / grid).cast("long").alias("cx"), F.floor(y / grid).cast("long").alias("cy"))


def lon_scale(lat: Column) -> Column:
    """Metres per degree of longitude at latitude ``lat``."""
    return F.lit(METRES_PER_DEG_LON) * F.cos(F.radians(lat))


def margin_deg(metres: float, lat: Column) -> tuple[Column, Column]:
    """A margin of ``metres`` in degrees of (longitude, latitude) at latitude ``lat``, rounded up."""
    metres *= 1.0 + 1e-6
    return F.lit(metres) / lon_scale(lat), F.lit(metres / METRES_PER_DEG_LAT)

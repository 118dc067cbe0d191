"""Polygons as nested arrays, and the joins that test points and grid cells against them.

A boundary row holds ``rings: array<array<struct<x, y>>>``, the first ring the
outer one and later rings holes; rings are closed. Containment uses the even-odd
rule per ring: an edge (x1, y1)-(x2, y2) crosses the horizontal line through y
when ``(y1 > y) != (y2 > y)``. A point is inside a polygon when it is inside the
outer ring and outside every hole, and inside a region when inside any polygon,
so overlapping wards never cancel.

Nothing here pairs every point with every edge. Points meet edges through an
equi-join on a horizontal band, after a tile join on region envelopes; grid cells
never meet edges at all: edges are cut by grid rows into crossings, crossings
pair into column spans, spans are merged and cut, and only then become cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.utm import web_mercator_to_lonlat

# Coordinate systems whose vertices are (longitude, latitude) degrees.
DEGREE_CRS = ("OGC:CRS84", "EPSG:4326")
# Coordinate systems converted to degrees on load.
MERCATOR_CRS = ("EPSG:3857",)

# Edge band height and envelope tile size for point tests, in the polygon's units.
POINT_BAND = 0.01
ENVELOPE_TILE = 0.5


def map_vertices(rings: Column, fn) -> Column:
    """Apply ``fn(x, y) -> (x', y')`` to every vertex, keeping ring structure and order."""

    def vertex(p):
        nx, ny = fn(p["x"], p["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, vertex))


def boundaries_to_degrees(bounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in degrees, rejected regions with a reason).

    A region with any row lacking a CRS, or with a CRS not understood here, is
    rejected as a whole. EPSG:3857 vertices go through the inverse spherical Mercator.
    """
    crs = F.col("crs")
    known = crs.isin(*DEGREE_CRS) | crs.isin(*MERCATOR_CRS)
    reason = F.when(crs.isNull(), F.lit("no CRS")).when(~known, F.concat(F.lit("unsupported CRS "), crs))
    per_region = bounds.groupBy("region_id").agg(F.min(reason).alias("reason"))
    rejected = per_region.filter(F.col("reason").isNotNull())
    accepted = bounds.join(rejected.select("region_id"), "region_id", "left_anti")
    rings = F.when(crs.isin(*MERCATOR_CRS), map_vertices(F.col("rings"), web_mercator_to_lonlat)).otherwise(
        F.col("rings")
    )
    out = accepted.select("region_id", "part_id", "name", "level", rings.alias("rings"))
    return out, rejected


def dissolve(parts: DataFrame) -> DataFrame:
    """One row per region: name of the lowest part, part count, polygons in part order.

    Collects per region only the region's own parts (its wards), a bounded list.
    """
    grouped = parts.groupBy("region_id").agg(
        F.array_sort(F.collect_list(F.struct("part_id", "name", "rings"))).alias("_parts"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
    )
    return grouped.select(
        "region_id",
        F.col("_parts")[0]["name"].alias("name"),
        "n_parts",
        F.transform("_parts", lambda p: p["rings"]).alias("polygons"),
    )


def rings_envelope(parts: DataFrame, key=("region_id",)) -> DataFrame:
    """Least and greatest x and y over every vertex of every ring, per key."""
    verts = F.flatten(F.col("rings"))
    per_row = parts.select(
        *key,
        F.array_min(F.transform(verts, lambda p: p["x"])).alias("_x0"),
        F.array_max(F.transform(verts, lambda p: p["x"])).alias("_x1"),
        F.array_min(F.transform(verts, lambda p: p["y"])).alias("_y0"),
        F.array_max(F.transform(verts, lambda p: p["y"])).alias("_y1"),
    )
    return per_row.groupBy(*key).agg(
        F.min("_x0").alias("x_min"), F.min("_y0").alias("y_min"), F.max("_x1").alias("x_max"), F.max("_y1").alias("y_max")
    )


def edges(parts: DataFrame, key=("region_id", "part_id")) -> DataFrame:
    """One row per ring edge: key, ring index, (x1, y1, x2, y2). Horizontal edges are kept out."""
    rings = parts.select(*key, F.posexplode("rings").alias("ring", "pts"))
    pairs = rings.select(
        *key,
        "ring",
        F.arrays_zip(
            F.slice("pts", 1, F.greatest(F.size("pts") - 1, F.lit(0))).alias("a"),
            F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))).alias("b"),
        ).alias("_e"),
    )
    e = pairs.select(*key, "ring", F.explode("_e").alias("_e"))
    return e.select(
        *key,
        "ring",
        F.col("_e.a.x").alias("x1"),
        F.col("_e.a.y").alias("y1"),
        F.col("_e.b.x").alias("x2"),
        F.col("_e.b.y").alias("y2"),
    ).filter(F.col("y1") != F.col("y2"))


def _parity_to_inside(crossings: DataFrame, point_key, part_key) -> DataFrame:
    """From crossing counts per (point, part, ring): parts containing the point (outer odd, no hole odd)."""
    per_ring = crossings.groupBy(*point_key, *part_key, "ring").agg(F.count(F.lit(1)).alias("_n"))
    odd = (F.col("_n") % 2) == 1
    per_part = per_ring.groupBy(*point_key, *part_key).agg(
        F.max(F.when((F.col("ring") == 0) & odd, 1).otherwise(0)).alias("_in_outer"),
        F.max(F.when((F.col("ring") > 0) & odd, 1).otherwise(0)).alias("_in_hole"),
    )
    return per_part.filter((F.col("_in_outer") == 1) & (F.col("_in_hole") == 0)).select(*point_key, *part_key)


def points_in_parts(
    points: DataFrame,
    parts: DataFrame,
    point_key=("pid",),
    x: str = "x",
    y: str = "y",
    band: float = POINT_BAND,
    tile: float = ENVELOPE_TILE,
) -> DataFrame:
    """(point_key, region_id, part_id) for every polygon part containing the point.

    First a tile equi-join of points with part envelopes finds candidate parts;
    then each candidate pair meets only the edges of that part in the point's
    horizontal band, where the crossings to the right of the point are counted.
    """
    part_key = ("region_id", "part_id")
    env = rings_envelope(parts, key=part_key)
    tiles = env.select(
        *part_key,
        "y_min",
        "y_max",
        "x_min",
        "x_max",
        F.explode(F.sequence(F.floor(F.col("x_min") / tile), F.floor(F.col("x_max") / tile))).alias("tx"),
    ).select(
        *part_key,
        "tx",
        "y_min",
        "y_max",
        "x_min",
        "x_max",
        F.explode(F.sequence(F.floor(F.col("y_min") / tile), F.floor(F.col("y_max") / tile))).alias("ty"),
    )
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *point_key,
        F.col(x).alias("_px"),
        F.col(y).alias("_py"),
        F.floor(F.col(x) / tile).alias("tx"),
        F.floor(F.col(y) / tile).alias("ty"),
    )
    cand = pts.join(tiles, ["tx", "ty"]).filter(
        F.col("_px").between(F.col("x_min"), F.col("x_max")) & F.col("_py").between(F.col("y_min"), F.col("y_max"))
    )
    cand = cand.select(*point_key, *part_key, "_px", "_py", F.floor(F.col("_py") / band).alias("_band"))
    e = edges(parts, key=part_key)
    e = e.withColumn(
        "_band",
        F.explode(
            F.sequence(F.floor(F.least("y1", "y2") / band), F.floor(F.greatest("y1", "y2") / band))
        ),
    )
    hit = cand.join(e, [*part_key, "_band"])
    py, px = F.col("_py"), F.col("_px")
    crosses = (F.col("y1") > py) != (F.col("y2") > py)
    x_cross = F.col("x1") + (py - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = hit.filter(crosses & (px < x_cross))
    return _parity_to_inside(crossings, point_key, part_key)


def spans_in_parts(
    edge_rows: DataFrame,
    grids: DataFrame,
    part_key=("region_id", "part_id"),
    join_key=("region_id",),
    grid_ids=(),
) -> DataFrame:
    """Runs of cells whose centres lie inside each part: (part_key, grid_ids, row, spans).

    ``grids`` holds ``join_key``, optional ``grid_ids`` and an axis-aligned affine (c, a with a > 0, f, e of
    either sign, width, height); each edge meets the grids sharing its ``join_key``. An edge is cut by every
    grid row whose centre line it crosses, and the sorted crossings of a ring on a row pair into spans
    (even-odd). The spans of holes are then cut out of those of the outer ring. ``spans`` are first and last
    columns, in order. Work is edges x rows crossed, however many cells lie inside.

    The crossings are shuffled once, by grid row; grouping by part and by region finds them in place.
    """
    ids = [k for k in grid_ids if k not in part_key]
    g = grids.select(*join_key, *ids, "a", "c", "e", "f", "width", "height")
    ej = edge_rows.join(g, list(join_key))
    r_a = (F.col("y1") - F.col("f")) / F.col("e") - F.lit(0.5)
    r_b = (F.col("y2") - F.col("f")) / F.col("e") - F.lit(0.5)
    lo = F.greatest(F.floor(F.least(r_a, r_b)), F.lit(0)).cast("int")
    hi = F.least(F.ceil(F.greatest(r_a, r_b)), F.col("height") - 1).cast("int")
    ej = ej.filter(hi >= lo).withColumn("row", F.explode(F.sequence(lo, hi)))
    yc = F.col("f") + F.col("e") * (F.col("row") + F.lit(0.5))
    cut = ej.filter((F.col("y1") > yc) != (F.col("y2") > yc))
    x_cross = F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    # The first column whose centre is not left of the crossing.
    column = F.ceil((x_cross - F.col("c")) / F.col("a") - F.lit(0.5))
    column = F.least(F.greatest(column, F.lit(0)), F.col("width")).cast("int")
    cut = cut.select(*part_key, *ids, "ring", "row", column.alias("_x")).repartition(*join_key, *ids, "row")
    per_ring = cut.groupBy(*part_key, *ids, "ring", "row").agg(F.array_sort(F.collect_list("_x")).alias("_xs"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_xs") / 2).cast("int") - 1),
        lambda k: _span(F.col("_xs")[k * 2], F.col("_xs")[k * 2 + 1] - 1),
    )
    per_ring = per_ring.filter(F.size("_xs") > 1).withColumn("_spans", _not_empty(pairs))
    per_part = per_ring.groupBy(*part_key, *ids, "row").agg(
        F.flatten(F.collect_list(F.when(F.col("ring") == 0, F.col("_spans")))).alias("_outer"),
        F.flatten(F.collect_list(F.when(F.col("ring") > 0, F.col("_spans")))).alias("_holes"),
    )

    def without(spans: Column, hole: Column) -> Column:
        sides = F.transform(
            spans,
            lambda s: F.array(
                _span(s["first"], F.least(s["last"], hole["first"] - 1)),
                _span(F.greatest(s["first"], hole["last"] + 1), s["last"]),
            ),
        )
        return _not_empty(F.flatten(sides))

    return per_part.select(*part_key, *ids, "row", F.aggregate("_holes", F.col("_outer"), without).alias("spans")).filter(
        F.size("spans") > 0
    )


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"))


def _not_empty(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["first"] <= s["last"])


def spans_in_regions(part_spans: DataFrame, region_key=("region_id",), grid_ids=()) -> DataFrame:
    """Runs of cells inside any part of each region: overlapping spans of a row are merged in one sweep."""
    spans = F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")
    per_row = part_spans.groupBy(*region_key, *grid_ids, "row").agg(spans)
    start = F.struct(F.lit(-1).alias("last"), F.slice("spans", 1, 0).alias("done"))

    def sweep(state: Column, s: Column) -> Column:
        # What earlier spans cover already is left out of this one.
        new = _span(F.greatest(s["first"], state["last"] + 1), s["last"])
        return F.struct(F.greatest(state["last"], s["last"]).alias("last"), F.concat(state["done"], F.array(new)).alias("done"))

    merged = F.aggregate("spans", start, sweep, lambda state: _not_empty(state["done"]))
    return per_row.select(*region_key, *grid_ids, "row", merged.alias("spans"))


def cells_of_spans(spans: DataFrame) -> DataFrame:
    """One row (.., row, col) for each cell of the spans.

    The spans are dealt to a set number of tasks: Spark would leave them in a few, since they are small.
    They are dealt in turn, because Spark drops a repartitioning by columns that they are already placed by.
    """
    others = [c for c in spans.columns if c != "spans"]
    partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(partitions).select(*others, F.inline("spans")).select(*others, F.explode(F.sequence("first", "last")).alias("col"))


def cells_in_spans(cells: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of ``cells`` whose ``col`` lies in the spans of their grid row, which has one row in ``spans``."""
    inside = F.exists("spans", lambda s: F.col("col").between(s["first"], s["last"]))
    return cells.join(spans, [c for c in spans.columns if c != "spans"]).filter(inside).select(*cells.columns)


def project_parts(parts: DataFrame, project, key=("region_id", "part_id")) -> DataFrame:
    """Apply a row-wise projection ``project(df, x, y) -> df with px, py`` to every vertex.

    Vertices are exploded with their ring and vertex positions, projected as
    ordinary columns, and regrouped per ring and then per part in their original
    order; no vertex is added or removed. Lists are gathered per ring and per
    part only, both bounded by the polygon's own size.
    """
    v = parts.select(*key, F.posexplode("rings").alias("ring", "pts")).select(
        *key, "ring", F.posexplode("pts").alias("pos", "p")
    )
    v = v.select(*key, "ring", "pos", F.col("p.x").alias("_vx"), F.col("p.y").alias("_vy"))
    v = project(v, "_vx", "_vy")
    per_ring = v.groupBy(*key, "ring").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col("px").alias("x"), F.col("py").alias("y")))).alias("_v")
    )
    per_ring = per_ring.select(*key, "ring", F.transform("_v", lambda p: F.struct(p["x"], p["y"])).alias("pts"))
    per_part = per_ring.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("ring", "pts"))).alias("_r"))
    return per_part.select(*key, F.transform("_r", lambda r: r["pts"]).alias("rings"))


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, point_key, x: str, y: str, box_key=("region_id",), tile: float = ENVELOPE_TILE
) -> DataFrame:
    """(point_key, box_key) for every box (x_min, y_min, x_max, y_max) containing the point.

    Boxes are cut into tiles and points meet only the boxes of their tile.
    """
    tiles = boxes.select(
        *box_key,
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        F.explode(F.sequence(F.floor(F.col("x_min") / tile), F.floor(F.col("x_max") / tile))).alias("tx"),
    ).select(
        *box_key,
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "tx",
        F.explode(F.sequence(F.floor(F.col("y_min") / tile), F.floor(F.col("y_max") / tile))).alias("ty"),
    )
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *point_key, F.col(x).alias("_px"), F.col(y).alias("_py"),
        F.floor(F.col(x) / tile).alias("tx"), F.floor(F.col(y) / tile).alias("ty"),
    )
    hit = pts.join(tiles, ["tx", "ty"]).filter(
        F.col("_px").between(F.col("x_min"), F.col("x_max")) & F.col("_py").between(F.col("y_min"), F.col("y_max"))
    )
    return hit.select(*point_key, *box_key)

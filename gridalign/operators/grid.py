"""Common analysis grids, index windows and pixel lookups on affine grids.

A grid is a row ``(key, epsg, a, b, c, d, e, f, width, height)`` with
``x = a·col + b·row + c`` and ``y = d·col + e·row + f`` on cell corners. Cells
are generated from grid rows with ``sequence``; rows are exploded first and
repartitioned before columns, because an ``explode`` stays in the task that ran it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.utm import from_utm, to_utm, utm_epsg


def utm_zones(bbox: DataFrame) -> DataFrame:
    """Zone and EPSG code of each region's bounding-box centre (zone kept within 1..60)."""
    lon = (F.col("lon_min") + F.col("lon_max")) / 2
    lat = (F.col("lat_min") + F.col("lat_max")) / 2
    epsg = utm_epsg(lon, lat)
    return bbox.select("region_id", (epsg % 100).cast("int").alias("zone"), epsg.alias("epsg"))


def common_grids(
    bbox_zones: DataFrame,
    resolution: float = config.RESOLUTION_M,
    pad_cells: int = config.GRID_PADDING_CELLS,
) -> DataFrame:
    """Each region's metric grid from its projected south-west and north-east corners, padded.

    Only the two corners are projected, so the grid can miss a sliver of a city
    whose outline bulges past them; that matches how the grid is defined.
    """
    corners = F.array(
        F.struct(F.lit(0).alias("k"), F.col("lon_min").alias("lon"), F.col("lat_min").alias("lat")),
        F.struct(F.lit(1).alias("k"), F.col("lon_max").alias("lon"), F.col("lat_max").alias("lat")),
    )
    pts = to_utm(bbox_zones.select("region_id", "epsg", F.inline(corners)), "lon", "lat", "epsg", "px", "py")
    g = pts.groupBy("region_id", "epsg").agg(
        F.max(F.when(F.col("k") == 0, F.col("px"))).alias("_x0"),
        F.max(F.when(F.col("k") == 0, F.col("py"))).alias("_y0"),
        F.max(F.when(F.col("k") == 1, F.col("px"))).alias("_x1"),
        F.max(F.when(F.col("k") == 1, F.col("py"))).alias("_y1"),
    )
    pad = resolution * pad_cells
    x_min, y_min = F.col("_x0") - pad, F.col("_y0") - pad
    x_max, y_max = F.col("_x1") + pad, F.col("_y1") + pad
    return g.select(
        "region_id",
        "epsg",
        F.lit(resolution).alias("a"),
        F.lit(0.0).alias("b"),
        x_min.alias("c"),
        F.lit(0.0).alias("d"),
        F.lit(-resolution).alias("e"),
        y_max.alias("f"),
        F.ceil((x_max - x_min) / resolution).cast("int").alias("width"),
        F.ceil((y_max - y_min) / resolution).cast("int").alias("height"),
    )


def grid_cells(grids: DataFrame, key: str = "region_id", partitions: int | None = None) -> DataFrame:
    """Every (row, col) of each grid with its centre (x, y).

    Rows are exploded and redistributed by (key, row) before the columns, so a
    large grid spreads over all tasks instead of growing inside one. Their number is
    set, because Spark would merge partitions of rows that are small before they grow.
    """
    rows = grids.select(
        key, "a", "c", "e", "f", "width", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row")
    )
    partitions = partitions or int(grids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, key, "row")
    cells = rows.select(key, "a", "c", "e", "f", "row", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col"))
    return cells.select(
        key,
        "row",
        "col",
        (F.col("c") + F.col("a") * (F.col("col") + 0.5)).alias("x"),
        (F.col("f") + F.col("e") * (F.col("row") + 0.5)).alias("y"),
    )


def grid_cells_lonlat(grids: DataFrame, key: str = "region_id") -> DataFrame:
    """Grid cells with centres in metres and, through the inverse UTM, in degrees."""
    cells = grid_cells(grids, key).join(grids.select(key, "epsg"), key)
    return from_utm(cells, "x", "y", "epsg", "lon", "lat").drop("epsg")


def bounds_window(
    x_lo: Column, y_lo: Column, x_hi: Column, y_hi: Column, grid_prefix: str = ""
) -> dict[str, Column]:
    """Half-open index window of bounds in an axis-aligned grid: floor start, ceil stop, clamped."""
    a, c, e, f = (F.col(f"{grid_prefix}{n}") for n in ("a", "c", "e", "f"))
    width, height = F.col(f"{grid_prefix}width"), F.col(f"{grid_prefix}height")
    u0, u1 = (x_lo - c) / a, (x_hi - c) / a
    v0, v1 = (y_lo - f) / e, (y_hi - f) / e
    return {
        "row_off": F.greatest(F.floor(F.least(v0, v1)), F.lit(0)).cast("int"),
        "row_stop": F.least(F.ceil(F.greatest(v0, v1)), height).cast("int"),
        "col_off": F.greatest(F.floor(F.least(u0, u1)), F.lit(0)).cast("int"),
        "col_stop": F.least(F.ceil(F.greatest(u0, u1)), width).cast("int"),
    }


def grid_corners_lonlat(grids: DataFrame, key: str = "region_id") -> DataFrame:
    """Envelope in degrees of each grid's four corners converted back from UTM."""
    corners = F.array(
        *[
            F.struct(
                (F.col("c") + F.col("a") * cc).alias("cx"),
                (F.col("f") + F.col("e") * rr).alias("cy"),
            )
            for cc, rr in (
                (F.lit(0), F.lit(0)),
                (F.col("width"), F.lit(0)),
                (F.lit(0), F.col("height")),
                (F.col("width"), F.col("height")),
            )
        ]
    )
    pts = grids.select(key, "epsg", F.inline(corners))
    pts = from_utm(pts, "cx", "cy", "epsg", "lon", "lat")
    return pts.groupBy(key).agg(
        F.min("lon").alias("lon_min"), F.min("lat").alias("lat_min"), F.max("lon").alias("lon_max"), F.max("lat").alias("lat_max")
    )


def cell_sizes_lonlat(grids: DataFrame, key: str = "region_id") -> DataFrame:
    """The size in degrees of a cell in the middle of each metric grid: (key, lon_step, lat_step)."""
    x, y = F.col("c") + F.col("a") * F.col("width") / 2, F.col("f") + F.col("e") * F.col("height") / 2
    half_x, half_y = F.col("a") / 2, F.col("e") / 2
    sides = [(x - half_x, y), (x + half_x, y), (x, y - half_y), (x, y + half_y)]
    points = grids.select(key, "epsg", F.inline(F.array(*[F.struct(px.alias("px"), py.alias("py")) for px, py in sides])))
    found = from_utm(points, "px", "py", "epsg", "lon", "lat").groupBy(key)
    return found.agg((F.max("lon") - F.min("lon")).alias("lon_step"), (F.max("lat") - F.min("lat")).alias("lat_step"))


def crop_windows(grids: DataFrame, envelope: DataFrame, key: str = "region_id") -> DataFrame:
    """Window of each grid covering a metric envelope (x_min..y_max), and the shifted affine.

    Regions whose window is empty get no row; ``empty_crops`` lists them.
    """
    j = grids.join(envelope, key)
    res_x, res_y = F.col("a"), -F.col("e")
    col_off = F.greatest(F.floor((F.col("x_min") - F.col("c")) / res_x), F.lit(0)).cast("int")
    col_stop = F.least(F.ceil((F.col("x_max") - F.col("c")) / res_x), F.col("width")).cast("int")
    row_off = F.greatest(F.floor((F.col("f") - F.col("y_max")) / res_y), F.lit(0)).cast("int")
    row_stop = F.least(F.ceil((F.col("f") - F.col("y_min")) / res_y), F.col("height")).cast("int")
    w = j.select(
        key,
        "epsg",
        "a",
        "e",
        "c",
        "f",
        row_off.alias("row_off"),
        col_off.alias("col_off"),
        (col_stop - col_off).alias("width"),
        (row_stop - row_off).alias("height"),
    )
    return w.select(
        key,
        "epsg",
        "row_off",
        "col_off",
        "width",
        "height",
        (F.col("c") + F.col("a") * F.col("col_off")).alias("c"),
        (F.col("f") + F.col("e") * F.col("row_off")).alias("f"),
        "a",
        "e",
    )


def nonempty(windows: DataFrame) -> DataFrame:
    return windows.filter((F.col("width") > 0) & (F.col("height") > 0))


def empty_crops(windows: DataFrame, key: str = "region_id") -> DataFrame:
    """Regions whose boundary does not overlap their grid, with a reason."""
    return windows.filter((F.col("width") <= 0) | (F.col("height") <= 0)).select(
        key, F.lit("boundary does not overlap the grid").alias("reason")
    )


def pixel_round(x: Column, y: Column, a: Column, c: Column, e: Column, f: Column) -> tuple[Column, Column]:
    """(row, col) by half-even rounding of a corner-based index, as the station lookup does.

    Past a cell's midpoint this reads the next cell (a half-cell shift east and south).
    """
    col = F.bround((x - c) / a, 0).try_cast("int")
    row = F.bround((y - f) / e, 0).try_cast("int")
    return row, col


def on_grid(row: Column, col: Column, width: Column, height: Column) -> Column:
    return F.coalesce((row >= 0) & (row < height) & (col >= 0) & (col < width), F.lit(False))


def suggested_grids(grids: DataFrame, samples: int = 20) -> DataFrame:
    """A metric target grid of about native resolution covering each degree grid's extent.

    The target CRS is the UTM zone of the grid centre. Points sampled along the
    four edges are projected and their envelope is the target extent; the cell
    size is the projected extent's diagonal over the source diagonal in cells, so
    the target keeps about as many cells as the source.
    """
    k = F.sequence(F.lit(0), F.lit(samples))
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    t = F.col("_k") / F.lit(float(samples))
    edge_pts = F.array(
        F.struct((t * w).alias("u"), F.lit(0.0).alias("v")),
        F.struct((t * w).alias("u"), h.alias("v")),
        F.struct(F.lit(0.0).alias("u"), (t * h).alias("v")),
        F.struct(w.alias("u"), (t * h).alias("v")),
    )
    g = grids.select("grid_id", "a", "b", "c", "d", "e", "f", "width", "height")
    centre_lon = F.col("c") + F.col("a") * w / 2 + F.col("b") * h / 2
    centre_lat = F.col("f") + F.col("d") * w / 2 + F.col("e") * h / 2
    g = g.withColumn("epsg", utm_epsg(centre_lon, centre_lat))
    pts = g.select("*", F.explode(k).alias("_k")).select("grid_id", "epsg", "a", "b", "c", "d", "e", "f", "width", "height", F.inline(edge_pts))
    pts = pts.select(
        "grid_id",
        "epsg",
        "width",
        "height",
        (F.col("a") * F.col("u") + F.col("b") * F.col("v") + F.col("c")).alias("lon"),
        (F.col("d") * F.col("u") + F.col("e") * F.col("v") + F.col("f")).alias("lat"),
    )
    pts = to_utm(pts, "lon", "lat", "epsg", "px", "py")
    env = pts.groupBy("grid_id", "epsg", "width", "height").agg(
        F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1")
    )
    diag_px = F.sqrt(F.col("width").cast("double") ** 2 + F.col("height").cast("double") ** 2)
    res = F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2) / diag_px
    env = env.withColumn("res", res)
    return env.select(
        "grid_id",
        "epsg",
        F.col("res").alias("a"),
        F.lit(0.0).alias("b"),
        F.col("x0").alias("c"),
        F.lit(0.0).alias("d"),
        (-F.col("res")).alias("e"),
        F.col("y1").alias("f"),
        F.ceil((F.col("x1") - F.col("x0")) / F.col("res")).cast("int").alias("width"),
        F.ceil((F.col("y1") - F.col("y0")) / F.col("res")).cast("int").alias("height"),
    )

"""Rasters as cell tables: georeference, masking and per-grid profiles.

A raster is a ``grids`` row (affine, size, CRS) plus ``cells`` rows
``(grid_id, month, row, col, value)``; ``month`` is NULL for single-band grids.
An absent cell row means a missing value, so cell totals come from the grid
size, never from counting rows. NaN is turned into NULL as soon as cells are
masked, so no comparison or sum ever sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import nan_to_null
from .quality import mask_range

GRID_COLUMNS = ("grid_id", "region_id", "kind", "epsg", "a", "b", "c", "d", "e", "f", "width", "height", "nodata")


def grids_of_kind(raster_grids: DataFrame, kind: str) -> DataFrame:
    return raster_grids.filter(F.col("kind") == F.lit(kind))


def cells_of(raster_cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells of the given grids only (a semi join on grid_id; AQE broadcasts a small grid list)."""
    return raster_cells.join(grids.select("grid_id"), "grid_id", "left_semi")


def infer_georeference(raster_axes: DataFrame, raster_grids: DataFrame | None = None) -> DataFrame:
    """Affine transform of axis-described grids from their cell-centre axes.

    Step = (last - first) / (n - 1), signed, so either latitude direction works.
    Cell corners lie half a step outside the centres. A grid without a CRS gets
    EPSG:4326.
    """
    per_axis = raster_axes.groupBy("grid_id", "axis").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("coord", "idx").alias("first"),
        F.max_by("coord", "idx").alias("last"),
    )
    step = F.try_divide(F.col("last") - F.col("first"), (F.col("n") - 1).cast("double"))
    per_axis = per_axis.withColumn("step", step)
    lon = per_axis.filter(F.col("axis") == "lon").select(
        "grid_id",
        F.col("n").cast("int").alias("width"),
        F.col("step").alias("a"),
        (F.col("first") - F.col("step") / 2).alias("c"),
    )
    lat = per_axis.filter(F.col("axis") == "lat").select(
        "grid_id",
        F.col("n").cast("int").alias("height"),
        F.col("step").alias("e"),
        (F.col("first") - F.col("step") / 2).alias("f"),
    )
    geo = lon.join(lat, "grid_id")
    if raster_grids is not None:
        geo = geo.join(raster_grids.select("grid_id", "epsg"), "grid_id", "left")
    else:
        geo = geo.withColumn("epsg", F.lit(None).cast("int"))
    return geo.select(
        "grid_id",
        F.coalesce(F.col("epsg"), F.lit(config.DEFAULT_RASTER_EPSG)).cast("int").alias("epsg"),
        F.col("a").cast("double"),
        F.lit(0.0).alias("b"),
        F.col("c").cast("double"),
        F.lit(0.0).alias("d"),
        F.col("e").cast("double"),
        F.col("f").cast("double"),
        "width",
        "height",
    )


def grid_definitions(raster_grids: DataFrame, raster_axes: DataFrame) -> DataFrame:
    """Every grid with an affine: stored for affine grids, inferred for axis grids.

    Grids are one row per raster file, so this table stays small next to the cells.
    """
    has_affine = F.col("a").isNotNull() & F.col("e").isNotNull() & F.col("c").isNotNull() & F.col("f").isNotNull()
    stored = raster_grids.filter(has_affine).select(
        *[c for c in GRID_COLUMNS if c != "epsg"],
        F.coalesce(F.col("epsg"), F.lit(config.DEFAULT_RASTER_EPSG)).cast("int").alias("epsg"),
    )
    inferred = infer_georeference(raster_axes, raster_grids).select(
        "grid_id", "epsg", "a", "b", "c", "d", "e", "f", F.col("width").alias("_w"), F.col("height").alias("_h")
    )
    meta = raster_grids.filter(~has_affine).select("grid_id", "region_id", "kind", "width", "height", "nodata")
    derived = meta.join(inferred, "grid_id").select(
        "grid_id",
        "region_id",
        "kind",
        "a",
        "b",
        "c",
        "d",
        "e",
        "f",
        F.coalesce("_w", "width").alias("width"),
        F.coalesce("_h", "height").alias("height"),
        "nodata",
        "epsg",
    )
    return stored.unionByName(derived).select(*GRID_COLUMNS)


def grid_bounds(grids: DataFrame) -> DataFrame:
    """(left, bottom, right, top) of grids whose affine is set, from corners (0, 0) and (width, height)."""
    aff = ("a", "b", "c", "d", "e", "f")
    cond = F.lit(True)
    for c in aff:
        cond = cond & F.col(c).isNotNull()
    g = grids.filter(cond)
    x0, y0 = F.col("c"), F.col("f")
    x1 = F.col("a") * F.col("width") + F.col("b") * F.col("height") + F.col("c")
    y1 = F.col("d") * F.col("width") + F.col("e") * F.col("height") + F.col("f")
    return g.select(
        "grid_id",
        F.least(x0, x1).alias("left"),
        F.least(y0, y1).alias("bottom"),
        F.greatest(x0, x1).alias("right"),
        F.greatest(y0, y1).alias("top"),
    )


def mask_concentration(cells: DataFrame, value_range=config.PM25_RANGE) -> DataFrame:
    """Cells with NaN and implausible values turned into NULL; absent cells stay absent."""
    return cells.select(
        "grid_id", "month", "row", "col", mask_range(nan_to_null(F.col("value")), *value_range).alias("value")
    )


def mask_population(cells: DataFrame, grids: DataFrame, value_range=config.POPULATION_RANGE) -> DataFrame:
    """Population cells with NaN, the grid's nodata value and implausible values turned into NULL."""
    g = grids.select("grid_id", "nodata")
    v = nan_to_null(F.col("value"))
    v = F.when(F.col("nodata").isNull() | (v != F.col("nodata")), v)
    return cells.join(g, "grid_id").select(
        "grid_id",
        F.lit(None).cast("date").alias("month"),
        "row",
        "col",
        mask_range(v, *value_range).alias("value"),
    )


def flag_cells(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells of known grids with flags instead of masks: implausible values stay for review.

    Only NaN and the grid's nodata value become NULL.
    """
    v = F.when(~F.isnan("value"), F.col("value"))
    v = F.when(F.col("nodata").isNull() | (v != F.col("nodata")), v)
    valued = cells.join(grids.select("grid_id", "kind", "nodata"), "grid_id").withColumn("value", v)
    population = F.col("kind") == "population"
    plausible = F.when(population, F.col("value").between(*config.POPULATION_RANGE)).otherwise(
        F.col("value").between(*config.PM25_RANGE)
    )
    return valued.select(
        "grid_id",
        "kind",
        "month",
        "row",
        "col",
        "value",
        F.col("value").isNull().alias("_flag_missing"),
        F.coalesce(~plausible, F.lit(False)).alias("_flag_out_of_range"),
    )


def unmasked_profile(flagged: DataFrame) -> DataFrame:
    """Per grid: flag counts, and range, mean and total over all values that are there."""
    return flagged.groupBy("grid_id", "kind").agg(
        F.count_if("_flag_missing").alias("n_missing"),
        F.count_if("_flag_out_of_range").alias("n_out_of_range"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.sum("value").alias("total_value"),
    )


def _pct3(count, total):
    return F.when(total > 0, F.round(F.lit(100.0) * count / total, 3)).otherwise(F.lit(0.0))


def concentration_profile(grids: DataFrame, cells: DataFrame, value_range=config.PM25_RANGE) -> DataFrame:
    """Per concentration grid: missing and implausible counts before masking, range and mean after.

    Missing counts NaN values plus absent positions of the months present. One
    aggregation over the cells, then a join to the (small) grid list.
    """
    lo, hi = value_range
    v = F.when(~F.isnan("value"), F.col("value"))  # an infinite value is there, but out of range
    per_grid = cells.groupBy("grid_id").agg(
        F.count_distinct("month").alias("n_months"),
        F.count(v).alias("_n_valued"),
        F.count_if(v.isNotNull() & ~v.between(lo, hi)).alias("n_out_of_range"),
        F.min(mask_range(v, lo, hi)).alias("min_value"),
        F.max(mask_range(v, lo, hi)).alias("max_value"),
        F.avg(mask_range(v, lo, hi)).alias("mean_value"),
    )
    g = grids.select("grid_id", "width", "height").join(per_grid, "grid_id", "left")
    n_months = F.coalesce(F.col("n_months"), F.lit(0)).cast("long")
    n_cells = (F.col("width").cast("long") * F.col("height") * n_months).alias("n_cells")
    g = g.select(
        "grid_id",
        n_months.alias("n_months"),
        n_cells,
        F.coalesce(F.col("_n_valued"), F.lit(0)).alias("_n_valued"),
        F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long").alias("n_out_of_range"),
        "min_value",
        "max_value",
        "mean_value",
    )
    n_nan = (F.col("n_cells") - F.col("_n_valued")).cast("long")
    return g.select(
        "grid_id",
        "n_months",
        "n_cells",
        n_nan.alias("n_nan"),
        _pct3(n_nan, F.col("n_cells")).alias("pct_nan"),
        "n_out_of_range",
        _pct3(F.col("n_out_of_range"), F.col("n_cells")).alias("pct_out_of_range"),
        "min_value",
        "max_value",
        "mean_value",
    )


def population_profile(grids: DataFrame, cells: DataFrame, value_range=config.POPULATION_RANGE) -> DataFrame:
    """Per population grid: nodata and implausible counts, range and total after masking."""
    lo, hi = value_range
    g = grids.select("grid_id", "width", "height", "nodata")
    v = F.when(~F.isnan("value"), F.col("value"))
    v = F.when(F.col("nodata").isNull() | (v != F.col("nodata")), v)
    joined = cells.join(g.select("grid_id", "nodata"), "grid_id")
    per_grid = joined.groupBy("grid_id").agg(
        F.count(v).alias("_n_data"),
        F.count_if(v.isNotNull() & ~v.between(lo, hi)).alias("n_out_of_range"),
        F.min(mask_range(v, lo, hi)).alias("min_value"),
        F.max(mask_range(v, lo, hi)).alias("max_value"),
        F.sum(mask_range(v, lo, hi)).alias("total_population_sum"),
    )
    out = g.join(per_grid, "grid_id", "left")
    n_cells = (F.col("width").cast("long") * F.col("height")).alias("n_cells")
    out = out.select(
        "grid_id",
        n_cells,
        F.coalesce(F.col("_n_data"), F.lit(0)).alias("_n_data"),
        F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long").alias("n_out_of_range"),
        "min_value",
        "max_value",
        F.coalesce(F.col("total_population_sum"), F.lit(0.0)).alias("total_population_sum"),
    )
    n_nodata = (F.col("n_cells") - F.col("_n_data")).cast("long")
    return out.select(
        "grid_id",
        "n_cells",
        n_nodata.alias("n_nodata"),
        _pct3(n_nodata, F.col("n_cells")).alias("pct_nodata"),
        "n_out_of_range",
        _pct3(F.col("n_out_of_range"), F.col("n_cells")).alias("pct_out_of_range"),
        "min_value",
        "max_value",
        "total_population_sum",
    )


def time_coverage(cells: DataFrame) -> DataFrame:
    """First and last month and the number of monthly steps per grid with cells."""
    return cells.groupBy("grid_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("long").alias("n_time_steps"),
    )


def band_months(cells: DataFrame) -> DataFrame:
    """Each grid's months numbered from one in ascending order, labelled 'YYYY-MM'.

    Distinct months first (a map-side combined aggregate), so the ranking window
    only sees one row per grid and month.
    """
    months = cells.filter(F.col("month").isNotNull()).select("grid_id", "month").distinct()
    w = Window.partitionBy("grid_id").orderBy("month")
    return months.select(
        "grid_id",
        F.row_number().over(w).cast("int").alias("band"),
        "month",
        F.date_format("month", "yyyy-MM").alias("label"),
    )


# First match of a year and month in a file stem, with an optional '-' or '_' between.
MONTH_IN_NAME = r"(\d{4})[-_]?(\d{2})"


def date_raster_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Date monthly raster files by name; other files give no row.

    Only names ending in ``.tif`` or ``.tiff`` (case-sensitive) count. The stem is
    the last path segment without its final suffix. Status is 'dated', 'invalid'
    (a month number outside 01 to 12) or 'undated' (no match).
    """
    path = F.col(path_col)
    rasters = files.filter(path.endswith(".tif") | path.endswith(".tiff"))
    name = F.element_at(F.split(path, "/"), -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    year = F.regexp_extract(stem, MONTH_IN_NAME, 1)
    month_no = F.regexp_extract(stem, MONTH_IN_NAME, 2).try_cast("int")
    matched = year != F.lit("")
    valid = matched & month_no.between(1, 12)
    status = F.when(valid, "dated").when(matched, "invalid").otherwise("undated")
    month = F.when(valid, F.make_date(year.try_cast("int"), month_no, F.lit(1)))
    return rasters.select("file_id", path.alias("path"), month.alias("month"), status.alias("status"))

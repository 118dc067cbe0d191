"""Region jobs: boundaries, metric grids, masks, windows and station lookups for many cities at once.

Every table here is keyed by ``region_id`` (and ``grid_id`` for rasters), so one
job aligns all cities; per-region tables (grids, windows, zones) are small and
joined to cells and stations as Spark sees fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.utm import to_utm
from ..operators import geometry as G
from ..operators import grid as GR
from ..operators import raster as R
from ..operators.validate import usable_stations as _usable_stations
from ..operators.validate import validate_stations
from ..session import work_dir
from ..sources import boundary_files
from ..sources.sinks import write_table
from ..sources.tables import read_registry, read_table


# ---------------------------------------------------------------- building blocks


def ward_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted boundary rows in degrees: region_id, part_id, name, level, rings."""
    parts, _ = G.boundaries_to_degrees(read_table(spark, tables_dir, "city_bounds"))
    return parts


def rejected_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions left out of every spatial job, with the reason."""
    _, rejected = G.boundaries_to_degrees(read_table(spark, tables_dir, "city_bounds"))
    return rejected


def region_bbox(parts: DataFrame) -> DataFrame:
    env = G.rings_envelope(parts, key=("region_id",))
    return env.select(
        "region_id",
        F.col("x_min").alias("lon_min"),
        F.col("y_min").alias("lat_min"),
        F.col("x_max").alias("lon_max"),
        F.col("y_max").alias("lat_max"),
    )


def region_grids(parts: DataFrame, resolution: float = config.RESOLUTION_M) -> DataFrame:
    """Each region's common metric grid (one row per region)."""
    bbox = region_bbox(parts)
    zones = GR.utm_zones(bbox)
    return GR.common_grids(bbox.join(zones, "region_id"), resolution=resolution)


def parts_utm(parts: DataFrame) -> DataFrame:
    """Boundary parts with every vertex projected into the region's UTM zone."""
    zones = GR.utm_zones(region_bbox(parts)).select("region_id", "epsg")
    with_zone = parts.join(zones, "region_id")

    def project(df, x, y):
        return to_utm(df, x, y, "epsg", "px", "py")

    projected = G.project_parts(with_zone.select("region_id", "part_id", "epsg", "rings"), project, key=("region_id", "part_id", "epsg"))
    return projected


def stations_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable stations (coordinates present, first row of their id)."""
    return _usable_stations(validate_stations(read_registry(spark, tables_dir)))


def station_regions(stations: DataFrame, parts: DataFrame) -> DataFrame:
    """Each station row with the least region whose boundary contains it (NULL if none)."""
    key = ("registry_file", "sheet_row")
    inside = G.points_in_parts(stations, parts, point_key=key, x="longitude", y="latitude")
    best = inside.groupBy(*key).agg(F.min("region_id").alias("region_id"))
    return stations.join(best, list(key), "left")


def projected_stations(stations_with_region: DataFrame, grids: DataFrame) -> DataFrame:
    """Stations with a region, projected into that region's zone."""
    s = stations_with_region.filter(F.col("region_id").isNotNull()).join(
        grids.select("region_id", "epsg"), "region_id"
    )
    return to_utm(s, "longitude", "latitude", "epsg", "x", "y")


def ward_spans(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """Runs of common-grid cells whose centre is inside each projected ward."""
    return G.spans_in_parts(G.edges(parts_utm(parts).drop("epsg")), grids)


def ward_mask(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """(region_id, part_id, row, col) of common-grid cells whose centre is inside the projected ward."""
    return G.cells_of_spans(ward_spans(parts, grids))


def boundary_spans(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """Runs of common-grid cells whose centre is inside the projected boundary: (region_id, row, spans)."""
    return G.spans_in_regions(ward_spans(parts, grids))


def boundary_mask(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """(region_id, row, col) of common-grid cells whose centre is inside the projected boundary."""
    return G.cells_of_spans(boundary_spans(parts, grids))


def crop_windows(parts: DataFrame, grids: DataFrame) -> DataFrame:
    """Crop window of each region's grid around the projected boundary envelope, all regions."""
    env = G.rings_envelope(parts_utm(parts).drop("epsg"), key=("region_id",))
    return GR.crop_windows(grids, env)


def population_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = read_table(spark, tables_dir, "raster_grids")
    axes = read_table(spark, tables_dir, "raster_axes")
    return R.grid_definitions(R.grids_of_kind(grids, "population"), axes)


def concentration_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = read_table(spark, tables_dir, "raster_grids")
    axes = read_table(spark, tables_dir, "raster_axes")
    return R.grid_definitions(R.grids_of_kind(grids, "concentration"), axes)


def masked_population_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = R.grids_of_kind(read_table(spark, tables_dir, "raster_grids"), "population")
    cells = R.cells_of(read_table(spark, tables_dir, "raster_cells"), grids)
    return R.mask_population(cells, grids)


def masked_concentration_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = R.grids_of_kind(read_table(spark, tables_dir, "raster_grids"), "concentration")
    cells = R.cells_of(read_table(spark, tables_dir, "raster_cells"), grids)
    return R.mask_concentration(cells)


def concentration_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (grid_id, month) of concentration cells, before masking."""
    grids = R.grids_of_kind(read_table(spark, tables_dir, "raster_grids"), "concentration")
    cells = R.cells_of(read_table(spark, tables_dir, "raster_cells"), grids)
    return cells.filter(F.col("month").isNotNull()).select("grid_id", "month").distinct()


def footprint_totals(grids: DataFrame, pop_grids: DataFrame, pop_cells: DataFrame) -> DataFrame:
    """Window of each region's grid footprint in its population grids and the valid total inside."""
    env = GR.grid_corners_lonlat(grids)
    pairs = env.join(pop_grids.select("grid_id", "region_id", "a", "c", "e", "f", "width", "height"), "region_id")
    win = pairs.select(
        "region_id",
        "grid_id",
        "height",
        *[v.alias(k) for k, v in GR.bounds_window(F.col("lon_min"), F.col("lat_min"), F.col("lon_max"), F.col("lat_max")).items()],
    )
    inside = pop_cells.filter(F.col("value").isNotNull()).join(win, "grid_id")
    inside = inside.filter(
        (F.col("row") >= F.col("row_off"))
        & (F.col("row") < F.col("row_stop"))
        & (F.col("col") >= F.col("col_off"))
        & (F.col("col") < F.col("col_stop"))
    )
    totals = inside.groupBy("region_id", "grid_id").agg(F.sum("value").alias("total"))
    return win.drop("height").join(totals, ["region_id", "grid_id"], "left").select(
        "region_id",
        "grid_id",
        "row_off",
        "row_stop",
        "col_off",
        "col_stop",
        F.when((F.col("row_stop") > F.col("row_off")) & (F.col("col_stop") > F.col("col_off")), F.coalesce("total", F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .alias("total"),
    )


def cells_inside_source(parts: DataFrame, pop_grids: DataFrame, per_ward: bool) -> DataFrame:
    """Population-grid positions whose centre (in degrees) lies inside each region or ward."""
    spans = G.spans_in_parts(G.edges(parts), pop_grids, grid_ids=("grid_id",))
    return G.cells_of_spans(spans if per_ward else G.spans_in_regions(spans, grid_ids=("grid_id",)))


def population_inside(inside: DataFrame, pairs: DataFrame, pop_cells: DataFrame, key) -> DataFrame:
    """Count and valid population sum of inside positions, one row per pair (0 when none)."""
    valued = inside.join(pop_cells.select("grid_id", "row", "col", "value"), ["grid_id", "row", "col"], "left")
    agg = valued.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_cells_inside"), F.sum("value").alias("population_inside")
    )
    return pairs.join(agg, list(key), "left").select(
        *key,
        F.coalesce("n_cells_inside", F.lit(0)).cast("long").alias("n_cells_inside"),
        F.coalesce("population_inside", F.lit(0.0)).alias("population_inside"),
    )


def stations_on_source_grids(stations: DataFrame, grids: DataFrame, tile: float = 1.0) -> DataFrame:
    """(station, grid, row, col) for every source grid a station lies on, by rounded pixel.

    Grid bounds are cut into degree tiles and stations meet only the grids of
    their tile, so stations are never paired with every grid.
    """
    b = R.grid_bounds(grids.select("grid_id", "a", "b", "c", "d", "e", "f", "width", "height"))
    # Rounding can place a point up to half a cell outside the bounds on the grid, so pad by a cell.
    pad = grids.select("grid_id", F.abs("a").alias("_pa"), F.abs("e").alias("_pe"))
    b = b.join(pad, "grid_id").select(
        "grid_id",
        (F.col("left") - F.col("_pa")).alias("left"),
        (F.col("right") + F.col("_pa")).alias("right"),
        (F.col("bottom") - F.col("_pe")).alias("bottom"),
        (F.col("top") + F.col("_pe")).alias("top"),
    )
    tiles = b.select(
        "grid_id",
        F.explode(F.sequence(F.floor(F.col("left") / tile), F.floor(F.col("right") / tile))).alias("tx"),
        "bottom",
        "top",
    ).select("grid_id", "tx", F.explode(F.sequence(F.floor(F.col("bottom") / tile), F.floor(F.col("top") / tile))).alias("ty"))
    pts = stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumns(
        {"tx": F.floor(F.col("longitude") / tile), "ty": F.floor(F.col("latitude") / tile)}
    )
    cand = pts.join(tiles, ["tx", "ty"]).drop("tx", "ty")
    cand = cand.join(grids.select("grid_id", "a", "c", "e", "f", "width", "height"), "grid_id")
    row, col = GR.pixel_round(F.col("longitude"), F.col("latitude"), F.col("a"), F.col("c"), F.col("e"), F.col("f"))
    cand = cand.withColumns({"row": row, "col": col})
    return cand.filter(GR.on_grid(F.col("row"), F.col("col"), F.col("width"), F.col("height"))).drop(
        "a", "c", "e", "f", "width", "height"
    )


def station_pixels(spark: SparkSession, tables_dir: str, grids: DataFrame) -> DataFrame:
    """Pixels of the usable stations on source grids, written so that Spark knows their size when it plans joins."""
    on = stations_on_source_grids(stations_frame(spark, tables_dir), grids)
    on = on.select("station_id", "registry_file", "sheet_row", "grid_id", "row", "col")
    return write_table(on, f"{work_dir(spark, 'station-pixels')}/pixels")


def cells_at(pixels: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells that lie under one of ``pixels`` (grid_id, row, col).

    The pixels of stations are few, so Spark can send them to the cells; a left join from the
    stations alone would shuffle every raster.
    """
    return cells.join(pixels.select("grid_id", "row", "col"), ["grid_id", "row", "col"], "left_semi")


# ---------------------------------------------------------------- registered queries


def load_city_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City outlines in degrees, wards dissolved into one row per accepted region."""
    return G.dissolve(ward_parts(spark, tables_dir))


def load_boundary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polygon of the boundary files, in a new folder below the shared one; ``save_boundary_files`` takes a folder."""
    return save_boundary_files(read_table(spark, tables_dir, "boundary_files"), work_dir(spark, "boundary_files"))


def save_boundary_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write what ``files`` (file_name, content) hold to ``out_dir`` and return their polygons.

    ``polygons`` keeps every ward, ``outlines`` has one row per file with its wards dissolved, ``rejected``
    says why a file gives nothing, and ``city_bounds.parquet`` is what the spatial jobs read.
    """
    parts = write_table(boundary_files.polygons(files), f"{out_dir}/polygons")
    write_table(boundary_files.rejected_files(files), f"{out_dir}/rejected")
    bounds = write_table(boundary_files.as_bounds(parts), f"{out_dir}/city_bounds.parquet")
    write_table(G.dissolve(bounds).withColumnRenamed("region_id", "file_name"), f"{out_dir}/outlines")
    return parts


def ward_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary rows of accepted regions kept as separate wards, in degrees."""
    return ward_parts(spark, tables_dir).select("region_id", "part_id", "name", "level", "rings")


def boundary_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope of each accepted region's boundary in degrees."""
    return region_bbox(ward_parts(spark, tables_dir))


def utm_zone_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTM zone and EPSG code of each region's bounding-box centre."""
    return GR.utm_zones(region_bbox(ward_parts(spark, tables_dir)))


def assign_stations_to_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable station with the least region whose boundary contains it."""
    s = station_regions(stations_frame(spark, tables_dir), ward_parts(spark, tables_dir))
    return s.select("registry_file", "sheet_row", "station_id", "region_id")


def project_stations_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with a region projected into its UTM zone (metres)."""
    parts = ward_parts(spark, tables_dir)
    s = projected_stations(station_regions(stations_frame(spark, tables_dir), parts), region_grids(parts))
    return s.select("registry_file", "sheet_row", "station_id", "region_id", "epsg", "x", "y")


def project_boundaries_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every boundary vertex projected into its region's UTM zone, rings and order kept."""
    return parts_utm(ward_parts(spark, tables_dir)).select("region_id", "part_id", "epsg", "rings")


def common_grid_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's 100 m grid from its projected bounding-box corners, padded by two cells."""
    return region_grids(ward_parts(spark, tables_dir))


def common_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every region's common grid with its centre in metres and degrees."""
    return GR.grid_cells_lonlat(region_grids(ward_parts(spark, tables_dir)))


def station_common_grid_pixel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded pixel of each assigned station on its region's common grid."""
    parts = ward_parts(spark, tables_dir)
    grids = region_grids(parts)
    s = projected_stations(station_regions(stations_frame(spark, tables_dir), parts), grids)
    s = s.join(grids.drop("epsg"), "region_id")
    row, col = GR.pixel_round(F.col("x"), F.col("y"), F.col("a"), F.col("c"), F.col("e"), F.col("f"))
    s = s.withColumns({"row": row, "col": col})
    return s.select(
        "registry_file",
        "sheet_row",
        "region_id",
        "row",
        "col",
        GR.on_grid(F.col("row"), F.col("col"), F.col("width"), F.col("height")).alias("on_grid"),
    )


def region_source_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index window of each region's bounding box in its population grids."""
    bbox = region_bbox(ward_parts(spark, tables_dir))
    pop = population_grids(spark, tables_dir)
    j = bbox.join(pop.select("grid_id", "region_id", "a", "c", "e", "f", "width", "height"), "region_id")
    win = GR.bounds_window(F.col("lon_min"), F.col("lat_min"), F.col("lon_max"), F.col("lat_max"))
    return j.select("region_id", "grid_id", *[win[k].alias(k) for k in ("row_off", "row_stop", "col_off", "col_stop")])


def footprint_population_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source population under each region's common-grid footprint."""
    parts = ward_parts(spark, tables_dir)
    return footprint_totals(
        region_grids(parts), population_grids(spark, tables_dir), masked_population_cells(spark, tables_dir)
    )


def mask_grid_by_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common-grid cells whose centre lies inside the projected boundary."""
    parts = ward_parts(spark, tables_dir)
    return boundary_mask(parts, region_grids(parts))


def crop_to_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window of each region's grid around its projected boundary, with the shifted affine."""
    parts = ward_parts(spark, tables_dir)
    w = GR.nonempty(crop_windows(parts, region_grids(parts)))
    return w.select("region_id", "row_off", "col_off", "width", "height", "c", "f")


def regions_without_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions whose boundary does not overlap their grid (reported, not cropped)."""
    parts = ward_parts(spark, tables_dir)
    return GR.empty_crops(crop_windows(parts, region_grids(parts)))


def source_population_in_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and valid population of each region's population grids inside its dissolved boundary."""
    parts = ward_parts(spark, tables_dir)
    pop = population_grids(spark, tables_dir)
    accepted = parts.select("region_id").distinct()
    pairs = pop.select("region_id", "grid_id").join(accepted, "region_id")
    inside = cells_inside_source(parts, pop.join(accepted, "region_id"), per_ward=False)
    return population_inside(inside, pairs, masked_population_cells(spark, tables_dir), ("region_id", "grid_id"))


def ward_population_in_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and valid population of each ward on its city's population grids."""
    parts = ward_parts(spark, tables_dir)
    pop = population_grids(spark, tables_dir)
    pairs = parts.select("region_id", "part_id").join(pop.select("region_id", "grid_id"), "region_id")
    inside = cells_inside_source(parts, pop, per_ward=True)
    return population_inside(
        inside, pairs, masked_population_cells(spark, tables_dir), ("region_id", "part_id", "grid_id")
    )


def sample_population_at_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked population of the source cell under each usable station, per population grid."""
    on = station_pixels(spark, tables_dir, population_grids(spark, tables_dir))
    cells = masked_population_cells(spark, tables_dir).select("grid_id", "row", "col", F.col("value").alias("population_at_station"))
    return on.join(cells_at(on, cells), ["grid_id", "row", "col"], "left").select(
        "station_id", "registry_file", "sheet_row", "grid_id", "row", "col", "population_at_station"
    )


def sample_concentration_at_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly masked PM2.5 of the source cell under each usable station, per grid and month."""
    on = station_pixels(spark, tables_dir, concentration_grids(spark, tables_dir))
    months = concentration_months(spark, tables_dir)
    rows = on.join(months, "grid_id")
    cells = masked_concentration_cells(spark, tables_dir).select(
        "grid_id", "month", "row", "col", F.col("value").alias("satellite_pm25")
    )
    return rows.join(cells_at(on, cells), ["grid_id", "month", "row", "col"], "left").select(
        "station_id", "registry_file", "sheet_row", "grid_id", "month", "row", "col", "satellite_pm25"
    )

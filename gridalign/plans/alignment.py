"""Alignment jobs: warp rasters onto each region's common grid, clip, sample at stations, join ground means.

The whole alignment is one DataFrame plan keyed by ``region_id``: boundaries
give grids and masks, rasters are warped by join and aggregate, stations are
sampled by pixel lookups, and ground readings arrive as monthly means. The
boundary mask and the tap weights are built once and joined to every month.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import geometry as G
from ..operators import grid as GR
from ..operators import resample as RS
from ..operators.temporal import monthly_means
from ..operators.validate import usable_readings, validate_readings, validate_stations
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import read_readings, read_registry
from . import regions as RG


@dataclass
class Regions:
    """Per-region building blocks shared by the alignment queries.

    ``mask`` holds the cells inside the boundary as runs, one row for each grid row: (region_id, row, spans).
    """

    parts: DataFrame
    grids: DataFrame
    mask: DataFrame
    windows: DataFrame


def regions_of(
    spark: SparkSession, tables_dir: str, resolution: float = config.RESOLUTION_M, out_dir: str | None = None
) -> Regions:
    """Boundaries, grids, masks and crop windows of all regions.

    With ``out_dir`` they are written once and read back, so the many joins that
    reuse them scan small Parquet tables instead of recomputing projections and
    polygon spans, and a lost executor does not force that work again.
    """
    parts = RG.ward_parts(spark, tables_dir)
    grids = RG.region_grids(parts, resolution)
    if out_dir is not None:
        parts = write_table(parts, f"{out_dir}/parts")
        grids = write_table(grids, f"{out_dir}/grids")
    mask = RG.boundary_spans(parts, grids)
    windows = GR.nonempty(RG.crop_windows(parts, grids))
    if out_dir is not None:
        mask = write_table(mask, f"{out_dir}/mask")
        windows = write_table(windows, f"{out_dir}/windows")
    return Regions(parts, grids, mask, windows)


def _targets(grids: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Target cell centres (metres and degrees); all grid cells, or only those of ``spans`` (region_id, row, spans)."""
    if spans is None:
        return GR.grid_cells_lonlat(grids)
    g = grids.select("region_id", "epsg", "a", "c", "e", "f")
    t = G.cells_of_spans(spans.join(g, "region_id")).select(
        "region_id",
        "row",
        "col",
        "epsg",
        (F.col("c") + F.col("a") * (F.col("col") + 0.5)).alias("x"),
        (F.col("f") + F.col("e") * (F.col("row") + 0.5)).alias("y"),
    )
    from ..functions.utm import from_utm

    return from_utm(t, "x", "y", "epsg", "lon", "lat").drop("epsg")


def _warp(sources: DataFrame, cells: DataFrame, grids: DataFrame, mask: DataFrame | None = None) -> DataFrame:
    """Bilinear warp onto all cells of ``grids``, or only those of ``mask``."""

    def targets_of(regions: DataFrame) -> DataFrame:
        own = grids.join(regions, "region_id", "left_semi")
        return _targets(own, mask)

    # A row for each source grid, written because the plan uses it several times.
    sized = write_table(RS.with_reach(sources, GR.cell_sizes_lonlat(grids)), f"{work_dir(grids.sparkSession, 'warp')}/sources")
    return RS.bilinear(targets_of, sized, cells)


def warp_concentration(spark, tables_dir, grids: DataFrame, mask: DataFrame | None = None) -> DataFrame:
    """Bilinear warp of every month of each region's concentration grids onto target cells."""
    return _warp(RG.concentration_grids(spark, tables_dir), RG.masked_concentration_cells(spark, tables_dir), grids, mask)


def warp_population(spark, tables_dir, grids: DataFrame, kernel: str = "bilinear") -> DataFrame:
    """Warp of each region's population grids onto the whole common grid (no scaling)."""
    sources, cells = RG.population_grids(spark, tables_dir), RG.masked_population_cells(spark, tables_dir)
    if kernel == "nearest":
        return RS.nearest(RS.source_index(_targets(grids), sources), cells)
    return _warp(sources, cells, grids).drop("month")


def preserve_total(warped: DataFrame, footprint: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rescale a warped population by one factor per (region, grid) so it keeps the footprint total.

    The factor is footprint_total / warped_total, applied only when both are
    positive. Returns (scaled cells, per-pair totals and factor).
    """
    totals = warped.groupBy("region_id", "grid_id").agg(F.sum("value").alias("warped_total"))
    fac = footprint.select("region_id", "grid_id", F.col("total").alias("footprint_total")).join(
        totals, ["region_id", "grid_id"], "left"
    )
    factor = F.when(
        (F.coalesce("warped_total", F.lit(0.0)) > 0) & (F.col("footprint_total") > 0),
        F.col("footprint_total") / F.col("warped_total"),
    ).otherwise(F.lit(1.0))
    fac = fac.withColumn("scale_factor", factor)
    scaled = warped.join(fac.select("region_id", "grid_id", "scale_factor"), ["region_id", "grid_id"])
    return scaled.withColumn("value", F.col("value") * F.col("scale_factor")).drop("scale_factor"), fac


def crop(cells: DataFrame, windows: DataFrame, extra=("grid_id",)) -> DataFrame:
    """Re-index cells to the crop window of their region."""
    j = cells.join(windows.select("region_id", "row_off", "col_off"), "region_id")
    return j.select(
        "region_id",
        *extra,
        (F.col("row") - F.col("row_off")).alias("row"),
        (F.col("col") - F.col("col_off")).alias("col"),
        *[c for c in ("month", "value") if c in cells.columns],
    )


def aligned_concentration(spark, tables_dir, r: Regions) -> DataFrame:
    """Monthly PM2.5 on each region's cropped grid, only inside the boundary.

    Only cells of the mask are warped, which is all the clipped grid needs.
    """
    return crop(warp_concentration(spark, tables_dir, r.grids, r.mask), r.windows)


def scaled_population(spark, tables_dir, grids: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Total-preserving population on each region's whole common grid, and the per-region totals.

    The warped cells are written to ``out_dir`` first: the scale factor needs the total of all of them.
    """
    warped = write_table(warp_population(spark, tables_dir, grids), f"{out_dir}/warped_population")
    footprint = RG.footprint_totals(grids, RG.population_grids(spark, tables_dir), RG.masked_population_cells(spark, tables_dir))
    return preserve_total(warped, footprint)


def aligned_population(spark, tables_dir, r: Regions, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Total-preserving population on each region's cropped grid, and the per-region totals."""
    scaled, fac = scaled_population(spark, tables_dir, r.grids, out_dir)
    return crop(G.cells_in_spans(scaled, r.mask), r.windows), fac


def align_to_regions(stations: DataFrame, r: Regions) -> DataFrame:
    """Stations with the region they align to.

    A station belongs to the least region whose boundary contains it; failing
    that, to the least region whose grid footprint contains it. Stations outside every
    footprint stay, with a NULL region.
    """
    by_polygon = RG.station_regions(stations, r.parts)
    footprint = GR.grid_corners_lonlat(r.grids).select(
        "region_id",
        F.col("lon_min").alias("x_min"),
        F.col("lat_min").alias("y_min"),
        F.col("lon_max").alias("x_max"),
        F.col("lat_max").alias("y_max"),
    )
    key = ("registry_file", "sheet_row")
    near = G.points_in_boxes(stations, footprint, key, "longitude", "latitude").groupBy(*key).agg(
        F.min("region_id").alias("_near")
    )
    return by_polygon.join(near, list(key), "left").withColumn("region_id", F.coalesce("region_id", "_near")).drop("_near")


def alignment_stations(spark, tables_dir, r: Regions) -> DataFrame:
    """Usable stations with their region, projected into its zone."""
    s = align_to_regions(RG.stations_frame(spark, tables_dir), r)
    outside = s.filter(F.col("region_id").isNull())
    return RG.projected_stations(s, r.grids).unionByName(outside, allowMissingColumns=True)


def null_safe_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``region_id``, where a NULL region equals a NULL region."""
    right = right.withColumnRenamed("region_id", "_region")
    joined = left.join(right, F.col("region_id").eqNullSafe(F.col("_region")), how)
    return joined.withColumn("region_id", F.coalesce("region_id", "_region")).drop("_region")


def region_months(spark, tables_dir) -> DataFrame:
    """(region_id, month) of each region's concentration grids, from the cells before masking."""
    conc = RG.concentration_grids(spark, tables_dir).select("grid_id", "region_id")
    return RG.concentration_months(spark, tables_dir).join(conc, "grid_id").select(
        "region_id", "month"
    ).distinct()


def station_samples(spark, tables_dir, r: Regions, conc: DataFrame, pop: DataFrame, stations: DataFrame) -> DataFrame:
    """Satellite PM2.5 and population at every aligned station and month of its region.

    Station pixels are rounded on the cropped grid. The cell tables are first
    inner-joined to the (small) station pixels, and only that result is
    left-joined back, so no large table sits on the preserved side of a join.
    The pixels are written first, so that Spark knows how few they are and sends
    them to the cells. Stations off every grid have empty samples.
    """
    w = r.windows.select("region_id", "width", "height", "c", "f", "a", "e")
    s = stations.join(w, "region_id", "left")
    row, col = GR.pixel_round(F.col("x"), F.col("y"), F.col("a"), F.col("c"), F.col("e"), F.col("f"))
    s = s.withColumns({"row": row, "col": col})
    on_grid = GR.on_grid(F.col("row"), F.col("col"), F.col("width"), F.col("height"))
    s = s.withColumn("on_grid", F.coalesce(on_grid, F.lit(False)))
    pix = s.select("registry_file", "sheet_row", "station_id", "region_id", "row", "col", "on_grid")
    pix = write_table(pix, f"{work_dir(spark, 'station-pixels')}/pixels")
    key = ["region_id", "row", "col"]
    pix_b = pix.filter("on_grid").select(*key).distinct()
    conc_hit = conc.join(pix_b, key).groupBy(*key, "month").agg(F.min_by("value", "grid_id").alias("satellite_pm25"))
    pop_hit = pop.join(pix_b, key).groupBy(*key).agg(F.min_by("value", "grid_id").alias("population_at_station"))
    months = region_months(spark, tables_dir)
    # A station without a region gets the months of all regions.
    months = months.unionByName(months.select(F.lit(None).cast("string").alias("region_id"), "month").distinct())
    rows = null_safe_join(pix, months)
    rows = rows.join(conc_hit, [*key, "month"], "left").join(pop_hit, key, "left")
    return rows


def ground_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_means(usable_readings(validate_readings(read_readings(spark, tables_dir), duplicates=False)))


STATION_META = ("station_name", "city", "state", "latitude", "longitude", "station_type")


def join_ground(rows: DataFrame, stations: DataFrame, means: DataFrame) -> DataFrame:
    """Add station metadata and monthly ground means (exact id and month match) to station-month rows."""
    meta = stations.select("registry_file", "sheet_row", *STATION_META)
    g = means.select(
        F.col("location_id").alias("station_id"),
        "month",
        F.col("mean_pm25").alias("ground_pm25"),
        "days_reported",
        F.col("latitude").alias("latitude_openaq"),
        F.col("longitude").alias("longitude_openaq"),
        "days_in_month",
        "completeness",
        "reliable",
    )
    out = rows.join(meta, ["registry_file", "sheet_row"], "left")
    return out.join(g, ["station_id", "month"], "left")


# ---------------------------------------------------------------- registered queries


def resample_concentration_bilinear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bilinear warp of every month's PM2.5 grid onto each region's whole common grid."""
    grids = write_table(RG.region_grids(RG.ward_parts(spark, tables_dir)), f"{work_dir(spark, 'concentration')}/grids")
    return warp_concentration(spark, tables_dir, grids).select("region_id", "grid_id", "month", "row", "col", "value")


def reproject_population_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-neighbour warp of each region's population grid onto its common grid."""
    grids = RG.region_grids(RG.ward_parts(spark, tables_dir))
    return warp_population(spark, tables_dir, grids, "nearest").select("region_id", "row", "col", "value")


def resample_population_preserving_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bilinear population warp rescaled by one factor to keep the source total under the footprint."""
    out = work_dir(spark, "population")
    grids = write_table(RG.region_grids(RG.ward_parts(spark, tables_dir)), f"{out}/grids")
    scaled, _ = scaled_population(spark, tables_dir, grids, out)
    return scaled.select("region_id", "grid_id", "row", "col", "value")


def aligned_concentration_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly PM2.5 on each region's common grid, masked outside the boundary and cropped."""
    r = regions_of(spark, tables_dir, out_dir=work_dir(spark, "concentration"))
    return aligned_concentration(spark, tables_dir, r).select("region_id", "grid_id", "month", "row", "col", "value")


def aligned_population_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total-preserving population on each region's common grid, masked and cropped."""
    out = work_dir(spark, "population")
    cells, _ = aligned_population(spark, tables_dir, regions_of(spark, tables_dir, out_dir=out), out)
    return cells.select("region_id", "grid_id", "row", "col", "value")


def population_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-source population against the population left after warping and clipping, per region."""
    out = work_dir(spark, "population")
    cells, fac = aligned_population(spark, tables_dir, regions_of(spark, tables_dir, out_dir=out), out)
    pop_grids = RG.population_grids(spark, tables_dir).select("grid_id", "region_id")
    totals = RG.masked_population_cells(spark, tables_dir).groupBy("grid_id").agg(F.sum("value").alias("source_total"))
    source = totals.filter(F.col("source_total").isNotNull()).join(pop_grids, "grid_id")
    source = source.select("region_id", "grid_id", "source_total")
    after = cells.groupBy("region_id", "grid_id").agg(F.sum("value").alias("aligned_total"))
    out = fac.join(source, ["region_id", "grid_id"], "left").join(after, ["region_id", "grid_id"], "left")
    return out.select(
        "region_id",
        "grid_id",
        F.coalesce("source_total", F.lit(0.0)).alias("population_before_clip"),
        F.coalesce("aligned_total", F.lit(0.0)).alias("population_after_clip"),
        F.col("footprint_total"),
        F.coalesce("warped_total", F.lit(0.0)).alias("warped_total"),
        "scale_factor",
    )


def station_satellite_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satellite PM2.5 and population at every aligned usable station and month."""
    out = work_dir(spark, "station_samples")
    r = regions_of(spark, tables_dir, out_dir=out)
    conc = aligned_concentration(spark, tables_dir, r)
    pop, _ = aligned_population(spark, tables_dir, r, out)
    stations = alignment_stations(spark, tables_dir, r)
    s = station_samples(spark, tables_dir, r, conc, pop, stations)
    return s.select(
        "station_id", "registry_file", "sheet_row", "region_id", "month", "row", "col", "on_grid",
        "satellite_pm25", "population_at_station",
    )


def write_by_region(cells: DataFrame, path: str) -> DataFrame:
    """Write a folder for each region. Its cells are brought together first, or every task would write a file for every region."""
    return write_table(cells.hint("rebalance", "region_id"), path, ["region_id"])


def align_stations(spark: SparkSession, tables_dir: str, out_dir: str, resolution: float = config.RESOLUTION_M) -> DataFrame:
    """The station-month table for all regions.

    The region tables, the aligned grids and the ground means are written to ``out_dir`` first: the grids are
    the saved rasters of the alignment, and reading them back keeps the final plan short.
    """
    r = regions_of(spark, tables_dir, resolution, out_dir)
    conc = write_by_region(aligned_concentration(spark, tables_dir, r), f"{out_dir}/aligned_concentration")
    pop = write_by_region(aligned_population(spark, tables_dir, r, out_dir)[0], f"{out_dir}/aligned_population")
    stations = write_table(alignment_stations(spark, tables_dir, r), f"{out_dir}/stations")
    samples = station_samples(spark, tables_dir, r, conc, pop, stations)
    means = write_table(ground_means(spark, tables_dir), f"{out_dir}/ground_means")
    table = join_ground(samples, RG.stations_frame(spark, tables_dir), means)
    return table.select(
        "station_id",
        "month",
        "satellite_pm25",
        *STATION_META,
        "population_at_station",
        "ground_pm25",
        "days_reported",
        "latitude_openaq",
        "longitude_openaq",
        "days_in_month",
        "completeness",
        "reliable",
        "region_id",
        "registry_file",
        "sheet_row",
    )


def aligned_grids(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clipped PM2.5 and population grids that ``align_stations`` wrote to ``out_dir``."""
    cell = "row int, col int, value double, region_id string"
    concentration = spark.read.schema(f"grid_id string, month date, {cell}").parquet(f"{out_dir}/aligned_concentration")
    return concentration, spark.read.schema(f"grid_id string, {cell}").parquet(f"{out_dir}/aligned_population")


def align_station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the station-month table for all regions; return the written table."""
    out = work_dir(spark, "align_station_months")
    return write_table(align_stations(spark, tables_dir, out_dir=out), f"{out}/station_months")


def station_month_ground_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable station inside a region, for every month of its concentration grid, with ground means.

    Written as Parquet and returned as the written table.
    """
    parts = RG.ward_parts(spark, tables_dir)
    stations = RG.stations_frame(spark, tables_dir)
    assigned = RG.station_regions(stations, parts).filter(F.col("region_id").isNotNull())
    rows = assigned.select("station_id", "registry_file", "sheet_row", "region_id").join(
        region_months(spark, tables_dir), "region_id"
    )
    table = join_ground(rows, stations, ground_means(spark, tables_dir)).select(
        "station_id",
        "registry_file",
        "sheet_row",
        "region_id",
        "month",
        *STATION_META,
        "ground_pm25",
        "days_reported",
        "latitude_openaq",
        "longitude_openaq",
        "days_in_month",
        "completeness",
        "reliable",
    )
    return write_table(table, f"{work_dir(spark, 'station_month_ground_table')}/station_months")


def alignment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: CRS, grid shapes, station counts, ground months, rows, matches and the low-match warning.

    A row with a NULL region counts the stations outside all of them, if there are any.
    """
    out = work_dir(spark, "alignment_coverage")
    table = write_table(align_stations(spark, tables_dir, out_dir=out), f"{out}/station_months")
    read = spark.read.parquet
    r = Regions(read(f"{out}/parts"), read(f"{out}/grids"), read(f"{out}/mask"), read(f"{out}/windows"))
    per_region = table.groupBy("region_id").agg(
        F.count_distinct("registry_file", "sheet_row").alias("n_stations"),
        F.count_distinct(F.when(F.col("population_at_station").isNull(), F.struct("registry_file", "sheet_row"))).alias(
            "n_unsampled"
        ),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col("ground_pm25")).alias("n_matched"),
        F.count_if(F.col("reliable")).alias("n_reliable_rows"),
        F.count_distinct("month").alias("n_months"),
    )
    # Ground months follow their station id; a dropped duplicate counts where its own coordinates lie.
    station_region = table.select("station_id", "region_id").distinct()
    flagged = validate_stations(read_registry(spark, tables_dir))
    dropped = align_to_regions(flagged.filter(~F.col("_flag_missing_coords") & F.col("_flag_duplicate_station")), r)
    n_dupe = write_table(dropped.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_duplicate_dropped")), f"{out}/duplicates")
    ground = (
        read(f"{out}/ground_means")
        .withColumnRenamed("location_id", "station_id")
        .join(station_region, "station_id")
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("n_ground_station_months"), F.count_if("reliable").alias("n_ground_reliable"))
    )
    shapes = r.grids.select("region_id", "epsg", F.col("width").alias("grid_width"), F.col("height").alias("grid_height")).join(
        r.windows.select("region_id", F.col("width").alias("crop_width"), F.col("height").alias("crop_height")),
        "region_id",
        "left",
    )
    out = null_safe_join(shapes, per_region, "full")
    out = null_safe_join(null_safe_join(out, n_dupe, "full"), ground, "left")
    return out.select(
        "region_id",
        F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")).alias("crs"),
        "grid_width",
        "grid_height",
        "crop_width",
        "crop_height",
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
        F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
        F.coalesce("n_duplicate_dropped", F.lit(0)).cast("long").alias("n_duplicate_dropped"),
        F.coalesce("n_unsampled", F.lit(0)).cast("long").alias("n_unsampled"),
        F.coalesce("n_ground_station_months", F.lit(0)).cast("long").alias("n_ground_station_months"),
        F.coalesce("n_ground_reliable", F.lit(0)).cast("long").alias("n_ground_reliable"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        (F.coalesce("n_matched", F.lit(0)) < F.lit(config.LOW_MATCH_SHARE) * F.coalesce("n_rows", F.lit(0))).alias(
            "low_match_warning"
        ),
    )


def default_target_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A UTM grid of about native resolution covering each raster's extent, for warps given no target."""
    grids = RG.read_table(spark, tables_dir, "raster_grids")
    axes = RG.read_table(spark, tables_dir, "raster_axes")
    from ..operators.raster import grid_definitions

    return GR.suggested_grids(grid_definitions(grids, axes))


def reproject_with_kernels(spark, tables_dir, kernels=RS.ALL_KERNELS) -> DataFrame:
    """Population warped onto each region's common grid with each named kernel, stacked by kernel.

    The target positions and the masked source cells are written once to the work folder and shared by
    the kernels. All convolution kernels come from one pass over the targets, all area kernels from one
    over the cells.
    """
    out_dir = work_dir(spark, "reproject_kernels")
    grids = write_table(RG.region_grids(RG.ward_parts(spark, tables_dir)), f"{out_dir}/grids")
    sources = RG.population_grids(spark, tables_dir)
    cells = write_table(RG.masked_population_cells(spark, tables_dir), f"{out_dir}/cells")
    by_area, wider = ([k for k in kernels if k in group] for group in (RS.AREA_KERNELS, RS.CONVOLUTION_KERNELS))
    place = ["region_id", "grid_id", "row", "col"]
    out = []
    if wider or "nearest" in kernels:
        # Only the places in the source grid; they are written so that no filter repeats the projection.
        idx = RS.source_index(_targets(grids), sources).select(*place, "_u", "_v", "_sw", "_sh")
        idx = write_table(idx, f"{out_dir}/targets")
    if "nearest" in kernels:
        out.append(RS.nearest(idx, cells).withColumn("kernel", F.lit("nearest")))
    if "bilinear" in kernels:
        out.append(_warp(sources, cells, grids).withColumn("kernel", F.lit("bilinear")))
    if wider:
        found = RS.convolve(idx, cells, wider)
        out.append(found.unpivot(place, wider, "kernel", "value").filter(F.col("value").isNotNull()))
    if by_area:
        rectangles = write_table(RS.projected_cells(cells, sources, grids), f"{out_dir}/rectangles")
        found = RS.area_kernels(rectangles, by_area)
        out.append(found.unpivot(place, by_area, "kernel", "value"))
    columns = ["region_id", "grid_id", "kernel", "row", "col", "value"]
    return reduce(DataFrame.unionByName, [found.select(*columns) for found in out])


def reproject_other_kernels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population warped with cubic, spline, Lanczos and the area kernels, one block of rows per kernel."""
    others = [k for k in RS.ALL_KERNELS if k not in ("nearest", "bilinear")]
    return reproject_with_kernels(spark, tables_dir, others)

"""Raster jobs: validate and mask cell tables, profile them, and describe their grids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import raster as R
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table


@dataclass
class RasterIngest:
    cells: DataFrame
    grids: DataFrame
    profile: DataFrame
    records_in: DataFrame


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "raster_grids"),
        read_table(spark, tables_dir, "raster_axes"),
        read_table(spark, tables_dir, "raster_cells"),
    )


def concentration_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Concentration grid rows and their raw cells."""
    grids, _, cells = _inputs(spark, tables_dir)
    conc = R.grids_of_kind(grids, "concentration")
    return conc, R.cells_of(cells, conc)


def population_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Population grid rows and their raw cells."""
    grids, _, cells = _inputs(spark, tables_dir)
    pop = R.grids_of_kind(grids, "population")
    return pop, R.cells_of(cells, pop)


def ingest_concentration(grids: DataFrame, axes: DataFrame, cells: DataFrame, out_dir: str) -> RasterIngest:
    """Mask concentration cells, write them by grid and month, and write grid definitions and profile.

    ``grids`` are the concentration rows of the grid listing; ``cells`` their cells.
    """
    masked = write_table(R.mask_concentration(cells), f"{out_dir}/concentration_cells", ["grid_id", "month"])
    defs = write_table(
        R.grid_definitions(grids, axes).join(grids.select("grid_id"), "grid_id", "left_semi"),
        f"{out_dir}/concentration_grids",
    )
    profile = write_table(R.concentration_profile(grids, cells), f"{out_dir}/concentration_profile")
    records = profile.agg(F.coalesce(F.sum("n_cells"), F.lit(0)).cast("long").alias("records_in"))
    return RasterIngest(masked.select("grid_id", "month", "row", "col", "value"), defs, profile, records)


def ingest_population(grids: DataFrame, axes: DataFrame, cells: DataFrame, out_dir: str) -> RasterIngest:
    """Mask population cells (NaN, nodata, implausible), write them by grid with definitions and profile."""
    masked = write_table(R.mask_population(cells, grids), f"{out_dir}/population_cells", ["grid_id"])
    defs = write_table(
        R.grid_definitions(grids, axes).join(grids.select("grid_id"), "grid_id", "left_semi"),
        f"{out_dir}/population_grids",
    )
    profile = write_table(R.population_profile(grids, cells), f"{out_dir}/population_profile")
    records = profile.agg(F.coalesce(F.sum("n_cells"), F.lit(0)).cast("long").alias("records_in"))
    cells_out = masked.select("grid_id", F.col("month").cast("date").alias("month"), "row", "col", "value")
    return RasterIngest(cells_out, defs, profile, records)


def ingest_concentration_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate monthly PM2.5 cells, mask implausible ones, write cells, grids and profile."""
    grids, axes, cells = _inputs(spark, tables_dir)
    conc = R.grids_of_kind(grids, "concentration")
    out = work_dir(spark, "ingest_concentration_grids")
    return ingest_concentration(conc, axes, R.cells_of(cells, conc), out).cells


def ingest_population_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate population cells, turn nodata and implausible ones into NULL, write the outputs."""
    grids, axes, cells = _inputs(spark, tables_dir)
    pop = R.grids_of_kind(grids, "population")
    out = work_dir(spark, "ingest_population_grids")
    return ingest_population(pop, axes, R.cells_of(cells, pop), out).cells


def flag_raster_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the cells of all rasters without masking any; write them and a profile of the unmasked values."""
    grids, _, cells = _inputs(spark, tables_dir)
    out = work_dir(spark, "flag_raster_cells")
    flagged = write_table(R.flag_cells(cells, grids), f"{out}/cells_flagged")
    write_table(R.unmasked_profile(flagged), f"{out}/profile")
    return flagged


def concentration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and implausible counts before masking, range and mean after, per concentration grid."""
    grids, cells = concentration_inputs(spark, tables_dir)
    return R.concentration_profile(grids, cells)


def population_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodata and implausible counts, range and total after masking, per population grid."""
    grids, cells = population_inputs(spark, tables_dir)
    return R.population_profile(grids, cells)


def concentration_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First month, last month and number of monthly steps per concentration grid."""
    _, cells = concentration_inputs(spark, tables_dir)
    return R.time_coverage(cells)


def band_month_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based band number and 'YYYY-MM' label of each concentration grid's months."""
    _, cells = concentration_inputs(spark, tables_dir)
    return R.band_months(cells)


def infer_georeference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affine and CRS of axis-described grids from their cell-centre axes."""
    grids, axes, _ = _inputs(spark, tables_dir)
    return R.infer_georeference(axes, grids)


def grid_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left, bottom, right and top of every grid with a stored affine."""
    grids, _, _ = _inputs(spark, tables_dir)
    return R.grid_bounds(grids)


def scan_monthly_raster_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date the raster files of a folder listing by name; undated and invalid ones are marked."""
    return R.date_raster_files(read_table(spark, tables_dir, "raster_files"))


def count_skipped(dated: DataFrame) -> DataFrame:
    """How many listed rasters were skipped, by status ('undated', 'invalid')."""
    return dated.filter(F.col("status") != "dated").groupBy("status").agg(F.count(F.lit(1)).alias("n_files"))


def skipped_raster_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed monthly rasters skipped as undated or with an invalid month."""
    return count_skipped(scan_monthly_raster_folder(spark, tables_dir))

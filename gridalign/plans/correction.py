"""Satellite PM2.5 corrected by what ground stations measure: the training table and the corrected grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bias
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import CITIES_AND_TOWNS, Deliveries
from . import alignment as A

TRAINING_COLUMNS = (
    "station_id",
    "registry_file",
    "sheet_row",
    "region_id",
    "month",
    "satellite_pm25",
    "population_at_station",
    "latitude",
    "longitude",
    "station_type",
    "ground_pm25",
    "completeness",
    "reliable",
)


def training_rows(station_months: DataFrame) -> DataFrame:
    """Station-months with a satellite and a ground value, and the fold their place is held out in."""
    both = station_months.filter(F.col("satellite_pm25").isNotNull() & F.col("ground_pm25").isNotNull())
    return bias.site_folds(both.select(*TRAINING_COLUMNS))


def write_training_table(spark: SparkSession, tables: Deliveries, out_dir: str) -> DataFrame:
    """Align the stations of all regions in ``out_dir`` and write the training table there."""
    station_months = write_table(A.align_stations(spark, tables, out_dir=out_dir), f"{out_dir}/station_months")
    return write_table(training_rows(station_months), f"{out_dir}/training")


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label for bias correction, split by station place for cross-validation."""
    return write_training_table(spark, Deliveries(tables_dir, CITIES_AND_TOWNS), work_dir(spark, "build_training_table"))


def correct_cells(cells: DataFrame, training: DataFrame) -> DataFrame:
    """``cells(region_id, grid_id, month, row, col, value)`` with the PM2.5 that a station there would report."""
    one = F.lit(0).alias("model")
    pairs = training.select(one, "region_id", "month", "satellite_pm25", "ground_pm25")
    model = bias.learn_bias(pairs, cells.select(one, "region_id", "month").distinct()).drop("model")
    # A row for each region and month, written so that Spark knows its size and needn't shuffle the cells to meet it.
    model = write_table(model, f"{work_dir(cells.sparkSession, 'bias')}/model")
    found = cells.join(model, ["region_id", "month"])
    value = F.col("value")
    return found.select("region_id", "grid_id", "month", "row", "col", value.alias("satellite_pm25"), bias.corrected(value).alias("corrected_pm25"))


def correct_satellite_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aligned PM2.5 cell corrected by the stations; the errors on held-out places are written beside it."""
    tables, out = Deliveries(tables_dir, CITIES_AND_TOWNS), work_dir(spark, "correct_satellite_bias")
    training = write_training_table(spark, tables, out)
    write_table(bias.held_out_errors(training), f"{out}/held_out_errors")
    cells, _ = A.aligned_grids(spark, out)
    return write_table(correct_cells(cells, training), f"{out}/corrected_concentration")

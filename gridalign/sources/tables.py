"""Readers for the raw input tables and delivered files.

Tables are Parquet files named after their content inside one folder; every
reader takes the folder (or file paths) as an argument. Text columns stay text
until the validators type them, so nothing is lost to an eager cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from .columns import resolve_columns

TABLES = (
    "site_registry",
    "aq_readings",
    "reading_json",
    "raster_grids",
    "raster_axes",
    "raster_cells",
    "raster_files",
    "city_bounds",
)


@dataclass(frozen=True)
class Deliveries:
    """A folder in which some tables came in several deliveries; jobs take it in place of the folder's path.

    ``more`` names the tables that add rows to another one. Their columns get the types of the first.
    """

    folder: str
    more: Mapping[str, Sequence[str]]


#: Rasters and boundaries of cities, and of the towns around them.
CITIES_AND_TOWNS = {
    "city_bounds": ["town_bounds"],
    "raster_grids": ["town_grids"],
    "raster_axes": ["town_axes"],
    "raster_cells": ["town_cells"],
}


def read_table(spark: SparkSession, tables_dir: str | Deliveries, name: str) -> DataFrame:
    """One input table, ``{tables_dir}/{name}.parquet``, with the rows of all its deliveries."""
    if isinstance(tables_dir, Deliveries):
        first = read_table(spark, tables_dir.folder, name)
        for other in tables_dir.more.get(name, []):
            rows = read_table(spark, tables_dir.folder, other)
            first = first.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in first.schema]))
        return first
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station registry rows with canonical column names."""
    df, _ = resolve_columns(read_table(spark, tables_dir, "site_registry"), config.STATION_ALIASES)
    return df


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground readings delivered as CSV rows, with canonical column names."""
    df, _ = resolve_columns(read_table(spark, tables_dir, "aq_readings"), config.READING_ALIASES)
    return df

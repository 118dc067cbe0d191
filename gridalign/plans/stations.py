"""Station registry jobs: load, type, flag, write, and the views built on the flagged registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import parse_decimal
from ..operators.metrics import station_flag_counts as _station_flag_counts
from ..operators.quality import add_duplicate_flag, flag_out_of_bbox
from ..operators.validate import (
    STATION_FLAGS,
    clean_stations,
    usable_stations as _usable_stations,
    validate_stations,
)
from ..session import work_dir
from ..sources.columns import column_place
from ..sources.sinks import write_table
from ..sources.tables import read_registry, read_table


@dataclass
class StationIngest:
    flagged: DataFrame
    metrics: DataFrame
    colocated: DataFrame


def colocated(flagged: DataFrame) -> DataFrame:
    """Exact coordinate pairs held by two or more rows, with their distinct ids in order."""
    rows = flagged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        rows.groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("station_id")).alias("station_ids"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def ingest_stations(raw: DataFrame, out_dir: str, bbox: dict | None = None) -> StationIngest:
    """Validate the registry, write the flagged table and its metrics, and note shared coordinates.

    The metrics get a ``note`` row when stations share coordinates, which is worth
    a look (co-located instruments or an entry error) but is not dropped.
    """
    flagged = write_table(validate_stations(raw, bbox), f"{out_dir}/stations_flagged")
    shared = colocated(flagged)
    metrics = _station_flag_counts(flagged, STATION_FLAGS)
    note = shared.agg(F.count(F.lit(1)).alias("n_pairs"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
    note = note.select(
        F.when(
            F.col("n_pairs") > 0,
            F.format_string("%d coordinate pairs are shared by %d registry rows", "n_pairs", "n_rows"),
        ).alias("note")
    )
    metrics = write_table(
        metrics.unionByName(
            note.filter(F.col("note").isNotNull()).select(
                F.lit(config.SOURCE_STATIONS).alias("source"),
                F.lit(0).alias("ordinal"),
                F.lit("note").alias("metric"),
                F.lit(None).cast("long").alias("value"),
                F.lit(None).cast("double").alias("pct"),
            ),
        ),
        f"{out_dir}/stations_metrics",
    )
    return StationIngest(flagged=flagged, metrics=metrics, colocated=shared)


def flagged_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged registry as a lazy plan (nothing written)."""
    return validate_stations(read_registry(spark, tables_dir))


def ingest_station_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, type and flag the station registry, write it, and return the written table."""
    out = work_dir(spark, "ingest_station_registry")
    return ingest_stations(read_registry(spark, tables_dir), out).flagged


def usable_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows fit for sampling (coordinates present, first row of their id)."""
    return _usable_stations(flagged_registry(spark, tables_dir))


def drop_flagged_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A strictly clean registry: rows raising none of the four flags."""
    return clean_stations(flagged_registry(spark, tables_dir))


def station_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in and out and the count and share of each registry check."""
    return _station_flag_counts(flagged_registry(spark, tables_dir), STATION_FLAGS)


def colocated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate pairs shared by several registry rows."""
    return colocated(flagged_registry(spark, tables_dir))


def sheet_columns(sheets: DataFrame) -> DataFrame:
    """For each file, the place of each canonical field's column, as ``_at_`` and the field; NULL if there is none."""
    names = F.transform("cells", lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")))
    places = [column_place(names, aliases).alias(f"_at_{f}") for f, aliases in config.STATION_ALIASES.items()]
    return sheets.filter("sheet_row = 1").select("registry_file", *places)


def missing_sheet_columns(sheets: DataFrame) -> DataFrame:
    """(registry_file, missing_required) of every file, also of those that hold headers only or none."""
    found = sheets.select("registry_file").distinct().join(sheet_columns(sheets), "registry_file", "left")
    required = [F.when(F.col(f"_at_{f}").isNull(), F.lit(f)) for f in config.STATION_REQUIRED]
    return found.select("registry_file", F.array_compact(F.array(*required)).alias("missing_required"))


def resolve_sheet_records(sheets: DataFrame) -> DataFrame:
    """Records of ``sheets(registry_file, sheet_row, cells)`` as canonical text fields.

    Row 1 of a file holds its headers. A field is read from the column of the first alias present,
    the last such column if several headers are alike. ``_keyed`` lists the fields that have one.
    A file without row 1 has none.
    """
    records = sheets.filter("sheet_row > 1").join(sheet_columns(sheets), "registry_file", "left")
    keyed = F.array_compact(F.array(*(F.when(F.col(f"_at_{f}").isNotNull(), F.lit(f)) for f in config.STATION_ALIASES)))
    fields = [F.get("cells", F.col(f"_at_{f}")).alias(f) for f in config.STATION_ALIASES]
    return records.select("registry_file", "sheet_row", *fields, F.coalesce(keyed, F.array().cast("array<string>")).alias("_keyed"))


def flag_sheet_records(records: DataFrame) -> DataFrame:
    """Type and flag records as the registry is, but each file by itself.

    Fields without a header are not checked for missing or repeated values; a file without
    coordinate headers misses them all.
    """
    typed = records.withColumns({c: parse_decimal(F.col(c)) for c in ("latitude", "longitude")})
    has_id, has_lat, has_lon = (F.array_contains("_keyed", f) for f in ("station_id", "latitude", "longitude"))
    missing = (has_lat & F.col("latitude").isNull()) | (has_lon & F.col("longitude").isNull())
    required = [F.when(~F.array_contains("_keyed", f), F.lit(f)) for f in config.STATION_REQUIRED]
    typed = add_duplicate_flag(typed, "_repeats_id", ["registry_file", "station_id"], ["sheet_row"])
    typed = add_duplicate_flag(typed, "_repeats_place", ["registry_file", "latitude", "longitude"], ["sheet_row"])
    return typed.select(
        "registry_file",
        F.col("sheet_row").cast("long").alias("sheet_row"),
        *config.STATION_ALIASES,
        F.lit(config.SOURCE_STATIONS).alias("source"),
        F.array_compact(F.array(*required)).alias("missing_required"),
        (missing | ~(has_lat | has_lon)).alias("_flag_missing_coords"),
        flag_out_of_bbox(typed, "latitude", "longitude", config.VALID_BBOX).alias("_flag_out_of_bbox"),
        (has_id & F.col("_repeats_id")).alias("_flag_duplicate_station"),
        ((has_lat | has_lon) & F.col("_repeats_place")).alias("_flag_duplicate_location"),
    )


def ingest_registry_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load registry sheets as delivered, write the flagged records and each file's missing required columns."""
    out = work_dir(spark, "ingest_registry_sheets")
    sheets = read_table(spark, tables_dir, "registry_sheets")
    flagged = write_table(flag_sheet_records(resolve_sheet_records(sheets)), f"{out}/sheets_flagged")
    write_table(missing_sheet_columns(sheets), f"{out}/missing_columns")
    return flagged

"""Ground reading jobs: PM2.5 rows typed and flagged, and the monthly views over them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.metrics import reading_flag_counts as _reading_flag_counts
from ..operators.temporal import low_completeness_summary as _low_completeness_summary
from ..operators.temporal import monthly_completeness as _monthly_completeness
from ..operators.temporal import monthly_means
from ..operators.nearest import nearest_station
from ..operators.quality import add_duplicate_flag, flag_out_of_bbox, flag_out_of_range
from ..operators.validate import READING_FLAGS, type_readings, usable_readings as _usable_readings, validate_readings
from ..session import work_dir
from ..sources import csv_files
from ..sources.json_readings import canonical_json_readings, missing_fields, resolve_json_keys
from ..sources.sinks import write_table
from ..sources.tables import read_readings, read_table
from .stations import usable_stations


@dataclass
class ReadingIngest:
    flagged: DataFrame
    metrics: DataFrame


def ingest_readings(raw: DataFrame, out_dir: str, bbox: dict | None = None) -> ReadingIngest:
    """Keep PM2.5, type and flag every row, write the flagged table and its metrics.

    Records in are counted after the pollutant filter; the metrics include the
    station-months below the completeness threshold.
    """
    flagged = write_table(validate_readings(raw, bbox), f"{out_dir}/readings_flagged")
    metrics = write_table(_reading_flag_counts(flagged, READING_FLAGS), f"{out_dir}/readings_metrics")
    return ReadingIngest(flagged=flagged, metrics=metrics)


def flagged_readings(spark: SparkSession, tables_dir: str, duplicates: bool = True) -> DataFrame:
    """Flagged PM2.5 readings, with or without duplicates, as a lazy plan (nothing written)."""
    return validate_readings(read_readings(spark, tables_dir), duplicates=duplicates)


def ingest_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings, keep PM2.5, type and flag them, write and return the written table."""
    out = work_dir(spark, "ingest_readings_csv")
    return ingest_readings(read_readings(spark, tables_dir), out).flagged


def usable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean PM2.5 readings: no flag raised and id, value and time present."""
    return _usable_readings(flagged_readings(spark, tables_dir, duplicates=False))


def monthly_ground_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean PM2.5 per station from clean readings, with completeness and reliability."""
    return monthly_means(usable_readings(spark, tables_dir))


def monthly_ground_means_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means keeping missing, out-of-range and duplicate rows (out-of-box rows still go)."""
    return monthly_means(_usable_readings(flagged_readings(spark, tables_dir), use_flagged_rows=True))


def monthly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of calendar days with a reading per station-month, flagged rows included."""
    return _monthly_completeness(flagged_readings(spark, tables_dir))


def low_completeness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-months below 0.5 completeness against all station-months."""
    return _low_completeness_summary(flagged_readings(spark, tables_dir), config.MIN_MONTHLY_COMPLETENESS)


def reading_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in and out and the count and share of each reading check."""
    return _reading_flag_counts(flagged_readings(spark, tables_dir), READING_FLAGS)


def unmatched_ground_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground locations whose id equals no usable station id, with their month counts."""
    means = monthly_ground_means(spark, tables_dir)
    ids = usable_stations(spark, tables_dir).select(F.col("station_id").alias("location_id")).distinct()
    unmatched = means.join(ids, "location_id", "left_anti")
    return unmatched.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_station_months"),
        F.count_if(F.col("reliable")).cast("long").alias("n_reliable"),
    )


def match_ground_locations_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ground location with the nearest usable registry station within a kilometre, whatever their ids."""
    place = F.min(F.struct("source_file", "line_no", "latitude", "longitude")).alias("first")
    first = usable_readings(spark, tables_dir).groupBy("location_id").agg(place)
    locations = first.select("location_id", "first.latitude", "first.longitude")
    found = nearest_station(locations, usable_stations(spark, tables_dir))
    same = F.when(F.col("distance_m").isNotNull(), F.coalesce(F.col("station_id") == F.col("location_id"), F.lit(False)))
    return found.withColumn("same_id", same)


def flag_keyed_readings(canonical: DataFrame, number: str, bbox: dict | None = None) -> DataFrame:
    """Type and flag canonical readings of files with differing fields, in the order of file and ``number``.

    Fields that a file has no key or header for are not checked: a file without a pollutant keeps all
    its rows, one without a value raises no range flag. ``_keyed`` lists the others.
    """
    bbox = bbox or config.VALID_BBOX

    def keyed(field: str):
        return F.array_contains("_keyed", field)

    kept = canonical.filter(~keyed("parameter") | F.lower("parameter").isin(list(config.PM25_PARAMETERS)))
    typed = type_readings(kept, order_cols=("file_name", number, "_keyed"))
    missing = [keyed(f) & F.col(f).isNull() for f in ("location_id", "latitude", "longitude", "value", "date")]
    flagged = typed.withColumns(
        {
            "_flag_missing_core": reduce(or_, missing),
            "_flag_out_of_bbox": flag_out_of_bbox(typed, "latitude", "longitude", bbox),
            "_flag_out_of_range": keyed("value") & flag_out_of_range(typed, "value", *config.PM25_RANGE),
        }
    )
    return add_duplicate_flag(flagged, "_flag_duplicate", ["location_id", "date", "parameter"], ("file_name", number))


def json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main delivery of JSON lines."""
    return read_table(spark, tables_dir, "reading_json")


def all_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON lines of the main delivery and of the further exports."""
    columns = ("file_name", F.col("line_no").cast("int").alias("line_no"), "line")
    exports = read_table(spark, tables_dir, "json_exports")
    return json_lines(spark, tables_dir).select(*columns).unionByName(exports.select(*columns))


def ingest_json_lines(lines: DataFrame, out_dir: str, bbox: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve keys per file, type, filter and flag JSON readings; write the table and the unresolved fields."""
    resolution = write_table(resolve_json_keys(lines), f"{out_dir}/json_keys")
    unresolved = write_table(
        resolution.filter(F.col("source_key").isNull()).select("file_name", "field"), f"{out_dir}/json_unresolved"
    )
    flagged = flag_keyed_readings(canonical_json_readings(lines, resolution), "line_no", bbox)
    return write_table(flagged.drop("_keyed"), f"{out_dir}/json_flagged"), unresolved


def ingest_readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load JSON-lines readings, resolve their keys per file, keep PM2.5, type, flag and write them."""
    flagged, _ = ingest_json_lines(all_json_lines(spark, tables_dir), work_dir(spark, "ingest_readings_json"))
    return flagged


def ingest_csv_files(files: DataFrame, out_dir: str, bbox: dict | None = None) -> DataFrame:
    """Type, filter and flag the readings of ``files(file_name, content)``; return the written table.

    Also writes the missing required columns of every file, those without readings included, and the
    count of each flag. Each reading carries what its file lacks.
    """
    records = write_table(csv_files.read_records(files), f"{out_dir}/csv_records")
    columns = write_table(csv_files.file_columns(files, records), f"{out_dir}/csv_columns")
    write_table(columns.select("file_name", csv_files.missing_required().alias("missing")), f"{out_dir}/csv_missing_columns")
    flagged = flag_keyed_readings(csv_files.canonical_records(records, columns), "record_no", bbox)
    fields = [c for c in flagged.columns if c != "_keyed" and c not in READING_FLAGS]
    flagged = flagged.select(*fields, csv_files.missing_required().alias("missing_required"), *READING_FLAGS)
    flagged = write_table(flagged, f"{out_dir}/csv_flagged")
    write_table(_reading_flag_counts(flagged, READING_FLAGS), f"{out_dir}/csv_metrics")
    return flagged


def ingest_readings_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ground readings from CSV files as downloaded, whose headers differ by file."""
    return ingest_csv_files(read_table(spark, tables_dir, "csv_files"), work_dir(spark, "ingest_readings_files"))


def resolve_json_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON file and canonical field, the original key feeding it (NULL when unresolved)."""
    return resolve_json_keys(json_lines(spark, tables_dir)).select("file_name", "field", "source_key")


def missing_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON file, the required fields that no key resolves, in required order."""
    return missing_fields(resolve_json_keys(json_lines(spark, tables_dir)))

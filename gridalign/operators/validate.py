"""Table validators: type raw text, add audit flags, keep every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import parse_decimal, parse_utc_timestamp
from .quality import add_duplicate_flag, first_of_duplicates, flag_missing, flag_out_of_bbox, flag_out_of_range

STATION_ORDER = ("registry_file", "sheet_row")
READING_ORDER = ("source_file", "line_no")
READING_KEYS = ("date", "location_id", "parameter")  # equal in duplicates; times differ most, so sorting compares them first

STATION_COLUMNS = (
    "station_id",
    "station_name",
    "city",
    "state",
    "latitude",
    "longitude",
    "station_type",
    "registry_file",
    "sheet_row",
)
STATION_FLAGS = (
    "_flag_missing_coords",
    "_flag_out_of_bbox",
    "_flag_duplicate_station",
    "_flag_duplicate_location",
)

READING_COLUMNS = (
    "source_file",
    "line_no",
    "location_id",
    "city",
    "latitude",
    "longitude",
    "parameter",
    "value",
    "unit",
    "date",
)
READING_FLAGS = ("_flag_missing_core", "_flag_out_of_bbox", "_flag_out_of_range", "_flag_duplicate")


def type_stations(raw: DataFrame) -> DataFrame:
    """Registry rows with parsed coordinates and the source label; text columns unchanged."""
    out = raw
    for c in ("latitude", "longitude"):
        if c in out.columns:
            out = out.withColumn(c, parse_decimal(F.col(c)))
    cols = [c for c in STATION_COLUMNS if c in out.columns]
    return out.select(*cols).withColumn("source", F.lit(config.SOURCE_STATIONS))


def flag_stations(stations: DataFrame, bbox: dict | None = None, order_by=STATION_ORDER) -> DataFrame:
    """Add the four station flags; row count is unchanged."""
    bbox = bbox or config.VALID_BBOX
    df = stations
    df = df.withColumns(
        {
            "_flag_missing_coords": flag_missing(df, ["latitude", "longitude"]),
            "_flag_out_of_bbox": flag_out_of_bbox(df, "latitude", "longitude", bbox),
        }
    )
    df = add_duplicate_flag(df, "_flag_duplicate_station", ["station_id"], order_by)
    return add_duplicate_flag(df, "_flag_duplicate_location", ["latitude", "longitude"], order_by)


def validate_stations(raw: DataFrame, bbox: dict | None = None) -> DataFrame:
    """Typed and flagged station registry."""
    return flag_stations(type_stations(raw), bbox)


def filter_pm25(df: DataFrame, parameters=config.PM25_PARAMETERS) -> DataFrame:
    """Rows whose pollutant, lower-cased but not trimmed, is a PM2.5 spelling.

    Skipped when there is no pollutant column.
    """
    if "parameter" not in df.columns:
        return df
    return df.filter(F.lower(F.col("parameter")).isin(list(parameters)))


def type_readings(raw: DataFrame, order_cols=READING_ORDER) -> DataFrame:
    """Readings with parsed coordinates, value and UTC time; other text unchanged."""
    out = raw
    for c in ("latitude", "longitude", "value"):
        if c in out.columns:
            out = out.withColumn(c, parse_decimal(F.col(c)))
    if "date" in out.columns:
        out = out.withColumn("date", parse_utc_timestamp(F.col("date")))
    keep = list(order_cols) + [c for c in READING_COLUMNS if c not in READING_ORDER]
    cols = [c for c in keep if c in out.columns]
    return out.select(*cols).withColumn("source", F.lit(config.SOURCE_READINGS))


def flag_reading_values(readings: DataFrame, bbox: dict | None = None, value_range: tuple[float, float] = config.PM25_RANGE) -> DataFrame:
    """Add the three reading flags that depend on a row alone."""
    bbox = bbox or config.VALID_BBOX
    df = readings
    return df.withColumns(
        {
            "_flag_missing_core": flag_missing(df, ["location_id", "latitude", "longitude", "value", "date"]),
            "_flag_out_of_bbox": flag_out_of_bbox(df, "latitude", "longitude", bbox),
            "_flag_out_of_range": flag_out_of_range(df, "value", *value_range),
        }
    )


def flag_readings(
    readings: DataFrame,
    bbox: dict | None = None,
    value_range: tuple[float, float] = config.PM25_RANGE,
    order_by=READING_ORDER,
) -> DataFrame:
    """Add the four reading flags; row count is unchanged."""
    return add_duplicate_flag(flag_reading_values(readings, bbox, value_range), "_flag_duplicate", READING_KEYS, order_by)


def validate_readings(raw: DataFrame, bbox: dict | None = None, duplicates: bool = True) -> DataFrame:
    """PM2.5 readings, typed and flagged, exact repeats included.

    Without ``duplicates``, the rows that would be flagged as such are left out, which costs less.
    """
    readings = type_readings(filter_pm25(raw))
    if duplicates:
        return flag_readings(readings, bbox)
    firsts = first_of_duplicates(readings, READING_KEYS, READING_ORDER)
    return flag_reading_values(firsts, bbox).withColumn("_flag_duplicate", F.lit(False))


def usable_stations(flagged: DataFrame) -> DataFrame:
    """Rows fit for sampling: coordinates present and the first row of their id.

    Out-of-box and co-located rows stay. Duplicates were flagged before this
    filter, so a later row of an id whose first row lacks coordinates is dropped too.
    """
    kept = flagged.filter(~F.col("_flag_missing_coords") & ~F.col("_flag_duplicate_station"))
    return kept.select(*[c for c in STATION_COLUMNS if c in kept.columns])


def clean_stations(flagged: DataFrame) -> DataFrame:
    """Rows that raise none of the four station flags, without the flags."""
    cond = F.lit(True)
    for f in STATION_FLAGS:
        cond = cond & ~F.col(f)
    kept = flagged.filter(cond)
    return kept.select(*[c for c in STATION_COLUMNS if c in kept.columns])


def usable_readings(flagged: DataFrame, use_flagged_rows: bool = False) -> DataFrame:
    """Readings the monthly aggregation uses, without flag columns.

    Out-of-box rows and rows without id, value or time always go; missing,
    out-of-range and duplicate rows go unless ``use_flagged_rows``. Flags that are
    absent are ignored.
    """
    cond = F.col("location_id").isNotNull() & F.col("value").isNotNull() & F.col("date").isNotNull()
    present = set(flagged.columns)
    if "_flag_out_of_bbox" in present:
        cond = cond & ~F.col("_flag_out_of_bbox")
    if not use_flagged_rows:
        for f in ("_flag_missing_core", "_flag_out_of_range", "_flag_duplicate"):
            if f in present:
                cond = cond & ~F.col(f)
    kept = flagged.filter(cond)
    return kept.select(*[c for c in kept.columns if not c.startswith("_flag_")])

"""The data quality report as tables, and the four-source ingestion job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import raster as R
from ..operators.metrics import key_concern
from ..operators.metrics import reading_flag_counts as _reading_flag_counts
from ..operators.metrics import station_flag_counts as _station_flag_counts
from ..operators.validate import READING_FLAGS, STATION_FLAGS
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import read_readings, read_registry, read_table
from . import rasters, readings, stations

log = logging.getLogger(__name__)

REPORT_SCHEMA = "source string, grid_id string, metric string, value double"

CONCENTRATION_METRICS = (
    "n_months",
    "n_cells",
    "n_nan",
    "pct_nan",
    "n_out_of_range",
    "pct_out_of_range",
    "min_value",
    "max_value",
    "mean_value",
)
POPULATION_METRICS = (
    "n_cells",
    "n_nodata",
    "pct_nodata",
    "n_out_of_range",
    "pct_out_of_range",
    "min_value",
    "max_value",
    "total_population_sum",
)


def _profile_rows(profile: DataFrame, source: str, metrics) -> DataFrame:
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return profile.select(F.lit(source).alias("source"), "grid_id", F.inline(F.array(*pairs)))


def _count_rows(counts: DataFrame) -> DataFrame:
    return counts.select(
        "source", F.lit(None).cast("string").alias("grid_id"), "metric", F.col("value").cast("double").alias("value")
    )


def quality_report(
    station_counts: DataFrame | None,
    reading_counts: DataFrame | None,
    concentration: DataFrame | None,
    coverage: DataFrame | None,
    population: DataFrame | None,
) -> DataFrame:
    """One long table of every available source's counts, shares and statistics."""
    parts = []
    if station_counts is not None:
        parts.append(_count_rows(station_counts))
    if reading_counts is not None:
        parts.append(_count_rows(reading_counts))
    if concentration is not None:
        parts.append(_profile_rows(concentration, config.SOURCE_CONCENTRATION, CONCENTRATION_METRICS))
        if coverage is not None:
            parts.append(_profile_rows(coverage, config.SOURCE_CONCENTRATION, ("n_time_steps",)))
    if population is not None:
        parts.append(_profile_rows(population, config.SOURCE_POPULATION, POPULATION_METRICS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tabular_candidates(counts: DataFrame) -> DataFrame:
    """Check rows of a flag-count table as concern candidates, with records_in as n_records."""
    n_in = counts.filter(F.col("metric") == "records_in").select("source", F.col("value").alias("n_records"))
    checks = counts.filter(~F.col("metric").isin("records_in", "records_out", "total_flags", "note"))
    return checks.join(n_in, "source").select(
        "source", F.lit("tabular").alias("kind"), "n_records", "ordinal", "metric", "value"
    )


def _raster_candidates(profile: DataFrame, source: str, first: str) -> DataFrame:
    t = profile.agg(
        F.coalesce(F.sum("n_cells"), F.lit(0)).alias("n_records"),
        F.coalesce(F.sum(first), F.lit(0)).alias("_a"),
        F.coalesce(F.sum("n_out_of_range"), F.lit(0)).alias("_b"),
    )
    pairs = F.array(
        F.struct(F.lit(1).alias("ordinal"), F.lit(first).alias("metric"), F.col("_a").cast("long").alias("value")),
        F.struct(F.lit(2).alias("ordinal"), F.lit("n_out_of_range").alias("metric"), F.col("_b").cast("long").alias("value")),
    )
    return t.select(
        F.lit(source).alias("source"), F.lit("raster").alias("kind"), F.col("n_records").cast("long"), F.inline(pairs)
    )


def key_concerns(
    station_counts: DataFrame, reading_counts: DataFrame, concentration: DataFrame, population: DataFrame
) -> DataFrame:
    """Per source: kind, record or cell count, and its largest issue."""
    cands = (
        _tabular_candidates(station_counts)
        .unionByName(_tabular_candidates(reading_counts))
        .unionByName(_raster_candidates(concentration, config.SOURCE_CONCENTRATION, "n_nan"))
        .unionByName(_raster_candidates(population, config.SOURCE_POPULATION, "n_nodata"))
    )
    return key_concern(cands)


def key_concern_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest issue of each of the four sources, as the report summary shows it."""
    return key_concerns(
        stations.station_flag_counts(spark, tables_dir),
        readings.reading_flag_counts(spark, tables_dir),
        rasters.concentration_profile(spark, tables_dir),
        rasters.population_profile(spark, tables_dir),
    )


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source's counts, shares and statistics in one long table, written as Parquet."""
    report = quality_report(
        stations.station_flag_counts(spark, tables_dir),
        readings.reading_flag_counts(spark, tables_dir),
        rasters.concentration_profile(spark, tables_dir),
        rasters.concentration_time_coverage(spark, tables_dir),
        rasters.population_profile(spark, tables_dir),
    )
    return write_table(report, f"{work_dir(spark, 'data_quality_report')}/quality_report")


STATUS_SCHEMA = "source string, kind string, status string, records_in bigint, records_out bigint"


def run_ingestion(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """Load, validate and write the four sources; a failing source does not stop the others.

    Each source runs as its own write job inside a guard around its actions; the
    status table has a row per source, and the quality report covers those that
    worked. Returns (status, report); the report is None when every source failed.
    """
    status_rows = []
    pieces: dict[str, DataFrame | None] = {"stations": None, "readings": None, "conc": None, "cov": None, "pop": None}

    def guarded(source, kind, job):
        try:
            n_in, n_out = job()
            status_rows.append((source, kind, "ok", int(n_in), int(n_out)))
        except Exception as exc:  # a failing source is reported and the rest go on
            log.error("ingestion of %s failed: %s", source, exc)
            status_rows.append((source, kind, "failed", None, None))

    def do_stations():
        res = stations.ingest_stations(read_registry(spark, tables_dir), f"{out_dir}/stations")
        counts = res.metrics.filter(F.col("metric") != "note")
        row = counts.filter(F.col("metric").isin("records_in")).select("value").first()
        n_in = row[0] if row else 0
        pieces["stations"] = counts
        return n_in, res.flagged.count()

    def do_readings():
        res = readings.ingest_readings(read_readings(spark, tables_dir), f"{out_dir}/readings")
        row = res.metrics.filter(F.col("metric") == "records_in").select("value").first()
        pieces["readings"] = res.metrics
        return (row[0] if row else 0), res.flagged.count()

    def raster_inputs():
        return (
            read_table(spark, tables_dir, "raster_grids"),
            read_table(spark, tables_dir, "raster_axes"),
            read_table(spark, tables_dir, "raster_cells"),
        )

    def do_conc():
        grids, axes, cells = raster_inputs()
        conc = R.grids_of_kind(grids, "concentration")
        res = rasters.ingest_concentration(conc, axes, R.cells_of(cells, conc), f"{out_dir}/concentration")
        n = res.records_in.first()[0]
        pieces["conc"] = res.profile
        pieces["cov"] = R.time_coverage(res.cells)
        return n, n

    def do_pop():
        grids, axes, cells = raster_inputs()
        pop = R.grids_of_kind(grids, "population")
        res = rasters.ingest_population(pop, axes, R.cells_of(cells, pop), f"{out_dir}/population")
        n = res.records_in.first()[0]
        pieces["pop"] = res.profile
        return n, n

    guarded(config.SOURCE_STATIONS, "tabular", do_stations)
    guarded(config.SOURCE_READINGS, "tabular", do_readings)
    guarded(config.SOURCE_CONCENTRATION, "raster", do_conc)
    guarded(config.SOURCE_POPULATION, "raster", do_pop)

    status = spark.createDataFrame(status_rows, STATUS_SCHEMA)
    report = None
    if any(v is not None for v in pieces.values()):
        report = write_table(
            quality_report(pieces["stations"], pieces["readings"], pieces["conc"], pieces["cov"], pieces["pop"]),
            f"{out_dir}/quality_report",
        )
    return status, report


def ingest_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four ingestions as one job and return a status row per source."""
    status, _ = run_ingestion(spark, tables_dir, work_dir(spark, "ingest_all_sources"))
    return status

"""Each query against its reference SQL, on the sf0.01 tables and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from gridalign.plans import alignment, exposure, rasters, readings, regions, report, stations
from gridalign.plans import sql as S

from .compare import assert_same_rows, duck, duck_only

CASES = {
    "ingest_station_registry": (stations.ingest_station_registry, S.FLAGGED_STATIONS_SQL),
    "usable_stations": (stations.usable_stations, S.USABLE_STATIONS_SQL),
    "drop_flagged_stations": (stations.drop_flagged_stations, S.CLEAN_STATIONS_SQL),
    "station_flag_counts": (stations.station_flag_counts, S.STATION_FLAG_COUNTS_SQL),
    "colocated_stations": (stations.colocated_stations, S.COLOCATED_STATIONS_SQL),
    "ingest_readings_csv": (readings.ingest_readings_csv, S.FLAGGED_READINGS_SQL),
    "usable_readings": (readings.usable_readings, S.USABLE_READINGS_SQL),
    "monthly_ground_means": (readings.monthly_ground_means, S.MONTHLY_GROUND_MEANS_SQL),
    "monthly_ground_means_all_rows": (readings.monthly_ground_means_all_rows, S.MONTHLY_GROUND_MEANS_ALL_ROWS_SQL),
    "monthly_completeness": (readings.monthly_completeness, S.MONTHLY_COMPLETENESS_SQL),
    "low_completeness_summary": (readings.low_completeness_summary, S.LOW_COMPLETENESS_SUMMARY_SQL),
    "reading_flag_counts": (readings.reading_flag_counts, S.READING_FLAG_COUNTS_SQL),
    "unmatched_ground_locations": (readings.unmatched_ground_locations, S.UNMATCHED_GROUND_LOCATIONS_SQL),
    "ingest_concentration_grids": (rasters.ingest_concentration_grids, S.MASKED_CONCENTRATION_SQL),
    "ingest_population_grids": (rasters.ingest_population_grids, S.MASKED_POPULATION_SQL),
    "concentration_profile": (rasters.concentration_profile, S.CONCENTRATION_PROFILE_SQL),
    "population_profile": (rasters.population_profile, S.POPULATION_PROFILE_SQL),
    "concentration_time_coverage": (rasters.concentration_time_coverage, S.CONCENTRATION_TIME_COVERAGE_SQL),
    "band_month_lookup": (rasters.band_month_lookup, S.BAND_MONTH_LOOKUP_SQL),
    "infer_georeference": (rasters.infer_georeference, S.INFER_GEOREFERENCE_SQL),
    "grid_bounds": (rasters.grid_bounds, S.GRID_BOUNDS_SQL),
    "scan_monthly_raster_folder": (rasters.scan_monthly_raster_folder, S.SCAN_MONTHLY_RASTER_FOLDER_SQL),
    "boundary_bbox": (regions.boundary_bbox, S.BOUNDARY_BBOX_SQL),
    "utm_zone_per_region": (regions.utm_zone_per_region, S.UTM_ZONE_PER_REGION_SQL),
    "region_source_window": (regions.region_source_window, S.REGION_SOURCE_WINDOW_SQL),
    "resolve_json_columns": (readings.resolve_json_columns, S.RESOLVE_JSON_COLUMNS_SQL),
    "ingest_readings_json": (readings.ingest_readings_json, S.FLAGGED_JSON_READINGS_SQL),
    "missing_required_columns": (readings.missing_required_columns, S.MISSING_REQUIRED_COLUMNS_SQL),
    "key_concern_per_source": (report.key_concern_per_source, S.KEY_CONCERN_PER_SOURCE_SQL),
    "data_quality_report": (report.data_quality_report, S.DATA_QUALITY_REPORT_SQL),
    "ingest_all_sources": (report.ingest_all_sources, S.INGEST_ALL_SOURCES_SQL),
    "sample_population_at_stations": (regions.sample_population_at_stations, S.SAMPLE_POPULATION_AT_STATIONS_SQL),
    "sample_concentration_at_stations": (regions.sample_concentration_at_stations, S.SAMPLE_CONCENTRATION_AT_STATIONS_SQL),
    "population_under_satellite_cells": (exposure.population_under_satellite_cells, S.POPULATION_UNDER_SATELLITE_CELLS_SQL),
    "flag_raster_cells": (rasters.flag_raster_cells, S.FLAGGED_RASTER_CELLS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, tables_dir), duck(tables_dir), sql)


def test_json_resolution_matches_sql_on_varied_keys(spark, tmp_path):
    # made-up JSON lines with other key spellings, clashing keys and a file without a value key
    lines = [
        ("a", 1, '{"Location": "s1", " Lat": 19.1, "lng": "92.1", "pollutant": "pm25", "Value": 5, "value ": 7, "datetime": "2024-01-01"}'),
        ("a", 2, '{"LocationID": "s1", "Latitude": 19.1, "lon": 92.1, "pollutant": "pm25", "measurement": 8, "timestamp": "2024-01-02"}'),
        ("b", 1, '{"location_id": "s2", "latitude": 19.0, "longitude": 92.0, "parameter": "pm2.5", "date": "2024-01-01"}'),
        ("c", 1, '{"note": "x"}'),
    ]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{folder}/reading_json.parquet")
    exports = [("d", 1, '{"sno": 1, "value": "3"}'), ("d", 2, '{"Value": 4, "lat": 19}')]
    spark.createDataFrame(exports, "file_name string, line_no long, line string").write.parquet(f"{folder}/json_exports.parquet")
    con = duck_only(folder, ["reading_json", "json_exports"])
    assert_same_rows(readings.resolve_json_columns(spark, folder), con, S.RESOLVE_JSON_COLUMNS_SQL)
    assert_same_rows(readings.missing_required_columns(spark, folder), con, S.MISSING_REQUIRED_COLUMNS_SQL)
    assert_same_rows(readings.ingest_readings_json(spark, folder), con, S.FLAGGED_JSON_READINGS_SQL)


def test_ground_locations_meet_their_nearest_station(spark, sf001):
    found = readings.match_ground_locations_by_distance(spark, sf001)
    assert_same_rows(found.withColumn("distance_m", F.round("distance_m", 3)), duck(sf001), S.GROUND_LOCATION_MATCHES_SQL)


def test_alignment_keeps_every_usable_station(spark, sf001):
    key = ("registry_file", "sheet_row")
    table = alignment.align_station_months(spark, sf001)
    rows = {tuple(r) for r in table.select(*key).distinct().collect()}
    assert rows == {tuple(r) for r in stations.usable_stations(spark, sf001).select(*key).collect()}
    outside = table.filter("region_id IS NULL").select("satellite_pm25", "population_at_station").distinct().collect()
    assert all(tuple(r) == (None, None) for r in outside)
    assert table.groupBy(*key, "month").count().filter("count > 1").isEmpty()

"""Unit cases for typing, key resolution, projection, polygons and warping, on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from gridalign.functions.parse import parse_decimal, parse_utc_timestamp
from gridalign.functions.utm import from_utm, to_utm, utm_epsg
from gridalign.operators import geometry as G
from gridalign.operators import grid as GR
from gridalign.plans.stations import flag_sheet_records, resolve_sheet_records
from gridalign.sources.columns import resolve_header_names
from gridalign.sources.json_readings import canonical_json_readings, missing_fields, resolve_json_keys


def test_parse_decimal_rejects_junk(spark):
    vals = ["1.5", " 2 ", "-3e2", ".5", "NA", "nan", "1d", "1,250.0", "", None, "+7."]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [1.5, 2.0, -300.0, 0.5, None, None, None, None, None, None, 7.0]


def test_parse_timestamp_formats(spark):
    vals = ["2024-01-31", "2024-01-31 23:00:00", "2024-01-31T23:00:00Z", "2024-02-01T02:00:00+05:30", "NaT", "2024-13-01", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_utc_timestamp(F.col("s")), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2024-01-31 00:00", "2024-01-31 23:00", "2024-01-31 23:00", "2024-01-31 20:30", None, None, None]


def test_header_resolution_last_of_alias_wins():
    names, unresolved = resolve_header_names(["Station Code", " LAT", "Lat", "Longitude", "Name"], {
        "station_id": ["station_id", "station code"],
        "latitude": ["latitude", "lat"],
        "longitude": ["longitude"],
        "city": ["city"],
    })
    assert names[0] == "station_id" and names[2] == "latitude" and names[3] == "longitude"
    assert names[1] != "latitude"
    assert unresolved == ["city"]


def test_json_key_resolution(spark):
    # made-up JSON lines: file a uses other key spellings and has two keys normalising to "value"
    lines = [
        ("a", 1, '{"Location": "s1", " Lat": 19.1, "lng": "92.1", "pollutant": "pm25", "Value": 5, "value ": 7, "datetime": "2024-01-01"}'),
        ("a", 2, '{"Location": "s1", " Lat": 19.1, "lng": "92.1", "pollutant": "pm25", "Value": "8", "datetime": "2024-01-02"}'),
        ("b", 1, '{"location_id": "s2", "latitude": 19.0, "longitude": 92.0, "parameter": "pm2.5", "date": "2024-01-01"}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    res = {(r.file_name, r.field): r.source_key for r in resolve_json_keys(df).collect()}
    assert res[("a", "location_id")] == "Location"
    assert res[("a", "latitude")] == " Lat"
    assert res[("a", "value")] == "value "
    assert res[("b", "value")] is None and res[("b", "unit")] is None
    missing = {r.file_name: r.missing for r in missing_fields(resolve_json_keys(df)).collect()}
    assert missing == {"a": [], "b": ["value"]}
    canon = {(r.file_name, r.line_no): r for r in canonical_json_readings(df, resolve_json_keys(df)).collect()}
    assert canon[("a", 1)].value == "7"
    assert canon[("a", 2)].value is None  # its file's values are under the other key
    assert "value" in canon[("a", 1)]._keyed and "value" not in canon[("b", 1)]._keyed


def test_sheet_headers_resolve_per_file(spark):
    # made-up registry sheets: repeated headers, a short row, and files without coordinates or without an id
    sheets = [
        ("a", 1, [" Station Code", "LAT", "Long ", "lat", "City"]),
        ("a", 2, ["s1", "1", "77.5", "28.5", "Delhi"]),
        ("a", 3, ["s1", "1", "77.5", "28.5"]),
        ("a", 4, ["s2", "1", None, "95", "Delhi"]),
        ("b", 1, ["Name", "location"]),
        ("b", 2, ["x", "Pune"]),
        ("b", 3, ["x", "Pune"]),
    ]
    df = spark.createDataFrame(sheets, "registry_file string, sheet_row long, cells array<string>")
    found = {(r.registry_file, r.sheet_row): r for r in flag_sheet_records(resolve_sheet_records(df)).collect()}
    flags = {k: tuple(r[c] for c in r.asDict() if c.startswith("_flag_")) for k, r in found.items()}
    assert (found["a", 2].station_id, found["a", 2].latitude, found["a", 2].longitude) == ("s1", 28.5, 77.5)
    assert found["a", 3].city is None and found["a", 3].missing_required == []
    assert found["b", 2].missing_required == ["station_id", "latitude", "longitude"] and found["b", 2].city == "Pune"
    assert flags == {
        ("a", 2): (False, False, False, False),
        ("a", 3): (False, False, True, True),
        ("a", 4): (True, True, False, False),
        ("b", 2): (True, True, False, False),
        ("b", 3): (True, True, False, False),
    }


def test_utm_known_point(spark):
    df = spark.createDataFrame([(44.4, 33.3)], "lon double, lat double").withColumn("epsg", utm_epsg(F.col("lon"), F.col("lat")))
    r = to_utm(df, "lon", "lat", "epsg").first()
    assert r.epsg == 32638
    assert abs(r.x - 444140.54) < 0.01 and abs(r.y - 3684706.36) < 0.01


def test_utm_round_trip(spark):
    pts = [(lon, lat) for lon in (-179.0, -70.5, 3.0, 77.1, 92.2) for lat in (-60.0, -1.0, 0.0, 19.0, 28.6, 70.0)]
    df = spark.createDataFrame(pts, "lon double, lat double").withColumn("epsg", utm_epsg(F.col("lon"), F.col("lat")))
    back = from_utm(to_utm(df, "lon", "lat", "epsg"), "x", "y", "epsg", "lon2", "lat2")
    for r in back.collect():
        assert abs(r.lon2 - r.lon) < 1e-9 and abs(r.lat2 - r.lat) < 1e-9


def _circle(cx, cy, r, n=128):
    pts = [(cx + r * math.cos(2 * math.pi * k / n), cy + r * math.sin(2 * math.pi * k / n)) for k in range(n)]
    pts.append(pts[0])
    return [{"x": x, "y": y} for x, y in pts]


def test_sample_circle_grid(spark):
    # a circle of radius 0.17 degrees at (77.10, 28.60), 128 edges
    parts = spark.createDataFrame(
        [("c", 0, [_circle(77.10, 28.60, 0.17)])], "region_id string, part_id int, rings array<array<struct<x:double,y:double>>>"
    )
    env = G.rings_envelope(parts).select(
        "region_id", F.col("x_min").alias("lon_min"), F.col("y_min").alias("lat_min"),
        F.col("x_max").alias("lon_max"), F.col("y_max").alias("lat_max"),
    )
    zones = GR.utm_zones(env)
    g = GR.common_grids(env.join(zones, "region_id")).first()
    assert g.epsg == 32643
    assert (g.width, g.height) == (330, 387)


def _inside(px, py, ring):
    inside = False
    for a, b in zip(ring, ring[1:]):
        if (a["y"] > py) != (b["y"] > py):
            xc = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
            if px < xc:
                inside = not inside
    return inside


def _ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in [*points, points[0]]]


def test_polygon_mask_matches_brute_force(spark):
    """Made-up parts that overlap, one with two holes that overlap each other and reach beyond it."""
    parts = [
        [_ring((0, 0), (10, 0), (10, 10), (0, 10)), _ring((3, 3), (6, 3), (6, 6), (3, 6)), _ring((5, 5), (12, 5), (12, 7), (5, 7))],
        [_ring((8, 8), (14, 9), (9, 14))],
        [_ring((1, 1), (4, 12), (7, 1), (4, 4))],
        [_ring((20, 20), (30, 20), (30, 30))],
    ]
    rows = spark.createDataFrame([("r", i, p) for i, p in enumerate(parts)], "region_id string, part_id int, rings array<array<struct<x:double,y:double>>>")
    grids = spark.createDataFrame([("r", 0.7, -1.05, -0.65, 16.2, 24, 25)], "region_id string, a double, c double, e double, f double, width int, height int")
    spans = G.spans_in_parts(G.edges(rows), grids)
    by_part = [tuple(r) for r in G.cells_of_spans(spans).select("part_id", "row", "col").collect()]
    in_region = [tuple(r) for r in G.cells_of_spans(G.spans_in_regions(spans)).select("row", "col").collect()]
    want = set()
    for row in range(25):
        for col in range(24):
            x, y = -1.05 + 0.7 * (col + 0.5), 16.2 - 0.65 * (row + 0.5)
            for i, (outer, *holes) in enumerate(parts):
                if _inside(x, y, outer) and not any(_inside(x, y, hole) for hole in holes):
                    want.add((i, row, col))
    assert sorted(by_part) == sorted(want)
    assert sorted(in_region) == sorted({(row, col) for _, row, col in want})


def test_points_in_parts_with_hole(spark):
    outer = [{"x": float(x), "y": float(y)} for x, y in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]
    hole = [{"x": x, "y": y} for x, y in [(0.4, 0.4), (0.6, 0.4), (0.6, 0.6), (0.4, 0.6), (0.4, 0.4)]]
    parts = spark.createDataFrame([("r", 0, [outer, hole])], "region_id string, part_id int, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1, 0.2, 0.2), (2, 0.5, 0.5), (3, 1.5, 0.5), (4, 0.9, 0.95)], "pid int, x double, y double")
    got = sorted(r.pid for r in G.points_in_parts(pts, parts).collect())
    assert got == [1, 4]


def test_pixel_rounding_reads_next_cell(spark):
    df = spark.createDataFrame([(0.49, -0.49), (0.51, -0.51), (1.5, -2.5)], "x double, y double")
    row, col = GR.pixel_round(F.col("x"), F.col("y"), F.lit(1.0), F.lit(0.0), F.lit(-1.0), F.lit(0.0))
    got = [(r[0], r[1]) for r in df.select(row, col).collect()]
    assert got == [(0, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_population_scale_keeps_footprint_total(spark, request, which):
    from gridalign.plans import alignment, regions

    d = request.getfixturevalue(which)
    grids = regions.region_grids(regions.ward_parts(spark, d))
    warped = alignment.warp_population(spark, d, grids)
    foot = regions.footprint_totals(grids, regions.population_grids(spark, d), regions.masked_population_cells(spark, d))
    scaled, _ = alignment.preserve_total(warped, foot)
    total = scaled.agg(F.sum("value")).first()[0]
    want = foot.agg(F.sum("total")).first()[0]
    assert abs(total - want) < 1e-6 * max(1.0, want)


def test_ingestion_isolates_a_failing_source(spark, data_root, tmp_path):
    from gridalign.plans import report
    from gridalign.sources.tables import read_table

    # a table folder holding only the tabular sources, so both raster loads fail
    src = f"{data_root}/sf0.001"
    partial = str(tmp_path / "tables")
    for t in ("site_registry", "aq_readings"):
        read_table(spark, src, t).write.parquet(f"{partial}/{t}.parquet")
    status, rep = report.run_ingestion(spark, partial, str(tmp_path / "out"))
    got = {r.source: r.status for r in status.collect()}
    assert got == {"CPCB": "ok", "OpenAQ": "ok", "SatPM": "failed", "WorldPop": "failed"}
    assert {r.source for r in rep.select("source").distinct().collect()} == {"CPCB", "OpenAQ"}


def test_partition_values_keep_their_type(spark, tmp_path):
    from gridalign.sources.sinks import write_table

    rows = spark.createDataFrame([("007", 1.0), ("7", 2.0)], "grid_id string, value double")
    assert {r.grid_id for r in write_table(rows, str(tmp_path / "cells"), ["grid_id"]).collect()} == {"007", "7"}


def test_infinite_cells_are_out_of_range_not_missing(spark):
    from gridalign.operators import raster

    grids = spark.createDataFrame([("g", 2, 2, None)], "grid_id string, width int, height int, nodata double")
    values = [float("inf"), float("nan"), 5.0]
    cells = spark.createDataFrame([("g", None, 0, i, v) for i, v in enumerate(values)], "grid_id string, month date, row int, col int, value double")
    found = raster.population_profile(grids, cells).first()
    assert (found.n_out_of_range, found.n_nodata, found.max_value) == (1, 2, 5.0)


def test_flagged_cells_keep_infinite_values(spark):
    from gridalign.operators import raster

    grids = spark.createDataFrame([("g", "population", None)], "grid_id string, kind string, nodata double")
    values = [float("inf"), float("nan"), 5.0]
    cells = spark.createDataFrame([("g", None, 0, i, v) for i, v in enumerate(values)], "grid_id string, month date, row int, col int, value double")
    found = {r.col: (r.value, r._flag_missing, r._flag_out_of_range) for r in raster.flag_cells(cells, grids).collect()}
    assert found == {0: (float("inf"), False, True), 1: (None, True, False), 2: (5.0, False, False)}


def test_sheets_with_headers_only_report_missing_columns(spark):
    from gridalign.plans import stations

    sheets = spark.createDataFrame(
        [("a", 1, ["ID", "Lat"]), ("b", 1, ["Station Code", "City", "Latitude", "Longitude"]), ("b", 2, ["s", "c", "1", "2"]), ("c", 2, ["s"])],
        "registry_file string, sheet_row long, cells array<string>",
    )
    found = {r.registry_file: r.missing_required for r in stations.missing_sheet_columns(sheets).collect()}
    assert found["b"] == [] and "longitude" in found["a"] and "latitude" not in found["a"] and len(found["c"]) > len(found["a"])

"""GeoJSON boundary files: made-up documents of every shape, and the test tables against plain parsing."""

import json
import math
import os

import pytest

from gridalign.plans import regions
from gridalign.sources import boundary_files

SQUARE = [[0, 0], [2, 0, 7.5], [2, 2], [0, 0]]
HOLE = [[1, 0.5], [1.5, 0.5], [1.5, 1], [1, 0.5]]


def feature(geometry, **properties):
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def crs(name):
    return {"crs": {"type": "name", "properties": {"name": name}}}


POLYGON = {"type": "Polygon", "coordinates": [SQUARE, HOLE]}
FILES = {
    "bare": POLYGON,
    "feature": feature(POLYGON, name=5) | crs("CRS84"),
    "collection": {
        "type": "FeatureCollection",
        "features": [
            feature({"type": "Point", "coordinates": [1, 2]}, name="p"),
            feature(None),
            feature({"type": "MultiPolygon", "coordinates": [[SQUARE], [HOLE]]}, name="m"),
            feature({"type": "Polygon", "coordinates": []}),
            feature({"type": "Polygon", "coordinates": [HOLE]}, name="last"),
        ],
    }
    | crs("urn:ogc:def:crs:EPSG::4326"),
    "metres": feature({"type": "Polygon", "coordinates": [[[0, 0], [111319.490793, 0], [0, 111325.142866], [0, 0]]]}) | crs("EPSG:3857"),
    "null crs": POLYGON | {"crs": None},
    "other crs": POLYGON | crs("EPSG:24378"),
    "no type": {"features": []},
    "list": [1],
}


def test_shapes_of_geojson(spark):
    rows = [(k, json.dumps(v)) for k, v in FILES.items()] + [("cut", json.dumps(POLYGON)[:-9]), ("none", None), ("empty", "")]
    files = spark.createDataFrame(rows, "file_name string, content string")
    found = {(r.file_name, r.feature_no, r.part_no): (r.name, [[tuple(p) for p in ring] for ring in r.rings]) for r in boundary_files.polygons(files).collect()}
    square, hole = ([(float(p[0]), float(p[1])) for p in ring] for ring in (SQUARE, HOLE))
    metres = found.pop(("metres", 1, 1))[1][0]
    assert metres[1] == pytest.approx((1.0, 0.0), abs=1e-6) and metres[2] == pytest.approx((0.0, 1.0), abs=1e-6)
    assert found == {
        ("bare", 1, 1): (None, [square, hole]),
        ("feature", 1, 1): (None, [square, hole]),
        ("collection", 3, 1): ("m", [square]),
        ("collection", 3, 2): ("m", [hole]),
        ("collection", 5, 1): ("last", [hole]),
    }
    assert {r.file_name: r.reason for r in boundary_files.rejected_files(files).collect()} == {
        "null crs": "no CRS",
        "other crs": "unsupported CRS EPSG:24378",
        "no type": "not GeoJSON",
        "list": "not GeoJSON",
        "cut": "not JSON, or cut short",
        "none": "not JSON, or cut short",
        "empty": "not JSON, or cut short",
    }


def plain_polygons(name, content):
    """(file, feature, part, name, vertices of each ring, first vertex) by direct parsing."""
    try:
        doc = json.loads(content)
    except ValueError:
        return
    system = doc["crs"]["properties"]["name"] if doc.get("crs") else "CRS84" if "crs" not in doc else ""
    if not system.endswith(("CRS84", ":4326", ":3857")):
        return
    features = doc["features"] if doc["type"] == "FeatureCollection" else [doc if doc["type"] == "Feature" else feature(doc)]
    for number, each in enumerate(features, 1):
        shape = each["geometry"] or {"type": None}
        parts = {"Polygon": lambda s: [s["coordinates"]], "MultiPolygon": lambda s: s["coordinates"]}.get(shape["type"], lambda s: [])(shape)
        for part, rings in enumerate(parts, 1):
            x, y = rings[0][0][:2]
            if system.endswith("3857"):
                x, y = math.degrees(x / 6378137), math.degrees(2 * math.atan(math.exp(y / 6378137)) - math.pi / 2)
            label = (each["properties"] or {}).get("name")
            yield name, number, part, label if isinstance(label, str) else "", tuple(map(len, rings)), round(x, 7), round(y, 7)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_boundary_files_feed_the_spatial_jobs(spark, data_root, tmp_path, tables):
    files = spark.read.parquet(os.path.join(data_root, tables, "boundary_files.parquet"))
    found = regions.save_boundary_files(files, str(tmp_path)).collect()
    got = [
        (r.file_name, r.feature_no, r.part_no, r.name or "", tuple(map(len, r.rings)), round(r.rings[0][0].x, 7), round(r.rings[0][0].y, 7))
        for r in found
    ]
    assert sorted(got) == sorted(row for f in files.collect() for row in plain_polygons(f.file_name, f.content))
    names = {r.file_name for r in found}
    assert {r.region_id for r in regions.load_city_boundaries(spark, str(tmp_path)).collect()} == names
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert spark.read.parquet(str(tmp_path / "outlines")).count() == len(names) and rejected.count() > 0

"""Boundary files in GeoJSON, as users download them, turned into polygons in WGS84 degrees.

A file is a FeatureCollection, a Feature or a bare geometry. Its shape is looked up in the parsed JSON, so
files of all kinds go through one plan. Files that are no such document, or whose coordinate system isn't
understood, are listed with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.utm import web_mercator_to_lonlat
from ..operators.geometry import map_vertices

GEOMETRIES = ("Point", "MultiPoint", "LineString", "MultiLineString", "Polygon", "MultiPolygon", "GeometryCollection")
#: Short names and URNs, with or without a version.
DEGREES = r"^((urn:ogc:def:crs:)?OGC:([0-9.]*:)?)?CRS84$|^(urn:ogc:def:crs:)?EPSG:([0-9.]*:)?4326$"
MERCATOR = r"^(urn:ogc:def:crs:)?EPSG:([0-9.]*:)?3857$"


def _text(json: str, path: str) -> Column:
    """The member at ``path`` if it is text, else NULL."""
    found = F.try_variant_get(F.col(json), path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(F.col(json), path, "string"))


def _classified(files: DataFrame) -> DataFrame:
    """Each file's parsed JSON, type, and the reason for rejecting it, if there is one."""
    doc = files.select("file_name", F.try_parse_json("content").alias("_doc"))
    doc = doc.withColumns({"_type": _text("_doc", "$.type"), "_crs": _text("_doc", "$.crs.properties.name")})
    given = F.try_variant_get(F.col("_doc"), "$.crs", "variant").isNotNull()
    features = F.try_variant_get(F.col("_doc"), "$.features", "array<variant>")
    known = F.col("_type").isin("Feature", *GEOMETRIES) | ((F.col("_type") == "FeatureCollection") & features.isNotNull())
    understood = F.coalesce(F.col("_crs").rlike(DEGREES) | F.col("_crs").rlike(MERCATOR), F.lit(False))
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("not JSON, or cut short"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("not GeoJSON"))
        .when(given & F.col("_crs").isNull(), F.lit("no CRS"))
        .when(given & ~understood, F.concat(F.lit("unsupported CRS "), F.col("_crs")))
    )
    return doc.withColumn("reason", reason)


def rejected_files(files: DataFrame) -> DataFrame:
    """(file_name, reason) of the files that give no boundary."""
    return _classified(files).filter(F.col("reason").isNotNull()).select("file_name", "reason")


def polygons(files: DataFrame) -> DataFrame:
    """One row for each polygon of ``files`` (file_name, content): its feature, part, name and rings in degrees.

    Features count from 1, also those without a polygon, and parts count within their feature. Only the
    first two numbers of a position are used, longitude and latitude or their web Mercator metres.
    """
    doc = _classified(files).filter(F.col("reason").isNull())
    features = F.when(
        F.col("_type") == "FeatureCollection", F.try_variant_get(F.col("_doc"), "$.features", "array<variant>")
    ).otherwise(F.array("_doc"))
    each = doc.select("file_name", "_type", "_crs", F.posexplode(features).alias("_n", "_feature"))
    geometry = F.when(F.col("_type").isin(*GEOMETRIES), F.col("_feature")).otherwise(
        F.try_variant_get(F.col("_feature"), "$.geometry", "variant")
    )
    named = F.when(~F.col("_type").isin(*GEOMETRIES), _text("_feature", "$.properties.name"))
    each = each.select("file_name", "_crs", (F.col("_n") + 1).alias("feature_no"), named.alias("name"), geometry.alias("_geometry"))
    kind = _text("_geometry", "$.type")
    one = F.array(F.try_variant_get(F.col("_geometry"), "$.coordinates", "array<array<array<double>>>"))
    many = F.try_variant_get(F.col("_geometry"), "$.coordinates", "array<array<array<array<double>>>>")
    parts = F.when(kind == "Polygon", one).when(kind == "MultiPolygon", many)
    each = each.select("file_name", "_crs", "feature_no", "name", F.posexplode(parts).alias("_part", "_rings"))
    each = each.filter(F.size(F.flatten("_rings")) > 0)
    rings = F.transform(
        "_rings", lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y")))
    )
    each = each.withColumn("_rings", rings)
    in_degrees = F.when(F.col("_crs").rlike(MERCATOR), map_vertices(F.col("_rings"), web_mercator_to_lonlat)).otherwise(F.col("_rings"))
    return each.select("file_name", "feature_no", (F.col("_part") + 1).alias("part_no"), "name", in_degrees.alias("rings"))


def as_bounds(parts: DataFrame) -> DataFrame:
    """Polygons as rows of ``city_bounds``, one region for each file, as all spatial jobs read them.

    Parts are numbered from 0 in the order of the file.
    """
    ordered = F.array_sort(F.collect_list(F.struct("feature_no", "part_no", "name", "rings")))
    numbered = parts.groupBy(F.col("file_name").alias("region_id")).agg(ordered.alias("_parts"))
    numbered = numbered.select("region_id", F.posexplode("_parts").alias("part_id", "_part"))
    return numbered.select(
        "region_id", "part_id", "_part.name", F.lit("ward").alias("level"), F.lit("OGC:CRS84").alias("crs"), "_part.rings"
    )

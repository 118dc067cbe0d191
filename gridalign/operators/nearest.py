"""Nearest station to a place, by great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def _on_sphere(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Metres from the Earth's centre along three axes."""
    lat, lon = F.radians(lat), F.radians(lon)
    across = F.cos(lat) * EARTH_RADIUS_M
    return across * F.cos(lon), across * F.sin(lon), F.sin(lat) * EARTH_RADIUS_M


def nearest_station(locations: DataFrame, stations: DataFrame, within_m: float = 1000.0) -> DataFrame:
    """``locations(location_id, latitude, longitude)`` with the nearest station at most ``within_m`` away.

    Adds ``registry_file``, ``sheet_row``, ``station_id`` and ``distance_m``, all NULL without a
    match. Of equally near stations the least (registry_file, sheet_row) wins. Space is cut into
    cubes as wide as the search goes, so a location meets only stations of its own and the
    neighbouring cubes, at the poles and the date line too.
    """
    axes = ("x", "y", "z")
    # Stations at the same place are equally near to everything: one of them is enough.
    station = F.struct("registry_file", "sheet_row", "station_id")
    spots = stations.groupBy("latitude", "longitude").agg(F.min(station).alias("station"))
    spots = spots.select("station", *(v.alias(a) for a, v in zip(axes, _on_sphere(F.col("latitude"), F.col("longitude")))))
    places = locations.withColumns({f"_{a}": v for a, v in zip(axes, _on_sphere(F.col("latitude"), F.col("longitude")))})
    for a in axes:
        cube = F.floor(F.col(a) / within_m)
        spots = spots.withColumn(f"_cube_{a}", F.explode(F.sequence(cube - 1, cube + 1)))
        places = places.withColumn(f"_cube_{a}", F.floor(F.col(f"_{a}") / within_m))
    near = places.join(spots, [f"_cube_{a}" for a in axes])
    chord = F.sqrt(sum((F.col(a) - F.col(f"_{a}")) ** 2 for a in axes))
    distance = 2 * EARTH_RADIUS_M * F.asin(chord / (2 * EARTH_RADIUS_M))
    # Rounded to a micrometre, so that rounding errors neither break ties nor the limit.
    near = near.withColumn("distance_m", F.round(distance, 6)).filter(F.col("distance_m") <= within_m)
    best = near.groupBy("location_id").agg(F.min(F.struct("distance_m", "station")).alias("best"))
    return locations.join(best, "location_id", "left").select(
        *locations.columns, "best.station.registry_file", "best.station.sheet_row", "best.station.station_id", "best.distance_m"
    )

"""Default thresholds, boxes and header aliases.

Every operator takes these as keyword arguments; the values here are only the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

# Plausible station coordinates, in degrees, bounds inclusive.
VALID_BBOX = {"lat_min": 6.0, "lat_max": 37.5, "lon_min": 68.0, "lon_max": 97.5}

# Plausible PM2.5 concentration in ug/m3, bounds inclusive.
PM25_RANGE = (0.0, 1000.0)

# Plausible population per raster cell, bounds inclusive.
POPULATION_RANGE = (0.0, 50000.0)

# A station-month is reliable when this share of its days has a reading.
MIN_MONTHLY_COMPLETENESS = 0.5

# Rasters without a recorded CRS are read as this EPSG code.
DEFAULT_RASTER_EPSG = 4326

# Common analysis grid: cell size in metres and padding in cells on each side.
RESOLUTION_M = 100.0
GRID_PADDING_CELLS = 2

# Below this share of rows with a ground match, the alignment raises a warning.
LOW_MATCH_SHARE = 0.5

# Pollutant spellings kept as PM2.5, compared after lower-casing without trimming.
PM25_PARAMETERS = ("pm25", "pm2.5")

# Source labels written into the flagged tables and quality metrics.
SOURCE_STATIONS = "CPCB"
SOURCE_READINGS = "OpenAQ"
SOURCE_CONCENTRATION = "SatPM"
SOURCE_POPULATION = "WorldPop"

# Header aliases of the station registry, highest priority first.
STATION_ALIASES = {
    "station_id": ["station_id", "station code", "stationid", "s.no", "sno", "id"],
    "station_name": ["station_name", "station name", "monitoring station", "name"],
    "city": ["city", "city/town/village/area", "location"],
    "state": ["state"],
    "latitude": ["latitude", "lat"],
    "longitude": ["longitude", "long", "lon", "lng"],
    "station_type": ["station_type", "type", "site type", "agency"],
}
STATION_REQUIRED = ["station_id", "city", "latitude", "longitude"]

# Header aliases of ground readings, highest priority first.
READING_ALIASES = {
    "location_id": ["location_id", "locationid", "location"],
    "city": ["city"],
    "latitude": ["latitude", "lat"],
    "longitude": ["longitude", "lon", "lng"],
    "parameter": ["parameter", "pollutant"],
    "value": ["value", "measurement"],
    "unit": ["unit", "units"],
    "date": ["date", "datetime", "date_utc", "date_local", "timestamp"],
}
READING_REQUIRED = ["location_id", "latitude", "longitude", "parameter", "value", "date"]

# Spherical Mercator radius (EPSG:3857), metres.
WEB_MERCATOR_RADIUS = 6378137.0

# WGS84 ellipsoid and the UTM projection constants.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

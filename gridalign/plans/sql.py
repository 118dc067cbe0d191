"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each constant computes one query's result over the raw tables registered as
views under their own names (site_registry, aq_readings, raster_grids, ...).
The tests run both engines on the same tables and compare the rows.
"""

from __future__ import annotations

from .. import config

# Blank characters trimmed before typing text.
_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"
# Plain decimal: optional sign, digits with an optional point, optional exponent.
_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
# ISO date or date-time with optional fraction and zone.
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?'"
_ZONE = "'(Z|[+-][0-9]{2}(:?[0-9]{2})?)$'"


def _num(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return f"(CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _ts(col: str) -> str:
    t = f"trim({col}, {_BLANKS})"
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, {_ISO}) THEN NULL "
        f"WHEN regexp_matches({t}, {_ZONE}) THEN TRY_CAST(TRY_CAST({t} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
        f"ELSE TRY_CAST({t} AS TIMESTAMP) END)"
    )


FLAGGED_STATIONS_SQL = f"""
WITH typed AS (
  SELECT station_id, station_name, city, state,
         {_num('latitude')} AS latitude, {_num('longitude')} AS longitude,
         station_type, registry_file, sheet_row, 'CPCB' AS source
  FROM site_registry
)
SELECT *,
  (latitude IS NULL OR longitude IS NULL) AS _flag_missing_coords,
  coalesce(NOT (latitude BETWEEN 6.0 AND 37.5 AND longitude BETWEEN 68.0 AND 97.5), TRUE) AS _flag_out_of_bbox,
  row_number() OVER (PARTITION BY station_id ORDER BY registry_file, sheet_row) > 1 AS _flag_duplicate_station,
  row_number() OVER (PARTITION BY latitude, longitude ORDER BY registry_file, sheet_row) > 1 AS _flag_duplicate_location
FROM typed
"""

_STATION_COLS = "station_id, station_name, city, state, latitude, longitude, station_type, registry_file, sheet_row"

USABLE_STATIONS_SQL = f"""
SELECT {_STATION_COLS} FROM ({FLAGGED_STATIONS_SQL})
WHERE NOT _flag_missing_coords AND NOT _flag_duplicate_station
"""

CLEAN_STATIONS_SQL = f"""
SELECT {_STATION_COLS} FROM ({FLAGGED_STATIONS_SQL})
WHERE NOT (_flag_missing_coords OR _flag_out_of_bbox OR _flag_duplicate_station OR _flag_duplicate_location)
"""

STATION_FLAG_COUNTS_SQL = f"""
WITH f AS ({FLAGGED_STATIONS_SQL}),
t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE _flag_missing_coords) AS m,
         count(*) FILTER (WHERE _flag_out_of_bbox) AS b,
         count(*) FILTER (WHERE _flag_duplicate_station) AS ds,
         count(*) FILTER (WHERE _flag_duplicate_location) AS dl
  FROM f
)
SELECT 'CPCB' AS source, CAST(o AS INTEGER) AS ordinal, metric, CAST(value AS BIGINT) AS value,
       CASE WHEN with_pct AND n > 0 THEN round(100.0 * value / n, 1) END AS pct
FROM t, LATERAL (VALUES
  (1, 'records_in', n, FALSE), (2, 'records_out', n, FALSE),
  (3, '_flag_missing_coords', m, TRUE), (4, '_flag_out_of_bbox', b, TRUE),
  (5, '_flag_duplicate_station', ds, TRUE), (6, '_flag_duplicate_location', dl, TRUE),
  (7, 'total_flags', m + b + ds + dl, FALSE)) AS v(o, metric, value, with_pct)
"""

COLOCATED_STATIONS_SQL = f"""
SELECT latitude, longitude, count(*) AS n_rows,
       list_sort(list_distinct(list(station_id) FILTER (WHERE station_id IS NOT NULL))) AS station_ids
FROM ({FLAGGED_STATIONS_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
HAVING count(*) >= 2
"""

FLAGGED_READINGS_SQL = f"""
WITH typed AS (
  SELECT source_file, line_no, location_id, city,
         {_num('latitude')} AS latitude, {_num('longitude')} AS longitude,
         parameter, {_num('value')} AS value, unit, {_ts('date')} AS date, 'OpenAQ' AS source
  FROM aq_readings
  WHERE lower(parameter) IN ('pm25', 'pm2.5')
)
SELECT *,
  (location_id IS NULL OR latitude IS NULL OR longitude IS NULL OR value IS NULL OR date IS NULL) AS _flag_missing_core,
  coalesce(NOT (latitude BETWEEN 6.0 AND 37.5 AND longitude BETWEEN 68.0 AND 97.5), TRUE) AS _flag_out_of_bbox,
  coalesce(NOT (value BETWEEN 0.0 AND 1000.0), TRUE) AS _flag_out_of_range,
  row_number() OVER (PARTITION BY location_id, date, parameter ORDER BY source_file, line_no) > 1 AS _flag_duplicate
FROM typed
"""

USABLE_READINGS_SQL = f"""
SELECT source_file, line_no, location_id, city, latitude, longitude, parameter, value, unit, date, source
FROM ({FLAGGED_READINGS_SQL})
WHERE NOT (_flag_missing_core OR _flag_out_of_range OR _flag_duplicate OR _flag_out_of_bbox)
  AND location_id IS NOT NULL AND value IS NOT NULL AND date IS NOT NULL
"""

_MEANS_BODY = """
SELECT location_id, month,
       avg(value) AS mean_pm25,
       CAST(count(DISTINCT day) AS BIGINT) AS days_reported,
       arg_min(latitude, (source_file, line_no)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
       arg_min(longitude, (source_file, line_no)) FILTER (WHERE longitude IS NOT NULL) AS longitude,
       CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       count(DISTINCT day) / day(last_day(month)) AS completeness,
       count(DISTINCT day) / day(last_day(month)) >= 0.5 AS reliable
FROM (SELECT *, CAST(date AS DATE) AS day, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month FROM rows_in)
GROUP BY location_id, month
"""

MONTHLY_GROUND_MEANS_SQL = f"WITH rows_in AS ({USABLE_READINGS_SQL}) {_MEANS_BODY}"

MONTHLY_GROUND_MEANS_ALL_ROWS_SQL = f"""
WITH rows_in AS (
  SELECT * FROM ({FLAGGED_READINGS_SQL})
  WHERE NOT _flag_out_of_bbox AND location_id IS NOT NULL AND value IS NOT NULL AND date IS NOT NULL
) {_MEANS_BODY}
"""

MONTHLY_COMPLETENESS_SQL = f"""
SELECT location_id, month, CAST(count(DISTINCT day) AS BIGINT) AS days_reported,
       CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       count(DISTINCT day) / day(last_day(month)) AS completeness
FROM (
  SELECT location_id, CAST(date AS DATE) AS day, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month
  FROM ({FLAGGED_READINGS_SQL}) WHERE location_id IS NOT NULL AND date IS NOT NULL
)
GROUP BY location_id, month
"""

LOW_COMPLETENESS_SUMMARY_SQL = f"""
WITH c AS ({MONTHLY_COMPLETENESS_SQL}),
n AS (SELECT count(*) AS n FROM ({FLAGGED_READINGS_SQL}))
SELECT CAST(count(*) FILTER (WHERE completeness < 0.5) AS BIGINT) AS n_below,
       CAST(count(*) AS BIGINT) AS n_station_months,
       CASE WHEN max(n.n) > 0 THEN round(100.0 * count(*) FILTER (WHERE completeness < 0.5) / max(n.n), 1) END AS pct_of_readings
FROM n LEFT JOIN c ON TRUE
"""

READING_FLAG_COUNTS_SQL = f"""
WITH f AS ({FLAGGED_READINGS_SQL}),
low AS ({LOW_COMPLETENESS_SUMMARY_SQL}),
t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE _flag_missing_core) AS m,
         count(*) FILTER (WHERE _flag_out_of_bbox) AS b,
         count(*) FILTER (WHERE _flag_out_of_range) AS r,
         count(*) FILTER (WHERE _flag_duplicate) AS d
  FROM f
)
SELECT 'OpenAQ' AS source, CAST(o AS INTEGER) AS ordinal, metric, CAST(value AS BIGINT) AS value,
       CASE WHEN with_pct AND n > 0 THEN round(100.0 * value / n, 1) END AS pct
FROM t, low, LATERAL (VALUES
  (1, 'records_in', n, FALSE), (2, 'records_out', n, FALSE),
  (3, '_flag_missing_core', m, TRUE), (4, '_flag_out_of_bbox', b, TRUE),
  (5, '_flag_out_of_range', r, TRUE), (6, '_flag_duplicate', d, TRUE),
  (7, 'station_months_below_completeness_threshold', low.n_below, TRUE),
  (8, 'total_flags', m + b + r + d, FALSE)) AS v(o, metric, value, with_pct)
"""

UNMATCHED_GROUND_LOCATIONS_SQL = f"""
WITH m AS ({MONTHLY_GROUND_MEANS_SQL}), s AS ({USABLE_STATIONS_SQL})
SELECT location_id, CAST(count(*) AS BIGINT) AS n_station_months,
       CAST(count(*) FILTER (WHERE reliable) AS BIGINT) AS n_reliable
FROM m WHERE location_id NOT IN (SELECT station_id FROM s WHERE station_id IS NOT NULL)
GROUP BY location_id
"""

MASKED_CONCENTRATION_SQL = """
SELECT c.grid_id, c.month, c.row, c.col,
       CASE WHEN lower(CAST(c.value AS VARCHAR)) NOT IN ('nan', '-nan') AND c.value BETWEEN 0.0 AND 1000.0 THEN c.value END AS value
FROM raster_cells c JOIN raster_grids g ON c.grid_id = g.grid_id AND g.kind = 'concentration'
"""

MASKED_POPULATION_SQL = """
SELECT c.grid_id, CAST(NULL AS DATE) AS month, c.row, c.col,
       CASE WHEN lower(CAST(c.value AS VARCHAR)) NOT IN ('nan', '-nan') AND (g.nodata IS NULL OR c.value <> g.nodata)
                 AND c.value BETWEEN 0.0 AND 50000.0 THEN c.value END AS value
FROM raster_cells c JOIN raster_grids g ON c.grid_id = g.grid_id AND g.kind = 'population'
"""

CONCENTRATION_PROFILE_SQL = """
WITH g AS (SELECT grid_id, width, height FROM raster_grids WHERE kind = 'concentration'),
c AS (SELECT c.* FROM raster_cells c JOIN g USING (grid_id)),
a AS (
  SELECT grid_id, count(DISTINCT month) AS n_months,
         count(*) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) AS n_valued,
         count(*) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND NOT value BETWEEN 0.0 AND 1000.0) AS n_oor,
         min(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND value BETWEEN 0.0 AND 1000.0) AS min_value,
         max(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND value BETWEEN 0.0 AND 1000.0) AS max_value,
         avg(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') AND value BETWEEN 0.0 AND 1000.0) AS mean_value
  FROM c GROUP BY grid_id
),
j AS (
  SELECT g.grid_id, CAST(coalesce(a.n_months, 0) AS BIGINT) AS n_months,
         CAST(g.width * g.height * coalesce(a.n_months, 0) AS BIGINT) AS n_cells,
         coalesce(a.n_valued, 0) AS n_valued, CAST(coalesce(a.n_oor, 0) AS BIGINT) AS n_out_of_range,
         a.min_value, a.max_value, a.mean_value
  FROM g LEFT JOIN a USING (grid_id)
)
SELECT grid_id, n_months, n_cells, CAST(n_cells - n_valued AS BIGINT) AS n_nan,
       CASE WHEN n_cells > 0 THEN round(100.0 * (n_cells - n_valued) / n_cells, 3) ELSE 0.0 END AS pct_nan,
       n_out_of_range,
       CASE WHEN n_cells > 0 THEN round(100.0 * n_out_of_range / n_cells, 3) ELSE 0.0 END AS pct_out_of_range,
       min_value, max_value, mean_value
FROM j
"""

POPULATION_PROFILE_SQL = """
WITH g AS (SELECT grid_id, width, height, nodata FROM raster_grids WHERE kind = 'population'),
c AS (
  SELECT c.grid_id,
         CASE WHEN lower(CAST(c.value AS VARCHAR)) NOT IN ('nan', '-nan') AND (g.nodata IS NULL OR c.value <> g.nodata) THEN c.value END AS v
  FROM raster_cells c JOIN g USING (grid_id)
),
a AS (
  SELECT grid_id, count(v) AS n_data,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT v BETWEEN 0.0 AND 50000.0) AS n_oor,
         min(v) FILTER (WHERE v BETWEEN 0.0 AND 50000.0) AS min_value,
         max(v) FILTER (WHERE v BETWEEN 0.0 AND 50000.0) AS max_value,
         sum(v) FILTER (WHERE v BETWEEN 0.0 AND 50000.0) AS total
  FROM c GROUP BY grid_id
),
j AS (
  SELECT g.grid_id, CAST(g.width * g.height AS BIGINT) AS n_cells, coalesce(a.n_data, 0) AS n_data,
         CAST(coalesce(a.n_oor, 0) AS BIGINT) AS n_out_of_range, a.min_value, a.max_value,
         coalesce(a.total, 0.0) AS total_population_sum
  FROM g LEFT JOIN a USING (grid_id)
)
SELECT grid_id, n_cells, CAST(n_cells - n_data AS BIGINT) AS n_nodata,
       CASE WHEN n_cells > 0 THEN round(100.0 * (n_cells - n_data) / n_cells, 3) ELSE 0.0 END AS pct_nodata,
       n_out_of_range,
       CASE WHEN n_cells > 0 THEN round(100.0 * n_out_of_range / n_cells, 3) ELSE 0.0 END AS pct_out_of_range,
       min_value, max_value, total_population_sum
FROM j
"""

CONCENTRATION_TIME_COVERAGE_SQL = """
SELECT c.grid_id, min(c.month) AS first_month, max(c.month) AS last_month,
       CAST(count(DISTINCT c.month) AS BIGINT) AS n_time_steps
FROM raster_cells c JOIN raster_grids g ON c.grid_id = g.grid_id AND g.kind = 'concentration'
GROUP BY c.grid_id
"""

BAND_MONTH_LOOKUP_SQL = """
SELECT grid_id, CAST(row_number() OVER (PARTITION BY grid_id ORDER BY month) AS INTEGER) AS band, month,
       strftime(month, '%Y-%m') AS label
FROM (
  SELECT DISTINCT c.grid_id, c.month
  FROM raster_cells c JOIN raster_grids g ON c.grid_id = g.grid_id AND g.kind = 'concentration'
  WHERE c.month IS NOT NULL
)
"""

INFER_GEOREFERENCE_SQL = """
WITH ax AS (
  SELECT grid_id, axis, count(*) AS n, arg_min(coord, idx) AS first, arg_max(coord, idx) AS last
  FROM raster_axes GROUP BY grid_id, axis
),
s AS (SELECT *, CASE WHEN n > 1 THEN (last - first) / (n - 1) END AS step FROM ax)
SELECT lon.grid_id, CAST(coalesce(g.epsg, 4326) AS INTEGER) AS epsg,
       lon.step AS a, 0.0 AS b, lon.first - lon.step / 2 AS c,
       0.0 AS d, lat.step AS e, lat.first - lat.step / 2 AS f,
       CAST(lon.n AS INTEGER) AS width, CAST(lat.n AS INTEGER) AS height
FROM s lon JOIN s lat ON lon.grid_id = lat.grid_id AND lon.axis = 'lon' AND lat.axis = 'lat'
LEFT JOIN raster_grids g ON g.grid_id = lon.grid_id
"""

GRID_BOUNDS_SQL = """
SELECT grid_id,
       least(c, a * width + b * height + c) AS "left",
       least(f, d * width + e * height + f) AS bottom,
       greatest(c, a * width + b * height + c) AS "right",
       greatest(f, d * width + e * height + f) AS top
FROM raster_grids
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL AND f IS NOT NULL
"""

SCAN_MONTHLY_RASTER_FOLDER_SQL = """
WITH f AS (
  SELECT file_id, path,
         regexp_replace(string_split(path, '/')[-1], '\\.[^.]*$', '') AS stem
  FROM raster_files
  WHERE suffix(path, '.tif') OR suffix(path, '.tiff')
),
m AS (
  SELECT file_id, path,
         regexp_extract(stem, '(\\d{4})[-_]?(\\d{2})', 1) AS y,
         regexp_extract(stem, '(\\d{4})[-_]?(\\d{2})', 2) AS mo
  FROM f
)
SELECT file_id, path,
       CASE WHEN y <> '' AND TRY_CAST(mo AS INTEGER) BETWEEN 1 AND 12
            THEN make_date(TRY_CAST(y AS INTEGER), TRY_CAST(mo AS INTEGER), 1) END AS month,
       CASE WHEN y = '' THEN 'undated' WHEN TRY_CAST(mo AS INTEGER) BETWEEN 1 AND 12 THEN 'dated' ELSE 'invalid' END AS status
FROM m
"""

_ACCEPTED_BOUNDS = """
WITH rejected AS (SELECT DISTINCT region_id FROM city_bounds
                  WHERE crs IS NULL OR crs NOT IN ('OGC:CRS84', 'EPSG:4326', 'EPSG:3857')),
b AS (SELECT * FROM city_bounds WHERE region_id NOT IN (SELECT region_id FROM rejected)),
v AS (
  SELECT region_id, crs, unnest(flatten(rings)) AS p FROM b
),
deg AS (
  SELECT region_id,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(p.x / 6378137.0) ELSE p.x END AS x,
         CASE WHEN crs = 'EPSG:3857' THEN degrees(2 * atan(exp(p.y / 6378137.0)) - pi() / 2) ELSE p.y END AS y
  FROM v
)
"""

BOUNDARY_BBOX_SQL = f"""
{_ACCEPTED_BOUNDS}
SELECT region_id, min(x) AS lon_min, min(y) AS lat_min, max(x) AS lon_max, max(y) AS lat_max
FROM deg GROUP BY region_id
"""

UTM_ZONE_PER_REGION_SQL = f"""
WITH bb AS ({BOUNDARY_BBOX_SQL}),
z AS (
  SELECT region_id, (lat_min + lat_max) / 2 AS lat,
         CAST(least(greatest(floor(((lon_min + lon_max) / 2 + 180) / 6) + 1, 1), 60) AS INTEGER) AS zone
  FROM bb
)
SELECT region_id, zone, CAST(CASE WHEN lat >= 0 THEN 32600 + zone ELSE 32700 + zone END AS INTEGER) AS epsg
FROM z
"""

REGION_SOURCE_WINDOW_SQL = f"""
WITH bb AS ({BOUNDARY_BBOX_SQL}),
j AS (
  SELECT bb.region_id, g.grid_id, g.width, g.height,
         (bb.lon_min - g.c) / g.a AS u0, (bb.lon_max - g.c) / g.a AS u1,
         (bb.lat_min - g.f) / g.e AS v0, (bb.lat_max - g.f) / g.e AS v1
  FROM bb JOIN raster_grids g ON g.region_id = bb.region_id AND g.kind = 'population'
)
SELECT region_id, grid_id,
       CAST(greatest(floor(least(v0, v1)), 0) AS INTEGER) AS row_off,
       CAST(least(ceil(greatest(v0, v1)), height) AS INTEGER) AS row_stop,
       CAST(greatest(floor(least(u0, u1)), 0) AS INTEGER) AS col_off,
       CAST(least(ceil(greatest(u0, u1)), width) AS INTEGER) AS col_stop
FROM j
"""


SAMPLE_POPULATION_AT_STATIONS_SQL = f"""
WITH s AS ({USABLE_STATIONS_SQL}),
g AS (SELECT grid_id, a, c, e, f, width, height FROM raster_grids WHERE kind = 'population'),
p AS (
  SELECT s.station_id, s.registry_file, s.sheet_row, g.grid_id, g.width, g.height,
         CAST(round_even((s.latitude - g.f) / g.e, 0) AS BIGINT) AS row,
         CAST(round_even((s.longitude - g.c) / g.a, 0) AS BIGINT) AS col
  FROM s, g
),
m AS ({MASKED_POPULATION_SQL})
SELECT p.station_id, p.registry_file, p.sheet_row, p.grid_id, CAST(p.row AS INTEGER) AS row,
       CAST(p.col AS INTEGER) AS col, m.value AS population_at_station
FROM p LEFT JOIN m ON m.grid_id = p.grid_id AND m.row = p.row AND m.col = p.col
WHERE p.row >= 0 AND p.row < p.height AND p.col >= 0 AND p.col < p.width
"""

SAMPLE_CONCENTRATION_AT_STATIONS_SQL = f"""
WITH s AS ({USABLE_STATIONS_SQL}),
g AS (SELECT * FROM ({INFER_GEOREFERENCE_SQL}) WHERE grid_id IN (SELECT grid_id FROM raster_grids WHERE kind = 'concentration')),
months AS (SELECT DISTINCT grid_id, month FROM raster_cells WHERE month IS NOT NULL),
p AS (
  SELECT s.station_id, s.registry_file, s.sheet_row, g.grid_id, g.width, g.height,
         CAST(round_even((s.latitude - g.f) / g.e, 0) AS BIGINT) AS row,
         CAST(round_even((s.longitude - g.c) / g.a, 0) AS BIGINT) AS col
  FROM s, g
),
m AS ({MASKED_CONCENTRATION_SQL})
SELECT p.station_id, p.registry_file, p.sheet_row, p.grid_id, mo.month, CAST(p.row AS INTEGER) AS row,
       CAST(p.col AS INTEGER) AS col, m.value AS satellite_pm25
FROM p JOIN months mo ON mo.grid_id = p.grid_id
LEFT JOIN m ON m.grid_id = p.grid_id AND m.month = mo.month AND m.row = p.row AND m.col = p.col
WHERE p.row >= 0 AND p.row < p.height AND p.col >= 0 AND p.col < p.width
"""


_ALIAS_ROWS = ", ".join(
    f"('{field}', {fi}, '{alias}', {ai})"
    for fi, (field, names) in enumerate(config.READING_ALIASES.items())
    for ai, alias in enumerate(names)
)

RESOLVE_JSON_COLUMNS_SQL = f"""
WITH k AS (
  SELECT file_name, line_no, unnest(json_keys(line)) AS key, generate_subscripts(json_keys(line), 1) AS pos
  FROM reading_json
),
first_seen AS (SELECT file_name, key, min((line_no, pos)) AS fs FROM k GROUP BY file_name, key),
aliases AS (SELECT * FROM (VALUES {_ALIAS_ROWS}) AS v(field, field_ord, alias, alias_rank)),
hits AS (
  SELECT f.file_name, a.field, a.alias_rank, f.key, f.fs
  FROM first_seen f JOIN aliases a ON lower(trim(f.key, {_BLANKS})) = a.alias
),
best AS (SELECT file_name, field, arg_max(key, (-alias_rank, fs)) AS source_key FROM hits GROUP BY file_name, field),
files AS (SELECT DISTINCT file_name FROM reading_json),
fields AS (SELECT DISTINCT field FROM aliases)
SELECT files.file_name, fields.field, best.source_key
FROM files CROSS JOIN fields LEFT JOIN best ON best.file_name = files.file_name AND best.field = fields.field
"""

_REQUIRED_ROWS = ", ".join(f"('{f}', {i})" for i, f in enumerate(config.READING_REQUIRED))

MISSING_REQUIRED_COLUMNS_SQL = f"""
WITH r AS ({RESOLVE_JSON_COLUMNS_SQL}),
req AS (SELECT * FROM (VALUES {_REQUIRED_ROWS}) AS v(field, ord))
SELECT r.file_name,
       coalesce(list(r.field ORDER BY req.ord) FILTER (WHERE r.source_key IS NULL), []::VARCHAR[]) AS missing
FROM r JOIN req ON req.field = r.field
GROUP BY r.file_name
"""


_JSON_LINES = """(
  SELECT file_name, line_no, line FROM reading_json UNION ALL SELECT file_name, CAST(line_no AS INTEGER), line FROM json_exports
)"""
_JSON_FIELDS = tuple(config.READING_ALIASES)

# Every line with its fields as text, each read from the one key its file has for it, and the keys themselves.
_JSON_CANONICAL = f"""
WITH keys AS ({RESOLVE_JSON_COLUMNS_SQL.replace("reading_json", _JSON_LINES)}),
w AS (
  SELECT file_name, {", ".join(f"max(source_key) FILTER (WHERE field = '{f}') AS k_{f}" for f in _JSON_FIELDS)}
  FROM keys GROUP BY file_name
)
SELECT l.file_name, l.line_no, {", ".join(f"k_{f}" for f in _JSON_FIELDS)},
       {", ".join(f"""json_extract_string(l.line, '$."' || k_{f} || '"') AS {f}""" for f in _JSON_FIELDS)}
FROM {_JSON_LINES} l LEFT JOIN w ON w.file_name = l.file_name
"""

FLAGGED_JSON_READINGS_SQL = f"""
WITH c AS ({_JSON_CANONICAL}),
typed AS (
  SELECT file_name, line_no, location_id, city,
         {_num('latitude')} AS latitude, {_num('longitude')} AS longitude,
         parameter, {_num('value')} AS value, unit, {_ts('date')} AS date, 'OpenAQ' AS source,
         k_location_id, k_latitude, k_longitude, k_value, k_date
  FROM c
  WHERE k_parameter IS NULL OR lower(parameter) IN ('pm25', 'pm2.5')
)
SELECT file_name, line_no, location_id, city, latitude, longitude, parameter, value, unit, date, source,
  (k_location_id IS NOT NULL AND location_id IS NULL) OR (k_latitude IS NOT NULL AND latitude IS NULL)
    OR (k_longitude IS NOT NULL AND longitude IS NULL) OR (k_value IS NOT NULL AND value IS NULL)
    OR (k_date IS NOT NULL AND date IS NULL) AS _flag_missing_core,
  coalesce(NOT (latitude BETWEEN 6.0 AND 37.5 AND longitude BETWEEN 68.0 AND 97.5), TRUE) AS _flag_out_of_bbox,
  k_value IS NOT NULL AND coalesce(NOT (value BETWEEN 0.0 AND 1000.0), TRUE) AS _flag_out_of_range,
  row_number() OVER (PARTITION BY location_id, date, parameter ORDER BY file_name, line_no) > 1 AS _flag_duplicate
FROM typed
"""


KEY_CONCERN_PER_SOURCE_SQL = f"""
WITH sc AS ({STATION_FLAG_COUNTS_SQL}),
rc AS ({READING_FLAG_COUNTS_SQL}),
cp AS ({CONCENTRATION_PROFILE_SQL}),
pp AS ({POPULATION_PROFILE_SQL}),
counts AS (SELECT * FROM sc UNION ALL SELECT * FROM rc),
n_in AS (SELECT source, value AS n_records FROM counts WHERE metric = 'records_in'),
tab AS (
  SELECT c.source, 'tabular' AS kind, n_in.n_records, c.ordinal, c.metric, c.value
  FROM counts c JOIN n_in ON n_in.source = c.source
  WHERE c.metric NOT IN ('records_in', 'records_out', 'total_flags')
),
ras AS (
  SELECT 'SatPM' AS source, 'raster' AS kind, coalesce(sum(n_cells), 0) AS n_records, 1 AS ordinal,
         'n_nan' AS metric, coalesce(sum(n_nan), 0) AS value FROM cp
  UNION ALL SELECT 'SatPM', 'raster', coalesce(sum(n_cells), 0), 2, 'n_out_of_range', coalesce(sum(n_out_of_range), 0) FROM cp
  UNION ALL SELECT 'WorldPop', 'raster', coalesce(sum(n_cells), 0), 1, 'n_nodata', coalesce(sum(n_nodata), 0) FROM pp
  UNION ALL SELECT 'WorldPop', 'raster', coalesce(sum(n_cells), 0), 2, 'n_out_of_range', coalesce(sum(n_out_of_range), 0) FROM pp
),
cand AS (SELECT * FROM tab UNION ALL SELECT * FROM ras)
SELECT source, kind, CAST(n_records AS BIGINT) AS n_records, metric AS concern, CAST(value AS BIGINT) AS concern_value
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY value DESC, ordinal) AS rn FROM cand)
WHERE rn = 1
"""

_CONC_METRICS = ("n_months", "n_cells", "n_nan", "pct_nan", "n_out_of_range", "pct_out_of_range", "min_value", "max_value", "mean_value")
_POP_METRICS = ("n_cells", "n_nodata", "pct_nodata", "n_out_of_range", "pct_out_of_range", "min_value", "max_value", "total_population_sum")


def _metric_rows(table: str, source: str, metrics) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    values = ", ".join(f"CAST({m} AS DOUBLE)" for m in metrics)
    return f"SELECT '{source}' AS source, grid_id, unnest([{names}]) AS metric, unnest([{values}]) AS value FROM {table}"


DATA_QUALITY_REPORT_SQL = f"""
WITH sc AS ({STATION_FLAG_COUNTS_SQL}),
rc AS ({READING_FLAG_COUNTS_SQL}),
cp AS ({CONCENTRATION_PROFILE_SQL}),
pp AS ({POPULATION_PROFILE_SQL}),
cov AS ({CONCENTRATION_TIME_COVERAGE_SQL})
SELECT source, CAST(NULL AS VARCHAR) AS grid_id, metric, CAST(value AS DOUBLE) AS value FROM sc
UNION ALL SELECT source, CAST(NULL AS VARCHAR), metric, CAST(value AS DOUBLE) FROM rc
UNION ALL {_metric_rows('cp', 'SatPM', _CONC_METRICS)}
UNION ALL {_metric_rows('cov', 'SatPM', ('n_time_steps',))}
UNION ALL {_metric_rows('pp', 'WorldPop', _POP_METRICS)}
"""


INGEST_ALL_SOURCES_SQL = f"""
SELECT 'CPCB' AS source, 'tabular' AS kind, 'ok' AS status,
       CAST(count(*) AS BIGINT) AS records_in, CAST(count(*) AS BIGINT) AS records_out
FROM site_registry
UNION ALL
SELECT 'OpenAQ', 'tabular', 'ok', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM aq_readings WHERE lower(parameter) IN ('pm25', 'pm2.5')
UNION ALL
SELECT 'SatPM', 'raster', 'ok', CAST(coalesce(sum(n_cells), 0) AS BIGINT), CAST(coalesce(sum(n_cells), 0) AS BIGINT)
FROM ({CONCENTRATION_PROFILE_SQL})
UNION ALL
SELECT 'WorldPop', 'raster', 'ok', CAST(coalesce(sum(n_cells), 0) AS BIGINT), CAST(coalesce(sum(n_cells), 0) AS BIGINT)
FROM ({POPULATION_PROFILE_SQL})
"""


FLAGGED_RASTER_CELLS_SQL = """
WITH c AS (
  SELECT c.grid_id, g.kind, c.month, c.row, c.col,
         CASE WHEN CAST(c.value AS VARCHAR) <> 'nan' AND (g.nodata IS NULL OR c.value <> g.nodata) THEN c.value END AS value
  FROM raster_cells c JOIN raster_grids g ON g.grid_id = c.grid_id
)
SELECT *, value IS NULL AS _flag_missing,
       coalesce(value < 0 OR value > CASE kind WHEN 'population' THEN 50000 ELSE 1000 END, FALSE) AS _flag_out_of_range
FROM c
"""

# The distance is the haversine on a sphere of mean Earth radius, of every location to every station.
GROUND_LOCATION_MATCHES_SQL = f"""
WITH l AS (
  SELECT location_id, arg_min(latitude, (source_file, line_no)) AS latitude, arg_min(longitude, (source_file, line_no)) AS longitude
  FROM ({USABLE_READINGS_SQL}) GROUP BY location_id
),
near AS (
  SELECT l.location_id, s.registry_file, s.sheet_row, s.station_id,
         2 * 6371008.8 * asin(sqrt(pow(sin(radians(s.latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.longitude) / 2), 2))) AS distance_m
  FROM l CROSS JOIN ({USABLE_STATIONS_SQL}) s
),
best AS (
  SELECT * FROM near WHERE distance_m <= 1000
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY round(distance_m, 6), registry_file, sheet_row) = 1
)
SELECT l.location_id, l.latitude, l.longitude, b.registry_file, b.sheet_row, b.station_id, round(b.distance_m, 3) AS distance_m,
       CASE WHEN b.registry_file IS NOT NULL THEN coalesce(b.station_id = l.location_id, FALSE) END AS same_id
FROM l LEFT JOIN best b ON b.location_id = l.location_id
"""

POPULATION_UNDER_SATELLITE_CELLS_SQL = f"""
WITH raster_grids AS (SELECT * FROM main.raster_grids UNION ALL BY NAME SELECT * FROM main.town_grids),
raster_axes AS (SELECT * FROM main.raster_axes UNION ALL BY NAME SELECT * FROM main.town_axes),
raster_cells AS (SELECT * FROM main.raster_cells UNION ALL BY NAME SELECT * FROM main.town_cells),
s AS (
  SELECT g.region_id, i.* FROM ({INFER_GEOREFERENCE_SQL}) i
  JOIN raster_grids g ON g.grid_id = i.grid_id AND g.kind = 'concentration'
  WHERE i.a IS NOT NULL AND i.e IS NOT NULL
),
r AS (SELECT grid_id, CAST(unnest(range(height)) AS INTEGER) AS row FROM s),
k AS (SELECT grid_id, CAST(unnest(range(width)) AS INTEGER) AS col FROM s),
cell AS (
  SELECT s.region_id, s.grid_id, r.row, k.col,
         least(s.c + s.a * k.col, s.c + s.a * (k.col + 1)) AS x0, greatest(s.c + s.a * k.col, s.c + s.a * (k.col + 1)) AS x1,
         least(s.f + s.e * r.row, s.f + s.e * (r.row + 1)) AS y0, greatest(s.f + s.e * r.row, s.f + s.e * (r.row + 1)) AS y1
  FROM s JOIN r USING (grid_id) JOIN k USING (grid_id)
),
grids AS (
  SELECT * FROM raster_grids
  WHERE kind = 'population' AND a IS NOT NULL AND c IS NOT NULL AND e IS NOT NULL AND f IS NOT NULL
),
people AS (
  SELECT g.region_id, g.grid_id, m.value,
         least(g.c + g.a * m.col, g.c + g.a * (m.col + 1)) AS x0, greatest(g.c + g.a * m.col, g.c + g.a * (m.col + 1)) AS x1,
         least(g.f + g.e * m.row, g.f + g.e * (m.row + 1)) AS y0, greatest(g.f + g.e * m.row, g.f + g.e * (m.row + 1)) AS y1
  FROM ({MASKED_POPULATION_SQL}) m JOIN grids g USING (grid_id) WHERE m.value IS NOT NULL
),
shared AS (
  SELECT p.grid_id AS population_grid_id, cell.grid_id AS concentration_grid_id, cell.row, cell.col,
         sum(p.value * (least(p.x1, cell.x1) - greatest(p.x0, cell.x0)) * (least(p.y1, cell.y1) - greatest(p.y0, cell.y0))
             / ((p.x1 - p.x0) * (p.y1 - p.y0))) AS population
  FROM people p JOIN cell ON cell.region_id = p.region_id AND p.x0 < cell.x1 AND p.x1 > cell.x0 AND p.y0 < cell.y1 AND p.y1 > cell.y0
  GROUP BY ALL
)
SELECT cell.region_id, grids.grid_id AS population_grid_id, cell.grid_id AS concentration_grid_id, cell.row, cell.col,
       coalesce(shared.population, 0.0) AS population
FROM cell JOIN grids ON grids.region_id = cell.region_id
LEFT JOIN shared ON shared.population_grid_id = grids.grid_id AND shared.concentration_grid_id = cell.grid_id
  AND shared.row = cell.row AND shared.col = cell.col
"""

"""Reference SQL (DuckDB dialect) for the ingest and warehouse jobs, over the input
tables registered as views under their own names."""

from swellkit.plans.batch_sql import surf_score_over

# A used token is missing (NULL or MM) or a plain decimal number.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _ok(tok: str) -> str:
    return f"({tok} IS NULL OR {tok} = 'MM' OR regexp_full_match({tok}, '{_NUMBER}'))"


def _num(tok: str) -> str:
    return f"(CASE WHEN {tok} IS NULL OR {tok} = 'MM' THEN NULL ELSE TRY_CAST({tok} AS DOUBLE) END)"


def _int(tok: str) -> str:
    return f"CAST(trunc({_num(tok)}) AS INTEGER)"


_BUOY_FILE = r"^(.*)h([0-9]{4})\.txt\.gz$"

_CLEAN_BUOY_LINES = f"""
WITH files AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM buoy_lines
),
named AS (
    SELECT file_name, regexp_extract(base, '{_BUOY_FILE}', 1) AS buoy,
           CAST(regexp_extract(base, '{_BUOY_FILE}', 2) AS INTEGER) AS y
    FROM files WHERE regexp_matches(base, '{_BUOY_FILE}')
),
chosen AS (
    SELECT n.file_name, s.station_key FROM named n JOIN stations s ON s.buoy_id = n.buoy
    WHERE n.y BETWEEN 2010 AND 2023
),
toks AS (
    SELECT c.station_key AS location, l.file_name, l.line_no, regexp_extract_all(l.line, '[^ \\t\\n\\r\\f\\v]+') AS t
    FROM buoy_lines l JOIN chosen c USING (file_name) WHERE l.line_no >= 2
)
SELECT location, {_int('t[1]')} AS year, {_int('t[2]')} AS month, {_int('t[3]')} AS day,
       {_int('t[4]')} AS hour, {_int('t[5]')} AS minute,
       CASE WHEN {_num('t[9]')} < 30 THEN {_num('t[9]')} END AS wave_height_m,
       CASE WHEN {_num('t[10]')} < 100 THEN {_num('t[10]')} END AS dominant_period_sec,
       CASE WHEN {_num('t[7]')} < 100 THEN {_num('t[7]')} END AS wind_speed_ms,
       'NOAA_NDBC' AS source, file_name, line_no
FROM toks
WHERE len(t) >= 9 AND {_ok('t[1]')} AND {_ok('t[2]')} AND {_ok('t[3]')} AND {_ok('t[4]')} AND {_ok('t[5]')}
      AND {_ok('t[7]')} AND {_ok('t[9]')} AND {_ok('t[10]')}
"""

CLEAN_BUOY_READINGS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({_CLEAN_BUOY_LINES})"

BUOY_ARCHIVE_CLEAN = CLEAN_BUOY_READINGS

BUOY_ARCHIVE_MERGE = f"""
WITH candidates AS (
    SELECT *, CASE WHEN contains(file_name, 'batch=') THEN regexp_extract(file_name, 'batch=([^/]*)', 1) END AS batch
    FROM ({_CLEAN_BUOY_LINES})
)
SELECT location, year, month, day, hour, minute, wave_height_m, dominant_period_sec, wind_speed_ms, batch,
       count(*) OVER (PARTITION BY location, year, month, day, hour, minute) AS versions
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY location, year, month, day, hour, minute
    ORDER BY batch DESC NULLS LAST, file_name DESC, line_no DESC
) = 1
"""

BUOY_FILE_INVENTORY = f"""
WITH per_file AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE line_no >= 2) AS data_lines,
           regexp_extract(file_name, '([^/]*)$', 1) AS base
    FROM buoy_lines GROUP BY file_name
),
named AS (
    SELECT *, CASE WHEN regexp_matches(base, '{_BUOY_FILE}') THEN regexp_extract(base, '{_BUOY_FILE}', 1) END AS buoy,
           CASE WHEN regexp_matches(base, '{_BUOY_FILE}') THEN CAST(regexp_extract(base, '{_BUOY_FILE}', 2) AS INTEGER) END AS year,
           CASE WHEN contains(file_name, 'batch=') THEN regexp_extract(file_name, 'batch=([^/]*)', 1) END AS batch
    FROM per_file
)
SELECT n.file_name, n.batch, n.buoy, n.year, s.station_key, n.line_count, n.data_lines,
       coalesce(s.station_key IS NOT NULL AND n.year BETWEEN 2010 AND 2023, false) AS in_range
FROM named n LEFT JOIN stations s ON s.buoy_id = n.buoy
"""


def _field(i: int) -> str:
    return f"replace(regexp_replace(f[{i + 1}], '^\\s+|\\s+$', '', 'g'), '\"', '')"


STORM_CLEAN_POSITIONAL = f"""
WITH split AS (SELECT string_split(line, ',') AS f FROM storm_lines)
SELECT {_field(0)} AS year, {_field(1)} AS month, {_field(4)} AS state, {_field(12)} AS event_type,
       CASE WHEN len(f) >= 18 THEN {_field(17)} END AS deaths_direct,
       CASE WHEN len(f) >= 23 THEN {_field(22)} END AS magnitude,
       'NOAA_STORM_EVENTS' AS source
FROM split WHERE len(f) >= 13
"""

_STORM_FILE = r"^StormEvents_details-ftp_v1\.0_d([0-9]{4})_"

STORM_YEARLY_FILE_PICK = f"""
WITH names AS (SELECT DISTINCT file_name FROM storm_lines WHERE regexp_matches(file_name, '{_STORM_FILE}'))
SELECT CAST(regexp_extract(file_name, '{_STORM_FILE}', 1) AS INTEGER) AS year, min(file_name) AS file_name
FROM names GROUP BY 1 HAVING year BETWEEN 2000 AND 2023
"""

STORMS_BY_LOCATION = """
SELECT s.station_key AS location, l.file_name, l.line_no, l.line
FROM storm_lines l JOIN stations s ON contains(upper(l.line), upper(s.state))
WHERE l.line_no <> 0
"""

RECORD_WAVES_CLEAN = """
SELECT CAST(row_number() OVER (ORDER BY benchmark_key) AS INTEGER) AS benchmark_id, benchmark_key, name, location,
       year, wave_height_ft, wave_height_m, cause, cause_type, surfable, coalesce(surfer, 'N/A') AS surfer, notes,
       'HARDCODED_RESEARCH' AS source
FROM record_waves
"""

READINGS_CSV_ROUNDTRIP = "SELECT * FROM wave_readings"

# Live envelopes with valid JSON, a reading and a height that is present and not 0.
LIVE_ROWS = """
SELECT * FROM (
    SELECT seq_no, arrival_ts, data,
           json_extract_string(data, '$.location') AS location,
           json_extract_string(data, '$.buoy_id') AS buoy_id,
           json_extract_string(data, '$.timestamp') AS timestamp,
           CAST(json_extract(data, '$.reading.year') AS INTEGER) AS year,
           CAST(json_extract(data, '$.reading.month') AS INTEGER) AS month,
           CAST(json_extract(data, '$.reading.day') AS INTEGER) AS day,
           CAST(json_extract(data, '$.reading.hour') AS INTEGER) AS hour,
           CAST(json_extract(data, '$.reading.minute') AS INTEGER) AS minute,
           CAST(json_extract(data, '$.reading.wave_height_m') AS DOUBLE) AS wave_height_m,
           CAST(json_extract(data, '$.reading.wind_speed_ms') AS DOUBLE) AS wind_speed_ms,
           CAST(json_extract(data, '$.reading.dominant_period_sec') AS DOUBLE) AS dominant_period_sec
    FROM live_envelopes WHERE json_valid(data) AND json_type(data) = 'OBJECT')
WHERE wave_height_m IS NOT NULL AND wave_height_m <> 0
"""

_UNION = f"""
SELECT location, year, month, day, hour, minute, wave_height_m, dominant_period_sec, wind_speed_ms, source
FROM wave_readings
UNION ALL
SELECT location, year, month, day, hour, minute, wave_height_m, dominant_period_sec, wind_speed_ms,
       'KINESIS_LIVE' AS source
FROM ({LIVE_ROWS})
"""

UNION_READINGS = _UNION

LIVE_SURF_SCORE = surf_score_over(_UNION)

RAW_TO_SURF_SCORE = surf_score_over(CLEAN_BUOY_READINGS)

DIM_LOCATION_BUILD = """
SELECT station_id AS location_id, station_key AS location_key, name, state, lat, lon, buoy_id AS noaa_buoy_id,
       primary_cause, region
FROM stations
"""

FACT_WAVE_EVENTS = """
SELECT s.station_id AS location_id, CAST(r.year * 10000 + r.month * 100 + r.day AS INTEGER) AS date_id, r.year, r.month,
       r.wave_height_m, r.dominant_period_sec, r.wind_speed_ms,
       round_even(r.wave_height_m / 26.2 * 100 * 100, 0) / 100 AS benchmark_pct_nazare,
       round_even(r.wave_height_m / 524 * 100 * 100, 0) / 100 AS benchmark_pct_lituya, r.source
FROM wave_readings r LEFT JOIN stations s ON r.location = s.station_key
"""

STAR_SCHEMA_BUILD = """
SELECT 'dim_location' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS distinct_locations FROM stations
UNION ALL SELECT 'dim_cause', 5, NULL
UNION ALL SELECT 'dim_benchmark', count(*), NULL FROM record_waves
UNION ALL SELECT 'dim_date',
    datediff('day', make_date(min(year), 1, 1), make_date(max(year), 12, 31)) + 1, NULL FROM wave_readings
UNION ALL SELECT 'wave_events', count(*), count(DISTINCT s.station_id)
    FROM wave_readings r LEFT JOIN stations s ON r.location = s.station_key
"""

TABLE_COUNTS = """
SELECT 'stations' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS distinct_locations FROM stations
UNION ALL SELECT 'record_waves', count(*), NULL FROM record_waves
UNION ALL SELECT 'wave_readings', count(*), count(DISTINCT location) FROM wave_readings
UNION ALL SELECT 'quake_events', count(*), NULL FROM quake_events
"""

QUALITY_REPORT = """
WITH dated AS (
    SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM wave_readings
)
SELECT 'wave_readings' AS table_name, 'height_out_of_range' AS rule,
       count(*) FILTER (WHERE wave_height_m < 0 OR wave_height_m > 30) AS violations FROM wave_readings
UNION ALL SELECT 'wave_readings', 'unknown_location', count(*) FROM wave_readings
    WHERE location NOT IN (SELECT station_key FROM stations WHERE station_key IS NOT NULL)
UNION ALL SELECT 'wave_readings', 'invalid_date',
    count(*) FILTER (WHERE d IS NULL OR year(d) <> year OR month(d) <> month OR day(d) <> day) FROM dated
UNION ALL SELECT 'wave_readings', 'repeated_rows', (SELECT count(*) FROM wave_readings)
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM wave_readings))
UNION ALL SELECT 'wave_readings', 'missing_height', count(*) FILTER (WHERE wave_height_m IS NULL) FROM wave_readings
UNION ALL SELECT 'quake_events', 'null_time', count(*) FILTER (WHERE properties.time IS NULL) FROM quake_events
UNION ALL SELECT 'quake_events', 'repeated_id', count(*) - count(DISTINCT id) FROM quake_events
UNION ALL SELECT 'stations', 'duplicate_key', count(*) - count(DISTINCT station_key) FROM stations
UNION ALL SELECT 'stations', 'null_coordinates', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) FROM stations
UNION ALL SELECT 'record_waves', 'null_height', count(*) FILTER (WHERE wave_height_m IS NULL) FROM record_waves
"""

WIDE_READINGS_ETL = """
SELECT *, round(wave_height_m * 3.28084 * 100) / 100 AS wave_height_ft,
       round(wave_height_m / 26.2 * 100 * 100) / 100 AS pct_of_nazare,
       round(wave_height_m / 524 * 100 * 100) / 100 AS pct_of_lituya,
       CASE WHEN wave_height_m >= 1.5 THEN 'Yes' ELSE 'No' END AS is_surfable,
       CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
            WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       CAST((month + 2) // 3 AS INTEGER) AS quarter,
       CASE WHEN month BETWEEN 6 AND 11 THEN 'Yes' ELSE 'No' END AS is_hurricane_season
FROM wave_readings WHERE wave_height_m IS NOT NULL
"""

STATION_COVERAGE = """
SELECT r.location, r.year, count(*) AS readings,
       round(count(r.wave_height_m) * 100.0 / count(*) * 100) / 100 AS with_height_pct,
       CAST(12 - count(DISTINCT r.month) AS INTEGER) AS months_without_readings
FROM wave_readings r JOIN stations s ON r.location = s.station_key
GROUP BY r.location, r.year
"""

LIVE_FEED_DELAY = """
WITH parsed AS (
    SELECT seq_no, arrival_ts, json_extract_string(data, '$.location') AS location,
           try_cast(json_extract_string(data, '$.timestamp') AS TIMESTAMP) AS sent
    FROM live_envelopes WHERE json_valid(data) AND json_type(data) = 'OBJECT'
),
known AS (
    SELECT p.*, CAST(sent AS DATE) AS day,
           CAST(epoch_us(CAST(arrival_ts AS TIMESTAMP)) - epoch_us(sent) AS DOUBLE) AS delay_us
    FROM parsed p JOIN stations s ON p.location = s.station_key WHERE sent IS NOT NULL
)
SELECT location, day, count(*) AS envelopes, count(*) - count(DISTINCT seq_no) AS redeliveries,
       quantile_cont(delay_us, 0.5) / 1e6 AS median_delay_s, max(delay_us) / 1e6 AS max_delay_s
FROM known GROUP BY location, day
"""

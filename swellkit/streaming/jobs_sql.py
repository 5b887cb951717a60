"""Reference SQL (DuckDB dialect) for the streaming jobs: the rows their sinks hold
once every input file has been processed."""

from swellkit.plans.ingest_sql import LIVE_ROWS

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _ok(tok: str) -> str:
    return f"({tok} IS NULL OR {tok} = 'MM' OR regexp_full_match({tok}, '{_NUMBER}'))"


def _num(tok: str) -> str:
    return f"(CASE WHEN {tok} IS NULL OR {tok} = 'MM' THEN NULL ELSE TRY_CAST({tok} AS DOUBLE) END)"


def _int(tok: str) -> str:
    return f"CAST(trunc({_num(tok)}) AS INTEGER)"


FEED_READINGS = f"""
WITH lines AS (
    SELECT snapshot_id, buoy_id, polled_at,
           string_split(regexp_replace(body, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), chr(10))[3] AS line
    FROM feed_snapshots
),
toks AS (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f\\v]+') AS t FROM lines WHERE line IS NOT NULL)
SELECT f.snapshot_id, f.buoy_id, s.station_key AS location, f.polled_at,
       {_int('t[1]')} AS year, {_int('t[2]')} AS month, {_int('t[3]')} AS day, {_int('t[4]')} AS hour,
       {_int('t[5]')} AS minute, {_num('t[9]')} AS wave_height_m, {_num('t[7]')} AS wind_speed_ms,
       {_num('t[10]')} AS dominant_period_sec
FROM toks f LEFT JOIN stations s ON s.buoy_id = f.buoy_id
WHERE len(t) >= 9 AND {_ok('t[1]')} AND {_ok('t[2]')} AND {_ok('t[3]')} AND {_ok('t[4]')} AND {_ok('t[5]')}
      AND {_ok('t[7]')} AND {_ok('t[9]')} AND {_ok('t[10]')}
"""

FEED_LATEST_READING = FEED_READINGS

STREAM_ENRICH = f"""
SELECT seq_no, arrival_ts, location, buoy_id, timestamp, wave_height_m, wind_speed_ms, dominant_period_sec,
       round_even(wave_height_m / 26.2 * 100 * 100, 0) / 100 AS pct_of_nazare,
       round_even(wave_height_m / 524 * 100 * 100, 0) / 100 AS pct_of_lituya,
       CASE WHEN wave_height_m >= 1.5 THEN 'Yes' ELSE 'No' END AS is_surfable
FROM ({LIVE_ROWS})
"""

LIVE_STREAM_INGEST = f"""
WITH live AS ({LIVE_ROWS}), sent AS (SELECT *, try_cast(timestamp AS TIMESTAMP) AS ts FROM live)
SELECT s.station_id AS location_id,
       CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS date_id,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       wave_height_m, dominant_period_sec, wind_speed_ms,
       round_even(wave_height_m / 26.2 * 100 * 100, 0) / 100 AS benchmark_pct_nazare,
       round_even(wave_height_m / 524 * 100 * 100, 0) / 100 AS benchmark_pct_lituya,
       'KINESIS_LIVE' AS source
FROM sent JOIN stations s ON sent.location = s.station_key
"""

FEED_TO_FACT_STREAM = f"""
WITH r AS ({FEED_READINGS})
SELECT s.station_id AS location_id,
       CAST(year(polled_at) * 10000 + month(polled_at) * 100 + day(polled_at) AS INTEGER) AS date_id,
       CAST(year(polled_at) AS INTEGER) AS year, CAST(month(polled_at) AS INTEGER) AS month,
       wave_height_m, dominant_period_sec, wind_speed_ms,
       round_even(wave_height_m / 26.2 * 100 * 100, 0) / 100 AS benchmark_pct_nazare,
       round_even(wave_height_m / 524 * 100 * 100, 0) / 100 AS benchmark_pct_lituya,
       'KINESIS_LIVE' AS source
FROM r JOIN stations s ON r.location = s.station_key
WHERE wave_height_m IS NOT NULL AND wave_height_m <> 0
"""

STREAM_SNAPSHOT = f"""
WITH hours AS (SELECT DISTINCT date_trunc('hour', polled_at) AS h FROM feed_snapshots),
last AS (SELECT max(h) AS h, count(*) AS n FROM hours),
r AS ({FEED_READINGS}),
in_poll AS (
    SELECT r.*, row_number() OVER (PARTITION BY location ORDER BY polled_at DESC, snapshot_id DESC) AS rn
    FROM r JOIN last ON date_trunc('hour', r.polled_at) = last.h
    WHERE r.location IS NOT NULL
)
SELECT location, buoy_id, CAST((SELECT n FROM last) AS INTEGER) AS poll_number,
       date_trunc('hour', polled_at) AS poll_timestamp, year, month, day, hour, minute,
       wave_height_m, wind_speed_ms, dominant_period_sec
FROM in_poll WHERE rn = 1
"""

LIVE_DAILY_WAVES = """
WITH first AS (
    SELECT seq_no, data FROM live_envelopes
    QUALIFY row_number() OVER (PARTITION BY seq_no ORDER BY arrival_ts) = 1
),
decoded AS (
    SELECT data ->> '$.location' AS location, CAST(TRY_CAST(data ->> '$.timestamp' AS TIMESTAMP) AS DATE) AS day,
           TRY_CAST(data ->> '$.reading.wave_height_m' AS DOUBLE) AS height
    FROM first WHERE json_valid(data)
)
SELECT location, day, count(*) AS readings, count(*) FILTER (WHERE height >= 1.5) AS surfable_readings,
       avg(height) AS avg_wave_height_m, max(height) AS max_wave_height_m
FROM decoded
WHERE location IN (SELECT station_key FROM stations) AND day IS NOT NULL AND height <> 0 AND height < 30
GROUP BY location, day
"""

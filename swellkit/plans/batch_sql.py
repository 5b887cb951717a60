"""Reference SQL (DuckDB dialect) for the batch jobs, over the input tables
registered as views under their own names. Tests run each statement and compare
its rows with the Spark job's."""

# Current strong quakes paired with stations within 500 km (haversine, R = 6371.0088 km).
_STATION_QUAKES = """
quake_current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST) AS rn
        FROM quake_events)
    WHERE rn = 1
),
quakes AS (
    SELECT id AS quake_id, properties.mag AS magnitude, properties.place AS place,
           date_trunc('second', epoch_ms(properties.time)) AS time,
           geometry.coordinates[3] AS depth_km, geometry.coordinates[1] AS longitude,
           geometry.coordinates[2] AS latitude, properties.type AS event_type
    FROM quake_current
    WHERE properties.time IS NOT NULL AND properties.mag IS NOT NULL AND properties.mag >= 4.0
),
pair_distance AS (
    SELECT s.station_key AS location, q.*,
           2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin((radians(q.latitude) - radians(s.lat)) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(q.latitude))
                 * pow(sin((radians(q.longitude) - radians(s.lon)) / 2), 2))))) AS distance_km
    FROM quakes q, stations s
    WHERE q.latitude IS NOT NULL AND q.longitude IS NOT NULL
),
pairs AS (SELECT * FROM pair_distance WHERE distance_km <= 500)
"""

_STATION_WAVES = """
station_valid AS (
    SELECT r.*, s.name AS location_name
    FROM scored_readings r JOIN stations s ON r.location = s.station_key
    WHERE r.wave_height_m IS NOT NULL
),
waves AS (
    SELECT location AS location_key, any_value(location_name) AS location_name,
           max(wave_height_m) AS max_h, count(*) AS total_readings,
           count(*) FILTER (WHERE wave_height_m >= 1.5) AS surfable_readings,
           avg(wave_height_m) AS avg_h
    FROM station_valid GROUP BY location
),
wave_parts AS (
    SELECT location_name, location_key, max_h,
           round(max_h * 3.28084 * 100) / 100 AS max_wave_height_ft,
           round_even(max_h / 26.2 * 100 * 100, 0) / 100 AS pct_of_nazare,
           round_even(max_h / 524 * 100 * 100, 0) / 100 AS pct_of_lituya,
           total_readings, surfable_readings,
           round(surfable_readings * 100.0 / total_readings * 100) / 100 AS surfable_pct,
           round(avg_h * 100) / 100 AS avg_wave_height_m
    FROM waves
)
"""

_SEISMIC = """
seismic AS (
    SELECT location, count(magnitude) AS total_seismic_events, max(magnitude) AS max_magnitude,
           avg(magnitude) AS avg_magnitude
    FROM pairs GROUP BY location
),
seismic_scored AS (
    SELECT *, coalesce(round_even(total_seismic_events * 1.0 / max(total_seismic_events) OVER () * 100 * 100, 0) / 100, 0.0)
              AS seismic_score
    FROM seismic
)
"""

_READINGS = "scored_readings AS (SELECT * FROM wave_readings)"

PEAK_MAGNITUDE = f"""
WITH {_READINGS}, {_STATION_WAVES}
SELECT location_name, location_key, max_h AS max_wave_height_m, max_wave_height_ft, pct_of_nazare, pct_of_lituya
FROM wave_parts
"""

SURFABLE_FREQUENCY = f"""
WITH {_READINGS}, {_STATION_WAVES}
SELECT location_name, location_key, total_readings, surfable_readings, surfable_pct, avg_wave_height_m
FROM wave_parts
"""

SEISMIC_RECURRENCE = f"""
WITH {_STATION_QUAKES}, {_SEISMIC}
SELECT location, total_seismic_events, max_magnitude, avg_magnitude, seismic_score FROM seismic_scored
"""

SCORE_COMPONENTS = f"""
WITH {_READINGS}, {_STATION_QUAKES}, {_SEISMIC}, {_STATION_WAVES}
SELECT w.location_name, w.location_key, w.max_wave_height_ft, w.pct_of_nazare, w.surfable_pct,
       coalesce(s.total_seismic_events, 0) AS total_seismic_events, coalesce(s.seismic_score, 0.0) AS seismic_score
FROM wave_parts w LEFT JOIN seismic_scored s ON w.location_key = s.location
"""

_SURF_SCORE = f"""
{_STATION_QUAKES}, {_SEISMIC}, {_STATION_WAVES},
components AS (
    SELECT w.location_name, w.location_key, w.max_wave_height_ft, w.pct_of_nazare, w.surfable_pct,
           coalesce(s.seismic_score, 0.0) AS seismic_score
    FROM wave_parts w LEFT JOIN seismic_scored s ON w.location_key = s.location
),
peaked AS (
    SELECT *, coalesce(round_even(pct_of_nazare / nullif(max(pct_of_nazare) OVER (), 0) * 100 * 100, 0) / 100, 0.0)
              AS peak_score
    FROM components
),
weighted AS (
    SELECT *, round_even((peak_score * 0.5 + surfable_pct * 0.3 + seismic_score * 0.2) * 100, 0) / 100
              AS surf_potential_score
    FROM peaked
),
scores AS (
    SELECT location_name, location_key, max_wave_height_ft, pct_of_nazare, peak_score, surfable_pct,
           seismic_score, surf_potential_score,
           CAST(floor(rank() OVER (ORDER BY surf_potential_score DESC)
                + (count(*) OVER (PARTITION BY surf_potential_score) - 1) / 2.0) AS INTEGER) AS rank
    FROM weighted
)
"""

SURF_SCORE = f"WITH {_READINGS}, {_SURF_SCORE} SELECT * FROM scores"


def surf_score_over(readings_sql: str) -> str:
    """The flagship score over the readings a SELECT statement gives."""
    return f"WITH scored_readings AS ({readings_sql}), {_SURF_SCORE} SELECT * FROM scores"


LEADERBOARD = f"""
WITH {_READINGS}, {_SURF_SCORE}
SELECT CAST(row_number() OVER (ORDER BY rank, location_key) AS INTEGER) AS position, location_key, location_name,
       surf_potential_score, pct_of_nazare, rank
FROM scores
"""

QUAKES_WITHIN_RADIUS = f"""
WITH {_STATION_QUAKES}
SELECT location, quake_id, magnitude, time, distance_km FROM pairs
"""

QUAKE_FILTER = f"""
WITH {_STATION_QUAKES}
SELECT quake_id, magnitude, place, time, depth_km, longitude, latitude, event_type FROM quakes
"""

SEISMIC_CLEAN = """
SELECT id AS quake_id, properties.mag AS magnitude, properties.place AS place,
       date_trunc('second', epoch_ms(properties.time)) AS time,
       geometry.coordinates[3] AS depth_km, geometry.coordinates[1] AS longitude,
       geometry.coordinates[2] AS latitude, properties.type AS event_type, 'USGS' AS source
FROM quake_events WHERE properties.time IS NOT NULL
"""

SEISMIC_INGEST = f"""
WITH {_STATION_QUAKES}
SELECT location, quake_id, magnitude, place, time, depth_km, longitude, latitude, event_type, 'USGS' AS source
FROM pairs
"""

QUAKE_COUNTS = f"""
WITH {_STATION_QUAKES}
SELECT location, count(*) AS quake_count FROM pairs GROUP BY location
"""

STRONGEST_QUAKES = f"""
WITH {_STATION_QUAKES}
SELECT location,
       CAST(row_number() OVER (PARTITION BY location ORDER BY magnitude DESC, time, quake_id) AS INTEGER) AS quake_rank,
       quake_id, magnitude, time, place
FROM pairs
"""

VALID_READINGS = "SELECT * FROM wave_readings WHERE wave_height_m IS NOT NULL"

ENRICH_READINGS = """
SELECT *, round(wave_height_m * 3.28084 * 100) / 100 AS wave_height_ft,
       round(wave_height_m / 26.2 * 100 * 100) / 100 AS pct_of_nazare,
       round(wave_height_m / 524 * 100 * 100) / 100 AS pct_of_lituya,
       CASE WHEN wave_height_m >= 1.5 THEN 'Yes' ELSE 'No' END AS is_surfable
FROM wave_readings WHERE wave_height_m IS NOT NULL
"""

_SEASON = """CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
              WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""

TAG_CALENDAR = f"""
SELECT *, {_SEASON} AS season, CAST((month + 2) // 3 AS INTEGER) AS quarter,
       CAST(CASE WHEN month BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS INTEGER) AS is_hurricane_season
FROM wave_readings
"""

_DATED = """
dated AS (
    SELECT r.*, s.name AS location_name, s.state, s.region,
           try_cast(printf('%04d-%02d-%02d', r.year, r.month, r.day) AS DATE) AS date
    FROM wave_readings r JOIN stations s ON r.location = s.station_key
),
real_dates AS (
    SELECT * FROM dated
    WHERE date IS NOT NULL AND year(date) = year AND month(date) = month AND day(date) = day
)
"""

STAR_JOIN_READINGS = f"""
WITH {_DATED}
SELECT location, location_name, state, region, date, year, month, hour, minute, {_SEASON} AS season,
       CAST((month + 2) // 3 AS INTEGER) AS quarter,
       CASE WHEN month BETWEEN 6 AND 11 THEN 'Yes' ELSE 'No' END AS is_hurricane_season,
       wave_height_m, dominant_period_sec, wind_speed_ms, source
FROM real_dates
"""

SEASONAL_RANK = f"""
WITH {_DATED},
agg AS (
    SELECT location_name, {_SEASON} AS season, avg(wave_height_m) AS a, max(wave_height_m) AS m, count(*) AS n
    FROM real_dates WHERE wave_height_m IS NOT NULL GROUP BY 1, 2
)
SELECT location_name AS location, season, round(a * 100) / 100 AS avg_wave_height_m,
       round(m * 100) / 100 AS max_wave_height_m, n AS total_readings,
       CAST(rank() OVER (PARTITION BY season ORDER BY a DESC) AS INTEGER) AS season_rank
FROM agg
"""

HURRICANE_CONTRAST = f"""
WITH {_DATED},
agg AS (
    SELECT location_name,
           round(avg(wave_height_m) FILTER (WHERE month BETWEEN 6 AND 11) * 100) / 100 AS h_in,
           round(avg(wave_height_m) FILTER (WHERE month NOT BETWEEN 6 AND 11) * 100) / 100 AS h_out
    FROM real_dates WHERE wave_height_m IS NOT NULL GROUP BY 1
)
SELECT location_name AS location, h_in AS hurricane_season_avg, h_out AS non_hurricane_season_avg,
       round((h_in - h_out) * 100) / 100 AS difference
FROM agg WHERE h_in IS NOT NULL AND h_out IS NOT NULL
"""

TOP_WAVES = f"""
WITH {_DATED},
top AS (
    SELECT location_name, date, month, wave_height_m FROM real_dates WHERE wave_height_m IS NOT NULL
    ORDER BY wave_height_m DESC, location_name, date LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY wave_height_m DESC, location_name, date) AS INTEGER) AS overall_rank,
       location_name AS location, date, {_SEASON} AS season, wave_height_m,
       round(wave_height_m * 3.28084 * 100) / 100 AS wave_height_ft,
       round_even(wave_height_m / 26.2 * 100 * 100, 0) / 100 AS pct_of_nazare
FROM top
"""

YEARLY_TREND = """
WITH agg AS (
    SELECT s.name AS location, r.year, round(avg(r.wave_height_m) * 100) / 100 AS a
    FROM wave_readings r JOIN stations s ON r.location = s.station_key
    WHERE r.wave_height_m IS NOT NULL GROUP BY 1, 2
)
SELECT location, year, a AS avg_wave_height_m,
       round(avg(a) OVER (PARTITION BY location ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100) / 100
           AS rolling_3yr_avg,
       CAST(rank() OVER (PARTITION BY location ORDER BY a DESC) AS INTEGER) AS year_rank
FROM agg
"""

BEST_MONTH = f"""
WITH {_DATED},
agg AS (
    SELECT location_name, month, round(avg(wave_height_m) * 100) / 100 AS a,
           count(*) FILTER (WHERE wave_height_m >= 1.5) AS surfable_days
    FROM real_dates WHERE wave_height_m IS NOT NULL GROUP BY 1, 2
)
SELECT location_name AS location, strftime(make_date(2000, month, 1), '%B') AS month_name, a AS avg_wave_height_m,
       surfable_days, CAST(rank() OVER (PARTITION BY location_name ORDER BY a DESC) AS INTEGER) AS best_month_rank
FROM agg
"""

RECORD_GAP = """
WITH agg AS (
    SELECT s.name AS location, max(r.wave_height_m) AS m
    FROM wave_readings r JOIN stations s ON r.location = s.station_key
    WHERE r.wave_height_m IS NOT NULL GROUP BY 1
),
pct AS (SELECT *, round_even(m / 26.2 * 100 * 100, 0) / 100 AS p FROM agg)
SELECT location, round(m * 3.28084 * 100) / 100 AS max_wave_ft, round(p * 100) / 100 AS pct_of_nazare,
       round((26.2 - m) * 100) / 100 AS gap_to_nazare_m, round((26.2 - m) * 3.28084 * 100) / 100 AS gap_to_nazare_ft,
       CAST(rank() OVER (ORDER BY p DESC) AS INTEGER) AS nazare_rank
FROM pct
"""

QUARTERLY_FREQUENCY = f"""
WITH {_DATED},
agg AS (
    SELECT location_name, CAST((month + 2) // 3 AS INTEGER) AS quarter, count(*) AS n,
           count(*) FILTER (WHERE wave_height_m >= 1.5) AS s
    FROM real_dates WHERE wave_height_m IS NOT NULL GROUP BY 1, 2
)
SELECT location_name AS location, quarter, n AS total_readings, s AS surfable_readings,
       round(s * 100.0 / n * 100) / 100 AS surfable_pct,
       CAST(rank() OVER (PARTITION BY quarter ORDER BY s * 100.0 / n DESC) AS INTEGER) AS quarter_rank
FROM agg
"""

MEAN_HEIGHT_BY_LOCATION = """
SELECT location, avg(wave_height_m) AS avg_wave_height_m, count(*) AS readings
FROM wave_readings WHERE wave_height_m IS NOT NULL AND wave_height_m < 30 GROUP BY location
"""

MONTHLY_CLIMATOLOGY = """
SELECT location, month, avg(wave_height_m) AS avg_wave_height_m, count(*) AS readings
FROM wave_readings WHERE wave_height_m IS NOT NULL AND wave_height_m < 30 GROUP BY location, month
"""

RANK_WITHIN_LOCATION = """
SELECT *, rank() OVER (PARTITION BY location ORDER BY wave_height_m DESC) AS height_rank
FROM wave_readings WHERE wave_height_m IS NOT NULL
"""

SPARK_LOCATION_SUMMARY = """
WITH agg AS (
    SELECT location, count(*) AS total_readings, round(max(wave_height_m) * 100) / 100 AS max_wave_height_m,
           round(avg(wave_height_m) * 100) / 100 AS avg_wave_height_m,
           max(round(wave_height_m * 3.28084 * 100) / 100) AS max_wave_height_ft,
           max(round(wave_height_m / 26.2 * 100 * 100) / 100) AS max_pct_of_nazare,
           count(*) FILTER (WHERE wave_height_m >= 1.5) AS surfable_readings
    FROM wave_readings WHERE wave_height_m IS NOT NULL GROUP BY location
)
SELECT location, total_readings, max_wave_height_m, avg_wave_height_m, max_wave_height_ft, max_pct_of_nazare,
       surfable_readings, round(surfable_readings * 100.0 / total_readings * 100) / 100 AS surfable_pct,
       CAST(rank() OVER (ORDER BY max_wave_height_m DESC) AS INTEGER) AS rank
FROM agg
"""

QUAKE_DEPTH_PROFILE = f"""
WITH {_STATION_QUAKES}
SELECT location,
       CASE WHEN depth_km IS NULL THEN 'unknown' WHEN depth_km < 70 THEN 'shallow'
            WHEN depth_km < 300 THEN 'intermediate' ELSE 'deep' END AS depth_band,
       count(*) AS quakes, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM pairs GROUP BY 1, 2
"""

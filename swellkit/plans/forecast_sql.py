"""Reference SQL (DuckDB dialect) for the feature and evaluation jobs of the
forecast, over the input tables registered as views under their own names."""

_MONTHLY = """
monthly_agg AS (
    SELECT location, year, month, avg(wave_height_m) AS avg_wave_height_m, max(wave_height_m) AS max_wave_height_m,
           min(wave_height_m) AS min_wave_height_m, stddev_samp(wave_height_m) AS std_wave_height_m,
           avg(wind_speed_ms) AS avg_wind_speed, avg(dominant_period_sec) AS avg_period,
           count(*) FILTER (WHERE wave_height_m >= 1.5) AS surfable_count, count(*) AS total_readings
    FROM wave_readings WHERE wave_height_m IS NOT NULL GROUP BY location, year, month
),
monthly AS (
    SELECT location, year, month, avg_wave_height_m, max_wave_height_m, min_wave_height_m, std_wave_height_m,
           avg_wind_speed, avg_period, surfable_count, total_readings,
           CAST(CASE WHEN month BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS INTEGER) AS is_hurricane_season,
           round_even(surfable_count / total_readings * 100 * 100, 0) / 100 AS surfable_pct,
           round_even(avg_wave_height_m / 26.2 * 100 * 100, 0) / 100 AS pct_of_nazare,
           round_even(avg(avg_wave_height_m) OVER (PARTITION BY location ORDER BY year, month
                                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100, 0) / 100
               AS rolling_3m_avg
    FROM monthly_agg
),
labelled AS (
    SELECT * FROM (
        SELECT *, lead(avg_wave_height_m) OVER (PARTITION BY location ORDER BY year, month) AS target FROM monthly)
    WHERE target IS NOT NULL
)
"""

MONTHLY_FEATURES = f"WITH {_MONTHLY} SELECT * FROM monthly"

NEXT_MONTH_TARGET = f"""
WITH {_MONTHLY} SELECT location, year, month, avg_wave_height_m, rolling_3m_avg, target FROM labelled
"""

TRAIN_TEST_SPLIT = f"""
WITH {_MONTHLY}
SELECT location, year, month,
       CASE WHEN CAST(('0x' || substr(md5('42:' || location || ':' || year || ':' || month), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM labelled
"""

ONE_HOT_LOCATION = f"""
WITH {_MONTHLY},
locs AS (SELECT location, CAST(row_number() OVER (ORDER BY location) - 1 AS INTEGER) AS pos FROM (SELECT DISTINCT location FROM monthly)),
n AS (SELECT count(*) AS n FROM locs)
SELECT m.location, m.year, m.month,
       list_transform(range((SELECT n FROM n)), lambda i: CAST(CASE WHEN i = l.pos THEN 1 ELSE 0 END AS INTEGER)) AS loc_flags,
       m.location AS decoded_location
FROM monthly m JOIN locs l USING (location)
"""

REGRESSION_METRICS = f"""
WITH {_MONTHLY},
e AS (SELECT target AS y, rolling_3m_avg AS p FROM labelled),
s AS (
    SELECT count(*) AS n, sum((y - p) * (y - p)) AS sse, sum(abs(y - p)) AS sae, max(abs(y - p)) AS maxerr,
           avg(y) AS ymean,
           avg(abs(y - p) / abs(y) * 100) FILTER (WHERE y <> 0) AS mape,
           count(*) FILTER (WHERE y <> 0) AS nz,
           count(*) FILTER (WHERE y <> 0 AND abs(y - p) / abs(y) < 0.10) AS w10,
           count(*) FILTER (WHERE y <> 0 AND abs(y - p) / abs(y) < 0.20) AS w20,
           count(*) FILTER (WHERE y <> 0 AND abs(y - p) / abs(y) < 0.50) AS w50
    FROM e
),
t AS (SELECT sum((y - (SELECT ymean FROM s)) * (y - (SELECT ymean FROM s))) AS sst FROM e)
SELECT 'rolling_3m_avg' AS model_name, n AS samples, round(sqrt(sse / n), 4) AS rmse, round(sae / n, 4) AS mae,
       round(1 - sse / nullif(sst, 0), 4) AS r2, round(mape, 2) AS mape, round(maxerr, 4) AS max_error,
       round(w10 * 100.0 / nz, 1) AS within_10pct, round(w20 * 100.0 / nz, 1) AS within_20pct,
       round(w50 * 100.0 / nz, 1) AS within_50pct
FROM s, t
"""

METRICS_BY_LOCATION = f"""
WITH {_MONTHLY},
e AS (SELECT location, target AS y, rolling_3m_avg AS p, avg(target) OVER (PARTITION BY location) AS ym FROM labelled)
SELECT location, count(*) AS samples, round(sqrt(avg((y - p) * (y - p))), 4) AS rmse, round(avg(abs(y - p)), 4) AS mae,
       CASE WHEN count(*) > 1 AND sum((y - ym) * (y - ym)) > 0
            THEN round(1 - sum((y - p) * (y - p)) / sum((y - ym) * (y - ym)), 4) END AS r2
FROM e GROUP BY location
"""

PREDICTION_PROFILE = f"""
WITH {_MONTHLY}
SELECT location, count(*) AS predictions, avg(rolling_3m_avg) AS avg_prediction, max(rolling_3m_avg) AS max_prediction,
       min(rolling_3m_avg) AS min_prediction
FROM labelled GROUP BY location
"""

FEATURE_TABLE_EXPORT = f"""
WITH {_MONTHLY}
SELECT location AS location_key, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, avg_wave_height_m,
       max_wave_height_m, min_wave_height_m, std_wave_height_m, avg_wind_speed, avg_period,
       CAST(surfable_count AS BIGINT) AS surfable_count, CAST(total_readings AS BIGINT) AS total_readings,
       surfable_pct, pct_of_nazare, rolling_3m_avg, CAST(is_hurricane_season AS BIGINT) AS is_hurricane_season,
       '2024-12-31T00:00:00' AS event_time,
       printf('surf-%05d', row_number() OVER (ORDER BY location, year, month) - 1) AS record_id
FROM monthly
"""

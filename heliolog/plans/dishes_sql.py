"""DuckDB reference queries for the exact (non-approximate) dish pointing jobs."""

from heliolog.plans.shared_sql import DISH_SAMPLES

_ERROR_COLUMNS = """
    nullif(sun_azimuth_angle, -999) - current_azimuth_angle AS azimuth_error,
    nullif(sun_elevation_angle, -999) - current_elevation_angle AS elevation_error"""

_SAMPLES_CTE = f"""
samples AS (
    SELECT *, {_ERROR_COLUMNS}, azimuth_error + elevation_error IS NOT NULL AS is_judged,
        greatest(abs(azimuth_error), abs(elevation_error)) AS miss
    FROM {DISH_SAMPLES})"""

POINTING_ERRORS = f"""
SELECT row_id, site_id, wall_time, {_ERROR_COLUMNS},
    (azimuth_error > 0.1)::INT - (azimuth_error < -0.1)::INT AS azimuth_direction,
    (elevation_error > 0.1)::INT - (elevation_error < -0.1)::INT AS elevation_direction
FROM stored_dish
"""

OFF_TARGET_EPISODES = f"""
WITH {_SAMPLES_CTE},
errors AS (
    SELECT site_id, wall_time, unnest(['azimuth', 'elevation']) AS axis,
        unnest([azimuth_error, elevation_error]) AS gap
    FROM samples),
linked AS (
    SELECT *, sign(gap) <> sign(lag(gap) OVER series) AS turned,
        date_diff('second', lag(wall_time) OVER series, wall_time) AS pause_s,
        (abs(lag(gap) OVER series) > 0.1 AND pause_s <= 120) IS TRUE AS goes_on
    FROM errors WINDOW series AS (PARTITION BY site_id, axis ORDER BY wall_time)
    QUALIFY abs(gap) > 0.1),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on)
        OVER (PARTITION BY site_id, axis ORDER BY wall_time) AS episode
    FROM linked)
SELECT site_id, axis, min(wall_time) AS started_at, max(wall_time) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_s, count(*) AS samples,
    max(abs(gap)) AS max_error, count(*) FILTER (goes_on AND turned) AS reversals,
    duration_s > 120 AS timed_out
FROM numbered GROUP BY site_id, axis, episode
"""

ACCURACY_PER_DAY = f"""
WITH {_SAMPLES_CTE}
SELECT site_id, wall_time::DATE AS wall_date, count(*) AS samples,
    count(*) FILTER (is_judged) AS judged,
    count(*) FILTER (is_judged AND miss <= 0.1) AS on_target,
    count(*) FILTER (is_judged AND sun_elevation_angle >= 86.5) AS capped,
    on_target / nullif(judged, 0) AS on_target_share,
    sqrt(avg(azimuth_error ** 2) FILTER (is_judged)) AS rms_azimuth_error,
    sqrt(avg(elevation_error ** 2) FILTER (is_judged)) AS rms_elevation_error
FROM samples GROUP BY site_id, wall_date
"""

ACCURACY_PER_GUST_BAND = f"""
WITH {_SAMPLES_CTE}
SELECT s.site_id, (floor(wind_gust / 5) * 5)::BIGINT AS gust_band, count(*) AS samples,
    count(*) FILTER (miss > 0.1) AS off_target, avg(miss) AS mean_miss
FROM samples s ASOF JOIN (SELECT * FROM stored_weather WHERE wind_gust IS NOT NULL) w
    ON w.site_id = s.site_id AND s.wall_time >= w.wall_time
WHERE is_judged AND date_diff('second', w.wall_time, s.wall_time) <= 300 GROUP BY ALL
"""

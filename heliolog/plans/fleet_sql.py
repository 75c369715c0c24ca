"""DuckDB reference queries for the exact fleet summary jobs."""

from heliolog.plans.dishes_sql import ACCURACY_PER_DAY
from heliolog.plans.meters_sql import DAILY_YIELD
from heliolog.plans.shared_sql import DISH_SAMPLES, deduplicate_sql, wrap_angle_sql

_IRRADIANCE_SAMPLES = deduplicate_sql("stored_irradiance")
_ALL_FEED_TIMES = " UNION ALL ".join(
    f"SELECT site_id, '{feed}' AS feed, wall_time FROM stored_{feed}"
    for feed in ("engine", "weather", "irradiance", "dish", "meter")
)


def _latest_row_sql(feed: str, columns: str, tiebreaker: str = "") -> str:
    return f"""(
    SELECT site_id, wall_time AS {feed}_time, {columns} FROM stored_{feed}
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY wall_time DESC{tiebreaker}) = 1)"""


def _engine_runs_cte(column: str) -> str:
    return f"""
neighbours AS (
    SELECT *, lag(power_w) OVER site AS last_power, lead(active_error_code) OVER site AS next_code,
        date_diff('second', lag(wall_time) OVER site, wall_time) <= 300 AS is_preceded,
        date_diff('second', wall_time, lead(wall_time) OVER site) <= 300 AS is_followed,
        {column} = lag({column}) OVER site AS is_unchanged
    FROM stored_engine WINDOW site AS (PARTITION BY site_id ORDER BY wall_time)),
stretches AS (
    SELECT *, count(*) FILTER ((is_preceded AND is_unchanged) IS NOT TRUE)
        OVER (PARTITION BY site_id ORDER BY wall_time) AS stretch
    FROM neighbours)"""


STATUS_BOARD = f"""
SELECT * FROM {_latest_row_sql("meter", "power_produced", ", row_id DESC")}
FULL JOIN {_latest_row_sql("engine", "power_w, active_error_code")} USING (site_id)
FULL JOIN {_latest_row_sql("weather", "outdoor_temperature, wind_gust")} USING (site_id)
FULL JOIN {_latest_row_sql("irradiance", "irradiance", ", row_id DESC")} USING (site_id)
FULL JOIN {_latest_row_sql("dish", "current_elevation_angle, current_azimuth_angle", ", row_id DESC")}
    USING (site_id)
"""

DATE_SPANS = f"""
SELECT *, (max(last_date) OVER (PARTITION BY site_id) - last_date)::INT AS days_behind
FROM (
    SELECT site_id, feed, min(wall_time)::DATE AS first_date, max(wall_time)::DATE AS last_date,
        count(DISTINCT wall_time::DATE) AS n_dates, count(*) AS n_rows
    FROM ({_ALL_FEED_TIMES}) GROUP BY ALL)
"""

SAMPLING_GAPS = f"""
WITH pairs AS (
    SELECT site_id, feed,
        lag(wall_time) OVER (PARTITION BY site_id, feed ORDER BY wall_time) AS last_seen,
        wall_time AS next_seen, date_diff('second', last_seen, next_seen) AS gap_s,
        if(feed = 'weather', 300, 120) AS step
    FROM ({_ALL_FEED_TIMES}) WHERE feed IN ('irradiance', 'weather'))
SELECT * EXCLUDE (step), (2 * gap_s + step) // (2 * step) - 1 AS missing_samples
FROM pairs WHERE 2 * gap_s > 3 * step
"""

ALIGNED_FEEDS = f"""
WITH matched AS (
    SELECT e.site_id, e.wall_time, power_w,
        if(date_diff('second', i.wall_time, e.wall_time) <= 120, i, NULL) AS sun,
        if(date_diff('second', w.wall_time, e.wall_time) <= 300, w, NULL) AS air,
        if(date_diff('second', d.wall_time, e.wall_time) <= 60, d, NULL) AS dish
    FROM stored_engine e
    ASOF LEFT JOIN {_IRRADIANCE_SAMPLES} i ON i.site_id = e.site_id AND e.wall_time >= i.wall_time
    ASOF LEFT JOIN stored_weather w ON w.site_id = e.site_id AND e.wall_time >= w.wall_time
    ASOF LEFT JOIN {DISH_SAMPLES} d ON d.site_id = e.site_id AND e.wall_time >= d.wall_time)
SELECT site_id, wall_time, power_w, sun.wall_time AS irradiance_time, sun.irradiance,
    air.wall_time AS weather_time, air.outdoor_temperature, air.wind_speed,
    dish.wall_time AS dish_time, dish.current_elevation_angle, dish.current_azimuth_angle
FROM matched
"""

SITE_HOURS = f"""
WITH together AS (
    SELECT *, 'engine' AS feed FROM stored_engine
    UNION ALL BY NAME SELECT *, 'irradiance' AS feed FROM {_IRRADIANCE_SAMPLES}
    UNION ALL BY NAME SELECT *, 'weather' AS feed FROM stored_weather
    UNION ALL BY NAME SELECT *, 'dish' AS feed FROM {DISH_SAMPLES})
SELECT site_id, date_trunc('hour', wall_time) AS hour_start,
    count(*) FILTER (feed = 'engine') AS engine_rows,
    count(*) FILTER (feed = 'irradiance') AS irradiance_rows,
    count(*) FILTER (feed = 'weather') AS weather_rows,
    count(*) FILTER (feed = 'dish') AS dish_rows,
    avg(power_w) AS mean_power_w, max(head_control_temperature_c) AS max_head_temperature_c,
    avg(irradiance) AS mean_irradiance, avg(outdoor_temperature) AS mean_outdoor_temperature,
    max(wind_gust) AS max_wind_gust
FROM together GROUP BY ALL
"""

WEATHER_DAYS = f"""
WITH dated AS (SELECT *, wall_time::DATE AS wall_date FROM stored_weather),
sectors AS (
    SELECT site_id, wall_date, floor(({wrap_angle_sql("wind_direction + 22.5")}) / 45)::INT AS sector,
        count(*) AS n
    FROM dated WHERE wind_speed > 0 AND wind_direction IS NOT NULL GROUP BY ALL),
winds AS (
    SELECT site_id, wall_date, first(sector ORDER BY n DESC, sector) AS prevailing_sector
    FROM sectors GROUP BY ALL)
SELECT site_id, wall_date, count(*) AS samples, min(outdoor_temperature) AS min_temperature,
    max(outdoor_temperature) AS max_temperature, avg(outdoor_temperature) AS mean_temperature,
    max(wind_gust) AS max_gust,
    first(wall_time ORDER BY wind_gust DESC, wall_time) FILTER (wind_gust IS NOT NULL) AS gust_time,
    max(daily_rainfall) AS rainfall, sum(lightning_total_in_5_minutes) AS strikes, prevailing_sector
FROM dated LEFT JOIN winds USING (site_id, wall_date) GROUP BY ALL
"""

SITE_DAYS = f"""
SELECT * FROM ({DAILY_YIELD})
FULL JOIN (
    SELECT site_id, wall_time::DATE AS wall_date, avg(power_w) AS mean_power_w,
        max(power_w) AS peak_power_w, count_if(engine_running = 1) / count(*) AS running_share,
        count_if(active_error_code <> 0) / count(*) AS fault_share
    FROM stored_engine GROUP BY ALL) USING (site_id, wall_date)
FULL JOIN (
    SELECT site_id, wall_date, min_temperature, max_temperature, max_gust, rainfall
    FROM ({WEATHER_DAYS})) USING (site_id, wall_date)
FULL JOIN (
    SELECT site_id, wall_date, on_target_share FROM ({ACCURACY_PER_DAY})) USING (site_id, wall_date)
"""

ENGINE_RUNS = f"""
WITH {_engine_runs_cte("engine_running")}
SELECT site_id, min(wall_time) AS started_at, max(wall_time) AS ended_at, count(*) AS samples,
    avg(power_w) AS mean_power_w,
    arg_max(energy_generated_kwh, wall_time) - arg_min(energy_generated_kwh, wall_time)
        AS energy_kwh,
    arg_max(
        CASE WHEN is_followed IS NOT TRUE THEN 'no_data' WHEN next_code <> 0 THEN 'fault'
            ELSE 'stopped' END,
        wall_time) AS end_reason
FROM stretches WHERE engine_running = 1 GROUP BY site_id, stretch
"""

ENGINE_FAULTS = f"""
WITH {_engine_runs_cte("active_error_code")},
episodes AS (
    SELECT site_id, min(wall_time) AS started_at, max(wall_time) AS ended_at,
        active_error_code AS error_code, count(*) AS samples,
        first(if(is_preceded, last_power, NULL) ORDER BY wall_time) AS power_before_w,
        CASE WHEN bool_or(service_reset_flag = 1) THEN 'service'
            WHEN bool_or(user_reset_flag = 1) THEN 'user'
            WHEN bool_or(automatic_reset_flag = 1) THEN 'automatic' ELSE 'none' END AS reset_kind
    FROM stretches WHERE active_error_code <> 0 GROUP BY site_id, stretch, active_error_code)
SELECT *, (
    SELECT min(wall_time) FROM stored_engine e
    WHERE e.site_id = episodes.site_id AND wall_time > ended_at
        AND engine_running = 1 AND active_error_code = 0) AS running_again_at
FROM episodes
"""

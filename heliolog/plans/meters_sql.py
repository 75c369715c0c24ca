"""DuckDB reference queries for the meter jobs."""

from heliolog.plans.shared_sql import (
    IRRADIANCE_READINGS,
    METER_ENTRIES_CTE,
    METER_READINGS,
    ZONES_CTE,
    elapsed_seconds_sql,
    local_time_sql,
)

READINGS_PER_METER = f"""
WITH {METER_ENTRIES_CTE}, {ZONES_CTE}
SELECT entries.*, {local_time_sql("read_at")} AS wall_time FROM entries LEFT JOIN zones USING (site_id)
"""

CHANGES_SINCE_STORED = f"""
WITH {METER_ENTRIES_CTE},
latest AS (
    SELECT * FROM stored_meter
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY wall_time DESC, row_id DESC) = 1)
SELECT response_id, site_id, reading, wall_time AS stored_time, power_produced AS stored_reading,
    reading - power_produced AS change_wh
FROM entries LEFT JOIN latest USING (site_id) WHERE meter_no = 1
"""

COUNTER_CHANGES = f"""
SELECT site_id, wall_time, power_produced,
    power_produced - lag(power_produced) OVER history AS change_wh,
    date_diff('second', lag(wall_time) OVER history, wall_time) AS elapsed_s
FROM {METER_READINGS} WINDOW history AS (PARTITION BY site_id ORDER BY wall_time)
"""

HOURLY_READINGS = f"""
WITH {METER_ENTRIES_CTE},
requests AS (
    SELECT DISTINCT site_id, to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS requested_at
    FROM meter_responses),
asked AS (
    SELECT * FROM requests JOIN (SELECT DISTINCT site_id, meter_no FROM entries) USING (site_id)),
readings AS (
    SELECT site_id, meter_no, read_at, arg_min(reading, response_id) AS reading
    FROM entries GROUP BY ALL)
SELECT a.site_id, a.meter_no, requested_at, reading, read_at,
    {elapsed_seconds_sql("read_at", "requested_at")}::BIGINT AS age_s
FROM asked a ASOF LEFT JOIN readings r
    ON a.site_id = r.site_id AND a.meter_no = r.meter_no AND requested_at >= read_at
"""

DAILY_YIELD = f"""
WITH changes AS (
    SELECT site_id, wall_time::DATE AS wall_date,
        power_produced - lag(power_produced, 1, power_produced)
            OVER (PARTITION BY site_id, wall_time::DATE ORDER BY wall_time) AS change
    FROM {METER_READINGS}),
energy AS (
    SELECT site_id, wall_date, (sum(change) FILTER (change >= 0))::BIGINT AS energy_wh,
        count(*) FILTER (change < 0) AS counter_drops
    FROM changes GROUP BY ALL),
sunlight AS (
    SELECT site_id, wall_time::DATE AS wall_date,
        sum(greatest(irradiance, 0)) * 120 / 3600 AS insolation_wh_m2
    FROM {IRRADIANCE_READINGS} GROUP BY ALL)
SELECT *, energy_wh / nullif(insolation_wh_m2, 0) AS yield_m2
FROM energy FULL JOIN sunlight USING (site_id, wall_date)
"""

METER_ENGINE_RECONCILIATION = f"""
WITH pairs AS (
    SELECT m.site_id, m.wall_time, power_produced, energy_generated_kwh AS kwh,
        power_produced < lag(power_produced)
            OVER (PARTITION BY m.site_id, m.wall_time::DATE ORDER BY m.wall_time) AS fell
    FROM {METER_READINGS} m ASOF JOIN stored_engine e
        ON m.site_id = e.site_id AND m.wall_time >= e.wall_time
    WHERE date_diff('second', e.wall_time, m.wall_time) <= 60),
days AS (
    SELECT site_id, wall_time::DATE AS wall_date,
        min(wall_time) AS from_time, max(wall_time) AS to_time,
        arg_max(power_produced, wall_time) - arg_min(power_produced, wall_time) AS meter_wh,
        (arg_max(kwh, wall_time) - arg_min(kwh, wall_time)) * 1000 AS engine_wh,
        bool_or(fell) AS counter_dropped
    FROM pairs GROUP BY ALL HAVING count(*) > 1)
SELECT * EXCLUDE (counter_dropped), meter_wh / nullif(engine_wh, 0) AS ratio, counter_dropped
FROM days
"""

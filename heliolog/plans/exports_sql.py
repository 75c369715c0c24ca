"""DuckDB reference queries for the export jobs."""

from heliolog.plans.shared_sql import (
    DISH_SAMPLES,
    REPLIES_CTE,
    ZONES_CTE,
    deduplicate_sql,
    local_time_sql,
    utc_date,
)
from heliolog.schemas import DISH_ANGLES, WEATHER

_ANGLES_DIFFER = " OR ".join(
    f"other.{name} IS DISTINCT FROM kept.{name}" for name in DISH_ANGLES
)

DEDUPLICATED_DISH = f"""
SELECT kept.* EXCLUDE (row_id), kept.row_id, count(*) - 1 AS dropped,
    bool_or({_ANGLES_DIFFER}) AS conflicting
FROM {DISH_SAMPLES} kept JOIN stored_dish other USING (site_id, wall_time) GROUP BY ALL
"""

WEATHER_NULLS = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, {ordinal} AS column_no, count(*) AS null_rows,
    count(DISTINCT site_id) AS sites_with_nulls, count(*) = 0 AS kept
FROM stored_weather WHERE {name} IS NULL"""
    for ordinal, name in enumerate(WEATHER.schema.names, start=1)
)

EXPORT_WINDOWS = f"""
WITH {ZONES_CTE},
readings AS (
    SELECT site_id, wall_time, zone,
        ((wall_time - INTERVAL 24 HOUR) AT TIME ZONE zone) + INTERVAL 24 HOUR AS by_old_offset,
        wall_time AT TIME ZONE zone AS by_new_offset
    FROM stored_weather JOIN zones USING (site_id)),
instants AS (
    SELECT site_id, unnest([0, 1]) AS later_days,
        if(by_old_offset AT TIME ZONE zone = wall_time, by_old_offset, by_new_offset) AS ts
    FROM readings)
SELECT site_id, {utc_date("(ts - INTERVAL 4 HOUR)")} + later_days AS run_date,
    count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM instants GROUP BY ALL
"""

STAGED_ENGINE = """
SELECT * REPLACE (
    nullif(ecu_software_id, '') AS ecu_software_id,
    nullif(vi_protection_software_id, '') AS vi_protection_software_id,
    nullif(comments, '') AS comments)
FROM stored_engine
"""

STATUS_LOG_LINES = f"""
WITH {REPLIES_CTE}, {ZONES_CTE}
SELECT site_id, wall_time::DATE AS log_date,
    row_number() OVER (PARTITION BY site_id, wall_time::DATE ORDER BY ts, poll_id, frame_no)
        AS line_no,
    strftime(wall_time, '%Y-%m-%d-%H-%M-%S') || ' : ' || frame AS log_line
FROM (SELECT *, {local_time_sql("ts")} AS wall_time FROM frames JOIN zones USING (site_id))
"""

PUBLISHED_IRRADIANCE = f"""
SELECT site_id, wall_time, irradiance FROM {deduplicate_sql("stored_irradiance")}
"""

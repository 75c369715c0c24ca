"""DuckDB reference queries for the meter load jobs."""

from heliolog.plans.shared_sql import (
    METER_ENTRIES_CTE,
    METER_READINGS,
    ZONES_CTE,
    local_time_sql,
)

_INCOMING_CTE = f"""{METER_ENTRIES_CTE}, {ZONES_CTE},
incoming AS (
    SELECT site_id, {local_time_sql("read_at")} AS wall_time,
        arg_min(reading, response_id) AS power_produced
    FROM entries JOIN zones USING (site_id) WHERE meter_no = 1 GROUP BY ALL)"""

NEW_METER_READINGS = f"""
WITH {_INCOMING_CTE},
anchors AS (
    SELECT site_id, wall_time, power_produced, true AS is_anchor FROM stored_meter
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY wall_time DESC, row_id DESC) = 1),
together AS (
    SELECT * FROM anchors
    UNION ALL SELECT *, false FROM incoming ANTI JOIN stored_meter USING (site_id, wall_time))
SELECT site_id, wall_time, power_produced, NULL::BIGINT AS battery_level,
    CASE WHEN wall_time < max(wall_time) FILTER (is_anchor) OVER (PARTITION BY site_id) THEN NULL
        ELSE power_produced - lag(power_produced) OVER (PARTITION BY site_id ORDER BY wall_time)
    END AS power_produced_latest
FROM together QUALIFY NOT is_anchor
"""

MERGED_METER_HISTORY = f"""
WITH {_INCOMING_CTE},
history AS (
    SELECT site_id, wall_time, power_produced, false AS is_new,
        power_produced - lag(power_produced) OVER (PARTITION BY site_id ORDER BY wall_time) AS old
    FROM {METER_READINGS}),
merged AS (
    SELECT *,
        power_produced - lag(power_produced) OVER (PARTITION BY site_id ORDER BY wall_time) AS now
    FROM (
        SELECT * FROM history UNION ALL
        SELECT *, true, NULL FROM incoming ANTI JOIN history USING (site_id, wall_time)))
SELECT site_id, wall_time, power_produced, now AS power_produced_latest,
    CASE WHEN is_new THEN 'inserted' WHEN now IS DISTINCT FROM old THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM merged
"""

"""DuckDB reference queries for the final output of the streaming replay jobs."""

from heliolog.plans.shared_sql import (
    ANGLES_CTE,
    COMMANDS_CTE,
    REPLIES_CTE,
    ZONES_CTE,
    local_time_sql,
)

POLLED_DISH_ROWS = f"""
WITH {REPLIES_CTE}, {ZONES_CTE},
candidates AS (
    SELECT *, {local_time_sql("ts")} AS wall_time FROM sound_frames JOIN zones USING (site_id))
SELECT site_id, wall_time, angles[1] AS current_elevation_angle, angles[2] AS current_azimuth_angle,
    angles[4] AS sun_elevation_angle, angles[5] AS sun_azimuth_angle
FROM candidates ANTI JOIN stored_dish USING (site_id, wall_time)
QUALIFY row_number() OVER (PARTITION BY site_id, wall_time ORDER BY poll_id, frame_no) = 1
"""

DELIVERED_POSITIONS = f"""
WITH {REPLIES_CTE}
SELECT poll_id, frame_no, site_id, ts, angles[1] AS elevation, angles[2] AS azimuth,
    nullif(angles[4], -999) AS target_elevation, nullif(angles[5], -999) AS target_azimuth
FROM sound_frames JOIN (SELECT poll_id FROM tracker_polls) USING (poll_id)
"""

HEARTBEAT_BURSTS = f"""
WITH {COMMANDS_CTE},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY site_id ORDER BY ts) + timeout AS after_silence
    FROM beats),
bursts AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY site_id ORDER BY ts) AS burst
    FROM gaps)
SELECT site_id, max(ts + timeout) AS alert_at, min(ts) AS first_beat, max(ts) AS last_beat
FROM bursts GROUP BY site_id, burst
"""

POSITIONS_PER_PERIOD = f"""
WITH {REPLIES_CTE}
SELECT site_id,
    ts - to_microseconds(epoch_us(ts) % if(link_type = 'serial', 1000000, 2000000)) AS period_start,
    ts, angles[1] AS elevation, angles[2] AS azimuth
FROM sound_frames LEFT JOIN sites USING (site_id)
QUALIFY row_number()
    OVER (PARTITION BY site_id, period_start ORDER BY ts DESC, poll_id DESC, frame_no DESC) = 1
"""

CHANGES_BY_ARRIVAL = """
WITH judged AS (
    SELECT *, (wall_time <= max(wall_time) OVER (
        PARTITION BY site_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) IS TRUE AS is_late
    FROM stored_meter WHERE power_produced IS NOT NULL)
SELECT row_id, site_id, wall_time, power_produced,
    CASE WHEN NOT is_late THEN
        power_produced - lag(power_produced) OVER (PARTITION BY site_id, is_late ORDER BY row_id)
    END AS change_wh,
    is_late
FROM judged
"""

FINAL_TRACKER_STATES = f"""
WITH {ANGLES_CTE}, {COMMANDS_CTE},
seen AS (
    SELECT site_id, max(ts) AS updated_at
    FROM (SELECT site_id, ts FROM pulse_ticks UNION SELECT site_id, ts FROM tracker_commands)
    GROUP BY ALL),
poses AS (
    SELECT site_id, last(angle ORDER BY ts, tick_id) FILTER (axis = 'azimuth') AS azimuth,
        last(angle ORDER BY ts, tick_id) FILTER (axis = 'elevation') AS elevation
    FROM tick_angles GROUP BY ALL),
aims AS (
    SELECT site_id, arg_max(elevation, ts) AS target_elevation,
        arg_max(azimuth, ts) AS target_azimuth
    FROM targets_in_force GROUP BY ALL),
modes AS (SELECT site_id, arg_max(tracker_mode, ts) AS last_mode FROM modes_in_force GROUP BY ALL)
SELECT site_id, coalesce(azimuth, 0) AS azimuth, coalesce(elevation, 0) AS elevation,
    target_elevation, target_azimuth, coalesce(last_mode, 'idle') AS tracker_mode, updated_at
FROM seen LEFT JOIN poses USING (site_id) LEFT JOIN aims USING (site_id)
    LEFT JOIN modes USING (site_id)
"""

UNIQUE_POLLS = "SELECT DISTINCT * FROM tracker_polls"

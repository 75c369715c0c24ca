"""DuckDB reference queries for the encoder jobs."""

from heliolog.plans.shared_sql import (
    ANGLES_CTE,
    COMMANDS_CTE,
    REPLIES_CTE,
    utc_date,
    wrap_angle_sql,
)

_LEVELS_CTE = """
levels AS (
    SELECT *, pin_level <> lag(pin_level)
        OVER (PARTITION BY site_id, axis, sensor ORDER BY ts, sample_id) AS is_edge
    FROM (SELECT DISTINCT * FROM pin_samples WHERE pin_level IS NOT NULL))"""

STABLE_EDGES = f"""
WITH {_LEVELS_CTE},
runs AS (
    SELECT *, count(*) FILTER (is_edge)
        OVER (PARTITION BY site_id, axis, sensor ORDER BY ts, sample_id) AS run
    FROM levels)
SELECT sample_id, site_id, axis, sensor, ts, pin_level FROM runs
QUALIFY row_number() OVER (PARTITION BY site_id, axis, sensor, run ORDER BY ts, sample_id) = 4
"""

PULSES_PER_TICK = f"""
WITH {_LEVELS_CTE}
SELECT site_id, axis, ts - to_microseconds(epoch_us(ts) % 100000) AS tick_start,
    count(*) AS samples, count(*) FILTER (is_edge) AS pulses
FROM levels GROUP BY ALL
"""

AXIS_ANGLES = f"""
WITH {ANGLES_CTE}
SELECT tick_id, site_id, axis, ts, net_pulses, angle FROM tick_angles
"""

CALIBRATION_DRIFT = f"""
WITH {ANGLES_CTE},
totals AS (
    SELECT site_id, axis, calibrations + 1 AS calibrations, sum(pulses)::BIGINT AS travelled,
        min(ts) FILTER (set_angle IS NOT NULL) AS previous_ts
    FROM tick_angles GROUP BY site_id, axis, tick_angles.calibrations),
calibrated AS (
    SELECT *, lag(angle) OVER (PARTITION BY site_id, axis ORDER BY ts, tick_id) AS angle_before
    FROM tick_angles QUALIFY set_angle IS NOT NULL)
SELECT tick_id, site_id, axis, ts, set_angle, angle_before,
    {wrap_angle_sql("set_angle - angle_before + 180")} - 180 AS correction,
    coalesce(travelled, 0) AS travelled_pulses, previous_ts
FROM calibrated LEFT JOIN totals USING (site_id, axis, calibrations)
"""

TARGETS_AS_OF_TICKS = f"""
WITH {COMMANDS_CTE}
SELECT tick_id, p.site_id, p.ts, axis, t.ts AS target_ts, elevation AS target_elevation,
    azimuth AS target_azimuth
FROM (SELECT DISTINCT * FROM pulse_ticks) p
ASOF LEFT JOIN targets_in_force t ON t.site_id = p.site_id AND p.ts >= t.ts
"""

ENCODER_VS_REPORTED_ANGLES = f"""
WITH {ANGLES_CTE}, {REPLIES_CTE},
reported AS (
    SELECT site_id, ts, unnest(['elevation', 'azimuth']) AS axis, unnest(angles[1:2]) AS angle
    FROM sound_frames),
rebuilt AS (
    SELECT site_id, axis, ts, arg_max(angle, tick_id) AS angle FROM tick_angles GROUP BY ALL),
gaps AS (
    SELECT r.site_id, r.ts, r.axis, abs(r.angle - e.angle) % 360 AS turn,
        least(turn, 360 - turn) AS gap
    FROM reported r ASOF JOIN rebuilt e
        ON e.site_id = r.site_id AND e.axis = r.axis AND r.ts >= e.ts)
SELECT site_id, {utc_date("ts")} AS utc_date, axis, count(*) AS compared,
    count(*) FILTER (gap > 0.1) AS mismatched, max(gap) AS max_gap
FROM gaps GROUP BY ALL
"""

JOG_RUNS = f"""
WITH {ANGLES_CTE}, {COMMANDS_CTE},
runs AS (
    SELECT command_id, site_id, if(letter IN ('b', 'c'), 'azimuth', 'elevation') AS axis,
        (letter IN ('b', 'd'))::INT AS direction, ts AS started_at,
        lead(ts) OVER (PARTITION BY site_id ORDER BY ts, command_id) AS ended_at
    FROM mode_commands QUALIFY letter IN ('b', 'c', 'd', 'e'))
SELECT r.*, count(tick_id) AS ticks, coalesce(sum(pulses), 0)::BIGINT AS pulses,
    last(angle ORDER BY ts, tick_id) AS end_angle
FROM runs r LEFT JOIN tick_angles t
    ON t.site_id = r.site_id AND t.axis = r.axis
    AND ts >= started_at AND ts < coalesce(ended_at, 'infinity')
GROUP BY ALL
"""

MANEUVER_PHASES = f"""
WITH {ANGLES_CTE}, {COMMANDS_CTE},
poses AS (
    SELECT tick_id, site_id, ts,
        coalesce(last(if(axis = 'azimuth', angle, NULL) IGNORE NULLS) OVER site, 0) AS azimuth,
        coalesce(last(if(axis = 'elevation', angle, NULL) IGNORE NULLS) OVER site, 0) AS elevation
    FROM tick_angles WINDOW site AS (PARTITION BY site_id ORDER BY ts, tick_id)),
maneuvers AS (
    SELECT tick_id, p.site_id, p.ts, command_id, tracker_mode AS maneuver, azimuth, elevation,
        bool_or(abs(if(letter = 's', azimuth - 180, elevation)) <= 0.1)
            OVER (PARTITION BY command_id ORDER BY p.ts, tick_id) AS first_met,
        abs(if(letter = 's', elevation - 270, azimuth - 180)) <= 0.1 AS on_second_goal
    FROM poses p ASOF JOIN modes_in_force c ON c.site_id = p.site_id AND p.ts >= c.ts
    WHERE letter IN ('s', 'w'))
SELECT * EXCLUDE (first_met, on_second_goal),
    CASE WHEN NOT first_met THEN 'first_axis'
        WHEN bool_or(first_met AND on_second_goal)
            OVER (PARTITION BY command_id ORDER BY ts, tick_id) THEN 'done'
        ELSE 'second_axis' END AS phase
FROM maneuvers
"""

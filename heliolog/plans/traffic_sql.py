"""DuckDB SQL queries that define the expected output of the tracker traffic jobs."""

from heliolog.plans.shared_sql import (
    COMMANDS_CTE,
    REPLIES_CTE,
    ZONES_CTE,
    elapsed_seconds_sql,
    local_time_sql,
    number,
    utc_date,
)

_TYPED_COMMAND_COLUMNS = """command_id, site_id, ts, class_no,
    CASE WHEN class_no IS NULL THEN defect
        ELSE coalesce(
            ['target', 'menu', 'set_azimuth', 'set_elevation', 'heartbeat'][class_no + 1], 'debug')
    END AS kind,
    letter,
    CASE WHEN class_no IN (0, 3) THEN first_number END AS elevation,
    CASE class_no WHEN 0 THEN second_number WHEN 2 THEN first_number END AS azimuth"""

TEXT_COMMANDS = f"""
WITH {COMMANDS_CTE}
SELECT {_TYPED_COMMAND_COLUMNS}, len(args) > 2 AS too_many_tokens FROM commands WHERE wire_text IS NOT NULL
"""

SERIAL_COMMANDS = f"""
WITH {COMMANDS_CTE}
SELECT {_TYPED_COMMAND_COLUMNS} FROM commands WHERE wire_text IS NULL AND wire_bytes IS NOT NULL
"""

CALIBRATION_VALIDATION = f"""
WITH {COMMANDS_CTE}
SELECT command_id, site_id, ts, if(class_no = 2, 'azimuth', 'elevation') AS axis,
    args[1] AS entered, first_number AS angle,
    CASE WHEN angle IS NULL THEN 'not_a_number' WHEN angle BETWEEN 0 AND 360 THEN 'ok'
        ELSE 'out_of_range' END AS verdict
FROM commands WHERE class_no IN (2, 3)
"""

CLAMPED_TARGETS = f"""
WITH {COMMANDS_CTE}
SELECT command_id, site_id, ts, first_number AS sent_elevation,
    if(first_number > 86.5, 86.5, first_number) AS elevation, second_number AS azimuth,
    (first_number > 86.5) IS TRUE AS capped
FROM commands WHERE class_no = 0
"""

LOCAL_CLOCKS = f"""
WITH {ZONES_CTE}
SELECT command_id, site_id, {local_time_sql("ts")} AS wall_time,
    strftime(wall_time, '%Y-%m-%dT%H:%M:%S') AS iso_text, dayofyear(wall_time)::INT AS day_of_year,
    hour(wall_time)::INT AS clock_hour, minute(wall_time)::INT AS clock_minute,
    second(wall_time)::INT AS clock_second,
    round_even({elapsed_seconds_sql("ts", "ts AT TIME ZONE zone")} / 3600, 0)::INT AS utc_offset_hours
FROM (SELECT DISTINCT * FROM tracker_commands) LEFT JOIN zones USING (site_id)
"""

POLL_OUTCOMES = f"""
WITH outcomes AS (
    SELECT poll_id, site_id, ts, 'tracker' AS poll_source,
        CASE WHEN reply IS NULL THEN 'failed' WHEN reply IN ('no_data', '') THEN 'idle'
            ELSE 'useful' END AS outcome
    FROM tracker_polls
    UNION
    SELECT response_id, site_id, ts, 'meter', if(http_status = 200, 'useful', 'failed')
    FROM meter_responses)
SELECT site_id, poll_source, {utc_date("ts")} AS utc_date, count(*) AS polls,
    count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'idle') AS idle,
    count(*) FILTER (outcome = 'useful') AS useful
FROM outcomes GROUP BY ALL
"""

POSITION_FRAMES = f"""
WITH {REPLIES_CTE}
SELECT poll_id, frame_no, site_id, ts, count(*) OVER (PARTITION BY poll_id)::INT AS frames_in_reply,
    angles[1] AS elevation, angles[2] AS azimuth, angles[3] AS yaw,
    angles[4] AS target_elevation, angles[5] AS target_azimuth,
    frame_no = 1 OR (frame_no = 2 AND frames_in_reply = 2) AS legacy_kept
FROM frames
"""

MESSAGE_EVENTS = rf"""
WITH {REPLIES_CTE},
reports AS (
    SELECT *,
        regexp_extract(
            message, '^pulses:[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*output degrees:(.*)$', ['n', 'angle']
        ) AS report,
        try_cast(report['n'] AS BIGINT) AS n, {number("report['angle']")} AS angle,
        n IS NOT NULL AND angle IS NOT NULL AS is_report
    FROM messages)
SELECT poll_id, message_no, site_id, ts,
    CASE WHEN announced IS NOT NULL THEN 'mode' WHEN is_fault THEN 'fault'
        WHEN is_report THEN 'jog_report' WHEN contains(message, 'gyro:') THEN 'position'
        ELSE 'other' END AS event_kind,
    if(is_fault, message, announced) AS detail,
    if(is_report, n, NULL) AS pulses, if(is_report, angle, NULL) AS output_degrees
FROM reports
"""

_MODE_EVENTS_CTE = f"""{COMMANDS_CTE}, {REPLIES_CTE},
idling AS (SELECT DISTINCT site_id, ts FROM messages WHERE is_fault OR announced = 'idle'),
mode_events AS (
    SELECT site_id, ts, tracker_mode FROM modes_in_force ANTI JOIN idling USING (site_id, ts)
    UNION ALL SELECT *, 'idle' FROM idling)"""

MODE_INTERVALS = f"""
WITH {_MODE_EVENTS_CTE},
changes AS (
    SELECT * FROM mode_events
    QUALIFY tracker_mode IS DISTINCT FROM lag(tracker_mode) OVER (PARTITION BY site_id ORDER BY ts))
SELECT site_id, ts AS started_at, tracker_mode,
    lead(ts) OVER (PARTITION BY site_id ORDER BY ts) AS ended_at,
    {elapsed_seconds_sql("started_at", "ended_at")} AS duration_s
FROM changes
"""

TIME_PER_MODE = f"""
WITH {_MODE_EVENTS_CTE},
spans AS (
    SELECT site_id, tracker_mode, ts AT TIME ZONE 'UTC' AS since,
        lead(ts AT TIME ZONE 'UTC') OVER (PARTITION BY site_id ORDER BY ts) AS till
    FROM mode_events),
days AS (
    SELECT *, unnest(range(date_trunc('day', since), till, INTERVAL 1 DAY)) AS midnight FROM spans)
SELECT site_id, midnight::DATE AS utc_date, tracker_mode,
    sum({elapsed_seconds_sql("greatest(since, midnight)", "least(till, midnight + INTERVAL 1 DAY)")})
        AS duration_s
FROM days GROUP BY ALL
"""

ACKNOWLEDGEMENTS = f"""
WITH {COMMANDS_CTE}, {REPLIES_CTE}
SELECT command_id, c.site_id, c.ts, tracker_mode, poll_id, m.ts AS answered_at,
    {elapsed_seconds_sql("c.ts", "m.ts")} AS delay_s
FROM mode_commands c LEFT JOIN messages m
    ON m.site_id = c.site_id AND announced = tracker_mode
    AND m.ts BETWEEN c.ts AND c.ts + INTERVAL 25 SECOND
QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY m.ts, poll_id) = 1
"""

HEARTBEAT_GAPS = f"""
WITH {COMMANDS_CTE}
SELECT site_id, ts AS last_beat, ts + timeout AS failed_at,
    lead(ts) OVER (PARTITION BY site_id ORDER BY ts) AS resumed_at
FROM beats QUALIFY coalesce(resumed_at, (SELECT max(ts) FROM tracker_commands)) > failed_at
"""

FAULT_CONTEXT = f"""
WITH {COMMANDS_CTE}, {REPLIES_CTE},
last_frames AS (
    SELECT * FROM sound_frames
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY poll_id DESC, frame_no DESC) = 1)
SELECT m.poll_id, message_no, m.site_id, m.ts, message AS fault, tracker_mode AS commanded_mode,
    b.ts AS last_beat, f.ts AS frame_ts, angles[1] AS elevation, angles[2] AS azimuth,
    nullif(angles[4], -999) AS target_elevation, nullif(angles[5], -999) AS target_azimuth
FROM (SELECT * FROM messages WHERE is_fault) m
ASOF LEFT JOIN modes_in_force c ON c.site_id = m.site_id AND m.ts >= c.ts
ASOF LEFT JOIN beats b ON b.site_id = m.site_id AND m.ts >= b.ts
ASOF LEFT JOIN last_frames f ON f.site_id = m.site_id AND m.ts >= f.ts
"""

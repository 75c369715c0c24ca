"""Shared SQL fragments for the DuckDB reference queries that define the expected job output.

Each `*_sql` module reimplements the jobs of its sibling module in straightforward SQL, without
optimizing for scale. The tests compare the two results. Each table is registered as a view with
the same name.
"""


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9))"


def number(text: str) -> str:
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    value = f"try_cast({trim_sql(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def utc_date(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')::DATE"


def local_time_sql(ts: str) -> str:
    return f"date_trunc('second', {ts} AT TIME ZONE zone)"


def elapsed_seconds_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def wrap_angle_sql(angle: str) -> str:
    return (
        f"(({angle}) % 360 + CASE WHEN ({angle}) % 360 < 0 THEN 360 ELSE 0 END) % 360"
    )


def deduplicate_sql(table: str, condition: str = "true") -> str:
    return f"""(
    SELECT * FROM {table} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY site_id, wall_time ORDER BY row_id) = 1)"""


def _split_tokens_sql(text: str, separator: str) -> str:
    tokens = f"regexp_split_to_array({text}, '{separator}')"
    return f"list_filter(list_transform({tokens}, lambda p: {trim_sql('p')}), lambda p: p <> '')"


ZONES_CTE = """
zones AS MATERIALIZED (
    SELECT site_id, time_zone AS zone FROM sites
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()))"""

COMMANDS_CTE = f"""
captures AS (
    SELECT *, nullif(regexp_extract(hex(wire_bytes), '^(?:..)*?(61626162.*)', 1), '') AS marked,
        try_cast('0x' || marked[9:10] AS INT) AS class_byte,
        try_cast('0x' || marked[11:12] AS INT) AS length_byte,
        CASE WHEN marked IS NULL THEN 'no_marker'
            WHEN class_byte > 5 THEN 'bad_class'
            WHEN length_byte IS NULL OR length(marked) < 12 + 2 * length_byte THEN 'truncated'
        END AS defect
    FROM (SELECT DISTINCT * FROM tracker_commands WHERE wire_text IS NULL)),
classed AS (
    SELECT command_id, site_id, ts, wire_text, wire_bytes, defect,
        CASE WHEN defect IS NULL THEN class_byte END AS class_no,
        {_split_tokens_sql("decode(unhex(marked[13:12 + 2 * length_byte]), 'ignore')", ",")} AS args
    FROM captures
    UNION ALL
    SELECT command_id, site_id, ts, wire_text, wire_bytes, 'invalid',
        CASE WHEN regexp_full_match(tokens[1], '[0-9]{{1,9}}') THEN tokens[1]::INT END, tokens[2:]
    FROM (
        SELECT DISTINCT *, {_split_tokens_sql("wire_text", ",")} AS tokens
        FROM tracker_commands WHERE wire_text IS NOT NULL)),
commands AS (
    SELECT *, CASE WHEN class_no = 1 THEN substring(args[1], 1, 1) END AS letter,
        {number("args[1]")} AS first_number, {number("args[2]")} AS second_number
    FROM classed),
mode_commands AS (
    SELECT command_id, site_id, ts, letter,
        CASE WHEN letter = 't' THEN 'track' WHEN letter = 's' THEN 'stow'
            WHEN letter = 'w' THEN 'wake' WHEN letter IN ('m', 'z') THEN 'idle' ELSE 'jog'
        END AS tracker_mode
    FROM commands WHERE letter IN ('t', 's', 'w', 'm', 'z', 'a', 'b', 'c', 'd', 'e')),
modes_in_force AS (
    SELECT * FROM mode_commands
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY command_id DESC) = 1),
targets_in_force AS (
    SELECT site_id, ts, least(first_number, 86.5) AS elevation, second_number AS azimuth
    FROM commands WHERE class_no = 0 AND first_number IS NOT NULL AND second_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY command_id DESC) = 1),
beats AS (
    SELECT DISTINCT site_id, ts, to_seconds(if(link_type = 'serial', 45, 25)) AS timeout
    FROM commands LEFT JOIN sites USING (site_id) WHERE class_no = 4)"""

REPLIES_CTE = rf"""
messages AS (
    SELECT *, message IN ('track timeout', 'motor timeout', 'HB failure') AS is_fault,
        CASE WHEN message IN ('mm', 'main menu') THEN 'idle'
            WHEN message IN ('st t', 'starting tracking') THEN 'track'
            WHEN message IN ('st s p', 'starting store program') THEN 'stow'
            WHEN message IN ('st w p', 'starting waking program') THEN 'wake'
            WHEN message IN ('HB_f', 'motor test') THEN 'jog'
        END AS announced
    FROM (
        SELECT poll_id, site_id, ts, unnest(pieces) AS message,
            generate_subscripts(pieces, 1)::INT AS message_no
        FROM (
            SELECT DISTINCT *, {_split_tokens_sql("reply", r"[\r\n]")} AS pieces
            FROM tracker_polls WHERE reply <> 'no_data'))),
frames AS (
    SELECT poll_id, site_id, ts, frame,
        row_number() OVER (PARTITION BY poll_id ORDER BY message_no, place)::INT AS frame_no,
        list_transform(string_split(frame, ','), lambda cell: {number("cell")}) AS cells,
        CASE WHEN len(cells) = 5 AND list_count(cells) = 5 THEN cells END AS angles
    FROM (
        SELECT *, unnest(texts) AS frame, generate_subscripts(texts, 1) AS place
        FROM (SELECT *, string_split(message, 'gyro:')[2:] AS texts FROM messages))),
sound_frames AS (SELECT * FROM frames WHERE angles IS NOT NULL)"""

ANGLES_CTE = f"""
stretches AS (
    SELECT *,
        count(set_angle) OVER (PARTITION BY site_id, axis ORDER BY ts, tick_id) AS calibrations
    FROM (SELECT DISTINCT * FROM pulse_ticks)),
counts AS (
    SELECT *, coalesce(first(set_angle) OVER stretch, 0) AS origin,
        coalesce(
            sum(CASE WHEN direction = 1 THEN pulses WHEN direction <> 1 THEN -pulses END)
            OVER stretch, 0)::BIGINT AS net_pulses
    FROM stretches
    WINDOW stretch AS (PARTITION BY site_id, axis, calibrations ORDER BY ts, tick_id)),
tick_angles AS (
    SELECT *, {wrap_angle_sql("origin + net_pulses / 792.22::DOUBLE")} AS angle FROM counts)"""

METER_ENTRIES_CTE = """
listed_entries AS (
    SELECT response_id, site_id, unnest(entries) AS entry,
        generate_subscripts(entries, 1)::INT AS meter_no
    FROM (
        SELECT DISTINCT response_id, site_id,
            json_extract(if(json_valid(response_body), response_body, NULL), '$.meter_readings[*]')
            AS entries
        FROM meter_responses WHERE http_status = 200)),
entries AS (
    SELECT response_id, meter_no, site_id, reading, to_timestamp(epoch_s) AS read_at
    FROM (
        SELECT *, try_cast(entry ->> 'value' AS BIGINT) AS reading,
            try_cast(entry ->> 'read_at' AS BIGINT) AS epoch_s
        FROM listed_entries
        WHERE json_type(entry, '$.value') LIKE '%BIGINT'
            AND json_type(entry, '$.read_at') LIKE '%BIGINT')
    WHERE reading IS NOT NULL AND epoch_s >= 0 AND epoch_s < epoch(DATE '2100-01-01'))"""

METER_READINGS = deduplicate_sql("stored_meter", "power_produced IS NOT NULL")
IRRADIANCE_READINGS = deduplicate_sql("stored_irradiance", "irradiance IS NOT NULL")
DISH_SAMPLES = deduplicate_sql("stored_dish")

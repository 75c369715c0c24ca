"""Test the file-based jobs against a line-by-line reference implementation in plain Python."""

from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import pytest

from heliolog.plans import files, loads, streams
from tests import plain_logs as plain
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import parametrize_job

LOGGERS = {n: f"thermocouples_{n}" for n in (1, 2, 3)}


def logs(dataset, table):
    return [file for file in dataset.files if plain.get_table_name(file) == table]


def get_stored_keys(dataset, table):
    if table in LOGGERS.values():
        return set()
    return set(
        collect_rows(
            dataset.sql(f"SELECT site_id, wall_time FROM {plain.TABLES[table].name}")
        )
    )


def get_expected_outcomes(dataset, table, selected_logs=None):
    lines = [
        line
        for log in selected_logs or logs(dataset, table)
        for line in plain.parse_data_lines(log)
    ]
    return plain.assign_outcomes(lines, get_stored_keys(dataset, table))


def appended(lines):
    return [line for line in lines if line.outcome == "appended"]


def assert_job_returns(dataset, job, expected, *columns):
    expected = list(expected)
    assert expected
    assert_same_rows(collect_rows(dataset.result(job), *columns), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_engine, "engine"),
        (loads.load_weather, "weather"),
        (loads.load_irradiance, "irradiance"),
        (loads.load_dish_status, "dish_status"),
    ],
)
def test_load_appends_first_valid_line_per_new_key(dataset, job, table):
    assert_job_returns(
        dataset,
        job,
        (line.row for line in appended(get_expected_outcomes(dataset, table))),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (files.read_engine_log, "engine"),
        (files.read_weather_export, "weather"),
        (files.read_irradiance_log, "irradiance"),
        (files.read_dish_log, "dish_status"),
    ],
)
def test_reader_parses_all_data_lines_into_typed_rows(dataset, job, table):
    columns = ("site_id", "wall_time", *plain.TABLES[table].measurements.names)
    rows = collect_rows(dataset.result(job), "file_id", "line_no", *columns, "defect")
    expected = [
        (*line.place, *line.row, line.valid)
        for line in get_expected_outcomes(dataset, table)
    ]
    assert_same_rows(((*row[:-1], row[-1] is None) for row in rows), expected)


@parametrize_job(files.read_thermocouple_log)
def test_thermocouple_reader_returns_one_row_per_channel(dataset, job):
    expected = (
        (
            line.site_id,
            logger,
            line.wall_time,
            *line.place,
            line.valid,
            channel,
            celsius,
        )
        for logger, table in LOGGERS.items()
        for line in get_expected_outcomes(dataset, table)
        for channel, celsius in line.values.items()
    )
    rows = (
        (*row[:5], row[5] is None, *row[6:])
        for row in collect_rows(dataset.result(job))
    )
    assert_same_rows(rows, expected)


@parametrize_job(loads.load_thermocouples)
def test_loads_each_logger_into_separate_table(dataset, job):
    expected = (
        (line.site_id, logger, line.wall_time, channel, celsius)
        for logger, table in LOGGERS.items()
        for line in appended(get_expected_outcomes(dataset, table))
        for channel, celsius in line.values.items()
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(loads.load_all_feeds)
def test_load_summary_counts_all_lines_by_outcome(dataset, job):
    expected = []
    for table in plain.TABLES:
        outcomes = Counter(
            (line.site_id, line.outcome)
            for line in get_expected_outcomes(dataset, table)
        )
        for site_id, n_files in Counter(
            log["site_id"] for log in logs(dataset, table)
        ).items():
            counts = [
                outcomes[site_id, outcome]
                for outcome in ("invalid", "repeated", "already_stored", "appended")
            ]
            expected.append((site_id, table, n_files, sum(counts), *counts))
    assert_job_returns(dataset, job, expected)


@parametrize_job(loads.load_latest_files)
def test_loads_only_current_log(dataset, job):
    def select_current_log(table, candidates):
        if table == "weather":
            return max(
                candidates, key=lambda log: (log["modified_at"], log["file_name"])
            )
        if table not in LOGGERS.values():
            return max(candidates, key=lambda log: log["file_name"])
        site_files = [
            file
            for file in dataset.files
            if file["site_id"] == candidates[0]["site_id"]
        ]
        batch_folder = min(
            file["folder"]
            for file in site_files
            if file["folder"].startswith("thermocouple/")
        )
        batch_logs = (log for log in candidates if log["folder"] == batch_folder)
        return min(batch_logs, key=lambda log: log["file_name"], default=None)

    expected = []
    for table in plain.TABLES:
        for site_id in {log["site_id"] for log in logs(dataset, table)}:
            candidates = [
                log for log in logs(dataset, table) if log["site_id"] == site_id
            ]
            if log := select_current_log(table, candidates):
                times = [
                    line.wall_time
                    for line in appended(get_expected_outcomes(dataset, table, [log]))
                ]
                time_range = min(times, default=None), max(times, default=None)
                n_skipped = len(candidates) - 1
                expected.append(
                    (site_id, table, log["file_id"], len(times), *time_range, n_skipped)
                )
    assert_job_returns(dataset, job, expected)


@parametrize_job(loads.recover_dish_from_sessions)
def test_backfills_dish_table_from_session_frames(dataset, job):
    frames = [
        line
        for log in logs(dataset, "session")
        for line in plain.parse_session_positions(log)
    ]
    new_lines = appended(
        plain.assign_outcomes(frames, get_stored_keys(dataset, "dish_status"))
    )
    assert_job_returns(dataset, job, ((*line.row, *line.place) for line in new_lines))


@parametrize_job(streams.stream_ingest_files)
def test_streaming_dish_ingest_matches_batch_load(dataset, job):
    new_lines = appended(get_expected_outcomes(dataset, "dish_status"))
    assert_job_returns(dataset, job, ((*line.row, *line.place) for line in new_lines))


@parametrize_job(streams.stream_dedup_weather)
def test_weather_stream_deduplicates_by_key(dataset, job):
    lines = [
        line for log in logs(dataset, "weather") for line in plain.parse_data_lines(log)
    ]
    lines = [replace(line, valid=line.wall_time is not None) for line in lines]
    output_columns = ("outdoor_temperature", "wind_speed", "light_intensity")
    expected = (
        (*line.key, *line.place, *map(line.values.get, output_columns))
        for line in appended(plain.assign_outcomes(lines, set()))
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.read_log_lines)
def test_lines_are_numbered_in_file_order(dataset, job):
    expected = (
        (file["file_id"], line_no, file["site_id"], text)
        for file in dataset.files
        if file["folder"] in ("dish", "session")
        for line_no, text in enumerate(plain.read_lines(file), start=1)
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.parse_session_log)
def test_forward_fills_timestamps_to_session_messages(dataset, job):
    expected = (
        (log["file_id"], line_no, log["site_id"], wall_time, plain.trim(text))
        for log in logs(dataset, "session")
        for line_no, wall_time, text in plain.parse_session_messages(log)
        if "Measured\t" not in text and not text.startswith("Pitch,")
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.normalize_headers)
def test_normalizes_headers_and_counts_collisions(dataset, job):
    file_counts = Counter()
    collision_counts = Counter()
    known_columns = defaultdict(lambda: {"wall_time"})
    for table in ("engine", "weather", *LOGGERS.values()):
        feed = "thermocouple" if table in LOGGERS.values() else table
        known_columns[feed].update(plain.TABLES[table].measurements.names)
        for headers in map(plain.headers_of, logs(dataset, table)):
            name_counts = Counter(name for _, name in headers)
            file_counts.update((feed, *header) for header in set(headers))
            collision_counts.update(
                (feed, text, name)
                for text, name in set(headers)
                if name_counts[name] > 1
            )
    expected = (
        (*key, key[2] in known_columns[key[0]], n, collision_counts[key])
        for key, n in file_counts.items()
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.check_engine_constraints)
def test_reports_all_constraint_violations(dataset, job):
    stored_keys = get_stored_keys(dataset, "engine")
    expected = []
    for line in get_expected_outcomes(dataset, "engine"):
        fields = {**line.values, "wall_time": line.wall_time, "comments": ""}
        violations = {
            "not_null": ",".join(
                sorted(name for name, value in fields.items() if value is None)
            ),
            "too_long": ",".join(plain.find_overlong_columns(line.values)),
            "repeated_key": line.outcome == "repeated",
            "stored_key": line.valid and line.key in stored_keys,
        }
        for rule, detail in (
            {"bad_header": True} if line.refused else violations
        ).items():
            if detail:
                columns = None if detail is True else detail
                expected.append((*line.place, rule, line.site_id, columns))
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.redelivery_conflicts)
def test_reports_redelivered_values_that_conflict_with_stored_rows(dataset, job):
    rows = collect_rows(
        dataset.sql("SELECT * FROM stored_irradiance ORDER BY row_id DESC")
    )
    stored_by_key = {
        (site_id, time): (value, row_id) for row_id, site_id, time, value in rows
    }
    expected = (
        (*line.place, *line.row, *stored_by_key[line.key])
        for line in get_expected_outcomes(dataset, "irradiance")
        if line.valid
        and line.key in stored_by_key
        and stored_by_key[line.key][0] != line.values["irradiance"]
    )
    assert_job_returns(dataset, job, expected)


@parametrize_job(files.thermocouple_spread)
def test_thermocouple_spread_aggregates_all_loggers(dataset, job):
    readings_by_minute = defaultdict(list)
    for table in LOGGERS.values():
        for line in appended(get_expected_outcomes(dataset, table)):
            readings = [
                reading for reading in line.values.items() if reading[1] is not None
            ]
            readings_by_minute[
                line.site_id, line.wall_time.replace(second=0)
            ] += readings

    def summarize(readings):
        channels, values = zip(*readings, strict=True)
        low, high = min(values), max(values)
        hottest_channel = min(channel for channel, value in readings if value == high)
        return (
            len(values),
            len(set(channels)),
            low,
            high,
            fmean(values),
            high - low,
            hottest_channel,
        )

    assert_job_returns(
        dataset,
        job,
        (
            (*key, *summarize(group))
            for key, group in readings_by_minute.items()
            if group
        ),
    )

"""Test streaming behaviour across micro-batches: timeouts, late data, duplicates and retries."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from heliolog import schemas
from heliolog.sinks.parquet import read_if_present
from heliolog.streaming import trackers, windows
from heliolog.streaming.counters import COUNTER_CHANGES
from heliolog.streaming.replay import run_available_now, create_table_source
from tests.compare import assert_same_rows
from tests.test_recurring_jobs import reference_live_positions


def timestamp_at(offset_s):
    return datetime(2024, 6, 3, tzinfo=UTC) + timedelta(seconds=offset_s)


class Inbox:
    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.recording = create_table_source(spark.createDataFrame([], schema))
        self.stream = self.recording.stream

    def send(self, *rows):
        self.recording.deliver(self.spark.createDataFrame(list(rows), self.schema))


@pytest.fixture
def emitted(spark, tmp_path):
    def run(stream):
        path = str(tmp_path / "output")
        writer = stream.writeStream.options(
            path=path, checkpointLocation=f"{path}-progress"
        )
        run_available_now(spark, writer)
        return read_if_present(spark, path, stream.schema)

    return run


def test_heartbeat_alert_fires_only_after_clock_stream_passes_timeout(spark, emitted):
    commands = Inbox(spark, schemas.TRACKER_COMMANDS.schema)
    clock = Inbox(spark, "ts timestamp")
    sites_df = spark.createDataFrame([], schemas.SITES.schema)
    alerts_df = windows.detect_heartbeat_timeouts(
        commands.stream, sites_df, "0 seconds", clock.stream
    )

    commands.send((1, 7, timestamp_at(0), "4,q", None))
    clock.send((timestamp_at(25),))
    assert_same_rows(emitted(alerts_df), [])

    commands.send((2, 7, timestamp_at(25), "4,q", None))
    clock.send((timestamp_at(51),))
    assert_same_rows(
        emitted(alerts_df), [(7, timestamp_at(50), timestamp_at(0), timestamp_at(25))]
    )


def test_duplicates_are_dropped_across_restarts(spark, emitted):
    source = Inbox(spark, "poll_id long, ts timestamp")
    deduplicated_df = windows.deduplicate_within_watermark(
        source.stream, ["poll_id"], "1 hour"
    )
    source.send((1, timestamp_at(0)), (1, timestamp_at(0)))
    emitted(deduplicated_df)
    source.send((1, timestamp_at(0)), (2, timestamp_at(0)))
    assert_same_rows(
        emitted(deduplicated_df), [(1, timestamp_at(0)), (2, timestamp_at(0))]
    )


def test_batch_retry_is_idempotent_after_output_is_written(spark, tmp_path):
    def make_reading(row_id, offset_s, value):
        return row_id, 7, timestamp_at(offset_s).replace(tzinfo=None), value, None

    def fail(*_):
        raise OSError("lost the cluster")

    source = Inbox(spark, schemas.METER.schema)
    path = str(tmp_path)
    source.send(make_reading(1, 10, 100), make_reading(2, 20, 130))
    with pytest.raises(StreamingQueryException):
        run_available_now(
            spark, replace(COUNTER_CHANGES, remember=fail).writer(source.stream, path)
        )
    run_available_now(spark, COUNTER_CHANGES.writer(source.stream, path))
    source.send(
        make_reading(3, 20, 999), make_reading(4, 40, None), make_reading(5, 30, 20)
    )
    run_available_now(spark, COUNTER_CHANGES.writer(source.stream, path))

    assert_same_rows(
        COUNTER_CHANGES.read_output(spark, path).select(
            "row_id", "change_wh", "is_late"
        ),
        [(1, None, False), (2, 30, False), (3, None, True), (5, -110, False)],
    )


def test_duplicate_ticks_and_stale_commands_in_later_batch_are_ignored(spark, tmp_path):
    ticks = Inbox(spark, schemas.PULSE_TICKS.schema)
    commands = Inbox(spark, schemas.TRACKER_COMMANDS.schema)
    events_df = trackers.merge_inputs(ticks.stream, commands.stream)
    writer = trackers.TRACKER_STATE.writer(events_df, str(tmp_path))
    initial_ticks = (1, 7, timestamp_at(1), "azimuth", 0, 1, 350.0), (
        2,
        7,
        timestamp_at(2),
        "azimuth",
        79_000,
        1,
        None,
    )

    ticks.send(*initial_ticks, (3, 8, timestamp_at(2), "elevation", 79_222, 0, None))
    commands.send(
        (1, 7, timestamp_at(2), "0,88,133", None), (2, 7, timestamp_at(2), "1,t", None)
    )
    run_available_now(spark, writer)
    ticks.send(*initial_ticks, (4, 7, timestamp_at(2), "azimuth", 222, 1, None))
    commands.send((3, 7, timestamp_at(1), "1,s", None))
    run_available_now(spark, writer)

    output_df = trackers.TRACKER_STATE.read_output(spark, str(tmp_path))
    assert_same_rows(output_df.select("batch", "site_id"), [(0, 7), (0, 8), (1, 7)])
    assert_same_rows(
        trackers.get_current_states(output_df),
        [
            (7, 90.0, 0.0, 86.5, 133.0, "track", timestamp_at(2)),
            (8, 0.0, 260.0, None, None, "idle", timestamp_at(2)),
        ],
    )


def test_late_ticks_and_calibrations_are_counted_once_and_flagged(spark, tmp_path):
    ticks = Inbox(spark, schemas.PULSE_TICKS.schema)
    commands = Inbox(spark, schemas.TRACKER_COMMANDS.schema)
    events_df = trackers.merge_inputs(ticks.stream, commands.stream)
    writer = trackers.TRACKER_STATE.writer(events_df, str(tmp_path))
    rng = random.Random(5)

    def make_tick(n):
        axis = rng.choice(("azimuth", "elevation"))
        calibration = rng.choice((None,) * 5 + (1.5,))
        ts = timestamp_at(n // 4 + rng.randint(-15, 15))
        return n, n % 3, ts, axis, rng.randint(1, 999), 1, calibration

    unordered_ticks = [make_tick(n) for n in range(300)]
    newer, older = (
        (n, 9, timestamp_at(-n), "azimuth", 79_222, 1, None) for n in (998, 999)
    )
    batches = (
        [*unordered_ticks[:100], newer],
        unordered_ticks[80:200],
        [*unordered_ticks[150:], older, newer],
    )
    for batch in batches:
        ticks.send(*batch)
        run_available_now(spark, writer)

    expected = list(reference_live_positions(row for batch in batches for row in batch))
    classified_df = trackers.read_classified_ticks(spark, str(tmp_path)).drop(
        "set_angle", "pulses", "batch"
    )
    assert_same_rows(classified_df, expected)
    assert {row[4] for row in expected} == {"on_time", "late", "superseded"}
    states_df = trackers.get_current_states(
        trackers.TRACKER_STATE.read_output(spark, str(tmp_path))
    )
    assert_same_rows(states_df.filter("site_id = 9").select("azimuth"), [(200.0,)])
    assert {folder.name for folder in (tmp_path / "state").iterdir()} == {
        "batch=1",
        "batch=2",
    }

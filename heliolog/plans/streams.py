"""Jobs that replay recorded tables through the streaming queries and return their output.

Each replay delivers its input in three batches, stopping and restarting the query between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.operators.partitioning import ensure_min_parallelism
from heliolog.plant.samples import with_row_ids
from heliolog.schemas import DISH_ANGLES, KEY, LOAD_NO
from heliolog.sinks.parquet import read_if_present
from heliolog.sources import feeds
from heliolog.streaming import trackers, windows
from heliolog.streaming.counters import COUNTER_CHANGES
from heliolog.streaming.ingest import ingest_files, ingest_polls
from heliolog.streaming.positions import LIVE_POSITION, to_signed_ticks
from heliolog.streaming.replay import (
    ReplaySource,
    create_clock_source,
    create_file_source,
    replay,
    create_table_source,
)
from heliolog.tracker.replies import extract_positions
from heliolog.warehouse import Warehouse
from heliolog.workspace import new_scratch_path

# A replay in event-time order has no late data, so it needs no watermark delay.
_ZERO_WATERMARK_DELAY = "0 seconds"


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dish logs as they arrive in watched folders and return the appended rows."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.import_table(data, schemas.DISH)
    appended_rows = _ingest_archive(data, feeds.DISH, warehouse).filter(
        F.isnotnull("file_id")
    )
    return appended_rows.select(*KEY, *DISH_ANGLES, "file_id", "line_no")


def stream_dedup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of overlapping weather exports by site and wall time."""
    data = Warehouse(spark, data_dir)
    weather = _ingest_archive(data, feeds.LENIENT_WEATHER, Warehouse.new(spark))
    return weather.select(
        *KEY,
        "file_id",
        "line_no",
        "outdoor_temperature",
        "wind_speed",
        "light_intensity"
    )


def stream_polls_to_dish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polled positions into the dish table and return the appended rows."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.import_table(data, schemas.DISH)
    polls = create_table_source(data.read(schemas.TRACKER_POLLS))
    writer = ingest_polls(
        polls.stream, data.read(schemas.SITES), warehouse, _create_checkpoint_dir(spark)
    )
    replay(writer, [polls], ["poll_id"])
    appended_rows = warehouse.table(schemas.DISH).read().filter(F.isnotnull(LOAD_NO))
    return appended_rows.select(*KEY, *DISH_ANGLES)


def stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream of poll replies into typed positions with a stateless query."""
    polls = create_table_source(Warehouse(spark, data_dir).read(schemas.TRACKER_POLLS))
    return _replay_into_table(extract_positions(polls.stream), polls, "poll_id")


def stream_unique_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls by `poll_id` within a one-hour watermark."""
    polls = create_table_source(Warehouse(spark, data_dir).read(schemas.TRACKER_POLLS))
    unique_polls = windows.deduplicate_within_watermark(
        polls.stream, ["poll_id"], "1 hour"
    )
    return _replay_into_table(unique_polls, polls, "ts")


def stream_heartbeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a host exceeds its heartbeat timeout."""
    data = Warehouse(spark, data_dir)
    commands = create_table_source(data.read(schemas.TRACKER_COMMANDS))
    sites = data.read(schemas.SITES)
    clock = create_clock_source(commands.rows)
    alerts = windows.detect_heartbeat_timeouts(
        commands.stream, sites, _ZERO_WATERMARK_DELAY, clock.stream
    )
    return _replay_into_table(alerts, commands, "ts", clock)


def stream_position_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the position stream to the latest position in each reporting period."""
    data = Warehouse(spark, data_dir)
    polls = create_table_source(data.read(schemas.TRACKER_POLLS))
    sites = data.read(schemas.SITES)
    clock = create_clock_source(polls.rows)
    samples = windows.sample_positions(
        polls.stream, sites, _ZERO_WATERMARK_DELAY, clock.stream
    )
    return _replay_into_table(samples, polls, "ts", clock)


def stream_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute meter deltas incrementally, flagging late-arriving readings."""
    stored_readings = Warehouse(spark, data_dir).read_loaded(schemas.METER)
    readings = create_table_source(with_row_ids(stored_readings).fillna(0, LOAD_NO))
    path = new_scratch_path(spark, "counter-changes")
    replay(
        COUNTER_CHANGES.writer(readings.stream, path), [readings], [LOAD_NO, "row_id"]
    )
    return COUNTER_CHANGES.read_output(spark, path).drop("batch")


def stream_live_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current axis angle for each incoming tick, flagging late and superseded ticks."""
    ticks = create_table_source(Warehouse(spark, data_dir).read(schemas.PULSE_TICKS))
    path = new_scratch_path(spark, "live-position")
    replay(
        LIVE_POSITION.writer(to_signed_ticks(ticks.stream), path), [ticks], ["tick_id"]
    )
    return LIVE_POSITION.read_output(spark, path).drop("set_angle", "pulses", "batch")


def stream_tracker_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each tracker's angles, target and mode, and return its final state."""
    data = Warehouse(spark, data_dir)
    path = new_scratch_path(spark, "tracker-state")
    ticks = create_table_source(data.read(schemas.PULSE_TICKS))
    commands = create_table_source(data.read(schemas.TRACKER_COMMANDS))
    events = trackers.merge_inputs(ticks.stream, commands.stream)
    replay(trackers.TRACKER_STATE.writer(events, path), [ticks, commands], ["ts"])
    return trackers.get_current_states(trackers.TRACKER_STATE.read_output(spark, path))


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")


def _ingest_archive(
    data: Warehouse, feed: feeds.Feed, warehouse: Warehouse
) -> DataFrame:
    archived_files = data.read(schemas.DROP_FILES).filter(feed.logs.matches())
    logs = create_file_source(ensure_min_parallelism(archived_files, "file_id"))
    writer = ingest_files(
        logs.stream, feed, warehouse, _create_checkpoint_dir(data.spark)
    )
    replay(writer, [logs], ["modified_at", "file_id"])
    return warehouse.table(feed.table).read()


def _replay_into_table(
    results: DataFrame,
    source: ReplaySource,
    order: str,
    clock: ReplaySource | None = None,
) -> DataFrame:
    spark = results.sparkSession
    path = new_scratch_path(spark, "stream-output")
    writer = results.writeStream.options(
        path=path, checkpointLocation=_create_checkpoint_dir(spark)
    )
    replay(writer.format("parquet"), [source], [order], clock)
    return read_if_present(spark, path, results.schema)

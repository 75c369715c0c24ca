"""Jobs that load archived files and meter responses into a new warehouse.

The `drop_files` archive is restored to drop folders, and the warehouse is initialized with a copy
of the stored tables. Rejected lines are written to the warehouse's `rejected_lines` table. Loading
is implemented in `heliolog.loads`, which also handles live drop folders and is idempotent:
rerunning it on the same warehouse appends nothing.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.loads import meter
from heliolog.loads.files import (
    Load,
    account_for_lines,
    load_current_logs,
    load_logs,
    recover_refused_logs,
    unread_logs,
)
from heliolog.loads.plant_run import run_plant_pipeline
from heliolog.operators.keyed import union_all
from heliolog.operators.partitioning import deliveries, ensure_min_parallelism
from heliolog.plant.thermocouples import unpivot_channels
from heliolog.session import run_concurrently
from heliolog.sinks.parquet import next_load_no
from heliolog.sinks.reports import read_report
from heliolog.sources import feeds
from heliolog.sources.drop_folders import restore_files
from heliolog.sources.sessions import DISH_FROM_SESSIONS
from heliolog.warehouse import Warehouse
from heliolog.workspace import new_scratch_path

NEW_SENSORS = {"engine": "oil_pressure_bar", "weather": "soil_moisture_ch1"}


def load_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the engine logs, rejecting lines that violate the table's constraints."""
    return _load_appended_rows(spark, data_dir, feeds.ENGINE)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the overlapping weather exports, deduplicating by site and wall time."""
    return _load_appended_rows(spark, data_dir, feeds.WEATHER)


def load_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the irradiance logs, which use mixed date and time formats."""
    return _load_appended_rows(spark, data_dir, feeds.IRRADIANCE)


def load_dish_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dish logs, rejecting malformed lines and dropping the yaw column."""
    return _load_appended_rows(spark, data_dir, feeds.DISH)


def load_thermocouples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one table per thermocouple logger and return all three unpivoted by channel."""
    logger_feeds = list(feeds.THERMOCOUPLES.values())
    warehouse, _, _ = _restore_and_load(spark, data_dir, logger_feeds)
    return unpivot_channels(
        {n: warehouse.read(table) for n, table in schemas.THERMOCOUPLES.items()}
    )


def recover_dish_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dish table with position frames found only in the session logs."""
    return _load_feed(spark, data_dir, DISH_FROM_SESSIONS).appended


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven file-based tables and return an audit covering every data line."""
    _, _, loads = _restore_and_load(spark, data_dir, feeds.ALL_FEEDS)
    return account_for_lines(loads)


def load_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the current log per site and table, and report how many logs remain unread."""
    warehouse, root, _ = _restore_fixtures(spark, data_dir, feeds.ALL_FEEDS)
    return load_current_logs(warehouse, root)


def load_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved meter responses, computing each new reading's delta from the previous one."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    warehouse.import_table(data, schemas.METER)
    responses = data.read(schemas.METER_RESPONSES)
    sites = data.read(schemas.SITES)
    return meter.load_responses(warehouse, responses, sites)


def merge_late_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late readings into the meter history and recompute the subsequent deltas."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    meter.initialize_history(warehouse, data.read(schemas.METER))
    responses = data.read(schemas.METER_RESPONSES)
    sites = data.read(schemas.SITES)
    return meter.merge_responses(warehouse, responses, sites)


def load_and_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Load logs and meter responses in three batches, updating the daily report after each."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    root = new_scratch_path(spark, "drop-folders")
    report_dir = report_dir or new_scratch_path(spark, "report")
    stored_tables = (
        schemas.ENGINE,
        schemas.WEATHER,
        schemas.IRRADIANCE,
        schemas.DISH,
        schemas.METER,
    )
    file_batches, response_batches, *_ = run_concurrently(
        spark,
        partial(deliveries, data.read(schemas.DROP_FILES), ["modified_at", "file_id"]),
        partial(deliveries, data.read(schemas.METER_RESPONSES), ["response_id"]),
        *(partial(warehouse.import_table, data, table) for table in stored_tables),
    )
    for new_files, new_responses in zip(file_batches, response_batches, strict=True):
        restore_files(ensure_min_parallelism(new_files, "file_id"), root)
        run_plant_pipeline(
            warehouse, root, new_responses, data.read(schemas.SITES), report_dir
        )
    return read_report(spark, report_dir, "site_days")


def adopt_new_sensors(
    spark: SparkSession, data_dir: str, sensors: Mapping[str, str] = NEW_SENSORS
) -> DataFrame:
    """Evolve the engine and weather schemas and reprocess rejected logs with the new sensors."""
    reading_columns = {"engine": "power_w", "weather": "outdoor_temperature"}
    target_feeds = [feeds.ENGINE, feeds.WEATHER]
    warehouse, root, _ = _restore_and_load(spark, data_dir, target_feeds)
    for feed in target_feeds:
        warehouse.add_sensors(feed.table, sensors[feed.name])
    recovery_load_no = next_load_no()
    recover_refused_logs(warehouse, root, target_feeds)
    return union_all(
        warehouse.table(feed.table)
        .read()
        .select(
            F.lit(feed.name).alias("target_table"),
            *schemas.KEY,
            F.col(reading_columns[feed.name]).alias("reading"),
            F.col(sensors[feed.name]).alias("new_value"),
            (F.zeroifnull(schemas.LOAD_NO) >= recovery_load_no).alias("recovered"),
        )
        for feed in target_feeds
    )


def _restore_fixtures(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[feeds.Feed],
    look: Callable[..., DataFrame | None] = lambda *_: None,
) -> tuple[Warehouse, str, DataFrame | None]:
    """Copy the feeds' stored tables to a new warehouse and restore their files to drop folders.

    Returns the warehouse, the drop folder root and the result of the `look` callback, which scans
    the restored folders concurrently with the table copies.
    """
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.new(spark)
    root = new_scratch_path(spark, "drop-folders")
    folder_pattern = feeds.build_folder_pattern(wanted)
    archive = ensure_min_parallelism(
        data.read(schemas.DROP_FILES).filter(folder_pattern.matches()), "file_id"
    )
    stored_tables = [
        feed.table for feed in wanted if feed not in feeds.THERMOCOUPLES.values()
    ]

    def restore_and_scan() -> DataFrame | None:
        restore_files(archive, root)
        return look(warehouse, root, wanted)

    copy_tasks = (
        partial(warehouse.import_table, data, table) for table in stored_tables
    )
    scan_result, *_ = run_concurrently(spark, restore_and_scan, *copy_tasks)
    return warehouse, root, scan_result


def _restore_and_load(
    spark: SparkSession, data_dir: str, wanted: Sequence[feeds.Feed]
) -> tuple[Warehouse, str, list[Load]]:
    warehouse, root, pending_logs = _restore_fixtures(
        spark, data_dir, wanted, unread_logs
    )
    return warehouse, root, load_logs(warehouse, root, pending_logs, wanted)


def _load_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> Load:
    _, _, (load,) = _restore_and_load(spark, data_dir, [feed])
    return load


def _load_appended_rows(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    return _load_feed(spark, data_dir, feed).appended.drop("file_id", "line_no")

"""Jobs that inspect and parse archived files without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.loads import audits
from heliolog.operators.keyed import first_per_key
from heliolog.operators.partitioning import ensure_min_parallelism
from heliolog.plant.thermocouples import (
    unpivot_combined_channels,
    compute_spread_per_minute,
)
from heliolog.sources import feeds, file_choice
from heliolog.sources.drop_folders import read_drop_folders, restore_files
from heliolog.sources.feeds import FilePattern
from heliolog.sources.logs import LINE_ORDER, read_lines
from heliolog.sources.sessions import SESSION_LOGS, read_session_messages
from heliolog.warehouse import Warehouse
from heliolog.workspace import new_scratch_path


def pick_last_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the last log by file name in each site's engine, irradiance and dish folder."""
    files_df = _read_archive(spark, data_dir).withColumn(
        "size_bytes", F.length("file_bytes").cast("long")
    )
    return file_choice.select_last_logs_by_name(files_df).select(
        "site_id", "folder", "file_id", "file_name", "size_bytes", "candidates"
    )


def pick_newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's most recently modified weather download and flag whether it is a log."""
    return file_choice.select_newest_weather_files(
        _read_archive(spark, data_dir)
    ).select("site_id", "file_id", "file_name", "modified_at", "is_log", "candidates")


def route_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each logger's file, if any, from each site's first thermocouple batch."""
    return file_choice.select_first_batch_files(_read_archive(spark, data_dir)).select(
        "site_id",
        "logger",
        "folder",
        "target_table",
        "file_id",
        "file_name",
        "matching_files",
    )


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dish and session files as numbered lines, tolerating any line ending and stray bytes."""
    files_df = _restore_and_read_files(
        spark, data_dir, FilePattern(("dish", "session"))
    )
    return read_lines(files_df).select("file_id", "line_no", "site_id", "log_line")


def parse_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tracker hosts' session logs into messages, each with its preceding timestamp."""
    messages_df = read_session_messages(
        _restore_and_read_files(spark, data_dir, SESSION_LOGS)
    )
    return messages_df.select("file_id", "line_no", "site_id", "wall_time", "message")


def read_engine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the engine logs into typed columns, flagging any defect."""
    return _parse_feed_logs(spark, data_dir, feeds.ENGINE)


def read_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the weather exports into typed columns, flagging any defect."""
    return _parse_feed_logs(spark, data_dir, feeds.WEATHER)


def read_irradiance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the irradiance logs into typed columns, flagging any defect."""
    return _parse_feed_logs(spark, data_dir, feeds.IRRADIANCE)


def read_dish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the dish logs into typed columns, flagging any defect."""
    return _parse_feed_logs(spark, data_dir, feeds.DISH)


def read_thermocouple_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three loggers' data lines and unpivot them by channel, flagging any defect."""
    return unpivot_combined_channels(
        _parse_thermocouple_logs(spark, data_dir), "file_id", "line_no", "defect"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every header in the fleet to its column name to catch unknown or colliding ones early."""
    return audits.build_header_inventory(_read_archive(spark, data_dir))


def check_engine_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the engine table constraints that each log line would violate."""
    stored_df = Warehouse(spark, data_dir).read(schemas.ENGINE)
    return audits.find_constraint_violations(
        read_engine_log(spark, data_dir), schemas.ENGINE, stored_df
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming irradiance values that a load skips because a different value is stored."""
    stored_df = Warehouse(spark, data_dir).read(schemas.IRRADIANCE)
    parsed_df = read_irradiance_log(spark, data_dir)
    return audits.find_conflicting_redeliveries(parsed_df, stored_df, "irradiance")


def thermocouple_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's hottest channel and temperature spread over a site's three loggers."""
    valid_df = (
        _parse_thermocouple_logs(spark, data_dir)
        .filter(F.isnull("defect"))
        .drop("defect", "bad_line")
    )
    deduplicated_df = first_per_key(valid_df, [*schemas.KEY, "logger"], LINE_ORDER)
    return compute_spread_per_minute(unpivot_combined_channels(deduplicated_df))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(schemas.DROP_FILES)


def _read_matching_files(
    spark: SparkSession, data_dir: str, pattern: FilePattern
) -> DataFrame:
    return ensure_min_parallelism(
        _read_archive(spark, data_dir).filter(pattern.matches()), "file_id"
    )


def _parse_feed_logs(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return feed.parse(_read_matching_files(spark, data_dir, feed.logs))


def _parse_thermocouple_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_files_df = _read_matching_files(
        spark, data_dir, FilePattern((feeds.BATCH_FOLDER,))
    )
    return feeds.parse_all_thermocouple_logs(batch_files_df)


def _restore_and_read_files(
    spark: SparkSession, data_dir: str, pattern: FilePattern
) -> DataFrame:
    root = new_scratch_path(spark, "drop-folders")
    restore_files(_read_matching_files(spark, data_dir, pattern), root)
    return read_drop_folders(spark, root, pattern.top_folders)

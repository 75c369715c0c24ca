"""Generation of a tracker host's daily dish logs from recorded polls.

Logs are written to each site's `dish` drop folder, where the dish load picks them up. A log is a
sequence of immutable files ordered by modification time; each run only adds new files.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliolog.functions.text import split_lines
from heliolog.functions.time_text import format_stamp
from heliolog.functions.times import to_wall_time
from heliolog.operators.keyed import filter_new_rows
from heliolog.schemas import LOGGED_POLLS
from heliolog.sinks.parquet import SeriesTable
from heliolog.sinks.planned import WriteAheadWriter
from heliolog.sources.drop_folders import read_drop_folders, restore_files
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.replies import extract_frame_texts
from heliolog.workspace import materialize, released_afterwards

EVENT_TIME_ORDER = ("ts", "poll_id", "frame_no")
ARRIVAL_ORDER = ("poll_id", "frame_no")
LINES_PER_FILE = 200_000

_LOG_KEY = ("site_id", "log_date")
_LOG_FOLDER = "dish"
_LOG_SUFFIX = "_dish_log.txt"


def write_status_logs(
    polls: DataFrame,
    sites: DataFrame,
    root: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Append a `timestamp : frame` line for each frame of the polls not yet logged under `root`.

    Lines are appended to the log for their site and local date. Sites without a time zone are
    skipped. An interrupted run is completed by the next one.
    """
    spark = polls.sparkSession
    logged = SeriesTable(spark, f"{root}/_{LOGGED_POLLS.name}", LOGGED_POLLS)
    writer = WriteAheadWriter(spark, f"{root}/_unwritten_logs")
    write = partial(_write_files, root=root, logged=logged)
    writer.resume(write)
    with released_afterwards(spark):
        frames = materialize(_extract_timestamped_frames(polls, sites), "frames")
        new_frames = filter_new_rows(frames, logged.read_near(frames), ["poll_id"])
        writer.carry_out(_build_log_files(new_frames, order_by), write)


def read_status_logs(spark: SparkSession, root: str) -> DataFrame:
    """Read the log lines, numbered from 1 within each log, with `file_id` and `file_line_no`."""
    files = read_drop_folders(spark, root, [_LOG_FOLDER]).filter(
        F.col("file_name").endswith(_LOG_SUFFIX)
    )
    log_date = F.substring_index("file_name", "_", 1).try_cast("date")
    log_window = Window.partitionBy(*_LOG_KEY).orderBy("modified_at", "file_id")
    return (
        files.withColumns(
            {"log_date": log_date, "lines": split_lines(F.col("file_bytes"))}
        )
        .withColumn(
            "lines_before", F.sum(F.size("lines")).over(log_window) - F.size("lines")
        )
        .select(
            *_LOG_KEY,
            "file_id",
            "lines_before",
            F.posexplode("lines").alias("index", "log_line"),
        )
        .selectExpr(
            *_LOG_KEY,
            "lines_before + index + 1 AS line_no",
            "log_line",
            "file_id",
            "index + 1 AS file_line_no",
        )
    )


def _extract_timestamped_frames(polls: DataFrame, sites: DataFrame) -> DataFrame:
    frames = (
        extract_frame_texts(polls)
        .select("site_id", *EVENT_TIME_ORDER, "frame")
        .distinct()
    )
    frames_with_tz = with_site_columns(frames, sites, "time_zone").filter(
        F.isnotnull("time_zone")
    )
    wall_time = to_wall_time(F.col("ts"), F.col("time_zone")).alias("wall_time")
    return frames_with_tz.select(*frames.columns, wall_time)


def _build_log_files(frames: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one row per new log file, in the archive schema plus the `polls` that it contains."""
    line = F.concat(
        format_stamp(F.col("wall_time")), F.lit(" : "), "frame", F.lit("\n")
    )
    line_index = (
        F.row_number().over(Window.partitionBy(*_LOG_KEY).orderBy(*order_by)) - 1
    )
    mtime_micros = F.unix_micros(F.lit(datetime.now(UTC))) + F.col("part")
    return (
        frames.withColumn("log_date", F.col("wall_time").cast("date"))
        .withColumns({"place": line_index, "line": line})
        .groupBy(*_LOG_KEY, F.floor(F.col("place") / LINES_PER_FILE).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"),
            F.collect_set(F.struct("wall_time", "poll_id")).alias("polls"),
        )
        .select(
            F.xxhash64(*_LOG_KEY, mtime_micros).alias("file_id"),
            "site_id",
            F.lit(_LOG_FOLDER).alias("folder"),
            F.concat(F.col("log_date").cast("string"), F.lit(_LOG_SUFFIX)).alias(
                "file_name"
            ),
            F.timestamp_micros(mtime_micros).alias("modified_at"),
            F.array_join("lines.line", "").cast("binary").alias("file_bytes"),
            "polls",
        )
    )


def _write_files(files: DataFrame, root: str, logged: SeriesTable) -> None:
    """Write the log files and record their polls.

    Safe to retry: it produces the same files and only records their polls again.
    """
    restore_files(files, root)
    logged.append(files.select("site_id", F.inline("polls")))

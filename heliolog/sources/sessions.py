"""Parse the tracker host's session logs, where a timestamp line applies to the messages after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.functions.text import is_not_blank, trimmed
from heliolog.functions.time_text import parse_stamp
from heliolog.sources.feeds import Feed, FilePattern
from heliolog.sources.logs import LINE_ORDER, read_lines
from heliolog.tracker.replies import (
    FRAME_MARKER,
    as_dish_angles,
    with_first_valid_frame,
)

SESSION_LOGS = FilePattern(("session",), r"(?i)\.txt")


def read_session_messages(logs: DataFrame) -> DataFrame:
    """Return one row per `message`, with the preceding timestamp in its file as `wall_time`.

    The two banner lines at the start of a tracking run are skipped and do not set the time.
    """
    is_banner = F.col("log_line").contains("Measured\t") | F.col("log_line").startswith(
        "Pitch,"
    )
    message = trimmed(F.col("log_line")).alias("message")
    return (
        _read_timestamped_lines(logs)
        .filter(~is_banner)
        .select(*LINE_ORDER, *schemas.KEY, message)
    )


def parse_session_positions(logs: DataFrame) -> DataFrame:
    """Parse session lines that contain position frames into the same schema as dish logs."""
    lines = _read_timestamped_lines(logs).filter(
        F.col("log_line").contains(FRAME_MARKER)
    )
    defect = F.when(F.isnull("wall_time"), "bad_time").when(
        F.isnull("elevation"), "not_a_number"
    )
    return with_first_valid_frame(lines, "log_line").select(
        *schemas.KEY,
        *as_dish_angles(),
        *LINE_ORDER,
        defect.alias("defect"),
        F.when(defect.isNotNull(), F.col("log_line")).alias("bad_line"),
    )


def _read_timestamped_lines(logs: DataFrame) -> DataFrame:
    """Forward-fill `wall_time` from timestamp lines, and drop timestamp and blank lines.

    The window is partitioned by file, so its partitions stay small.
    """
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    return (
        read_lines(logs)
        .filter(is_not_blank(F.col("log_line")))
        .withColumn("stamp", parse_stamp(F.col("log_line"), seconds_optional=True))
        .withColumn("wall_time", F.last("stamp", ignorenulls=True).over(file_window))
        .filter(F.isnull("stamp"))
    )


DISH_FROM_SESSIONS = Feed(
    "dish_from_sessions", schemas.DISH, SESSION_LOGS, parse_session_positions
)

"""Jobs that analyze recorded traffic between hosts and trackers. Duplicate rows count once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.schemas import METER_RESPONSES, SITES, TRACKER_COMMANDS, TRACKER_POLLS
from heliolog.tracker import commands, faults, modes, replies
from heliolog.warehouse import Warehouse


def decode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode text commands into typed columns, flagging malformed commands."""
    text_commands = (
        Warehouse(spark, data_dir)
        .read(TRACKER_COMMANDS)
        .filter(F.isnotnull("wire_text"))
    )
    return commands.decode(text_commands.distinct()).drop("first_argument")


def decode_serial_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode serial captures into typed commands, reporting the defect in each malformed frame."""
    raw_commands = Warehouse(spark, data_dir).read(TRACKER_COMMANDS)
    captures = raw_commands.filter(F.isnull("wire_text") & F.isnotnull("wire_bytes"))
    return commands.decode(captures.distinct()).drop(
        "too_many_tokens", "first_argument"
    )


def validate_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manually entered calibration angle as valid, out of range or non-numeric."""
    decoded = commands.decode(Warehouse(spark, data_dir).read(TRACKER_COMMANDS))
    return commands.validate_calibrations(decoded).distinct()


def clamp_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commanded target before and after clamping to the tracker's elevation limit."""
    decoded = commands.decode(Warehouse(spark, data_dir).read(TRACKER_COMMANDS))
    return commands.get_capped_targets(decoded).distinct()


def clock_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each command's timestamp to its site's local time fields and UTC offset."""
    data = Warehouse(spark, data_dir)
    unique_commands = (
        data.read(TRACKER_COMMANDS).select(*commands.COMMAND_COLUMNS).distinct()
    )
    return commands.get_local_times(unique_commands, data.read(SITES))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, idle and successful tracker and meter polls per site and day."""
    data = Warehouse(spark, data_dir)
    return replies.count_poll_outcomes(
        data.read(TRACKER_POLLS), data.read(METER_RESPONSES)
    )


def extract_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract position frames from poll replies, flagging whether each is in the host's log."""
    return replies.parse_frames(
        Warehouse(spark, data_dir).read(TRACKER_POLLS).distinct()
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tracker messages as mode change, fault, jog report or position events."""
    return replies.classify(Warehouse(spark, data_dir).read(TRACKER_POLLS).distinct())


def mode_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracker's mode intervals (track, stow, wake, jog and idle)."""
    return modes.compute_mode_intervals(_read_mode_events(spark, data_dir))


def daily_mode_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each tracker spent in each mode per UTC day."""
    return modes.compute_time_per_mode(_read_mode_events(spark, data_dir))


def command_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mode commands to acknowledgements to measure latency and detect lost commands."""
    data = Warehouse(spark, data_dir)
    return modes.match_acknowledgements(
        data.read(TRACKER_COMMANDS), data.read(TRACKER_POLLS)
    )


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in host heartbeats that exceed the tracker's timeout."""
    data = Warehouse(spark, data_dir)
    return faults.find_heartbeat_gaps(data.read(TRACKER_COMMANDS), data.read(SITES))


def tracker_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tracker fault with the commanded mode, last heartbeat and last position."""
    data = Warehouse(spark, data_dir)
    return faults.get_fault_context(
        data.read(TRACKER_POLLS), data.read(TRACKER_COMMANDS)
    )


def _read_mode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Warehouse(spark, data_dir)
    return modes.extract_mode_events(
        data.read(TRACKER_COMMANDS), data.read(TRACKER_POLLS)
    )

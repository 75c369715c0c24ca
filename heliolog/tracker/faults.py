"""Detect heartbeat gaps and enrich tracker faults with context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import seconds_to_interval
from heliolog.operators.asof import AsOfLookup, sparse_as_of_join
from heliolog.operators.series import Series, lead_value, with_running_columns
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.commands import decode, get_heartbeats, get_mode_commands
from heliolog.tracker.device import FAULTS, HEARTBEAT_TIMEOUT_S, timing_for_link
from heliolog.tracker.replies import find_matching_messages, extract_positions

_BY_SITE = Series(("site_id",), ("ts",))


def find_heartbeat_gaps(commands: DataFrame, sites: DataFrame) -> DataFrame:
    """Find gaps between heartbeats that exceed the timeout for the site's link type.

    The gap after a site's last heartbeat is measured up to the latest timestamp in `commands`.
    """
    heartbeats = get_heartbeats(decode(commands)).distinct()
    with_next = with_running_columns(
        heartbeats, _BY_SITE.sized_for(commands), resumed_at=lead_value(F.col("ts"))
    )
    end_of_recording = commands.agg(F.max("ts")).scalar()
    return (
        with_site_columns(with_next, sites, "link_type")
        .withColumn(
            "failed_at",
            F.col("ts") + seconds_to_interval(timing_for_link(HEARTBEAT_TIMEOUT_S)),
        )
        .filter(F.coalesce("resumed_at", end_of_recording) > F.col("failed_at"))
        .select("site_id", F.col("ts").alias("last_beat"), "failed_at", "resumed_at")
    )


def get_fault_context(polls: DataFrame, commands: DataFrame) -> DataFrame:
    """As-of join each fault to the last mode command, heartbeat and position, regardless of age."""
    decoded = decode(commands)
    faults = (
        find_matching_messages(polls, *FAULTS)
        .withColumnRenamed("message", "fault")
        .distinct()
    )
    return sparse_as_of_join(
        faults,
        _BY_SITE,
        command=AsOfLookup(
            get_mode_commands(decoded).drop("letter"), ties=("command_id",)
        ),
        beat=AsOfLookup(get_heartbeats(decoded)),
        frame=AsOfLookup(extract_positions(polls), ties=("poll_id", "frame_no")),
    ).select(
        *faults.columns,
        F.col("command.tracker_mode").alias("commanded_mode"),
        F.col("beat.ts").alias("last_beat"),
        F.col("frame.ts").alias("frame_ts"),
        "frame.elevation",
        "frame.azimuth",
        "frame.target_elevation",
        "frame.target_azimuth",
    )

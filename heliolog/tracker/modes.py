"""Tracker mode history and acknowledgement of mode commands."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import map_values
from heliolog.functions.times import (
    DAY_S,
    MICROS_PER_S,
    floor_to,
    seconds_between,
    utc_date,
)
from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.keyed import last_per_key, union_all
from heliolog.operators.runs import find_runs
from heliolog.operators.series import Series, lead_value, with_running_columns
from heliolog.tracker.commands import COMMAND_COLUMNS, decode, get_mode_commands
from heliolog.tracker.device import FAULTS, MODE_BY_ANNOUNCEMENT
from heliolog.tracker.replies import find_matching_messages

ACK_TIMEOUT_S = 25

_EVENTS_BY_SITE = Series(("site_id",), ("ts",), DAY_S)


def extract_mode_events(commands: DataFrame, polls: DataFrame) -> DataFrame:
    """Return one row for each site and timestamp at which `tracker_mode` was set.

    Mode commands set the mode they select. Replies that report a fault or announce idle set it to
    idle, and take precedence over commands with the same timestamp.
    """
    command_events = get_mode_commands(decode(commands)).withColumn(
        "is_reply", F.lit(False)
    )
    idle_messages = [
        text for text, mode in MODE_BY_ANNOUNCEMENT.items() if mode == "idle"
    ]
    reply_events = find_matching_messages(polls, *FAULTS, *idle_messages).select(
        "site_id",
        "ts",
        F.lit("idle").alias("tracker_mode"),
        F.lit(True).alias("is_reply"),
    )
    events = union_all([command_events.drop("letter"), reply_events])
    deduplicated = last_per_key(events, ["site_id", "ts"], ["is_reply", "command_id"])
    return deduplicated.select("site_id", "ts", "tracker_mode")


def compute_mode_intervals(events: DataFrame) -> DataFrame:
    """Return one row per contiguous interval in a mode. A site's last interval is open-ended."""
    runs = find_runs(
        events, _EVENTS_BY_SITE, lambda a, b: a["tracker_mode"] == b["tracker_mode"]
    )
    return runs.select(
        "site_id",
        F.col("first.ts").alias("started_at"),
        "first.tracker_mode",
        F.col("after.ts").alias("ended_at"),
        seconds_between(F.col("first.ts"), F.col("after.ts")).alias("duration_s"),
    )


def compute_time_per_mode(events: DataFrame) -> DataFrame:
    """Sum the seconds per site, UTC date and mode, between the site's first and last events."""
    day_micros = DAY_S * MICROS_PER_S
    start = F.unix_micros("ts")
    end = F.unix_micros("next_ts")
    midnight = F.col("midnight")
    midnights = F.sequence(
        floor_to(start, day_micros), floor_to(end - 1, day_micros), F.lit(day_micros)
    )
    overlap_micros = F.least(end, midnight + day_micros) - F.greatest(start, midnight)
    return (
        with_running_columns(events, _EVENTS_BY_SITE, next_ts=lead_value(F.col("ts")))
        .filter(F.isnotnull("next_ts"))
        .withColumn("midnight", F.explode(midnights))
        .withColumn("utc_date", utc_date(F.timestamp_micros(midnight)))
        .groupBy("site_id", "utc_date", "tracker_mode")
        .agg((F.sum(overlap_micros) / MICROS_PER_S).alias("duration_s"))
    )


def match_acknowledgements(
    commands: DataFrame, polls: DataFrame, timeout_s: int = ACK_TIMEOUT_S
) -> DataFrame:
    """Match each mode command to the first poll announcing that mode within `timeout_s`, if any."""
    mode_commands = get_mode_commands(decode(commands)).drop("letter").distinct()
    mode = map_values(F.col("message"), MODE_BY_ANNOUNCEMENT).alias("tracker_mode")
    announcements = find_matching_messages(polls, *MODE_BY_ANNOUNCEMENT)
    by_site = Series(("site_id",), ("ts",)).fitted_to(commands, polls)
    return as_of_join(
        mode_commands,
        replace(by_site, keys=("site_id", "tracker_mode")),
        forward=True,
        answer=AsOfLookup(
            announcements.select("site_id", mode, "ts", "poll_id"),
            timeout_s,
            ("poll_id",),
        ),
    ).select(
        *COMMAND_COLUMNS,
        "tracker_mode",
        "answer.poll_id",
        F.col("answer.ts").alias("answered_at"),
        seconds_between(F.col("ts"), F.col("answer.ts")).alias("delay_s"),
    )

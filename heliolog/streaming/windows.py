"""Event-time streaming jobs that use Spark-managed state and watermarks.

`delay` is the allowed lateness. A watermark only advances when rows arrive, so the last windows
would never close if all sites stopped sending data. The windowed jobs therefore accept a `clock`:
any stream with a `ts` column, such as Spark's rate source, used only to advance the watermark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import MICROS_PER_S, floor_instant
from heliolog.operators.keyed import union_all
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.commands import decode, get_heartbeats
from heliolog.tracker.device import (
    HEARTBEAT_TIMEOUT_S,
    REPORT_PERIOD_S,
    timing_for_link,
)
from heliolog.tracker.replies import get_valid_frames


def detect_heartbeat_timeouts(
    commands: DataFrame, sites: DataFrame, delay: str, clock: DataFrame | None = None
) -> DataFrame:
    """Emit one alert per heartbeat session window, once the gap after it exceeds the timeout.

    Start the query with `heliolog.session.MERGE_SESSIONS_LOCALLY` set, as `build_session` does.
    """
    heartbeats = with_site_columns(get_heartbeats(decode(commands)), sites, "link_type")
    timeout = F.make_interval(secs=timing_for_link(HEARTBEAT_TIMEOUT_S))
    return (
        _with_watermark(heartbeats.withColumn("beat", F.col("ts")), delay, clock)
        .groupBy("site_id", F.session_window("ts", timeout).alias("burst"))
        .agg(F.min("beat").alias("first_beat"), F.max("beat").alias("last_beat"))
        .filter(F.isnotnull("last_beat"))
        .select(
            "site_id", F.col("burst.end").alias("alert_at"), "first_beat", "last_beat"
        )
    )


def sample_positions(
    polls: DataFrame, sites: DataFrame, delay: str, clock: DataFrame | None = None
) -> DataFrame:
    """Return the latest reported position per tracker and reporting period."""
    period_start = floor_instant(
        F.col("ts"), timing_for_link(REPORT_PERIOD_S) * MICROS_PER_S
    )
    frames = with_site_columns(get_valid_frames(polls), sites, "link_type").select(
        "site_id",
        "ts",
        period_start.alias("period_start"),
        F.struct("ts", "poll_id", "frame_no", "elevation", "azimuth").alias("frame"),
    )
    # The window duration cannot vary by site, so shorter periods are emitted when the window for
    # the longest period closes.
    longest_period = F.window("ts", f"{max(REPORT_PERIOD_S.values())} seconds")
    return (
        _with_watermark(frames, delay, clock)
        .groupBy("site_id", longest_period, "period_start")
        .agg(F.max("frame").alias("last"))
        .filter(F.isnotnull("last"))
        .select("site_id", "period_start", "last.ts", "last.elevation", "last.azimuth")
    )


def deduplicate_within_watermark(
    stream: DataFrame, keys: Sequence[str], delay: str
) -> DataFrame:
    """Deduplicate on `keys`, keeping each key in state until the watermark on `ts` passes it."""
    return stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(list(keys))


def _with_watermark(
    events: DataFrame, delay: str, clock: DataFrame | None
) -> DataFrame:
    """Union `events` with the optional `clock` stream and set a watermark on `ts`.

    Clock rows are null except for `ts`, so their groups aggregate to null and are filtered out.
    """
    combined = events if clock is None else union_all([events, clock.select("ts")])
    # A window closes as soon as the watermark reaches its end, so add a millisecond to accept rows
    # that are exactly `delay` late.
    return combined.withWatermark("ts", f"{delay} 1 millisecond")

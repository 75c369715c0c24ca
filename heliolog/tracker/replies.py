"""Decode the replies that hosts read from their trackers.

A reply contains the messages buffered since the previous poll, one per line. A message can contain
position frames, each `gyro:` followed by five numbers. Except for `count_poll_outcomes`, all
transformations here are row-wise, support both batch and streaming DataFrames, and do not
deduplicate.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import (
    NUMBER_PATTERN,
    PADDING_PATTERN,
    INTEGER_PATTERN,
    finite_or_null,
    map_values,
    full_match_pattern,
)
from heliolog.functions.times import utc_date
from heliolog.operators.columns import evaluate_once
from heliolog.schemas import DISH_ANGLES
from heliolog.sources.meter_replies import HTTP_OK
from heliolog.tracker.device import FAULTS, MODE_BY_ANNOUNCEMENT, target_or_null

# The prefix of a position frame, and its numeric fields in order.
FRAME_MARKER = "gyro:"
FRAME_FIELDS = ("elevation", "azimuth", "yaw", "target_elevation", "target_azimuth")

# Replies that indicate no messages were pending.
_IDLE_REPLIES = ("no_data", "")

_MESSAGE_PATTERN = r"[^\r\n \t](?:[^\r\n]*[^\r\n \t])?"
# A frame ends at the next marker, or at the trailing whitespace of its message.
_FRAME_PATTERN = r"gyro:((?:[^g\r\n \t]++|g(?!yro:)|[ \t]++(?=[^\r\n]))*+)"
_FIVE_NUMBERS_PATTERN = full_match_pattern(
    f"{PADDING_PATTERN},{PADDING_PATTERN}".join([NUMBER_PATTERN] * len(FRAME_FIELDS))
)
_JOG_REPORT_PATTERN = full_match_pattern(
    PADDING_PATTERN.join(
        [
            "pulses:",
            f"({INTEGER_PATTERN})",
            ",",
            "output degrees:",
            f"({NUMBER_PATTERN})",
        ]
    )
)


def drop_idle_polls(polls: DataFrame) -> DataFrame:
    """Filter out polls that failed (null reply) or had no pending messages."""
    return polls.filter(~F.col("reply").isin(*_IDLE_REPLIES))


def split_messages(polls: DataFrame) -> DataFrame:
    """Explode replies into one row per trimmed, non-blank `message`, with 1-based `message_no`."""
    exploded = F.posexplode(F.regexp_extract_all("reply", F.lit(_MESSAGE_PATTERN), 0))
    messages = drop_idle_polls(polls).select("*", exploded.alias("index", "message"))
    return messages.select(
        "poll_id", (F.col("index") + 1).alias("message_no"), "site_id", "ts", "message"
    )


def classify(polls: DataFrame) -> DataFrame:
    """Label each message with its `event_kind`: mode, fault, jog_report, position or other.

    `detail` is the mode or fault; `pulses` and `output_degrees` are a jog report's values.
    """
    message = F.col("message")
    jog_report = F.when(message.rlike(_JOG_REPORT_PATTERN), message)
    parsed = evaluate_once(
        split_messages(polls),
        announced=map_values(message, MODE_BY_ANNOUNCEMENT),
        count=F.regexp_extract(jog_report, _JOG_REPORT_PATTERN, 1).try_cast("long"),
        degrees=finite_or_null(
            F.regexp_extract(jog_report, _JOG_REPORT_PATTERN, 2).try_cast("double")
        ),
    )
    is_jog_report = F.isnotnull("count") & F.isnotnull("degrees")
    kind = (
        F.when(F.isnotnull("announced"), "mode")
        .when(message.isin(*FAULTS), "fault")
        .when(is_jog_report, "jog_report")
        .when(message.contains(FRAME_MARKER), "position")
        .otherwise("other")
    )
    return parsed.select(
        "poll_id",
        "message_no",
        "site_id",
        "ts",
        kind.alias("event_kind"),
        F.when(message.isin(*FAULTS), message)
        .otherwise(F.col("announced"))
        .alias("detail"),
        F.when(is_jog_report, F.col("count")).alias("pulses"),
        F.when(is_jog_report, F.col("degrees")).alias("output_degrees"),
    )


def find_matching_messages(polls: DataFrame, *wanted: str) -> DataFrame:
    """Return the rows of `split_messages` whose message equals one of `wanted`.

    Matches are expected to be rare, so replies are pre-filtered by substring before splitting.
    """
    contains_any = reduce(or_, map(F.col("reply").contains, wanted))
    return split_messages(polls.filter(contains_any)).filter(
        F.col("message").isin(*wanted)
    )


def extract_frame_texts(polls: DataFrame) -> DataFrame:
    """Return one row per unparsed `frame`, with its 1-based `frame_no` and `frames_in_reply`."""
    polls_with_frames = polls.filter(F.col("reply").contains(FRAME_MARKER))
    return (
        evaluate_once(polls_with_frames, frames=_extract_frames("reply"))
        .withColumn("frames_in_reply", F.size("frames"))
        .select("*", F.posexplode("frames").alias("index", "frame"))
        .withColumn("frame_no", F.col("index") + 1)
        .select("poll_id", "frame_no", "site_id", "ts", "frames_in_reply", "frame")
    )


def parse_frames(polls: DataFrame) -> DataFrame:
    """Parse each frame into its five numeric fields, which are all null if the frame is invalid.

    `legacy_kept` flags the frames that hosts log themselves: the first frame of a reply, and the
    second if the reply has exactly two.
    """
    parsed = evaluate_once(
        extract_frame_texts(polls), numbers=_parse_frame_numbers(F.col("frame"))
    )
    legacy_kept = (F.col("frame_no") == 1) | (F.col("frames_in_reply") == 2)
    valid_numbers = F.when(_all_finite(F.col("numbers")), F.col("numbers"))
    return parsed.select(
        "*", *_to_frame_columns(valid_numbers), legacy_kept.alias("legacy_kept")
    ).drop("frame", "numbers")


def get_valid_frames(polls: DataFrame) -> DataFrame:
    """Return the frames that consist of exactly five finite numbers, without the `yaw` column."""
    valid_frames = parse_frames(polls).filter(F.isnotnull("elevation"))
    return valid_frames.drop("frames_in_reply", "yaw", "legacy_kept")


def extract_positions(polls: DataFrame) -> DataFrame:
    """Return the valid frames with the missing-target sentinel replaced by null."""
    return get_valid_frames(polls).withColumns(
        {
            name: target_or_null(F.col(name))
            for name in ("target_elevation", "target_azimuth")
        }
    )


def with_first_valid_frame(df: DataFrame, text_col: str) -> DataFrame:
    """Add the fields of the first valid frame in `text_col`, or nulls if there is none."""
    valid_frames = F.filter(
        F.transform(_extract_frames(text_col), _parse_frame_numbers), _all_finite
    )
    with_numbers = evaluate_once(df, numbers=F.get(valid_frames, 0))
    return with_numbers.select(*df.columns, *_to_frame_columns(F.col("numbers")))


def as_dish_angles() -> list[Column]:
    """Return the frame columns, except `yaw`, aliased to their names in the dish table."""
    angle_fields = (name for name in FRAME_FIELDS if name != "yaw")
    return [
        F.col(name).alias(dish_name)
        for name, dish_name in zip(angle_fields, DISH_ANGLES, strict=True)
    ]


def count_poll_outcomes(
    tracker_polls: DataFrame, meter_responses: DataFrame
) -> DataFrame:
    """Count failed, idle and useful polls per site, source and UTC date."""
    reply = F.col("reply")
    tracker_outcome = F.when(reply.isNull(), "failed").when(
        reply.isin(*_IDLE_REPLIES), "idle"
    )
    meter_outcome = F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")

    def count_outcomes(
        source: str, polls: DataFrame, id_col: str, outcome: Column
    ) -> DataFrame:
        classified = polls.select(
            id_col,
            "site_id",
            utc_date(F.col("ts")).alias("utc_date"),
            outcome.otherwise("useful").alias("outcome"),
        )
        return (
            classified.distinct()
            .groupBy("site_id", F.lit(source).alias("poll_source"), "utc_date")
            .agg(
                F.count("*").alias("polls"),
                *(
                    F.count_if(F.col("outcome") == name).alias(name)
                    for name in ("failed", "idle", "useful")
                ),
            )
        )

    return count_outcomes(
        "tracker", tracker_polls, "poll_id", tracker_outcome
    ).unionByName(
        count_outcomes("meter", meter_responses, "response_id", meter_outcome)
    )


def _extract_frames(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_FRAME_PATTERN), 1)


def _parse_frame_numbers(frame: Column) -> Column:
    return F.when(
        frame.rlike(_FIVE_NUMBERS_PATTERN), F.split(frame, ",").cast("array<double>")
    )


def _all_finite(numbers: Column) -> Column:
    return (F.array_min(numbers) > -math.inf) & (F.array_max(numbers) < math.inf)


def _to_frame_columns(numbers: Column) -> list[Column]:
    return [
        F.get(numbers, index).alias(name) for index, name in enumerate(FRAME_FIELDS)
    ]

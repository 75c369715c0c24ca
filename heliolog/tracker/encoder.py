"""Reconstruct dish angles from encoder pulses.

An axis's angle is its last calibration angle (0 if there is none) plus the signed pulses from that
tick on, wrapped into [0, 360). Duplicate ticks are counted once.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.angles import (
    absolute_angle_difference,
    signed_angle_difference,
    wrap,
)
from heliolog.functions.times import utc_date
from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.keyed import union_all
from heliolog.operators.series import (
    Running,
    Series,
    drop_copies,
    running_max,
    running_sum_with_reset,
    with_running_columns,
)
from heliolog.tracker.commands import decode, targets
from heliolog.tracker.device import AXES, DEADBAND, PULSES_PER_DEGREE
from heliolog.tracker.replies import get_valid_frames

TICK_COLUMNS = ("tick_id", "site_id", "axis", "ts")

_BY_AXIS = Series(("site_id", "axis"), ("ts", "tick_id"))
_BY_AXIS_DEDUPLICATED = replace(_BY_AXIS, drop_repeats=drop_copies)


def signed_pulses() -> Column:
    """Return a tick's pulses, negated unless its direction is up, or null if either is null."""
    direction = F.col("direction")
    return F.when(direction == 1, F.col("pulses")).when(
        direction != 1, -F.col("pulses")
    )


def running_pulse_count(axis: str | None = None) -> Running:
    """Build a running sum of signed pulses that resets at each calibration.

    `mark` is the last calibration angle and `total` is the net pulse count since then. Pass `axis`
    to count only that axis when the series contains ticks for both.
    """
    matches_axis = F.col("axis") == axis if axis else F.lit(True)
    return running_sum_with_reset(
        F.when(matches_axis, signed_pulses()), F.when(matches_axis, F.col("set_angle"))
    )


def pulses_to_angle(origin: Column, pulses: Column) -> Column:
    """Return the angle at an offset of `pulses` from `origin`, treating a null origin as 0."""
    return wrap(F.coalesce(origin, F.lit(0.0)) + pulses / PULSES_PER_DEGREE)


def pulse_count_to_angle(count_col: str) -> Column:
    """Convert the `running_pulse_count` struct in the column `count_col` to an angle."""
    return pulses_to_angle(F.col(f"{count_col}.mark"), F.col(f"{count_col}.total"))


def compute_axis_angles(ticks: DataFrame) -> DataFrame:
    """Return each tick with the `net_pulses` since calibration and the resulting `angle`."""
    return with_running_columns(
        ticks, _BY_AXIS_DEDUPLICATED.fitted_to(ticks), count=running_pulse_count()
    ).select(
        *TICK_COLUMNS,
        F.col("count.total").alias("net_pulses"),
        pulse_count_to_angle("count").alias("angle"),
    )


def compute_calibration_drift(ticks: DataFrame) -> DataFrame:
    """Return each calibration with its `correction` and the pulses travelled since the last one."""
    calibration = F.when(F.isnotnull("set_angle"), F.struct("set_angle", "ts"))
    with_counts = with_running_columns(
        ticks,
        _BY_AXIS_DEDUPLICATED.fitted_to(ticks),
        net=running_sum_with_reset(signed_pulses(), calibration).before_row(),
        travelled=running_sum_with_reset(
            F.col("pulses"), F.col("set_angle")
        ).before_row(),
    )
    angle_before = F.when(
        F.isnotnull("net.total"),
        pulses_to_angle(F.col("net.mark.set_angle"), F.col("net.total")),
    )
    return with_counts.filter(F.isnotnull("set_angle")).select(
        *TICK_COLUMNS,
        "set_angle",
        angle_before.alias("angle_before"),
        signed_angle_difference(angle_before, F.col("set_angle")).alias("correction"),
        F.zeroifnull("travelled.total").alias("travelled_pulses"),
        F.col("net.mark.ts").alias("previous_ts"),
    )


def join_active_targets(ticks: DataFrame, commands: DataFrame) -> DataFrame:
    """As-of join each tick to the active target, which is null before the site's first target."""
    return as_of_join(
        ticks.select(*TICK_COLUMNS).distinct(),
        Series(("site_id",), ("ts",)).fitted_to(ticks, commands),
        target=AsOfLookup(targets(decode(commands)), ties=("command_id",)),
    ).select(
        "tick_id",
        "site_id",
        "ts",
        "axis",
        *(
            F.col(f"target.{name}").alias(f"target_{name}")
            for name in ("ts", "elevation", "azimuth")
        ),
    )


def compare_with_reports(ticks: DataFrame, polls: DataFrame) -> DataFrame:
    """Compare reported angles with encoder-derived angles per site, UTC date and axis."""
    reports = (
        get_valid_frames(polls)
        .select("poll_id", "frame_no", "site_id", "ts", *AXES)
        .distinct()
    )
    axis_structs = (
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("reported"))
        for axis in AXES
    )
    reported_angles = reports.select("site_id", "ts", F.inline(F.array(*axis_structs)))
    # `reported` is null for ticks, so they sort before reports with the same timestamp.
    with_counts = with_running_columns(
        union_all([ticks.distinct(), reported_angles]),
        replace(_BY_AXIS, order=("ts", "reported", "tick_id")).fitted_to(ticks, polls),
        count=running_pulse_count(),
        has_ticks=running_max(F.isnotnull("tick_id")),
    )
    angle_diff = absolute_angle_difference(
        F.col("reported"), pulse_count_to_angle("count")
    )
    return (
        with_counts.filter(F.isnotnull("reported") & F.col("has_ticks"))
        .groupBy("site_id", utc_date(F.col("ts")).alias("utc_date"), "axis")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(angle_diff > DEADBAND).alias("mismatched"),
            F.max(angle_diff).alias("max_gap"),
        )
    )

"""Analyze the motion that follows mode commands: manual jogs, and stow and wake maneuvers."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.operators.keyed import union_all
from heliolog.operators.series import (
    Series,
    lead_value,
    forward_fill,
    running_max,
    running_min,
    with_running_columns,
)
from heliolog.tracker.commands import decode, get_mode_commands
from heliolog.tracker.device import AXES, DEADBAND, JOG_BY_LETTER, MANEUVER_GOALS
from heliolog.tracker.encoder import pulse_count_to_angle, running_pulse_count

# Commands sort before ticks, so a command applies to ticks with the same timestamp.
_TIMELINE = Series(("site_id",), ("ts", "is_tick", "command_id", "tick_id"))


def compute_jog_runs(commands: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one row per manual motor run, which lasts until the site's next mode command."""
    drive = F.coalesce(
        *(
            F.when(
                F.col("letter") == letter,
                F.struct(
                    F.lit(axis).alias("axis"), F.lit(direction).alias("direction")
                ),
            )
            for letter, (axis, direction) in JOG_BY_LETTER.items()
        )
    )
    mode_commands = get_mode_commands(decode(commands)).drop("tracker_mode").distinct()
    mode_commands = mode_commands.withColumn("drive", drive).select(
        "command_id", "site_id", "drive.*", "ts"
    )
    series = _TIMELINE.fitted_to(ticks, commands)
    runs = with_running_columns(
        mode_commands,
        replace(series, order=("ts", "command_id")),
        ended_at=lead_value(F.col("ts")),
    ).filter(F.isnotnull("axis"))
    tick_stats = (
        _join_active_commands(ticks, mode_commands.drop("direction"), series)
        .filter(F.col("axis") == F.col("command.axis"))
        .groupBy(F.col("command.command_id").alias("command_id"))
        .agg(
            F.count("*").alias("ticks"),
            F.sum("pulses").alias("pulses"),
            F.max_by(_angle_for_axis(F.col("axis")), F.struct("ts", "tick_id")).alias(
                "end_angle"
            ),
        )
    )
    summary = runs.join(tick_stats, "command_id", "left").fillna(0, ["ticks", "pulses"])
    return summary.withColumnRenamed("ts", "started_at")


def compute_maneuver_progress(commands: DataFrame, ticks: DataFrame) -> DataFrame:
    """Label each tick of a stow or wake with its `phase`: `first_axis`, `second_axis` or `done`.

    The second goal only counts if it is met at or after the tick that met the first.
    """
    mode_commands = get_mode_commands(decode(commands)).drop("letter").distinct()
    series = _TIMELINE.fitted_to(ticks, commands)
    maneuver_ticks = (
        _join_active_commands(ticks, mode_commands, series)
        .select(
            "tick_id",
            "site_id",
            "ts",
            "command.command_id",
            F.col("command.tracker_mode").alias("maneuver"),
            *AXES,
        )
        .filter(F.col("maneuver").isin(*MANEUVER_GOALS))
    )
    sort_key = F.struct("ts", "tick_id")
    progress = with_running_columns(
        maneuver_ticks,
        replace(series, keys=("command_id",), order=("ts", "tick_id")),
        first_met=running_min(F.when(_meets_goal(0), sort_key)),
        second_met=running_max(F.when(_meets_goal(1), sort_key)),
    )
    phase = (
        F.when(F.isnull("first_met"), "first_axis")
        .when(F.col("second_met") >= F.col("first_met"), "done")
        .otherwise("second_axis")
    )
    return progress.select(*maneuver_ticks.columns, phase.alias("phase"))


def _join_active_commands(
    ticks: DataFrame, mode_commands: DataFrame, series: Series
) -> DataFrame:
    """Return each tick with both resulting angles and the active mode command as `command`."""
    command_struct = F.struct(*mode_commands.drop("site_id", "ts").columns)
    timeline = union_all(
        [
            ticks.distinct().select("*", F.lit(True).alias("is_tick")),
            mode_commands.select(
                "site_id",
                "ts",
                "command_id",
                command_struct.alias("given"),
                F.lit(False).alias("is_tick"),
            ),
        ]
    )
    enriched = with_running_columns(
        timeline,
        series,
        command=forward_fill(F.col("given")),
        **{axis: running_pulse_count(axis) for axis in AXES},
    )
    return enriched.filter("is_tick").select(
        *ticks.columns,
        "command",
        *(pulse_count_to_angle(axis).alias(axis) for axis in AXES),
    )


def _angle_for_axis(axis: Column) -> Column:
    return F.coalesce(*(F.when(axis == name, F.col(name)) for name in AXES))


def _meets_goal(goal_index: int) -> Column:
    conditions = []
    for maneuver, goals in MANEUVER_GOALS.items():
        axis, angle = goals[goal_index]
        conditions.append(
            F.when(
                F.col("maneuver") == maneuver, F.abs(F.col(axis) - angle) <= DEADBAND
            )
        )
    return F.coalesce(*conditions)

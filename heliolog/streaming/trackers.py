"""Streaming job that maintains each tracker's angles, target and mode from its ticks and commands.

Out-of-order and duplicate rows do not affect the result. Ticks are processed by `LIVE_POSITION`,
which also counts late ticks and flags them in the output of `read_classified_ticks`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.operators.keyed import last_per_key, merge_on_keys, union_all
from heliolog.streaming.positions import LIVE_POSITION, to_signed_ticks
from heliolog.streaming.site_state import MicroBatch, SiteStateJob
from heliolog.tracker.commands import (
    decode,
    capped_elevation,
    selected_mode,
    is_complete_target,
)
from heliolog.tracker.device import AXES
from heliolog.tracker.encoder import pulses_to_angle

_STATE_SCHEMA = (
    "site_id long, azimuth double, elevation double, updated_at timestamp, "
    "target struct<ts: timestamp, command_id: long, elevation: double, azimuth: double>, "
    "mode struct<ts: timestamp, command_id: long, tracker_mode: string>"
)


def merge_inputs(ticks: DataFrame, commands: DataFrame) -> DataFrame:
    """Union ticks and decoded commands into the input stream for `TRACKER_STATE`."""
    target = F.struct("ts", "command_id", capped_elevation(), "azimuth")
    mode = F.struct("ts", "command_id", selected_mode())
    command_updates = decode(commands).select(
        "site_id",
        "ts",
        F.when(is_complete_target(), target).alias("target"),
        F.when(selected_mode().isNotNull(), mode).alias("mode"),
    )
    return union_all([to_signed_ticks(ticks), command_updates])


def get_current_states(output: DataFrame) -> DataFrame:
    """Return each site's latest state from the `TRACKER_STATE` output, with structs flattened."""
    return last_per_key(output, ["site_id"], ["batch"]).select(
        "site_id",
        *(F.coalesce(axis, F.lit(0.0)).alias(axis) for axis in AXES),
        F.col("target.elevation").alias("target_elevation"),
        F.col("target.azimuth").alias("target_azimuth"),
        F.coalesce("mode.tracker_mode", F.lit("idle")).alias("tracker_mode"),
        "updated_at",
    )


def read_classified_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read all ticks processed by `TRACKER_STATE` at `path`, with their lateness in `arrival`."""
    return LIVE_POSITION.read_output(spark, f"{path}/ticks")


def _update_tracker_state(batch: MicroBatch) -> DataFrame:
    """Return the updated state of the sites that have rows in `batch`.

    The target and mode structs have `ts` as their first field, so the maximum is the latest.
    """
    ticks = batch.rows.filter(F.isnotnull("tick_id")).drop("target", "mode")
    angle = pulses_to_angle(F.col("set_angle"), F.col("pulses"))
    angles = LIVE_POSITION.process(ticks, batch.number, f"{batch.path}/ticks").select(
        "site_id", *(F.when(F.col("axis") == axis, angle).alias(axis) for axis in AXES)
    )
    updates = batch.rows.selectExpr(
        "site_id", "ts AS updated_at", "target", "mode", "true AS seen"
    )
    merged = merge_on_keys([batch.held.drop(*AXES), updates, angles], ["site_id"])
    return merged.filter("seen").drop("seen")


TRACKER_STATE = SiteStateJob(
    step=_update_tracker_state,
    remember=lambda updated_state, _: updated_state,
    output_schema=_STATE_SCHEMA,
    output_key="site_id",
    state_schema=_STATE_SCHEMA,
)

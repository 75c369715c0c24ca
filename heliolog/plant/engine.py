"""Detect running periods and fault episodes of the heat engines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import wall_seconds_between
from heliolog.operators.runs import find_runs, max_measure, total
from heliolog.operators.series import forward_fill, with_running_columns
from heliolog.plant.samples import BY_SITE
from heliolog.schemas import KEY

# Samples further apart than this are not treated as contiguous.
MAX_GAP_S = 300

# Reset types in descending order of severity.
_RESET_TYPES = ("service", "user", "automatic")


def is_running_without_fault() -> Column:
    """Return a condition that is true when the engine is running with no active error code."""
    return (F.col("engine_running") == 1) & (F.col("active_error_code") == 0)


def find_running_periods(engine_df: DataFrame) -> DataFrame:
    """Return one row per continuous run, with its `end_reason`: `no_data`, `fault` or `stopped`."""
    energy_col = "energy_generated_kwh"
    runs_df = find_runs(
        engine_df.select(
            *KEY, "engine_running", "active_error_code", "power_w", energy_col
        ),
        BY_SITE,
        continues=_is_within_max_gap,
        belongs=lambda row: row["engine_running"] == 1,
        summed_power=total("power_w"),
    )
    has_next_sample = _is_within_max_gap(F.col("last"), F.col("after"))
    end_reason = (
        F.when(has_next_sample & (F.col("after.active_error_code") != 0), "fault")
        .when(has_next_sample, "stopped")
        .otherwise("no_data")
    )
    return runs_df.select(
        "site_id",
        F.col("first.wall_time").alias("started_at"),
        F.col("last.wall_time").alias("ended_at"),
        F.col("length").alias("samples"),
        (F.col("summed_power") / F.col("length")).alias("mean_power_w"),
        (F.col("last")[energy_col] - F.col("first")[energy_col]).alias("energy_kwh"),
        end_reason.alias("end_reason"),
    )


def find_fault_episodes(engine_df: DataFrame) -> DataFrame:
    """Return one row per continuous run of an error code, with prior power and recovery time."""
    reset_flags = {
        reset_type: f"{reset_type}_reset_flag" for reset_type in _RESET_TYPES
    }
    code = F.col("active_error_code").alias("code")
    is_healthy = is_running_without_fault().alias("healthy")
    series = BY_SITE.sized_for(engine_df)
    # Include healthy runs, because the start of the next one is a fault's recovery time.
    runs_df = find_runs(
        engine_df.select(*KEY, code, is_healthy, "power_w", *reset_flags.values()),
        series,
        continues=lambda before, row: (before["code"] == row["code"])
        & _is_within_max_gap(before, row),
        belongs=lambda row: row["healthy"] | (row["code"] != 0),
        **{
            reset_type: max_measure(F.col(flag) == 1)
            for reset_type, flag in reset_flags.items()
        },
    )
    has_previous_sample = _is_within_max_gap(F.col("before"), F.col("first"))
    reset_kind = F.coalesce(
        *(F.when(F.col(reset_type), reset_type) for reset_type in _RESET_TYPES),
        F.lit("none"),
    )
    run_summary_df = runs_df.select(
        "site_id",
        "first.wall_time",
        F.col("last.wall_time").alias("ended_at"),
        F.col("first.code").alias("error_code"),
        F.col("length").alias("samples"),
        F.when(has_previous_sample, F.col("before.power_w")).alias("power_before_w"),
        reset_kind.alias("reset_kind"),
    )
    is_fault = F.col("error_code") != 0
    recovery_time = forward_fill(F.when(~is_fault, F.col("wall_time"))).from_the_end()
    episodes_df = with_running_columns(
        run_summary_df, series, running_again_at=recovery_time
    ).filter(is_fault)
    return episodes_df.withColumnRenamed("wall_time", "started_at")


def _is_within_max_gap(before: Column, row: Column) -> Column:
    return wall_seconds_between(before["wall_time"], row["wall_time"]) <= MAX_GAP_S

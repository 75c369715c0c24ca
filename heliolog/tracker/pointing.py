"""Dish pointing accuracy metrics.

An axis's error is its target angle minus its measured angle. As in the tracker itself, this is a
plain difference, not the shortest arc.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import wall_date, wall_seconds_between
from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.runs import count_changes, find_runs, max_measure
from heliolog.plant.samples import (
    BY_SITE,
    WEATHER_STEP_S,
    first_samples,
    build_deduplicated_series,
)
from heliolog.schemas import KEY
from heliolog.tracker.device import (
    AXES,
    DEADBAND,
    MAX_ELEVATION,
    MOTOR_TIMEOUT_S,
    target_or_null,
)

GUST_BAND_MPH = 5
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0005


def axis_error(axis: str) -> Column:
    """Return the pointing error on one axis, or null if the measurement or target is missing."""
    return target_or_null(F.col(f"sun_{axis}_angle")) - F.col(f"current_{axis}_angle")


def compute_errors_and_directions(
    dish: DataFrame, deadband: float = DEADBAND
) -> DataFrame:
    """Compute each row's error and required drive direction per axis: 1, -1, or 0 for none."""

    def drive_direction(error: Column) -> Column:
        return (
            F.when(error > deadband, 1)
            .when(error < -deadband, -1)
            .when(error.isNotNull(), 0)
        )

    return dish.select(
        "row_id",
        *KEY,
        *(axis_error(axis).alias(f"{axis}_error") for axis in AXES),
        *(
            drive_direction(axis_error(axis)).alias(f"{axis}_direction")
            for axis in AXES
        ),
    )


def find_off_target_episodes(
    dish: DataFrame, deadband: float = DEADBAND, timeout_s: int = MOTOR_TIMEOUT_S
) -> DataFrame:
    """Find runs of consecutive off-target samples per axis. A gap over `timeout_s` ends a run."""

    def elapsed_seconds(start: Column, end: Column) -> Column:
        return wall_seconds_between(start["wall_time"], end["wall_time"])

    series = build_deduplicated_series(dish)
    episodes = find_runs(
        _unpivot_axes(series.in_slices(_select_axis_errors(dish)).drop("row_id")),
        replace(series, keys=("site_id", "axis")),
        continues=lambda previous, sample: elapsed_seconds(previous, sample)
        <= timeout_s,
        belongs=lambda sample: F.abs(sample["error"]) > deadband,
        max_error=max_measure(F.abs("error")),
        reversals=count_changes(lambda sample: F.signum(sample["error"])),
    )
    duration = elapsed_seconds(F.col("first"), F.col("last"))
    return episodes.select(
        "site_id",
        "axis",
        F.col("first.wall_time").alias("started_at"),
        F.col("last.wall_time").alias("ended_at"),
        duration.alias("duration_s"),
        F.col("length").alias("samples"),
        "max_error",
        "reversals",
        (duration > timeout_s).alias("timed_out"),
    )


def compute_daily_accuracy(dish: DataFrame, deadband: float = DEADBAND) -> DataFrame:
    """Compute the on-target share and RMS errors per site and day.

    Both metrics use only the samples that have a non-null error on both axes.
    """
    abs_error = max_abs_error()
    has_both_errors = abs_error.isNotNull()
    on_target_count = F.count_if(abs_error <= deadband)
    return (
        first_samples(dish)
        .groupBy("site_id", wall_date())
        .agg(
            F.count("*").alias("samples"),
            F.count(abs_error).alias("judged"),
            on_target_count.alias("on_target"),
            F.count_if(
                has_both_errors & (F.col("sun_elevation_angle") >= MAX_ELEVATION)
            ).alias("capped"),
            F.try_divide(on_target_count, F.count(abs_error)).alias("on_target_share"),
            *(
                F.sqrt(F.avg(F.when(has_both_errors, axis_error(axis) ** 2))).alias(
                    f"rms_{axis}_error"
                )
                for axis in AXES
            ),
        )
    )


def compute_accuracy_per_gust_band(
    dish: DataFrame, weather: DataFrame, deadband: float = DEADBAND
) -> DataFrame:
    """Aggregate sample counts and pointing error per site and speed band of the latest gust."""
    errors = (
        first_samples(dish)
        .select(*KEY, max_abs_error().alias("miss"))
        .dropna(subset="miss")
    )
    gusts = weather.select(*KEY, "wind_gust").filter(F.isnotnull("wind_gust"))
    band = F.floor(F.col("wind.wind_gust") / GUST_BAND_MPH) * GUST_BAND_MPH
    return (
        as_of_join(errors, BY_SITE, wind=AsOfLookup(gusts, WEATHER_STEP_S))
        .filter(F.isnotnull("wind"))
        .groupBy("site_id", band.alias("gust_band"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("miss") > deadband).alias("off_target"),
            F.avg("miss").alias("mean_miss"),
        )
    )


def estimate_error_quantiles(dish: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute error per site and axis, using mergeable sketches."""
    abs_error = F.abs("error")
    estimates = F.percentile_approx(
        abs_error, list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        _unpivot_axes(_select_axis_errors(dish))
        .filter(abs_error.isNotNull())
        .groupBy("site_id", "axis")
        .agg(
            F.count("*").alias("n_errors"),
            F.max(abs_error).alias("max_error"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _select_axis_errors(dish: DataFrame) -> DataFrame:
    return dish.select("row_id", *KEY, *(axis_error(axis).alias(axis) for axis in AXES))


def _unpivot_axes(errors: DataFrame) -> DataFrame:
    """Unpivot to one row per axis using `inline`, which preserves partitioning unlike `unpivot`."""
    axis_structs = (
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("error")) for axis in AXES
    )
    return errors.select("*", F.inline(F.array(*axis_structs))).drop(*AXES)


def max_abs_error() -> Column:
    """Return the greater of the two absolute axis errors, or null if either is null."""
    azimuth, elevation = (F.abs(axis_error(axis)) for axis in AXES)
    return F.when(
        azimuth.isNotNull() & elevation.isNotNull(), F.greatest(azimuth, elevation)
    )

"""Edge detection on the raw pin levels of the encoder sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import MINUTE_S, floor_instant
from heliolog.operators.series import (
    Running,
    Series,
    drop_copies,
    lag_value,
    last_n_values,
    with_running_columns,
)
from heliolog.tracker.device import CONTROL_TICK_MS, STABLE_PIN_SAMPLES

# Sensors are sampled at 200 Hz, so use short time slices.
_BY_SENSOR = Series(
    ("site_id", "axis", "sensor"), ("ts", "sample_id"), 5 * MINUTE_S, drop_copies
)


def detect_stable_edges(
    samples: DataFrame, debounce_samples: int = STABLE_PIN_SAMPLES
) -> DataFrame:
    """Return the samples at which a level has held for exactly `debounce_samples` in a row."""
    level = F.col("pin_level")
    is_stable = F.slice("levels", 1, debounce_samples) == F.array_repeat(
        level, debounce_samples
    )
    is_new_level = ~F.get("levels", debounce_samples).eqNullSafe(level)
    history = _with_sensor_running_values(
        samples, levels=last_n_values(level, debounce_samples + 1)
    )
    return history.filter(is_stable & is_new_level).drop("levels")


def count_pulses_per_tick(
    samples: DataFrame, tick_ms: int = CONTROL_TICK_MS
) -> DataFrame:
    """Count samples and level changes across both sensors, per site, axis and control tick."""
    level = F.col("pin_level")
    tick_start = floor_instant(F.col("ts"), tick_ms * 1_000).alias("tick_start")
    return (
        _with_sensor_running_values(samples, level_before=lag_value(level))
        .groupBy("site_id", "axis", tick_start)
        .agg(
            F.count("*").alias("samples"),
            F.count_if(level != F.col("level_before")).alias("pulses"),
        )
    )


def _with_sensor_running_values(samples: DataFrame, **columns: Running) -> DataFrame:
    """Drop duplicates and samples with a null level, then add running columns per sensor."""
    valid_samples = samples.filter(F.isnotnull("pin_level"))
    levels = valid_samples.select(
        "sample_id", "site_id", "axis", "sensor", "ts", "pin_level"
    )
    return with_running_columns(levels, _BY_SENSOR.fitted_to(samples), **columns)

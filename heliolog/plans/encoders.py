"""Jobs that process tracker encoder pin samples and pulses. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from heliolog.schemas import PIN_SAMPLES, PULSE_TICKS, TRACKER_COMMANDS, TRACKER_POLLS
from heliolog.tracker import encoder, motion, pins
from heliolog.warehouse import Warehouse


def debounce_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce pin samples, emitting an edge once a level has been stable for four samples."""
    return pins.detect_stable_edges(Warehouse(spark, data_dir).read(PIN_SAMPLES))


def count_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw edges from both sensors of each axis per 100 ms control tick."""
    return pins.count_pulses_per_tick(Warehouse(spark, data_dir).read(PIN_SAMPLES))


def integrate_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each axis's angle after every tick from pulses and manual calibrations."""
    return encoder.compute_axis_angles(Warehouse(spark, data_dir).read(PULSE_TICKS))


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoder angle's drift at each manual recalibration of an axis."""
    return encoder.compute_calibration_drift(
        Warehouse(spark, data_dir).read(PULSE_TICKS)
    )


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to its tracker's active target."""
    warehouse = Warehouse(spark, data_dir)
    return encoder.join_active_targets(
        warehouse.read(PULSE_TICKS), warehouse.read(TRACKER_COMMANDS)
    )


def encoder_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported angles with those reconstructed from pulses per day to detect lost ticks."""
    warehouse = Warehouse(spark, data_dir)
    return encoder.compare_with_reports(
        warehouse.read(PULSE_TICKS), warehouse.read(TRACKER_POLLS)
    )


def jog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each manual motor run with its pulse count and final angle."""
    warehouse = Warehouse(spark, data_dir)
    return motion.compute_jog_runs(
        warehouse.read(TRACKER_COMMANDS), warehouse.read(PULSE_TICKS)
    )


def maneuver_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tick of a stow or wake maneuver as `first_axis`, `second_axis` or `done`."""
    warehouse = Warehouse(spark, data_dir)
    return motion.compute_maneuver_progress(
        warehouse.read(TRACKER_COMMANDS), warehouse.read(PULSE_TICKS)
    )

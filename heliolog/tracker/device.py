"""Tracker firmware limits and protocol constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("azimuth", "elevation")

# Limits built into the firmware.
PULSES_PER_DEGREE = 792.22
MAX_ELEVATION = 86.5
DEADBAND = 0.1
NO_TARGET = -999.0
CONTROL_TICK_MS = 100
MOTOR_TIMEOUT_S = 120
STABLE_PIN_SAMPLES = 4

# Timings that depend on the link between host and tracker.
HEARTBEAT_TIMEOUT_S = {"wifi": 25, "serial": 45}
REPORT_PERIOD_S = {"wifi": 2, "serial": 1}

# Command kinds, indexed by 0-based class number. Any higher class is a debug command.
COMMAND_KINDS = ("target", "menu", "set_azimuth", "set_elevation", "heartbeat", "debug")

# The mode that each menu letter selects.
MODE_BY_LETTER = {
    "t": "track",
    "s": "stow",
    "w": "wake",
    "m": "idle",
    "z": "idle",
    **dict.fromkeys("abcde", "jog"),
}

# The axis and direction (1 up, 0 down) that each jog letter drives. The letter "a" stops the jog.
JOG_BY_LETTER = {
    "b": ("azimuth", 1),
    "c": ("azimuth", 0),
    "d": ("elevation", 1),
    "e": ("elevation", 0),
}

# The two (axis, angle) goals of each maneuver, in execution order.
MANEUVER_GOALS = {
    "stow": (("azimuth", 180.0), ("elevation", 270.0)),
    "wake": (("elevation", 0.0), ("azimuth", 180.0)),
}

# The messages that announce a mode: wifi protocol first, then serial protocol.
MODE_BY_ANNOUNCEMENT = {
    "mm": "idle",
    "st t": "track",
    "st s p": "stow",
    "st w p": "wake",
    "HB_f": "jog",
    "main menu": "idle",
    "starting tracking": "track",
    "starting store program": "stow",
    "starting waking program": "wake",
    "motor test": "jog",
}

# The messages that report a fault, after which the tracker is idle.
FAULTS = ("track timeout", "motor timeout", "HB failure")


def timing_for_link(timings: dict[str, int]) -> Column:
    """Look up the timing for a row's `link_type`, defaulting to wifi unless it is serial."""
    return F.when(F.col("link_type") == "serial", timings["serial"]).otherwise(
        timings["wifi"]
    )


def target_or_null(angle: Column) -> Column:
    """Replace the `NO_TARGET` sentinel in a reported target angle with null."""
    return F.nullif(angle, F.lit(NO_TARGET))

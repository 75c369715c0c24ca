"""Solar position calculation and the tracker targets derived from it.

Positions use the Astronomical Almanac's low-precision formulas (Michalsky 1988), accurate to 0.01
degrees from 1950 to 2050, with Saemundsson's (1986) refraction for a standard atmosphere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.angles import angular_separation
from heliolog.functions.times import (
    DAY_S,
    MICROS_PER_S,
    MINUTE_S,
    floor_to,
    to_instant,
    utc_date,
)
from heliolog.session import get_fixed_partition_count
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.commands import decode, is_complete_target

# Below this elevation, targets depend too much on refraction to be audited.
MIN_AUDITED_ELEVATION = 10

_COORDINATES = ("latitude", "longitude")
_ANGLES = ("elevation", "azimuth")

# Each step may reference columns from earlier steps. Angles are in radians unless the name
# indicates otherwise.
_SUN_STEPS = (
    {
        "_anomaly": "radians(357.528D + 0.9856003D * _days)",
        "_obliquity": "radians(23.439D - 0.0000004D * _days)",
        "_sidereal": "radians(280.46061837D + 360.98564736629D * _days + longitude)",
        "_latitude": "radians(latitude)",
    },
    {
        "_ecliptic": "radians(280.460D + 0.9856474D * _days"
        " + 1.915D * sin(_anomaly) + 0.020D * sin(2 * _anomaly))"
    },
    {
        "_x": "cos(_ecliptic)",
        "_y": "cos(_obliquity) * sin(_ecliptic)",
        "_z": "sin(_obliquity) * sin(_ecliptic)",
    },
    {
        "_meridian": "_x * cos(_sidereal) + _y * sin(_sidereal)",
        "_east": "_y * cos(_sidereal) - _x * sin(_sidereal)",
    },
    {
        "_north": "_z * cos(_latitude) - _meridian * sin(_latitude)",
        "_up": "_z * sin(_latitude) + _meridian * cos(_latitude)",
    },
    {"_true_degrees": "degrees(atan2(_up, sqrt(_east * _east + _north * _north)))"},
    {
        # Skip the refraction correction once the sun's upper limb is below the horizon.
        "elevation": "_true_degrees + if(_true_degrees < -0.8333D, 0,"
        " 1.02D / 60 * cot(radians(_true_degrees + 10.3D / (_true_degrees + 5.11D))))",
        "azimuth": "pmod(degrees(atan2(_east, _north)), 360)",
    },
)


def with_sun_position(df: DataFrame) -> DataFrame:
    """Add the sun's apparent `elevation` and `azimuth` (clockwise from north), in degrees.

    `df` must contain `ts`, `latitude` and `longitude`. Both angles are null if any input is null.
    """
    j2000_epoch_s = 946_728_000
    days_since_j2000 = (F.unix_micros("ts") / MICROS_PER_S - j2000_epoch_s) / DAY_S
    result_df = df.withColumn("_days", days_since_j2000)
    for step in _SUN_STEPS:
        result_df = result_df.withColumns(
            {name: F.expr(formula) for name, formula in step.items()}
        )
    return result_df.select(*df.columns, *_ANGLES)


def join_sun_positions(readings_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add each reading's UTC timestamp as `ts` and the sun position at its site."""
    with_site_df = with_site_columns(readings_df, sites_df, "time_zone", *_COORDINATES)
    with_ts_df = with_site_df.withColumn(
        "ts", to_instant(F.col("wall_time"), F.col("time_zone"))
    )
    return with_sun_position(with_ts_df).select(*readings_df.columns, "ts", *_ANGLES)


def generate_minute_targets(site_dates_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Generate a sun target and its command text for every minute of each site's `utc_date`.

    Uses the coordinates in effect at each minute. Minutes without coordinates are dropped.
    """
    day_start_s = F.unix_date("utc_date").cast("long") * DAY_S
    first_minute_s = F.greatest(day_start_s, "from_s")
    last_minute_s = F.least(day_start_s + DAY_S, "until_s") - MINUTE_S
    minutes_df = (
        site_dates_df.join(_get_coordinate_intervals(sites_df), "site_id")
        .filter(first_minute_s <= last_minute_s)
        # Repartition before exploding each day into 1,440 rows.
        .repartition(get_fixed_partition_count(sites_df.sparkSession))
        .withColumn(
            "second",
            F.explode(F.sequence(first_minute_s, last_minute_s, F.lit(MINUTE_S))),
        )
        .select("site_id", F.timestamp_seconds("second").alias("ts"), *_COORDINATES)
    )
    centidegrees = {axis: F.rint(F.col(axis) * 100).try_cast("int") for axis in _ANGLES}
    decimal_angles = (value * F.expr("0.01BD") for value in centidegrees.values())
    return with_sun_position(minutes_df).select(
        *minutes_df.columns,
        *((value / 100).alias(axis) for axis, value in centidegrees.items()),
        F.concat_ws(",", F.lit("0"), *decimal_angles).alias("wire_text"),
    )


def compute_target_errors(commands_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Aggregate the angular separation between sent targets and the sun, per site and UTC date."""
    elevation = F.col("elevation")
    targets_df = (
        decode(commands_df)
        .filter(
            is_complete_target()
            & (elevation > MIN_AUDITED_ELEVATION)
            & (elevation <= 90)
        )
        .select("command_id", "site_id", "ts", F.struct(*_ANGLES).alias("sent"))
        .distinct()
    )
    with_site_df = with_site_columns(targets_df, sites_df, *_COORDINATES).dropna(
        subset=list(_COORDINATES)
    )
    separation = angular_separation(
        F.col("sent.elevation"), F.col("sent.azimuth"), elevation, F.col("azimuth")
    )
    return (
        with_sun_position(with_site_df)
        .withColumn("apart", separation)
        .groupBy("site_id", utc_date(F.col("ts")).alias("utc_date"))
        .agg(
            F.count("*").alias("targets"),
            # Cap the mean at the max: rounding can push the mean of equal values above them.
            F.least(F.avg("apart"), F.max("apart")).alias("mean_separation"),
            F.max("apart").alias("max_separation"),
        )
    )


def _get_coordinate_intervals(sites_df: DataFrame) -> DataFrame:
    """Return each site's coordinates per interval [`from_s`, `until_s`); null means unbounded."""
    interval_start = F.col("from_s")

    def get_effective_time(correction: Column) -> Column:
        entered_micros = F.unix_micros(correction["entered_at"])
        return (
            -floor_to(-entered_micros, MINUTE_S * MICROS_PER_S) / MICROS_PER_S
        ).cast("long")

    def get_effective_value(name: str) -> Column:
        candidates = F.transform(
            "corrections",
            lambda correction, index: F.when(
                (get_effective_time(correction) <= interval_start)
                & correction[name].isNotNull(),
                F.struct(
                    correction["entered_at"], index, correction[name].alias("value")
                ),
            ),
        )
        return F.coalesce(F.array_max(candidates)["value"], name).alias(name)

    change_times = F.coalesce(F.transform("corrections", get_effective_time), F.array())
    interval_starts = F.array_union(change_times, F.array(F.lit(None).cast("long")))
    interval_end = F.array_min(
        F.filter(change_times, lambda t: interval_start.isNull() | (t > interval_start))
    )
    return (
        sites_df.withColumn("from_s", F.explode(interval_starts))
        .select(
            "site_id",
            interval_start,
            interval_end.alias("until_s"),
            *map(get_effective_value, _COORDINATES),
        )
        .dropna(subset=list(_COORDINATES))
    )

"""Arithmetic on angles in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap(angle: Column) -> Column:
    """Normalize an angle to [0, 360)."""
    # abs() clears the negative zero that pmod returns for negative multiples of 360.
    return F.abs(F.pmod(angle, 360.0))


def signed_angle_difference(start: Column, end: Column) -> Column:
    """Return the signed angle from `start` to `end`, in [-180, 180)."""
    return wrap(end - start + 180.0) - 180.0


def absolute_angle_difference(angle_a: Column, angle_b: Column) -> Column:
    """Return the smallest unsigned difference between two angles, in [0, 180]."""
    return F.least(wrap(angle_a - angle_b), wrap(angle_b - angle_a))


def angular_separation(
    elevation: Column, azimuth: Column, other_elevation: Column, other_azimuth: Column
) -> Column:
    """Return the great-circle angle between two sky positions, using the haversine formula."""

    def haversine(angle: Column) -> Column:
        return F.pow(F.sin(F.radians(angle) / 2), 2)

    cos_product = F.cos(F.radians(elevation)) * F.cos(F.radians(other_elevation))
    hav_separation = haversine(elevation - other_elevation) + cos_product * haversine(
        wrap(azimuth) - other_azimuth
    )
    return F.degrees(
        2 * F.atan2(F.sqrt(hav_separation), F.sqrt(F.abs(1 - hav_separation)))
    )

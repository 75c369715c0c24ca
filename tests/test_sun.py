"""Test sun positions against a published example and against Meeus's more precise formulas."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from heliolog.plans import dishes
from heliolog.plans.shared_sql import COMMANDS_CTE, ZONES_CTE, utc_date
from heliolog.tracker.sun import with_sun_position
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import parametrize_job


def meeus_sun_position(df: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return apparent elevation and azimuth (Astronomical Algorithms, ch. 12, 13, 16 and 25)."""
    days = (df.ts - pd.Timestamp("2000-01-01 12:00Z")) / pd.Timedelta(days=1)
    t = days / 36_525
    anomaly = np.radians(357.52911 + 35_999.05029 * t)
    node = np.radians(125.04 - 1_934.136 * t)
    centre = (1.914602 - 0.004817 * t) * np.sin(anomaly) + 0.019993 * np.sin(
        2 * anomaly
    )
    apparent_lon = np.radians(
        280.46646 + 36_000.76983 * t + centre - 0.00569 - 0.00478 * np.sin(node)
    )
    obliquity = np.radians(23.439291 - 0.0130042 * t + 0.00256 * np.cos(node))
    declination = np.arcsin(np.sin(obliquity) * np.sin(apparent_lon))
    right_ascension = np.arctan2(
        np.cos(obliquity) * np.sin(apparent_lon), np.cos(apparent_lon)
    )
    hour_angle = (
        np.radians(280.46061837 + 360.98564736629 * days + df.longitude)
        - right_ascension
    )
    sin_lat = np.sin(np.radians(df.latitude))
    cos_lat = np.cos(np.radians(df.latitude))
    sin_elevation = sin_lat * np.sin(declination) + cos_lat * np.cos(
        declination
    ) * np.cos(hour_angle)
    true_elevation = np.degrees(np.arcsin(sin_elevation))
    azimuth_from_south = np.arctan2(
        np.sin(hour_angle), np.cos(hour_angle) * sin_lat - np.tan(declination) * cos_lat
    )
    refraction = (
        1.02 / 60 / np.tan(np.radians(true_elevation + 10.3 / (true_elevation + 5.11)))
    )
    return (
        true_elevation + refraction.where(true_elevation > -1, 0),
        np.degrees(azimuth_from_south) + 180,
    )


def angle_from_sun(df: pd.DataFrame) -> pd.Series:
    sun_elevation, sun_azimuth = map(np.radians, meeus_sun_position(df))
    elevation = np.radians(df.elevation)
    horizontal_term = (
        np.cos(sun_elevation)
        * np.cos(elevation)
        * np.cos(sun_azimuth - np.radians(df.azimuth))
    )
    return np.degrees(
        np.arccos(
            (np.sin(sun_elevation) * np.sin(elevation) + horizontal_term).clip(-1, 1)
        )
    )


def assert_points_at_the_sun(df: pd.DataFrame) -> None:
    assert len(df)
    assert (angle_from_sun(df) <= np.where(df.elevation > 2, 0.02, 1)).all()
    assert df.azimuth.between(0, 360).all() and df.elevation.between(-90, 90).all()


def test_sun_position_matches_reda_and_andreas_example(spark):
    rows = [(datetime(2003, 10, 17, 19, 30, 30, tzinfo=UTC), 39.742476, -105.1786)]
    sun = with_sun_position(
        spark.createDataFrame(rows, ["ts", "latitude", "longitude"])
    ).first()
    assert (sun.elevation, sun.azimuth) == pytest.approx(
        (90 - 50.11162, 194.34024), abs=0.015
    )


@parametrize_job(dishes.sun_position)
def test_adds_utc_timestamp_and_sun_position_to_readings(dataset, job):
    readings = dataset.sql(
        f"WITH {ZONES_CTE} SELECT row_id, wall_time, zone, latitude, longitude FROM stored_irradiance "
        "LEFT JOIN zones USING (site_id) LEFT JOIN sites USING (site_id)"
    )
    expected_timestamps = (
        (row_id, zone and wall_time.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC))
        for row_id, wall_time, zone, *_ in collect_rows(readings)
    )
    assert_same_rows(
        collect_rows(dataset.result(job), "row_id", "ts"), expected_timestamps
    )

    result_df = dataset.result(job).to_pandas().merge(readings.to_pandas(), on="row_id")
    has_inputs = result_df[["ts", "latitude", "longitude"]].notna().all(axis=1)
    assert result_df.loc[~has_inputs, ["elevation", "azimuth"]].isna().all(axis=None)
    assert_points_at_the_sun(result_df[has_inputs])


@parametrize_job(dishes.target_schedule)
def test_schedule_uses_point_in_time_coordinates(dataset, job):
    def get_value_as_of(site, field, as_of_ts):
        corrections = [c for c in site["corrections"] or [] if c and c["entered_at"]]
        applicable = [
            c
            for c in corrections
            if c["entered_at"] <= as_of_ts and c[field] is not None
        ]
        return [site, *sorted(applicable, key=lambda c: c["entered_at"])][-1][field]

    site_days = dataset.sql(
        f"SELECT * FROM sites JOIN (SELECT DISTINCT site_id, {utc_date('ts')} AS utc_date "
        "FROM tracker_commands) USING (site_id)"
    )
    expected_rows = (
        (
            day["site_id"],
            ts,
            get_value_as_of(day, "latitude", ts),
            get_value_as_of(day, "longitude", ts),
        )
        for day in site_days.to_pylist()
        for ts in pd.date_range(day["utc_date"], periods=1_440, freq="min", tz="UTC")
    )
    schedule = dataset.result(job)
    assert_same_rows(
        collect_rows(schedule, "site_id", "ts", "latitude", "longitude"),
        (row for row in expected_rows if None not in row),
    )
    assert_points_at_the_sun(schedule.to_pandas())
    for elevation, azimuth, wire_text in collect_rows(
        schedule, "elevation", "azimuth", "wire_text"
    ):
        assert (elevation, azimuth) == (round(elevation, 2), round(azimuth, 2))
        assert wire_text == f"0,{elevation:.2f},{azimuth:.2f}"


@parametrize_job(dishes.target_sun_audit)
def test_audit_reports_daily_angular_error_of_sent_targets(dataset, job):
    targets_df = dataset.frame(
        f"WITH {COMMANDS_CTE} SELECT site_id, {utc_date('ts')} AS utc_date, ts, latitude, longitude, "
        "first_number AS elevation, second_number AS azimuth FROM commands JOIN sites "
        "USING (site_id) WHERE class_no = 0 AND first_number > 10 AND first_number <= 90"
    ).dropna()
    errors_by_site_day = angle_from_sun(targets_df).groupby(
        [targets_df.site_id, targets_df.utc_date]
    )
    expected_df = errors_by_site_day.agg(["size", "mean", "max"])
    audit_df = (
        dataset.result(job).to_pandas().set_index(["site_id", "utc_date"]).sort_index()
    )
    assert list(audit_df.index) == list(expected_df.index)
    np.testing.assert_allclose(audit_df, expected_df, atol=0.02)

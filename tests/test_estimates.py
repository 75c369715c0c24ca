"""Test that sketch-based approximate aggregations stay within their stated error bounds."""

import math

import numpy as np
import pytest

from heliolog.plans import dishes, dishes_sql, fleet
from heliolog.plant.coverage import compute_monthly_coverage
from tests.compare import collect_rows
from tests.datasets import parametrize_job


@parametrize_job(dishes.approx_pointing_quantiles)
def test_approx_quantiles_are_within_rank_error_bound(dataset, job):
    errors = dataset.frame(dishes_sql.POINTING_ERRORS)
    groups = {
        (site_id, axis): np.sort(site_errors.abs())
        for axis in ("azimuth", "elevation")
        for site_id, site_errors in errors[f"{axis}_error"]
        .dropna()
        .groupby(errors.site_id)
    }
    rows = collect_rows(dataset.result(job))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for site_id, axis, n, max_error, *estimates in rows:
        exact = groups[site_id, axis]
        assert (n, max_error) == (len(exact), exact[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n) + 1, n)
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]


@parametrize_job(fleet.approx_fleet_coverage)
def test_coverage_is_within_five_percent(dataset, job):
    exact = {
        (feed, month): counts
        for feed in ("engine", "weather", "irradiance", "dish", "meter")
        for month, *counts in collect_rows(
            dataset.sql(
                "SELECT date_trunc('month', wall_time)::DATE, count(*), count(DISTINCT site_id), "
                "count(DISTINCT (site_id, date_trunc('minute', wall_time))) "
                f"FROM stored_{feed} GROUP BY ALL"
            )
        )
    }
    rows = collect_rows(dataset.result(job))
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for feed, month, n_rows, *estimates in rows:
        assert n_rows == exact[feed, month][0]
        for estimate, count in zip(estimates, exact[feed, month][1:], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    def estimate_coverage(n_copies, n_partitions):
        df = spark.range(200_000 * n_copies, numPartitions=n_partitions).selectExpr(
            "id % 200000 AS site_id", "TIMESTAMP_NTZ '2024-06-03 12:00:00' AS wall_time"
        )
        return collect_rows(
            compute_monthly_coverage({"dish": df}), "n_sites", "site_minutes"
        )[0]

    assert (
        estimate_coverage(1, 1)
        == estimate_coverage(3, 7)
        == pytest.approx((200_000, 200_000), rel=0.05)
    )

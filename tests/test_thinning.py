"""Test that parallel per-day thinning exactly matches a sequential pass over each site."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa

from heliolog.plans import dishes
from heliolog.plans.shared_sql import DISH_SAMPLES
from heliolog.schemas import DISH
from heliolog.tracker import thinning
from heliolog.tracker.thinning import thin_positions
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import parametrize_job


def reference_thin_positions(samples):
    retained = []
    for site_id, wall_time, elevation, azimuth in sorted(
        row for row in samples if None not in row
    ):
        last = retained[-1] if retained and retained[-1][0] == site_id else None
        if last and abs(elevation - last[2]) <= 0.1 and abs(azimuth - last[3]) <= 0.1:
            last[4] += 1
        else:
            retained.append([site_id, wall_time, elevation, azimuth, 1])
    return map(tuple, retained)


@parametrize_job(dishes.thin_dish_history)
def test_thinned_dish_history_matches_reference(dataset, job):
    columns = "site_id, wall_time, current_elevation_angle, current_azimuth_angle"
    samples = collect_rows(dataset.sql(f"SELECT {columns} FROM {DISH_SAMPLES}"))
    assert_same_rows(
        collect_rows(dataset.result(job)), reference_thin_positions(samples)
    )


def test_thinning_carries_state_across_day_boundaries(spark):
    rng = random.Random(3)
    step_fns = (
        lambda: 0.0,
        lambda: 0.0007,
        lambda: 0.013,
        lambda: rng.gauss(0, 0.01),
        lambda: rng.choice((-0.1, 0.1, 0.05)),
        lambda: rng.choice((0, 0, 0, 0, 0, 0, 0, 3)),
    )
    samples = []
    for site_id, step_fn in enumerate(step_fns):
        wall_time = datetime(1969, 12, 25)
        elevation = 40.0
        azimuth = 0.0
        for _ in range(700):
            wall_time += timedelta(minutes=rng.choices((1, 30, 2_000), (30, 30, 1))[0])
            elevation = elevation + step_fn()
            azimuth = azimuth - step_fn()
            samples.append((site_id, wall_time, elevation, azimuth))
    dish_df = spark.createDataFrame(
        [(1, *row, None, None) for row in samples], DISH.schema
    )
    assert_same_rows(thin_positions(dish_df), reference_thin_positions(samples))


def test_slow_drift_produces_one_compact_summary_row_per_span():
    summaries = []
    for day in range(thinning.SPAN_DAYS):
        seconds = day * 4_000 + np.arange(4_000)
        samples = {
            "second": seconds,
            "elevation": seconds / 20_000,
            "azimuth": seconds * 0.0,
        }
        table = pa.table({"site_id": [1] * 4_000, "day": [day] * 4_000, **samples})
        summaries.append(thinning._summarise_day(table, 0.1))
    (entry_points,) = thinning._summarise_span(pa.concat_tables(summaries), 0.1)[
        "entrances"
    ]
    assert len(entry_points) / thinning._WIDTH < 4_000 * thinning.SPAN_DAYS / 10

"""Test that time-series operators match a plain Python reference regardless of slice width."""

import random
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from heliolog.functions.times import wall_seconds_between
from heliolog.operators import runs, series
from heliolog.operators.asof import (
    AsOfLookup,
    SlidingSum,
    as_of_join,
    sparse_as_of_join,
    with_sliding_sums,
)
from heliolog.operators.series import Series, with_running_columns
from tests.compare import assert_same_rows

START = datetime(2024, 3, 10, 1, 58)


def random_rows(seed, count=150):
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaab"),
            rng.randrange(-40, 200),
            n,
            rng.choice((None, 1, 1, 1, 2, 5)),
        )
        for n in range(count)
    ]


def create_timestamped_df(spark, rows):
    data = [
        (key, START + timedelta(seconds=offset_s), *rest)
        for key, offset_s, *rest in rows
    ]
    return spark.createDataFrame(
        data, "key string, time timestamp_ntz, id long, value long"
    )


@pytest.mark.parametrize("slice_width", [1, 17, 10_000, None])
def test_running_values(spark, slice_width):
    rows, expected = random_rows(1), []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, _, ids, values = zip(*group, strict=True)
        for index, row_id in enumerate(ids):
            prefix = values[: index + 1]
            non_null = [value for value in prefix if value is not None]
            reset_index = max(
                (n for n in range(index + 1) if values[n] == 5), default=None
            )
            expected.append(
                (
                    row_id,
                    (None, *values)[index],
                    (*values, None)[index + 1],
                    (None, *non_null)[-1],
                    max(filter(None, values[:index]), default=None),
                    min(non_null, default=None),
                    len(values) - index,
                    None if reset_index is None else ids[reset_index],
                    sum(filter(None, prefix[reset_index:])),
                    list(prefix[::-1][:3]),
                )
            )

    value = F.col("value")
    result = with_running_columns(
        create_timestamped_df(spark, rows),
        Series(("key",), ("time", "id"), slice_width),
        before=series.lag_value(value),
        after=series.lead_value(value),
        known=series.forward_fill(value),
        greatest_before=series.running_max(value).before_row(),
        least=series.running_min(value),
        to_go=series.running_count().from_the_end(),
        tally=series.running_sum_with_reset(value, F.when(value == 5, F.col("id"))),
        last_three=series.last_n_values(value, 3),
    )
    flattened_df = result.select(*result.columns[:-2], "tally.*", "last_three")
    assert_same_rows(flattened_df.drop("key", "time", "value"), expected)


@pytest.mark.parametrize("slice_width", [1, 17, 10_000, None])
def test_runs(spark, slice_width):
    rows = sorted({row[:2]: row for row in random_rows(5, count=300)}.values())
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        _, times, ids, values = zip(*group, strict=True)
        breaks = [
            n
            for n in range(1, len(ids))
            if times[n] - times[n - 1] > 3 or None in values[n - 1 : n + 1]
        ]
        for start, end in pairwise([0, *breaks, len(ids)]):
            if None not in (run := values[start:end]):
                boundary_ids = (
                    (None, *ids)[start],
                    ids[start],
                    ids[end - 1],
                    (*ids, None)[end],
                )
                changes = sum(a != b for a, b in pairwise(run))
                expected.append(
                    (key, *boundary_ids, len(run), sum(run), max(run), changes)
                )

    result = runs.find_runs(
        create_timestamped_df(spark, rows),
        Series(("key",), ("time",), slice_width),
        continues=lambda prev, row: wall_seconds_between(prev["time"], row["time"])
        <= 3,
        belongs=lambda row: row["value"] > 0,
        total=runs.total("value"),
        peak=runs.max_measure(F.col("value")),
        changes=runs.count_changes(lambda row: row["value"]),
    )
    boundary_ids = (
        F.col(f"{name}.id").alias(name) for name in ("before", "first", "last", "after")
    )
    assert_same_rows(
        result.select("key", *boundary_ids, "length", "total", "peak", "changes"),
        expected,
    )


@pytest.mark.parametrize(
    ("join", "forward", "left_rows"),
    [
        (as_of_join, False, 150),
        (partial(as_of_join, forward=True), True, 150),
        (sparse_as_of_join, False, 20),
    ],
)
@pytest.mark.parametrize(
    ("tolerance_s", "slice_width"), [(None, 7), (0, 7), (9, 4), (9, 60)]
)
def test_as_of_join(spark, join, forward, left_rows, tolerance_s, slice_width):
    left = random_rows(2, left_rows)
    right = random_rows(3, count=60)
    sign = -1 if forward else 1

    def find_match(key, offset_s):
        max_gap_s = 10_000 if tolerance_s is None else tolerance_s
        candidates = [
            row
            for row in right
            if row[0] == key and 0 <= sign * (offset_s - row[1]) <= max_gap_s
        ]
        return (min if forward else max)(candidates)[2:] if candidates else (None, None)

    result = join(
        create_timestamped_df(spark, left),
        Series(("key",), ("time",), slice_width),
        found=AsOfLookup(
            create_timestamped_df(spark, right), tolerance_s, ties=("id",)
        ),
    )
    assert_same_rows(
        result.select("id", F.col("found.id").alias("found_id"), "found.value"),
        ((row_id, *find_match(key, offset_s)) for key, offset_s, row_id, _ in left),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_breaks_timestamp_ties_across_slices(spark, forward):
    tied_df = spark.range(5_000).selectExpr(
        "1 AS key", "timestamp_seconds(10) AS time", "id"
    )
    left_df = spark.range(9, 12).selectExpr(
        "1 AS key", "timestamp_seconds(id) AS time", "id"
    )
    result = as_of_join(
        left_df,
        Series(("key",), ("time",), slice_width=None),
        forward=forward,
        odd=AsOfLookup(tied_df.filter("id % 2 = 1"), 1, ties=("id",)),
        even=AsOfLookup(tied_df.filter("id % 2 = 0"), 1, ties=("id",)),
    )
    matches_df = result.selectExpr("id", "odd.id AS odd_id", "even.id AS even_id")
    if forward:
        assert_same_rows(matches_df, [(9, 1, 0), (10, 1, 0), (11, None, None)])
    else:
        assert_same_rows(
            matches_df, [(9, None, None), (10, 4_999, 4_998), (11, 4_999, 4_998)]
        )


@pytest.mark.parametrize("slice_width", [3, 60])
def test_sliding_sums_span_slice_boundaries(spark, slice_width):
    rows = random_rows(4)
    result = with_sliding_sums(
        create_timestamped_df(spark, rows),
        Series(("key",), ("time",), slice_width),
        near=SlidingSum(F.lit(1), before_s=10, after_s=4),
    )
    expected = (
        (
            row_id,
            sum(other[0] == key and -10 <= other[1] - offset_s <= 4 for other in rows),
        )
        for key, offset_s, row_id, _ in rows
    )
    assert_same_rows(result.select("id", "near"), expected)

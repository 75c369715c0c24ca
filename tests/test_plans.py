"""Test the physical plan properties that determine whether jobs scale to a large fleet."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heliolog.operators.series import (
    SLICE,
    Series,
    lag_value,
    running_count,
    with_running_columns,
)
from heliolog.plans import dishes, encoders, files, fleet, meters, traffic
from heliolog.plant.overview import align_to_engine
from heliolog.plant.reports import FEEDS
from heliolog.plant.samples import BY_SITE, build_deduplicated_series
from heliolog.schemas import PULSE_TICKS, SITES
from heliolog.session import setting
from heliolog.tracker.encoder import compare_with_reports
from heliolog.tracker.sun import generate_minute_targets
from heliolog.warehouse import Warehouse


@pytest.fixture
def final_plan(spark, capsys):
    def run_and_explain(df):
        df.collect()
        with setting(spark, "spark.sql.maxPlanStringLength", "10m"):
            df.explain()
        return capsys.readouterr().out

    return run_and_explain


def test_skewed_site_is_distributed_across_partitions(spark):
    df = spark.range(100_000).withColumn("site_id", F.lit(1))
    result = with_running_columns(
        df, Series(("site_id",), ("id",), 500), before=lag_value(F.col("id"))
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sizes = result.groupBy(F.spark_partition_id()).agg(F.count("before")).collect()
    assert max(size for _, size in sizes) < 35_000


def test_identical_timestamps_are_sliced_by_row_count(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "1 AS site_id", "timestamp_seconds(0) AS ts", "id"
    )
    hourly = Series(("site_id",), ("ts", "id"))
    assert hourly.fitted_to(df) == hourly

    monkeypatch.setattr("heliolog.operators.series.MAX_SLICE_ROWS", 10_000)
    fitted = hourly.fitted_to(df)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sizes = fitted.in_slices(df).groupBy(SLICE).count().collect()
        numbered_df = with_running_columns(df, fitted, n=running_count())
    assert max(size for _, size in sizes) < 10_000
    assert numbered_df.filter("n = id + 1").count() == 20_000


@pytest.mark.parametrize("n_rows", [12_000, 36_000])
@pytest.mark.parametrize("kind", ["plain", "fitted", "crowded"])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, kind, n_rows):
    monkeypatch.setattr("heliolog.operators.series.ROWS_PER_TASK", 1_000, raising=False)
    if kind == "crowded":
        monkeypatch.setattr("heliolog.operators.series.MAX_SLICE_ROWS", 1)
    time_expr = "make_timestamp_ntz(2024, 6, 3, 0, 0, id % 20) AS wall_time"
    df = spark.range(n_rows).selectExpr(
        "id AS row_id", "id DIV 20 AS site_id", time_expr
    )
    series = BY_SITE if kind == "plain" else build_deduplicated_series(df)
    sizes = Counter(series.in_slices(df).select(F.spark_partition_id()).collect())
    assert sizes.total() == n_rows and max(sizes.values()) < 2_000


def test_minute_targets_use_multiple_partitions_for_small_input(spark):
    sites_df = spark.createDataFrame(
        [(1, "UTC", "wifi", 25.0, 80.0, None)], SITES.schema
    )
    dates_df = spark.range(8).select(
        F.lit(1).alias("site_id"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("utc_date"),
    )
    partitions_df = (
        generate_minute_targets(dates_df.distinct(), sites_df)
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partitions_df.count() > 1


@pytest.mark.parametrize(
    "plan",
    [
        meters.counter_deltas,
        traffic.mode_timeline,
        traffic.daily_mode_time,
        encoders.count_pulses,
        encoders.integrate_position,
        encoders.attach_target,
        encoders.encoder_vs_reported,
        encoders.maneuver_phases,
        dishes.slew_episodes,
        dishes.thin_dish_history,
        fleet.feed_gaps,
        fleet.engine_fault_episodes,
    ],
)
def test_time_series_jobs_scan_each_table_once(spark, rough, final_plan, plan):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        executed_plan = final_plan(plan(spark, str(rough.folder))).partition(
            "== Initial Plan =="
        )[0]
    tables = re.findall(r"FileScan parquet .*/(\w+)\.parquet\]", executed_plan)
    assert tables and len(tables) == len(set(tables))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython", executed_plan
    )


@pytest.mark.parametrize("plan", [files.pick_newest_file, files.route_batch_files])
def test_file_selection_prunes_content_column(spark, rough, final_plan, plan):
    executed_plan = final_plan(plan(spark, str(rough.folder)))
    assert "file_name" in executed_plan and "file_bytes" not in executed_plan


@pytest.mark.parametrize(
    "plan",
    [files.read_thermocouple_log, files.thermocouple_spread, files.normalize_headers],
)
def test_archive_is_scanned_once_with_folder_filter_pushdown(
    spark, rough, final_plan, plan
):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        executed_plan = final_plan(plan(spark, str(rough.folder))).partition(
            "== Initial Plan =="
        )[0]
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", executed_plan)
    assert "StringStartsWith(folder,thermocouple/)" in pushed_filters


def test_poll_timestamp_skew_is_detected_when_ticks_are_not_skewed(
    spark, final_plan, monkeypatch
):
    monkeypatch.setattr("heliolog.operators.series.MAX_SLICE_ROWS", 50)
    skewed_df = spark.range(100).selectExpr(
        "1L AS site_id", "timestamp_seconds(0) AS ts", "id"
    )
    polls_df = skewed_df.selectExpr(
        "id AS poll_id", "site_id", "ts", "'gyro: 1,2,3,4,5' AS reply"
    )
    ticks_df = spark.createDataFrame([], PULSE_TICKS.schema)
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert "/slices-" in final_plan(compare_with_reports(ticks_df, polls_df))


@pytest.mark.parametrize(
    "plan", [dishes.slew_episodes, meters.counter_deltas, encoders.integrate_position]
)
def test_deduplication_and_ordering_share_one_shuffle(spark, rough, final_plan, plan):
    executed_plan = final_plan(plan(spark, str(rough.folder))).partition(
        "== Initial Plan =="
    )[0]
    # The second shuffle moves only about one row per slice.
    assert len(re.findall("- Exchange hashpartitioning", executed_plan)) == 2


def test_feed_alignment_uses_one_shuffle_and_gives_same_rows_under_skew(
    spark, rough, final_plan, monkeypatch
):
    feeds = {
        name: Warehouse(spark, str(rough.folder)).read(spec)
        for name, spec in FEEDS.items()
    }
    aligned_df = align_to_engine(feeds)
    executed_plan = final_plan(aligned_df).partition("== Initial Plan ==")[0]
    assert len(re.findall("- Exchange ", executed_plan)) == 1

    monkeypatch.setattr("heliolog.operators.series.MAX_SLICE_ROWS", 1)
    assert set(align_to_engine(feeds).collect()) == set(aligned_df.collect())

"""Test incremental warehouse loads using synthetic logs and meter responses."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliolog import schemas
from heliolog.loads import meter
from heliolog.plans import dishes, fleet, streams
from heliolog.plant.reports import DASHBOARD, FEEDS, compute_site_freshness
from heliolog.session import setting
from heliolog.sinks.compaction import compact, list_replaced_files
from heliolog.sinks.parquet import SeriesTable, empty_table
from heliolog.sinks.reports import read_report
from heliolog.sources import feeds
from heliolog.storage import CommitLog
from heliolog.streaming.ingest import ingest_drop_folders
from heliolog.streaming.replay import run_available_now
from heliolog.workspace import shared_root
from tests.compare import assert_same_rows, collect_rows
from tests.rough_tables import write_rows


def create_samples_df(spark, day, n_rows, *column_exprs):
    time_expr = (
        f"TIMESTAMP_NTZ '{day}' + make_interval(0, 0, 0, 0, 0, 0, id) AS wall_time"
    )
    return spark.range(n_rows).selectExpr("7L AS site_id", time_expr, *column_exprs)


def create_responses_df(spark, readings):
    rows = []
    for time, value in readings:
        entry = {"value": value, "read_at": int(time.replace(tzinfo=UTC).timestamp())}
        rows.append((value, 7, time, 200, json.dumps({"meter_readings": [entry]})))
    return spark.createDataFrame(rows, schemas.METER_RESPONSES.schema)


def count_scanned_rows(df):
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_month(table, month):
    """Corrupt the files in a month partition so that any read of them fails."""
    for file in Path(f"{table.path}/month={month}").glob("*.parquet"):
        file.write_bytes(b"junk")


@pytest.fixture
def sites(spark):
    return spark.createDataFrame(
        [(7, "UTC", "wifi", 25.0, -80.0, None)], schemas.SITES.schema
    )


def test_commit_log_returns_latest_record(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.last() == {}
    for number in range(11):
        commit_log.add({"number": number})
        assert commit_log.last() == {"number": number}


def test_reads_prune_partitions_and_scan_only_requested_days(spark, warehouse):
    table = warehouse.table(schemas.IRRADIANCE)
    for day in ("2024-05-09", "2024-06-01", "2024-06-02", "2024-06-03"):
        table.append(create_samples_df(spark, day, 1_000))
    single_day_df = table.read_near(create_samples_df(spark, "2024-06-02", 1))
    assert all("month=2024-06-01" in file for file in single_day_df.inputFiles())
    multi_day_df = table.read_days([date(2024, 6, day) for day in range(3, 30)])
    for df in (single_day_df, multi_day_df, table.read(first=date(2024, 6, 3))):
        assert count_scanned_rows(df) == df.count() == 1_000


def test_loaded_rows_have_arrival_order_and_unique_ids(spark, warehouse, sites):
    start = datetime(2024, 5, 31, 23)
    readings = [(start + timedelta(minutes=20 * n), 100 + n) for n in range(12)]
    for batch in (readings[:3] + readings[4:8], readings[3:]):
        meter.load_responses(warehouse, create_responses_df(spark, batch), sites)
    for day in ("2024-06-01", "2024-06-02"):
        for spec in (schemas.DISH, schemas.IRRADIANCE):
            warehouse.table(spec).append_new(create_samples_df(spark, day, 3))
    warehouse.create("sites", sites)
    poll = {"poll_id": 1, "site_id": 7, "ts": datetime(2024, 6, 9, tzinfo=UTC)}
    write_rows(
        Path(warehouse.root),
        schemas.TRACKER_POLLS,
        [poll | {"reply": "gyro: 1,2,3,4,5"}],
    )

    deltas_df = streams.stream_counter_deltas(spark, warehouse.root)
    expected = [(100 + n, n == 3) for n in range(12)]
    assert_same_rows(deltas_df.select("power_produced", "is_late"), expected)
    appended_df = streams.stream_polls_to_dish_table(spark, warehouse.root)
    assert collect_rows(appended_df, "wall_time") == [(datetime(2024, 6, 9),)]
    for job in (dishes.pointing_error, dishes.sun_position):
        assert (
            len(set(collect_rows(job(spark, warehouse.root), "row_id")) - {(None,)})
            == 6
        )


@pytest.mark.parametrize("committed", ["4", "1, 3"])
def test_meter_load_recovers_from_partial_write(
    spark, warehouse, sites, monkeypatch, committed
):
    responses_df = create_responses_df(
        spark, [(datetime(2024, month, 1), 100 * month) for month in (1, 2, 3, 4)]
    )
    original_append = SeriesTable.append

    def append_subset_and_fail(table, df):
        original_append(table, df.filter(f"month(wall_time) IN ({committed})"))
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SeriesTable, "append", append_subset_and_fail)
        meter.load_responses(warehouse, responses_df, sites)
    meter.load_responses(warehouse, responses_df, sites)
    stored_df = (
        warehouse.table(schemas.METER)
        .read()
        .select("power_produced", "power_produced_latest")
    )
    assert_same_rows(stored_df, [(100, None), (200, 100), (300, 100), (400, 100)])


def test_incremental_meter_load_skips_old_partitions(spark, warehouse, sites):
    old_readings = [
        (datetime(2023, 1, 1), 1),
        (datetime(2023, 9, 1), 50),
        (datetime(2024, 6, 1), 100),
    ]
    meter.load_responses(warehouse, create_responses_df(spark, old_readings), sites)
    meter.initialize_history(warehouse, warehouse.read(schemas.METER))
    merged_df = meter.merge_responses(
        warehouse, create_responses_df(spark, [(datetime(2023, 5, 1), 10)]), sites
    )
    assert_same_rows(
        merged_df.drop(*schemas.KEY),
        [
            (1, None, "unchanged"),
            (10, 9, "inserted"),
            (50, 40, "updated"),
            (100, 50, "unchanged"),
        ],
    )

    tables = [warehouse.table(spec) for spec in (schemas.METER, schemas.METER_HISTORY)]
    for table in tables:
        corrupt_month(table, "2023-01-01")
    new_responses_df = create_responses_df(spark, [(datetime(2024, 6, 2), 130)])
    meter.load_responses(warehouse, new_responses_df, sites)
    meter.merge_responses(warehouse, new_responses_df, sites)
    for table in tables:
        assert collect_rows(
            table.read(first=date(2024, 6, 2)), "power_produced_latest"
        ) == [(30,)]


def test_dashboard_refresh_recomputes_only_dates_with_new_rows(
    spark, warehouse, tmp_path
):
    report_dir = str(tmp_path / "dashboard")
    table = warehouse.table(schemas.IRRADIANCE)
    for spec in FEEDS.values():
        warehouse.table(spec).append(empty_table(spark, spec.schema))
    for day in ("2023-01-05", "2024-06-01"):
        table.append(create_samples_df(spark, day, 1, "30D AS irradiance"))
    fleet.dashboard_refresh(spark, warehouse.root, report_dir)

    table.append_new(create_samples_df(spark, "2023-01-05", 3, "60D AS irradiance"))
    assert DASHBOARD.refresh(warehouse, report_dir) == {date(2023, 1, 5)}
    assert DASHBOARD.refresh(warehouse, report_dir) == set()
    expected = [(date(2023, 1, 5), 5.0), (date(2024, 6, 1), 1.0)]
    daily_df = fleet.dashboard_refresh(spark, warehouse.root, report_dir)
    for report_df in (daily_df, read_report(spark, report_dir, "site_hours")):
        assert_same_rows(report_df.select("wall_date", "insolation_wh_m2"), expected)
    freshness_df = compute_site_freshness(read_report(spark, report_dir, "site_days"))
    assert collect_rows(freshness_df) == [
        (7, None, None, datetime(2024, 6, 1), None, None)
    ]


def test_compaction_merges_small_files_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(schemas.IRRADIANCE)
    original_write = SeriesTable.write_files

    def write_small_files(day, n_rows, n_files):
        for n in range(n_files):
            table.append(
                create_samples_df(spark, day, n_rows, "id AS row_id").filter(
                    f"id % {n_files} = {n}"
                )
            )

    def get_file_row_counts():
        return sorted(
            pq.read_metadata(file).num_rows for file in table.read().inputFiles()
        )

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("lost the cluster")

    write_small_files("2024-06-01", 150, 5)
    write_small_files("2024-06-02", 9, 1)
    rows_before = collect_rows(warehouse.read(schemas.IRRADIANCE))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SeriesTable, "write_files", write_and_fail)
        compact(table, 100)
    assert_same_rows(warehouse.read(schemas.IRRADIANCE), rows_before)

    assert [compact(table, 100) for _ in range(2)] == [5, 0]
    assert len(get_file_row_counts()) == 3 and max(get_file_row_counts()) <= 100
    write_small_files("2024-06-03", 6, 3)
    assert compact(table, 100) == 3 and get_file_row_counts()[:2] == [6, 9]
    for path in list_replaced_files(table):
        Path(path).unlink()
    assert table.append_new(create_samples_df(spark, "2024-06-01", 151)).count() == 1
    assert warehouse.read(schemas.IRRADIANCE).count() == len(rows_before) + 7


def test_compaction_matches_paths_per_file_not_per_row(spark, warehouse, monkeypatch):
    table = warehouse.table(schemas.IRRADIANCE)
    samples_df = create_samples_df(spark, "2024-06-01", 10)
    original_collect = type(samples_df).collect
    plan_lines = []

    def record_plan_and_collect(df):
        with setting(spark, "spark.sql.maxPlanStringLength", "10m"):
            plan_lines.extend(
                df._jdf.queryExecution().optimizedPlan().toString().splitlines()
            )
        return original_collect(df)

    for _ in range(3):
        table.append(samples_df)
    monkeypatch.setattr(type(samples_df), "collect", record_plan_and_collect)
    assert compact(table) == 3
    agg_depth, regex_depth = (
        max(depth for depth, line in enumerate(plan_lines) if keyword in line)
        for keyword in ("Aggregate", "regexp_extract")
    )
    assert (
        regex_depth <= agg_depth
        and "regexp_extract" not in plan_lines[agg_depth].partition("]")[0]
    )


def test_stream_cleans_up_temporary_tables(spark, warehouse, tmp_path):
    log_path = tmp_path / "drops" / "site_id=7" / "irradiance" / "growing.txt"
    log_path.parent.mkdir(parents=True)
    checkpoint_dir = str(tmp_path / "progress")
    shared_dir = Path(shared_root(spark).removeprefix("file:"))
    writer = ingest_drop_folders(
        warehouse, str(tmp_path / "drops"), [feeds.IRRADIANCE], checkpoint_dir
    )
    paths_before = set(shared_dir.iterdir())
    for n_lines in (1, 2):
        log_path.write_text(
            "Date,Time,Data" + "".join(f"\n6/3/2024,{n}:00,1" for n in range(n_lines))
        )
        run_available_now(spark, writer)
        assert warehouse.read(schemas.IRRADIANCE).count() == n_lines
    assert set(shared_dir.iterdir()) == paths_before

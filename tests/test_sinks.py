import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliolog import schemas
from heliolog.loads.publish import publish_tables
from heliolog.plans.shared_sql import deduplicate_sql
from heliolog.sinks.database import Connection, DatabaseTable, configured_database
from heliolog.sinks.staging import read_staged, write_staged
from heliolog.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows

# This local time falls in the DST gap of the test session's time zones.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
READINGS_SCHEMA = "site_id long, wall_time timestamp_ntz, irradiance double"


def test_read_near_returns_only_month_partitions_in_batch(spark, warehouse):
    rows = [(1, datetime(2024, month, 28, 23, 59, 59), 1.0) for month in (1, 2, 3, 4)]
    table = warehouse.table(schemas.IRRADIANCE)
    table.append(spark.createDataFrame(rows, READINGS_SCHEMA))
    pruned_df = table.read_near(
        spark.createDataFrame([rows[0], rows[2]], READINGS_SCHEMA)
    )
    assert_same_rows(pruned_df.select(*schemas.KEY, "irradiance"), [rows[0], rows[2]])


def test_append_new_result_remains_readable_after_write(spark, warehouse):
    rows = [(1, DST_GAP_TIME, 1.0), (2, DST_GAP_TIME, None)]
    table = warehouse.table(schemas.IRRADIANCE)
    first_df = table.append_new(spark.createDataFrame(rows[:1], READINGS_SCHEMA))
    second_df = table.append_new(spark.createDataFrame(rows, READINGS_SCHEMA))
    assert_same_rows(first_df, rows[:1])
    assert_same_rows(second_df, rows[1:])


def test_uncommitted_output_from_killed_writer_is_ignored(spark, warehouse):
    rows = [(1, DST_GAP_TIME, 1.0), (2, DST_GAP_TIME, 2.0)]
    table = warehouse.table(schemas.IRRADIANCE)
    task_output_path = f"{table.path}/_temporary/0/task_202406030000_0001_m_000000"
    replace(table, path=task_output_path).append(
        spark.createDataFrame(rows[:1], READINGS_SCHEMA)
    )

    table.append_new(spark.createDataFrame(rows, READINGS_SCHEMA))
    assert_same_rows(table.read().select(*schemas.KEY, "irradiance"), rows)


def test_append_new_rejects_table_not_partitioned_by_month(spark, warehouse):
    df = spark.createDataFrame([(1, DST_GAP_TIME, 1.0)], READINGS_SCHEMA)
    warehouse.create(schemas.IRRADIANCE.name, df)
    with pytest.raises(ValueError, match="not laid out by month"):
        warehouse.table(schemas.IRRADIANCE).append_new(df)


def test_staged_values_round_trip_exactly(spark, tmp_path):
    rng = random.Random(9)
    tokens = [*"\",\\\r\n \t#'é😀\N{BOM}\x00", "NULL", "a"]
    rows = [
        (
            DST_GAP_TIME,
            rng.gauss(0, 10 ** rng.randint(-30, 30)),
            "".join(rng.choices(tokens, k=k)),
        )
        for k in (0, 1, 2, 3, 8) * 200
    ]
    schema = StructType.fromDDL(
        "wall_time timestamp_ntz, value double, comments string"
    )
    write_staged(spark.createDataFrame(rows, schema), str(tmp_path / "staged"))

    expected = ((time, value, text or None) for time, value, text in rows)
    staged_df = read_staged(spark, str(tmp_path / "staged"), schema)
    assert sorted(map(tuple, staged_df.collect())) == sorted(expected)
    csv_bytes = next((tmp_path / "staged").glob("*.csv")).read_bytes()
    assert csv_bytes.startswith(b"wall_time,value,comments\n2024-03-10T02:30:00,")


def test_outlier_timestamp_does_not_skew_database_read_partitions(spark):
    times = [datetime(2024, 6, 1 + n % 28, n % 23, n % 59) for n in range(400)]
    table = DatabaseTable(spark, configured_database(spark), schemas.IRRADIANCE)
    rows = [(1, time, 1.0) for time in (datetime(1970, 1, 1), *times)]
    table.append_new(spark.createDataFrame(rows, READINGS_SCHEMA))
    sizes = [
        n for _, n in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 401 and max(sizes) < 130


def test_database_read_raises_no_sql_warnings(spark, monkeypatch):
    """Derby's run time is quadratic in the number of warnings a statement raises."""
    table = DatabaseTable(spark, configured_database(spark), schemas.IRRADIANCE)
    rows = [(1, datetime(2024, 6, 1 + n % 3, n), 1.0) for n in range(12)]
    table.append_new(spark.createDataFrame(rows, READINGS_SCHEMA))
    original_query, warnings = Connection.query, []

    def spy_query(connection, session, statement):
        with connection.open(session) as jdbc_conn:
            result_set = jdbc_conn.createStatement().executeQuery(statement)
            while result_set.next():
                warning = result_set.getWarnings()
                warnings.append(warning and warning.getMessage())
        return original_query(connection, session, statement)

    monkeypatch.setattr(Connection, "query", spy_query)
    assert_same_rows(table.read(), rows)
    assert warnings == [None] * 3


def test_database_append_preserves_existing_rows_and_retries_partial_failure(
    spark, monkeypatch
):
    table = DatabaseTable(spark, configured_database(spark), schemas.IRRADIANCE)
    table.append_new(spark.createDataFrame([(1, DST_GAP_TIME, None)], READINGS_SCHEMA))
    original_insert = DatabaseTable._insert
    failures = [PySparkException("lost after its commit")]

    def insert_then_fail_once(self, df):
        original_insert(self, df.filter("site_id = 2") if failures else df)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(DatabaseTable, "_insert", insert_then_fail_once)
    table.append_new(
        spark.createDataFrame(
            [(n, DST_GAP_TIME, 5.0) for n in (1, 2, 3)], READINGS_SCHEMA
        )
    )
    assert_same_rows(
        table.read(),
        [(1, DST_GAP_TIME, None), (2, DST_GAP_TIME, 5.0), (3, DST_GAP_TIME, 5.0)],
    )


def test_publishing_overlapping_batches_creates_no_duplicates(spark, rough, warehouse):
    specs = (schemas.ENGINE, schemas.WEATHER, schemas.METER)
    for spec in specs:
        warehouse.import_table(Warehouse(spark, str(rough.folder)), spec)
    database = configured_database(spark)
    publish_tables(warehouse, database, [schemas.METER], since=DST_GAP_TIME.date())
    published_times = collect_rows(
        DatabaseTable(spark, database, schemas.METER).read(), "wall_time"
    )
    assert min(published_times)[0].date() == DST_GAP_TIME.date()

    publish_tables(warehouse, database, specs)
    expected_queries = (
        "SELECT * FROM stored_engine",
        "SELECT * FROM stored_weather",
        f"SELECT * EXCLUDE (row_id), NULL FROM {deduplicate_sql('stored_meter')}",
    )
    for spec, query in zip(specs, expected_queries, strict=True):
        assert_same_rows(
            DatabaseTable(spark, database, spec).read(), collect_rows(rough.sql(query))
        )

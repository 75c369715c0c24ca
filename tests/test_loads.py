"""Test load reruns, failures and rejected records using synthetic logs and meter responses."""

import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.loads import meter
from heliolog.loads.adopt import import_site_table
from heliolog.sources import feeds
from heliolog.sources.drop_folders import (
    list_drop_folders,
    read_drop_folders,
    restore_files,
)
from heliolog.sources.meter_replies import parse_all_readings
from tests.compare import assert_same_rows, collect_rows

IRRADIANCE = [feeds.IRRADIANCE]
MIDNIGHT = datetime(2024, 6, 3)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "drop folders"


def drop(root, name, *lines, mtime=0):
    path = root / "site_id=7" / "irradiance" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(("Date,Time,Data", *lines)))
    os.utime(path, (mtime, mtime))
    return path


def read_stored_values(warehouse):
    return sorted(
        value
        for (value,) in collect_rows(warehouse.read(schemas.IRRADIANCE), "irradiance")
    )


def test_restore_preserves_metadata_and_prevents_path_traversal(spark, root, tmp_path):
    modified_at = datetime(2024, 6, 3, 1, 2, 3, 456_789, tzinfo=UTC)
    locations = [
        ("dish", "../../../out"),
        ("../..", "x"),
        ("dish", "_a:b*[c]+é%20"),
        ("dish", "x"),
    ]
    locations += [
        ("dish", "観測" * 40 + ".txt"),
        (f"thermocouple/{'試験' * 40}", "_@/@_"),
    ]
    rows = [
        (n, -1, *location, modified_at, b"text")
        for n, location in enumerate(locations * 2)
    ]
    restore_files(spark.createDataFrame(rows, schemas.DROP_FILES.schema), str(root))

    assert all(root in path.parents for path in tmp_path.rglob("*") if path.is_file())
    assert_same_rows(read_drop_folders(spark, str(root)).drop("size_bytes"), rows)
    listing_df = list_drop_folders(spark, str(root)).drop("path")
    assert_same_rows(listing_df, ((*row[:-1], 4) for row in rows))


def test_restore_limits_arrow_batch_size(spark, root, monkeypatch):
    archive_df = spark.range(120, numPartitions=1).selectExpr(
        "id AS file_id",
        "7L AS site_id",
        "'dish' AS folder",
        "'log.txt' AS file_name",
        "timestamp_seconds(0) AS modified_at",
        "binary(repeat('x', 100000)) AS file_bytes",
    )
    original_map_in_arrow = type(archive_df).mapInArrow
    oversized_count = spark.sparkContext.accumulator(0)

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > 4_000_000))
        return batch

    def instrumented_map_in_arrow(df, function, schema):
        return original_map_in_arrow(
            df, lambda batches: function(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(archive_df), "mapInArrow", instrumented_map_in_arrow)
    restore_files(archive_df, str(root))
    assert oversized_count.value == 0
    assert [path.stat().st_size for path in root.rglob("*.txt")] == [100_000] * 120

    # Subsequent jobs use Spark's default Arrow batch size again.
    archive_df.mapInArrow(iter, archive_df.schema).count()
    assert oversized_count.value == 1


def test_site_table_import_deduplicates_by_second(spark, warehouse):
    def import_rows(*rows):
        source_df = spark.createDataFrame(list(rows), ["Time", "Data"])
        return import_site_table(
            warehouse, schemas.IRRADIANCE, 7, source_df, {"Data": "irradiance"}
        )

    imported_df = import_rows(
        ("2024-06-03T00:00:00.75", "2"), ("2024-06-03 00:00:00.25", "1")
    )
    assert_same_rows(
        imported_df.select(*schemas.KEY, "irradiance"), [(7, MIDNIGHT, 1.0)]
    )
    with pytest.raises(Exception, match="no readable time"):
        import_rows(("2024-06-04", "3"), ("soon", "4"))
    assert read_stored_values(warehouse) == [1]


@pytest.fixture
def sites(spark):
    return spark.createDataFrame(
        [(7, "UTC", "wifi", None, None, None)], schemas.SITES.schema
    )


@pytest.fixture
def stored_meter(spark):
    rows = [
        (n, 7, MIDNIGHT.replace(minute=n), value, None)
        for n, value in ((1, 100), (3, 130))
    ]
    return spark.createDataFrame(rows, schemas.METER.schema)


@pytest.fixture
def responses(spark):
    def build_body(minute, value):
        read_at = int(MIDNIGHT.replace(minute=minute, tzinfo=UTC).timestamp())
        return json.dumps({"meter_readings": [{"value": value, "read_at": read_at}]})

    raw_responses = [
        (7, 200, build_body(2, 110)),
        (7, 200, build_body(3, 999)),
        (7, 200, build_body(4, 20)),
        (7, 500, build_body(5, 1)),
        (7, 200, build_body(5, 1)[:-1]),
        (7, 200, build_body(5, None)),
        (8, 200, build_body(5, 1)),
    ]
    requested_at = MIDNIGHT.replace(tzinfo=UTC)
    rows = [
        (n, site_id, requested_at, *response)
        for n, (site_id, *response) in enumerate(raw_responses)
    ]
    return spark.createDataFrame(rows * 2, schemas.METER_RESPONSES.schema)


def test_meter_load_appends_and_rejects_idempotently(
    warehouse, stored_meter, responses, sites
):
    warehouse.table(schemas.METER).append(stored_meter)
    appended_df = meter.load_responses(warehouse, responses, sites)
    assert meter.load_responses(warehouse, responses, sites).isEmpty()

    deltas_df = appended_df.select("power_produced", "power_produced_latest")
    assert_same_rows(deltas_df, [(110, None), (20, -110)])
    assert warehouse.read(schemas.METER).count() == 4
    assert_same_rows(
        meter.read_rejected_responses(warehouse).select("response_id", "reason"),
        enumerate(
            ("failed_request", "unreadable_body", "no_usable_entry", "no_time_zone"), 3
        ),
    )


def test_meter_merge_is_idempotent(warehouse, stored_meter, responses, sites):
    def merge():
        return collect_rows(
            meter.merge_responses(warehouse, responses, sites).drop(*schemas.KEY)
        )

    meter.initialize_history(warehouse, stored_meter)
    expected = [
        (100, None, "unchanged"),
        (110, 10, "inserted"),
        (130, 20, "updated"),
        (20, -110, "inserted"),
    ]
    assert_same_rows(merge(), expected)
    n_versions = warehouse.read(schemas.METER_HISTORY).count()
    assert_same_rows(merge(), ((*row[:2], "unchanged") for row in expected))
    assert warehouse.read(schemas.METER_HISTORY).count() == n_versions


def test_double_encoded_and_malformed_json_yield_no_readings(spark):
    entry = {"value": 5, "read_at": 1_717_434_300, "note": 'a "quoted" word\\'}
    valid_body = json.dumps({"meter_readings": [entry]})
    double_encoded_body = json.dumps(
        {"meter_readings": [json.dumps(entry), "{'value': 5, 'read_at': 1}"]}
    )
    bodies = [
        valid_body,
        double_encoded_body,
        double_encoded_body.replace('\\"', "\\u0022"),
    ]
    bodies += [f"{valid_body},null] junk", f"{valid_body},{{}}]"]
    rows = [(n, 7, MIDNIGHT, 200, body) for n, body in enumerate(bodies)]
    readings_df = parse_all_readings(
        spark.createDataFrame(rows, schemas.METER_RESPONSES.schema)
    )
    assert collect_rows(readings_df, "response_id", "reading") == [(0, 5)]


def test_large_site_listing_is_distributed_across_partitions(spark, root):
    for n in range(200):
        drop(root, f"{n}.txt")
    (root / "site_id=7" / "engine").mkdir()
    (root / "site_id=7" / "engine" / "unwanted.tsv").touch()
    listing_df = list_drop_folders(spark, str(root), ["irradiance"])
    partition_sizes = [
        n for _, n in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 100

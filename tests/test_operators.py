import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliolog.operators import columns, keyed
from heliolog.operators.partitioning import build_range_predicates
from tests.compare import assert_same_rows, collect_rows


def test_first_and_last_per_key_preserve_whole_rows_including_nulls(spark):
    rows = [("a", 1, 1, None), ("a", 1, 2, 7.0), ("a", 2, 3, 8.0), (None, 5, 4, 9.0)]
    df = spark.createDataFrame(rows, "key string, time long, id long, value double")
    assert_same_rows(keyed.first_per_key(df, ["key"], ["id"]), [rows[0], rows[3]])
    assert_same_rows(
        keyed.first_per_key(df, ["key"], ["time", "id"]), [rows[0], rows[3]]
    )
    assert_same_rows(keyed.last_per_key(df, ["key"], ["time", "id"]), rows[2:])


def test_filter_new_rows_handles_duplicate_existing_keys(spark):
    batch_df = spark.createDataFrame([("x", 1), ("y", 2)], ["value", "key"])
    existing_df = spark.createDataFrame([(1,), (1,), (3,)], ["key"])
    assert_same_rows(keyed.filter_new_rows(batch_df, existing_df, ["key"]), [("y", 2)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    facts_df = spark.range(300).withColumn("key", F.least(F.col("id") % 50, F.lit(3)))
    lookup_df = spark.createDataFrame(
        [(1, "a"), (3, "b"), (3, "c"), (9, "d")], ["key", "name"]
    )
    salted_df = keyed.join_lookup(facts_df, lookup_df, "key", how, max_broadcast_rows=0)
    assert_same_rows(salted_df, collect_rows(facts_df.join(lookup_df, "key", how)))


def test_range_partitions_are_contiguous_and_cover_all_rows(spark):
    df = spark.range(3_000).withColumn("time", F.lit(5))
    predicates = build_range_predicates(df, ["time", "id"], 3)
    partitions = [
        sorted(collect_rows(df.filter(predicate), "id")) for predicate in predicates
    ]
    assert [row for partition in partitions for row in partition] == [
        (n,) for n in range(3_000)
    ]
    assert all(800 < len(partition) < 1_200 for partition in partitions)


def test_conform_to_schema_matches_columns_by_name(spark):
    schema = StructType.fromDDL("a int, b double, c string")
    df = spark.createDataFrame([("OPEN", "1")], ["b", "a"])
    assert_same_rows(columns.conform_to_schema(df, schema), [(1, None, None)])
    with pytest.raises(ValueError, match="oil"):
        columns.conform_to_schema(df.withColumn("oil", F.lit(1)), schema)


def test_normalize_names_rejects_name_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Date/Time", "Power (W)"])
    assert columns.normalize_names(df).columns == ["wall_time", "power_w"]
    with pytest.raises(ValueError, match="power_w"):
        columns.normalize_names(df.toDF("POWER  [W]", "Power (W)"))


def test_drops_columns_containing_any_null(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (2, 5, 32)], "site_id long, a long, b long"
    )
    result = columns.drop_columns_with_nulls(df, columns.profile_nulls(df))
    assert result.columns == ["site_id", "b"]
    assert_same_rows(result, [(1, 0), (2, 32)])


def test_union_all_avoids_quadratic_plan_analysis(spark, monkeypatch):
    dfs = [spark.sql(f"SELECT {n} AS id, true AS in_{n // 6}") for n in range(16)]
    original_union = type(dfs[0]).unionByName
    union_results = []

    def spy_union(*args, **kwargs):
        union_results.append(original_union(*args, **kwargs))
        return union_results[-1]

    monkeypatch.setattr(type(dfs[0]), "unionByName", spy_union)
    result = keyed.union_all(iter(dfs))
    assert result.columns == ["id", "in_0", "in_1", "in_2"]
    assert_same_rows(
        result, [(n, *(n // 6 == k or None for k in range(3))) for n in range(16)]
    )
    # Each input DataFrame has one row, so this counts the plan branches Spark had to analyse.
    assert sum(df.count() for df in union_results) <= 16 * 4

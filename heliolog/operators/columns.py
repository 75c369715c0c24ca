"""Helpers for renaming, casting and validating DataFrame columns."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliolog.functions.text import LOGGER_NAMING, NamingRule, string_array_literal
from heliolog.schemas import TableSpec


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark inlines a regular column's expression into every filter and lambda that references it,
    but does not inline the output of a generator.
    """
    packed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline_outer(F.array(packed)))


def normalize_names(df: DataFrame, rule: NamingRule = LOGGER_NAMING) -> DataFrame:
    """Normalize raw instrument headers into column names. Raises ValueError on name collisions."""
    names = [rule.of_text(header) for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several headers give the same column name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, resolving them by name as an insert would.

    Missing columns and values that cannot be cast become null. Unknown columns raise ValueError.
    """
    input_columns = set(df.columns)
    unknown_columns = sorted(input_columns - set(schema.names))
    if unknown_columns:
        raise ValueError(f"The table has no column named {', '.join(unknown_columns)}")
    return df.selectExpr(
        *(
            f"try_cast({_quote_identifier(f.name) if f.name in input_columns else 'NULL'} "
            f"AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in schema
        )
    )


def null_required_columns(spec: TableSpec) -> Column:
    """List a row's null required columns as a sorted, comma-separated string; empty if none."""
    return _concat_matching_names(
        {f.name: f"{f.name} IS NULL" for f in spec.fields if not f.nullable}
    )


def overlong_columns(spec: TableSpec) -> Column:
    """List a row's string columns over their max length, formatted like `null_required_columns`."""
    return _concat_matching_names(
        {name: f"length({name}) > {n}" for name, n in spec.max_lengths.items()}
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the rows and sites with nulls in each column, and flag null-free columns as `kept`."""
    null_counts_sql = ", ".join(
        f"count(*) - count({_quote_identifier(name)})" for name in df.columns
    )
    per_site = df.groupBy("site_id").agg(
        F.expr(f"array({null_counts_sql})").alias("counts")
    )
    null_counts = per_site.select(F.posexplode("counts").alias("index", "nulls"))
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("index"), F.lit(0).alias("nulls")
    )
    totals = (
        null_counts.unionByName(zero_counts)
        .groupBy("index")
        .agg(
            F.sum("nulls").alias("null_rows"),
            F.count_if(F.col("nulls") > 0).alias("sites_with_nulls"),
        )
    )
    return totals.select(
        F.get(string_array_literal(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_no"),
        "null_rows",
        "sites_with_nulls",
        (F.col("null_rows") == 0).alias("kept"),
    )


def drop_columns_with_nulls(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns that contain nulls according to `profile`, the output of `profile_nulls`."""
    non_null_columns = {
        row.column_name
        for row in profile.filter("kept").select("column_name").collect()
    }
    return df.selectExpr(
        *(_quote_identifier(name) for name in df.columns if name in non_null_columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _concat_matching_names(conditions: Mapping[str, str]) -> Column:
    args_sql = "".join(
        f", if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return F.expr(f"concat_ws(','{args_sql})")

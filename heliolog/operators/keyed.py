"""Deduplicate, filter and join rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
N_SALTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) > 2:
        # Spark analyzes every branch of each new union, so chaining them one by one is quadratic.
        mid = (len(dfs) + 1) // 2
        dfs = [union_all(dfs[:mid]), union_all(dfs[mid:])]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key by `order`, which must not be null.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key by `order`; see `first_per_key`."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    grouped = df.groupBy(*keys)
    if len(order) == 1:
        # Avoiding structs lets Spark use hash aggregation and prune unused columns.
        deduplicated = grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_columns)
        )
    else:
        row = agg_func(F.struct(*value_columns), F.struct(*order))
        deduplicated = grouped.agg(row.alias("_row")).select(*keys, "_row.*")
    return deduplicated.select(*df.columns)


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`."""
    new_rows = batch.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    return new_rows.select(*batch.columns)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join for a narrow, materialized table based on its row count.

    Spark's own estimate uses file size, which is misleading for columns that compress well.
    """
    return (
        F.broadcast(table)
        if table.count() <= MAX_BROADCAST_ROWS
        else table.hint("merge")
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Left or inner join a large table or stream to a narrow lookup table.

    The lookup is counted first, so it should be materialized. A small lookup is broadcast. A large
    one uses a salted join, which spreads hot keys in `facts` over many tasks. The salt is a hash
    of the `salt_by` columns, or of all columns by default.
    """
    if lookup.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(lookup), key, how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*(salt_by or facts.columns)), N_SALTS)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames into one row per key, like a full outer join but with a single shuffle.

    If a key has several values for a column, the maximum is kept.
    """
    unioned = union_all(dfs)
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )

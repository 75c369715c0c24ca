"""Helpers for repartitioning a DataFrame and splitting it into evenly sized ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

N_DELIVERIES = 3

_N_SPLIT_CANDIDATES = 1_000


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def build_range_predicates(
    df: DataFrame, order: Sequence[str], parts: int
) -> list[Column]:
    """Return predicates that split all rows into consecutive ranges of similar size.

    `order` must name timestamp or integer columns. Rows with equal sort keys fall in the same
    range, so fewer than `parts` predicates are returned if there are too few distinct keys.
    """
    sort_key = F.array(
        *(
            (
                F.unix_micros(name)
                if df.schema[name].dataType == TimestampType()
                else F.col(name)
            )
            for name in order
        )
    ).cast("array<long>")
    sample_df = (
        df.select(sort_key.alias("place"))
        .orderBy(F.rand(seed=0))
        .limit(_N_SPLIT_CANDIDATES)
    )
    sampled_keys = sorted({tuple(row.place) for row in sample_df.collect()})
    split_indices = sorted(
        {len(sampled_keys) * n // parts for n in range(1, parts)} - {0}
    )
    bounds = [
        F.lit(list(sampled_keys[index])).cast("array<long>") for index in split_indices
    ]
    range_id = sum(((sort_key >= bound).cast("int") for bound in bounds), F.lit(0))
    return [range_id == index for index in range(len(bounds) + 1)]


def deliveries(
    df: DataFrame, order: Sequence[str], parts: int = N_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into exactly `parts` consecutive batches. Trailing batches may be empty."""
    predicates = build_range_predicates(df, order, parts) + [F.lit(False)] * parts
    return [df.filter(predicate) for predicate in predicates[:parts]]

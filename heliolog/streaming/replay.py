"""Replay historical data through a streaming job, for backfills and test runs.

The data is delivered in several chunks. The job stops after each chunk and resumes from its
checkpoint for the next, as it does when a scheduler runs it periodically.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heliolog.functions.times import DAY_S, seconds_to_interval
from heliolog.operators.keyed import union_all
from heliolog.operators.partitioning import N_DELIVERIES, build_range_predicates
from heliolog.session import (
    MERGE_SESSIONS_LOCALLY,
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    run_concurrently,
    setting,
)
from heliolog.sources.drop_folders import restore_files, watch_drop_folders
from heliolog.workspace import new_scratch_path


@dataclass(frozen=True)
class ReplaySource:
    """Historical `rows`, a `stream` to replay them on, and a `deliver` callback to write a chunk."""

    rows: DataFrame
    stream: DataFrame
    deliver: Callable[[DataFrame], None]


def create_table_source(df: DataFrame) -> ReplaySource:
    """Create a source that replays rows as Parquet files in a scratch directory."""
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    stream = spark.readStream.schema(df.schema).parquet(f"{input_dir}/*.parquet")
    return ReplaySource(
        df, stream, lambda chunk: chunk.write.mode("append").parquet(input_dir)
    )


def create_file_source(archive: DataFrame) -> ReplaySource:
    """Create a source that restores archived files into watched drop folders."""
    root = new_scratch_path(archive.sparkSession, "drop-folders")
    restore_files(archive.limit(0), root)
    stream = watch_drop_folders(archive.sparkSession, root)
    return ReplaySource(archive, stream, partial(restore_files, root=root))


def create_clock_source(df: DataFrame) -> ReplaySource:
    """Create a source that advances event time to a day past `df`, so that every window closes."""
    end_time_df = df.agg((F.max("ts") + seconds_to_interval(DAY_S)).alias("ts"))
    return create_table_source(end_time_df.dropna())


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    # A query captures its configuration at start, so the overrides are only needed until then.
    with (
        setting(spark, MERGE_SESSIONS_LOCALLY, "true"),
        setting(spark, SHUFFLE_PARTITIONS, str(get_fixed_partition_count(spark))),
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    writer: DataStreamWriter,
    sources: Sequence[ReplaySource],
    order_by: Sequence[str],
    clock: ReplaySource | None = None,
    num_chunks: int = N_DELIVERIES,
) -> None:
    """Replay `sources` through `writer` in `order_by` order. The writer must have a checkpoint."""
    spark = sources[0].rows.sparkSession
    predicates = build_range_predicates(
        union_all(s.rows.select(*order_by) for s in sources), order_by, num_chunks
    )
    for predicate in predicates:
        write_tasks = [
            partial(source.deliver, source.rows.filter(predicate)) for source in sources
        ]
        if clock and predicate is predicates[-1]:
            write_tasks.append(partial(clock.deliver, clock.rows))
        run_concurrently(spark, *write_tasks)
        run_available_now(spark, writer)

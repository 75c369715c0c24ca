"""Spark session configuration. These settings only tune performance and do not affect results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Merge session windows before the shuffle, so a high-volume site does not skew a single task.
MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Telemetry compresses so well that even a small shuffle block justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    MERGE_SESSIONS_LOCALLY: "true",
    # The JVM does not JIT-compile larger methods, which codegen produces for the wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording every expression's call site, and every re-planned query in full, slows planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_LOCK = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default configuration, overridden by `settings`."""
    options = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("heliolog").config(map=options).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one local disk."""
    return spark.sparkContext.master.startswith("local")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot resize, such as stateful streaming."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores) if is_local_mode(spark) else shuffle_partitions
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


@contextmanager
def task_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a task-side config value only for the jobs submitted inside a `with` block.

    The value is thread-local, so other threads' jobs are neither affected nor blocked. A value set
    on the session takes precedence.
    """
    context = spark.sparkContext
    previous_value = context.getLocalProperty(key)
    context.setLocalProperty(key, value)
    try:
        yield
    finally:
        context.setLocalProperty(key, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]

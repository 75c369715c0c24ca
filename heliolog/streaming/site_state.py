"""Stateful streaming jobs that keep one state row per site or axis between micro-batches.

`applyInPandasWithState` would send all rows of a high-volume site to a single task. These jobs
instead run the batch operators on each micro-batch, seeded from a small state table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heliolog.operators.keyed import filter_new_rows
from heliolog.sinks.parquet import append_rows, empty_table, read_if_present
from heliolog.storage import exists, resolve_hadoop_path
from heliolog.workspace import released_afterwards

# State folders created by this process. Only these are eligible for cleanup.
_OWN_STATES: set[str] = set()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input `rows`, prior state (`held`), batch ID (`number`) and job `path`."""

    rows: DataFrame
    held: DataFrame
    number: int
    path: str


@dataclass(frozen=True)
class SiteStateJob:
    """A streaming job with one row of state per `state_key`.

    `step` transforms a micro-batch into output rows, unique by `output_key`. `remember` takes that
    output and the previous state, and returns the new state for the keys that changed.
    """

    step: Callable[[MicroBatch], DataFrame]
    remember: Callable[[DataFrame, DataFrame], DataFrame]
    output_schema: str
    output_key: str
    state_schema: str
    state_key: tuple[str, ...] = ("site_id",)

    def writer(self, stream: DataFrame, path: str) -> DataStreamWriter:
        """Return a writer that stores its output, state and checkpoint under `path`."""
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: self.process(df, batch_id, path)
        )
        return writer.option("checkpointLocation", f"{path}/checkpoint")

    def process(self, df: DataFrame, batch_id: int, path: str) -> DataFrame:
        """Write one micro-batch's output, then write and return the updated state.

        Each batch writes to its own folders. Retries are idempotent: a failed batch restarts from
        the same state and appends only the missing rows. A running stream therefore only needs, and
        only retains, the state of the last two batches.
        """
        spark = df.sparkSession
        expired_path, previous_path, current_path = (
            f"{path}/state/batch={batch_id - lag}" for lag in (2, 1, 0)
        )
        if batch_id == 0:
            previous_state = empty_table(spark, self.state_schema)
        else:
            previous_state = spark.read.schema(self.state_schema).parquet(previous_path)
        with released_afterwards(spark):
            output = self.step(MicroBatch(df, previous_state, batch_id, path))
            output = _append_missing_rows(
                output, f"{path}/output/batch={batch_id}", [self.output_key]
            )
        changed = self.remember(output, previous_state)
        unchanged = previous_state.join(changed, list(self.state_key), "left_anti")
        if not exists(spark, current_path):
            _OWN_STATES.add(current_path)
        state = _append_missing_rows(
            changed.unionByName(unchanged), current_path, list(self.state_key)
        )
        if expired_path in _OWN_STATES:
            fs, hadoop_path = resolve_hadoop_path(spark, expired_path)
            fs.delete(hadoop_path, True)
            _OWN_STATES.remove(expired_path)
        return state

    def read_output(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all output written so far, with each row's batch ID in the `batch` column."""
        return read_if_present(
            spark, f"{path}/output", f"{self.output_schema}, batch long"
        )


def _append_missing_rows(df: DataFrame, folder: str, key_cols: list[str]) -> DataFrame:
    """Append the rows whose key is not yet in `folder`, and return the folder's full contents."""
    spark = df.sparkSession
    append_rows(
        filter_new_rows(df, read_if_present(spark, folder, df.schema), key_cols), folder
    )
    return read_if_present(spark, folder, df.schema)

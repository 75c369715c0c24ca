"""Write-ahead logging for writes that must complete with the same rows after a crash."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heliolog.sinks.parquet import write_table
from heliolog.storage import CommitLog, resolve_hadoop_path


@dataclass(frozen=True)
class WriteAheadWriter:
    """Stages rows under `folder` before passing them to `write`, and keeps them until it succeeds.

    Use this for rows that cannot be recomputed once the target is partially written.
    """

    spark: SparkSession
    folder: str

    def resume(self, write_missing: Callable[[DataFrame], object]) -> None:
        """Replay the pending write from a previous run, if any. Call this before `carry_out`."""
        commit_log = CommitLog(self.spark, self.folder)
        if staging_dir := commit_log.last().get("unfinished"):
            write_missing(self.spark.read.parquet(f"{self.folder}/{staging_dir}"))
            commit_log.add({})

    def carry_out(self, df: DataFrame, write: Callable[[DataFrame], object]) -> None:
        commit_log = CommitLog(self.spark, self.folder)
        staging_dir = f"plan-{uuid.uuid4().hex}"
        staged_df = write_table(df, f"{self.folder}/{staging_dir}")
        commit_log.add({"unfinished": staging_dir})
        write(staged_df)
        commit_log.add({})
        filesystem, staging_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{staging_dir}"
        )
        filesystem.delete(staging_path, True)

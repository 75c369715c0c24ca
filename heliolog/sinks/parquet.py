"""Append-only Parquet tables. This module never overwrites or deletes a file."""

import secrets
import time
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from heliolog.operators.columns import conform_to_schema
from heliolog.operators.keyed import filter_new_rows
from heliolog.schemas import KEY, LOAD_NO, TableSpec
from heliolog.storage import CommitLog, exists, list_visible_names
from heliolog.workspace import materialize

MONTH = "month"
DAY = "day"
COMPACTED_DIR = "_compacted"

_DAY_NUMBER_EXPR = "unix_date(CAST(wall_time AS DATE))"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a snapshot of the table at `path`, empty if missing. Later appends are not visible."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def write_table(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write a new table, partitioned by `partition_column` if given, and read it back."""
    if partition_column:
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def append_rows(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Append to a table, creating it if needed.

    Hadoop's output committer publishes every finished task in the attempt directory, including
    those of a previously killed writer. A random attempt ID prevents the resulting duplicates.
    """
    attempt_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
    }
    df.write.mode("append").options(**attempt_options).partitionBy(
        *partition_columns
    ).parquet(path)


def next_load_no() -> int:
    """Return the load number for a new append: the current epoch time in microseconds."""
    return time.time_ns() // 1_000


def month_partition_dir(month: date) -> str:
    return f"{MONTH}={month}"


@dataclass(frozen=True)
class SeriesTable:
    """A time series table keyed by site and wall time, partitioned by month.

    Rows are clustered by an integer `day` column, since Parquet readers cannot push down wall time
    filters and mishandle some ancient dates. Reads by date prune month partitions, then skip other
    days using file statistics. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    @property
    def schema(self) -> StructType:
        return StructType(self.spec.fields + self.spec.load_fields)

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the current rows in an inclusive date range; empty if the table does not exist."""
        if (first, last) == (date.min, date.max):
            months = self.months()
            paths = (
                [self.path]
                if months and not self.is_compacted()
                else self.live_paths(months)
            )
            return self.scan(paths).drop(DAY)
        months = (
            month for month in self.months() if first.replace(day=1) <= month <= last
        )
        return self._read_months(
            months, f"BETWEEN {_to_epoch_day(first)} AND {_to_epoch_day(last)}"
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates."""
        months = {day.replace(day=1) for day in days}.intersection(self.months())
        epoch_days_sql = ", ".join(str(_to_epoch_day(day)) for day in days)
        return self._read_months(months, f"IN ({epoch_days_sql or 'NULL'})")

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the rows for the dates in `batch`, the only ones that can share a key with it."""
        days = batch.select(F.col("wall_time").cast("date")).distinct().collect()
        return self.read_days([day for (day,) in days])

    def append(self, df: DataFrame) -> None:
        """Append by column name, filling missing columns with null. Create the table if needed.

        If the table has a load number column and `df` does not, the next load number is assigned.
        """
        if LOAD_NO in self.schema.names and LOAD_NO not in df.columns:
            df = df.withColumn(LOAD_NO, F.lit(next_load_no()))
        month = F.trunc(F.col("wall_time").cast("date"), "month")
        clustered_df = (
            conform_to_schema(df, self.schema)
            .withColumns({MONTH: month, DAY: F.expr(_DAY_NUMBER_EXPR)})
            # Rebalancing splits skewed dates across tasks and coalesces small ones.
            .hint("rebalance", DAY)
            .sortWithinPartitions(MONTH, DAY, *KEY)
        )
        append_rows(clustered_df, self.path, MONTH)

    def append_new(self, df: DataFrame) -> DataFrame:
        """Append and return the rows of `df` whose key is not in the table, deduplicated by key.

        Idempotent: a retry after a partial failure appends only the rows that are still missing.
        """
        batch = materialize(df, "batch")
        new_rows = filter_new_rows(batch, self.read_near(batch), KEY)
        self.append(new_rows)
        return new_rows

    def is_by_month(self) -> bool:
        """Return whether the path is unused or partitioned by month, rather than another layout."""
        return all(
            name.startswith(f"{MONTH}=")
            for name in list_visible_names(self.spark, self.path)
        )

    def is_compacted(self) -> bool:
        return exists(self.spark, f"{self.path}/{COMPACTED_DIR}")

    def months(self) -> list[date]:
        """Return the first day of each month partition."""
        names = list_visible_names(self.spark, self.path)
        if not all(name.startswith(f"{MONTH}=") for name in names):
            raise ValueError(
                f"{self.path} is not laid out by month. Import it into a warehouse of its own."
            )
        return [date.fromisoformat(name.removeprefix(f"{MONTH}=")) for name in names]

    def compactions(self, month: date) -> CommitLog:
        """Return the month's compaction log, which lists output `folders` and `replaced` files."""
        return CommitLog(self.spark, f"{self.path}/{COMPACTED_DIR}/journal-{month}")

    def live_paths(self, months: Iterable[date]) -> list[str]:
        """Return the active directories and files for `months`, covering each row exactly once."""
        names, is_compacted = [], self.is_compacted()
        for month in months:
            if is_compacted and (commit := self.compactions(month).last()):
                for folder in (month_partition_dir(month), *commit["folders"]):
                    files = {
                        f"{folder}/{n}"
                        for n in list_visible_names(self.spark, f"{self.path}/{folder}")
                    }
                    names += sorted(files.difference(commit["replaced"]))
            else:
                names.append(month_partition_dir(month))
        return [f"{self.path}/{name}" for name in names]

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories or files of the table, including the `day` column."""
        schema = StructType([*self.schema, StructField(DAY, IntegerType())])
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def write_files(self, df: DataFrame, folder: str, rows_per_file: int) -> None:
        """Write rows from `scan` to a new table directory that is not yet visible to readers."""
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self.path}/{folder}"
        )

    def _read_months(self, months: Iterable[date], condition: str) -> DataFrame:
        # Legacy files without the `day` column cannot be skipped and must still be read.
        predicate = (
            f"({DAY} {condition} OR {DAY} IS NULL) AND {_DAY_NUMBER_EXPR} {condition}"
        )
        return self.scan(self.live_paths(sorted(months))).filter(predicate).drop(DAY)


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days

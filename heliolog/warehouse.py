"""A directory of Parquet tables, each stored at `<root>/<name>.parquet`."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.schemas import LOAD_NO, TableSpec
from heliolog.sinks.parquet import DAY, MONTH, SeriesTable, write_table
from heliolog.storage import CommitLog
from heliolog.workspace import new_scratch_path


@dataclass(frozen=True)
class Warehouse:
    """Table access for both load and analysis jobs, so that they can share a directory."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the columns declared in `spec`. The table must exist."""
        df = self.read_loaded(spec)
        return df.drop(*(name for name in df.columns if name not in spec.schema.names))

    def read_loaded(
        self, spec: TableSpec, days: Collection[date] | None = None
    ) -> DataFrame:
        """Like `read`, plus the load metadata columns. `days` requires a table written by loads."""
        table = SeriesTable(self.spark, self.path(spec.name), spec)
        if days is not None:
            return table.read_days(days)
        if table.is_compacted():
            return table.read()
        df = self.spark.read.schema(table.schema).parquet(table.path)
        return df.drop(*(name for name in df.columns if name not in table.schema.names))

    def table(self, spec: TableSpec) -> SeriesTable:
        """Return the table to load into, including added sensors. The first append creates it."""
        sensors = self._sensors(spec).last().get("added", [])
        return SeriesTable(self.spark, self.path(spec.name), spec.widened(*sensors))

    def add_sensors(self, spec: TableSpec, *sensors: str) -> None:
        """Add nullable double columns without rewriting any files. Existing rows read as null."""
        reserved_names = {DAY, MONTH, *(field.name for field in spec.load_fields)}
        if invalid_names := [
            s
            for s in sensors
            if s in reserved_names or not re.fullmatch("[a-z_][a-z0-9_]*", s)
        ]:
            raise ValueError(
                f"A sensor's column cannot be named {', '.join(invalid_names)}."
            )
        commit_log = self._sensors(spec)
        existing_sensors = commit_log.last().get("added", [])
        if new_sensors := [name for name in sensors if name not in existing_sensors]:
            commit_log.add({"added": existing_sensors + new_sensors})

    def import_table(self, source: "Warehouse", spec: TableSpec) -> None:
        """Initialize a table as a copy of the one in `source`, including duplicate keys.

        Imported rows are treated as older than any load here, so their load number is null.
        """
        self.table(spec).append(source.read(spec).withColumn(LOAD_NO, F.lit(None)))

    def create(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Write `df` as a new table and read it back. The table must not already exist."""
        return write_table(df, self.path(name), partition)

    def _sensors(self, spec: TableSpec) -> CommitLog:
        return CommitLog(self.spark, f"{self.path(spec.name)}/_sensors")

"""Date-partitioned reports, refreshed incrementally under one root as the warehouse is loaded.

A refresh writes a new revision of only the dates with new rows, then records it in the report's
commit log. Readers get each date from the latest committed revision that contains it, so they never
see a partial refresh. Refresh between loads, not during one.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliolog.functions.times import wall_date
from heliolog.operators.keyed import union_all
from heliolog.schemas import LOAD_NO, TableSpec
from heliolog.sinks.parquet import write_table
from heliolog.storage import CommitLog
from heliolog.warehouse import Warehouse

# Callback that writes a report table, which must have a `wall_date` column, and reads it back.
Publish = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class DatePartitionedReport:
    """A report whose `build` takes the `sources` rows for some dates and publishes its tables."""

    sources: Mapping[str, TableSpec]
    build: Callable[[Mapping[str, DataFrame], Publish], object]

    def refresh(self, warehouse: Warehouse, root: str) -> Collection[date] | None:
        """Recompute and return the dates with new rows.

        A full refresh recomputes all dates and returns None. This happens on the first run, and
        whenever a source table was not written by a load, since its changes cannot be detected.
        """
        commit_log = CommitLog(warehouse.spark, f"{root}/journal")
        state = commit_log.last()
        days, high_watermarks = self._changes(warehouse, state.get("marks"))
        if days is not None and not days:
            return days
        revision, schemas = uuid.uuid4().hex, {}

        def publish(name: str, df: DataFrame) -> DataFrame:
            schemas[name] = df.schema.jsonValue()
            return write_table(df, f"{root}/{name}/revision={revision}")

        sources = self.sources.items()
        self.build(
            {name: warehouse.read_loaded(spec, days) for name, spec in sources}, publish
        )
        if days is None:
            state = {"whole": revision, "days": {}}
        revision_by_day = state["days"] | {
            day.isoformat(): revision for day in days or ()
        }
        commit_log.add(
            {
                "whole": state["whole"],
                "days": revision_by_day,
                "marks": high_watermarks,
                "schemas": schemas,
            }
        )
        return days

    def _changes(
        self, warehouse: Warehouse, high_watermarks: dict | None
    ) -> tuple[set | None, dict | None]:
        """Return the dates loaded after `high_watermarks`, and each source's latest load number."""
        if not all(
            warehouse.table(spec).is_by_month() for spec in self.sources.values()
        ):
            return None, None
        latest_loads = dict.fromkeys(self.sources, 0) | (high_watermarks or {})
        # Parquet statistics let the scan skip files from earlier loads.
        new_rows = union_all(
            warehouse.table(spec)
            .read()
            .filter(F.col(LOAD_NO) > latest_loads[name])
            .select(F.lit(name).alias("source"), wall_date(), LOAD_NO)
            for name, spec in self.sources.items()
        )
        days = set()
        for name, day, load_no in (
            new_rows.groupBy("source", "wall_date").max(LOAD_NO).collect()
        ):
            days.add(day)
            latest_loads[name] = max(latest_loads[name], load_no)
        return None if high_watermarks is None else days, latest_loads


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the report under `root` as of the last committed refresh."""
    state = CommitLog(spark, f"{root}/journal").last()
    if not state:
        raise FileNotFoundError(f"No refresh has finished under {root}.")
    schema = StructType.fromJson(state["schemas"][name])
    revisions = {state["whole"], *state["days"].values()}
    df = (
        spark.read.schema(f"{schema.toDDL()}, revision string")
        .option("basePath", f"{root}/{name}")
        .parquet(*(f"{root}/{name}/revision={revision}" for revision in revisions))
    )
    day = F.col("wall_date").cast("string")
    revision_keys = [
        f"{revised_day} {revision}" for revised_day, revision in state["days"].items()
    ]
    is_unrevised = (F.col("revision") == state["whole"]) & ~day.isin(*state["days"])
    return df.filter(
        is_unrevised | F.concat_ws(" ", day, "revision").isin(*revision_keys)
    ).drop("revision")

"""Recurring plant pipeline: load new data, then refresh the daily report."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from heliolog.loads.files import load_drop_folders
from heliolog.loads.meter import load_responses
from heliolog.plant.reports import DAILY_REPORT
from heliolog.session import run_concurrently
from heliolog.warehouse import Warehouse
from heliolog.workspace import released_afterwards


def run_plant_pipeline(
    warehouse: Warehouse,
    drop_root: str,
    responses: DataFrame,
    sites: DataFrame,
    report_root: str,
) -> Collection[date] | None:
    """Load all eight tables and return the recomputed report dates, or None for a full refresh.

    The report detects new rows from the tables, so it also picks up rows loaded by a failed run.
    """
    with released_afterwards(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            partial(load_drop_folders, warehouse, drop_root),
            partial(load_responses, warehouse, responses, sites),
        )
    return DAILY_REPORT.refresh(warehouse, report_root)

"""Test datasets: directories of tables read by both Spark jobs and DuckDB reference queries."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from heliolog.warehouse import Warehouse

Job = Callable[[SparkSession, str], DataFrame]

# Query planning dominates the runtime on tables this small, so run several jobs concurrently.
CONCURRENT_JOBS = 6


def parametrize_job(job: Job) -> pytest.MarkDecorator:
    """Parametrize a test with the `job` under test, so that its dataset fixture runs that job."""
    return pytest.mark.parametrize("job", [job])


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path, jobs: Iterable[Job]) -> None:
        self.folder = folder
        self.tables = Warehouse(spark, str(folder))
        self._database = duckdb.connect(config={"threads": 2})
        self._database.sql("SET TimeZone = 'UTC'")
        for path in folder.glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

        def run_job(job: Job) -> pa.Table:
            return job(spark, str(folder)).toArrow()

        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            self._results = {
                job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)
            }

    def result(self, job: Job) -> pa.Table:
        return self._results[job].result()

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()

    @cached_property
    def files(self) -> list[dict]:
        return self.sql(
            "SELECT * FROM drop_files ORDER BY modified_at, file_id"
        ).to_pylist()

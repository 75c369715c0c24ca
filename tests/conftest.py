import os
from pathlib import Path

import pytest

from heliolog import schemas
from heliolog.session import build_session
from heliolog.warehouse import Warehouse
from tests.datasets import Dataset
from tests.rough_tables import write_dirty_tables, write_rows

# On tables this small, per-task and per-file overhead dominates the runtime.
SMALL_DATA_TUNING = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.maxPlanStringLength": "0",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession whose session and JVM time zones observe DST, to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            **SMALL_DATA_TUNING,
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Duser.timezone=America/Chicago -Dderby.system.home={temp_dir}"
            ),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def recorded(request, spark, recorded_dir):
    """Tables recorded from a small fleet."""
    return Dataset(spark, recorded_dir, _get_selected_jobs(request, "recorded"))


@pytest.fixture(scope="session")
def rough(request, spark, tmp_path_factory):
    """Small synthetic tables with dirty data: ties, nulls, malformed text and clock changes."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir)
    return Dataset(spark, data_dir, _get_selected_jobs(request, "rough"))


@pytest.fixture(scope="session")
def empty(request, spark, tmp_path_factory):
    """A dataset in which every table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in vars(schemas).values():
        if isinstance(spec, schemas.TableSpec):
            write_rows(data_dir, spec, [])
    return Dataset(spark, data_dir, _get_selected_jobs(request, "empty"))


@pytest.fixture(params=["recorded", "rough"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_selected_jobs(request, dataset_name):
    """Yield the `job` parameter of each selected test that uses the given dataset."""
    for item in reversed(request.session.items):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if "job" in params and (
            dataset_name in item.fixturenames or params.get("dataset") == dataset_name
        ):
            yield params["job"]

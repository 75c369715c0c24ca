"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heliolog.session import is_local_mode
from heliolog.storage import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ACTIVE_SCRATCH: ContextVar["Scratch | None"] = ContextVar("releasing", default=None)


def shared_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, as a full URI.

    A session on one machine may leave the setting out. It then gets a temporary folder of its
    own, which goes away when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or configured_dir.split(":", 1)[-1].strip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="heliolog-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_stable_scratch_path(spark: SparkSession, prefix: str, key: str) -> str:
    """Return a deterministic path in the shared directory for the given `prefix` and `key`."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or shared_root(spark)
    return f"{root}/{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, key).hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back.

    This truncates the lineage: downstream steps avoid recomputation, do not depend on any single
    executor, and read only the columns they need.
    """
    if scratch := _ACTIVE_SCRATCH.get():
        return scratch.table(df, prefix)
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the `with` block."""
    with Scratch(spark, "working-tables") as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH.reset(token)


class Scratch:
    """A temporary directory for intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(path, True)

    def table(self, df: DataFrame, prefix: str) -> DataFrame:
        """Like `materialize`, but the result must not be read after the `with` block exits."""
        return _write_and_read_back(
            df, f"{self._own_folder}/{prefix}-{uuid.uuid4().hex}"
        )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

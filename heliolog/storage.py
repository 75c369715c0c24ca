"""Path helpers and a JSON commit log for any Hadoop file system configured on the session."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI for Arrow. Paths with no scheme use the default file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the files and folders directly in `folder` that Spark does not treat as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


@dataclass(frozen=True)
class CommitLog:
    """A log of sequentially numbered JSON records, in which the latest is the current one.

    Appending a record commits the data that it references.
    """

    spark: SparkSession
    folder: str

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        if not (count := self._count()):
            return {}
        fs, record_path = resolve_hadoop_path(self.spark, self._record(count))
        stream = fs.open(record_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, record: dict) -> None:
        """Append a record via a temporary file, so that readers never see a partial write."""
        fs, temp_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/.{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        _, record_path = resolve_hadoop_path(
            self.spark, self._record(self._count() + 1)
        )
        if not fs.rename(temp_path, record_path):
            raise OSError(f"Another writer is adding to {self.folder}.")

    def _record(self, version: int) -> str:
        return f"{self.folder}/{version}.json"

    def _count(self) -> int:
        """Count the records by binary search, since listing a large log directory is slow."""
        low, high = 0, 1
        while exists(self.spark, self._record(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, self._record(mid)):
                low = mid
            else:
                high = mid
        return low

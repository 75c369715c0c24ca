"""Access to the drop folders where sites deliver their instrument files.

Files are stored at `<root>/site_id=<n>/<folder>/<name>`. Copying a file to shared storage loses its
modification time, so a collector may add a metadata prefix to the name:
`<file id>@<modification time in microseconds>@<percent-encoded name>`. A file without the prefix
uses the file system's modification time and an ID derived from its path. An encoded name that is
too long for the file system is split across nested directories by inserting `@/@`.

All readers return the columns `file_id`, `site_id`, `folder`, `file_name`, `modified_at` and
`size_bytes`. This module never moves or deletes a delivered file.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.session import ARROW_BATCH_BYTES, get_fixed_partition_count, task_setting
from heliolog.storage import to_uri

FILE_COLUMNS = (
    "file_id",
    "site_id",
    "folder",
    "file_name",
    "modified_at",
    "size_bytes",
)

_PATH_PATTERN = r"(?s)\A(?:.*/)?site_id=(-?\d{1,19})/(.+)/([^/]+)\z"
_RECEIPT_PATTERN = r"(?s)\A(-?\d{1,19})@(-?\d{1,18})@(.*)\z"
_NAME_PART_SEPARATOR = "@/@"
_NAME_PART_BYTES = 200
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_RESTORED_BYTES_PER_BATCH = 2 * 1024 * 1024


def read_drop_folders(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read the files found by `list_drop_folders`, with their contents in `file_bytes`."""
    return fetch_files(list_drop_folders(spark, root, folders), root)


def watch_drop_folders(
    spark: SparkSession, root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive, regardless of age, with the schema of `read_drop_folders`.

    `root` may be a glob such as `drops/*/dish` to avoid reading other feeds' files. Spark tracks
    every file of such a stream in memory; for large file counts use `ingest_drop_folders`.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    reader = reader.format("binaryFile").schema(f"{_LISTING_SCHEMA}, content binary")
    files = reader.load(root, recursiveFileLookup=True).withColumnRenamed(
        "content", "file_bytes"
    )
    return _parse_file_metadata(files, "file_bytes")


def list_drop_folders(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """List each file and its `path` in the sites' `folders` (default: all) without opening it.

    Unlike Spark's file index, this includes empty files and keeps the listing on the executors, so
    files can be filtered with ordinary joins before `fetch_files` reads them. Each directory level
    is repartitioned, so a site with many files or batches is spread across many tasks.
    """
    filesystem, base_path = _resolve_filesystem(spark, root)
    num_partitions = get_fixed_partition_count(spark)
    root_df = spark.range(1, numPartitions=1).select(F.lit(base_path).alias("path"))
    site_dirs = _expand_folders(root_df, filesystem, recursive=False).filter(
        F.isnull("length")
    )
    site_dirs = site_dirs.filter(F.col("path").rlike(r"(?s)/[^_./][^/]*\z"))
    folder_suffix = F.explode(
        F.lit([f"/{folder}" for folder in sorted(set(folders))] or [""])
    )
    search_dirs = site_dirs.select("path", folder_suffix).select(
        F.concat("path", "col").alias("path")
    )
    entries = _expand_folders(
        search_dirs.repartition(num_partitions, "path"), filesystem, recursive=False
    )
    files = _expand_folders(
        entries.repartition(num_partitions, "path"), filesystem, recursive=True
    )
    return _parse_file_metadata(files, "path")


def fetch_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files under `root` into `file_bytes`, one task per listing partition."""
    filesystem, _ = _resolve_filesystem(listing.sparkSession, root)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(path, compression=None) as source:
            return source.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = [read_bytes(path) for path in chunk["path"].to_pylist()]
                yield chunk.append_column("file_bytes", pa.array(contents, pa.binary()))

    schema = listing.withColumn("file_bytes", F.lit(None).cast("binary")).schema
    return listing.mapInArrow(read_files, schema).drop("path")


def restore_files(archive: DataFrame, root: str) -> None:
    """Write archived files, one per row, to the drop folders under `root` with metadata prefixes.

    Each file is written under a temporary name and then renamed, so watchers never see a partial
    file and task retries are idempotent. A task holds only a few megabytes of files in memory at a
    time, or one larger file.
    """
    filesystem, base_path = _resolve_filesystem(archive.sparkSession, root)
    filesystem.create_dir(base_path)

    def encode_name(name: str) -> str:
        # A leading dot or underscore would hide the file or allow path traversal.
        escaped = quote(name, safe=" #()")
        return (
            f"%{ord(name[0]):02X}{escaped[1:]}"
            if name.startswith((".", "_"))
            else escaped
        )

    def split_long_name(name: str) -> str:
        return _NAME_PART_SEPARATOR.join(map("".join, batched(name, _NAME_PART_BYTES)))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = (
                    f"{row['file_id']}@{row['micros']}@{encode_name(row['file_name'])}"
                )
                parts = map(
                    split_long_name, [*map(encode_name, row["folder"].split("/")), name]
                )
                path = posixpath.join(base_path, f"site_id={row['site_id']}", *parts)
                folder = posixpath.dirname(path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(temp_path, compression=None) as out:
                    out.write(row["file_bytes"])
                filesystem.move(temp_path, path)
            yield batch.select(["file_id"])

    mtime_micros = F.unix_micros("modified_at").alias("micros")
    files = archive.select(
        "file_id", "site_id", "folder", "file_name", mtime_micros, "file_bytes"
    )
    with task_setting(
        archive.sparkSession, ARROW_BATCH_BYTES, str(_RESTORED_BYTES_PER_BATCH)
    ):
        files.mapInArrow(write_files, "file_id long").write.format("noop").mode(
            "append"
        ).save()


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve `root` as Spark would, and return the Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(to_uri(spark, root))


def _expand_folders(
    entries: DataFrame, filesystem: fs.FileSystem, recursive: bool
) -> DataFrame:
    """Replace each directory (an entry with a null `length`) with its contents."""
    schema = pa.schema(
        {
            "path": pa.string(),
            "modificationTime": pa.timestamp("us", "UTC"),
            "length": pa.int64(),
        }
    )

    def expand_entry(entry: dict) -> Iterator[dict]:
        if entry.get("length") is not None:
            yield entry
            return
        selector = fs.FileSelector(
            entry["path"], allow_not_found=True, recursive=recursive
        )
        for info in filesystem.get_file_info(selector):
            if info.is_file:
                # Truncate to milliseconds to match Spark's own readers.
                mtime_micros = info.mtime_ns // 1_000_000 * 1_000
                yield {
                    "path": info.path,
                    "modificationTime": mtime_micros,
                    "length": info.size,
                }
            elif not recursive:
                yield {"path": info.path}

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = (
            child
            for batch in batches
            for row in batch.to_pylist()
            for child in expand_entry(row)
        )
        for chunk in batched(children, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return entries.mapInArrow(list_folders, _LISTING_SCHEMA)


def _parse_file_metadata(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the file metadata columns from `path`, ignoring files outside the site folders."""
    path = F.replace("path", F.lit(_NAME_PART_SEPARATOR))
    site, folder, name = (
        F.regexp_extract(path, _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    file_id, mtime_micros, encoded_name = (
        F.regexp_extract(name, _RECEIPT_PATTERN, group) for group in (1, 2, 3)
    )
    has_prefix = name.rlike(_RECEIPT_PATTERN)
    column_candidates = {
        "file_id": (file_id.try_cast("long"), F.xxhash64(site, folder, name)),
        "folder": (F.try_url_decode(folder), folder),
        "file_name": (F.try_url_decode(encoded_name), name),
        "modified_at": (
            F.timestamp_micros(mtime_micros.try_cast("long")),
            F.col("modificationTime"),
        ),
    }
    parsed_df = files.filter(
        F.col("path").rlike(_PATH_PATTERN) & ~name.startswith(".")
    ).withColumns(
        {
            "site_id": site.cast("long"),
            "size_bytes": F.col("length"),
            **{
                column: F.coalesce(F.when(has_prefix, decoded), fallback)
                for column, (decoded, fallback) in column_candidates.items()
            },
        }
    )
    return parsed_df.select(*FILE_COLUMNS, *extra_columns)

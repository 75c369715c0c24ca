"""Exact text deduplication using an extendible hash index (Fagin et al. 1979) on shared storage.

An index is a folder with two Parquet tables. `directory` maps the leading bits of a text's hash to
a bucket, and `entries` is partitioned by bucket with one row per distinct text. Texts are compared
after collapsing each run of ASCII whitespace to a single space; null is treated as empty.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.llm.batches import CHUNK_BYTES, CHUNK_ROWS
from heliolog.llm.columns import sanitized_text
from heliolog.workspace import materialize, new_scratch_path

KEY_BITS = 63
MAX_DEPTH = 20
BUCKET_BYTES = 16 << 20

_ENTRY_BYTES = 64
_EXTRA_HISTOGRAM_DEPTH = 3
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_DUPLICATE_GROUP_SCHEMA = "content binary, keep_id long, group_size long"
_ENTRY_SCHEMA = f"{_DUPLICATE_GROUP_SCHEMA}, key long, bucket int"
_DIRECTORY_SCHEMA = "slot long, local_depth long, bucket long, key_bits long"


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory that stores the local depth of each slot's bucket.

    A bucket's slots are contiguous, so each bucket covers a single key range.
    """

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot, numbered in key order."""
        slots_in_bucket = 1 << (self.depth - self.local_depths)
        return np.cumsum(np.arange(len(slots_in_bucket)) % slots_in_bucket == 0) - 1

    def grown_for(self, range_bytes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets that exceed `capacity`, doubling the directory if one has a single slot.

        `range_bytes` is a histogram of bytes over equal-width key ranges, and its length must be a
        power of two. A bucket that covers only one range is not split and may exceed `capacity`.
        """
        buckets = self.buckets
        bucket_sizes = np.bincount(
            buckets, range_bytes.reshape(len(buckets), -1).sum(axis=1)
        )
        should_split = (bucket_sizes[buckets] > capacity) & (
            1 << self.local_depths < len(range_bytes)
        )
        if not should_split.any():
            return self
        depths = self.local_depths + should_split
        if depths.max() > self.depth:
            depths = np.repeat(depths, 2)
        return Directory(depths).grown_for(range_bytes, capacity)


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index. Its directory has at most 2**MAX_DEPTH slots."""

    spark: SparkSession
    path: str
    directory: Directory
    key_bits: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        slots = spark.read.parquet(f"{path}/directory").toArrow().sort_by("slot")
        directory = Directory(slots["local_depth"].to_numpy())
        return cls(spark, path, directory, slots["key_bits"][0].as_py())

    def entries(self) -> DataFrame:
        """Read the `content`, `text_sha256`, `keep_id` and `group_size` of each distinct text."""
        schema = f"{_ENTRY_SCHEMA}, text_sha256 string"
        return self.spark.read.schema(schema).parquet(f"{self.path}/entries")


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    previous_index: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Find documents whose normalised text is identical.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for
    each input row.

    The row with the smallest id in each duplicate group is kept. Null and empty texts form one
    group, and texts are compared in full regardless of length. Duplicate rows each count towards
    `group_size` and get the same result. A row with a null id is kept only if every id in its group
    is null. Empty input gives empty output.

    The index is written to `index_path`, which must not exist yet, or by default to shared scratch
    storage. If `previous_index` is given, its documents are merged into the new index and included
    in the duplicate groups.
    """
    spark = docs.sparkSession
    key_bits = previous_index.key_bits if previous_index else key_bits
    content = F.regexp_replace(
        sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")
    )
    key_and_size_cols = [
        _hash_key(key_bits).alias("key"),
        F.octet_length("content").alias("n_bytes"),
    ]
    doc_keys = materialize(
        texts.select("doc_id", *key_and_size_cols, _content_sha256()), "text-keys"
    )

    sizes = doc_keys.select("key", "n_bytes")
    partial_groups = texts.mapInArrow(_preaggregate_duplicates, _DUPLICATE_GROUP_SCHEMA)
    directory = Directory(np.zeros(1, np.int64))
    if previous_index:
        sizes = sizes.union(previous_index.entries().select(*key_and_size_cols))
        partial_groups = partial_groups.union(
            previous_index.entries().select(*partial_groups.columns)
        )
        directory = previous_index.directory
    directory = directory.grown_for(
        _estimate_key_range_bytes(sizes, directory, bucket_bytes, key_bits),
        bucket_bytes,
    )
    index = HashIndex(
        spark, index_path or new_scratch_path(spark, "text-index"), directory, key_bits
    )
    _write_index(index, partial_groups)

    # Texts were compared byte for byte when the index was written. The digest is only a join key
    # that identifies a row's entry within its collision chain.
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    matched = doc_keys.join(index.entries(), ["key", "text_sha256"])
    return matched.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _hash_key(key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)


def _content_sha256() -> Column:
    return F.sha2("content", 256).alias("text_sha256")


def _estimate_key_range_bytes(
    sizes: DataFrame, directory: Directory, bucket_bytes: int, key_bits: int
) -> np.ndarray:
    """Estimate the bytes of distinct texts per key range, at a finer granularity than buckets."""
    total_bytes = F.sum(F.col("n_bytes") + _ENTRY_BYTES).alias("load")
    n_buckets = (sizes.agg(total_bytes).first().load or 0) // bucket_bytes
    depth = max(
        directory.depth,
        min(n_buckets.bit_length() + _EXTRA_HISTOGRAM_DEPTH, MAX_DEPTH, key_bits),
    )
    key_range = F.shiftright("key", key_bits - depth).alias("range")
    nonempty_ranges = sizes.distinct().groupBy(key_range).agg(total_bytes).toArrow()
    range_bytes = np.zeros(1 << depth)
    range_bytes[nonempty_ranges["range"].to_numpy()] = nonempty_ranges[
        "load"
    ].to_numpy()
    return range_bytes


def _write_index(index: HashIndex, partial_groups: DataFrame) -> None:
    directory = index.directory
    buckets = index.directory.buckets
    columns = {
        "slot": np.arange(len(buckets)),
        "local_depth": directory.local_depths,
        "bucket": buckets,
        "key_bits": np.full(len(buckets), index.key_bits),
    }
    slots = index.spark.createDataFrame(pa.table(columns), _DIRECTORY_SCHEMA)
    bucketed = (
        partial_groups.withColumn("key", _hash_key(index.key_bits))
        .withColumn("slot", F.shiftright("key", index.key_bits - directory.depth))
        .join(F.broadcast(slots), "slot")
        .select(*partial_groups.columns, "key", F.col("bucket").cast("int"))
    )
    partitioned = bucketed.repartitionById(
        int(buckets[-1]) + 1, "bucket"
    ).sortWithinPartitions("key")
    entries = partitioned.mapInArrow(_deduplicate_sorted_batches, _ENTRY_SCHEMA).select(
        "*", _content_sha256()
    )
    entries.write.partitionBy("bucket").parquet(f"{index.path}/entries")
    # Write the directory last so that an incomplete index cannot be opened.
    slots.coalesce(1).write.parquet(f"{index.path}/directory")


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct text in each batch, so frequent texts do not skew the shuffle."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by("content", use_threads=False)
        aggregated = groups.aggregate([("doc_id", "min"), ([], "count_all")])
        yield from aggregated.rename_columns(
            ["content", "keep_id", "group_size"]
        ).to_batches()


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted rows into index entries, buffering one collision chain between batches."""
    chain: list[dict] = []
    for batch in batches:
        chunk_rows = max(
            1, min(CHUNK_ROWS, CHUNK_BYTES * len(batch) // max(batch.nbytes, 1))
        )
        for start in range(0, len(batch), chunk_rows):
            rows = [*chain, *batch.slice(start, chunk_rows).to_pylist()]
            *completed_chains, chain = (
                _resolve_hash_collisions(group)
                for _, group in groupby(rows, itemgetter("key"))
            )
            entries = [entry for completed in completed_chains for entry in completed]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
    if chain:
        yield pa.RecordBatch.from_pylist(chain, batch.schema)


def _resolve_hash_collisions(rows: Iterable[dict]) -> list[dict]:
    """Merge rows that share a hash key into one entry per distinct `content`."""
    chain: list[dict] = []
    for row in rows:
        entry = next(
            (entry for entry in chain if entry["content"] == row["content"]), None
        )
        if entry is None:
            chain.append(row)
        else:
            entry["group_size"] += row["group_size"]
            entry["keep_id"] = min(
                {entry["keep_id"], row["keep_id"]} - {None}, default=None
            )
    return chain

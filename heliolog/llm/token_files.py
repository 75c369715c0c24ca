"""Store a corpus as compressed token ids, with random access to individual documents.

A token directory contains seekable Zstandard files in id order and a Parquet `manifest` with one
row per file. Each task attempt writes its own file, which is only committed once listed in the
manifest, so a lost executor leaves at most an orphaned file.
"""

import io
import os
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliolog.llm.batches import CHUNK_BYTES, ArrayFunction, BoundedCache, iter_chunks
from heliolog.llm.columns import array_literal, sanitized_text
from heliolog.llm.seekable import FrameReader, write_frames
from heliolog.llm.words import split_words
from heliolog.storage import to_uri

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_ROW_BYTES = 64
_MANIFEST_SCHEMA = (
    "part long, file string, first_id long, last_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, packed_ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    text_bytes_per_file: int = 128 << 20,
    level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in `doc_id` order.

    `tokenizer_file` is a Hugging Face tokenizers JSON file. With `word_by_word`, each task encodes
    a distinct word only once. This is several times faster and produces the same ids for
    tokenizers that split on whitespace and discard it.

    A null or empty text encodes to just `end_id`. Each text is one frame, regardless of length. Null
    ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    n_bytes = docs.agg(F.sum(row_size)).first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    n_files = parallelism * ceil(n_bytes / text_bytes_per_file / parallelism)
    write_partition = partial(
        _write_file,
        folder=to_uri(spark, path),
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
        word_by_word=word_by_word,
        level=level,
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per token file, adding its global token offset as `start`."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    return manifest_df.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `packed_ids` per document.

    Token ids are packed as little-endian unsigned 32-bit integers. If `doc_ids` is given, only the
    files and frames of those documents are read, and unknown ids are ignored. A frame checksum
    mismatch fails the job.
    """
    manifest_df = read_manifest(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        id_array = array_literal(sorted(requested_ids), "array<long>")
        manifest_df = manifest_df.filter(
            F.exists(
                id_array, lambda x: x.between(manifest_df.first_id, manifest_df.last_id)
            )
        )
    n_tasks = max(manifest_df.count(), 1)
    task_id = (F.row_number().over(Window.orderBy("part")) - 1).alias("task")
    partitioned_df = manifest_df.select("file", "start", task_id).repartitionById(
        n_tasks, "task"
    )
    read_partition = partial(
        _read_files, folder=to_uri(spark, path), wanted=requested_ids
    )
    return partitioned_df.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def make_text_encoder(tokenizer: Tokenizer, word_by_word: bool) -> ArrayFunction:
    """Return a function that maps texts to token ids without special tokens, truncation or padding."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def encode_uncached(words: pa.Array) -> pa.Array:
        """Encode words in batches, since the per-call overhead is twice the cost of one word."""
        values = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        word_indices = []
        for start in range(0, len(values), _WORDS_PER_CALL):
            batch = values[start : start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            word_indices.append(start + np.array(encoding.word_ids, np.int64))
        offsets = np.searchsorted(
            np.concatenate(word_indices), np.arange(len(values) + 1)
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    encode_words = BoundedCache(encode_uncached, _TOKEN_IDS_TYPE)

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return words.concatenate(encode_words(words.distinct))

    return encode_by_word if word_by_word else encode


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    word_by_word: bool,
    level: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    tokenizer = _load_single_threaded_tokenizer(definition)
    encode = make_text_encoder(tokenizer, word_by_word)
    documents = _encode_documents(chain([first_batch], batches), encode, end_id)
    id_bytes = 2 if max(*tokenizer.get_vocab().values(), end_id) < 1 << 16 else 4
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.zst"
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{file_name}", None, CHUNK_BYTES) as file:
        write_frames(file, documents, id_bytes, level)
    with fs.open_input_file(f"{root}/{file_name}") as file:
        yield _build_manifest_row(partition_id, file_name, FrameReader(file))


def _load_single_threaded_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encode: ArrayFunction, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in map(encode, iter_chunks(batch["text"])):
            for token_ids in np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            ):
                yield next(doc_ids), np.append(token_ids, end_id)


def _build_manifest_row(
    partition_id: int, file_name: str, reader: FrameReader
) -> pa.RecordBatch:
    non_null_ids = [doc_id for doc_id in reader.doc_ids if doc_id is not None] or [None]
    row = {
        "part": [partition_id],
        "file": [file_name],
        "first_id": pa.array(non_null_ids[:1], pa.int64()),
        "last_id": pa.array(non_null_ids[-1:], pa.int64()),
        "n_docs": [len(reader.doc_ids)],
        "n_tokens": reader.token_offsets[-1:],
    }
    return pa.record_batch(row)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            reader = FrameReader(
                io.BufferedReader(file, CHUNK_BYTES) if wanted is None else file
            )
            yield from _read_documents(reader, entry["start"], wanted)


def _read_documents(
    reader: FrameReader, start: int, wanted: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = np.flatnonzero(
        [wanted is None or doc_id in wanted for doc_id in reader.doc_ids]
    )
    token_counts = np.diff(reader.token_offsets)
    batch_ids = 4 * np.cumsum(token_counts[frame_indices]) // CHUNK_BYTES
    for batch_indices in np.split(
        frame_indices, np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        packed_ids = [
            reader.token_ids(i).astype("<u4").tobytes() for i in batch_indices
        ]
        columns = {
            "doc_id": pa.array([reader.doc_ids[i] for i in batch_indices], pa.int64()),
            "start": start + reader.token_offsets[batch_indices],
            "n_tokens": token_counts[batch_indices],
            "packed_ids": pa.array(packed_ids, pa.binary()),
        }
        yield pa.record_batch(columns)

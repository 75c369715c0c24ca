"""Helpers for running vectorized code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2_000

ArrayFunction = Callable[[pa.Array], pa.Array]
Block = dict[str, np.ndarray]


def sizes_to_offsets(sizes, dtype=np.int64) -> np.ndarray:
    """Convert consecutive element sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and each string's offset in it."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(values: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Split an array of strings or id lists into chunks of about CHUNK_BYTES.

    An oversized value gets its own chunk.
    """
    if pa.types.is_list(values.type):
        offsets = 4 * sizes_to_offsets(
            pc.list_value_length(values).fill_null(0).to_numpy()
        )
    else:
        values = values.cast(pa.string())
        offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right") - 1
        )
        stop = int(np.clip(stop_by_size, start + 1, start + CHUNK_ROWS))
        chunk = values[start:stop]
        yield chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk
        start = stop


def apply_in_chunks(
    column: Column, make_func: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Transform a column chunk by chunk, with a function that `make_func` creates once per task."""

    def process_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for array in arrays:
            func = func or make_func()
            yield from map(func, iter_chunks(array))

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it to filter on its result.
    return F.arrow_udf(process_chunks, return_type).asNondeterministic()(column)


def map_blocks(
    df: DataFrame, keys: Sequence[str], func: Callable[[Block], Block], schema_ddl: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group's columns. The caller must keep groups small.

    Unlike `applyInArrow`, this sends many groups to Python per batch, since most have two rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in _iter_complete_blocks(batches, keys):
            if results := [func(block) for block in blocks]:
                yield pa.RecordBatch.from_pydict(_concat_blocks(results), schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema_ddl)
    )


def _iter_complete_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[Block]]:
    pending: list[Block] = []
    for batch in filter(len, batches):
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        combined = _concat_blocks([*pending, arrays])
        key_changed = np.any(
            [combined[key][1:] != combined[key][:-1] for key in keys], axis=0
        )
        boundaries = [0, *(np.flatnonzero(key_changed) + 1), len(key_changed) + 1]
        blocks = [
            {name: combined[name][a:b] for name in combined}
            for a, b in pairwise(boundaries)
        ]
        pending = blocks[-1:]
        yield blocks[:-1]
    yield pending


def _concat_blocks(blocks: list[Block]) -> Block:
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


class BoundedCache:
    """Memoizes a vectorized function of distinct strings, caching up to `capacity` results.

    Frequent words appear early in the input, so no eviction is needed.
    """

    def __init__(
        self, func: ArrayFunction, result_type: pa.DataType, capacity: int = 1 << 20
    ):
        self._compute = func
        self._capacity = capacity
        self._strings = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, keys: pa.Array) -> pa.Array:
        key_indices = pc.index_in(self._strings, keys).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(key_indices >= 0)
        result_indices = np.full(len(keys), -1)
        result_indices[key_indices[hit_indices]] = hit_indices
        misses = keys.filter(result_indices < 0)
        results = self._results
        if len(misses):
            result_indices[result_indices < 0] = len(results) + np.arange(len(misses))
            results = pa.concat_arrays([results, self._compute(misses)])
            if len(results) <= self._capacity:
                self._strings, self._results = (
                    pa.concat_arrays([self._strings, misses]),
                    results,
                )
        return results.take(result_indices)

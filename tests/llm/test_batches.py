import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolog.llm.batches import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    BoundedCache,
    map_blocks,
    iter_chunks,
)
from heliolog.llm.words import hash_prefixes, hash_words, split_words
from heliolog.session import setting
from tests.llm.corpus import collect_multiset


def test_chunks_respect_size_limits_and_preserve_all_rows():
    texts = ["x" * (CHUNK_BYTES + 1), *["y" * 10_000] * 500, *[""] * 5_000]
    chunks = list(iter_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= CHUNK_ROWS
    assert all(
        pc.sum(pc.binary_length(chunk)).as_py() <= CHUNK_BYTES for chunk in chunks[1:]
    )


def test_split_words_handles_sliced_array():
    words = split_words(pa.array(["skipped", " a\tb  a\n", "", "\x0b", "c d"])[1:])
    assert words.distinct.take(words.index).to_pylist() == ["a", "b", "a", "c d"]
    assert words.offsets.tolist() == [0, 3, 3, 3, 4]


def test_hashes_depend_only_on_character_sequence():
    hashes = hash_words(pa.array(["äb", "bä", "äb\0", "äb"]))
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3
    prefix_hashes = hash_prefixes(pa.array(["größer", "größte"]), [4, 5])
    assert (prefix_hashes[0] == prefix_hashes[1]).tolist() == [True, False]


def test_bounded_cache_returns_correct_values_when_full():
    cache_misses = []
    cache = BoundedCache(
        lambda keys: cache_misses.append(keys.to_pylist()) or pc.utf8_upper(keys),
        pa.string(),
        3,
    )
    for letters in ("ab", "cba", "dea", "ec"):
        assert cache(pa.array(list(letters))).to_pylist() == list(letters.upper())
    assert cache_misses == [["a", "b"], ["c"], ["d", "e"], ["e"]]


def test_map_blocks_does_not_split_blocks_across_batches(spark):
    def count_rows(block):
        return {"key": block["key"][:1], "rows": np.array([len(block["id"])])}

    df = spark.range(100).selectExpr("id", "int(sqrt(id)) AS key")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        block_sizes = collect_multiset(
            map_blocks(df, ["key"], count_rows, "key int, rows long")
        )
    assert block_sizes == {(key, 2 * key + 1): 1 for key in range(10)}

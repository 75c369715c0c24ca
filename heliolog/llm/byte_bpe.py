"""Byte-level BPE tokenization, computed by recursive DuckDB queries inside each Spark task.

Token ids match tiktoken's for the same rank file and split pattern. No shuffle is needed, and each
task merges each distinct pre-token only once.
"""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.llm.batches import BoundedCache, apply_in_chunks, get_string_buffers
from heliolog.llm.columns import unique_column_name, sanitized_text
from heliolog.llm.words import Words

# Pre-tokenization regex for the public 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query rescans the whole word for every merge, so longer words use a heap instead.
MAX_RECURSIVE_WORD_LENGTH = 1_024

# Each row is one token of a word: its byte range (`start` to `stop`), the next token (`follower`),
# and the rank of that pair, which is also the id of the merged token. Each iteration merges a
# word's leftmost lowest-rank pair into the right-hand row. A word is `settled` once it has no
# mergeable pairs.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, rank, settled) AS (
    SELECT word, start, stop, token, follower, rank, false
    FROM seeds LEFT JOIN merges USING (token, follower)
    UNION ALL
    SELECT word, start, stop, token, follower, rank, settled
    FROM (
        SELECT state.word,
               if(state.start = best.stop, best.start, state.start) AS start,
               state.stop,
               if(state.start = best.stop, best.rank, state.token) AS token,
               if(state.stop = best.start, best.rank, state.follower) AS follower,
               best.word IS NULL AS settled
        FROM state LEFT JOIN (
            SELECT word,
                   min(rank) AS rank,
                   (min(rank * 4294967296 + start) & 4294967295)::INTEGER AS start,
                   (min(rank * 4294967296 + stop) & 4294967295)::INTEGER AS stop
            FROM state WHERE rank IS NOT NULL GROUP BY word
        ) AS best ON best.word = state.word
        WHERE NOT state.settled AND state.start IS DISTINCT FROM best.start
    ) AS contracted LEFT JOIN merges USING (token, follower)
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

DECODE_SQL = """
SELECT document, list(spelling ORDER BY place) AS spellings
FROM encoded LEFT JOIN vocabulary USING (token)
GROUP BY document
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_TOKEN = -1
_WHITESPACE_CHARS = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITESPACE_CHARS]
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merge rules.

    `tokens` maps each `token` id to its bytes (`spelling`). `merges` maps each pair of adjacent
    ids (`token`, `follower`) to its merge `rank`.
    """

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Read a tiktoken rank file, which has a base64-encoded token and its rank on each line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls.of(
            {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        merges = [
            (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
            for token_bytes, rank in ranks.items()
            for split in range(1, len(token_bytes))
            if token_bytes[:split] in ranks and token_bytes[split:] in ranks
        ]
        return cls(
            pa.table(
                {"spelling": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                [*np.array(merges, np.int32).reshape(-1, 3).T],
                ["token", "follower", "rank"],
            ),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, treating special tokens as ordinary text.

    A null or empty text has no token ids. Rows are encoded independently, so document ids may be
    null or duplicated.
    """
    ids = apply_in_chunks(
        sanitized_text(), lambda: BpeCodec(vocabulary).encode, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ids = F.col("token_ids").cast("array<int>")
    decoded = apply_in_chunks(ids, lambda: BpeCodec(vocabulary).decode, "binary")
    return encoded_df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run `encode` and then `decode` in a single pass, also adding `n_tokens`.

    With `packed`, `token_ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    field_names = ["token_ids", "n_tokens", "decoded"]

    def make_round_trip_func():
        codec = BpeCodec(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            columns = [
                _pack_token_ids(ids) if packed else ids,
                n_tokens,
                codec.decode(ids),
            ]
            return pa.StructArray.from_arrays(columns, field_names)

        return encode_and_decode

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded binary"
    result_col = unique_column_name(docs, "result")
    result_df = docs.withColumn(
        result_col, apply_in_chunks(sanitized_text(), make_round_trip_func, schema)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


class BpeCodec:
    """Per-task BPE encoder and decoder, backed by an in-process DuckDB holding the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in (
            ("vocabulary", vocabulary.tokens),
            ("merges", vocabulary.merges),
        ):
            self._db.register("loaded", table)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        self._ranks = dict(zip(*vocabulary.tokens.to_pydict().values()))
        self._byte_tokens = np.array(
            [self._ranks[bytes([n])] for n in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._known_segments = BoundedCache(self._encode_segments, _TOKEN_IDS_TYPE)
        self._known_words = BoundedCache(self._encode_words, _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = _split_before_spaces(texts)
        return segments.concatenate(self._known_segments(segments.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        doc_indices = np.arange(len(ids), dtype=np.int32)
        columns = {
            "document": np.repeat(doc_indices, token_counts),
            "place": np.arange(token_counts.sum(), dtype=np.int32),
            "token": ids.flatten(),
        }
        self._db.register("encoded", pa.table(columns))
        decoded_tokens = self._db.sql(DECODE_SQL).to_arrow_table()
        doc_bytes = pc.binary_join(decoded_tokens["spellings"].combine_chunks(), b"")
        ordered = doc_bytes.take(
            pc.index_in(doc_indices, decoded_tokens["document"].combine_chunks())
        )
        return pc.if_else(token_counts > 0, ordered, b"")

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        matches = map(self._pattern.findall, segments.to_numpy(zero_copy_only=False))
        pre_tokens = pa.array(matches, pa.list_(pa.string()), size=len(segments))
        words = Words.of(pre_tokens.values, pre_tokens.offsets.to_numpy())
        return words.concatenate(self._known_words(words.distinct))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        self._db.register("seeds", self._seeds(words))
        merged = self._db.sql(BPE_MERGE_SQL).to_arrow_table()
        offsets = np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, merged["token"].combine_chunks())

    def _seeds(self, words: pa.Array) -> pa.Table:
        """Build the recursive query's anchor rows: a word's tokens if known, else its bytes."""
        data, offsets = get_string_buffers(words)
        byte_tokens = pa.ListArray.from_arrays(offsets, self._byte_tokens[data])
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        seeds = pc.coalesce(
            pa.array(map(self._known_tokens, word_bytes), _TOKEN_IDS_TYPE), byte_tokens
        )
        tokens = seeds.values.to_numpy()
        next_tokens = np.roll(tokens, -1)
        next_tokens[seeds.offsets.to_numpy()[1:] - 1] = _NO_TOKEN
        starts = np.arange(len(tokens), dtype=np.int32)
        columns = [
            seeds.value_parent_indices(),
            starts,
            starts + 1,
            tokens,
            next_tokens,
        ]
        return pa.table(columns, ["word", "start", "stop", "token", "follower"])

    def _known_tokens(self, word: bytes) -> list[int] | None:
        if word in self._ranks:
            return [self._ranks[word]]
        return (
            merge_with_heap(word, self._ranks)
            if len(word) > MAX_RECURSIVE_WORD_LENGTH
            else None
        )


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as BPE_MERGE_SQL to a single word, in O(n log n) time."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, boundary, stop))

    for boundary in range(1, len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if start_by_stop.get(boundary) == start and stop_by_start[boundary] == stop:
            del start_by_stop[boundary], stop_by_start[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split texts before each space that follows a non-whitespace character.

    No SPLIT_PATTERN match spans such a boundary, so the regex only has to run on distinct segments.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Words.of(segments, np.searchsorted(boundaries, offsets))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )

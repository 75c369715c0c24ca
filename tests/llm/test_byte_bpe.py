import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from heliolog.llm import byte_bpe, queries
from heliolog.llm.byte_bpe import SPLIT_PATTERN, BpeCodec, Vocabulary, merge_with_heap
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset

BYTE_RANKS = {bytes([n]): n for n in range(256)}


def build_tiktoken_encoding(vocabulary):
    ranks = dict(zip(*vocabulary.tokens.to_pydict().values()))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.get_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text(" \n\t\x1c\x85 　'stl1٣aéàÅ中😀.,", max_size=30), min_size=5)
)
def test_codec_matches_tiktoken_on_edge_case_texts(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=3),
    words=st.lists(st.text("ab", min_size=6, max_size=40), min_size=5),
)
def test_merges_match_tiktoken_with_ties_and_arbitrary_ranks(pieces, words):
    ranks = BYTE_RANKS | {piece.encode(): 256 + n for n, piece in enumerate(pieces)}
    custom_vocab = Vocabulary.of(ranks)
    expected = build_tiktoken_encoding(custom_vocab).encode_ordinary_batch(
        words + pieces
    )
    assert (
        BpeCodec(custom_vocab).encode(pa.array(words + pieces)).to_pylist() == expected
    )
    assert [merge_with_heap(word.encode(), ranks) for word in words] == expected[
        : len(words)
    ]


def test_round_trip_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, library
):
    result_rows = byte_bpe.round_trip(odd_docs, vocabulary).toArrow().to_pylist()
    input_rows = Counter(row[:2] for row in EDGE_CASE_ROWS)
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == input_rows
    for row in result_rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        assert (row["n_tokens"], row["result"]) == (len(row["token_ids"]), "mine")
    assert byte_bpe.round_trip(no_docs, vocabulary).isEmpty()


def test_decode_handles_valid_and_invalid_token_ids(spark):
    custom_vocab = Vocabulary.of(BYTE_RANKS | {b"ab": 256})
    encoded_df = byte_bpe.encode(
        spark.sql("SELECT 'cab' AS text"), custom_vocab
    ).select("token_ids")
    edge_cases_df = spark.sql(
        "VALUES (array(195)), (array()), (NULL), (array(97, 999)), (array(NULL))"
    )
    decoded = byte_bpe.decode(encoded_df.union(edge_cases_df), custom_vocab).toArrow()[
        "decoded"
    ]
    assert decoded.to_pylist() == [b"cab", b"\xc3", b"", b"", None, None]


def test_corpus_digests_match_tiktoken(spark, corpus_dir, library):
    expected = Counter()
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        token_ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected[row["doc_id"], len(token_ids), *digests] += 1
    assert collect_multiset(queries.byte_bpe_digests(spark, corpus_dir)) == expected

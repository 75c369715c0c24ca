import re
from collections import Counter
from functools import cache
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from heliolog.llm import queries
from heliolog.llm.token_counts import (
    MAX_PRE_TOKEN_CHARS,
    SCORE_STEP,
    WORD_START,
    UnigramModel,
    count_in_trie,
    read_piece_scores,
    with_token_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset


def build_reference_counter(piece_scores):
    """Return a function that counts a word's tokens by running Viterbi on each pre-token."""
    costs = {
        piece: -round(score / SCORE_STEP) * SCORE_STEP
        for piece, score in piece_scores.items()
    }
    max_piece_len = max(map(len, costs))
    unknown_cost = max(costs.values()) + 10

    @cache
    def count_pre_token(pre_token):
        best = [(0, 0)]
        for stop, char in enumerate(pre_token, start=1):
            candidates = [
                (best[start][0] + costs[pre_token[start:stop]], best[start][1] + 1)
                for start in range(max(stop - max_piece_len, 0), stop)
                if pre_token[start:stop] in costs
            ]
            if char not in costs:
                candidates.append(
                    (best[-1][0] + unknown_cost, best[-1][1] + len(char.encode()))
                )
            best.append(min(candidates))
        return best[-1][1]

    def count_word(word):
        return sum(
            count_pre_token("".join(chunk))
            for chunk in batched(WORD_START + word, MAX_PRE_TOKEN_CHARS)
        )

    return count_word


def reference_token_counts(rows, piece_scores):
    count_tokens = build_reference_counter(piece_scores)
    doc_words = (
        (row[0], re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows
    )
    return Counter(
        (doc_id, len(words), sum(map(count_tokens, words)))
        for doc_id, words in doc_words
    )


@pytest.fixture(scope="module")
def pieces():
    return read_piece_scores(queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE))


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    scores=st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    words=st.lists(
        st.text("abé中😀", min_size=1, max_size=12), min_size=1, unique=True
    ),
)
def test_ties_and_unknown_characters_match_reference_viterbi(scores, words):
    counts = count_in_trie(pa.array(words), UnigramModel.of(scores))
    assert counts.to_pylist() == list(map(build_reference_counter(scores), words))


def test_scores_shared_prefix_once(monkeypatch):
    scored_code_points = []
    original_step = UnigramModel.step
    monkeypatch.setattr(
        UnigramModel,
        "step",
        lambda *args: scored_code_points.extend(args[2]) or original_step(*args),
    )
    count_in_trie(pa.array(["abc", "abd", "ab"]), UnigramModel.of({"a": -1}))
    assert "".join(map(chr, scored_code_points)) == f"{WORD_START}abcd"


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, pieces):
    model = UnigramModel.of(pieces)
    counts = collect_multiset(
        with_token_counts(odd_docs, model), "doc_id", "n_words", "n_tokens"
    )
    assert counts == reference_token_counts(EDGE_CASE_ROWS, pieces)
    assert with_token_counts(no_docs, model).isEmpty()


def test_corpus_token_counts_match_reference(spark, corpus_dir, pieces):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    counts = collect_multiset(
        queries.unigram_token_counts(spark, corpus_dir), "doc_id", "n_words", "n_tokens"
    )
    assert counts == reference_token_counts(zip(docs["doc_id"], docs["text"]), pieces)
    bpe_tokenizer = SentencePieceProcessor(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    bpe_total = sum(map(len, bpe_tokenizer.encode(docs["text"])))
    assert sum(n_tokens for *_, n_tokens in counts) == pytest.approx(
        bpe_total, rel=0.05
    )

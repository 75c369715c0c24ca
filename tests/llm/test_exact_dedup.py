import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from heliolog.llm.exact_dedup import Directory, HashIndex, find_exact_duplicates
from heliolog.session import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)


def reference_dedup(rows, reported=None):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = min(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        reported_ids = (n for n in ids if reported is None or n in reported)
        expected.update(
            (n, keep_id, len(ids), n == keep_id, digest) for n in reported_ids
        )
    return expected


def test_splits_only_buckets_over_capacity():
    loads = np.array([9, 1, 1, 1, 0, 1, 0, 1])
    directory = Directory(np.zeros(1, np.int64)).grown_for(loads, capacity=3)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


@pytest.mark.parametrize("key_bits", [3, 63])
def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path, key_bits):
    rows = [
        (n, generate_text(12, n % 70).replace(" ", [" ", "\t\n", "\x0b"][n % 3]))
        for n in range(200)
    ]
    rows += [(1_000 - n, "flood") for n in range(300)]
    rows += enumerate(["a b", " a b", "a b ", "A b", "a b", "a \r\n b"], start=2_000)
    docs_df = create_documents_df(spark, rows)
    index_path = str(tmp_path / "index")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result_df = find_exact_duplicates(
            docs_df, index_path, bucket_bytes=1_500, key_bits=key_bits
        )
    assert collect_multiset(result_df) == reference_dedup(rows)
    index = HashIndex.open(spark, index_path)
    buckets = index.directory.buckets
    shift = key_bits - index.directory.depth
    assert buckets[-1] > 1
    assert all(
        buckets[key >> shift] == bucket
        for key, bucket in collect_multiset(index.entries(), "key", "bucket")
    )


def test_incremental_batch_extends_existing_index(spark, tmp_path):
    old_rows = [(n, generate_text(12, n)) for n in range(100, 120)]
    new_rows = [
        (n, generate_text(12, n % 50 + 90)) for n in (*range(30), *range(200, 260))
    ]
    find_exact_duplicates(
        create_documents_df(spark, old_rows), str(tmp_path / "old"), bucket_bytes=2_000
    )
    old_index = HashIndex.open(spark, str(tmp_path / "old"))
    result_df = find_exact_duplicates(
        create_documents_df(spark, new_rows), str(tmp_path / "new"), old_index, 2_000
    )
    assert collect_multiset(result_df) == reference_dedup(
        old_rows + new_rows, reported=dict(new_rows)
    )
    assert (
        HashIndex.open(spark, str(tmp_path / "new")).directory.depth
        > old_index.directory.depth
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_multiset(find_exact_duplicates(odd_docs)) == reference_dedup(
        EDGE_CASE_ROWS
    )
    assert find_exact_duplicates(no_docs).isEmpty()

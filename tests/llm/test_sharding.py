from collections import Counter

import pytest

from heliolog.llm import queries
from heliolog.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset


def test_lookup_table_is_balanced_and_stable_after_shard_removal():
    before = build_lookup_table(range(20))
    after = build_lookup_table(set(range(20)) - {7})
    slot_counts = Counter(before).values()
    assert len(slot_counts) == 20 and max(slot_counts) - min(slot_counts) <= 1
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, n_slots", [(range(3), 100), ([], 7), (range(9), 7), ([1], 10**9 + 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_assigns_edge_case_rows_by_lookup_table_without_shuffle(
    odd_docs, no_docs, tmp_path
):
    assigned_df = assign_shards(odd_docs, range(3), n_slots=101)
    plan = assigned_df._jdf.queryExecution().sparkPlan().toJSON()
    assert (
        "BroadcastHashJoin" in plan and "Python" not in plan and "Shuffle" not in plan
    )

    stored_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert collect_multiset(stored_df, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assignments = collect_multiset(stored_df, "doc_id", "slot", "shard")
    lookup_table = build_lookup_table(range(3), 101)
    assert len(assignments) == len({row[0] for row in EDGE_CASE_ROWS})
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)
    assert write_shards(
        assign_shards(no_docs, range(3)), str(tmp_path / "none")
    ).isEmpty()


def test_distributes_corpus_across_all_shards(spark, corpus_dir):
    assignments = collect_multiset(
        queries.sharded_documents(spark, corpus_dir), "doc_id", "shard"
    )
    shard_sizes = Counter(shard for _, shard in assignments)
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    assert len(assignments) == assignments.total() == docs_df.count()
    assert len(shard_sizes) == queries.N_SHARDS and max(
        shard_sizes.values()
    ) < 2.5 * len(assignments) / len(shard_sizes)

from collections import Counter

import duckdb
import pytest

from heliolog.llm import queries, queries_sql
from tests.llm.corpus import collect_multiset


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.boilerplate_removed, queries_sql.REMOVE_BOILERPLATE_SQL),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["lines", "exact", "near"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
    expected = conn.sql(sql)
    actual_df = query(spark, corpus_dir)
    assert actual_df.columns == expected.columns
    assert collect_multiset(actual_df) == Counter(expected.fetchall())

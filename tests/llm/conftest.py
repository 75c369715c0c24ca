import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(recorded_dir):
    return str(recorded_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge cases: nulls, empty and very long texts, duplicate rows and conflicting column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 7")

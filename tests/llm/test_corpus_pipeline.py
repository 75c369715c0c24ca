import pytest

import corpus_pipeline
from heliolog.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import INSULTS

CLEAN = range(1_000, 1_240)
TOXIC = range(2_000, 2_040)
COPY = 3_000
NEAR_COPY = 3_001
ONLY_BOILERPLATE = 3_002
BANNER = "Subscribe to our newsletter"


def generate_body(doc_id):
    return generate_text(
        120, doc_id, SYLLABLES[6:] if doc_id % 8 == 0 else SYLLABLES[:10]
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_row(doc_id, text):
        return (
            doc_id,
            text,
            "de" if doc_id % 8 == 0 else "en",
            f"site{max(doc_id % 11 - 5, 0)}",
        )

    rows = [make_row(n, f"{generate_body(n)}\n{BANNER}") for n in CLEAN]
    rows += [
        make_row(n, f"{INSULTS[n % 4]} {generate_body(n)} {INSULTS[n % 3]}")
        for n in TOXIC
    ]
    rows += [
        make_row(COPY, generate_body(1_001)),
        make_row(NEAR_COPY, f"{generate_body(1_002)} more"),
    ]
    rows += [make_row(ONLY_BOILERPLATE, BANNER), *EDGE_CASE_ROWS]
    labels = [(n, 1, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    raw, non_toxic, cleaned, deduplicated, resampled, encoded = (
        collect_multiset(df, "doc_id") for df in stage_dfs
    )

    assert raw - non_toxic == {(n,): 1 for n in TOXIC}
    assert non_toxic - cleaned == {(ONLY_BOILERPLATE,): 1}
    texts = collect_multiset(
        stage_dfs[2].filter("doc_id BETWEEN 1000 AND 1999"), "doc_id", "text", "n_chars"
    )
    assert texts == {(n, generate_body(n), len(generate_body(n))): 1 for n in CLEAN}
    assert cleaned - deduplicated == {(COPY,): 1, (NEAR_COPY,): 1, (-5,): 1}

    n_german_before, n_german_after = (
        collect_multiset(df, "lang")[("de",)] for df in stage_dfs[3:5]
    )
    assert (
        set(resampled) <= set(deduplicated) and n_german_after > 1.5 * n_german_before
    )
    assert encoded == resampled and collect_multiset(
        stage_dfs[-1], "round_trip_ok"
    ).keys() == {(True,)}


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{folder}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )

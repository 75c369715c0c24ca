from collections import Counter

from heliolog.llm.line_dedup import remove_boilerplate
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, create_documents_df


def test_removes_only_lines_meeting_min_sites(spark):
    rows = [
        (n, f"own {n}\n  menu\r\n\nfour" if n else "menu", "en", f"s{n}")
        for n in range(5)
    ]
    rows += [(n, "footer", "en", "s1") for n in range(10, 40)]
    rows += [(None, "four\nmenu", None, None), (None, "menu\nlast\n", None, None)] * 2
    rows += [(50, "\n".join(["menu", "kept"] * 100_000), "en", "s1")]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows))
    assert collect_multiset(
        cleaned_df, "doc_id", "text", "n_lines", "n_lines_removed"
    ) == Counter(
        [(0, "", 1, 1), (50, "\n".join(["kept"] * 100_000), 200_000, 100_000)]
        + [(n, f"own {n}\n\nfour", 4, 1) for n in range(1, 5)]
        + [(n, "footer", 1, 0) for n in range(10, 40)]
        + [(None, "four", 2, 1), (None, "last\n", 3, 1)] * 2
    )


def test_exact_counts_correct_low_precision_sketch(spark):
    site_counts = [3, *range(195, 206), 900]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), "en", f"s{n}")
        for n in range(900)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=200, sketch_bits=5
    )
    text = cleaned_df.filter("doc_id = 0").first().text
    assert text.split("\n") == [f"on {k}" for k in site_counts if k < 200]


def test_preserves_edge_case_rows_without_python_udfs(odd_docs, no_docs):
    cleaned_df = remove_boilerplate(odd_docs)
    assert cleaned_df.columns == [*odd_docs.columns, "n_lines_removed"]
    assert collect_multiset(cleaned_df, "doc_id", "text", "places") == Counter(
        (*r[:2], "mine") for r in EDGE_CASE_ROWS
    )
    assert "Python" not in cleaned_df._jdf.queryExecution().sparkPlan().toJSON()
    assert remove_boilerplate(no_docs).isEmpty()

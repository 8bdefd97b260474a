"""Tests for line-level deduplication across documents."""

from gridhouse.llm import queries
from gridhouse.llm.repeated_lines import deduplicate_lines, report_duplicate_lines
from gridhouse.llm.statements import REPEATED_LINES_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import DuckDbReference, sort_rows, get_physical_plan, collect_rows

FOOTER = "All rights reserved."
ROWS = [
    (7, f"short\n  {FOOTER.upper()}\r\nits own long line\n{FOOTER}\n"),
    (2, f"{FOOTER}\nshort\n{FOOTER}\nÉcole normale supérieure"),
    (3, "école normale supérieure"),
    (5, FOOTER),
    (5, FOOTER),
    (None, f"{FOOTER}\nnameless"),
]


def test_keeps_duplicate_line_only_in_first_document(spark):
    report_df = report_duplicate_lines(make_documents_df(spark, ROWS))
    assert "Python" not in get_physical_plan(report_df)
    assert collect_rows(report_df) == [
        (None, 2, [0], "nameless"),
        (2, 4, [], ROWS[1][1]),
        (3, 1, [], ROWS[2][1]),
        (5, 1, [0], ""),
        (5, 1, [0], ""),
        (7, 5, [1, 3], "short\nits own long line\n"),
    ]


def test_threshold_counts_documents_not_occurrences(spark):
    docs = make_documents_df(spark, ROWS)
    dropped_counts = [
        collect_rows(
            report_duplicate_lines(docs, min_documents=n), "sum(size(dropped))"
        )
        for n in (4, 5)
    ]
    assert dropped_counts == [[(5,)], [(0,)]]


def test_edge_case_documents_are_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_rows(deduplicate_lines(docs)) == collect_rows(docs)
    expected = [
        (n, (text or "").count("\n") + 1, [], text or "") for n, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(report_duplicate_lines(docs)) == sort_rows(expected)
    assert collect_rows(deduplicate_lines(make_documents_df(spark, []))) == []


def test_preserves_line_order_in_large_documents(spark):
    lines = [f"line number {n}" for n in range(60_000)]
    docs = make_documents_df(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert collect_rows(deduplicate_lines(docs), "doc_id", "text")[1] == (
        2,
        "\n".join(lines[1::2]),
    )


def test_report_matches_reference_sql(spark, training_dir):
    report_df = queries.repeated_lines(spark, training_dir)
    DuckDbReference(training_dir).assert_states(REPEATED_LINES_SQL, report_df)

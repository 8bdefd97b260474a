"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from gridhouse.llm import decontamination, queries
from gridhouse.llm.decontamination import (
    find_benchmark_overlap,
    cut_contaminated_spans,
    drop_contaminated,
)
from gridhouse.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import (
    DuckDbReference,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_rows,
)

QUESTION = random_text(1, 14)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"intro {QUESTION}"),
    (3, "Énigme, du JOUR"),
    (None, "nameless item"),
    (6, "nameless item of six whole words"),
    (7, "one two three four five six seven eight nine"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, f"Before. {QUESTION.upper().replace(' ', ', ')}! After."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, "-- Énigme du jour; énigme du jour"),
    (4, "a nameless item"),
    (4, "a nameless item"),
    (5, "nameless"),
    (6, "one two three four five six seven eight, one two"),
    *EDGE_CASE_ROWS,
]


def tokenize(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_overlap(text, benchmark=ITEMS):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def max_output_rows(node, operator_type):
    """Return the largest output row count of any `operator_type` node in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return max_output_rows(node.executedPlan(), operator_type)
    if name.endswith("QueryStage"):
        return max_output_rows(node.plan(), operator_type)
    output_rows = (
        node.metrics().apply("numOutputRows").value() if operator_type in name else 0
    )
    children = map(node.children().apply, range(node.children().size()))
    return max(
        [output_rows, *(max_output_rows(child, operator_type) for child in children)]
    )


@pytest.fixture
def items(spark):
    return make_df(spark, "item_id bigint, text string", ITEMS).selectExpr(
        "*", "1 AS words"
    )


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_HASHES, 2])
def test_overlap_matches_reference_below_and_above_broadcast_limit(
    spark, items, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", limit)
    overlap_df = find_benchmark_overlap(make_documents_df(spark, ROWS), items)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(overlap_df))
    assert not re.search("Python|Arrow", get_physical_plan(overlap_df))
    assert collect_rows(overlap_df) == sort_rows(
        (doc_id, *reference_overlap(text)) for doc_id, text in ROWS
    )


def test_only_contaminated_documents_are_dropped(spark, items):
    docs_df = make_documents_df(spark, ROWS)
    clean_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 3, 4)")
    assert collect_rows(drop_contaminated(docs_df, items)) == collect_rows(clean_df)


def test_span_removal_preserves_remaining_text(spark, items):
    cleaned_df = cut_contaminated_spans(make_documents_df(spark, ROWS), items)
    remaining_texts = {1: "Before. After.", 3: "-- énigme du jour", 4: "a "}
    assert collect_rows(cleaned_df, "doc_id", "text") == sort_rows(
        (doc_id, remaining_texts.get(doc_id, text)) for doc_id, text in ROWS
    )


def test_shared_template_does_not_cause_join_explosion(spark_at_scale):
    template, count = random_text(2, 40), 300
    benchmark = [(n, f"{template} item{n}") for n in range(count)]
    items_df = make_df(spark_at_scale, "item_id bigint, text string", benchmark)
    docs_df = make_documents_df(
        spark_at_scale, [(n, f"{template} page{n}") for n in range(count)]
    )
    expected = [(n, 41, list(range(40)), list(range(count))) for n in range(count)]
    overlap_df = find_benchmark_overlap(docs_df, items_df)
    assert sort_rows(map(tuple, overlap_df.collect())) == sort_rows(expected)
    assert (
        count
        <= max_output_rows(overlap_df._jdf.queryExecution().executedPlan(), "Join")
        <= 41 * count
    )


def test_short_items_of_every_length_share_one_lookup_per_word(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=1000)) for _ in range(10)]
    benchmark = [
        (length, " ".join(texts[length % 10].split()[-length:]))
        for length in range(3, 13)
    ]
    items_df = make_df(spark, "item_id bigint, text string", benchmark)
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, enumerate(texts)), items_df
    )
    expected = [
        (doc_id, *reference_overlap(text, benchmark))
        for doc_id, text in enumerate(texts)
    ]
    assert sort_rows(map(tuple, overlap_df.collect())) == sort_rows(expected)
    assert (
        10_000
        < max_output_rows(overlap_df._jdf.queryExecution().executedPlan(), "Generate")
        <= 20_000
    )


def test_empty_inputs_produce_no_matches(spark, items):
    assert (
        collect_rows(find_benchmark_overlap(make_documents_df(spark, []), items)) == []
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, ROWS[:1]), items.filter("false")
    )
    assert collect_rows(overlap_df) == [(1, 16, [], [])]


def test_contamination_report_matches_reference_sql(spark, training_dir):
    report = queries.benchmark_contamination(spark, training_dir).toArrow()
    assert any(report["contaminated"].to_pylist())
    DuckDbReference(training_dir).assert_states(BENCHMARK_CONTAMINATION_SQL, report)

"""End-to-end tests for the five pipeline stages, using sample documents and injected cases."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from gridhouse.operators.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    read_sample_rows,
)
from tests.support import make_df, collect_rows

COLUMNS = ("lang string", "source string", "n_chars bigint")
ITEM_SCHEMA = "item_id bigint, text string"


def make_corpus_df(spark, rows):
    return make_documents_df(
        spark, [(*row, None, len(row[1] or "")) for row in rows], *COLUMNS
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
    vocabulary = sorted(
        {word for _, text, lang in rows if lang == "en" for word in text.split()}
    )
    first, second, third, question = (
        " ".join(vocabulary[n::40][:150]) for n in range(4)
    )
    injected_docs = {
        1000: f"{first}\n{second}",
        1001: f"{third}\n{second}",
        1002: f"The {first}\n{second} and the",
        1003: f"{first}\n{second}",
        1004: f"Of the {question}",
    }
    rows += [(doc_id, text, "en") for doc_id, text in injected_docs.items()]
    rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, question)])
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), benchmark=benchmark_df)
    stage_dfs = [make_corpus_df(spark, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    return stage_dfs


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_rows(df, "doc_id")}


def test_each_stage_removes_expected_documents(results):
    injected_ids = {*range(1000, 1005), *range(9001, 9005)}
    ids_by_stage = [collect_doc_ids(df) & injected_ids for df in results]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{9001, 9002, 9003, 9004}, set(), {1002, 1003}, {1004}, set()]
    assert len(collect_doc_ids(results[1]) & set(range(200))) >= 198


def test_stages_preserve_schema_and_propagate_changes(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    shortened_df = results[-2].filter("doc_id = 1001")
    assert collect_rows(
        shortened_df, r"contains(text, '\n')", "n_chars = length(text)"
    ) == [(False, True)]
    assert collect_doc_ids(results[-1]) == collect_doc_ids(results[-2])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    benchmark_df = make_df(spark, ITEM_SCHEMA, [])
    corpus_dir = write_corpus(
        tmp_path, documents=make_corpus_df(spark, []), benchmark=benchmark_df
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert "sequence_id" in packed_df.columns and collect_rows(packed_df) == []


def test_intermediate_output_is_deleted_after_next_stage_writes(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 4)
    corpus_dir = write_corpus(
        tmp_path, documents=make_corpus_df(spark, [(1, "text", "en")])
    )
    assert collect_doc_ids(corpus_pipeline.run(spark, corpus_dir)) == {1}
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]

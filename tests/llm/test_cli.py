"""Tests for the CLI commands, using synthetic tables."""

import json

import pytest

from gridhouse.llm.cli import main
from gridhouse.llm.queries import TOKENIZER_FILE
from gridhouse.llm.tokens import get_tokenizer_path
from tests.llm.corpora import write_corpus, make_documents_df, random_text
from tests.support import make_df, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for tables in `tmp_path`; each output is named after its command."""

    def run_command(command, table_name, *options):
        input_path, output_path = (
            f"{tmp_path}/{name}.parquet" for name in (table_name, command)
        )
        main([command, "--input", input_path, "--output", output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_commands_chain_from_html_to_packed_sequences(spark, tmp_path, run):
    menu = "Home and contact"
    benchmark_text = random_text(0, 12)
    bodies = [
        random_text(1, 80),
        f"{random_text(1, 80)} more",
        f"so {benchmark_text}",
        "write to ann@example.org",
    ]
    pages = [
        (page_id, f"<nav>{menu}</nav>{body}") for page_id, body in enumerate(bodies)
    ]
    write_corpus(
        tmp_path,
        pages=make_df(spark, "page_id bigint, html string", pages),
        benchmark=make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]),
    )
    run("extract", "pages")
    run("dedup-lines", "extract")
    run("dedup", "dedup-lines")
    run("decontaminate", "dedup", "--benchmark", f"{tmp_path}/benchmark.parquet")
    redacted_df = run("redact", "decontaminate")
    assert collect_rows(redacted_df) == [
        (0, f"{menu}\n{bodies[0]}"),
        (3, "write to " + "*" * 15),
    ]
    packed_df = run("pack", "redact", "--tokenizer", get_tokenizer_path(TOKENIZER_FILE))
    assert collect_rows(packed_df, "sort_array(doc_ids)") == [([0, 3],)]


def test_models_can_be_trained_on_separate_table(spark, tmp_path, run):
    write_corpus(
        tmp_path,
        known=make_documents_df(spark, [(1, "one two three", "en")], "lang string"),
        new=make_documents_df(spark, [(7, "two four"), (8, "42")]),
    )
    training_args = ("--learn-from", f"{tmp_path}/known.parquet")
    assert collect_rows(run("filter-languages", "new", *training_args), "doc_id") == [
        (7,)
    ]
    assert collect_rows(run("score", "new", *training_args), "n_tokens", "n_known") == [
        (2, 1),
        (3, 2),
    ]


def test_search_and_chat_formatting(spark, tmp_path, run):
    points_df = make_df(
        spark, "vec_id bigint, x bigint, y bigint", [(1, 1, 1), (2, 1, -1), (3, -1, -1)]
    )
    vectors_df = points_df.selectExpr(
        "vec_id", "array(double(x), double(y)) AS embedding"
    )
    record = json.dumps({"prompt": "hi", "completion": "ho"})
    chats_df = make_df(spark, "conv_id bigint, record string", [(1, record)])
    write_corpus(
        tmp_path,
        vectors=vectors_df,
        asked=vectors_df.filter("vec_id = 3"),
        chats=chats_df,
    )
    neighbours_df = run(
        "search",
        "vectors",
        "--queries",
        f"{tmp_path}/asked.parquet",
        "--neighbours",
        "2",
    )
    assert collect_rows(neighbours_df, "rank", "id", "distance") == [
        (1, 3, 0),
        (2, 2, 1),
    ]
    assert collect_rows(run("format-chats", "chats"), "formatted") == [
        ("<|turn|>user<|text|>hi<|end|><|turn|>assistant<|text|>ho<|end|>",)
    ]


def test_existing_output_is_not_overwritten(spark, tmp_path, run):
    pages_df = make_df(spark, "page_id bigint, html string", [(1, "a")])
    write_corpus(tmp_path, pages=pages_df, extract=pages_df)
    with pytest.raises(SystemExit, match="1"):
        run("extract", "pages")
    assert spark.read.parquet(f"{tmp_path}/extract.parquet").columns == pages_df.columns

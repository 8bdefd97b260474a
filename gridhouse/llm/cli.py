"""Prepare training data: each command reads a Parquet table and writes a new one."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridhouse.llm.chat_layouts import normalize_turns
from gridhouse.llm.chat_template import format_chats
from gridhouse.llm.decontamination import (
    WINDOW_WORDS,
    cut_contaminated_spans,
    drop_contaminated,
)
from gridhouse.llm.hamming_search import (
    DEFAULT_K,
    find_nearest_neighbours,
    binarize_embeddings,
)
from gridhouse.llm.html_text import extract_text
from gridhouse.llm.language import MIN_SCORE, drop_unidentified, fit_language_model
from gridhouse.llm.near_duplicates import drop_near_duplicates
from gridhouse.llm.packing import assemble_sequences, pack_pieces
from gridhouse.llm.personal_data import redact_pii
from gridhouse.llm.repeated_lines import MIN_DOCUMENTS, deduplicate_lines
from gridhouse.llm.suffix_tree import fit_suffix_tree, score_documents
from gridhouse.llm.tokens import END_ID, SEQUENCE_LENGTH, tokenize_into_pieces
from gridhouse.session import build_session


def _positive_int(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


_OPTIONS = {
    "--input": {"required": True, "help": "the table to read"},
    "--output": {"required": True, "help": "a new folder for the result"},
    "--learn-from": {"help": "fit the model on this table instead of on the input"},
    "--min-score": {
        "type": float,
        "default": MIN_SCORE,
        "help": "the probability to reach",
    },
    "--min-documents": {
        "type": _positive_int,
        "default": MIN_DOCUMENTS,
        "help": "that share a line",
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--window": {
        "type": _positive_int,
        "default": WINDOW_WORDS,
        "help": "the words that make a hit",
    },
    "--cut": {
        "action": "store_true",
        "help": "remove only the passages and keep the documents",
    },
    "--queries": {"required": True, "help": "a table of vec_id and embedding"},
    "--neighbours": {
        "type": _positive_int,
        "default": DEFAULT_K,
        "help": "the answers per query",
    },
    "--tokenizer": {"required": True, "help": "a file of the tokenizers library"},
    "--length": {
        "type": _positive_int,
        "default": SEQUENCE_LENGTH,
        "help": "tokens per sequence",
    },
    "--end-id": {
        "type": int,
        "default": END_ID,
        "help": "the token that ends a document",
    },
}


def _extract(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Extract documents (doc_id, text) from HTML pages (page_id, html)."""
    return extract_text(pages).withColumnRenamed("page_id", "doc_id")


def _filter_languages(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep documents identified as one of the languages in the lang column."""
    model = fit_language_model(_load_training_data(docs, options))
    return drop_unidentified(docs, model, options.min_score)


def _deduplicate_lines(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in its first document."""
    return deduplicate_lines(docs, min_documents=options.min_documents)


def _deduplicate_documents(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Remove documents that overlap a benchmark, or only the overlapping spans."""
    decontaminate = cut_contaminated_spans if options.cut else drop_contaminated
    return decontaminate(
        docs, docs.sparkSession.read.parquet(options.benchmark), options.window
    )


def _redact(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Mask personal data."""
    return redact_pii(docs)


def _score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Score each document by its log probability under a suffix tree model."""
    return score_documents(docs, fit_suffix_tree(_load_training_data(docs, options)))


def _search(vectors: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Find each query's nearest neighbours (vec_id, embedding) by Hamming distance on sign bits."""
    queries_df = vectors.sparkSession.read.parquet(options.queries)
    return find_nearest_neighbours(
        binarize_embeddings(queries_df),
        binarize_embeddings(vectors),
        options.neighbours,
    )


def _format_chats(records: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Format JSON chats (conv_id, record) with loss masks; unknown layouts produce empty text."""
    return format_chats(normalize_turns(records))


def _pack(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Tokenise documents and pack them into training sequences."""
    pieces_df = tokenize_into_pieces(
        docs, options.tokenizer, options.length, options.end_id
    )
    return assemble_sequences(pack_pieces(pieces_df, options.length))


_COMMANDS = {
    "extract": (_extract, []),
    "filter-languages": (_filter_languages, ["--learn-from", "--min-score"]),
    "dedup-lines": (_deduplicate_lines, ["--min-documents"]),
    "dedup": (_deduplicate_documents, []),
    "decontaminate": (_decontaminate, ["--benchmark", "--window", "--cut"]),
    "redact": (_redact, []),
    "score": (_score, ["--learn-from"]),
    "search": (_search, ["--queries", "--neighbours"]),
    "format-chats": (_format_chats, []),
    "pack": (_pack, ["--tokenizer", "--length", "--end-id"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 1 if an input or column is missing or the output exists."""
    parser = argparse.ArgumentParser(prog="gridhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, command_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", "--output", *command_options):
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.job(spark.read.parquet(options.input), options).write.parquet(
            options.output
        )
    except (AnalysisException, FileNotFoundError) as error:
        parser.exit(1, f"{str(error).splitlines()[0]}\n")


def _load_training_data(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return (
        docs.sparkSession.read.parquet(options.learn_from)
        if options.learn_from
        else docs
    )

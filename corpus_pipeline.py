"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is
materialized as Parquet, so losing an executor does not recompute earlier stages, and is deleted
once the next stage has written its output. See each operator for how it handles nulls, duplicate
rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.llm.decontamination import drop_contaminated
from gridhouse.llm.language import drop_unidentified, fit_language_model
from gridhouse.llm.near_duplicates import drop_near_duplicates
from gridhouse.llm.packing import pack_pieces
from gridhouse.llm.queries import TOKENIZER_FILE, corpus_table
from gridhouse.llm.repeated_lines import deduplicate_lines
from gridhouse.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from gridhouse.operators.relational import with_columns
from gridhouse.operators.scratch import intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop texts that clearly match no language.

    Null texts and texts without letters are dropped. If no document is labelled, the rest are kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document; update `n_chars`."""
    return with_columns(deduplicate_lines(docs), n_chars="bigint(length(text))")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per exact or near-duplicate cluster; empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark table."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with token IDs, checksum and position."""
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER_FILE))
    return pack_pieces(with_columns(pieces, ids_crc32="crc32(token_ids)"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """Run the first `stages` stages, materializing each as an intermediate table of the next."""
    if not stages:
        return corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[stages - 1]
    with intermediates(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, sf_dir, stages - 1), sf_dir), name
        )

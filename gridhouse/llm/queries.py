"""Queries that run each operator with its production settings on a corpus directory.

Results are compact reports: long texts and lists are replaced by digests, which makes runs easy to
compare. The operators themselves return the full texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.llm.decontamination import find_benchmark_overlap
from gridhouse.llm.hamming_search import find_nearest_neighbours, binarize_embeddings
from gridhouse.llm.html_text import extract_text
from gridhouse.llm.language import fit_language_model, identify_languages
from gridhouse.llm.near_duplicates import cluster_near_duplicates
from gridhouse.llm.packing import pack_pieces
from gridhouse.llm.personal_data import LEARNED_KIND, RULES, detect_pii
from gridhouse.llm.repeated_lines import report_duplicate_lines
from gridhouse.llm.suffix_tree import fit_suffix_tree, score_documents
from gridhouse.llm.tokens import tokenize_into_pieces, get_tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_MODULUS = 20


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        corpus_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = "concat_ws(',', sort_array(CAST(item_ids AS array<string>)))"
    return find_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_csv}, 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of rule-matched spans, and all spans."""

    def serialize_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    rule_spans = f"filter(spans, s -> s.kind != '{LEARNED_KIND}')"
    return detect_pii(corpus_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_spans, RULES),
        f"sha2({serialize_spans(rule_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        count_spans(LEARNED_KIND),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_into_pieces(
        corpus_table(spark, corpus_dir, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )
    return pack_pieces(
        pieces.selectExpr("*", "crc32(token_ids) AS ids_crc32").drop("token_ids")
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by Hamming distance for each embedding id divisible by 20."""
    codes = binarize_embeddings(corpus_table(spark, corpus_dir, "embeddings"))
    neighbours = find_nearest_neighbours(
        codes.filter(f"id % {QUERY_ID_MODULUS} = 0"), codes
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def suffix_tree_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree trained on 90% of the corpus."""
    docs = corpus_table(spark, corpus_dir, "documents")
    held_out = _is_held_out(one_in=10)
    tree = fit_suffix_tree(docs, training=f"NOT {held_out}")
    return score_documents(docs, tree).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{tree.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 80% of the corpus."""
    docs = corpus_table(spark, corpus_dir, "documents")
    held_out = _is_held_out(one_in=5)
    model = fit_language_model(docs.filter(f"NOT {held_out}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(corpus_table(spark, corpus_dir, "documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(corpus_table(spark, corpus_dir, "pages"))


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a digest of the remaining text."""
    return report_duplicate_lines(
        corpus_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def _is_held_out(one_in: int) -> str:
    """Return a SQL predicate for the holdout set. Documents with a null id are never held out."""
    return f"(crc32(string(doc_id)) % {one_in} <=> 0)"

"""Cross-document line deduplication for boilerplate such as menus, footers and licence notices.

Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
ASCII letters. A line found in at least `min_documents` documents is kept only in the one with the
smallest `doc_id`, which retains all its occurrences. Lines shorter than `min_length` are always
kept. Aggregations and joins use only 128-bit line hashes, and everything runs in the JVM.

A null or empty text counts as one empty line. Rows with the same `doc_id` count as one document,
and null ids sort last. See `documents` for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    ascii_lower,
    join_findings,
    restore_documents,
    drop_positions,
)
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import intermediates, materialize

MIN_LENGTH = 10
MIN_DOCUMENTS = 2

_WHITESPACE = literal(" \t\n\v\f\r")
_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_DEDUPLICATED_LINES = drop_positions(r"split(document.text, '\n')", "dropped")
_DEDUPLICATED_TEXT = (
    rf"IF(dropped IS NULL, document.text, concat_ws('\n', {_DEDUPLICATED_LINES}))"
)


def report_duplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `doc_id`, `n_lines`, zero-based `dropped` line positions and deduplicated `text`."""
    return join_findings(
        docs, _find_duplicate_lines(docs, min_length, min_documents)
    ).selectExpr(
        "document.doc_id",
        r"bigint(size(split(nvl(document.text, ''), '\n'))) AS n_lines",
        "nvl(dropped, array()) AS dropped",
        f"coalesce({_DEDUPLICATED_TEXT}, '') AS text",
    )


def deduplicate_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all documents with duplicate lines removed. The text is empty if no lines remain."""
    joined = join_findings(docs, _find_duplicate_lines(docs, min_length, min_documents))
    return restore_documents(joined, _DEDUPLICATED_TEXT)


def _find_duplicate_lines(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the `dropped` line positions of each affected document, keyed by `DOC_KEY`."""
    hashed_lines = (
        docs.selectExpr(
            "doc_id", *DOC_KEY_EXPRS, r"posexplode(split(text, '\n')) AS (place, line)"
        )
        .selectExpr("doc_id", *DOC_KEY, "place", f"btrim(line, {_WHITESPACE}) AS line")
        .filter(f"length(line) >= {min_length}")
        .selectExpr("doc_id", *DOC_KEY, "place", f"{ascii_lower('line')} AS line")
        .selectExpr("*", "xxhash64(line) AS hash_high", "xxhash64(1, line) AS hash_low")
        .drop("line")
    )
    with intermediates(docs.sparkSession) as materialize_result:
        lines = materialize(hashed_lines, "lines")
        line_stats = aggregate(
            lines,
            _LINE_HASH_COLUMNS,
            holders="count(DISTINCT id_hash)",
            keeper="min(doc_id)",
        )
        shared_lines = splittable_join(
            lines, line_stats.filter(f"holders >= {min_documents}"), _LINE_HASH_COLUMNS
        )
        duplicate_lines = shared_lines.filter("doc_id IS DISTINCT FROM keeper")
        return materialize_result(
            aggregate(
                duplicate_lines, DOC_KEY, dropped="sort_array(collect_set(place))"
            ),
            "dropped-lines",
        )

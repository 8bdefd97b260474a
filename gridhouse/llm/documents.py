"""Shared helpers for document operators.

A document is a row with `doc_id` and `text`. Unless an operator documents otherwise:

* Null text is treated as an empty string, and empty input produces an empty result.
* Every row gets its own result, even if its `doc_id` is null or duplicated. Rows with the same ID
  and text get the same result.
* Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.joins import anti_join_keys, splittable_join
from gridhouse.operators.scratch import materialize_and_count

TEXT = "make_valid_utf8(nvl(text, ''))"
# Non-null, fixed-width key for joining findings back to their documents.
DOC_KEY = ("id_hash", "text_hash")
DOC_KEY_EXPRS = ("xxhash64(doc_id) AS id_hash", "xxhash64(text) AS text_hash")
# Unique row ID within a table. It is stable only after the table has been materialized.
ROW_ID = "monotonically_increasing_id()"


def ascii_lower(expr: str) -> str:
    """Build SQL that lowercases only A to Z, using the much faster `lower` for all-ASCII text."""
    translate_expr = f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({expr}) = length({expr}), lower({expr}), {translate_expr})"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`, evaluated once even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def drop_positions(array_expr: str, positions_expr: str) -> str:
    """Build SQL that removes the given 0-based positions from a non-empty array in linear time."""
    remaining_expr = f"array_except(sequence(0, size(all_items) - 1), {positions_expr})"
    return let(
        "all_items",
        array_expr,
        f"transform({remaining_expr}, place -> all_items[place])",
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, *metric_exprs: str
) -> DataFrame:
    """Pack each row into a `document` struct, add `metric_exprs` and left join `findings`.

    `findings` must have at most one row per `DOC_KEY`. A shuffle hash join avoids sorting the text.
    """
    keyed_docs = docs.selectExpr("struct(*) AS document", *DOC_KEY_EXPRS, *metric_exprs)
    return splittable_join(keyed_docs, findings.hint("shuffle_hash"), DOC_KEY, "left")


def restore_documents(joined_docs: DataFrame, text_expr: str) -> DataFrame:
    """Unpack `join_findings` output to the original schema, replacing `text` with `text_expr`."""
    updated_doc = F.col("document").withField("text", F.expr(text_expr))
    return joined_docs.select(updated_doc.alias("document")).select("document.*")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join `docs` with `exclusions` on `DOC_KEY`. Small key sets avoid shuffling the text."""
    keys, key_count = materialize_and_count(
        exclusions.select(*DOC_KEY).distinct(), "unwanted"
    )
    keyed_docs = docs.selectExpr("struct(*) AS document", *DOC_KEY_EXPRS)
    return anti_join_keys(keyed_docs, keys, key_count).select("document.*")

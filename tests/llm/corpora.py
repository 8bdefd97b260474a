"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """words word line place start width size row node part value spans dropped document
    id_hash text_hash key_hash hit_words score length offset item group label""".split()
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_fields: str
) -> DataFrame:
    """Build a DataFrame of doc_id, text and `extra_fields`, plus `CONFLICTING_COLUMNS`."""
    docs_df = make_df(
        spark, ", ".join(["doc_id bigint", "text string", *extra_fields]), rows
    )
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(corpus_dir: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file in `corpus_dir` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_sample_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `count` random words. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a line of `count` random words."""
    return " ".join(words(random.Random(seed), count, alphabet))


# Null, empty, blank, non-alphabetic and very long texts; a duplicate row; shared and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r"),
    (9004, "?! 42 --"),
    (9005, random_text(9005, 60_000)),
    (9006, "Twice the very same row."),
    (9006, "Twice the very same row."),
    (9007, "One text under a shared id"),
    (9007, "ÄÖ İ 😀 another under it\0"),
    (None, "A text that has no id at all"),
]

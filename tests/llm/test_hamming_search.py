"""Tests for Hamming nearest-neighbour search, checked against a brute-force search."""

import numpy as np
import pytest

from gridhouse.llm import hamming_search, queries
from gridhouse.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbours,
    binarize_embeddings,
)
from tests.llm.corpora import read_sample_rows
from tests.support import collect_rows


def reference_nearest_neighbors(query_rows, rows, k):
    def hamming_distance(a, b):
        return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()

    return sorted(
        (query_id, rank, neighbour_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (hamming_distance(query_code, code), row_id)
                for row_id, code in rows
                if len(code) == len(query_code)
            )[:k],
            1,
        )
    )


@pytest.mark.parametrize(
    ("rows", "width"), [(1, 1), (7, 3), (900, 2), (900, 8), (300, 20)]
)
def test_index_search_is_exact_and_breaks_ties_by_row_id(monkeypatch, rows, width):
    monkeypatch.setattr(hamming_search, "_LOOKUPS_AT_ONCE", 500)
    codes = np.random.default_rng(rows).integers(0, 256, (rows + 20, width), np.uint8)
    query_ids, row_ids, distances = MultiIndex(codes[:rows]).search(codes[-25:], 10)
    codes_with_ids = (
        [*enumerate(map(bytes, subset))] for subset in (codes[-25:], codes[:rows])
    )
    expected = [
        (query_id, row_id, distance)
        for query_id, _, row_id, distance in reference_nearest_neighbors(
            *codes_with_ids, 10
        )
    ]
    assert list(zip(query_ids, row_ids, distances)) == expected


def test_search_across_shards_and_query_blocks_is_exact_with_skewed_codes(spark):
    rng = np.random.default_rng(1)
    rows = [(n, b"same" if n % 3 == 0 else rng.bytes(4)) for n in range(600)] + [
        (600, b"xy")
    ]
    edge_case_rows = [(None, b"same"), (601, None), (602, b""), rows[1]]
    codes_df = spark.createDataFrame(rows + edge_case_rows, "id bigint, code binary")
    codes_df = codes_df.selectExpr("*", "0 AS shard")
    neighbours_df = find_nearest_neighbours(
        codes_df.filter("id % 10 < 3"), codes_df, 5, shard_rows=100, block_queries=40
    )
    assert collect_rows(neighbours_df) == reference_nearest_neighbors(
        [row for row in rows if row[0] % 10 < 3], rows, 5
    )
    assert (
        collect_rows(find_nearest_neighbours(codes_df, codes_df.filter("false"))) == []
    )


def test_only_positive_values_set_a_bit(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 0.0, 0.0, 2.0, 3.0]),
        (2, None),
        (3, []),
    ]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    assert collect_rows(binarize_embeddings(df.selectExpr("*", "0 AS value"))) == [
        (1, b"\x81\x01")
    ]


def test_embedding_search_has_full_recall(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = reference_nearest_neighbors(
        [row for row in rows if row[0] % 20 == 0], rows, 10
    )
    assert collect_rows(queries.nearest_embeddings(spark, sample_dir)) == expected

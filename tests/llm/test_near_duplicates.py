"""Tests for near-duplicate clustering against a brute-force pairwise edit distance reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridhouse.llm import near_duplicates, order_minhash
from gridhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from gridhouse.llm.order_minhash import (
    SimilarityConfig,
    within_edit_distance,
    hash_words,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import collect_rows


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, item in enumerate(a, start=1):
        row = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (b != item))])
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_clusters(texts):
    tokenized = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(1, len(w) - 4))]
        for w in tokenized
    ]
    shingle_sets, cluster_ids = list(map(set, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and 4 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= len(shingle_sets[a]):
            max_length = max(len(shingles[a]), len(shingles[b]))
            if 5 * edit_distance(shingles[a], np.array(shingles[b])) <= max_length:
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [min_id if cid == max_id else cid for cid in cluster_ids]
    return cluster_ids


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = rng.choices(
            ["the", "of"], k=rng.randint(0, 1)
        )
    return edited


@pytest.mark.parametrize("strip", [4, 1024])
def test_banded_alignment_matches_full_edit_distance(monkeypatch, strip):
    monkeypatch.setattr(order_minhash, "_STRIP_ROWS", strip)
    rng = np.random.default_rng(1)
    for _ in range(500):
        a = rng.integers(0, 4, rng.integers(40))
        b = np.concatenate(
            [a[rng.integers(12) :], rng.integers(0, 4, rng.integers(12))]
        )
        distance = edit_distance(a, b)
        assert within_edit_distance(a, b, distance) and not within_edit_distance(
            a, b, distance - 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [random_text(n, 100) for n in range(6)]
    texts = [passages, [*passages, "more"], passages[::-1], passages * 5]
    original, edited, reordered, repeated = (
        SimilarityConfig(bands=200).sketch(hashes)
        for hashes in hash_words(pa.array(map(" ".join, texts)))
    )
    assert (original == edited).mean() > 0.9
    assert (original == reordered).mean() < 0.1 and (original == repeated).mean() < 0.1


def test_clusters_match_reference_with_skewed_buckets(
    spark_at_scale, sample_dir, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 1000)
    rng = random.Random(1)
    base_text, shared_prefix, revision = (words(rng, count) for count in (60, 55, 80))
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)]
    prefixed_texts = [shared_prefix + words(rng, 30) for _ in range(40)]
    texts += [
        *prefixed_texts,
        *(apply_random_edits(rng, text, 1) for text in prefixed_texts[::4]),
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(40)]
    texts += [["again"] * count for count in (30, 35, 41, 90, 100)]
    texts = [
        " ".join(text)
        for text in [*texts, *read_sample_rows(sample_dir, "documents", "text")]
    ]
    rng.shuffle(texts)

    actual_df = cluster_near_duplicates(
        make_documents_df(spark_at_scale, enumerate(texts))
    )
    expected_clusters = enumerate(reference_clusters(texts))
    assert collect_rows(actual_df) == [
        (n, cluster_id, n != cluster_id) for n, cluster_id in expected_clusters
    ]


def test_keeps_one_row_per_cluster_for_edge_case_documents(spark):
    long_duplicate = f"preface {EDGE_CASE_ROWS[4][1].replace('abc', 'x')} end"
    duplicates = [
        (9100, long_duplicate),
        (9101, "TWICE, the very same row"),
        (None, "?! 42 --"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    expected_df = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .filter("doc_id IS DISTINCT FROM 9002")
        .distinct()
    )
    assert deduped_df.columns == expected_df.columns and collect_rows(
        deduped_df
    ) == collect_rows(expected_df)


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(cluster_near_duplicates(make_documents_df(spark, []))) == []

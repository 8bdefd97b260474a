"""Tests for tokenization and sequence packing, using round trips and a naive best-fit reference."""

import math
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridhouse.llm import queries, tokens
from gridhouse.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from gridhouse.llm.tokens import encoder, tokenize_into_pieces, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, sort_rows, collect_rows


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def check_sequence_lengths(placements):
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def packed_sequence_lengths(spark, lengths, **options):
    pieces_df = make_df(
        spark, "length int, item string, offset int", [(n, "x", -1) for n in lengths]
    )
    packed_df = pack_pieces(pieces_df, capacity=100, **options)
    placements = collect_rows(packed_df, "sequence_id", "offset", "length")
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    return check_sequence_lengths(placements)


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = {}
    for i, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_best_fit(lengths, 20))
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) and (offset > 0 or bin_id == i)
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = encoder(tokenizer_json)
    fragments = [
        *" \t\n\v\x1c\xa0.,'!7éİΣß\u0301😀",
        "The",
        "word",
        "s",
        "ll",
        "<|endoftext|>",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=12))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == as_bytes(ids)


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, sample_dir, tmp_path):
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (9100, "a " * 2047),
    ]
    corpus_dir = write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    packed_rows = collect_rows(queries.packed_sequences(spark, corpus_dir))

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(as_bytes(piece)))
            )
    assert [row[:5] for row in packed_rows] == sort_rows(expected)
    lengths = check_sequence_lengths((row[5], row[6], row[3]) for row in packed_rows)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 2


def test_merges_underfilled_bins_hierarchically_across_groups(spark):
    lengths = packed_sequence_lengths(spark, [1, 2] * 200, group_items=8)
    assert max(lengths) <= 100 and len(lengths) <= 8


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    assert (
        sorted(packed_sequence_lengths(spark, [60] * 50 + [45], group_items=8))
        == [45] + [60] * 50
    )
    assert packed_sequence_lengths(spark, []) == []


@pytest.mark.parametrize("length", [0, 101, None])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 100"):
        packed_sequence_lengths(spark, [5, length])


def test_documents_round_trip_through_packed_sequences(spark):
    docs = make_documents_df(spark, [(n, random_text(n, n)) for n in range(12)])
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(queries.TOKENIZER_FILE), capacity=64
    )
    actual = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, length, doc_ids, offsets in collect_rows(
            assemble_sequences(pack_pieces(pieces_df, 64))
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    assert sorted(actual) == collect_rows(pieces_df, "doc_id", "token_ids")

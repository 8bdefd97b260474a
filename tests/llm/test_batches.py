"""Texts are passed to vectorized code intact, in order, and in size-bounded batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridhouse.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    ROW_BYTES,
    map_batches,
    rebatch_by_size,
)
from tests.support import collect_rows


@given(st.lists(st.lists(st.integers(0, 1500), max_size=8), max_size=8))
@settings(deadline=None, database=None)
def test_rebatch_preserves_texts_and_only_single_row_batches_exceed_limit(lengths):
    texts = [["x" * length for length in batch] for batch in lengths]
    batches = (
        pa.record_batch({"text": pa.array(batch, pa.string())}) for batch in texts
    )
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 1000)
    ]
    assert sum(rebatched, []) == sum(texts, [])
    assert all(
        len(b) == 1 or 0 < sum(len(text) + ROW_BYTES for text in b) <= 1000
        for b in rebatched
    )


def test_small_batches_are_coalesced():
    batches = iter([pa.record_batch({"text": [""]})] * 10)
    assert [
        len(batch) for batch in rebatch_by_size(batches, "text", 4 * ROW_BYTES)
    ] == [4, 4, 2]


def test_packed_values_are_rebatched_by_size_column():
    batches = iter([pa.record_batch({"pack": [b"x"] * 5, "size": [4000] * 5})])
    assert [len(batch) for batch in rebatch_by_size(batches, "size", 10_000)] == [
        2,
        2,
        1,
    ]


def max_batch_size(session):
    texts_df = session.range(1000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n bigint"
    )
    return collect_rows(sizes_df, "max(n)")[0][0]


def test_session_config_overrides_default_batch_size(spark):
    assert max_batch_size(spark.newSession()) < 2 * BATCH_BYTES
    large_batch_session = spark.newSession()
    large_batch_session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    assert max_batch_size(large_batch_session) >= 10_000_000

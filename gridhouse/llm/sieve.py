"""A fixed-size Bloom filter that discards most non-matching rows before a join.

There are no false negatives, but the false positive rate grows with the table. Positives still
need an exact lookup, so a saturated filter affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridhouse.llm.batches import Batches, Columns, map_batches, map_groups

_CELLS = 1 << 20
_WORDS_PER_SEGMENT = 1 << 14
_SEGMENT_SCHEMA = "start int, cells binary"
# Small enough for a batch of hashes to stay in the CPU cache between operations.
_HASH_BATCH_SIZE = 8192


def build_bloom_filter(
    rows: DataFrame, hash_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit row hashes. Each hash sets two bits in one word.

    Each task builds a partial filter, and these are merged segment by segment.
    """
    n_words = _CELLS

    def build_partial_filter(batches: Batches) -> Iterator[Columns]:
        partial_filter = np.zeros(n_words, np.int64)
        for hash_batch in (
            hashes.view(np.int64) for batch in batches for hashes in hash_fn(batch)
        ):
            bitmasks = (1 << (hash_batch & 63)) | (1 << ((hash_batch >> 8) & 63))
            np.bitwise_or.at(
                partial_filter, (hash_batch >> 16) & (n_words - 1), bitmasks
            )
        for start in range(0, n_words, _WORDS_PER_SEGMENT):
            if (segment := partial_filter[start : start + _WORDS_PER_SEGMENT]).any():
                yield {"start": [start], "cells": [segment.tobytes()]}

    def merge_segments(group: pa.Table) -> Columns:
        segments = (
            np.frombuffer(segment.as_buffer(), np.int64) for segment in group["cells"]
        )
        return {
            "start": group["start"][:1],
            "cells": [reduce(np.bitwise_or, segments).tobytes()],
        }

    bloom_filter = np.zeros(n_words, np.int64)
    segments = map_batches(rows, build_partial_filter, _SEGMENT_SCHEMA)
    for start, segment in map_groups(
        segments, ["start"], merge_segments, _SEGMENT_SCHEMA
    ).collect():
        bloom_filter[start : start + _WORDS_PER_SEGMENT] = np.frombuffer(
            segment, np.int64
        )
    return rows.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the 64-bit hashes that may be in the Bloom filter."""
    hashes = hashes.view(np.int64)
    mask = np.empty(len(hashes), bool)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        hash_batch = hashes[start : start + _HASH_BATCH_SIZE]
        words = bloom_filter.take((hash_batch >> 16) & (len(bloom_filter) - 1))
        mask[start : start + _HASH_BATCH_SIZE] = (
            (words >> (hash_batch & 63)) & (words >> ((hash_batch >> 8) & 63)) & 1
        )
    return mask

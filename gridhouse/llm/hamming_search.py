"""Exact k-NN search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet).

Codes are split into segments, each with its own hash table. A search probes the tables round-robin
at increasing radii. Any code not found after t + 1 steps differs from the query in more than
t bits, so the search terminates as soon as the k-th smallest verified distance is at most t.

Rows are hash-partitioned by ID and code into shards of bounded size, which spreads duplicate codes
evenly. Each query block searches every shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridhouse.llm.batches import Columns, map_groups, concat_ranges, split_by_weight
from gridhouse.operators.scratch import materialize_and_count

DEFAULT_K = 10
SHARD_ROWS = 1 << 20
QUERIES_PER_BLOCK = 1 << 17

_LOOKUPS_AT_ONCE = 1 << 19
# Field widths of a hit, which is packed into one integer that sorts by (query, distance, row).
_DISTANCE_BITS, _ROW_BITS = 16, 26
_HIT_BITS = _DISTANCE_BITS + _ROW_BITS
_NO_HIT = (1 << _HIT_BITS) - 1


def binarize_embeddings(vectors: DataFrame) -> DataFrame:
    """Map `vec_id` and `embedding` to `id` and a binary `code` with a bit set per positive value.

    Null and NaN values map to 0. Rows with a null or empty embedding are dropped.
    """
    bit_expr = "IF(nanvl(value, 0) > 0, 1, 0)"
    byte_expr = f"aggregate(slice(embedding, first, 8), 0, (bits, value) -> 2 * bits + {bit_expr})"
    hex_expr = f"transform(sequence(1, size(embedding), 8), first -> lpad(hex({byte_expr}), 2, '0'))"
    valid_vectors = vectors.select("vec_id", "embedding").filter("size(embedding) > 0")
    return valid_vectors.selectExpr(
        "vec_id AS id", f"unhex(concat_ws('', {hex_expr})) AS code"
    )


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = DEFAULT_K,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's k nearest rows: `query_id`, 1-based `rank`, `id` and Hamming `distance`.

    Both inputs need an integer `id` and a binary `code`; other columns are not read. Ties are
    broken by ascending ID. A query that also appears in `rows` matches itself. Rows with a null ID
    or code are dropped, inputs are deduplicated, and only codes of equal length are compared. A
    query returns fewer than k neighbours only if fewer than k rows are eligible.
    """
    rows, row_count = materialize_and_count(_clean_codes(rows), "codes")
    queries, query_count = materialize_and_count(_clean_codes(queries), "query-codes")
    min_splits = math.ceil(math.sqrt(rows.sparkSession.sparkContext.defaultParallelism))
    num_shards = max(min_splits, math.ceil(row_count / shard_rows))
    num_blocks = max(min_splits, math.ceil(query_count / block_queries))
    tiled_rows = rows.selectExpr(
        "*",
        "false AS is_query",
        f"int(pmod(xxhash64(id, code), {num_shards})) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    tiled_queries = queries.selectExpr(
        "*",
        "true AS is_query",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"int(pmod(xxhash64(id, code), {num_blocks})) AS block",
    )
    candidates = map_groups(
        tiled_rows.unionByName(tiled_queries).selectExpr("*", "length(code) AS width"),
        ["shard", "block", "width"],
        lambda cell: _search_tile(cell, k),
        "query_id bigint, id bigint, distance int",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "id", "distance").filter(
        f"rank <= {k}"
    )


def _clean_codes(codes: DataFrame) -> DataFrame:
    typed_codes = codes.selectExpr("bigint(id) AS id", "code")
    return typed_codes.filter("id IS NOT NULL AND length(code) > 0").distinct()


def _search_tile(cell: pa.Table, k: int) -> Columns:
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return {"query_id": [], "id": [], "distance": []}
    codes = np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    indexed_rows = np.flatnonzero(~is_query)
    indexed_rows = indexed_rows[_first_k_per_code_mask(codes[indexed_rows], k)]
    query, row, distance = MultiIndex(codes[indexed_rows]).search(codes[is_query], k)
    return {
        "query_id": ids[is_query][query],
        "id": ids[indexed_rows][row],
        "distance": distance,
    }


def _first_k_per_code_mask(codes: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first k rows per code. Later duplicates can never rank in the top k."""
    order = np.lexsort(_words(codes).T)
    mask = np.ones(len(codes), bool)
    mask[order[k:]] = (codes[order[k:]] != codes[order[:-k]]).any(axis=1)
    return mask


class MultiIndex:
    """An index with one hash table per code segment. Each code is a row of a byte matrix."""

    def __init__(self, codes: np.ndarray) -> None:
        self._bits = 8 * codes.shape[1]
        # Segments of log2(n) bits give about one code per bucket.
        num_segments = math.ceil(self._bits / max(4, round(math.log2(len(codes)))))
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._words = _words(codes)
        self._tables = []
        for segment in self._segments:
            keys = _segment_keys(codes, segment)
            bucket_sizes = np.bincount(keys, minlength=1 << len(segment))
            table = (
                np.argsort(keys),
                np.cumsum(bucket_sizes) - bucket_sizes,
                bucket_sizes,
            )
            self._tables.append([array.astype(np.int32) for array in table])

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances for each query's k nearest rows.

        Ties are broken by ascending row index.
        """
        words = _words(queries)
        top_k = np.full((len(queries), k), _NO_HIT)
        pending = np.arange(len(queries))
        for covered_distance in range(self._bits + 1):
            radius, table = divmod(covered_distance, len(self._segments))
            segment = self._segments[table]
            flip_masks = _bit_flip_masks(len(segment), radius)
            keys = _segment_keys(queries[pending], segment)
            for batch in split_by_weight(
                np.full(len(pending), len(flip_masks)), _LOOKUPS_AT_ONCE
            ):
                query_indices = np.repeat(pending[batch], len(flip_masks))
                self._probe(
                    table,
                    (keys[batch, None] ^ flip_masks).ravel(),
                    query_indices,
                    words,
                    top_k,
                )
            pending = pending[top_k[pending, -1] >> _ROW_BITS > covered_distance]
            if not len(pending):
                break
        query, rank = np.nonzero(top_k != _NO_HIT)
        distance, row = np.divmod(top_k[query, rank], 1 << _ROW_BITS)
        return query, row, distance

    def _probe(
        self,
        table: int,
        keys: np.ndarray,
        query_indices: np.ndarray,
        words: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Compute Hamming distances to the codes in the probed buckets and update `top_k`."""
        order, bucket_offsets, bucket_sizes = self._tables[table]
        counts = bucket_sizes[keys]
        for batch in split_by_weight(counts, _LOOKUPS_AT_ONCE):
            rows = order[concat_ranges(bucket_offsets[keys[batch]], counts[batch])]
            query = np.repeat(query_indices[batch], counts[batch])
            word_distances = np.bitwise_count(self._words[rows] ^ words[query])
            hits = word_distances.sum(axis=1, dtype=np.int64) << _ROW_BITS | rows
            is_better = hits < top_k[query, -1]
            _merge_hits(top_k, query[is_better], hits[is_better])


def _merge_hits(top_k: np.ndarray, query: np.ndarray, hits: np.ndarray) -> None:
    affected_queries = np.unique(query)
    existing_hits = (
        affected_queries[:, None] << _HIT_BITS | top_k[affected_queries]
    ).ravel()
    merged = np.sort(np.concatenate([existing_hits, query << _HIT_BITS | hits]))
    merged = merged[np.diff(merged, prepend=-1) != 0]
    query = merged >> _HIT_BITS
    rank = np.arange(len(merged)) - np.searchsorted(query, query)
    in_top_k = rank < top_k.shape[1]
    top_k[query[in_top_k], rank[in_top_k]] = merged[in_top_k] & _NO_HIT


def _words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)])).view(
        np.uint64
    )


def _segment_keys(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(codes), np.int64)
    for bit in segment.tolist():
        keys = keys << 1 | codes[:, bit // 8] >> bit % 8 & 1
    return keys


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with exactly `radius` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == radius)

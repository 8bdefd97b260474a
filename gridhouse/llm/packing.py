"""Bin packing of document pieces into training sequences, with little padding and no more splits.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Bins that reach the fill threshold are final. Each underfull bin becomes one item in the
next level, which has fewer groups, until one group remains or no more bins can be merged. Packing
uses only ids and lengths; the other columns are joined back to the placements at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridhouse.llm.batches import Columns, map_groups
from gridhouse.llm.documents import ROW_ID
from gridhouse.llm.tokens import SEQUENCE_LENGTH
from gridhouse.operators.relational import aggregate, observe
from gridhouse.operators.scratch import intermediates, materialize

ITEMS_PER_GROUP = 25_000
FAN_IN = 16
FILL_THRESHOLD = 0.995


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_items: int = ITEMS_PER_GROUP,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Other columns are passed
    through, but existing `sequence_id` and `offset` columns are replaced. Duplicate rows are all
    packed. The placement of equal-length pieces depends on the input order.
    """
    is_valid_length = f"length BETWEEN 1 AND {capacity}"
    indexed = pieces.selectExpr(
        "struct(*) AS piece", "bigint(length) AS length", f"{ROW_ID} AS item"
    )
    indexed, observation = observe(
        indexed, items="count(*)", fitting=f"count_if({is_valid_length})"
    )
    indexed = materialize(indexed, "pieces")
    if observation.get["fitting"] != observation.get["items"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    with intermediates(pieces.sparkSession) as materialize_result:
        items = indexed.select("item", "length")
        levels = _pack_levels(
            items, observation.get["items"], capacity, group_items, fill_threshold
        )
        placements = materialize_result(_resolve_placements(levels), "places")
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    packed = indexed.join(placements.hint("shuffle_hash"), "item")
    return packed.select(
        *(packed["piece"][name].alias(name) for name in passthrough_columns),
        packed["bin"].alias("sequence_id"),
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's `token_ids` and `length`, with its pieces' `doc_ids` and `offsets`."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    return aggregate(
        packed, ["sequence_id"], length="sum(length)", parts=sorted_pieces_expr
    ).selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids)) AS token_ids",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack by best fit, returning each item's bin (the index of its first item) and offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _pack_levels(
    items: DataFrame,
    num_items: int,
    capacity: int,
    group_items: int,
    fill_threshold: float,
) -> list[DataFrame]:
    """Return the `bin` and `offset` of every `item` at each level. A bin uses its first item's id."""

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bins, lengths).astype(np.int64)[bins]
        return {"item": ids, "bin": ids[bins], "offset": offsets, "filled": bin_loads}

    is_underfull = f"item = bin AND filled < {math.ceil(fill_threshold * capacity)}"
    levels = []
    num_groups = 1
    while True:
        num_groups = max(
            math.ceil(num_groups / FAN_IN), math.ceil(num_items / group_items)
        )
        grouped = items.selectExpr(
            "*", f"pmod(xxhash64(item, {len(levels)}), {num_groups}) AS group"
        )
        schema = "item bigint, bin bigint, offset bigint, filled bigint"
        level, observation = observe(
            map_groups(grouped, ["group"], pack_group, schema),
            underfull=f"count_if({is_underfull})",
            small=f"count_if({is_underfull} AND 2 * filled <= {capacity})",
            merged="count_if(item != bin)",
        )
        levels.append(materialize(level, "bins"))
        stalled = len(levels) > 1 and not observation.get["merged"]
        # Two bins can be merged only if one of them is at most half full.
        if num_groups == 1 or stalled or not observation.get["small"]:
            return levels
        items = levels[-1].filter(is_underfull).selectExpr("item", "filled AS length")
        num_items = observation.get["underfull"]


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level item's final bin and offset through the merges at later levels."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        merged_bins = placements.filter("item != bin").toDF(
            "bin", "outer_bin", "outer_offset"
        )
        placements = level.join(merged_bins, "bin", "left").selectExpr(
            "item",
            "nvl(outer_bin, bin) AS bin",
            "offset + nvl(outer_offset, 0) AS offset",
        )
    return placements

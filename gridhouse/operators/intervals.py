"""Interval operators: sessionization of overlapping intervals, and range aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridhouse.functions.times import truncate_to_hour
from gridhouse.operators.ordering import preceding_rows_window
from gridhouse.operators.relational import aggregate, union_by_name, with_columns
from gridhouse.operators.scratch import materialize

BLOCK_BITS = 4


def sessionize_intervals(
    intervals: DataFrame, key: Sequence[str], start_col: str, end_expr: str
) -> DataFrame:
    """Group overlapping or adjacent intervals into sessions, adding the session start as `spell`.

    `start_col` is a timestamp column and `end_expr` is a SQL expression. Sessions are first built
    within each clock hour, so a hot key is distributed across many tasks. One summary row per hour
    is then used to merge sessions across hour boundaries.
    """
    hourly_key = [*key, "spell_hour"]
    within_hour_window = preceding_rows_window(hourly_key, start_col)
    hourly_sessions = (
        intervals.selectExpr("*", f"{truncate_to_hour(start_col)} AS spell_hour")
        .selectExpr("*", f"max({end_expr}) {within_hour_window} AS reached")
        .selectExpr(
            "* EXCEPT (reached)",
            f"max(if({start_col} <= reached, NULL, {start_col})) "
            f"OVER (PARTITION BY {', '.join(hourly_key)} ORDER BY {start_col}) AS chain",
        )
    )
    prior_hours_window = preceding_rows_window(key, "spell_hour")
    carryover = (
        aggregate(
            hourly_sessions,
            hourly_key,
            last_chain="max(chain)",
            last_end=f"max({end_expr})",
        )
        .selectExpr("*", f"max(last_end) {prior_hours_window} AS reached")
        .selectExpr(
            *hourly_key,
            "reached",
            f"max(if(last_chain <= reached, NULL, last_chain)) {prior_hours_window} AS running_spell",
        )
    )
    return hourly_sessions.join(carryover, hourly_key).selectExpr(
        *intervals.columns, "if(chain <= reached, running_spell, chain) AS spell"
    )


def aggregate_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, str],
    *,
    levels: int,
) -> DataFrame:
    """For each range, aggregate the points with the same key from `low` to `high`, inclusive.

    `points` has the key, an integer `position` that is unique per key, and the columns that
    `measures` maps to 'sum', 'min' or 'max'. `ranges` must be distinct and non-empty.
    Measures are null for a range without points.

    A direct range join would pair every long range with every point. Instead, as in a segment tree,
    points are pre-aggregated into aligned blocks of 1, 16, 256, ... positions (`levels` sizes in
    total), and each range is tiled with the largest blocks that fit. A tile is a run of consecutive
    blocks within one parent block, so it joins to at most 16 rows. A range has up to two tiles per
    level, except at the top level.
    """
    agg_exprs = {name: f"{function}({name})" for name, function in measures.items()}

    def roll_up_blocks(child_blocks: DataFrame, top_level: int) -> DataFrame:
        exploded = child_blocks.selectExpr(
            "*", f"explode(sequence(1, {top_level})) AS target"
        )
        block_expr = f"shiftright(block, (target - level) * {BLOCK_BITS}) AS block"
        return aggregate(exploded, [*key, "target AS level", block_expr], **agg_exprs)

    def parent_block_sql(block_expr: str) -> str:
        return f"shiftright({block_expr}, {BLOCK_BITS})"

    blocks = points.selectExpr(*key, "0 AS level", "position AS block", *measures)
    if levels > 1:
        # Only level 1 is built from the points; higher levels roll up its far fewer blocks.
        blocks = union_by_name(
            [blocks, roll_up_blocks(roll_up_blocks(blocks, 1), levels - 1)]
        )
    parents_expr = f"sequence({parent_block_sql('first_block')}, {parent_block_sql('end_block - 1')})"
    tiles = materialize(
        ranges.selectExpr("*", f"inline(array({', '.join(_block_ranges_sql(levels))}))")
        .filter("first_block < end_block")
        .selectExpr("*", f"explode({parents_expr}) AS parent"),
        "tiles",
    )
    matched_blocks = tiles.join(
        with_columns(blocks, parent=parent_block_sql("block")),
        ["parent", "level", *key],
    ).filter("first_block <= block AND block < end_block")
    return aggregate(
        union_by_name([matched_blocks, tiles]), ranges.columns, **agg_exprs
    )


def _block_ranges_sql(levels: int) -> list[str]:
    """Build SQL for the half-open block ranges that tile `low` to `high`. Each level contributes
    the blocks in the range that lie left or right of those covered by the next level.
    """

    def first_block_sql(level: int) -> str:
        return f"(shiftright(low - 1, {level * BLOCK_BITS}) + 1)"

    def end_block_sql(level: int) -> str:
        return f"shiftright(high + 1, {level * BLOCK_BITS})"

    def range_sql(level: int, first_block: str, end_block: str) -> str:
        return f"struct({level} AS level, {first_block} AS first_block, {end_block} AS end_block)"

    top_level = levels - 1
    block_ranges = [
        range_sql(top_level, first_block_sql(top_level), end_block_sql(top_level))
    ]
    for level in range(top_level):
        left_end = f"least({end_block_sql(level)}, shiftleft({first_block_sql(level + 1)}, {BLOCK_BITS}))"
        right_start = (
            f"greatest({left_end}, shiftleft({end_block_sql(level + 1)}, {BLOCK_BITS}))"
        )
        block_ranges += [
            range_sql(level, first_block_sql(level), left_end),
            range_sql(level, right_start, end_block_sql(level)),
        ]
    return block_ranges

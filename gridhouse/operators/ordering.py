"""Ranks, medians and running aggregates that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import materialize


def preceding_rows_window(key: Sequence[str], order: str) -> str:
    """Return a SQL window clause covering a key's rows before the current row."""
    partition = f"PARTITION BY {', '.join(key)}" if key else ""
    return f"OVER ({partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    *,
    bucket: str,
    order: str,
    function: Literal["sum", "max"],
    value: str,
) -> DataFrame:
    """Add the sum or max of `value` over a key's preceding (`earlier`) and all (`overall`) rows.

    Rows are ordered by the `bucket` column, then by `order`. Each bucket is sorted independently;
    the window over the whole key processes only one summary row per bucket.
    """
    agg_expr = f"{function}(figure)"
    partition = f"PARTITION BY {', '.join(key)}" if key else ""
    offsets_df = aggregate(
        df, [*key, bucket], figure=f"{function}({value})"
    ).selectExpr(
        *key,
        bucket,
        f"{agg_expr} {preceding_rows_window(key, bucket)} AS carried",
        f"{agg_expr} OVER ({partition}) AS overall",
    )
    within_bucket_df = df.selectExpr(
        "*",
        f"{function}({value}) {preceding_rows_window([*key, bucket], order)} AS nearby",
    )
    combine_exprs = {
        "sum": "coalesce(carried, 0) + coalesce(nearby, 0)",
        "max": "greatest(carried, nearby)",
    }
    return within_bucket_df.join(offsets_df, [*key, bucket]).selectExpr(
        "* EXCEPT (carried, nearby)", f"{combine_exprs[function]} AS earlier"
    )


def with_ranks(df: DataFrame, **sort_keys: str) -> DataFrame:
    """Add a zero-based rank for each named sort key: the number of rows with a smaller key.

    The total row count is added as `ranked_rows`. Equal keys are aggregated first, so ties add no
    cost. The distinct keys are range-partitioned and materialized, which keeps the sampled range
    bounds stable across retries. `df` is scanned several times.
    """
    ranked_df = df
    for name, sort_key in sort_keys.items():
        counts = aggregate(df, [f"{sort_key} AS sort_key"], ties="count(*)")
        ranges_df = counts.repartitionByRange("sort_key").withColumn(
            "part", F.spark_partition_id()
        )
        ranks_df = with_running_aggregate(
            materialize(ranges_df, "ranks"),
            [],
            bucket="part",
            order="sort_key",
            function="sum",
            value="ties",
        ).selectExpr("sort_key", f"earlier AS {name}", "overall AS ranked_rows")
        keyed_df = ranked_df.drop("ranked_rows").withColumn(
            "sort_key", F.expr(sort_key)
        )
        ranked_df = keyed_df.join(ranks_df, "sort_key").drop("sort_key")
    return ranked_df


def top_k(df: DataFrame, k: int, order: str, per: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows by `order`, overall or per group, numbered as `position`.

    Spark limits each task to `k` rows per group before the shuffle.
    """
    partition = f"PARTITION BY {', '.join(per)}" if per else ""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({partition} ORDER BY {order}) AS position"
    )
    return ranked_df.filter(f"position <= {k:d}")


def exact_median(
    histogram_df: DataFrame,
    key: Sequence[str],
    value: str,
    count_col: str,
    *,
    bucket_width: int,
) -> DataFrame:
    """Compute each key's `median` from a histogram, averaging the two middle values if needed."""
    bucketed_df = histogram_df.selectExpr(
        "*", f"floor({value} / {bucket_width}) AS value_range"
    )
    cumulative_df = with_running_aggregate(
        bucketed_df,
        key,
        bucket="value_range",
        order=value,
        function="sum",
        value=count_col,
    )
    middle_df = cumulative_df.filter(
        f"overall BETWEEN 2 * earlier AND 2 * (earlier + {count_col})"
    )
    return aggregate(middle_df, key, median=f"double(min({value}) + max({value})) / 2")

"""Table constraints. Each check returns its violations as rows of (`rule`, `finding`)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.joins import get_affected_rows
from gridhouse.operators.relational import aggregate, union_by_name, struct_of


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are written."""


def report_violations(
    df: DataFrame, rule: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Report every input row as a violation of `rule`, identified by `columns`."""
    return df.selectExpr(
        f"{literal(rule)} AS rule", f"to_json({struct_of(columns)}) AS finding"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find keys that occur more than once, treating nulls as equal."""
    duplicates = aggregate(df, key, copies="count(*)").filter("copies > 1")
    return report_violations(duplicates, "unique key", key)


def all_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate requiring all of the columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def exactly_one_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate requiring exactly one of the columns to be non-null."""
    return " + ".join(f"int({column} IS NOT NULL)" for column in columns) + " = 1"


def find_check_violations(
    df: DataFrame, conditions: Mapping[str, str], key: Sequence[str]
) -> DataFrame:
    """Find rows where any named condition is false, identified by `key`, in a single scan."""
    failed_rules_sql = ", ".join(
        f"if(NOT ({sql}), {literal(rule)}, NULL)" for rule, sql in conditions.items()
    )
    return df.filter(
        " OR ".join(f"NOT ({sql})" for sql in conditions.values())
    ).selectExpr(
        f"explode(array_compact(array({failed_rules_sql}))) AS rule",
        f"to_json({struct_of(key)}) AS finding",
    )


def find_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame], row_count: int | None = None
) -> DataFrame:
    """Find non-null foreign key values missing from the parent table's column of the same name.

    Values are deduplicated map-side before the shuffle. If `row_count` is known and small, the
    parent tables are prefiltered so that only a small subset of them is shuffled.
    """
    fk_cols = list(parents)

    def unpivot_keys(
        source_df: DataFrame, columns: Iterable[str], in_parent: bool
    ) -> DataFrame:
        # Identify columns by index, since grouping by two numbers is much faster than by a name.
        struct_exprs = (
            f"struct({fk_cols.index(name)} AS place, {name} AS value)"
            for name in columns
        )
        return source_df.selectExpr(
            f"inline(array({', '.join(struct_exprs)}))", f"{in_parent} AS in_parent"
        )

    child_keys = unpivot_keys(df, parents, in_parent=False).filter("value IS NOT NULL")
    parent_keys = union_by_name(
        unpivot_keys(parent, [column], in_parent=True)
        for column, parent in parents.items()
    )
    parent_keys = get_affected_rows(
        parent_keys,
        child_keys,
        ["place", "bigint(value)"],
        row_count and row_count * len(parents),
    )
    key_matches = aggregate(
        union_by_name([child_keys, parent_keys]),
        ["place", "value"],
        known="any(in_parent)",
    )
    column_name_expr = (
        f"array({', '.join(map(literal, fk_cols))})[place] AS column_name"
    )
    return report_violations(
        key_matches.filter("NOT known").selectExpr(column_name_expr, "value"),
        "parent exists",
    )


def enforce_constraints(dataset_name: str, checks: Sequence[DataFrame]) -> None:
    """Run the checks in one query, and raise with a count and an example per violated rule."""
    if not checks:
        return
    summary = aggregate(
        union_by_name(checks), ["rule"], violations="count(*)", example="min(finding)"
    )
    errors = [
        f"{row.rule}: {row.violations} violations, such as {row.example}"
        for row in summary.collect()
    ]
    if errors:
        raise ConstraintError(
            f"{dataset_name} breaks its constraints. {'; '.join(sorted(errors))}"
        )

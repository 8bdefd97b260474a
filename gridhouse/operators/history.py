"""Slowly changing dimension (SCD) Type 2 history: build dated versions from record deliveries.

A delivery is an incoming row with an effective `start_date` and a `hash_diff`. Deliveries are
applied in `extracted_at` order, each against the version that is open at that point:

* if the hash_diff matches, or the extract is no newer than the open version's, it is a no-op;
* with a later start date, it closes the open version and opens a new one;
* with the same start date, it overwrites the open version;
* with an earlier start date, it is rejected.

Whether a delivery is accepted depends on which earlier ones were, so each record's deliveries are
processed with an array fold rather than a window function. A record has one distinct delivery per
extract and duplicates are removed before the shuffle, so the fold's length is bounded by the number
of extracts merged at once. Merging any number of extracts therefore takes one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridhouse.operators.merge import union_with_delivered_flag
from gridhouse.operators.relational import aggregate, struct_of, with_columns
from gridhouse.operators.sifting import filter_by_bitmap


def merge_versions(
    existing: DataFrame | None, deliveries: DataFrame, key: str
) -> DataFrame:
    """Merge the deliveries and return the full history, with `end_date` and `change`.

    `end_date` is exclusive, and null for each key's single open version. Previously closed versions
    pass through without a shuffle.
    """
    payload_cols = [column for column in deliveries.columns if column != key]
    versions = (
        _replay_deliveries(existing, deliveries, key)
        .selectExpr(
            key,
            "if(entries[0].delivered, NULL, entries[0]) AS was_open",
            """inline(transform(accepted, (version, i) ->
                   named_struct('version', version, 'end_date', get(accepted, i + 1).start_date)
               ))""",
        )
        .filter("end_date IS DISTINCT FROM version.start_date")
        .selectExpr(
            key,
            *(f"version.{column}" for column in payload_cols),
            "end_date",
            """CASE WHEN version.start_date IS DISTINCT FROM was_open.start_date THEN 'inserted'
                    WHEN end_date IS NOT NULL THEN 'closed'
                    WHEN version.hash_diff != was_open.hash_diff THEN 'updated'
                    ELSE 'unchanged' END AS change""",
        )
    )
    if existing is None:
        return versions
    closed_versions = existing.filter("end_date IS NOT NULL")
    return versions.union(
        closed_versions.selectExpr(
            key, *payload_cols, "end_date", "'unchanged' AS change"
        )
    )


def get_open_versions(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the open version of each key after applying the deliveries."""
    latest = _replay_deliveries(None, deliveries, key).selectExpr(
        key, "element_at(accepted, -1) AS version"
    )
    return latest.selectExpr(key, "version.*")


def replay_histories(
    deliveries: DataFrame,
    key: Sequence[str],
    histories: Mapping[str, str],
    link_cols: Sequence[str],
) -> DataFrame:
    """Replay multiple histories per record from the beginning, in a single shuffle.

    `histories` maps each history's value column to its hash_diff column. Returns each delivery that
    changes at least one history, with null for the unchanged ones. Each of `link_cols` has the same
    value in all rows of a record: the value with the most recent first occurrence, which is what an
    insert-only table shows as the latest.
    """
    entry_expr = struct_of(
        ["extracted_at", "start_date", *histories, *histories.values(), *link_cols]
    )
    replayed = aggregate(
        deliveries, key, entries=f"sort_array(collect_set({entry_expr}))"
    ).selectExpr(
        "*",
        *(
            f"element_at(array_distinct(entries.{link_col}), -1) AS {link_col}"
            for link_col in link_cols
        ),
        *(
            f"{_accepted_entries_sql(hash_col)}.extracted_at AS {name}_extracts"
            for name, hash_col in histories.items()
        ),
    )
    changes = replayed.selectExpr("*", "explode(entries) AS entry").selectExpr(
        *key,
        *link_cols,
        "entry.start_date",
        "entry.extracted_at",
        *(
            f"if(array_contains({name}_extracts, entry.extracted_at), entry.{name}, NULL) AS {name}"
            for name in histories
        ),
    )
    return changes.filter(" OR ".join(f"{name} IS NOT NULL" for name in histories))


def find_backdated_deliveries(
    existing: DataFrame | None, deliveries: DataFrame, key: str, *, screen: bool = False
) -> DataFrame:
    """Return the distinct deliveries that `merge_versions` rejects, with `open_start_date`.

    With `screen`, prefilter on the dates alone to avoid shuffling most of the full rows.
    """
    if screen:
        existing, deliveries = _find_out_of_order_candidates(existing, deliveries, key)
    payload_cols = [column for column in deliveries.columns if column != key]
    return (
        _replay_deliveries(existing, deliveries, key)
        .selectExpr(
            key, "accepted", "explode(array_except(entries, accepted)) AS entry"
        )
        .selectExpr(
            key,
            "entry",
            "array_max(filter(accepted, version -> version < entry)) AS opened",
        )
        .filter(
            "entry.hash_diff != opened.hash_diff AND entry.extracted_at > opened.extracted_at"
        )
        .selectExpr(
            key,
            *(f"entry.{column}" for column in payload_cols),
            "opened.start_date AS open_start_date",
        )
    )


def find_keys_with_multiple_open_versions(
    history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find the keys in a history table that have more than one open version."""
    open_start_expr = "if(end_date IS NULL, start_date, NULL)"
    return aggregate(
        history,
        key,
        versions="count(*)",
        open_versions="count_if(end_date IS NULL)",
        first_open_start=f"min({open_start_expr})",
        last_open_start=f"max({open_start_expr})",
    ).filter("open_versions > 1")


def repair_versions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute repairs for a history that may have overlapping or multiple open versions.

    For each key and `start_date`, the latest extracted version is kept and ends where the next one
    starts. Returns every version with its `old_end_date`, its new `end_date` and the `action`:
    'removed', 'closed', 'shortened' or 'kept'. Assumes at most one version per key per extract.
    """
    window_sql = (
        f"OVER (PARTITION BY {', '.join(key)} ORDER BY start_date, extracted_at)"
    )
    return (
        history.withColumnRenamed("end_date", "old_end_date")
        .selectExpr("*", f"lead(start_date) {window_sql} AS next_start")
        .selectExpr(
            "* EXCEPT (next_start)",
            "nullif(next_start, start_date) AS end_date",
            """CASE WHEN next_start = start_date THEN 'removed'
                    WHEN old_end_date IS NULL AND next_start IS NOT NULL THEN 'closed'
                    WHEN next_start < old_end_date THEN 'shortened'
                    ELSE 'kept' END AS action""",
        )
    )


def _find_out_of_order_candidates(
    existing: DataFrame | None, deliveries: DataFrame, key: str
) -> tuple[DataFrame | None, DataFrame]:
    """Return the open versions and deliveries of keys with out-of-order or null start dates.

    The result may include false positives.
    """
    key_hash_expr = f"xxhash64({key})"
    sort_cols = ["delivered", "extracted_at", "start_date"]
    open_versions = None if existing is None else existing.filter("end_date IS NULL")
    candidate_keys = aggregate(
        union_with_delivered_flag(open_versions, deliveries),
        [f"{key_hash_expr} AS short_key"],
        starts=f"sort_array(collect_set({struct_of(sort_cols)})).start_date",
    ).filter("starts != sort_array(starts) OR starts[0] IS NULL")

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        hashed_df = with_columns(df, short_key=key_hash_expr)
        return filter_by_bitmap(hashed_df, candidate_keys, ["short_key"]).drop(
            "short_key"
        )

    return (
        None if existing is None else filter_to_candidates(open_versions)
    ), filter_to_candidates(deliveries)


def _replay_deliveries(
    existing: DataFrame | None, deliveries: DataFrame, key: str
) -> DataFrame:
    """Return each key's sorted `entries` (open version and deliveries) and `accepted` subset."""
    open_versions = None if existing is None else existing.filter("end_date IS NULL")
    other_cols = [
        column for column in deliveries.columns if column not in (key, "extracted_at")
    ]
    entry_expr = struct_of(["delivered", "extracted_at", *other_cols])
    grouped = aggregate(
        union_with_delivered_flag(open_versions, deliveries),
        [key],
        entries=f"sort_array(collect_set({entry_expr}))",
    )
    return grouped.selectExpr("*", f"{_accepted_entries_sql('hash_diff')} AS accepted")


def _accepted_entries_sql(hash_col: str) -> str:
    """Build SQL that selects the first of `entries` and each accepted change to `hash_col`."""
    return f"""aggregate(entries, slice(entries, 1, 1), (so_far, entry) -> if(
        entry.{hash_col} != element_at(so_far, -1).{hash_col}
            AND entry.extracted_at > element_at(so_far, -1).extracted_at
            AND entry.start_date >= element_at(so_far, -1).start_date,
        array_append(so_far, entry),
        so_far
    ))"""

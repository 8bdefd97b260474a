"""Tests for SCD Type 2 history and temporal operators on effective-dated versions."""

import random
from collections import defaultdict

import pytest

from gridhouse.operators import history
from gridhouse.operators.temporal import as_of_join, collapse_versions, merge_timelines
from tests.support import day, make_df, sort_rows, collect_rows

DELIVERY_SCHEMA = "key int, extracted_at int, start_date date, hash_diff string"
VERSION_SCHEMA = f"{DELIVERY_SCHEMA}, end_date date"


def random_deliveries(seed):
    rng = random.Random(seed)
    rows = [
        (key, extracted_at, day(rng.randint(1, 4)), rng.choice("AABC"))
        for key in range(300)
        for extracted_at in range(6)
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 100)


def reference_history(rows):
    """Return the expected versions and the rejected backdated deliveries.

    Each rejected delivery includes the start date of the version that was open when it arrived.
    """
    versions_by_key, rejected = defaultdict(list), []
    for key, extracted_at, start, hash_diff in sorted(set(rows)):
        versions = versions_by_key[key]
        if versions and hash_diff == versions[-1][3]:
            continue
        if versions and start < versions[-1][2]:
            rejected.append((key, extracted_at, start, hash_diff, versions[-1][2]))
            continue
        if versions and (previous := versions.pop())[2] < start:
            versions.append((*previous[:4], start))
        versions.append((key, extracted_at, start, hash_diff, None))
    return (
        sort_rows(row for versions in versions_by_key.values() for row in versions),
        rejected,
    )


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        ((9, "A"), [(5, None, "A", "unchanged")]),
        ((9, "B"), [(5, 9, "A", "closed"), (9, None, "B", "inserted")]),
        ((5, "B"), [(5, None, "B", "updated")]),
        ((3, "B"), [(5, None, "A", "unchanged")]),
    ],
    ids=["same values", "later day", "same day", "earlier day"],
)
def test_merges_single_delivery_with_open_version(spark, delivered, expected):
    existing_df = make_df(spark, VERSION_SCHEMA, [(1, 1, day(5), "A", None)])
    incoming_df = make_df(
        spark, DELIVERY_SCHEMA, [(1, 2, day(delivered[0]), delivered[1])] * 2
    )
    merged_df = history.merge_versions(existing_df, incoming_df, "key")
    assert (
        collect_rows(
            merged_df, "day(start_date)", "day(end_date)", "hash_diff", "change"
        )
        == expected
    )


@pytest.mark.parametrize("stored_extracts", [0, 3, 5])
def test_incremental_merge_matches_sequential_reference(spark, stored_extracts):
    rows = random_deliveries(seed=stored_extracts)
    existing_rows, _ = reference_history(
        row for row in rows if row[1] < stored_extracts
    )
    existing_df = (
        make_df(spark, VERSION_SCHEMA, existing_rows) if existing_rows else None
    )
    incoming_df = make_df(
        spark, DELIVERY_SCHEMA, (row for row in rows if row[1] >= stored_extracts)
    )
    versions, rejected = reference_history(rows)
    assert (
        collect_rows(
            history.merge_versions(existing_df, incoming_df, "key").drop("change")
        )
        == versions
    )
    assert collect_rows(
        history.find_backdated_deliveries(existing_df, incoming_df, "key")
    ) == [row for row in rejected if row[1] >= stored_extracts]


def test_open_versions_are_latest_per_key(spark):
    rows = random_deliveries(seed=7)
    actual_df = history.get_open_versions(make_df(spark, DELIVERY_SCHEMA, rows), "key")
    assert collect_rows(
        actual_df, "key", "extracted_at", "start_date", "hash_diff"
    ) == [version[:4] for version in reference_history(rows)[0] if version[4] is None]


def test_finds_keys_with_multiple_open_versions(spark):
    rows = [
        (1, day(1), None),
        (1, day(2), day(3)),
        (1, day(3), None),
        (2, day(1), None),
    ]
    versions_df = make_df(spark, "key int, start_date date, end_date date", rows)
    actual_df = history.find_keys_with_multiple_open_versions(versions_df, ["key"])
    assert collect_rows(actual_df) == [(1, 3, 2, day(1), day(3))]


def test_only_tracked_column_changes_create_new_version(spark):
    rows = [
        (1, day(1), "Mill", None, "Active"),
        (2, day(2), "New Mill", None, None),
        (3, day(3), None, None, "Planned"),
        (4, day(3), None, None, "Active"),
        (5, day(5), "New Mill", "Volt", None),
        (6, day(7), None, None, "Closed"),
    ]
    schema = (
        "extracted_at int, start_date date, name string, operator string, status string"
    )
    changes_df = make_df(spark, schema, rows).selectExpr(
        "1 AS key",
        "extracted_at",
        "start_date",
        "if(name IS NULL, NULL, struct(name, operator)) AS described",
        "if(status IS NULL, NULL, struct(status)) AS state",
    )
    boundaries_df = merge_timelines(changes_df, ["key"], ["described", "state"])
    versions_df = collapse_versions(boundaries_df, ["key"], ["operator", "status"])
    assert collect_rows(
        versions_df, "day(start_date)", "day(end_date)", "name", "operator", "status"
    ) == [
        (1, 5, "New Mill", None, "Active"),
        (5, 7, "New Mill", "Volt", "Active"),
        (7, None, "New Mill", "Volt", "Closed"),
    ]


def test_as_of_join_matches_new_version_on_boundary_date(spark):
    versions_df = make_df(
        spark,
        "key int, start_date date, end_date date",
        [(1, day(2), day(5)), (1, day(5), None)],
    )
    events_df = make_df(
        spark,
        "key int, moment date",
        [(1, day(n)) for n in (1, 4, 5)] + [(None, day(9))],
    )
    columns = ("day(moment)", "day(start_date)")
    assert collect_rows(
        as_of_join(events_df, versions_df, ["key"], "moment"), *columns
    ) == [(4, 2), (5, 5)]
    left_joined_df = as_of_join(events_df, versions_df, ["key"], "moment", how="left")
    assert collect_rows(left_joined_df, *columns) == [
        (1, None),
        (4, 2),
        (5, 5),
        (9, None),
    ]

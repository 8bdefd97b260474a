"""Data quality profiles checked against Python counts, plus quarantined and orphan rows."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from gridhouse.quality import queries
from gridhouse.quality.profiles import profile_keys
from gridhouse.sources.landed_files import SchemaError
from gridhouse.sources.tables import OCCURRENCE_ASSET
from tests.support import (
    make_df,
    sort_rows,
    create_empty_landing_dir,
    noon,
    collect_rows,
)


def test_null_profile_matches_python_counts(spark, messy, messy_dir):
    expected = []
    for table, rows in messy.rows.items():
        for extract, row_count in Counter(row["extracted_at"] for row in rows).items():
            extract_rows = [row for row in rows if row["extracted_at"] == extract]
            for field in table.fields:
                null_count = sum(row[field.name] is None for row in extract_rows)
                check_flags = (not field.nullable, field.nullable or not null_count)
                expected.append(
                    (
                        table.name,
                        field.name,
                        extract,
                        row_count,
                        null_count,
                        *check_flags,
                    )
                )
    assert collect_rows(queries.check_null_profile(spark, messy_dir)) == sort_rows(
        expected
    )


def test_key_profile_matches_python_counts(spark, messy, messy_dir):
    def count_distinct(rows, columns):
        return len({tuple(row[column] for column in columns) for row in rows})

    def build_expected_profile(table, rows):
        rows_by_key = defaultdict(list)
        for row in rows:
            rows_by_key[tuple(row[column] for column in table.key)].append(row)
        content_columns = [column for column in table.columns if column != table.row_id]
        return (
            table.name,
            len(rows),
            count_distinct(rows, table.landed_types),
            len(rows_by_key),
            sum(
                count_distinct(key_rows, ["extracted_at"]) > 1
                for key_rows in rows_by_key.values()
            ),
            sum(
                count_distinct(key_rows, content_columns) > 1
                for key_rows in rows_by_key.values()
            ),
            max(map(len, rows_by_key.values())),
        )

    expected = sort_rows(
        build_expected_profile(table, rows) for table, rows in messy.rows.items()
    )
    assert collect_rows(queries.check_key_uniqueness(spark, messy_dir)) == expected


def test_key_profile_supports_many_extracts(spark):
    extracts = [noon(1) + timedelta(days=offset) for offset in range(130)]
    rows = [(1, "plant", 7, extract) for extract in extracts * 2]
    df = make_df(spark, OCCURRENCE_ASSET.landed_schema, rows)
    profile_df = profile_keys(df, OCCURRENCE_ASSET, extracts)
    assert collect_rows(profile_df) == [("occurrence_asset", 260, 130, 1, 1, 0, 260)]


def test_every_distinct_row_is_accepted_or_quarantined_once(
    spark, messy, messy_dir, warehouse
):
    queries.source_validation(spark, messy_dir, warehouse=warehouse)
    for table, rows in messy.rows.items():
        stored_rows = [
            row
            for prefix in ("accepted", "quarantine")
            for row in collect_rows(
                warehouse.read(f"{prefix}_{table.name}"), *table.landed_types
            )
        ]
        distinct_rows = {
            tuple(row[column] for column in table.landed_types) for row in rows
        }
        assert sort_rows(stored_rows) == sort_rows(distinct_rows)
    assert (
        not warehouse.read("quarantine_measurement")
        .filter("size(broken_rules) > 2")
        .isEmpty()
    )


def test_validation_fails_on_type_mismatch_before_any_write(spark, tmp_path, warehouse):
    landing_dir = create_empty_landing_dir(tmp_path / "landing")
    spark.sql("SELECT 'one' AS plant_id").write.parquet(
        f"{landing_dir}/plant.parquet", mode="overwrite"
    )
    with pytest.raises(SchemaError, match="plant_id is string"):
        queries.source_validation(spark, str(landing_dir), warehouse=warehouse)
    assert warehouse.root.names() == []


def test_stored_orphan_rows_match_reported_counts(spark, messy_dir, warehouse):
    counts_df = queries.check_foreign_keys(spark, messy_dir, warehouse=warehouse)
    for reference, orphan_count in collect_rows(counts_df, "reference", "orphan_rows"):
        assert (
            warehouse.read(f"orphans_{reference.replace('.', '_')}").count()
            == orphan_count
        )

"""Tests for the landing directory and database extracts."""

from contextlib import closing
from uuid import uuid4

import pytest

from gridhouse.cli import main
from gridhouse.sources.landed_files import SchemaError
from gridhouse.sources.landing import Landing
from gridhouse.sources.tables import GRID_STATE, MEASUREMENT
from tests.support import make_df, land, noon, collect_rows


def make_state(state_id, name, extract_day):
    return dict(
        state_id=state_id,
        state_code="S",
        state_name=name,
        extracted_at=noon(extract_day),
    )


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty Derby database embedded in Spark's JVM (opens no port)."""
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


def execute(spark, url, statement):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(statement)


def test_current_returns_latest_extracted_row_per_key(spark, tmp_path):
    rows = [
        make_state(1, "New", 2),
        make_state(1, "New", 2),
        make_state(1, "Old", 1),
        make_state(2, "Other", 1),
    ]
    land(tmp_path, GRID_STATE, rows)
    landing = Landing(spark, str(tmp_path))
    assert collect_rows(landing.current(GRID_STATE), "state_name") == [
        ("New",),
        ("Other",),
    ]
    assert collect_rows(
        landing.until(noon(1)).current(GRID_STATE), "min(state_name)"
    ) == [("Old",)]
    assert landing.extracts([GRID_STATE], after=noon(1)) == [noon(2)]
    assert [snapshot.cutoff for snapshot in landing.as_it_grew([GRID_STATE])] == [
        noon(1),
        noon(2),
    ]


def test_extract_is_not_visible_until_fully_landed(spark, tmp_path):
    land(tmp_path, GRID_STATE, [make_state(1, "Old", 1)])
    initial_landing = Landing(spark, str(tmp_path))
    with initial_landing.receiving(noon(2)):
        land(tmp_path, GRID_STATE, [make_state(1, "New", 2)], part=1)
        assert initial_landing.reopened().extracts([GRID_STATE]) == [noon(1)]
    assert initial_landing.extracts([GRID_STATE]) == [noon(1)]
    assert initial_landing.reopened().extracts([GRID_STATE]) == [noon(1), noon(2)]


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    ddl = "state_id string, state_code string, state_name string, extracted_at timestamp_ntz"
    states_df = make_df(spark, ddl, [("1", "S", "South", noon(1))])
    states_df.write.parquet(f"{tmp_path}/grid_state.parquet")
    with pytest.raises(
        SchemaError, match="state_id is string.*control_area is missing"
    ):
        Landing(spark, str(tmp_path)).verify([GRID_STATE])


def test_failed_extract_leaves_no_files(tmp_path, database_url):
    assert main(["extract", "--url", database_url, "--landing", str(tmp_path)]) == 1
    assert list(tmp_path.iterdir()) == []

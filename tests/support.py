"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.tables import ALL_TABLES
from gridhouse.specifications import load_specification
from gridhouse.storage.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_month: int) -> date:
    """Return the given day of January 2026."""
    return date(2026, 1, day_of_month)


def noon(day_of_month: int) -> datetime:
    """Return noon on the given day of January 2026."""
    return datetime(2026, 1, day_of_month, 12)


def to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a flat Spark DDL schema to an Arrow schema."""
    columns = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", ddl)
    return pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[type_]
            ),
        )
        for name, type_, precision, scale in columns
    )


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = to_arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def land(
    landing_dir: Path,
    table: SourceTable,
    rows: Iterable[Mapping[str, object]],
    part: int = 0,
) -> Path:
    """Write rows to a Parquet part file of a landing table, filling missing columns with null."""
    path = landing_dir / f"{table.name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.landed_schema)), path
    )
    return path


def create_empty_landing_dir(landing_dir: Path) -> Path:
    """Create a landing directory in which every source table is empty."""
    for table in ALL_TABLES:
        land(landing_dir, table, [])
    return landing_dir


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    """Copy a shared warehouse so that a test can safely modify it."""
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root.path, target_dir / "copy"))
    )


def collect_rows(data: DataFrame | pa.Table, *expressions: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting SQL expressions (DataFrames only)."""
    table = _to_arrow_table(data.selectExpr(*expressions) if expressions else data)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def parametrize_folders(query: str, *fixture_names: str) -> pytest.MarkDecorator:
    """Parametrize `folder` over landing directory fixtures, with the query result in `answer`."""
    cases = [
        pytest.param(name, marks=pytest.mark.answer_of(query, name))
        for name in fixture_names
    ]
    return pytest.mark.parametrize("folder", cases, indirect=True)


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Sort rows, nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: Sequence[object]) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats with a 1e-9 tolerance, other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first hash partitioning column of each shuffle in the plan, top to bottom."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def count_shuffled_rows(spark: SparkSession, job_group: str) -> int:
    """Count the shuffle records written by the completed jobs of a job group."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run `action` and return a metric, such as `shuffleWriteRecords`, for each of its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    store = sc._jsc.sc().statusStore()
    return [
        getattr(store.lastStageAttempt(stage_id), metric)() for stage_id in stage_ids
    ]


def collect_with_shuffle_count(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run a query and return its rows and the number of shuffle records written."""
    rows = []
    shuffle_counts = collect_stage_metrics(
        spark, lambda: rows.extend(collect_rows(query())), "shuffleWriteRecords"
    )
    return rows, sum(shuffle_counts)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override configuration values on the shared Spark session."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit `compute` with the parameters of every selected test that uses the calling fixture.

    Small Spark jobs leave most cores idle, so they run concurrently. Yields futures by test name.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            test.name: pool.submit(compute, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


class DuckDbReference:
    """DuckDB views over a landing directory, with an optional `extracted_at` cutoff."""

    def __init__(self, landing_dir: str | Path, until: datetime | None = None) -> None:
        self._database = duckdb.connect()
        for path in Path(landing_dir).glob("*.parquet"):
            sql = f"SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            if until and "extracted_at" in self._database.sql(sql).columns:
                sql += f" WHERE extracted_at <= '{until}'"
            self._database.execute(f"CREATE VIEW {path.stem} AS {sql}")

    def rows(self, sql: str) -> list[tuple]:
        """Run a SQL query and return its rows."""
        return self._database.sql(sql).fetchall()

    def select(self, columns: str, spec_name: str) -> list[tuple]:
        """Select columns from the named SQL specification."""
        return self.rows(f"SELECT {columns} FROM ({load_specification(spec_name)})")

    def assert_states(self, sql: str, result: DataFrame | pa.Table) -> None:
        """Assert that `result` has the same columns and rows as the SQL query."""
        actual = _to_arrow_table(result)
        expected = self._database.sql(sql)
        assert (
            actual.column_names == expected.columns
        ), f"Expected the columns {expected.columns}"
        assert_same_rows(collect_rows(actual), expected.fetchall())

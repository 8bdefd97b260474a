"""List, validate and read the individual files of landed tables using Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from gridhouse.operators.relational import union_by_name
from gridhouse.session import run_concurrently
from gridhouse.sources.declarations import SourceTable

# Sentinels are extreme values of each type, so Parquet min/max statistics can rule them out.
_SENTINEL_DEFAULTS = {
    "string": f"'{chr(0x10FFFF)}'",
    "int": str(1 - 2**31),
    "bigint": f"{1 - 2**63}L",
    "double": "-1e300D",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:01'",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a landed file or has the wrong type."""


@dataclass(frozen=True)
class LandedFile:
    """A file of the table at `root`. `stamp` is its fingerprint: relative path, size and mtime."""

    table: SourceTable
    root: str
    path: str
    uri: str
    stamp: str


def list_files(
    spark: SparkSession, roots: Mapping[SourceTable, str]
) -> list[LandedFile]:
    """List the files under each table root without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        list(roots.values()), recursiveFileLookup=True
    )
    tables_by_dir = {f"{table.name}.parquet": table for table in roots}
    metadata_exprs = [
        "path",
        "_metadata.file_path",
        "length",
        "unix_millis(modificationTime)",
    ]
    files = []
    for path, uri, size, mtime in files_df.selectExpr(*metadata_exprs).collect():
        table_dir = next(
            part for part in reversed(path.split("/")) if part in tables_by_dir
        )
        table, stamp = (
            tables_by_dir[table_dir],
            f"{path[path.index(table_dir) :]}:{size}:{mtime}",
        )
        files.append(LandedFile(table, roots[table], path, uri, stamp))
    return files


def read_files(
    spark: SparkSession, files: Collection[LandedFile], schema: StructType | None = None
) -> DataFrame:
    """Read files belonging to a single table, using its declared schema by default."""
    reader = spark.read.schema(schema or next(iter(files)).table.landed_schema)
    return reader.options(**_base_path_option(files)).parquet(
        *(file.path for file in files)
    )


def list_extracts_by_file(
    spark: SparkSession, files: Collection[LandedFile]
) -> dict[LandedFile, set[datetime]]:
    """Return the distinct `extracted_at` timestamps in each file."""
    if not files:
        return {}
    extracts_df = union_by_name(
        read_files(spark, group).selectExpr("_metadata.file_path", "extracted_at")
        for group in _group_by_table(files)
    )
    extracts_by_uri = defaultdict(set)
    for uri, ts in (
        extracts_df.distinct().selectExpr("file_path", "string(extracted_at)").collect()
    ):
        if ts is None:
            raise SchemaError(f"extracted_at is missing in {uri}")
        extracts_by_uri[uri].add(datetime.fromisoformat(ts))
    return {file: extracts_by_uri[file.uri] for file in files}


def validate_file_schemas(spark: SparkSession, files: Collection[LandedFile]) -> None:
    """Raise `SchemaError` unless each file has every declared column with its declared type.

    Schema merging detects type mismatches, but masks a missing column if any other file has it. The
    files are therefore also read with a sentinel default for every column, which appears only where
    the column is absent. Only files that return a sentinel are then validated individually.
    """
    if not files:
        return
    groups = _group_by_table(files)
    checks = [partial(_validate_merged_schema, spark, group) for group in groups]
    flagged_df = union_by_name(
        _find_files_with_defaults(spark, group) for group in groups
    ).distinct()
    *_, flagged_rows = run_concurrently(spark, [*checks, flagged_df.collect])
    by_uri = {file.uri: file for file in files}
    run_concurrently(
        spark,
        (
            partial(_validate_merged_schema, spark, [by_uri[uri]])
            for (uri,) in flagged_rows
        ),
    )


def _validate_merged_schema(spark: SparkSession, files: list[LandedFile]) -> None:
    table = files[0].table
    paths = [file.path for file in files]
    source_name = paths[0] if len(paths) == 1 else table.name
    try:
        reader = spark.read.options(mergeSchema=True, **_base_path_option(files))
        actual_types = dict(reader.parquet(*paths).dtypes)
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaError(f"{source_name}: the files have no common schema") from error
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected}"
        for column, expected in table.landed_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise SchemaError(f"{source_name}: {'; '.join(mismatches)}")


def _find_files_with_defaults(
    spark: SparkSession, files: list[LandedFile]
) -> DataFrame:
    """Return the file path of each row with a sentinel default. Types without one use null."""
    fields, predicates = [], []
    for field in StructType.fromDDL(files[0].table.landed_schema):
        dtype = field.dataType
        default = _SENTINEL_DEFAULTS.get(dtype.simpleString())
        if isinstance(dtype, DecimalType):
            default = f"-{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}BD"
        metadata = (
            {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default} if default else {}
        )
        fields.append(StructField(field.name, dtype, metadata=metadata))
        predicates.append(
            f"{field.name} = {default}" if default else f"{field.name} IS NULL"
        )
    df = read_files(spark, files, StructType(fields))
    return df.filter(" OR ".join(predicates)).selectExpr("_metadata.file_path")


def _group_by_table(files: Iterable[LandedFile]) -> list[list[LandedFile]]:
    files_by_table = defaultdict(list)
    for file in files:
        files_by_table[file.table].append(file)
    return list(files_by_table.values())


def _base_path_option(files: Collection[LandedFile]) -> dict[str, str]:
    """Return the `basePath` option for partition discovery if the files are partitioned."""
    file = next(iter(files))
    return {"basePath": file.root} if "=" in file.stamp else {}

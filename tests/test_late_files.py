"""Tests that warehouse contents don't depend on how landing files are split or when they arrive."""

import random

import pyarrow.parquet as pq
import pytest
from gridhouse.quality.validation import validate_sources
from gridhouse.sources import tables
from gridhouse.sources.landed_files import SchemaError
from gridhouse.sources.landing import Landing
from gridhouse.vault import mappings
from gridhouse.vault.intake import IncrementalBatch, IngestCheckpoint
from gridhouse.vault.loader import load_vault
from tests.support import land, create_empty_landing_dir, noon, collect_rows

# Mix parent and child tables so that either can arrive first.
FIRST_TO_LAND = (
    tables.PLANT,
    tables.MEASUREMENT,
    tables.OCCURRENCE_ASSET,
    tables.WORK_ORDER,
)


def test_incremental_load_reads_only_late_file_of_loaded_extract(
    spark, tmp_path, warehouse
):
    def write_state_file(state_id):
        state = {
            "state_id": state_id,
            "state_code": f"S{state_id}",
            "extracted_at": noon(1),
        }
        land(tmp_path, tables.GRID_STATE, [state], state_id)
        return Landing(spark, str(tmp_path))

    load_vault(write_state_file(1), warehouse, [mappings.STATE])
    landing = write_state_file(2)
    batch = IncrementalBatch(landing, IngestCheckpoint.of(warehouse, mappings.STATE))
    (file,) = batch.new.read(tables.GRID_STATE).inputFiles()
    assert file.endswith("part-2.parquet") and not batch.are_late
    load_vault(landing, warehouse, [mappings.STATE])
    assert collect_rows(warehouse.read("hub_state"), "state_code") == [("S1",), ("S2",)]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (load_vault, tables.GENERATION_READING, "generation_output_mw"),
        (validate_sources, tables.GENERATION_READING, "generation_output_mw"),
        (load_vault, tables.PLANT, "operator_name"),
        (load_vault, tables.PLANT, "commissioning_date"),
        (load_vault, tables.PLANT, "state_id"),
        (load_vault, tables.GRID_OCCURRENCE, "resolved_flag"),
        (load_vault, tables.GRID_OCCURRENCE, "end_datetime"),
        (load_vault, tables.GRID_OCCURRENCE, "customers_affected"),
    ],
)
def test_missing_column_in_one_file_fails_before_any_write(
    spark, messy, tmp_path, warehouse, job, table, column
):
    landing_dir = create_empty_landing_dir(tmp_path / "landing")
    land(landing_dir, table, messy.rows[table], 1)
    invalid_file = land(landing_dir, table, messy.rows[table][:3], 2)
    pq.write_table(pq.read_table(invalid_file).drop_columns(column), invalid_file)
    with pytest.raises(SchemaError, match=f"part-2.parquet: {column} is missing"):
        job(Landing(spark, str(landing_dir)), warehouse)
    assert warehouse.root.names() == []

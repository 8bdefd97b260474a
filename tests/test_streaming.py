"""Streams produce the same tables regardless of file boundaries, arrival order and replays."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridhouse.catalog import QUERIES, STREAMS
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.sources import tables
from gridhouse.sources.assets import PLANT
from gridhouse.sources.landing import Landing
from gridhouse.specifications import load_specification
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.readers import LiveVault
from tests.support import DuckDbReference, computed_ahead, land

STREAMED_TABLES = {
    "measurement_vault": [tables.MEASUREMENT],
    "generation_fact": [tables.GENERATION_READING],
    "work_order_history": [tables.WORK_ORDER],
    "occurrence_links": [tables.GRID_OCCURRENCE, tables.OCCURRENCE_ASSET],
    "hourly_load": [tables.MEASUREMENT],
    "frequency_excursions": [tables.MEASUREMENT],
}
NUM_BATCHES = 3


def get_batch_rows(messy, table, batch_index):
    """Return a random third of a table's rows. Only work orders arrive in extract order."""
    rows = random.Random(1).sample(messy.rows[table], len(messy.rows[table]))
    if table is tables.WORK_ORDER:
        rows.sort(key=lambda row: row["extracted_at"])
    return rows[
        len(rows)
        * batch_index
        // NUM_BATCHES : len(rows)
        * (batch_index + 1)
        // NUM_BATCHES
    ]


def forget_last_commit(warehouse, stream):
    """Delete the last checkpoint commit to simulate a crash between batch publish and commit."""
    commits_dir = Path(warehouse.root.path, "_streams", stream, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def lose_checkpoint(warehouse, stream):
    shutil.rmtree(Path(warehouse.root.path, "_streams", stream))


FAILURE_SCENARIOS = {"replay": forget_last_commit, "lost checkpoint": lose_checkpoint}


@pytest.fixture(scope="module")
def results(request, spark, spark_at_scale, messy, messy_dir, tmp_path_factory):
    def run_scenario(stream, size, mishap):
        session = {"small": spark, "large": spark_at_scale}[size]
        base_dir = tmp_path_factory.mktemp(stream)
        streamed_paths = [f"{table.name}.parquet" for table in STREAMED_TABLES[stream]]
        landing_dir = shutil.copytree(
            messy_dir, base_dir / "in", ignore=shutil.ignore_patterns(*streamed_paths)
        )
        landing = Landing(session, str(landing_dir))
        warehouse = Warehouse(session, str(base_dir), daily=True)
        if stream == "generation_fact":
            load_galaxy(warehouse, LiveVault(landing), only=[PLANT.dimension])

        def land_batch(batch_index):
            for table in STREAMED_TABLES[stream]:
                land(
                    landing_dir,
                    table,
                    get_batch_rows(messy, table, batch_index),
                    batch_index,
                )

        for batch_index in range(NUM_BATCHES - 1):
            land_batch(batch_index)
            # For a lost checkpoint, drain only once so the new batch reuses the last batch ID.
            if mishap == "replay" or batch_index == NUM_BATCHES - 2:
                STREAMS[stream](landing, warehouse).drain()
        FAILURE_SCENARIOS[mishap](warehouse, stream)
        land_batch(NUM_BATCHES - 1)
        reopened = Warehouse(session, str(base_dir))
        return QUERIES[f"stream_{stream}"](
            session, str(landing_dir), warehouse=reopened
        )

    with computed_ahead(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize(
    ("size", "mishap"),
    [("small", "replay"), ("large", "replay"), ("small", "lost checkpoint")],
)
@pytest.mark.parametrize("stream", STREAMS)
def test_stream_handles_out_of_order_data_restarts_and_failures(
    request, results, messy_dir, stream, size, mishap
):
    spec_name = (
        "fact_energy_generation" if stream == "generation_fact" else f"stream_{stream}"
    )
    DuckDbReference(messy_dir).assert_states(
        load_specification(spec_name), results[request.node.name].result()
    )


@pytest.mark.parametrize(
    ("stream", "column"),
    [("hourly_load", "system_load_mw"), ("frequency_excursions", "frequency_hz")],
)
def test_stream_fails_on_missing_column_until_file_is_replaced(
    spark, messy, messy_dir, tmp_path, warehouse, stream, column
):
    landing_dir = tmp_path / "landing"
    table = tables.MEASUREMENT
    *_, invalid_file = (
        land(landing_dir, table, get_batch_rows(messy, table, n), n)
        for n in range(NUM_BATCHES)
    )
    original_data = pq.read_table(invalid_file)
    pq.write_table(original_data.drop_columns(column), invalid_file)
    with pytest.raises(
        StreamingQueryException, match=f"{invalid_file.name}: {column} is missing"
    ):
        STREAMS[stream](Landing(spark, str(landing_dir)), warehouse).drain()
    assert warehouse.version == 0

    pq.write_table(original_data, invalid_file)
    resumed_df = QUERIES[f"stream_{stream}"](
        spark, str(landing_dir), warehouse=warehouse
    )
    DuckDbReference(messy_dir).assert_states(
        load_specification(f"stream_{stream}"), resumed_df
    )

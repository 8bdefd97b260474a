"""Micro-batch cost depends on batch size, not on the volume of stored data."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from gridhouse.catalog import STREAMS
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.sources import tables
from gridhouse.sources.assets import PLANT
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.readers import LiveVault
from tests.support import (
    computed_ahead,
    land,
    create_empty_landing_dir,
    noon,
    count_shuffled_rows,
)

INITIAL_VALUES = {"last_updated": noon(1), "extracted_at": noon(1), "status": "Active"}
MASTER_RECORDS = {
    tables.GRID_STATE: {"state_id": 1, "state_code": "S", **INITIAL_VALUES},
    tables.PLANT: {"plant_id": 1, "plant_code": "P", "state_id": 1, **INITIAL_VALUES},
    tables.SUBSTATION: {"substation_id": 1, "substation_code": "U", **INITIAL_VALUES},
    tables.TRANSMISSION_LINE: {"line_id": 1, "line_code": "L", **INITIAL_VALUES},
}
# For each stream, the source table that receives one additional row.
FEEDS = {
    "measurement_vault": tables.MEASUREMENT,
    "generation_fact": tables.GENERATION_READING,
    "work_order_history": tables.WORK_ORDER,
    "occurrence_links": tables.OCCURRENCE_ASSET,
    "hourly_load": tables.MEASUREMENT,
    "frequency_excursions": tables.MEASUREMENT,
}


def record(number, extract=2):
    """Build a reading, order or ticket row with columns for all feeds. Values vary by extract."""
    value = Decimal(extract)
    return {
        **dict.fromkeys(["work_order_id", "occurrence_id"], number),
        **dict.fromkeys(["order_number", "ticket_number"], f"N{number}"),
        **dict.fromkeys(["system_load_mw", "generation_output_mw", "cost"], value),
        **dict.fromkeys(["last_updated", "extracted_at"], noon(extract)),
        **dict.fromkeys(["asset_id", "plant_id"], 1),
        "asset_type": "transmission_line" if number % 2 else "substation",
        "reading_timestamp": noon(2) + timedelta(minutes=10 * number),
        "frequency_hz": 50 + value,
    }


@pytest.fixture(scope="module")
def costs(request, spark_at_scale, tmp_path_factory):
    def measure_cost(stream, stored_row_count):
        """Return the written (by table) and shuffled row counts for a single-row batch."""
        base_dir = tmp_path_factory.mktemp(f"{stream}-{uuid4().hex}")
        source_table = FEEDS[stream]
        landing_dir = create_empty_landing_dir(base_dir / "in")
        for table, row in MASTER_RECORDS.items():
            land(landing_dir, table, [row], 1)
        for table in (source_table, tables.GRID_OCCURRENCE):
            land(landing_dir, table, map(record, range(stored_row_count)), 1)
        landing = Landing(spark_at_scale, str(landing_dir))
        warehouse = Warehouse(spark_at_scale, str(base_dir / "out"))
        if stream == "generation_fact":
            load_galaxy(warehouse, LiveVault(landing), only=[PLANT.dimension])
        STREAMS[stream](landing, warehouse).drain()

        root = Path(warehouse.root.path)
        existing_files = set(root.rglob("*.parquet"))
        asset_override = (
            {"asset_type": "plant"} if source_table is tables.OCCURRENCE_ASSET else {}
        )
        land(
            landing_dir, source_table, [{**record(10, extract=3), **asset_override}], 2
        )
        query = STREAMS[stream](landing, warehouse).start()
        query.awaitTermination()
        written_counts = sorted(
            (file.relative_to(root).parts[0], pq.read_metadata(file).num_rows)
            for file in set(root.rglob("*.parquet")) - existing_files
        )
        return written_counts, count_shuffled_rows(
            spark_at_scale, job_group=query.runId
        )

    with computed_ahead(
        request, lambda stream: [measure_cost(stream, n) for n in (100, 1000)]
    ) as futures:
        yield futures


@pytest.mark.parametrize("stream", STREAMS)
def test_single_row_batch_cost_is_independent_of_table_size(request, costs, stream):
    small_table_cost, large_table_cost = costs[request.node.name].result()
    written_counts, shuffled_count = large_table_cost
    assert small_table_cost == large_table_cost and 0 < shuffled_count < 50
    assert 0 < sum(row_count for _, row_count in written_counts) <= 4
    assert "sat_line_measurement" not in dict(written_counts)

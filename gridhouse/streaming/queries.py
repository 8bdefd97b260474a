"""One-shot streaming runs that process all available landing files and return the output tables.

Each run resumes in the given `warehouse`, or starts in a new scratch warehouse if none is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.sources.assets import ALL_KINDS, PLANT
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import PERIOD_COLUMNS, Warehouse
from gridhouse.streaming import ingest, monitors
from gridhouse.streaming.sink import StreamJob
from gridhouse.vault import mappings
from gridhouse.vault.model import AssetLookup
from gridhouse.vault.queries import MEASUREMENT_COLUMNS
from gridhouse.vault.readers import LiveVault, StoredVault


def stream_measurement_vault(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream telemetry into the two measurement satellites.

    The result matches the batch load regardless of file arrival order.
    """
    vault = StoredVault(
        _run_until_drained(ingest.measurement_vault, spark, landing_dir, warehouse)
    )
    return vault.all_kinds(mappings.MEASUREMENT).select(*MEASUREMENT_COLUMNS)


def stream_generation_fact(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the plant dimension, then stream readings into the generation fact.

    The result matches the batch load regardless of file arrival order.
    """
    warehouse = warehouse or Warehouse.in_scratch(spark)
    load_galaxy(
        warehouse, LiveVault(Landing(spark, landing_dir)), only=[PLANT.dimension]
    )
    galaxy = StoredGalaxy(
        _run_until_drained(ingest.generation_fact, spark, landing_dir, warehouse)
    )
    return GENERATION.readable_form(galaxy.fact(GENERATION))


def stream_work_order_history(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream work order changes into an SCD Type 2 history table.

    Versioning follows the vault's rules, and backdated changes are quarantined.
    """
    warehouse = _run_until_drained(
        ingest.work_order_history, spark, landing_dir, warehouse
    )
    history_df = warehouse.read(ingest.WORK_ORDER_HISTORY)
    return history_df.select(
        "order_number", "start_date", "end_date", *ingest.WORK_ORDER_DETAILS
    )


def stream_occurrence_links(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream tickets and their assets into the three link tables.

    A link row that precedes its ticket is buffered until the ticket arrives, with no timeout.
    """
    warehouse = _run_until_drained(
        ingest.occurrence_links, spark, landing_dir, warehouse
    )
    assets_df = AssetLookup(ALL_KINDS).parents(Landing(spark, landing_dir))
    return (
        StoredVault(warehouse)
        .all_kinds(mappings.OCCURRENCE_ASSET)
        .join(warehouse.read(ingest.RECEIVED_TICKETS), "occurrence_hash_key")
        .join(assets_df, ["asset_type", "asset_hash_key"])
        .select("ticket_number", "asset_type", "asset_code", "link_hash_key")
    )


def stream_hourly_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream load readings and their corrections into hourly aggregates per substation.

    A correction replaces the previous value no matter how late it arrives. Null and negative loads
    are excluded.
    """
    warehouse = _run_until_drained(monitors.hourly_load, spark, landing_dir, warehouse)
    return warehouse.read(monitors.HOURLY_LOAD).drop(*PERIOD_COLUMNS)


def stream_frequency_excursions(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream out-of-range frequency readings into alert episodes per monitoring point.

    Alerts at most five minutes apart form one episode, so that one disturbance raises one alarm.
    """
    warehouse = _run_until_drained(
        monitors.frequency_excursions, spark, landing_dir, warehouse
    )
    return warehouse.read(monitors.FREQUENCY_EPISODES).drop(*PERIOD_COLUMNS)


def _run_until_drained(
    job: Callable[[Landing, Warehouse], StreamJob],
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse | None,
) -> Warehouse:
    warehouse = warehouse or Warehouse.in_scratch(spark)
    job(Landing(spark, landing_dir), warehouse).drain()
    return warehouse

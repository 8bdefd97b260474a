"""The vault integrity audit does not shuffle individual readings."""

from dataclasses import replace

from gridhouse.quality.vault_integrity import audit_vault_integrity
from gridhouse.vault.mappings import GENERATION_READING, POWER_PLANT
from tests.support import collect_with_shuffle_count


def test_duplicate_keys_are_counted_exactly_from_blocks_of_readings(spark, warehouse):
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-01' + id DIV 20 * INTERVAL 30 SECONDS AS reading_timestamp"
    # Synthetic duplicates: one key is stored three times and another twice.
    ids_df = spark.range(40_000).union(spark.sql("VALUES (0L), (0L), (21L)"))
    warehouse.write(
        "sat_gen_reading",
        ids_df.selectExpr("string(id % 20) AS hash_key", timestamp_expr),
    )
    warehouse.write(
        "hub_power_plant", spark.range(19).selectExpr("string(id) AS hash_key")
    )
    mappings = [replace(POWER_PLANT, targets=[POWER_PLANT.hub]), GENERATION_READING]

    actual, shuffled_rows = collect_with_shuffle_count(
        spark, lambda: audit_vault_integrity(warehouse, mappings)
    )
    assert actual == [
        ("hub_power_plant", "unique_key", 19, 0),
        ("sat_gen_reading", "hash_key_in_hub", 20, 1),
        ("sat_gen_reading", "unique_key", 40_000, 2),
    ]
    assert shuffled_rows < 10_000

"""Record loads avoid shuffling hash keys and unaffected rows."""

from hashlib import sha256

from gridhouse.operators import joins
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.vault.mappings import OCCURRENCE_ASSET
from tests.support import (
    land,
    create_empty_landing_dir,
    noon,
    collect_rows,
    collect_stage_metrics,
)


def test_parent_lookup_does_not_shuffle_hash_keys(spark_at_scale, tmp_path):
    landing_dir = create_empty_landing_dir(tmp_path)
    occurrence_ids = range(5000)
    link_fields = {"asset_type": "plant", "asset_id": 1, "extracted_at": noon(1)}
    rows = [
        {**link_fields, "occurrence_id": n, "ticket_number": f"T{n}"}
        for n in occurrence_ids
    ]
    for table in (tables.GRID_OCCURRENCE, tables.OCCURRENCE_ASSET):
        land(landing_dir, table, rows, 1)
    landing = Landing(spark_at_scale, str(landing_dir))
    actual = []
    links_df = OCCURRENCE_ASSET.look_up(
        OCCURRENCE_ASSET.deliveries(landing), landing, "left"
    )
    keys_df = links_df.select("occurrence_id", "occurrence_hash_key", "asset_hash_key")

    shuffle_bytes = collect_stage_metrics(
        spark_at_scale,
        lambda: actual.extend(collect_rows(keys_df)),
        "shuffleWriteBytes",
    )
    assert actual == [
        (n, sha256(f"T{n}".encode()).hexdigest(), None) for n in occurrence_ids
    ]
    assert sum(shuffle_bytes) < 64 * len(occurrence_ids)


def test_split_by_batch_handles_batch_above_broadcast_limit(spark_at_scale):
    stored_df = spark_at_scale.range(1000)
    batch_df = spark_at_scale.range(990, 1010)
    args = (stored_df, batch_df, ["id"], joins.BROADCAST_KEYS + 1)
    affected_df, unaffected_df = joins.split_by_batch(*args, sift=True)
    assert (
        collect_rows(affected_df) == [(n,) for n in range(990, 1000)]
        and unaffected_df.count() == 990
    )
    assert collect_rows(joins.get_affected_rows(*args, sift=True)) == collect_rows(
        affected_df
    )

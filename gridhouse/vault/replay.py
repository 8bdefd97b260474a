"""Find the records that must be reprocessed because rows arrived out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.operators.joins import semi_join_keys
from gridhouse.operators.relational import union_by_name
from gridhouse.operators.scratch import materialize, materialize_and_count
from gridhouse.vault.intake import IncrementalBatch
from gridhouse.vault.model import Mapping


def get_deliveries_to_replay(mapping: Mapping, batch: IncrementalBatch) -> DataFrame:
    """Return all deliveries, old and new, of the records that the batch can affect.

    A record is affected if it has a new row, or references a parent that was previously unknown or
    turns out to be older. Old files are scanned, but only the affected records' rows are shuffled.
    """
    key = mapping.source.key
    affected_key_dfs = [mapping.deliveries(batch.new).select(*key)]
    for lookup in mapping.lookups:
        changed = lookup.parents(batch.all).subtract(lookup.parents(batch.earlier))
        parent_keys, count = materialize_and_count(
            changed.select(*lookup.on), "late-parents"
        )
        if count:
            children = semi_join_keys(
                mapping.deliveries(batch.earlier), parent_keys, count
            )
            affected_key_dfs.append(children.select(*key))
    replay_keys, count = materialize_and_count(
        union_by_name(affected_key_dfs).distinct(), "late-records"
    )
    return materialize(
        semi_join_keys(mapping.deliveries(batch.all), replay_keys, count), "replayed"
    )

"""Drill-across reports. Each fact table is aggregated separately to avoid join fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import mean, megawatt_hours
from gridhouse.functions.times import month_key
from gridhouse.galaxy import facts
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.ordering import with_ranks
from gridhouse.operators.relational import aggregate, union_by_name, with_columns
from gridhouse.operators.scratch import materialize
from gridhouse.sources.assets import SUBSTATION, AssetKind, asset_type_in
from gridhouse.storage.warehouse import Warehouse


def drill_across(key: Sequence[str], summaries: Sequence[DataFrame]) -> DataFrame:
    """Full outer join the summaries in a single shuffle. Each must be unique on `key`."""
    unioned_df = union_by_name(summaries)
    measures = {name: f"max({name})" for name in unioned_df.columns if name not in key}
    return aggregate(unioned_df, key, **measures)


def critical_substations(galaxy: GalaxyReader) -> DataFrame:
    """Rank substations by critical incidents, then all incidents, overdue orders and downtime."""
    key = ["asset_code"]

    def aggregate_fact(fact: facts.Fact, **measures: str) -> DataFrame:
        return aggregate(galaxy.fact(fact, [SUBSTATION]), key, **measures)

    substations_df = galaxy.asset_lookup([SUBSTATION]).filter(
        asset_type_in([SUBSTATION])
    )
    metrics_df = drill_across(
        key,
        [
            substations_df.select(*key),
            aggregate_fact(
                facts.OCCURRENCES,
                occurrences="count(*)",
                critical_occurrences="count_if(type_level = 'Critical')",
                customers_affected="sum(customers_affected)",
            ),
            aggregate_fact(
                facts.MAINTENANCE,
                work_orders="count(*)",
                overdue_orders="count_if(overdue_flag = 'Y')",
            ),
            aggregate_fact(
                facts.ASSET_STATUS,
                days_out="count_if(in_operation_flag = 'N')",
                mean_availability_pct=mean("availability_pct"),
            ),
        ],
    )
    measures = metrics_df.columns[len(key) :]
    filled_df = metrics_df.fillna(
        0, [name for name in measures if name != "mean_availability_pct"]
    )
    ranked_df = with_ranks(
        materialize(filled_df, "substation-figures"),
        ahead="array(-critical_occurrences, -occurrences, -overdue_orders, -days_out)",
    )
    return ranked_df.selectExpr(
        "asset_code AS substation_code", *measures, "ahead + 1 AS criticality_rank"
    )


def state_daily_scorecard(galaxy: GalaxyReader) -> DataFrame:
    """Return generation, losses, load, tickets, work orders and availability per state and day."""
    return _state_scorecard(galaxy, "sk_date")


def state_monthly_scorecard(galaxy: GalaxyReader) -> DataFrame:
    """Return the monthly scorecard per state. Availability averages snapshots, not daily means."""
    return _state_scorecard(galaxy, "year_month")


def store_state_daily_scorecard(
    galaxy: GalaxyReader, warehouse: Warehouse
) -> DataFrame:
    """Write the daily scorecard to `agg_state_daily_scorecard` and return it."""
    return warehouse.write("agg_state_daily_scorecard", state_daily_scorecard(galaxy))


def _state_scorecard(galaxy: GalaxyReader, period_column: str) -> DataFrame:
    key = ["state_code", period_column]

    def aggregate_fact(
        fact: facts.Fact, *kinds: AssetKind, **measures: str
    ) -> DataFrame:
        fact_df = galaxy.fact(fact, kinds, with_states=True).filter(
            "state_code IS NOT NULL"
        )
        return aggregate(
            with_columns(fact_df, year_month=month_key("day")), key, **measures
        )

    # Lines report no load, and the transmission fact already covers their dates.
    scorecard_df = drill_across(
        key,
        [
            aggregate_fact(
                facts.ASSET_STATUS, mean_availability_pct=mean("availability_pct")
            ),
            aggregate_fact(
                facts.GENERATION,
                generation_mwh=megawatt_hours("sum(generation_output_mw)"),
            ),
            aggregate_fact(
                facts.TRANSMISSION, losses_mwh=megawatt_hours("sum(losses_mw)")
            ),
            aggregate_fact(
                facts.MONITORING,
                SUBSTATION,
                load_mwh=megawatt_hours("sum(system_load_mw)"),
            ),
            aggregate_fact(facts.OCCURRENCES, tickets="count(DISTINCT ticket_number)"),
            aggregate_fact(
                facts.MAINTENANCE, work_orders="count(DISTINCT order_number)"
            ),
        ],
    )
    return scorecard_df.selectExpr(
        *key,
        "generation_mwh",
        "losses_mwh",
        "load_mwh",
        "nvl(tickets, 0) AS tickets",
        "nvl(work_orders, 0) AS work_orders",
        "mean_availability_pct",
    )

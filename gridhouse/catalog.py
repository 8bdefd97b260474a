"""Registry of the queries, reports and streams that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from gridhouse.galaxy import queries as galaxy_queries
from gridhouse.jobs import queries as job_queries
from gridhouse.models import queries as model_queries
from gridhouse.network import queries as network_queries
from gridhouse.quality import queries as quality_queries
from gridhouse.reports import (
    fleet,
    generation,
    incidents,
    maintenance,
    monitoring,
    scorecards,
    transmission,
)
from gridhouse.reports import queries as report_queries
from gridhouse.streaming import ingest, monitors
from gridhouse.streaming import queries as stream_queries
from gridhouse.vault import queries as vault_queries


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Each query takes a SparkSession and a landing directory.
QUERIES = _get_public_functions(
    vault_queries,
    galaxy_queries,
    job_queries,
    quality_queries,
    report_queries,
    stream_queries,
    network_queries,
    model_queries,
)

# Each report takes a galaxy reader.
REPORTS = _index_by_name(
    generation.plant_energy,
    generation.plant_generation_ranking,
    generation.generation_trend,
    generation.generation_rollup,
    generation.generation_interpolation,
    transmission.top_flow_lines,
    transmission.transmission_bottlenecks,
    monitoring.frequency_compliance,
    monitoring.grid_stability_daily,
    monitoring.area_restricted_monitoring,
    monitoring.area_peak_load,
    monitoring.area_load_profile,
    incidents.occurrence_type_frequency,
    incidents.outage_duration,
    incidents.occurrence_telemetry,
    maintenance.overdue_maintenance,
    maintenance.failures_after_maintenance,
    fleet.lowest_availability_assets,
    fleet.assets_in_operation,
    fleet.assets_as_of_date,
    fleet.asset_change_log,
    scorecards.critical_substations,
    scorecards.state_daily_scorecard,
    scorecards.state_monthly_scorecard,
)

# Each stream takes a landing zone and a warehouse.
STREAMS = _index_by_name(
    ingest.measurement_vault,
    ingest.generation_fact,
    ingest.work_order_history,
    ingest.occurrence_links,
    monitors.hourly_load,
    monitors.frequency_excursions,
)

"""Command-line entry points for the jobs. Every command exits with code 1 if its job fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.catalog import QUERIES, REPORTS, STREAMS
from gridhouse.galaxy import upkeep
from gridhouse.galaxy.facts import ALL_FACTS
from gridhouse.galaxy.generated import DEFAULT_BOUNDS, CalendarBounds
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.jobs.refresh import refresh, store_derived_tables
from gridhouse.operators.constraints import enforce_constraints, report_violations
from gridhouse.operators.scratch import materialize
from gridhouse.plans.audit import AuditTable
from gridhouse.quality.audit_trail import control_totals, reconcile_audit
from gridhouse.quality.vault_integrity import IS_CORRUPTION, audit_vault_integrity
from gridhouse.session import build_session
from gridhouse.sources.database import Database, extract_database
from gridhouse.sources.landing import Landing
from gridhouse.storage.upkeep import TARGET_FILE_BYTES, compact
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.loader import load_vault
from gridhouse.vault.repair import repair_history

log = logging.getLogger("gridhouse")

# JDBC credentials are read from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "GRIDHOUSE_DB_USER", "password": "GRIDHOUSE_DB_PASSWORD"}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of %(choices)s"},
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": "one of %(choices)s"},
    "stream": {"choices": STREAMS, "metavar": "STREAM", "help": "one of %(choices)s"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "days": {**_DATE_OPTION, "nargs": "+"},
    "table": {"help": "a stored history table"},
    "--key": {
        "nargs": "+",
        "default": ["hash_key"],
        "help": "the columns that name a record",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size to compact files to",
    },
    "--free": {
        "action": "store_true",
        "help": "remove files that this run writes and replaces",
    },
    "--landing": {"required": True, "help": "the folder of the extracts"},
    "--warehouse": {"required": True, "help": "the root folder of the warehouse"},
    "--into": {"help": "keep the tables that the query stores in this warehouse"},
    "--daily": {
        "action": "store_true",
        "help": "split a new warehouse's months into days",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on backdated changes or shared minutes",
    },
    "--start-date": {
        **_DATE_OPTION,
        "default": DEFAULT_BOUNDS.start,
        "help": "first day of the calendar",
    },
    "--end-date": {
        **_DATE_OPTION,
        "default": DEFAULT_BOUNDS.end,
        "help": "last day of the calendar",
    },
    "--only": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "load just these and what they need",
    },
    "--url": {"required": True, "help": "the JDBC URL of the operational database"},
    "--relation": {
        "action": "append",
        "nargs": 2,
        "metavar": ("TABLE", "SQL"),
        "help": "read a source table from a relation of another name",
    },
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--first-day": {**_DATE_OPTION, "help": "ignore earlier facts"},
    "--last-day": {**_DATE_OPTION, "help": "ignore later facts"},
    "--day": {
        **_DATE_OPTION,
        "default": date.today(),
        "help": "the day of assets_as_of_date",
    },
    "--areas": {
        "nargs": "+",
        "default": [],
        "help": "the areas of area_restricted_monitoring",
    },
    "--output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start_date" in args:
        try:
            args.bounds = CalendarBounds(args.start_date, args.end_date)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            _deliver(result, args)
    except Exception:
        log.exception("The command %s failed", args.command)
        return 1
    return 0


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, daily=getattr(args, "daily", False))


def _filter_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    accepted_params = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in accepted_params}


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land the new and changed records of the operational database as one extract."""
    properties = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(args.url, properties, dict(args.relation or ()))
    return extract_database(database, Landing(spark, args.landing))


def _vault(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new extracts into the vault."""
    load_vault(
        Landing(spark, args.landing), _warehouse(spark, args), strict=args.strict
    )


def _galaxy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all dimensions and facts from the stored vault, and upsert them."""
    load_galaxy(
        _warehouse(spark, args), bounds=args.bounds, only=args.only, strict=args.strict
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new extracts into the vault, then incrementally refresh the galaxy."""
    landing = Landing(spark, args.landing)
    refresh(landing, _warehouse(spark, args), bounds=args.bounds, strict=args.strict)


def _build_derived_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dashboard aggregates, the point-in-time table and the event bridge."""
    store_derived_tables(_warehouse(spark, args))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    landing = Landing(spark, args.landing)
    job = STREAMS[args.stream](landing, _warehouse(spark, args), args.files_per_batch)
    replace(job, frees_replaced=args.free).start(args.every).awaitTermination()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on the stored galaxy."""
    report = REPORTS[args.report]
    galaxy = StoredGalaxy(_warehouse(spark, args), args.first_day, args.last_day)
    return report(galaxy, **_filter_kwargs(report, day=args.day, areas=args.areas))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a check, report, model or trial load directly on the extracts."""
    query = QUERIES[args.query]
    warehouse = Warehouse(spark, args.into) if args.into else None
    query_kwargs = _filter_kwargs(
        query, warehouse=warehouse, day=args.day, areas=args.areas
    )
    if warehouse and "warehouse" not in query_kwargs:
        raise ValueError(f"{args.query} cannot store into a given warehouse")
    return query(spark, args.landing, **query_kwargs)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the stored tables."""
    _warehouse(spark, args).create_views()
    return spark.sql(args.statement)


def _show_audit_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest run of every step."""
    latest_runs = AuditTable(_warehouse(spark, args)).latest_runs()
    return latest_runs.drop("changes", "source", "targets").orderBy(
        "stage", "step_order"
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile each step's audited runs and row counts against its target tables."""
    return reconcile_audit(_warehouse(spark, args)).orderBy("step")


def _show_control_totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the row count and a control total of every vault table and fact."""
    return control_totals(_warehouse(spark, args)).orderBy("table_name")


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit vault keys, histories and references; fail on duplicate keys or invalid history."""
    check_results = materialize(
        audit_vault_integrity(_warehouse(spark, args)), "verdicts"
    )
    _deliver(check_results.orderBy("violations", ascending=False), args)
    enforce_constraints(
        "The vault",
        [
            report_violations(
                check_results.filter(IS_CORRUPTION), "sound keys and histories"
            )
        ],
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair a history table to have one open version per key, and count versions by action."""
    return (
        repair_history(_warehouse(spark, args), args.table, args.key)
        .groupBy("action")
        .count()
    )


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate the tables of an older installation to the current schemas."""
    log.info(
        "Upgraded: %s",
        ", ".join(upkeep.upgrade_galaxy(_warehouse(spark, args))) or "nothing",
    )


def _mark_holidays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag dates in the calendar dimension as holidays."""
    upkeep.mark_holidays(_warehouse(spark, args), args.days)


def _archive_and_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive superseded fact rows and compact all tables into sorted, evenly sized files."""
    warehouse = _warehouse(spark, args)
    for fact in ALL_FACTS:
        if fact.name in warehouse.tables:
            upkeep.archive_superseded(warehouse, fact)
    for table in warehouse.tables:
        compact(warehouse, table, args.file_bytes)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "extract": (_extract, "--url --landing --relation --output"),
    "vault": (_vault, "--landing --warehouse --daily --strict"),
    "galaxy": (_galaxy, "--warehouse --start-date --end-date --only --strict"),
    "refresh": (
        _refresh,
        "--landing --warehouse --daily --start-date --end-date --strict",
    ),
    "derive": (_build_derived_tables, "--warehouse"),
    "stream": (
        _run_stream,
        "stream --landing --warehouse --daily --every --files-per-batch --free",
    ),
    "report": (
        _run_report,
        "report --warehouse --first-day --last-day --day --areas --output",
    ),
    "query": (_run_query, "query --landing --into --day --areas --output"),
    "sql": (_run_sql, "statement --warehouse --output"),
    "audit": (_show_audit_log, "--warehouse --output"),
    "reconcile": (_reconcile, "--warehouse --output"),
    "totals": (_show_control_totals, "--warehouse --output"),
    "verify": (_verify, "--warehouse --output"),
    "repair": (_repair, "table --warehouse --key --output"),
    "upgrade": (_upgrade, "--warehouse"),
    "holidays": (_mark_holidays, "days --warehouse"),
    "tidy": (_archive_and_compact, "--warehouse --file-bytes"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser

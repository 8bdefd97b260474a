"""Load the galaxy schema from a vault in 14 ordered steps, dimensions first."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.galaxy import dimensions, generated
from gridhouse.galaxy.dimensions import LOOKUP_DIMENSIONS, STATES
from gridhouse.galaxy.facts import ALL_FACTS, EventFact, Fact, SeriesFact
from gridhouse.galaxy.generated import DEFAULT_BOUNDS, JUNK_DIMENSION, CalendarBounds
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.galaxy.staleness import (
    can_diff_snapshot,
    find_stale_subset,
    tables_unchanged,
    get_version_tables,
)
from gridhouse.galaxy.tables import (
    DIM_DATE,
    DIM_TIME_OF_DAY,
    GalaxyTable,
    get_foreign_keys,
    last_load_marker,
    stage_fact_batch,
    stage_rerun,
    stage_upsert,
)
from gridhouse.operators.constraints import enforce_constraints, report_violations
from gridhouse.operators.scratch import intermediates
from gridhouse.operators.series import find_minute_collisions
from gridhouse.operators.sizing import is_large_batch
from gridhouse.plans.steps import PlanError, PreparedStep, Step, run_steps
from gridhouse.sources.assets import ALL_KINDS, LINE, SUBSTATION, AssetKind
from gridhouse.sources.landing import utc_now
from gridhouse.storage.manifest import Watermarks
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.mappings import ASSET_MAPPINGS
from gridhouse.vault.readers import StoredVault, Vault

STAGE = "galaxy"


def load_galaxy(
    warehouse: Warehouse,
    vault: Vault | None = None,
    *,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
    only: Collection[str] | None = None,
    incremental: bool = False,
    strict: bool = False,
) -> None:
    """Build and upsert the dimensions and facts from a vault (the stored vault by default).

    `only` limits the load to the given tables and the dimensions they depend on. An `incremental`
    load from the stored vault gives the same result as a full load, but rebuilds facts only for the
    asset-days and events whose inputs changed. Multiple readings per meter and minute are
    deduplicated to the latest; with `strict`, they fail the load before anything is written.
    """
    facts = [fact for fact in ALL_FACTS if only is None or fact.name in only]
    plan = _GalaxyLoadPlan(warehouse, vault, bounds, facts, incremental)
    steps = list(plan.steps())
    if only is not None:
        steps = _with_prerequisites(steps, only)
    if strict:
        _require_one_reading_per_minute(plan.vault, facts)
    if JUNK_DIMENSION not in warehouse.tables and any(fact.flag for fact in facts):
        warehouse.write(JUNK_DIMENSION, generated.build_junk_dimension(warehouse.spark))
    with intermediates(warehouse.spark):
        run_steps(warehouse, STAGE, steps, plan.vault.as_of)


def upsert_fact_batch(
    warehouse: Warehouse, fact: SeriesFact, batch_df: DataFrame
) -> None:
    """Upsert a batch of labelled fact rows (e.g. a few days), leaving other rows unchanged."""
    prepared = stage_fact_batch(warehouse, fact, fact.stored_form(batch_df), utc_now())
    warehouse.publish(prepared.staged, prepared.marks)


class _GalaxyLoadPlan:
    """Defines the steps of a single galaxy load."""

    def __init__(
        self,
        warehouse: Warehouse,
        vault: Vault | None,
        bounds: CalendarBounds,
        facts: Sequence[Fact],
        incremental: bool,
    ) -> None:
        self.vault = vault or StoredVault(warehouse)
        self._reads_own_vault = vault is None
        self._spark = warehouse.spark
        self._galaxy = StoredGalaxy(warehouse)
        self._bounds = bounds
        self._dated_facts = facts or ALL_FACTS
        self._incremental = incremental
        self._loaded_at = self.vault.as_of or utc_now()
        self._kinds = dimensions.include_parent_kinds(
            {kind for fact in facts for kind in fact.kinds}
        )

    def steps(self) -> Iterator[Step]:
        yield self._dimension_step(10, DIM_DATE, ["generated"], self._calendar)
        build_time_of_day = partial(generated.time_of_day, self._spark)
        yield self._dimension_step(
            20, DIM_TIME_OF_DAY, ["generated"], build_time_of_day
        )

        for order, dimension in zip((30, 40, 50), LOOKUP_DIMENSIONS):
            table = GalaxyTable.of_list(dimension)
            build = partial(dimension.build, self.vault)
            yield self._dimension_step(order, table, dimension.step.tables, build)

        for order, kind in zip((60, 70, 80), ALL_KINDS):
            table = GalaxyTable.of_assets(kind)
            build = partial(self._asset_dimension, kind)
            source_tables = ASSET_MAPPINGS[kind].tables
            parent_table = SUBSTATION.dimension if kind is LINE else STATES.name
            yield self._dimension_step(
                order, table, source_tables, build, needs=[parent_table]
            )

        for order, fact in zip(range(100, 160, 10), ALL_FACTS):
            dependencies = [kind.dimension for kind in self._kinds]
            dependencies += get_foreign_keys(fact).values()
            prepare = partial(self._stage_fact, fact)
            yield Step(
                fact.name,
                order,
                ", ".join(fact.source),
                [fact.name],
                prepare,
                dependencies,
            )

    def _dimension_step(
        self,
        order: int,
        table: GalaxyTable,
        source_tables: Sequence[str],
        build: Callable[[], DataFrame],
        needs: Sequence[str] = (),
    ) -> Step:
        def prepare(warehouse: Warehouse) -> PreparedStep:
            baseline = self._basis(warehouse, table.name)
            prepared = PreparedStep.nothing([table.name])
            is_stale = not baseline or not tables_unchanged(
                warehouse, baseline, [*source_tables, *needs]
            )
            if is_stale or (
                table is DIM_DATE and _has_missing_dates(warehouse, build())
            ):
                prepared = stage_upsert(warehouse, table, build(), self._loaded_at)
            return prepared.marking(self._marks(warehouse, table.name))

        return Step(
            table.name, order, ", ".join(source_tables), [table.name], prepare, needs
        )

    def _calendar(self) -> DataFrame:
        """Build a calendar covering the dates of this run's facts (all facts if it loads none)."""
        facts = self._dated_facts
        feeds = {
            fact.feed.name: fact.feed for fact in facts if isinstance(fact, SeriesFact)
        }
        events = [fact.events for fact in facts if isinstance(fact, EventFact)]
        return generated.build_calendar(
            self.vault.days([*feeds.values()], events), self._bounds
        )

    def _asset_dimension(self, kind: AssetKind) -> DataFrame:
        return dimensions.build_asset_dimension(
            self.vault, kind, self._galaxy.parents(kind)
        )

    def _stage_fact(self, fact: Fact, warehouse: Warehouse) -> PreparedStep:
        vault = StoredVault(warehouse) if self._reads_own_vault else self.vault
        scope = None
        baseline = self._basis(warehouse, fact.name)
        watermarks = self._marks(warehouse, fact.name)
        noop_step = PreparedStep.nothing([fact.name]).marking(watermarks)
        append_vault = None
        if baseline and tables_unchanged(
            warehouse, baseline, [*fact.source, *get_version_tables(fact)]
        ):
            return noop_step
        if baseline and can_diff_snapshot(baseline, fact):
            stale = find_stale_subset(warehouse, baseline, fact)
            if not stale.size:
                return noop_step
            vault = stale.vault
            scope = stale.scope
            append_vault = stale.appended

        def build_fact(source_vault: Vault) -> DataFrame:
            return fact.stored_form(self._galaxy.derive(fact, source_vault, fact.kinds))

        # The first fact to reach this point materializes the lookup shared by all facts in the run.
        self._galaxy.asset_lookup(self._kinds, vault.asset_key, with_states=True)
        fact_df = build_fact(vault)
        append_df = build_fact(append_vault) if append_vault else None
        table, periods = GalaxyTable.of_fact(fact), None
        if self._reads_own_vault and isinstance(fact, SeriesFact):
            if scope is None and _is_large_rerun(warehouse, fact):
                return stage_rerun(warehouse, fact, fact_df, self._loaded_at).marking(
                    watermarks
                )
            periods = set().union(*map(warehouse.periods, [fact.name, *fact.source]))
        prepared = stage_upsert(
            warehouse, table, fact_df, self._loaded_at, scope, periods, append_df
        )
        return prepared.marking(watermarks)

    def _basis(self, warehouse: Warehouse, table: str) -> Warehouse | None:
        """For an incremental load, return the snapshot the table was last built from, if any."""
        version = warehouse.mark(_source_snapshot_marker(table))
        is_usable = version and self._incremental and self._reads_own_vault
        return warehouse.snapshot(version) if is_usable else None

    def _marks(self, warehouse: Warehouse, table: str) -> Watermarks:
        version = warehouse.version if self._reads_own_vault else None
        return {
            _source_snapshot_marker(table): version,
            last_load_marker(table): self._loaded_at.isoformat(),
        }


def _source_snapshot_marker(table: str) -> str:
    return f"{STAGE}.{table}.built_from"


def _has_missing_dates(warehouse: Warehouse, calendar_df: DataFrame) -> bool:
    """Return whether the date dimension lacks a date in `calendar_df`, which must be contiguous."""
    min_key, max_key, day_count = calendar_df.selectExpr(
        "min(sk_date)", "max(sk_date)", "count(*)"
    ).first()
    return (
        warehouse.read(DIM_DATE.name)
        .filter(f"sk_date BETWEEN {min_key} AND {max_key}")
        .count()
        < day_count
    )


def _is_large_rerun(warehouse: Warehouse, fact: Fact) -> bool:
    """Return whether the fact is large and its satellites are unchanged since its last build."""
    version = warehouse.mark(_source_snapshot_marker(fact.name))
    if not version or not tables_unchanged(
        warehouse, warehouse.snapshot(version), fact.source
    ):
        return False
    return is_large_batch(warehouse.read(fact.name).count())


def _with_prerequisites(steps: Sequence[Step], tables: Collection[str]) -> list[Step]:
    required = set(tables)
    if unknown := required.difference(step.name for step in steps):
        raise PlanError(f"No step loads {', '.join(sorted(unknown))}")
    for step in reversed(steps):
        if step.name in required:
            required.update(step.needs)
    return [step for step in steps if step.name in required]


def _require_one_reading_per_minute(vault: Vault, facts: Sequence[Fact]) -> None:
    meter_key = ["asset_type", vault.asset_key]
    checks = [
        report_violations(
            find_minute_collisions(
                vault.series(fact.feed, fact.kinds), meter_key, fact.moment
            ),
            f"one reading per minute for {fact.name}",
        )
        for fact in facts
        if isinstance(fact, SeriesFact) and fact.by_minute
    ]
    enforce_constraints("The vault", checks)

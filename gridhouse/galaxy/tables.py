"""Write path for galaxy tables: upsert by key, validate, then publish.

Every stored row also has these audit columns:

* `first_loaded_at`: the time of the first load that produced the row;
* `last_change`: the change type from the latest load that wrote the row;
* `superseded_after`: null while the row is current, then the time of the last load to produce it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.functions.times import date_from_key
from gridhouse.galaxy.dimensions import LOOKUP_DIMENSIONS, STATES, LookupDimension
from gridhouse.galaxy.facts import ALL_FACTS, Fact, SeriesFact
from gridhouse.galaxy.generated import JUNK_DIMENSION, build_calendar, time_of_day
from gridhouse.operators import constraints
from gridhouse.operators.joins import get_affected_rows
from gridhouse.operators.merge import (
    select_new_rows,
    assign_surrogate_keys,
    compare_partition_checksums,
    count_changes,
    upsert,
)
from gridhouse.operators.relational import (
    count_keys_per_block,
    observe,
    union_by_name,
    with_columns,
)
from gridhouse.plans.steps import PreparedStep
from gridhouse.sources.assets import ALL_KINDS, AssetKind
from gridhouse.storage.manifest import StagedChange
from gridhouse.storage.warehouse import Warehouse

FACT_DAY = date_from_key("sk_date")
AUDIT_COLUMNS = ("first_loaded_at", "last_change", "superseded_after")


@dataclass(frozen=True)
class GalaxyTable:
    """Definition of a stored table whose rows are uniquely identified by `key`.

    `preserved` columns are maintained manually and never overwritten by loads. The `recency`
    columns prevent an older row from overwriting a newer one. `fact` is set for fact tables. Rows
    of a `timeless` table are not superseded when a load no longer produces them.
    """

    name: str
    key: Sequence[str]
    surrogate_key: str | None = None
    preserved: Sequence[str] = ()
    recency: Sequence[str] = ()
    fact: Fact | None = None
    timeless: bool = False

    @classmethod
    def of_list(cls, dimension: LookupDimension) -> GalaxyTable:
        """Return the table definition for a lookup dimension (states or types)."""
        return cls(dimension.name, ["hash_key"], dimension.surrogate_key)

    @classmethod
    def of_assets(cls, kind: AssetKind) -> GalaxyTable:
        """Return the table definition for the versioned dimension of an asset kind."""
        return cls(kind.dimension, ["hash_key", "start_date"], kind.surrogate_key)

    @classmethod
    def of_fact(cls, fact: Fact) -> GalaxyTable:
        """Return the table definition for a fact, which is partitioned by year and month."""
        return cls(fact.name, fact.grain, fact.row_key, recency=fact.recency, fact=fact)


DIM_DATE = GalaxyTable(
    "dim_date", ["sk_date"], preserved=["holiday_flag"], timeless=True
)
DIM_TIME_OF_DAY = GalaxyTable("dim_time_of_day", ["sk_time_of_day"])

GALAXY_TABLES = (
    DIM_DATE.name,
    DIM_TIME_OF_DAY.name,
    JUNK_DIMENSION,
    *(dimension.name for dimension in LOOKUP_DIMENSIONS),
    *(kind.dimension for kind in ALL_KINDS),
    *(fact.name for fact in ALL_FACTS),
)


def get_foreign_keys(fact: Fact) -> dict[str, str]:
    """Map each foreign key column of a fact table to the dimension it references."""
    foreign_keys = {"sk_date": DIM_DATE.name, STATES.surrogate_key: STATES.name}
    foreign_keys.update({kind.surrogate_key: kind.dimension for kind in fact.kinds})
    if fact.by_minute:
        foreign_keys["sk_time_of_day"] = DIM_TIME_OF_DAY.name
    if fact.types:
        foreign_keys[fact.types.surrogate_key] = fact.types.name
    if fact.flag:
        foreign_keys["sk_junk_flags"] = JUNK_DIMENSION
    return foreign_keys


def validate_fact(
    warehouse: Warehouse, fact: Fact, df: DataFrame, row_count: int | None = None
) -> None:
    """Raise `ConstraintError` unless rows have a unique grain, one asset each and valid keys."""
    foreign_keys = get_foreign_keys(fact)
    nullable_keys = [STATES.surrogate_key, *fact.asset_keys]
    conditions = {
        "exactly one asset": constraints.exactly_one_not_null(fact.asset_keys),
        "required keys": constraints.all_not_null(
            key for key in foreign_keys if key not in nullable_keys
        ),
    }
    dimension_dfs = {key: warehouse.read(dim) for key, dim in foreign_keys.items()}
    checks = [
        constraints.find_check_violations(df, conditions, fact.grain),
        constraints.find_foreign_key_violations(df, dimension_dfs, row_count),
    ]
    if _may_have_duplicates(fact, df):
        checks.append(constraints.find_duplicate_keys(df, fact.grain))
    constraints.enforce_constraints(fact.name, checks)


def _may_have_duplicates(fact: Fact, df: DataFrame) -> bool:
    """Return False only for a series fact with a unique grain. Avoids a row-level shuffle."""
    if not isinstance(fact, SeriesFact):
        return True
    time_key = fact.time_keys[-1]
    block_counts_df = count_keys_per_block(
        df, [name for name in fact.grain if name != time_key], time_key
    )
    return block_counts_df.filter("size > distinct_keys").count() > 0


def last_load_marker(table: str) -> str:
    """Return the name of the marker that stores a table's latest load time."""
    return f"galaxy.{table}.loaded_at"


@dataclass(frozen=True)
class UpsertScope:
    """A subset of a fact table: the rows `pick` selects from `periods` (all periods if None)."""

    periods: Collection[int] | None
    pick: Callable[[DataFrame], DataFrame]


def stage_upsert(
    warehouse: Warehouse,
    table: GalaxyTable,
    df: DataFrame,
    loaded_at: datetime,
    scope: UpsertScope | None = None,
    spanned: Collection[int] | None = None,
    append_df: DataFrame | None = None,
) -> PreparedStep:
    """Stage an upsert of a full build of a table, or of a `scope` within it. Existing rows missing
    from the build are marked as superseded.

    Without a scope the whole table is rewritten; with one, only changed rows are written. Fact rows
    must pass `validate_fact`. `spanned` lists the periods the build covers; see `Warehouse.gather`.
    Rows in `append_df` must have new keys, as they are inserted without matching existing rows.
    """
    target_df = warehouse.stored(table.name, scope.periods if scope else None)
    if scope and target_df is not None:
        target_df = scope.pick(target_df)
    merged_df = _merge(table, target_df, df, loaded_at, incidental=table.recency)
    if append_df is not None:
        merged_df = union_by_name(
            [merged_df, _merge(table, None, append_df, loaded_at)]
        )
    if scope:
        newly_superseded = "change = 'kept' AND superseded_after IS NULL"
        merged_df = merged_df.filter(
            f"change IN ('inserted', 'updated') OR {newly_superseded}"
        )
    if not table.timeless:
        merged_df = _mark_superseded(warehouse, table, merged_df, loaded_at)
    if scope and scope.periods and append_df is None:
        # Only a few merged rows may have changed, so the task count is no guide to output size.
        spanned = None
    return _stage_merged_rows(
        warehouse,
        table,
        merged_df,
        loaded_at,
        only_changes=bool(scope),
        spanned=spanned,
    )


def stage_rerun(
    warehouse: Warehouse, fact: SeriesFact, df: DataFrame, loaded_at: datetime
) -> PreparedStep:
    """Stage an upsert of a full build into a fact table that is expected to be mostly up to date.

    Every row is compared and counted, but only partitions that differ are joined and rewritten.
    """
    table = GalaxyTable.of_fact(fact)
    period_expr = warehouse.period_of(FACT_DAY)
    current_df = warehouse.read(fact.name).filter("superseded_after IS NULL")
    comparisons = compare_partition_checksums(
        current_df, df.drop(*fact.recency), period_expr
    ).collect()
    changed_periods = {row.part for row in comparisons if row.differs}

    target_df = warehouse.read(fact.name, changed_periods)
    source_df = df.filter(
        f"{period_expr} IN ({', '.join(map(str, changed_periods))})"
        if changed_periods
        else "false"
    )
    merged_df = _merge(table, target_df, source_df, loaded_at, incidental=table.recency)
    merged_df = _mark_superseded(warehouse, table, merged_df, loaded_at)
    step = _stage_merged_rows(
        warehouse,
        table,
        merged_df,
        loaded_at,
        only_changes=False,
        spanned=changed_periods,
        replaced=changed_periods,
    )

    counts = dict(step.changes[fact.name])
    unchanged_count = sum(row.size for row in comparisons if not row.differs)
    untouched_df = warehouse.read(
        fact.name, warehouse.periods(fact.name) - changed_periods
    )
    counts["unchanged"] += unchanged_count
    counts["kept"] += untouched_df.count() - unchanged_count
    return replace(
        step,
        changes={fact.name: counts},
        rows_processed=step.rows_processed + unchanged_count,
    )


def stage_fact_batch(
    warehouse: Warehouse, fact: Fact, batch_df: DataFrame, loaded_at: datetime
) -> PreparedStep:
    """Stage an upsert of a batch that already has the fact table's schema.

    Rows outside the batch are not shuffled, written or superseded. Any missing keys are added to
    the date and time-of-day dimensions in the same step.
    """
    table = GalaxyTable.of_fact(fact)
    period_counts = warehouse.periods_of(batch_df, FACT_DAY)
    target_df = warehouse.stored(fact.name, period_counts)
    affected_df = get_affected_rows(
        target_df, batch_df, table.key, period_counts.total()
    )
    merged_df = _merge(table, affected_df, batch_df, loaded_at).filter(
        "change IN ('inserted', 'updated')"
    )
    dimension_changes = _stage_missing_time_keys(
        warehouse, batch_df, period_counts.total(), loaded_at
    )
    step = _stage_merged_rows(
        warehouse.assuming(dimension_changes),
        table,
        merged_df,
        loaded_at,
        only_changes=True,
    )
    return PreparedStep.together([PreparedStep(dimension_changes), step])


def _stage_missing_time_keys(
    warehouse: Warehouse, df: DataFrame, row_count: int, loaded_at: datetime
) -> list[StagedChange]:
    dimension_dfs = (
        {}
        if DIM_TIME_OF_DAY.name in warehouse.tables
        else {DIM_TIME_OF_DAY.name: time_of_day(warehouse.spark)}
    )
    existing_dates_df = get_affected_rows(
        warehouse.stored(DIM_DATE.name), df, DIM_DATE.key, row_count
    )
    new_dates_df = select_new_rows(
        existing_dates_df, df.select("sk_date"), DIM_DATE.key, "sk_date"
    )
    new_dates_df = new_dates_df.selectExpr(f"{FACT_DAY} AS day")
    if existing_dates_df is None or not new_dates_df.isEmpty():
        dimension_dfs[DIM_DATE.name] = build_calendar(new_dates_df)
    return [
        staged
        for table in (DIM_DATE, DIM_TIME_OF_DAY)
        if table.name in dimension_dfs
        for staged in stage_upsert(
            warehouse, table, dimension_dfs[table.name], loaded_at
        ).staged
    ]


def _merge(
    table: GalaxyTable,
    target_df: DataFrame | None,
    df: DataFrame,
    loaded_at: datetime,
    incidental: Sequence[str] = (),
) -> DataFrame:
    """Upsert `df` into `target_df` and set audit columns. New rows have a null surrogate key.

    Fact rows also get `stored_date`, the date key they are currently stored under.
    """
    surrogate_key_cols = [table.surrogate_key] if table.surrogate_key else []
    stored_date_cols = {"stored_date": "sk_date"} if table.fact else {}
    source_df = with_columns(df, **stored_date_cols).selectExpr(
        *(f"bigint(NULL) AS {name}" for name in surrogate_key_cols),
        "*",
        f"{literal(loaded_at)} AS first_loaded_at",
        "string(NULL) AS last_change",
        "CAST(NULL AS TIMESTAMP_NTZ) AS superseded_after",
    )
    merged_df = upsert(
        None if target_df is None else with_columns(target_df, **stored_date_cols),
        source_df,
        table.key,
        preserved=[
            *surrogate_key_cols,
            *table.preserved,
            *stored_date_cols,
            "first_loaded_at",
        ],
        uncompared=["last_change"],
        recency=table.recency,
        incidental=incidental,
    )
    return with_columns(merged_df, last_change="change")


def _mark_superseded(
    warehouse: Warehouse, table: GalaxyTable, merged_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Mark existing rows missing from the build as superseded, and all others as current."""
    previous_loaded_at = (
        warehouse.mark(last_load_marker(table.name)) or loaded_at.isoformat()
    )
    superseded_expr = f"coalesce(superseded_after, {literal(datetime.fromisoformat(previous_loaded_at))})"
    return with_columns(
        merged_df, superseded_after=f"if(change = 'kept', {superseded_expr}, NULL)"
    )


def _stage_merged_rows(
    warehouse: Warehouse,
    table: GalaxyTable,
    merged_df: DataFrame,
    loaded_at: datetime,
    *,
    only_changes: bool,
    spanned: Collection[int] | None = None,
    replaced: Collection[int] | None = None,
) -> PreparedStep:
    """Count changes, assign surrogate keys, then stage and validate the merged rows.

    The rows are written as a change set, a full table, or an overwrite of the `replaced` periods.
    """
    fact = table.fact
    layout = {"dated_by": FACT_DAY, "order": fact.order} if fact else {"dated_by": None}
    if only_changes:
        merged_df = _split_date_changes(merged_df)
    partitioned_df = warehouse.gather(
        merged_df.drop("stored_date"), layout["dated_by"], spanned
    )
    merged_df, change_observation = count_changes(partitioned_df)

    max_key_marker = f"galaxy.{table.name}.highest_key"
    max_key = warehouse.mark(max_key_marker) or 0
    if table.surrogate_key:
        merged_df = assign_surrogate_keys(merged_df, table.surrogate_key, max_key)
        merged_df, key_observation = observe(
            merged_df, highest=f"max({table.surrogate_key})"
        )

    if only_changes:
        staged = warehouse.stage_changes(
            table.name, merged_df, table.key, gathered=True, **layout
        )
    else:
        output_df = merged_df.drop("change")
        staged = warehouse.stage(
            table.name, output_df, periods=replaced, gathered=True, **layout
        )
    counts = change_observation.get
    if fact and staged.added:
        row_count = sum(counts.values()) if only_changes else None
        validate_fact(warehouse, fact, warehouse.preview(staged), row_count)

    markers = {last_load_marker(table.name): loaded_at.isoformat()}
    if table.surrogate_key:
        markers[max_key_marker] = max(max_key, key_observation.get["highest"] or 0)
    upserted_count = counts["inserted"] + counts["updated"] + counts["unchanged"]
    return PreparedStep([staged], {table.name: counts}, upserted_count, markers)


def _split_date_changes(changes_df: DataFrame) -> DataFrame:
    """Split each update that changes a fact row's date into a delete and an insert."""
    operations_expr = """if(sk_date = stored_date, array(struct(sk_date, change)), array(
        struct(stored_date AS sk_date, 'deleted' AS change), struct(sk_date, 'inserted' AS change)
    ))"""
    exploded_df = changes_df.selectExpr("*", f"explode({operations_expr}) AS move")
    return with_columns(exploded_df, sk_date="move.sk_date", change="move.change").drop(
        "move"
    )

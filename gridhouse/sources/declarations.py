"""Dataclasses for declaring source table schemas and validation rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from gridhouse.functions.literals import is_in


@dataclass(frozen=True)
class Rule:
    """A column validation rule. Null values pass because `broken_if` evaluates to null."""

    column: str
    name: str
    broken_if: str


@dataclass(frozen=True)
class Field:
    """A source column. `bounds` is a SQL predicate suffix, such as '> 0' or 'BETWEEN 0 AND 1'."""

    name: str
    type: str = "string"
    nullable: bool = False
    length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: str | None = None

    def rules(self) -> Iterator[Rule]:
        """Yield the validation rules derived from this field's constraints."""
        if self.length is not None:
            yield Rule(self.name, "length", f"length({self.name}) > {self.length}")
        if self.allowed:
            yield Rule(self.name, "list", f"NOT {is_in(self.name, self.allowed)}")
        if self.bounds:
            yield Rule(self.name, "range", f"NOT ({self.name} {self.bounds})")


@dataclass(frozen=True)
class SourceTable:
    """A table in the operational database.

    `key` uniquely identifies a record. `row_id` is a technical ID that may change when a record is
    redelivered. `row_rules` are multi-column validation rules. Landed files have an additional
    `extracted_at` column, unless the table is a `snapshot` (a plain copy without history).
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    row_id: str | None = None
    row_rules: tuple[Rule, ...] = ()
    snapshot: bool = False

    @property
    def columns(self) -> list[str]:
        """The source column names."""
        return [field.name for field in self.fields]

    @property
    def landed_types(self) -> dict[str, str]:
        """A mapping of column name to data type for the table's landed files."""
        types = {field.name: field.type for field in self.fields}
        return types if self.snapshot else {**types, "extracted_at": "timestamp_ntz"}

    @property
    def landed_schema(self) -> str:
        """The schema of the table's landed files, as a DDL string."""
        return ", ".join(f"{name} {type_}" for name, type_ in self.landed_types.items())

    @property
    def rules(self) -> list[Rule]:
        """All column-level and row-level validation rules for the table."""
        return [
            *(rule for field in self.fields for rule in field.rules()),
            *self.row_rules,
        ]


@dataclass(frozen=True)
class Entity:
    """A referenced entity: the rows of `table` matching `where`, with an ID and a business key."""

    table: SourceTable
    id_column: str
    code_column: str
    where: str = "true"


@dataclass(frozen=True)
class ForeignKey:
    """A column in `child` that references the ID column of `parent`."""

    child: SourceTable
    column: str
    parent: Entity

    @property
    def name(self) -> str:
        """The qualified column name, formatted as `table.column`."""
        return f"{self.child.name}.{self.column}"

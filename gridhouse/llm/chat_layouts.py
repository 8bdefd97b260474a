"""Normalize chat records with different layouts into canonical turns.

Each record is a JSON string. Its schema fingerprint is a hash of its nested field paths, such as
`messages[].role`, and selects the layout that maps it to turns. Only paths referenced by a layout
are hashed, so ids, other metadata and field order have no effect. Null fields are treated as
missing. Normalization runs entirely in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.joins import semi_join_keys, anti_join_keys
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import materialize_and_count

TURNS_TYPE = "array<struct<role: string, text: string>>"
MAX_PATH_DEPTH = 5
# Maximum number of turns collected into one array when conversations are split into chunks.
TURNS_PER_CHUNK = 1000


def _extract_value(node: str, path: str, data_type: str = "string") -> str:
    return f"try_variant_get({node}, {literal('$.' + path)}, '{data_type}')"


def _extract_text(node: str, path: str) -> str:
    """Return SQL for the text at `path`, concatenating the elements of any array along the path."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return _extract_value(node, path)
    parts = f"transform({_extract_value(node, array_path, 'array<variant>')}, part -> {_extract_text('part', element_path)})"
    return f"coalesce(array_join({parts}, ''), {_extract_value(node, array_path)})"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is `fields` joined by blank lines.

    The turn is omitted if the record has none of the fields.
    """

    role: str
    fields: tuple[str, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this turn reads."""
        return self.fields

    def sql(self) -> str:
        """Return SQL that builds the array of turns from the variant column `root`."""
        texts = f"array_compact(array({', '.join(_extract_text('root', path) for path in self.fields)}))"
        text = rf"concat_ws('\n\n', array_remove({texts}, ''))"
        turn = f"struct({literal(self.role)} AS role, {text} AS text)"
        return f"IF(size({texts}) > 0, array({turn}), array())"


@dataclass(frozen=True)
class TurnList:
    """One turn per array element. `roles` maps role aliases; unmapped roles are left unchanged."""

    elements: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this turn list reads."""
        return (
            self.elements,
            f"{self.elements}[].{self.role}",
            f"{self.elements}[].{self.text}",
        )

    def sql(self) -> str:
        """Return SQL that builds the array of turns from the variant column `root`."""
        role = f"nvl({_extract_text('element', self.role)}, '')"
        if self.roles:
            cases = (
                f"WHEN {literal(old)} THEN {literal(new)}"
                for old, new in self.roles.items()
            )
            role = f"CASE {role} {' '.join(cases)} ELSE {role} END"
        turn = f"struct({role} AS role, nvl({_extract_text('element', self.text)}, '') AS text)"
        return f"transform({_extract_value('root', self.elements, 'array<variant>')}, element -> {turn})"


@dataclass(frozen=True)
class Layout:
    """A record layout: all `required` paths must be present; other paths in `parts` are optional."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Turn | TurnList, ...]

    @property
    def paths(self) -> frozenset[str]:
        """All field paths this layout references."""
        return frozenset(self.required).union(*(part.paths for part in self.parts))

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        optional_paths = sorted(self.paths - set(self.required))
        for count in range(len(optional_paths) + 1):
            for subset in combinations(optional_paths, count):
                yield frozenset((*self.required, *subset))


_SYSTEM = Turn("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    parts = (_SYSTEM, Turn("user", prompt_fields), Turn("assistant", (response_field,)))
    return Layout(name, (prompt_fields[0], response_field), parts)


LAYOUTS = (
    Layout(
        "messages", ("messages",), (_SYSTEM, TurnList("messages", "role", "content"))
    ),
    Layout(
        "message_parts",
        ("messages", "messages[].content", "messages[].content[].text"),
        (_SYSTEM, TurnList("messages", "role", "content[].text")),
    ),
    Layout(
        "speakers",
        ("conversations",),
        (_SYSTEM, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Map rows of `conv_id` and `record` to `conv_id`, `paths`, `fingerprint`, `layout`, `turns`.

    Returns one row per input row, regardless of id; other columns are ignored. `layout` and `turns`
    are null if the record is null, is invalid JSON or matches no layout. `turns` is also null if a
    field that should be an array has another type. Missing roles and texts become empty strings.
    If several layouts match, the first is used.
    """
    known_paths = _array_literal(
        frozenset().union(*(layout.paths for layout in layouts))
    )
    names_by_shape = {
        shape: layout.name for layout in reversed(layouts) for shape in layout.shapes()
    }
    map_entries = ", ".join(
        f"xxhash64({_array_literal(s)}), {literal(name)}"
        for s, name in names_by_shape.items()
    )
    when_clauses = " ".join(
        f"WHEN {literal(layout.name)} THEN concat({', '.join(p.sql() for p in layout.parts)})"
        for layout in layouts
    )
    return (
        records_df.selectExpr("conv_id", "try_parse_json(record) AS root")
        .selectExpr("*", f"{_field_paths('root')} AS paths")
        .selectExpr(
            "*", f"xxhash64(array_intersect({known_paths}, paths)) AS fingerprint"
        )
        .selectExpr("*", f"try_element_at(map({map_entries}), fingerprint) AS layout")
        .selectExpr(
            "*", f"CAST(CASE layout {when_clauses} END AS {TURNS_TYPE}) AS turns"
        )
        .drop("root")
    )


def count_unmapped_schemas(normalized_df: DataFrame) -> DataFrame:
    """Count records with null `turns` by `paths`, to show which layouts to add next."""
    unmapped_df = normalized_df.filter("turns IS NULL")
    return aggregate(unmapped_df, ["paths"], records="count(*)", example="min(conv_id)")


def turns_from_rows(df: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Collect rows of `conv_id`, `turn`, `role` and `text` into a `turns` array per conversation.

    Rows are not deduplicated. Null roles and texts become empty strings. Null turn numbers sort
    last, and ties are broken by role and text. If a conversation may be too long for one array,
    set `part_turns` to split at every multiple of that turn number; `conv_id` then becomes a
    struct of `id` and `part`.
    """
    turn_struct = (
        "struct(turn IS NULL, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    )
    sorted_turns = f"sort_array(collect_list({turn_struct}))"
    turns_expr = (
        f"transform({sorted_turns}, row -> struct(row.role AS role, row.text AS text))"
    )
    group_key = (
        f"struct(conv_id AS id, floor(turn / {part_turns}) AS part)"
        if part_turns
        else "conv_id"
    )
    keyed_df = df.selectExpr(f"{group_key} AS conv_id", "turn", "role", "text")
    return aggregate(keyed_df, ["conv_id"], turns=turns_expr)


def split_by_length(
    df: DataFrame, most_turns: int = TURNS_PER_CHUNK
) -> tuple[DataFrame, DataFrame]:
    """Split turn rows into conversations with at most `most_turns` turns and longer conversations.

    `turns_from_rows` can collect the first group whole; only the second needs chunking. Counting
    uses ids only, so no text is shuffled as long as few conversations are long. Rows with a null
    `conv_id` form one conversation. Only `conv_id`, `turn`, `role` and `text` are returned.
    """
    keyed_df = df.selectExpr(
        "conv_id", "turn", "role", "text", "xxhash64(conv_id) AS id_hash"
    )
    oversized_df = aggregate(keyed_df, ["id_hash"], turns="count(*)").filter(
        f"turns > {most_turns}"
    )
    oversized_ids_df, id_count = materialize_and_count(
        oversized_df.drop("turns"), "long-conversations"
    )
    return (
        anti_join_keys(keyed_df, oversized_ids_df, id_count).drop("id_hash"),
        semi_join_keys(keyed_df, oversized_ids_df, id_count).drop("id_hash"),
    )


def _array_literal(paths: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, sorted(paths)))})"


def _field_paths(root: str) -> str:
    """Return SQL for the sorted paths of a variant's non-null values, up to `MAX_PATH_DEPTH`."""
    object_fields = (
        "transform(map_entries(try_cast(node.value AS map<string, variant>)), entry ->"
        " struct(concat_ws('.', node.path, entry.key) AS path, entry.value AS value))"
    )
    array_elements = (
        "transform(try_cast(node.value AS array<variant>), element ->"
        " struct(concat_ws('', node.path, '[]') AS path, element AS value))"
    )
    children = f"flatten(transform(walk.nodes, node -> coalesce({object_fields}, {array_elements}, array())))"
    non_null_children = f"filter({children}, node -> isnotnull(node.value) AND !is_variant_null(node.value))"
    initial_state = (
        f"CAST(struct(array(struct(NULL, {root})), array()) AS"
        " struct<nodes: array<struct<path: string, value: variant>>, paths: array<string>>)"
    )
    paths = "array_union(walk.paths, walk.nodes.path)"
    return (
        f"aggregate(sequence(1, {MAX_PATH_DEPTH}), {initial_state},"
        f" (walk, depth) -> struct({non_null_children} AS nodes, {paths} AS paths),"
        f" walk -> sort_array(array_compact({paths})))"
    )

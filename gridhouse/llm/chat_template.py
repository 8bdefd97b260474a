"""Render canonical turns as a single training text with a loss mask, and parse them back.

Message content must never be mistaken for template delimiters. Control tokens inside a role or text
are escaped by inserting a backslash after their first character, and backslashes are doubled to
make the escaping reversible. Everything runs in the JVM, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal, is_in
from gridhouse.llm.documents import let


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text, `closing`.

    `reserved` lists additional strings that tokenizers commonly treat as control tokens.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, which never appear in escaped text."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text_expr: str) -> str:
        """Return SQL that escapes control tokens and backslashes in `text_expr`."""
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        pattern = "|".join([r"\\", *token_patterns])
        replacement = r"$0\\"
        return (
            f"regexp_replace({text_expr}, {literal(pattern)}, {literal(replacement)})"
        )

    def unescape(self, text_expr: str) -> str:
        """Return SQL that reverses `escape`."""
        pattern = r"(?s)\\(.)"
        return f"regexp_replace({text_expr}, {literal(pattern)}, '$1')"


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    chats_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Map rows of `conv_id` and `turns` to `conv_id`, `formatted` and `loss_spans`.

    The text of each turn whose role is in `loss_roles` gets one span, with `start` and exclusive
    `end` as zero-based code point offsets. Returns one row per input row; other columns are
    ignored. Null `turns`, roles and texts are rendered as empty strings.
    """
    role, text = (template.escape(f"nvl(turn.{name}, '')") for name in ("role", "text"))
    header = (
        f"concat({literal(template.opening)}, {role}, {literal(template.separator)})"
    )
    turn_struct = f"struct({header} AS head, {text} AS text, {is_in('turn.role', loss_roles)} AS learned)"
    closing_len = len(template.closing)
    turn_lengths = f"transform(pieces, piece -> length(piece.head) + length(piece.text) + {closing_len})"
    span = f"struct(stop - {closing_len} - length(piece.text) AS start, stop - {closing_len} AS end)"
    end_offsets = _prefix_sums(turn_lengths)
    spans = f"zip_with(pieces, {end_offsets}, (piece, stop) -> IF(piece.learned, {span}, NULL))"
    rendered_turn = f"concat(piece.head, piece.text, {literal(template.closing)})"
    return (
        chats_df.select("conv_id", "turns")
        .selectExpr(
            "conv_id",
            f"transform(nvl(turns, array()), turn -> {turn_struct}) AS pieces",
        )
        .selectExpr(
            "conv_id",
            f"concat_ws('', transform(pieces, piece -> {rendered_turn})) AS formatted",
            f"array_compact({spans}) AS loss_spans",
        )
    )


def parse_formatted_chats(
    chats_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted chats into `conv_id`, `formatted`, `turns` and the unescaped `loss_text`."""
    opening, separator, closing = map(re.escape, template.controls[:3])
    turn_pattern = literal(f"(?s){opening}(.*?){separator}(.*?){closing}")
    roles, texts = (
        f"regexp_extract_all(formatted, {turn_pattern}, {group})" for group in (1, 2)
    )
    turn_struct = f"struct({template.unescape('role')} AS role, {template.unescape('text')} AS text)"
    # A fixed-width encoding lets each span be sliced without scanning from the start. Decode one
    # extra leading character so that a byte order mark at the start of a text is preserved.
    span_bytes = "substring(wide, 4 * span.start - 3, 4 * (span.end - span.start + 1))"
    span_text = template.unescape(f"substring(decode({span_bytes}, 'UTF-32'), 2)")
    loss_text = f"concat_ws('', transform(loss_spans, span -> {span_text}))"
    return chats_df.select("conv_id", "formatted", "loss_spans").selectExpr(
        "conv_id",
        "formatted",
        f"zip_with({roles}, {texts}, (role, text) -> {turn_struct}) AS turns",
        let("wide", "encode(formatted, 'UTF-32')", loss_text) + " AS loss_text",
    )


def _prefix_sums(array_expr: str) -> str:
    """Return SQL for an array's prefix sums, using a doubling scan to avoid quadratic appends."""
    shifted_sum = "nvl(get(sums, place - shiftleft(1, step)), 0)"
    scan_expr = (
        "aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers,"
        f" (sums, step) -> transform(sums, (total, place) -> total + {shifted_sum}))"
    )
    return let("numbers", array_expr, scan_expr)

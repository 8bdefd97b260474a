"""PII detection using regex rules and bootstrapped context patterns.

Rules match email addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
Any other identifier-like string is a candidate. The words around a mention form its context
patterns, such as "call me _", and patterns and distinct values form a corpus-wide bipartite graph.
Each iteration scores a pattern by the confidence of the values it co-occurs with, then adds the
values of reliable patterns to the trusted set. Every occurrence of a trusted value is reported.

Edges are deduplicated, so duplicate documents add no evidence. The graph stores only hashes of
values. See `documents` for document edge cases.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridhouse.llm.batches import Columns, map_texts
from gridhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    TEXT,
    let,
    join_findings,
    restore_documents,
)
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import (
    intermediates,
    materialize,
    materialize_and_count,
)

LEARNED_KIND = "identifier"
MASK_CHAR = "*"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, confidence: double>>"
_MENTIONS_TYPE = (
    "array<struct<start: int, end: int, value: bigint, by_rule: boolean, seed: boolean,"
    " patterns: array<string>>>"
)
_CONTEXT_CHARS = 48
_DIGIT_OR_AT = re.compile("[0-9@]")
_NOT_DIGIT = re.compile("[^0-9]")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
# Words joined by inner punctuation, or groups of digits joined by a space or parentheses.
_TOKEN = re.compile(r"[+(]?\w++(?:(?:[-./@+]|(?<=[0-9])\)?[ -]?\(?(?=[0-9]))\w++)*+")


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15


# Regex and match validator for each PII kind. The first two regexes are written to scan a long run
# of matching characters once, rather than rescanning it from every position.
RULES: dict[str, tuple[re.Pattern[str], Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and pattern acceptance thresholds for bootstrapping.

    A pattern is accepted once it has `min_support` trusted values and reaches `min_confidence`.
    Its confidence is the mean confidence of its values, smoothed with one extra zero-confidence
    value to penalize rare patterns. A value inherits the confidence of its best pattern in the
    iteration that first extracts it.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6


def detect_pii(
    docs: DataFrame,
    known_values: Collection[str] = (),
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's `doc_id` and PII `spans` (`kind`, `start`, `end`, `confidence`).

    Offsets are zero-based code points and `end` is exclusive. Spans are sorted by start, then by
    kind in `RULES` order. Spans from different rules may overlap; learned spans (`LEARNED_KIND`)
    never do. `known_values` is a short list of additional seeds in any format, such as customer
    numbers or usernames. Other values are learned only if they have at least six characters,
    including an inner "@" or at least four digits.
    """
    return _detect_spans(docs, known_values, config).select("doc_id", "spans")


def redact_pii(
    docs: DataFrame,
    known_values: Collection[str] = (),
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all documents with each PII character replaced by `MASK_CHAR`, preserving offsets."""
    pii_positions = (
        "flatten(transform(first(spans), span -> sequence(span.start, span.end - 1)))"
    )
    findings = aggregate(
        _detect_spans(docs, known_values, config).filter("size(spans) > 0"),
        DOC_KEY,
        hidden=pii_positions,
    )
    unmasked_positions = "array_except(sequence(0, size(characters) - 1), hidden)"
    indexed_chars = (
        f"concat(transform({unmasked_positions}, place -> struct(place, characters[place] AS sign)),"
        f" transform(array_distinct(hidden), place -> struct(place, '{MASK_CHAR}' AS sign)))"
    )
    masked_text = let(
        "characters",
        "split(make_valid_utf8(document.text), '')",
        f"concat_ws('', sort_array({indexed_chars}).sign)",
    )
    return restore_documents(
        join_findings(docs, findings),
        f"IF(hidden IS NULL, document.text, {masked_text})",
    )


def _detect_spans(
    docs: DataFrame, known_values: Collection[str], config: BootstrapConfig
) -> DataFrame:
    seed_hashes = frozenset(map(_hash_value, known_values))
    known_pattern = _compile_values_pattern(known_values)

    def scan_batch(texts: pa.Array) -> Columns:
        spans, mentions = zip(
            *(_scan(text, seed_hashes, known_pattern) for text in texts.to_pylist())
        )
        return {"spans": spans, "mentions": mentions}

    texts = docs.selectExpr("doc_id", *DOC_KEY_EXPRS, f"{TEXT} AS text")
    kinds = f"array({', '.join(map(repr, RULES))})"
    sort_key = f"struct(span.start, array_position({kinds}, span.kind), span AS span)"
    merged_spans = f"sort_array(transform(concat(spans, nvl(learned, array())), span -> {sort_key})).span"
    with intermediates(docs.sparkSession) as materialize_result:
        scanned = map_texts(
            texts, scan_batch, f"spans {_SPANS_TYPE}, mentions {_MENTIONS_TYPE}"
        )
        scanned = materialize(scanned, "mentions")
        mentions = scanned.selectExpr(*DOC_KEY, "inline(mentions)")
        learned_spans = aggregate(
            splittable_join(
                mentions.filter("NOT by_rule"),
                _bootstrap_confidence(mentions, config),
                ["value"],
            ),
            DOC_KEY,
            learned=f"collect_set(struct('{LEARNED_KIND}' AS kind, start, end, confidence))",
        )
        findings = splittable_join(scanned, learned_spans, DOC_KEY, "left")
        return materialize_result(
            findings.selectExpr("doc_id", *DOC_KEY, f"{merged_spans} AS spans"),
            "personal-data",
        )


def _bootstrap_confidence(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Expand the seed set iteratively and return each trusted `value` with its `confidence`."""
    edges = mentions.selectExpr("explode(patterns) AS pattern", "value").distinct()
    edges = materialize(edges, "edges")
    seeds = mentions.filter("seed").selectExpr("value", "1D AS confidence").distinct()
    trusted_values = materialize(seeds, "seeds")
    for _ in range(config.iterations):
        patterns = aggregate(
            splittable_join(edges, trusted_values, ["value"], "left"),
            ["pattern"],
            support="count(confidence)",
            reliability="sum(CAST(confidence AS decimal(10,9))) / double(count(*) + 1)",
        ).filter(
            f"support >= {config.min_support} AND reliability >= {config.min_confidence}"
        )
        extracted = aggregate(
            splittable_join(edges, patterns, ["pattern"]),
            ["value"],
            confidence="max(reliability)",
        )
        new_values, new_count = materialize_and_count(
            extracted.join(trusted_values, "value", "left_anti"), "values"
        )
        if not new_count:
            break
        trusted_values = trusted_values.unionByName(new_values)
    return trusted_values


def _compile_values_pattern(values: Collection[str]) -> re.Pattern[str] | None:
    """Compile a case-insensitive, whole-word regex for the non-blank values, if there are any."""
    alternatives = "|".join(
        map(re.escape, sorted(filter(str.strip, values), key=len, reverse=True))
    )
    return (
        re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE)
        if alternatives
        else None
    )


def _scan(
    text: str, seed_hashes: Collection[int], known_pattern: re.Pattern[str] | None
) -> tuple[list[tuple], list[tuple]]:
    """Return the rule-matched spans and all mentions in a text.

    When a known value overlaps a candidate, only the longer one becomes a mention.
    """
    known_spans = (
        [match.span() for match in known_pattern.finditer(text)]
        if known_pattern
        else []
    )
    if not known_spans and not _DIGIT_OR_AT.search(text):
        return [], []
    rule_spans = [
        (kind, *match.span(), 1.0)
        for kind, (pattern, is_valid) in RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    coverage_mask = bytearray(len(text))
    mention_spans = []
    for _, start, end, _ in rule_spans:
        coverage_mask[start:end] = b"\1" * (end - start)
        mention_spans.append((start, end, True))
    for start, end in sorted(
        [*known_spans, *_find_candidates(text)], key=lambda span: span[0] - span[1]
    ):
        if coverage_mask.find(1, start, end) < 0:
            coverage_mask[start:end] = b"\1" * (end - start)
            mention_spans.append((start, end, False))
    mentions = []
    for start, end, by_rule in mention_spans:
        value_hash = _hash_value(text[start:end])
        is_seed = by_rule or value_hash in seed_hashes
        mentions.append(
            (
                start,
                end,
                value_hash,
                by_rule,
                is_seed,
                _extract_context_patterns(text, start, end),
            )
        )
    return rule_spans, mentions


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of identifier-like tokens: 6+ characters, including an "@" or 4+ digits."""
    for match in _TOKEN.finditer(text):
        token = match[0]
        if len(token) >= 6 and not token.isalpha():
            if "@" in token or len(_NOT_DIGIT.sub("", token)) >= 4:
                yield match.span()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return same-line context patterns: one or two words before, two after, and one each side."""
    before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    left = _CONTEXT_WORD.findall(before.lower())
    right = _CONTEXT_WORD.findall(after.lower())
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if len(left) >= n_left and len(right) >= n_right
    ]


def _hash_value(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.lower().encode()) >> 1

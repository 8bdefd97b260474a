"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-gram hashes are broadcast to prefilter each document's sliding windows
map-side, so only the few candidate matches are shuffled. Candidates are then verified by exact
n-gram comparison. Everything runs in the JVM.

Benchmark items often share a template. To limit join fan-out, windows are joined to deduplicated
n-grams, and item IDs are resolved per document rather than per window.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item
shorter than the window yields a single n-gram; an item with null text or no words yields none. An
item with a null `item_id` still matches but is omitted from `item_ids`. Duplicate items do not
affect the result. See the `documents` module for how null and duplicate documents are handled.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.literals import literal
from gridhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    TEXT,
    ascii_lower,
    join_findings,
    restore_documents,
    exclude_documents,
    drop_positions,
)
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.relational import aggregate, observe
from gridhouse.operators.scratch import materialize

WINDOW_WORDS = 10
# Maximum number of 64-bit values to broadcast. Larger hash sets use a Bloom filter of this size.
BROADCAST_HASHES = 1 << 22

# All non-alphanumeric ASCII characters. Java matches an explicit list faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
_WORDS = f"regexp_extract_all({ascii_lower('text')}, {literal(_WORD)}, 0) AS words"
_WINDOW_STARTS = "explode(sequence(0, greatest(size(words) - width, 0))) AS start"
_WINDOW = "slice(words, start + 1, width)"


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, and sorted `hit_words` (0-based) and `item_ids` per document."""
    word_counts = docs.selectExpr(
        "doc_id",
        *DOC_KEY_EXPRS,
        f"bigint(regexp_count({TEXT}, {literal(_WORD)})) AS n_words",
    )
    matches = (
        _find_ngram_matches(docs, benchmark, window)
        .selectExpr(*DOC_KEY, "hit_words", "posexplode(item_sets) AS (place, item_set)")
        .selectExpr(*DOC_KEY, "item_set", "IF(place = 0, hit_words, NULL) AS hit_words")
    )
    item_sets = (
        _build_ngram_index(benchmark, window).select("item_set", "item_ids").distinct()
    )
    overlaps = aggregate(
        splittable_join(matches, item_sets, ["item_set"]),
        DOC_KEY,
        hit_words="any_value(hit_words, true)",
        item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))",
    )
    return splittable_join(word_counts, overlaps, DOC_KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "nvl(hit_words, array()) AS hit_words",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram."""
    return exclude_documents(docs, _find_ngram_matches(docs, benchmark, window))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with matched words and their trailing separators removed."""
    prefix_expr = f"regexp_extract(document.text, {literal('^' + _GAP)}, 0)"
    tokens_expr = f"regexp_extract_all(document.text, {literal(_WORD + _GAP)}, 0)"
    cleaned_expr = (
        f"concat_ws('', {prefix_expr}, {drop_positions(tokens_expr, 'hit_words')})"
    )
    joined_docs = join_findings(docs, _find_ngram_matches(docs, benchmark, window))
    return restore_documents(
        joined_docs, f"IF(hit_words IS NULL, document.text, {cleaned_expr})"
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return `hit_words` and `item_sets` for each matching document, keyed by `DOC_KEY`."""
    ngrams = _build_ngram_index(benchmark, window).drop("item_ids")
    ngrams, stats = observe(ngrams, size="count(*)", widths="collect_set(width)")
    ngrams = materialize(ngrams, "benchmark")
    windows = _find_candidate_windows(
        docs, ngrams, stats.get["size"], stats.get["widths"] or [window]
    )
    candidates = windows.selectExpr(
        *DOC_KEY, "start", f"concat_ws(' ', {_WINDOW}) AS gram"
    )
    positions_expr = "flatten(collect_set(sequence(start, start + width - 1)))"
    return aggregate(
        splittable_join(candidates, ngrams, ["gram"]),
        DOC_KEY,
        hit_words=f"sort_array(array_distinct({positions_expr}))",
        item_sets="collect_set(item_set)",
    )


def _find_candidate_windows(
    docs: DataFrame, ngrams: DataFrame, size: int, widths: Collection[int]
) -> DataFrame:
    """Return the windows (`words`, `start`, `width`) that may match one of the `size` n-grams.

    Short items vary in width. Their prefixes, truncated to the minimum width, are checked first,
    so each position costs two lookups rather than one per width.
    """
    *short_widths, max_width = sorted(widths)
    windows = (
        docs.filter("text IS NOT NULL")
        .selectExpr(*DOC_KEY_EXPRS, _WORDS)
        .selectExpr(
            "*", f"explode({_array_literal([*short_widths[:1], max_width])}) AS width"
        )
        .selectExpr("*", _WINDOW_STARTS)
    )
    if len(short_widths) > 1:
        prefix_expr = f"slice(split(gram, ' '), 1, IF(width = {max_width}, width, {short_widths[0]}))"
        candidates = _prefilter_windows(
            windows, ngrams.selectExpr(f"xxhash64({prefix_expr}) AS gram_hash"), size
        )
        widths_expr = (
            f"IF(width = {max_width}, array(width), {_array_literal(short_widths)})"
        )
        windows = candidates.selectExpr(
            "* EXCEPT (width)", f"explode({widths_expr}) AS width"
        )
    return _prefilter_windows(windows, ngrams.select("gram_hash"), size)


def _prefilter_windows(windows: DataFrame, hashes: DataFrame, size: int) -> DataFrame:
    """Keep windows whose hash may be among the `size` values of `gram_hash`.

    Uses a broadcast semi join to avoid shuffling the windows.
    """
    join_condition = f"xxhash64({_WINDOW}) = gram_hash"
    if size > BROADCAST_HASHES:
        hashes, join_condition = _build_bloom_filter(hashes, f"xxhash64({_WINDOW})")
    return windows.join(F.broadcast(hashes), F.expr(join_condition), "left_semi")


def _array_literal(widths: Collection[int]) -> str:
    return f"array({', '.join(map(str, widths))})"


def _build_bloom_filter(hashes: DataFrame, probe_expr: str) -> tuple[DataFrame, str]:
    """Return a blocked Bloom filter and a SQL predicate that tests `probe_expr` for membership.

    Each hash sets up to four bits in a single 64-bit word.
    """

    def slot_expr(hash_expr: str) -> str:
        return f"shiftrightunsigned({hash_expr}, 24) % {BROADCAST_HASHES}"

    def mask_expr(hash_expr: str) -> str:
        positions = (
            f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12, 18)
        )
        return " | ".join(f"shiftleft(1L, {position})" for position in positions)

    masks = aggregate(
        hashes,
        [f"{slot_expr('gram_hash')} AS slot"],
        mask=f"bit_or({mask_expr('gram_hash')})",
    )
    return (
        masks,
        f"slot = {slot_expr(probe_expr)} AND mask = (mask | {mask_expr(probe_expr)})",
    )


def _build_ngram_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Build an inverted index from each n-gram to its `item_ids` and their digest, `item_set`."""
    items = benchmark.filter("text IS NOT NULL").selectExpr("item_id", _WORDS)
    nonempty_items = items.selectExpr(
        "*", f"least(size(words), {window}) AS width"
    ).filter("width > 0")
    ngrams = nonempty_items.selectExpr("*", _WINDOW_STARTS).selectExpr(
        "item_id",
        "width",
        f"concat_ws(' ', {_WINDOW}) AS gram",
        f"xxhash64({_WINDOW}) AS gram_hash",
    )
    return aggregate(
        ngrams.distinct(),
        ["width", "gram", "gram_hash"],
        item_set="struct(bit_xor(xxhash64(item_id)) AS high, bit_xor(xxhash64(1, item_id)) AS low)",
        item_ids="sort_array(collect_set(item_id))",
    )

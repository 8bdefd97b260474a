"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The root of
the tree is the unigram distribution of the training tokens with additive smoothing; all
out-of-vocabulary words count as one extra word. A longer context is a candidate if it occurs at
least `min_count` times, regardless of corpus size. It is retained if its next-symbol distribution
diverges significantly from that of its suffix, or if it is the suffix of a retained context. Each
token is scored in the longest retained context that precedes it. Words with fewer than `min_count`
occurrences map to a single rare symbol and share its probability in proportion to their unigram
probabilities.

Counts are exact and cover all training text. The vocabulary and the tree are unbounded, so they
stay in DataFrames. Their most frequent rows are broadcast as an optimization and the rest are
looked up through a shuffle, so scores do not depend on how many rows are broadcast.

Texts are tokenized once, in blocks. Only each block's distinct words are shuffled, in serialized
batches, and the shuffle that counts them also assigns their symbols. All later passes read
compressed chunks of symbols and decompress a bounded number of symbols at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    rebatch_by_size,
    split_by_weight,
)
from gridhouse.llm.documents import ROW_ID, TEXT
from gridhouse.llm.sieve import might_contain, build_bloom_filter
from gridhouse.operators.relational import (
    aggregate,
    observe,
    union_by_name,
    with_columns,
)
from gridhouse.operators.scratch import intermediates, materialize, short_lived_shuffles

PSEUDOCOUNT = 0.1
MAX_BROADCAST_ROWS = 500_000

# Uppercase, so these markers cannot collide with a lowercased word.
_START, _END = "START", "END"
_START_SYMBOL, _RARE_SYMBOL, _END_SYMBOL, _FIRST_WORD_SYMBOL = range(4)
# A sequence's `key` concatenates its symbols as big-endian integers of this size.
_SYMBOL_BYTES = 8
# Per-text metadata columns shared by blocks and chunks.
_TEXT_METADATA_SCHEMA = (
    "row bigint, doc_ids array<bigint>, sizes array<bigint>, learned array<boolean>"
)
_WORD_POSITIONS_SCHEMA = "row bigint, bundle binary"
_PACKED_BUCKET_SCHEMA = "bucket bigint, pack binary, size bigint"
_TEXT_BYTES_PER_BATCH = 16 << 20
_SYMBOLS_PER_BATCH = 1_500_000
# Small enough for the arrays to stay in the CPU cache between steps.
_SYMBOLS_PER_CHUNK = 1 << 16
_HASH_BATCH_SIZE = 1 << 14
_WORD_BYTES_PER_BUCKET = 2 << 20
_TOKENS_PER_BUCKET = 500_000
_LOOKUPS_PER_BUCKET = 1_000_000
_WEIGHTS_PER_BUCKET = 250_000
# Approximate cap on sequence lookups per token in one pass, which bounds its disk usage.
_LOOKUPS_PER_TOKEN = 0.5


@dataclass(frozen=True)
class SuffixTreeParams:
    """Hyperparameters for fitting the tree.

    A symbol sequence is frequent if it occurs at least `min_count` times.
    A context's counts are smoothed with `prior` pseudocounts that follow its suffix's next-symbol
    distribution. A context diverges if its likelihood ratio statistic exceeds `penalty` times the
    log of the token count per frequent next symbol; 1 gives the Bayesian information criterion.
    """

    depth: int = 3
    min_count: int = 5
    prior: float = 20.0
    penalty: float = 0.5


@dataclass(frozen=True)
class _SplitLookup:
    """A lookup table split into a broadcast Arrow `head` of its most frequent rows and a `tail`."""

    head: Broadcast
    tail: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `vocabulary` has the `count` and `symbol` of every `word`; for `weights` see `_compute_weights`.
    `runs` holds the encoded chunks of the `corpus` the tree was fitted to, including held-out texts.
    """

    vocabulary: _SplitLookup
    weights: _SplitLookup
    sieve: Broadcast
    depth: int
    train_tokens: int
    denominator: float
    corpus: DataFrame
    runs: DataFrame


def fit_suffix_tree(
    docs: DataFrame,
    params: SuffixTreeParams = SuffixTreeParams(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    *,
    training: str = "true",
) -> SuffixTree:
    """Fit a tree to the `text` of all rows matching the `training` predicate, including duplicates.

    If no rows match, all tokens are out of vocabulary. At most `broadcast_rows` words and as many
    sequences are broadcast; this limit does not affect scores.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark), intermediates(spark) as persist:
        blocks = _build_text_blocks(
            docs, "doc_id" if "doc_id" in docs.columns else "NULL", training
        )
        words, word_positions = _words(blocks, params.min_count)
        words, observation = observe(
            words,
            tokens=f"nvl(sum(IF(word = '{_START}', 0, count)), 0)",
            words=f"count_if(word != '{_START}')",
        )
        words = persist(words, "vocabulary")
        tokens = observation.get["tokens"]
        denominator = tokens + PSEUDOCOUNT * (observation.get["words"] + 1)
        vocabulary = _split_lookup(words, broadcast_rows)
        chunks = persist(_encode_blocks(blocks, word_positions), "symbols")

    with short_lived_shuffles(spark), intermediates(spark) as persist:
        levels = [materialize(_estimate_unigrams(words, denominator), "root")]
        for length in range(2, params.depth + 2):
            counts = _count_frequent_sequences(
                chunks, levels[-1], length, params.min_count, tokens
            )
            levels.append(
                materialize(
                    _estimate_probabilities(counts, levels[-1], params.prior),
                    "sequences",
                )
            )
        weights = persist(
            _compute_weights(union_by_name(levels), params, tokens), "weights"
        )
        lookup = _split_lookup(weights, broadcast_rows)
        bloom_filter = _build_sequence_filter(weights)
    return SuffixTree(
        vocabulary,
        lookup,
        bloom_filter,
        params.depth,
        tokens,
        denominator,
        docs,
        chunks,
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `n_known` counts the tokens seen in training. The scores are the text's log10 probability under
    the root alone and under the full tree. An empty text has only the end token. See `documents`
    for edge cases. If `docs` is the same DataFrame object the tree was fitted to, it is not reread.
    """
    head = tree.weights.head
    bloom_filter = tree.sieve
    depth = tree.depth

    def score_batches(batches: Batches) -> Iterator[Columns]:
        lengths = pc.binary_length(head.value["key"]).to_numpy() // _SYMBOL_BYTES
        indexes = [
            _WeightIndex(head.value.filter(lengths == n), n)
            for n in range(1, depth + 2)
        ]
        for batch in rebatch_by_size(batches, "size", _SYMBOLS_PER_CHUNK):
            input_columns = {name: batch[name] for name in batch.schema.names}
            yield {
                **input_columns,
                **_compute_head_gains(batch, indexes, bloom_filter.value),
            }

    with short_lived_shuffles(docs.sparkSession), intermediates(
        docs.sparkSession
    ) as persist:
        chunks = tree.runs
        if docs is not tree.corpus or "doc_id" not in docs.columns:
            with intermediates(docs.sparkSession) as persist_chunks:
                blocks = _build_text_blocks(docs, "doc_id", training="false")
                chunks = persist_chunks(
                    _encode_blocks(
                        blocks, _lookup_word_positions(blocks, tree.vocabulary)
                    ),
                    "symbols",
                )
        streams = chunks.select("row", "size", "sizes", "stream")
        gains_schema = "gains array<double>, pending binary, n_pending array<bigint>"
        partial_scores = map_batches(
            streams, score_batches, f"{streams.schema.toDDL()}, {gains_schema}"
        )
        partial_scores = materialize(partial_scores, "partial-scores")
        gains = [
            _explode_texts(partial_scores, gain="gains"),
            *_compute_tail_gains(partial_scores, tree.weights.tail, depth),
        ]
        gains = aggregate(union_by_name(gains), ["row"], whole_gain="sum(gain)")
        texts = _explode_texts(
            chunks, doc_id="doc_ids", size="sizes", n_known="known", above="above"
        )
        base_score_expr = (
            f"(size - 1) * {math.log10(PSEUDOCOUNT / tree.denominator)!r}D + above"
        )
        scores = texts.join(gains, "row").selectExpr(
            "doc_id",
            "size - 1 AS n_tokens",
            "n_known",
            f"{base_score_expr} AS base_score",
            f"{base_score_expr} + whole_gain AS score",
        )
        return persist(scores, "scores")


def _explode_texts(chunks: DataFrame, **lists: str) -> DataFrame:
    """Explode chunks into one `row` per text. `lists` maps output names to array columns."""
    explode_expr = (
        f"posexplode(arrays_zip({', '.join(lists.values())})) AS (place, text)"
    )
    field_exprs = (f"text.{column} AS {name}" for name, column in lists.items())
    return chunks.selectExpr("row", explode_expr).selectExpr(
        "row + place AS row", *field_exprs
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased words, wrapped in start and end markers."""
    start, end, space = (pa.scalar(text, texts.type) for text in (_START, _END, " "))
    marked = pc.binary_join_element_wise(start, pc.ascii_lower(texts), end, space)
    return pc.ascii_split_whitespace(marked)


def _build_text_blocks(docs: DataFrame, doc_id: str, training: str) -> DataFrame:
    """Tokenize and materialize blocks of whole texts, numbered consecutively from each block's `row`.

    A block holds its texts' `doc_ids`, `sizes` in symbols and training flags (`learned`). Tokens
    are dictionary-encoded as distinct `words`, their training `counts`, and indices (`places`).
    """

    def build_block(batch: pa.RecordBatch) -> Columns:
        token_lists = _tokenize(batch["text"])
        sizes = pc.list_value_length(token_lists)
        tokens = pc.dictionary_encode(token_lists.flatten())
        words = tokens.dictionary
        word_indices = tokens.indices.to_numpy()
        is_training = np.repeat(
            batch["learned"].to_numpy(zero_copy_only=False), sizes.to_numpy()
        )
        joined_words = _join_words(words)
        return {
            "row": [batch["row"][0].as_py()],
            "doc_ids": _to_list_array(batch["doc_id"]),
            "sizes": _to_list_array(sizes),
            "learned": _to_list_array(batch["learned"]),
            "words": joined_words,
            "n_words": [len(words)],
            "word_bytes": pc.binary_length(joined_words),
            "counts": [
                _pack(np.bincount(word_indices[is_training], minlength=len(words)))
            ],
            "places": [_pack(word_indices)],
        }

    texts = docs.selectExpr(
        f"bigint({doc_id}) AS doc_id",
        f"({training}) IS TRUE AS learned",
        f"{TEXT} AS text",
    )
    blocks = map_batches(
        with_columns(texts, row=ROW_ID),
        lambda batches: map(
            build_block, rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH)
        ),
        f"{_TEXT_METADATA_SCHEMA}, words string, n_words int, word_bytes bigint, counts binary, places binary",
    )
    return materialize(blocks, "blocks")


def _words(blocks: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return the training vocabulary (`word`, `count`, `symbol`) and the blocks' word positions.

    Words are hash-partitioned into buckets whose number grows with the corpus. Frequent words get
    low symbol ids, which compress well. See `_serialize_word_positions` for the positions' format.
    """
    (word_bytes,) = blocks.selectExpr("nvl(sum(word_bytes), 0)").first()
    num_buckets = word_bytes // _WORD_BYTES_PER_BUCKET + 1

    def partition_words(batches: Batches) -> Iterator[Columns]:
        for block in rebatch_by_size(batches, "words", 0):
            utf8_words = block["words"][0].as_buffer().to_pybytes().split(b" ")
            bucket_ids, order, starts = _group_by_label(
                np.fromiter(map(zlib.crc32, utf8_words), int) % num_buckets
            )
            counts = _unpack(block["counts"][0].as_py())
            yield {
                "bucket": bucket_ids,
                "row": np.repeat(block["row"].to_numpy(), len(bucket_ids)),
                "words": _join_words(_split_block_words(block).take(order), starts),
                "bundle": _serialize_rows([order, counts[order]], starts),
            }

    def assign_symbols(group: pa.Table) -> Columns:
        word_lists = pc.ascii_split_whitespace(group["words"].combine_chunks())
        encoded = pc.dictionary_encode(word_lists.flatten())
        sizes = word_lists.value_lengths()
        words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        positions, partial_counts = _deserialize_rows(group["bundle"], 2)
        counts, symbols = np.zeros((2, len(words)), np.int64)
        np.add.at(counts, word_indices, partial_counts)
        first_symbol = _FIRST_WORD_SYMBOL + group["bucket"][0].as_py()
        frequency_order = np.argsort(-counts, kind="stable")
        symbols[frequency_order] = first_symbol + num_buckets * np.arange(len(words))
        symbols[counts < min_count] = _RARE_SYMBOL
        for marker, symbol in ((_START, _START_SYMBOL), (_END, _END_SYMBOL)):
            symbols[pc.equal(words, marker).to_numpy(zero_copy_only=False)] = symbol
        in_vocab = np.flatnonzero(counts[word_indices])
        row_ids = np.repeat(group["row"].to_numpy(), sizes)[in_vocab]
        word_positions = _serialize_word_positions(
            row_ids,
            positions[in_vocab],
            symbols[word_indices[in_vocab]],
            counts[word_indices[in_vocab]],
        )
        vocabulary = pa.table({"word": words, "count": counts, "symbol": symbols})
        combined = [
            vocabulary.take(frequency_order[: np.count_nonzero(counts)]),
            pa.table(word_positions),
        ]
        combined = pa.concat_tables(combined, promote_options="default")
        return dict(zip(combined.column_names, combined.columns))

    bucketed = "bucket bigint, row bigint, words string, bundle binary"
    bucketed = map_batches(
        blocks.select("row", "words", "counts"), partition_words, bucketed
    )
    schema = f"word string, count bigint, symbol bigint, {_WORD_POSITIONS_SCHEMA}"
    combined = materialize(
        map_groups(bucketed, ["bucket"], assign_symbols, schema), "words"
    )
    return (
        combined.filter("word IS NOT NULL").select("word", "count", "symbol"),
        combined.filter("row IS NOT NULL").select("row", "bundle"),
    )


def _split_lookup(table: DataFrame, max_head_rows: int) -> _SplitLookup:
    """Split a materialized table at a `count` threshold, broadcasting at most `max_head_rows` rows."""
    histogram = aggregate(table, ["count"], size="count(*)").toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    threshold = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["size"].to_numpy()) > max_head_rows]
        .max(initial=0)
    )
    head = (
        table.filter(f"count > {threshold}")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    broadcast_head = table.sparkSession.sparkContext.broadcast(head)
    return _SplitLookup(broadcast_head, table.filter(f"count <= {threshold}"))


def _lookup_word_positions(blocks: DataFrame, vocabulary: _SplitLookup) -> DataFrame:
    """Look up new blocks' words in an existing vocabulary; see `_serialize_word_positions`."""
    head = vocabulary.head

    def lookup_in_head(block: pa.RecordBatch) -> pa.Table:
        words = _split_block_words(block)
        positions = pc.index_in(head.value["word"].cast(words.type), words)
        matches = (
            head.value.drop_columns("word")
            .append_column("place", positions)
            .drop_null()
        )
        return matches.append_column("row", pa.repeat(block["row"][0], len(matches)))

    def find_unmatched_words(batches: Batches) -> Iterator[Columns]:
        for block in rebatch_by_size(batches, "words", 0):
            words = _split_block_words(block)
            positions = np.delete(
                np.arange(len(words)), lookup_in_head(block)["place"].to_numpy()
            )
            row_ids = np.repeat(block["row"].to_numpy(), len(positions))
            yield {"row": row_ids, "place": positions, "word": words.take(positions)}

    def serialize_matches(
        matches: Iterator[pa.Table | pa.RecordBatch],
    ) -> Iterator[Columns]:
        for words in matches:
            yield _serialize_word_positions(
                *(words[n].to_numpy() for n in ("row", "place", "symbol", "count"))
            )

    def serialize_head_matches(batches: Batches) -> Iterator[Columns]:
        return serialize_matches(
            map(lookup_in_head, rebatch_by_size(batches, "words", 0))
        )

    words = blocks.select("row", "words")
    unmatched = map_batches(
        words, find_unmatched_words, "row bigint, place int, word string"
    )
    tail_matches = unmatched.join(vocabulary.tail.hint("shuffle_hash"), "word").drop(
        "word"
    )
    return union_by_name(
        [
            map_batches(words, serialize_head_matches, _WORD_POSITIONS_SCHEMA),
            map_batches(tail_matches, serialize_matches, _WORD_POSITIONS_SCHEMA),
        ]
    )


def _encode_blocks(blocks: DataFrame, word_positions: DataFrame) -> DataFrame:
    """Encode blocks as chunks of whole texts, each with a compressed `stream` of `size` symbols.

    For each text, a chunk holds the block's metadata, the number of in-vocabulary tokens (`known`),
    and the unigram log probability minus that of as many out-of-vocabulary words (`above`).
    """

    def encode_block(group: pa.Table) -> Columns:
        (block,) = (
            group.filter(group["places"].is_valid()).combine_chunks().to_batches()
        )
        num_words = block["n_words"][0].as_py()
        symbols = np.full(num_words, _RARE_SYMBOL)
        counts = np.zeros(num_words)
        positions, *vocab_columns = _deserialize_rows(group["bundle"], 3)
        symbols[positions], counts[positions] = vocab_columns
        return _split_into_chunks(block, symbols, counts * (symbols != _START_SYMBOL))

    inputs = [blocks.drop("words", "word_bytes", "counts"), word_positions]
    schema = f"{_TEXT_METADATA_SCHEMA}, known array<bigint>, above array<double>, size bigint, stream binary"
    return map_groups(union_by_name(inputs), ["row"], encode_block, schema)


def _join_words(words: pa.Array, starts: Sequence[int] = (0,)) -> pa.Array:
    return pc.binary_join(_to_list_array(words, starts), pa.scalar(" ", words.type))


def _split_block_words(block: pa.RecordBatch) -> pa.Array:
    return pc.ascii_split_whitespace(block["words"]).flatten()


def _serialize_word_positions(rows: np.ndarray, *columns: np.ndarray) -> Columns:
    """Serialize in-vocabulary words' positions, symbols and counts into a `bundle` per block `row`."""
    block_ids, order, starts = _group_by_label(rows)
    return {
        "row": block_ids,
        "bundle": _serialize_rows([column[order] for column in columns], starts),
    }


def _split_into_chunks(
    block: pa.RecordBatch, symbols: np.ndarray, counts: np.ndarray
) -> Columns:
    """Split a block into encoded chunks, given its words' symbols and training counts."""
    metadata = {name: block[name].flatten() for name in ("doc_ids", "sizes", "learned")}
    word_indices = _unpack(block["places"][0].as_py())
    sizes = metadata["sizes"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    metadata["known"] = np.add.reduceat(
        (counts > 0)[word_indices], starts, dtype=np.int64
    )
    metadata["above"] = np.add.reduceat(
        np.log10(counts / PSEUDOCOUNT + 1)[word_indices], starts
    )
    chunk_starts = np.array(
        [text_slice.start for text_slice in split_by_weight(sizes, _SYMBOLS_PER_CHUNK)]
    )
    chunks = np.split(word_indices, starts[chunk_starts[1:]])
    return {
        **{
            name: _to_list_array(values, chunk_starts)
            for name, values in metadata.items()
        },
        "row": block["row"][0].as_py() + chunk_starts,
        "size": [len(chunk) for chunk in chunks],
        "stream": [_pack(symbols[chunk]) for chunk in chunks],
    }


def _to_list_array(
    values: pa.Array | np.ndarray, starts: Sequence[int] = (0,)
) -> pa.ListArray:
    """Split values into lists at the given start offsets; by default, into a single list."""
    return pa.ListArray.from_arrays(
        pa.array([*starts, len(values)], pa.int32()), values
    )


def _unpack_symbol_stream(chunks: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([_unpack(packed) for packed in chunks["stream"].to_pylist()])


def _count_frequent_sequences(
    chunks: DataFrame,
    previous_level: DataFrame,
    length: int,
    min_count: int,
    tokens: int,
) -> DataFrame:
    """Return the `key` and `count` of `length`-symbol sequences seen at least `min_count` times.

    The prefix and suffix of a frequent sequence must both be in `previous_level`. Partial counts
    are shuffled compressed, and the bucket count grows with the corpus to keep bucket size bounded.
    """
    # The root contains every symbol, so a Bloom filter could not prune any bigrams.
    bloom_filter = _build_sequence_filter(previous_level) if length > 2 else None
    num_buckets = tokens // _TOKENS_PER_BUCKET + 1

    def count_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "size", _SYMBOLS_PER_BATCH):
            is_training = batch["learned"].flatten().to_numpy(zero_copy_only=False)
            stream = _unpack_symbol_stream(batch)[
                np.repeat(is_training, batch["sizes"].flatten().to_numpy())
            ]
            windows = _sliding_windows(stream, length)
            is_candidate = _is_within_text(windows)
            if bloom_filter is not None:
                maybe_frequent = might_contain(
                    bloom_filter.value, _hashes(_sliding_windows(stream, length - 1))
                )
                is_candidate &= maybe_frequent[:-1] & maybe_frequent[1:]
            positions = np.flatnonzero(is_candidate)
            counts = _partial_counts([column.take(positions) for column in windows])
            yield _pack_by_bucket(counts, _assign_buckets(counts[:-1], num_buckets))

    def merge_counts(group: pa.Table) -> Columns:
        parts = [
            _unpack(packed).reshape(length + 1, -1)
            for packed in group["pack"].to_pylist()
        ]
        counts = np.hstack(parts)
        # Prefilter by hash slot: for most sequences, even the slot's total is below `min_count`.
        slots = _hashes(counts[:-1]).view(np.int64) & (
            (2 << counts.shape[1].bit_length()) - 1
        )
        counts = _sum_by_key(
            counts.compress(np.bincount(slots, counts[-1])[slots] >= min_count, 1)
        )
        frequent = counts[:, counts[-1] >= min_count]
        return {"key": _encode_keys(frequent[:-1]), "count": frequent[-1]}

    streams = chunks.select("size", "sizes", "learned", "stream")
    partial_counts = map_batches(streams, count_candidates, _PACKED_BUCKET_SCHEMA)
    return materialize(
        map_groups(
            partial_counts, ["bucket"], merge_counts, "key binary, count bigint"
        ),
        "counts",
    )


def _estimate_unigrams(words: DataFrame, denominator: float) -> DataFrame:
    """Estimate unigram probabilities, with the `_estimate_probabilities` schema and a null context."""
    pseudocount_expr = f"{PSEUDOCOUNT}D * (count(*) + int(symbol = {_RARE_SYMBOL}))"
    return aggregate(
        words, ["symbol"], count="sum(count)", added=pseudocount_expr
    ).selectExpr(
        f"unhex(lpad(hex(symbol), {2 * _SYMBOL_BYTES}, '0')) AS key",
        "count",
        "binary(NULL) AS context",
        "bigint(NULL) AS total",
        "double(NULL) AS expected",
        f"(count + added) / {denominator!r}D AS chance",
    )


def _estimate_probabilities(
    counts: DataFrame, previous_level: DataFrame, prior: float
) -> DataFrame:
    """Add each sequence's `context`, the context's count (`total`) and last-symbol probabilities.

    `chance` is conditioned on the context, and `expected` on the context's suffix.
    """
    sequences = with_columns(
        counts,
        context=f"substring(key, 1, length(key) - {_SYMBOL_BYTES})",
        suffix=f"substring(key, {_SYMBOL_BYTES + 1})",
    )
    contexts = previous_level.selectExpr("key AS context", "count AS total").hint(
        "shuffle_hash"
    )
    suffixes = previous_level.selectExpr("key AS suffix", "chance AS expected").hint(
        "shuffle_hash"
    )
    joined = sequences.join(contexts, "context").join(suffixes, "suffix")
    probability_expr = f"(count + {prior!r}D * expected) / (total + {prior!r}D)"
    return with_columns(joined.drop("suffix"), chance=probability_expr)


def _prune_contexts(
    sequences: DataFrame, params: SuffixTreeParams, tokens: int
) -> DataFrame:
    """Retain the contexts that diverge significantly, along with their suffixes.

    A gain is the log10 ratio of a symbol's probability given the context to that given its suffix.
    A context's `escape` is the backoff gain for all symbols that are not frequent after it.
    """
    contexts = aggregate(
        sequences,
        ["context", "total"],
        listed="count(*)",
        unlisted="total - sum(count)",
        expected_rest="greatest(1 - sum(expected), 1e-15D)",
        divergence="sum(chance * log10(chance / expected))",
    )
    backoff_mass_expr = (
        f"(unlisted + {params.prior!r}D * expected_rest) / (total + {params.prior!r}D)"
    )
    contexts = with_columns(contexts, rest=backoff_mass_expr)
    contexts = with_columns(contexts, escape="log10(rest / expected_rest)")
    penalty_per_symbol = params.penalty * math.log(tokens or 1)
    diverges_expr = f"2 * total * ln(10) * (divergence + rest * escape) > {penalty_per_symbol!r}D * listed"
    contexts = contexts.selectExpr(
        "context", "total", "escape", f"{diverges_expr} AS diverges"
    )
    contexts = materialize(contexts, "contexts")
    starts_expr = f"sequence(1, length(context), {_SYMBOL_BYTES})"
    suffixes_expr = f"explode(transform({starts_expr}, start -> substring(context, start))) AS context"
    retained_keys = (
        contexts.filter("diverges")
        .selectExpr(suffixes_expr)
        .distinct()
        .hint("shuffle_hash")
    )
    return materialize(
        contexts.join(retained_keys, "context", "left_semi").drop("diverges"),
        "retained",
    )


def _compute_weights(
    sequences: DataFrame, params: SuffixTreeParams, tokens: int
) -> DataFrame:
    """Return each sequence's `key`, `count` and the `weight` that each occurrence adds to a score.

    Retained contexts are suffix-closed, so the gains along a path sum to the gain of the longest
    context over the root. A context contributes its escape, since some token always follows it. A
    frequent sequence that extends the context cancels that escape and contributes its own gain.
    """
    sequences = sequences.filter("context IS NOT NULL")
    retained = _prune_contexts(sequences, params, tokens)
    extensions = sequences.join(retained.drop("total").hint("shuffle_hash"), "context")
    contributions = [
        extensions.selectExpr(
            "key", "count", "log10(chance / expected) - escape AS weight"
        ),
        retained.selectExpr("context AS key", "total AS count", "escape AS weight"),
    ]
    return aggregate(
        union_by_name(contributions), ["key", "count"], weight="sum(weight)"
    )


class _WeightIndex:
    """A hash table of weights for distinct, equal-length sequences, built once for many lookups.

    Collisions are resolved by linear probing. Earlier rows take priority.
    """

    def __init__(self, known: pa.Table, length: int) -> None:
        symbols = _decode_keys(known["key"].combine_chunks(), length)
        # Empty slots point to a trailing sentinel row with a NaN weight.
        self.symbols = [np.append(column, -1) for column in symbols]
        self.weights = np.append(known["weight"].to_numpy(), np.nan)
        self.slots = np.full(4 << len(known).bit_length(), -1, np.int32)
        rows = np.arange(len(known))[::-1]
        probes = _hashes(symbols).view(np.int64)[::-1]
        while len(rows):
            probes = probes & (len(self.slots) - 1)
            is_empty = self.slots[probes] < 0
            self.slots[probes[is_empty]] = rows[is_empty]
            collided = self.slots[probes] != rows
            rows = rows[collided]
            probes = probes[collided] + 1

    def find(self, columns: Sequence[np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each sequence, or NaN if it is not in the index."""
        weights = np.empty(len(hashes))
        positions = np.arange(len(hashes))
        probes = hashes.view(np.int64)
        while len(positions):
            rows = self.slots.take(probes & (len(self.slots) - 1)).astype(np.int64)
            weights[positions] = self.weights.take(rows)
            mismatches = [
                query != stored.take(rows)
                for query, stored in zip(columns, self.symbols)
            ]
            collisions = np.flatnonzero(np.any(mismatches, axis=0) & (rows >= 0))
            positions = positions[collisions]
            probes = probes[collisions] + 1
            columns = [column[collisions] for column in columns]
        return weights


def _compute_head_gains(
    chunks: pa.RecordBatch, head: Sequence[_WeightIndex], bloom_filter: np.ndarray
) -> Columns:
    """Compute per-text `gains` from the sequences in `head`, and flag those that need a tail lookup.

    `pending` is a compressed bitmask for each position in a chunk, with one bit per length of a
    flagged sequence starting there. `n_pending` counts the flagged sequences by length.
    """
    stream = _unpack_symbol_stream(chunks)
    lengths = range(1, len(head) + 1)
    gains = np.zeros(len(stream))
    pending = np.zeros(len(stream), np.min_scalar_type(1 << len(head)))
    positions = np.arange(len(stream))
    for length, index in zip(lengths, head):
        columns = [
            column.take(positions) for column in _sliding_windows(stream, length)
        ]
        hashes = _hashes(columns)
        weights = index.find(columns, hashes)
        missing = np.flatnonzero(np.isnan(weights))
        weights[missing] = 0
        gains[positions] += weights
        missing_positions = positions.take(missing)
        maybe_in_tail = might_contain(bloom_filter, hashes.take(missing))
        pending[missing_positions.compress(maybe_in_tail)] |= 1 << length
        may_have_weight = np.zeros(len(stream), bool)
        may_have_weight[positions], may_have_weight[missing_positions] = (
            True,
            maybe_in_tail,
        )
        # A sequence has a weight only if its context or suffix is retained, and so has a weight too.
        within_text = _is_within_text(_sliding_windows(stream, length + 1))
        positions = np.flatnonzero(
            (may_have_weight[:-1] | may_have_weight[1:])[: len(within_text)]
            & within_text
        )
    sizes = chunks["sizes"].flatten().to_numpy()
    text_counts = chunks["sizes"].value_lengths().to_numpy()
    text_gains = np.add.reduceat(gains, np.cumsum(sizes) - sizes)
    chunk_masks = np.split(pending, np.cumsum(chunks["size"].to_numpy())[:-1])
    return {
        "gains": _to_list_array(text_gains, np.cumsum(text_counts) - text_counts),
        "pending": [_pack(mask) for mask in chunk_masks],
        "n_pending": [
            [np.count_nonzero(mask & (1 << n)) for n in lengths] for mask in chunk_masks
        ],
    }


def _get_sequence_weights(columns: Sequence[np.ndarray], known: pa.Table) -> np.ndarray:
    """Return the weight of each sequence, or NaN if it is not in `known`."""
    return _WeightIndex(known, len(columns)).find(columns, _hashes(columns))


def _compute_tail_gains(
    partial_scores: DataFrame, tail: DataFrame, depth: int
) -> Iterator[DataFrame]:
    """Yield materialized (`row`, `gain`) DataFrames that sum to the weights of all pending sequences.

    Pending sequences grow with the tree, up to one per token and length. They are looked up in at
    most two passes per length, and each pass releases its shuffle files before the next starts.
    """
    sum_exprs = (f"sum(n_pending[{i}])" for i in range(depth + 1))
    num_symbols, *pending_counts = partial_scores.selectExpr(
        "sum(size)", *sum_exprs
    ).first()
    counts_by_key_length = dict(
        aggregate(tail, ["length(key)"], size="count(*)").collect()
    )
    for length, num_lookups in enumerate(pending_counts, start=1):
        if num_lookups and (
            num_weights := counts_by_key_length.get(length * _SYMBOL_BYTES)
        ):
            chunks = partial_scores.filter(f"n_pending[{length - 1}] > 0").drop(
                "gains", "n_pending"
            )
            weights = tail.filter(f"length(key) = {length * _SYMBOL_BYTES}").select(
                "key", "weight"
            )
            num_buckets = (
                max(
                    num_lookups // _LOOKUPS_PER_BUCKET,
                    num_weights // _WEIGHTS_PER_BUCKET,
                )
                + 1
            )
            num_passes = min(
                num_buckets, math.ceil(num_lookups / (_LOOKUPS_PER_TOKEN * num_symbols))
            )
            for first_bucket in range(num_passes):
                gains = _lookup_pending_gains(
                    chunks,
                    weights,
                    length,
                    range(first_bucket, num_buckets, num_passes),
                )
                yield materialize(gains, "gains")


def _get_pending_sequences(run: dict, length: int) -> np.ndarray:
    """Return a chunk's pending sequences of one length as symbol columns plus a text row id column."""
    positions = np.flatnonzero((_unpack(run["pending"]) & (1 << length)) != 0)
    counts_per_text = np.diff(
        np.searchsorted(positions, np.cumsum(run["sizes"])), prepend=0
    )
    row_ids = np.repeat(run["row"] + np.arange(len(counts_per_text)), counts_per_text)
    windows = _sliding_windows(_unpack(run["stream"]), length)
    return np.stack([*(column[positions] for column in windows), row_ids])


def _lookup_pending_gains(
    chunks: DataFrame, weights: DataFrame, length: int, buckets: range
) -> DataFrame:
    """Compute each `row`'s `gain` from its pending sequences of one length in the given buckets.

    Sequences are shuffled in compressed batches and joined with the weights in their bucket. A
    text's sequences span many buckets, so the results are also compressed and repartitioned by text.
    """

    def filter_by_bucket(
        columns: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = _assign_buckets(columns, buckets.stop)
        selected = np.flatnonzero(bucket_ids % buckets.step == buckets.start)
        return selected, bucket_ids[selected]

    def partition_lookups(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "size", _SYMBOLS_PER_BATCH):
            columns = np.hstack(
                [_get_pending_sequences(chunk, length) for chunk in batch.to_pylist()]
            )
            selected, bucket_ids = filter_by_bucket(columns[:-1])
            yield _pack_by_bucket(columns.take(selected, axis=1), bucket_ids)

    def partition_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            symbols = _decode_keys(batch["key"], length)
            selected, bucket_ids = filter_by_bucket(symbols)
            distinct_buckets, order, starts = _group_by_label(bucket_ids)
            columns = np.vstack([symbols, batch["weight"].to_numpy().view(np.int64)])
            yield {
                "bucket": distinct_buckets,
                "bundle": _serialize_rows(columns[:, selected[order]], starts),
            }

    def join_weights(group: pa.Table) -> Columns:
        *symbols, weight_bits = _deserialize_rows(group["bundle"], length + 1)
        weight_table = pa.table(
            {"key": _encode_keys(symbols), "weight": weight_bits.view(np.float64)}
        )
        lookup_batches = group.select(["pack", "size"]).drop_null().to_batches()
        row_ids = [np.empty(0, np.int64)]
        gains = [np.empty(0)]
        for batch in rebatch_by_size(
            iter(lookup_batches), "size", _SYMBOLS_PER_BATCH // 2
        ):
            parts = [
                _unpack(packed).reshape(length + 1, -1)
                for packed in batch["pack"].to_pylist()
            ]
            *columns, batch_row_ids = np.hstack(parts)
            batch_weights = _get_sequence_weights(columns, weight_table)
            batch_row_ids = batch_row_ids[~np.isnan(batch_weights)]
            batch_weights = batch_weights[~np.isnan(batch_weights)]
            starts = np.flatnonzero(np.diff(batch_row_ids, prepend=-1))
            row_ids.append(batch_row_ids[starts])
            gains.append(np.add.reduceat(batch_weights, starts))
        partial_gains = np.stack(
            [np.concatenate(row_ids), np.concatenate(gains).view(np.int64)]
        )
        return _pack_by_bucket(
            partial_gains, _assign_buckets(partial_gains[:1], len(buckets))
        )

    def sum_gains(group: pa.Table) -> Columns:
        parts = [_unpack(packed).reshape(2, -1) for packed in group["pack"].to_pylist()]
        row_ids, gains = np.hstack(parts)
        encoded_ids = pc.dictionary_encode(row_ids)
        return {
            "row": encoded_ids.dictionary,
            "gain": np.bincount(encoded_ids.indices, gains.view(np.float64)),
        }

    inputs = [
        map_batches(chunks, partition_lookups, _PACKED_BUCKET_SCHEMA),
        map_batches(weights, partition_weights, "bucket bigint, bundle binary"),
    ]
    partial_gains = map_groups(
        union_by_name(inputs), ["bucket"], join_weights, _PACKED_BUCKET_SCHEMA
    )
    return map_groups(partial_gains, ["bucket"], sum_gains, "row bigint, gain double")


def _build_sequence_filter(sequences: DataFrame) -> Broadcast:
    """Build a Bloom filter over the `_hashes` of the given sequences."""

    def hash_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        sizes = pc.binary_length(batch["key"]).to_numpy()
        for size in np.unique(sizes):
            yield _hashes(
                _decode_keys(batch["key"].filter(sizes == size), size // _SYMBOL_BYTES)
            )

    return build_bloom_filter(sequences.select("key"), hash_keys)


def _sliding_windows(stream: np.ndarray, length: int) -> list[np.ndarray]:
    """Return all windows of `length` symbols, as one column per position in the window."""
    num_windows = max(0, len(stream) - length + 1)
    return [stream[offset : offset + num_windows] for offset in range(length)]


def _is_within_text(columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.all([column != _START_SYMBOL for column in columns[1:]], axis=0)


def _hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash sequences for filtering, partitioning and probing only; equality is checked on symbols."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[offset : offset + _HASH_BATCH_SIZE]
        for column in columns:
            batch += column[offset : offset + _HASH_BATCH_SIZE].view(np.uint64)
            batch *= np.uint64(0x9E3779B97F4A7C15)
            batch ^= batch >> 32
    return hashes


def _assign_buckets(columns: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Return each sequence's bucket. Sequences sorted by hash are also sorted by bucket."""
    return ((_hashes(columns) >> 32) * count >> 32).view(np.int64)


def _pack_by_bucket(columns: np.ndarray, buckets: np.ndarray) -> Columns:
    """Compress the columns into one `pack` of `size` sequences per non-empty `bucket`."""
    if np.any(buckets[1:] < buckets[:-1]):
        columns = columns.take(
            pc.sort_indices(buckets).to_numpy().view(np.int64), axis=1
        )
    sizes = np.bincount(buckets)
    bucket_ids = np.flatnonzero(sizes)
    parts = np.split(columns, np.cumsum(sizes[bucket_ids]), axis=1)[:-1]
    return {
        "bucket": bucket_ids,
        "pack": [_pack(part.ravel()) for part in parts],
        "size": sizes[bucket_ids],
    }


def _group_by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels, the sort indices, and each group's start offset in sorted order."""
    order = pc.sort_indices(labels).to_numpy().view(np.int64)
    starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return labels[order[starts]], order, starts


def _serialize_rows(columns: Sequence[np.ndarray], starts: np.ndarray) -> pa.Array:
    """Serialize groups of integer rows to binary values. Unlike `_pack`, cheap even for tiny groups."""
    rows = np.ascontiguousarray(np.stack(columns, axis=1, dtype=np.int64))
    offsets = np.append(starts, len(rows)) * len(columns) * rows.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _deserialize_rows(serialized: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Deserialize the output of `_serialize_rows` into `num_columns` columns."""
    return (
        np.frombuffer(b"".join(serialized.drop_null().to_pylist()), np.int64)
        .reshape(-1, num_columns)
        .T
    )


def _encode_keys(columns: Sequence[np.ndarray]) -> pa.Array:
    symbols = np.stack(columns, axis=1, dtype=">i8")
    key_type = pa.binary(len(columns) * _SYMBOL_BYTES)
    data = pa.py_buffer(symbols.tobytes())
    return pa.Array.from_buffers(key_type, len(symbols), [None, data]).cast(
        pa.large_binary()
    )


def _decode_keys(keys: pa.Array, length: int) -> np.ndarray:
    """Decode equal-length keys from `_encode_keys` into symbol columns."""
    fixed_keys = keys.cast(pa.binary(length * _SYMBOL_BYTES))
    symbols = np.frombuffer(
        fixed_keys.buffers()[1] or b"", ">i8", (fixed_keys.offset + len(keys)) * length
    )
    return symbols.reshape(-1, length)[fixed_keys.offset :].astype(np.int64).T


def _partial_counts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Pre-aggregate sequences, returning them in hash order with their counts as the last column.

    Sorting groups equal sequences at a fraction of the cost of `_sum_by_key`. Hash collisions can
    split a sequence's count across several rows.
    """
    size = len(columns[0])
    # Replace the low bits of each hash with its row index, as plain integers sort fastest.
    order, index_mask = _hashes(columns), np.uint64((1 << size.bit_length()) - 1)
    order &= ~index_mask
    order |= np.arange(size, dtype=np.uint64)
    order.sort()
    order &= index_mask
    columns = [column.take(order.view(np.int64)) for column in columns]
    is_group_start = np.ones(size, bool)
    is_group_start[1:] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    starts = np.flatnonzero(is_group_start)
    return np.stack(
        [*(column.take(starts) for column in columns), np.diff(starts, append=size)]
    )


def _sum_by_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the last column, grouping by all the others."""
    *key_cols, value_col = names = [str(i) for i in range(len(columns))]
    groups = pa.table(list(columns), names).group_by(key_cols, use_threads=False)
    sums = groups.aggregate([(value_col, "sum")])
    return np.stack([sums[name].to_numpy() for name in (*key_cols, f"{value_col}_sum")])


def _pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes, drop the all-zero planes and compress the rest with zstd."""
    byte_mask = int(np.bitwise_or.reduce(values)).to_bytes(8, "little", signed=True)
    byte_offsets = [offset for offset, bits in enumerate(byte_mask) if bits]
    planes = np.empty((len(byte_offsets), len(values)), np.uint8)
    for plane, offset in zip(planes, byte_offsets):
        plane[:] = values.view(np.uint8)[offset :: values.itemsize]
    packed = pa.compress(planes.ravel(), "zstd", asbytes=True)
    return len(values).to_bytes(8, "big") + byte_mask + packed


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "big")
    byte_offsets = [offset for offset, bits in enumerate(packed[8:16]) if bits]
    planes = np.frombuffer(
        pa.decompress(packed[16:], len(byte_offsets) * size, "zstd"), np.uint8
    )
    values = np.zeros(size, np.int64)
    for plane, offset in zip(planes.reshape(len(byte_offsets), size), byte_offsets):
        values.view(np.uint8)[offset::8] = plane
    return values

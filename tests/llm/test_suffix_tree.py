"""Tests for the suffix tree model, using a dictionary-based reference and held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from gridhouse.llm import queries, sieve, suffix_tree
from gridhouse.llm.suffix_tree import SuffixTreeParams, fit_suffix_tree, score_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import assert_same_rows, collect_with_shuffle_count, collect_rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceSuffixTree:
    """Reference implementation that stores the full probability distribution for each context."""

    def __init__(self, texts, params):
        self.growth = params
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.denominator = self.words.total() + 0.1 * (len(self.words) + 1)
        self.counts = Counter(
            tuple(symbols[i : i + length])
            for symbols in map(self.symbols_of, texts)
            for length in range(1, params.depth + 2)
            for i in range(len(symbols) - length + 1)
        )
        self.listed = defaultdict(dict)
        for (*context, symbol), count in self.counts.items():
            if count >= params.min_count and symbol != "start":
                self.listed[tuple(context)][symbol] = count
        self.chances = cache(self.chances)
        diverging = [
            context
            for context in list(self.listed)
            if context and self.diverges(context)
        ]
        self.retained = {
            context[i:] for context in diverging for i in range(len(context) + 1)
        }

    def symbols_of(self, text):
        min_count = self.growth.min_count
        return [
            "start",
            *(t if self.words[t] >= min_count else "rare" for t in tokenize(text)),
        ]

    def unigram(self, token):
        return (self.words[token] + 0.1) / self.denominator

    def chances(self, context):
        if not context:
            unigram_probs = {
                word: self.unigram(word) for word in self.listed[()] if word != "rare"
            }
            return {**unigram_probs, "rare": 1 - sum(unigram_probs.values())}
        parent_probs = self.chances(context[1:])
        prior = self.growth.prior
        probs = {
            symbol: (count + prior * parent_probs[symbol])
            / (self.counts[context] + prior)
            for symbol, count in self.listed[context].items()
        }
        backoff = (1 - sum(probs.values())) / (
            1 - sum(parent_probs[symbol] for symbol in probs)
        )
        return {
            symbol: probs.get(symbol, backoff * prob)
            for symbol, prob in parent_probs.items()
        }

    def diverges(self, context):
        probs = self.chances(context)
        parent_probs = self.chances(context[1:])
        assert math.isclose(sum(probs.values()), 1)
        kl_divergence = sum(
            prob * math.log(prob / parent_probs[s]) for s, prob in probs.items()
        )
        threshold = (
            self.growth.penalty
            * math.log(self.words.total())
            * len(self.listed[context])
        )
        return 2 * self.counts[context] * kl_divergence > threshold

    def scores(self, text):
        tokens = tokenize(text)
        symbols = self.symbols_of(text)
        score = 0.0
        for i, (token, symbol) in enumerate(zip(tokens, symbols[1:]), start=1):
            history = tuple(symbols[max(0, i - self.growth.depth) : i])
            context = next(
                history[n:]
                for n in range(len(history) + 1)
                if history[n:] in self.retained
            )
            emission_prob = self.unigram(token) / self.chances(())[symbol]
            score += math.log10(self.chances(context)[symbol] * emission_prob)
        unigram_score = sum(math.log10(self.unigram(token)) for token in tokens)
        return (
            len(tokens),
            sum(token in self.words for token in tokens),
            unigram_score,
            score,
        )


def test_scores_match_reference_tree(spark):
    rng, params = random.Random(1), SuffixTreeParams()
    phrases = [
        "the Line trips",
        "a line holds",
        "so the line opens",
        "X",
        "Y\tZ",
        "É é",
        "END",
    ]
    train_texts = [
        " ".join(rng.choices(phrases + words(rng, 1), k=9)) for _ in range(300)
    ]
    train_texts += [None, "", train_texts[0]]
    rows = [
        *enumerate(train_texts[:40]),
        (77, "so the line holds unseen START"),
        *EDGE_CASE_ROWS,
    ]

    reference = ReferenceSuffixTree(train_texts, params)
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}
    assert len(reference.retained) < len(reference.listed) / 2
    tree = fit_suffix_tree(make_documents_df(spark, enumerate(train_texts)), params)
    actual = collect_rows(score_documents(make_documents_df(spark, rows), tree))
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 8])
def test_scores_match_reference_with_join_fallback_and_saturated_prefilter(
    spark_at_scale, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sieve, "_CELLS", 1)
    rng = random.Random(2)
    phrases = ["the line trips", "a line holds", "so the line opens", *words(rng, 30)]
    train_texts = [
        " ".join(rng.choices(phrases + words(rng, 3), k=9)) for _ in range(300)
    ]
    rows = [*enumerate(train_texts[:40]), *EDGE_CASE_ROWS]

    docs = make_documents_df(spark_at_scale, enumerate(train_texts))
    tree = fit_suffix_tree(docs, broadcast_rows=broadcast_rows)
    assert (
        max(len(tree.vocabulary.head.value), len(tree.weights.head.value))
        <= broadcast_rows
    )
    actual = collect_rows(
        score_documents(make_documents_df(spark_at_scale, rows), tree)
    )
    reference = ReferenceSuffixTree(train_texts, SuffixTreeParams())
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_batches_non_broadcast_lookups_to_reduce_shuffle_records(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_LOOKUPS_PER_BUCKET", 10_000)
    rng = random.Random(3)
    params = SuffixTreeParams(depth=1)
    phrases = ["the line trips", "a line holds", "so the breaker opens"]
    texts = [" ".join(rng.choices(phrases, k=500)) for _ in range(20)]
    docs = make_documents_df(spark_at_scale, enumerate(texts))
    tree = fit_suffix_tree(docs, params, broadcast_rows=10)
    reference = ReferenceSuffixTree(texts, params)

    actual, shuffle_records = collect_with_shuffle_count(
        spark_at_scale, lambda: score_documents(docs, tree)
    )
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )
    assert shuffle_records < tree.train_tokens / 10


def test_batches_words_to_reduce_shuffle_records(spark_at_scale, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_WORD_BYTES_PER_BUCKET", 50_000, raising=False)
    params = SuffixTreeParams(depth=1)
    texts = [" ".join(f"line L{n}-{m} trips" for m in range(1000)) for n in range(40)]
    docs = make_documents_df(spark_at_scale, enumerate(texts))

    def fit_and_score():
        return score_documents(
            docs, fit_suffix_tree(docs, params, 2, training="doc_id >= 4")
        )

    actual, shuffle_records = collect_with_shuffle_count(spark_at_scale, fit_and_score)
    reference = ReferenceSuffixTree(texts[4:], params)
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )
    assert shuffle_records < len(reference.words) / 10


def test_reads_corpus_once_for_training_and_scoring(spark):
    rng = random.Random(4)
    params = SuffixTreeParams(depth=1)
    rows_read = spark.sparkContext.accumulator(0)
    phrases = ["the line trips", "a line holds", "so the breaker opens", *words(rng, 5)]
    # The texts are long enough to fill several runs. "unseen" appears only in a held-out document.
    texts = [" ".join(rng.choices(phrases, k=9000)) for _ in range(12)] + [
        "unseen",
        None,
    ]
    rdd = spark.sparkContext.parallelize(enumerate(texts), 1).map(
        lambda row: rows_read.add(1) or row
    )
    docs = spark.createDataFrame(rdd, "doc_id bigint, text string")

    tree = fit_suffix_tree(docs, params, broadcast_rows=6, training="doc_id % 4 != 0")
    reference = ReferenceSuffixTree(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], params
    )
    actual = collect_rows(score_documents(docs, tree))
    assert_same_rows(
        actual, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )
    assert rows_read.value == len(texts)


def test_sequence_weight_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(suffix_tree, "_hashes", lambda columns: np.sum(columns, axis=0))
    lookup_table = pa.table(
        {
            "key": suffix_tree._encode_keys(np.array([[1, 3], [3, 1]])),
            "weight": [0.5, 2.0],
        }
    )
    weights = suffix_tree._get_sequence_weights(
        np.array([[3, 2, 1, 9], [1, 2, 3, 9]]), lookup_table
    )
    np.testing.assert_array_equal(weights, [2.0, np.nan, 0.5, np.nan])


def test_sequence_counting_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        suffix_tree, "_hashes", lambda columns: np.sum(columns, 0, np.uint64)
    )
    partial_counts = suffix_tree._partial_counts(
        np.array([[1, 1, 3, 1, 2], [3, 3, 1, 3, 2]])
    )
    assert sorted(suffix_tree._sum_by_key(partial_counts).T.tolist()) == [
        [1, 3, 3],
        [2, 2, 1],
        [3, 1, 1],
    ]


def test_learns_rare_phrase_in_large_corpus(spark):
    text_expr = "IF(id < 5, 'breaker opens', repeat('a b ', 500)) AS text"
    tree = fit_suffix_tree(spark.range(6005).selectExpr(text_expr))
    assert tree.train_tokens > 6_000_000
    docs = make_documents_df(spark, [(1, "breaker opens"), (2, "opens breaker")])
    phrase_score, reversed_score = (
        row[-1] for row in collect_rows(score_documents(docs, tree))
    )
    assert phrase_score > reversed_score + 5


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    tree = fit_suffix_tree(make_documents_df(spark, []))
    assert collect_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert collect_rows(score_documents(make_documents_df(spark, []), tree)) == []


def test_outperforms_unigram_baseline_on_held_out_text(spark, training_dir):
    texts = dict(read_sample_rows(training_dir, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for n in texts.keys() - held_out for token in tokenize(texts[n])
    )
    total, expected = counts.total(), []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        probs = (
            (counts[token] + 0.1) / (total + 0.1 * len(counts) + 0.1)
            for token in tokens
        )
        unigram_score = sum(map(math.log10, probs))
        in_vocab_count = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(tokens),
                in_vocab_count,
                total,
                unigram_score,
            )
        )

    scores = collect_rows(queries.suffix_tree_scores(spark, training_dir))
    assert_same_rows([row[:-1] for row in scores], expected)
    unigram_score, tree_score = (
        sum(row[n] for row in scores if row[1]) for n in (-2, -1)
    )
    assert tree_score > 0.98 * unigram_score

"""Language identification using logistic regression on character n-grams.

Each text is represented as an L2-normalised TF-IDF vector of hashed n-grams, with sublinear term
frequency. Document frequencies are computed over all labelled texts. The weights are trained on a
sample with FTRL-Proximal (McMahan et al.), whose elastic-net penalty keeps them sparse. Shards of
the sample are trained in parallel and averaged after each epoch. Part of the sample is held out to
calibrate the predicted probabilities with temperature scaling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from gridhouse.functions.literals import literal
from gridhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    rebatch_by_size,
)
from gridhouse.llm.documents import DOC_KEY_EXPRS, TEXT, exclude_documents
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import intermediates, materialize_and_count

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Together with the feature count, this limits the size of the collected and broadcast model.
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_NUM_FEATURES = 1 << FEATURE_BITS
_HAS_LETTER = rf"{TEXT} RLIKE '\\p{{L}}'"
_EXAMPLES_PER_SHARD = 2000
_MINI_BATCH_SIZE = 16
_CALIBRATION_MODULUS = 10
_TEMPERATURES = np.geomspace(0.05, 20, 61)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `examples_per_language` caps the sample of distinct labelled texts.

    `alpha` and `beta` set the per-coordinate learning rate; `l1` and `l2` set the regularisation.
    """

    examples_per_language: int = 3000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class _SparseMatrix(NamedTuple):
    """A sparse matrix with one row per text and entries sorted by row. No row is empty."""

    starts: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of `weights`, returning an array of shape (texts, languages)."""
        products = (
            self.values * lang_weights[self.features] for lang_weights in weights
        )
        return np.column_stack(
            [np.add.reduceat(terms, self.starts) for terms in products]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has shape (languages, features) and `idf` (features,)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated logits for a batch of texts."""
        return _tfidf_vectors(texts, self.idf).times(self.weights).astype(np.float64)

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language and its probability for each text in a batch."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predicted_langs, UNDETERMINED),
            "score": pc.if_else(has_letter, pa.array(probs.max(axis=1)), 0.0),
        }


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    If there are no such rows, the model has no languages. Raises `ValueError` if there are more
    than `MAX_LANGUAGES` distinct labels.
    """
    labelled = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        f"{TEXT} AS text", "string(lang) AS lang"
    )
    lang_counts = _collect_language_counts(labelled)
    model = LanguageModel(
        languages=tuple(row.lang for row in lang_counts),
        idf=_compute_idf(labelled, sum(row.texts for row in lang_counts)),
        weights=np.zeros((len(lang_counts), _NUM_FEATURES), np.float32),
    )
    if not lang_counts:
        return model
    with intermediates(docs.sparkSession):
        sample = _stratified_sample(labelled, lang_counts, config.examples_per_language)
        sample, num_examples = materialize_and_count(
            sample, "examples", "NOT set_aside"
        )
        model = _fit_weights(
            model, sample.filter("NOT set_aside"), num_examples, config
        )
        return _calibrate(model, sample.filter("set_aside"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for each document.

    Texts without letters are `UNDETERMINED` with score 0, as are all texts if the model has no
    languages. Ties are broken by language sort order. See the `documents` module for edge cases.
    """
    return _predict(docs, model, "doc_id")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents whose language is identified with a score of at least `min_score`.

    A model with no languages cannot score texts, so only texts without letters are dropped then.
    """
    if not model.languages:
        return docs.filter(_HAS_LETTER)
    predictions = _predict(docs, model, *DOC_KEY_EXPRS)
    rejected = predictions.filter(
        f"lang_pred = '{UNDETERMINED}' OR score < {min_score}"
    )
    return exclude_documents(docs, rejected)


def _predict(
    docs: DataFrame, model: LanguageModel, *passthrough_exprs: str
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.selectExpr(*passthrough_exprs, f"{TEXT} AS text")
    added_schema = "lang_pred string, score double"
    return map_texts(
        texts, lambda batch: broadcast_model.value.predict(batch), added_schema
    )


def _collect_language_counts(labelled: DataFrame) -> list[Row]:
    """Collect the total (`texts`) and approximate distinct (`different`) counts, sorted by `lang`."""
    counts = aggregate(
        labelled, ["lang"], texts="count(*)", different="approx_count_distinct(text)"
    )
    lang_counts = counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    return lang_counts


def _compute_idf(labelled: DataFrame, num_texts: int) -> np.ndarray:
    """Compute each feature's inverse document frequency over all `num_texts` labelled rows."""

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in rebatch_by_size(batches, "text"):
            doc_freqs += np.bincount(
                _count_ngrams(batch["text"]).features, minlength=_NUM_FEATURES
            )
        active_features = np.flatnonzero(doc_freqs)
        yield {"feature": active_features, "holders": doc_freqs[active_features]}

    counts = map_batches(
        labelled.select("text"), count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = aggregate(counts, ["feature"], holders="sum(holders)").toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + num_texts) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, lang_counts: Sequence[Row], max_per_language: int
) -> DataFrame:
    """Sample distinct texts for each language by hash.

    Returns `text`, `label`, `place` (row number within the label) and `set_aside` (holdout flag).
    Sampling fractions are based on distinct counts, so duplicates cannot skew the sample.
    """
    label_entries = ", ".join(
        f"{literal(row.lang)}, {label}" for label, row in enumerate(lang_counts)
    )
    fractions = ", ".join(
        f"{max_per_language / row.different!r}D" for row in lang_counts
    )
    sampled = labelled.selectExpr(
        "text", f"map({label_entries})[lang] AS label"
    ).filter(
        f"shiftrightunsigned(xxhash64(text), 11) / {2**53} < array({fractions})[label]"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64(text)) AS place"
    )
    ranked = (
        sampled.distinct()
        .selectExpr("*", rank_expr)
        .filter(f"place <= {max_per_language}")
    )
    return ranked.selectExpr("*", f"place % {_CALIBRATION_MODULUS} = 0 AS set_aside")


def _fit_weights(
    model: LanguageModel, examples: DataFrame, num_examples: int, config: TrainingConfig
) -> LanguageModel:
    """Fit the weights with FTRL-Proximal, averaging the shard updates after each epoch.

    FTRL keeps two accumulators per weight: z, the sum of adjusted gradients (column `pull`), and
    n, the sum of squared gradients (column `squares`).
    """
    num_shards = max(1, math.ceil(num_examples / _EXAMPLES_PER_SHARD))
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(config.epochs):
        shuffled = examples.selectExpr(
            "text", "label", f"xxhash64(label, place, {epoch}) AS turn"
        )
        deltas = _train_epoch(shuffled, num_shards, model.idf, state, config)
        for accumulator, name in zip(state.reshape(2, -1), ("pull", "squares")):
            accumulator[deltas["cell"].to_numpy()] += (
                deltas[name].to_numpy() / num_shards
            )
    return replace(model, weights=_solve_ftrl_weights(*state, config))


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    idf: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
) -> pa.Table:
    """Train each shard for one epoch and return the summed deltas to the FTRL state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> Columns:
        idf, initial_state = broadcast_state.value
        local_state = initial_state.copy()
        for batch in shard.sort_by("turn").to_batches(_MINI_BATCH_SIZE):
            _step(
                local_state,
                _tfidf_vectors(batch["text"], idf),
                batch["label"].to_numpy(),
                config,
            )
        delta_z, delta_n = (
            (local_state - initial_state).reshape(2, -1).astype(np.float64)
        )
        indices = np.flatnonzero((delta_z != 0) | (delta_n != 0))
        return {"cell": indices, "pull": delta_z[indices], "squares": delta_n[indices]}

    sharded = examples.selectExpr("*", f"pmod(turn, {num_shards}) AS shard")
    deltas = map_groups(
        sharded, ["shard"], train_shard, "cell bigint, pull double, squares double"
    )
    totals = aggregate(
        deltas, ["cell"], pull="sum(pull)", squares="sum(squares)"
    ).toArrow()
    broadcast_state.unpersist()
    return totals


def _step(
    state: np.ndarray,
    vectors: _SparseMatrix,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Update the FTRL state in place for the features present in a mini-batch."""
    active_features, columns = np.unique(vectors.features, return_inverse=True)
    z, n = state[:, :, active_features]
    weights = _solve_ftrl_weights(z, n, config)
    errors = np.exp(_log_softmax(vectors._replace(features=columns).times(weights)))
    errors[np.arange(len(labels)), labels] -= 1
    gradient = np.stack(
        [np.bincount(columns, vectors.values * e[vectors.rows]) for e in errors.T]
    )
    new_n = n + gradient**2
    z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
    state[:, :, active_features] = z, new_n


def _solve_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus regularisation."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Select the temperature that minimises log loss, defaulting to 1 if there are no examples.

    Labels are smoothed as in Platt scaling, so a perfectly classified sample does not drive the
    temperature to zero.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_losses(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text"):
            logits = broadcast_model.value.logits(batch["text"])
            labels = batch["label"].to_numpy()
            label_losses, uniform_losses = [], []
            for temperature in _TEMPERATURES:
                neg_log_probs = -_log_softmax(logits / temperature)
                label_losses.append(neg_log_probs[np.arange(len(labels)), labels].sum())
                uniform_losses.append(neg_log_probs.mean(axis=1).sum())
            sizes = np.full(len(label_losses), len(labels))
            yield {
                "temperature": _TEMPERATURES,
                "right": label_losses,
                "uniform": uniform_losses,
                "size": sizes,
            }

    schema = "temperature double, right double, uniform double, size bigint"
    loss_expr = "sum(right) + sum(uniform) / sum(size)"
    totals = aggregate(
        map_batches(examples, compute_losses, schema), ["temperature"], loss=loss_expr
    ).collect()
    broadcast_model.unpersist()
    _, best_temperature = min(
        ((row.loss, row.temperature) for row in totals), default=(0.0, 1.0)
    )
    return replace(model, temperature=best_temperature)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseMatrix:
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.add.reduceat(values * values, counts.starts))
    return counts._replace(values=values / norms[counts.rows])


def _count_ngrams(texts: pa.Array) -> _SparseMatrix:
    """Count the hashed n-grams in a batch of texts, lower-cased and space-padded at both ends.

    The row index and feature index are packed into 32 bits; batches are small enough for this.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys, [len(text) for text in padded])
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_text = char_row_keys[: len(hashes)] == char_row_keys[offset:]
        keys.append((char_row_keys[offset:] | hashes >> 32 - FEATURE_BITS)[within_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys >> FEATURE_BITS).astype(np.intp)
    features = (keys % _NUM_FEATURES).astype(np.intp)
    return _SparseMatrix(np.searchsorted(keys, row_keys), rows, features, counts)

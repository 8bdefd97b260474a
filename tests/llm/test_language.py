"""Tests for language identification, evaluated on held-out text."""

import zlib
from dataclasses import replace
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from gridhouse.llm import queries
from gridhouse.llm.language import (
    MAX_LANGUAGES,
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows

# Synthetic languages with overlapping alphabets, so that short texts are ambiguous.
ALPHABETS = {
    "aa": "abcdefghijklmnop",
    "bb": "abcdefghijklmnéz",
    "cc": "abcdefghijklmöüß",
}


def make_labelled_rows(seeds):
    languages = list(ALPHABETS)
    return [
        (n, random_text(n, 1 + n % 7, ALPHABETS[languages[n % 3]]), languages[n % 3])
        for n in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "zz"),
        (2, "4", "zz"),
    ]
    return make_documents_df(
        spark, make_labelled_rows(range(3000)) + invalid_rows, "lang string"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_language_of_held_out_documents(spark, training_dir):
    labels = dict(read_sample_rows(training_dir, "documents", "doc_id", "lang"))
    actual = collect_rows(queries.document_languages(spark, training_dir))
    folds = [(n, zlib.crc32(b"%d" % n) % 5 == 0) for n in sorted(labels)]
    assert [row[:2] for row in actual] == folds
    assert (
        mean(language == labels[n] for n, held_out, language, _ in actual if held_out)
        >= 0.98
    )


def test_temperature_scaling_calibrates_scores(model):
    _, texts, labels = zip(*make_labelled_rows(range(5000, 7000)))

    def calibration_error(classifier):
        predictions = classifier.predict(pa.array(texts))
        accuracy = np.mean(np.array(predictions["lang_pred"]) == labels)
        assert accuracy > 0.8
        return abs(np.mean(predictions["score"]) - accuracy)

    assert model.languages == tuple(ALPHABETS) and calibration_error(model) < 0.05
    assert calibration_error(replace(model, temperature=4 * model.temperature)) > 0.1


def test_higher_l1_penalty_increases_sparsity(training, model):
    sparse_model = fit_language_model(training, TrainingConfig(epochs=1, l1=1.0))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 10
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = make_labelled_rows(range(600))
    duplicates_df = spark.range(100_000).selectExpr(
        "id", f"'{rows[1][1]}'", f"'{rows[1][2]}'"
    )
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows).union(
        duplicates_df
    )
    model = fit_language_model(docs, TrainingConfig(examples_per_language=200))
    held_out = pa.array(
        random_text(n, 20, ALPHABETS[rows[1][2]]) for n in range(5000, 5100)
    )
    assert model.predict(held_out)["lang_pred"].to_pylist().count(rows[1][2]) >= 95


def test_texts_without_letters_are_undetermined(spark, model):
    actual = collect_rows(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in actual
    )
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0.0) for n in range(9001, 9005)
    ]
    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []


def test_drops_non_alphabetic_and_unknown_language_texts(spark, model):
    valid_rows = [
        (n, random_text(n, 40, alphabet))
        for n, alphabet in enumerate(ALPHABETS.values())
    ] * 2
    docs = make_documents_df(
        spark, [*valid_rows, *EDGE_CASE_ROWS[:4], (77, "電力系統の周波数を監視する")]
    )
    assert collect_rows(drop_unidentified(docs, model)) == collect_rows(
        make_documents_df(spark, valid_rows)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "one", "aa")], ("aa", 1))]
)
def test_fits_model_with_zero_or_one_label(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows, "lang string"))
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(5, "text")]), model)
    ) == [(5, *expected)]


def test_model_without_labels_drops_only_non_alphabetic_texts(spark):
    docs = make_documents_df(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], "lang string"
    )
    expected_df = docs.filter("doc_id IS NULL OR doc_id > 9004")
    assert collect_rows(
        drop_unidentified(docs, fit_language_model(docs))
    ) == collect_rows(expected_df)


def test_raises_when_label_count_exceeds_max_languages(spark):
    rows = [(n, "text", f"label {n}") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match=f"{MAX_LANGUAGES} languages"):
        fit_language_model(make_documents_df(spark, rows, "lang string"))

"""Test the language ID model's gradients against finite differences, and its predictions on held-out texts."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollcall.llm.gru import (
    PADDING,
    Weights,
    compute_gradient,
    init_weights,
    predict_position_probabilities,
)
from rollcall.llm.language import Training, identify_languages, train_language_id_model
from rollcall.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)

FAST_TRAINING = Training(steps=60, texts_per_language=20)
LABELLED_DOCUMENTS = [
    (seed, generate_text(seed, 60, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_id_model(
        with_conflicting_columns(
            table(spark, LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
        ),
        FAST_TRAINING,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(param.astype(np.float64) for param in init_weights(4, 3, rng)))
    windows = rng.integers(5, size=(7, 4))
    labels = np.array([0, 1, 2, 1])
    windows[4:, 0] = PADDING

    def compute_loss(perturbed_weights):
        probabilities = predict_position_probabilities(perturbed_weights, windows)[
            :, labels, np.arange(4)
        ]
        return -np.log(probabilities[windows != PADDING]).mean()

    for name, gradient in compute_gradient(weights, windows, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5, abs=0
        )


def test_prediction_is_bidirectional_and_ignores_padding(model):
    def predict_second_position(*symbols):
        return predict_position_probabilities(
            model.weights, np.array(symbols)[:, None]
        )[1, :, 0]

    assert predict_second_position(*b"kal", PADDING, PADDING) == pytest.approx(
        predict_second_position(*b"kal")
    )
    assert predict_second_position(*b"zal") != pytest.approx(
        predict_second_position(*b"kal")
    )
    assert predict_second_position(*b"kac") != pytest.approx(
        predict_second_position(*b"kal")
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (seed, generate_text(seed, 12, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 10, 500)
    ]
    rows.append((0, generate_text(1, 3000, "aa") + generate_text(2, 9000, "bb"), "bb"))
    predictions = (
        identify_languages(table(spark, rows), model, keep=["doc_id", "lang"])
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.lang_pred == row.lang for row in predictions)
    assert predictions[0].probabilities == pytest.approx([0.22, 0.78, 0], abs=0.05)


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)),
        model,
        keep=["text", "score"],
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[1:3] == ("und", 0)
        )
    assert identify_languages(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([(1, "42", "aa")], ("und", 0)),
        (LABELLED_DOCUMENTS[:1], ("aa", 1)),
    ],
)
def test_fewer_than_two_languages(spark, rows, expected):
    predictions = identify_languages(
        table(spark, [(1, "words")]),
        train_language_id_model(table(spark, rows), FAST_TRAINING),
    )
    assert sorted_rows(predictions.select("lang_pred", "score")) == [expected]


def test_training_is_independent_of_row_order_and_ids(spark, model):
    renumbered = [
        (7, *row[1:]) for row in reversed(LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    ]
    assert all(
        map(
            np.array_equal,
            train_language_id_model(table(spark, renumbered), FAST_TRAINING).weights,
            model.weights,
        )
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_id_model(
            table(spark, LABELLED_DOCUMENTS), replace(FAST_TRAINING, max_languages=2)
        )


def test_language_id_query_is_accurate_on_held_out_split(spark, medium):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist()
    }
    predictions = language_id(spark, medium).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

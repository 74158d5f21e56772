"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from habitlens.llm import gru, plans
from habitlens.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, make_df, generate_text
from tests.support import physical_plan, read_records


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [
        (0, generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(1, None, "west"), (2, "123", "west"), (3, generate_text(rng, 40), None)]
    return fit_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, rows, clashing="lot excerpt"), steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(*(w.astype(np.float64) for w in gru.init_network(3, 2, rng)))
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, 5)
    windows[4:, 0] = gru.PAD

    def compute_loss():
        label_probs = gru.predict_positions(network, windows)[labels, :, np.arange(5)].T
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for weights, gradient in zip(network, gru.gradients(network, windows, labels)):
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_change_predictions():
    network = gru.init_network(4, 3, np.random.default_rng(0))
    window = np.array([[7], [8], [9]])
    padded_probs = gru.predict_positions(network, np.vstack([window, [[gru.PAD]] * 2]))
    assert padded_probs[:, :3] == pytest.approx(
        gru.predict_positions(network, window), abs=1e-6
    )
    assert not padded_probs[:, 3:].any()


def test_predicts_from_full_text_and_returns_und_without_letters(spark, model):
    rng = Random(7)
    mostly_east = (
        f"{generate_text(rng, 2000, 'north')} {generate_text(rng, 20_000, 'east')}"
    )
    texts = [
        None,
        "",
        "12 + 34 🙂",
        mostly_east,
        *[generate_text(rng, 30, "north")] * 2,
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, t, "south") for t in texts],
        clashing="score lang_pred",
    )
    predictions_df = identify_language(docs_df, model)
    actual = [(row.lang_pred, row.score) for row in predictions_df.collect()]
    assert model.languages == sorted(SYLLABLES)
    assert actual[:3] == [("und", 0.0)] * 3
    assert [language for language, score in actual if score > 0.7] == [
        "east",
        "north",
        "north",
    ]
    assert physical_plan(predictions_df.filter("score > 0")).count("predict(") == 1


def test_training_ignores_row_order_and_handles_one_or_no_labels(spark):
    rng = Random(8)
    rows = [
        (n, generate_text(rng, 9, language), language)
        for n, language in enumerate([*SYLLABLES] * 9)
    ]
    models = [
        fit_language_model(
            make_df(spark, DOCUMENTS_SCHEMA, ordered_rows), sample_rows=12, steps=2
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert np.array_equal(*(fitted.network.inputs for fitted in models))
    for label, expected in (("south", ("south", 1.0)), (None, ("und", 0.0))):
        docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "sol", label)])
        assert (
            identify_language(docs_df, fit_language_model(docs_df)).first()[-2:]
            == expected
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    predictions = plans.language_id(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )

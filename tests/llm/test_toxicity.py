"""Test the convolutional toxicity classifier: gradients, word-order sensitivity and held-out accuracy."""

import numpy as np
import pytest

from mastlens.llm.convolution import (
    EMBEDDING_SIZE,
    FILTER_WIDTHS,
    ConvolutionalClassifier,
    hash_word_features,
)
from mastlens.llm.language import LanguageIdentifier
from mastlens.llm.queries import toxicity_scores
from mastlens.llm.selection import bounded_sample
from mastlens.llm.toxicity import (
    calibrate_threshold,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    encode_texts,
    column,
    make_corpus,
    random_text,
    stored,
)
from tests.support import get_sample_dir

EMPTY_LANGUAGE_IDENTIFIER = LanguageIdentifier({})
# An insult made up for the tests.
TOXIC_WORD = "grumblewort"


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    features = hash_word_features(
        encode_texts([random_text(12, seed, "ab") for seed in range(8)])
    )
    labels = np.arange(8) % 2
    network = ConvolutionalClassifier(features, labels, np.random.default_rng(0))
    network.embeddings, network.filters = network.embeddings.astype(
        float
    ), network.filters.astype(float)
    network.filter_biases += 0.1
    dense_grads, embedding_indices, embedding_grads = network.gradients(
        features, labels
    )

    def estimate_gradient(params, index):
        losses = []
        for step in (1e-7, -1e-7):
            params[index] += step
            losses.append(
                np.logaddexp(0, network.logits(features) * (1 - 2 * labels)).mean()
            )
        return (losses[0] - losses[1]) / 1e-7

    for name, index in [
        ("bias", 0),
        ("weights", 9),
        ("filter_biases", 3),
        ("filters", (20, 30)),
    ]:
        assert estimate_gradient(getattr(network, name), index) == pytest.approx(
            np.atleast_1d(dense_grads[name])[index], abs=1e-6
        )
    expected = embedding_grads[embedding_indices == embedding_indices[0], 0].sum()
    assert estimate_gradient(
        network.embeddings, (embedding_indices[0], 0)
    ) == pytest.approx(expected, abs=1e-6)


def test_logits_match_reference_forward_pass():
    train_features = hash_word_features(
        encode_texts([random_text(12, seed, "ab") for seed in range(8)])
    )
    rng = np.random.default_rng(0)
    network = ConvolutionalClassifier(train_features, np.arange(8) % 2, rng)
    network.filter_biases += rng.normal(0, 0.1, len(network.filter_biases))
    embeddings = dict(zip(network.buckets, network.embeddings))
    zero_vector = np.zeros(EMBEDDING_SIZE)
    widths = np.repeat(FILTER_WIDTHS, len(network.filters) // len(FILTER_WIDTHS))

    def compute_reference_logit(features):
        vectors = [
            embeddings.get(bucket, zero_vector)
            for bucket in network._word_or_stem(features)
        ] + [zero_vector] * max(widths)
        logit = network.bias[0]
        for width, weights, bias, output_weight in zip(
            widths, network.filters, network.filter_biases, network.weights
        ):
            windows = (
                np.concatenate(vectors[start : start + width])
                for start in range(len(features) + 1)
            )
            logit += output_weight * max(
                0, bias + max(window @ weights[: len(window)] for window in windows)
            )
        return logit

    test_features = hash_word_features(
        encode_texts(
            [
                None,
                "ab",
                "unseen words",
                *(random_text(30, seed, "ab") for seed in range(20, 25)),
            ]
        )
    )
    assert network.logits(test_features) == pytest.approx(
        list(map(compute_reference_logit, test_features)), abs=1e-5
    )


def test_wide_filters_learn_word_order():
    labels = np.arange(400) % 2
    rng = np.random.default_rng(0)
    phrases = ["sour you", "you sour"]
    features = hash_word_features(
        encode_texts(
            [
                f"{random_text(8, n)} {phrases[n % 2]} {random_text(8, 1000 + n)}"
                for n in range(400)
            ]
        )
    )
    network = ConvolutionalClassifier(features[:300], labels[:300], rng)
    network.train(features[:300], labels[:300], 30, rng)
    assert np.mean((network.logits(features[300:]) > 0) == labels[300:]) >= 0.95


def test_stem_fallback_flags_unseen_inflection_but_not_common_benign_word():
    clean_texts = [f"{random_text(20, n)} grumbled" for n in range(60)]
    toxic_texts = [f"{random_text(20, 100 + n)} {TOXIC_WORD}{n}" for n in range(60)]
    model = train_toxicity(
        encode_texts(clean_texts + toxic_texts),
        np.repeat([0, 1], 60),
        0.5,
        EMPTY_LANGUAGE_IDENTIFIER,
        epochs=4,
        seed=0,
    )
    assert model.score(encode_texts([f"you {TOXIC_WORD}ish one", "you grumbled"]))[
        1
    ].tolist() == [1, 0]


def test_trains_with_one_example_per_class():
    model = train_toxicity(
        encode_texts(["", TOXIC_WORD]),
        np.arange(2),
        0.5,
        EMPTY_LANGUAGE_IDENTIFIER,
        epochs=1,
        seed=0,
    )
    assert 0 <= model.score([b"any"])[0][0] <= 1


def test_calibrate_threshold_fits_labels_and_keeps_default_without_data():
    logits = np.repeat([2.0, 6.0], 50)
    labels = np.repeat([0, 1], 50)
    assert 3 < calibrate_threshold(logits, labels, np.ones(100), 0.0) < 5
    assert calibrate_threshold(logits[:0], labels[:0], np.ones(0), 1.5) == 1.5


def test_flags_toxic_word_at_end_of_long_text_but_not_edge_case_texts(spark):
    texts = [random_text(30, n) + f" {TOXIC_WORD}" * (n % 2) for n in range(100)] + [
        None
    ]
    labels = [(n, n % 2) for n in range(101)] + [
        (1, 1),
        (3, 0),
        (None, 1),
        (4, None),
        (6, 7),
        (999, 1),
    ]
    model = fit_toxicity(
        make_corpus(spark, texts),
        make_labels_df(spark, labels),
        LanguageIdentifier({"xx": random_text(99, 0)}),
    )
    assert "xx" in model.thresholds
    long_text = random_text(100_000, 777)
    scored_df = score_toxicity(
        make_corpus(
            spark,
            [f"{long_text} {TOXIC_WORD.upper()}!", long_text, *EDGE_CASE_TEXTS],
            score="clash",
        ),
        model,
    )
    assert column(scored_df, "predicted") == [1] + [0] * (1 + len(EDGE_CASE_TEXTS))


def test_language_missing_from_training_sample_is_calibrated_on_its_own_labels(spark):
    identifier = LanguageIdentifier(
        {"xx": random_text(99, 0), "yy": random_text(99, 0, "αβγδεζ")}
    )
    base_texts = [random_text(30, n) + f" {TOXIC_WORD}" * (n % 2) for n in range(100)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    sampled_ids = {
        row.doc_id for row in bounded_sample(labels_df, "toxic", "doc_id", 20).collect()
    }

    def fit_threshold(label):
        rare_language_ids = {
            n for n in range(100) if n not in sampled_ids and n % 2 == label
        }
        texts = [
            random_text(30, n, "αβγδεζ") if n in rare_language_ids else text
            for n, text in enumerate(base_texts)
        ]
        model = fit_toxicity(
            make_corpus(spark, texts), labels_df, identifier, sample_rows=20
        )
        assert model.score(encode_texts([random_text(30, 777, "αβγδεζ")]))[
            1
        ].tolist() == [label]
        return model.thresholds["yy"]

    assert fit_threshold(1) < fit_threshold(0)


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([(0, 1)], 1)])
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, predicted):
    documents_df = make_corpus(spark, ["one", None])
    model = fit_toxicity(
        documents_df, make_labels_df(spark, labels), EMPTY_LANGUAGE_IDENTIFIER
    )
    assert column(score_toxicity(documents_df, model), "predicted") == [predicted] * 2
    assert score_toxicity(make_corpus(spark, []), model).count() == 0


def test_held_out_precision_and_recall(spark):
    data_dir = get_sample_dir("sf0.1")
    scores_pdf = (
        toxicity_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(stored(data_dir, "labels").to_pandas())
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (
        held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.9
        and held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() >= 0.9
    )

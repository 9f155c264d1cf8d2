"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from mastlens.llm.arrays import lengths_of, sigmoid
from mastlens.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    apply_text_udf,
    utf8,
    with_struct_fields,
)
from mastlens.llm.convolution import ConvolutionalClassifier, hash_word_features
from mastlens.llm.language import LanguageIdentifier
from mastlens.llm.selection import bounded_sample, build_id_lookup

_CALIBRATION_FOLDS = 3
# The logit histogram's bin width matches the step size of the threshold grid search.
_BINS_PER_LOGIT = 20


@dataclass
class ToxicityModel:
    """A classifier and its logit thresholds. Language is detected from the text, never read from a column."""

    identifier: LanguageIdentifier
    network: ConvolutionalClassifier | None = None
    default_threshold: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    # Out-of-fold logit of each training text, keyed by text hash.
    fold_logits: dict[bytes, float] = field(default_factory=dict)

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Return the network's logit for each text."""
        if self.network is None or not texts:
            return np.zeros(len(texts))
        batch_slices = slice_by_size(lengths_of(texts), SLICE_BYTES // 4)
        return np.concatenate(
            [
                self.network.logits(hash_word_features(texts[batch]))
                for batch in batch_slices
            ]
        )

    def evidence(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and logit, using out-of-fold logits for texts seen in training."""
        hashes = map(xxhash.xxh3_128_digest, texts)
        logits = np.fromiter(
            map(self.fold_logits.get, hashes, self.logits(texts)), float
        )
        return self.identifier.identify(texts)[0], logits

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return scores and binary predictions. Scores are shifted so that each language's threshold maps to 0.5."""
        languages, _ = self.identifier.identify(texts)
        thresholds = [
            self.thresholds.get(language, self.default_threshold)
            for language in languages
        ]
        scores = sigmoid(self.logits(texts) - thresholds)
        return scores, (scores >= 0.5).astype(np.int32)


def calibrate_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Grid-search the threshold that minimises the weighted, smoothed error, regularised towards ``prior``."""
    shifts = np.linspace(-8, 8, 321)
    margins = (2 * labels - 1) * (logits - prior - shifts[:, None])
    return float(
        prior + shifts[np.argmin(sigmoid(-2 * margins) @ weights + 0.1 * shifts**2)]
    )


def train_toxicity(
    texts: list[bytes],
    labels: np.ndarray,
    toxic_rate: float,
    identifier: LanguageIdentifier,
    epochs: int,
    seed: int,
) -> ToxicityModel:
    """Train on a sample sorted by label, and calibrate the thresholds for a corpus with base rate ``toxic_rate``.

    Calibration uses out-of-fold logits, so every text is used for both training and calibration.
    """
    if len(set(labels)) < 2:
        return ToxicityModel(
            identifier,
            default_threshold=float(np.log((1.02 - toxic_rate) / (toxic_rate + 0.01))),
        )
    batch_slices = slice_by_size(lengths_of(texts), SLICE_BYTES)
    features = [
        text_features
        for batch in batch_slices
        for text_features in hash_word_features(texts[batch])
    ]

    def train_on_subset(indices: np.ndarray) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        train_features = [features[i] for i in indices]
        network = ConvolutionalClassifier(train_features, labels[indices], rng)
        network.train(train_features, labels[indices], epochs, rng)
        return ToxicityModel(identifier, network)

    indices = np.arange(len(texts))
    logits = np.zeros(len(texts))
    for fold in range(_CALIBRATION_FOLDS):
        holdout = slice(fold, None, _CALIBRATION_FOLDS)
        logits[holdout] = train_on_subset(np.delete(indices, holdout)).logits(
            texts[holdout]
        )

    model = train_on_subset(indices)
    languages = np.concatenate(
        [identifier.identify(texts[batch])[0] for batch in batch_slices]
    )
    model.fold_logits = dict(zip(map(xxhash.xxh3_128_digest, texts), logits.tolist()))
    weights = np.where(
        labels == 1, toxic_rate / labels.mean(), (1 - toxic_rate) / (1 - labels.mean())
    )
    model.default_threshold = calibrate_threshold(logits, labels, weights, 0.0)
    for language in sorted(set(languages)):
        mask = languages == language
        model.thresholds[language] = calibrate_threshold(
            logits[mask], labels[mask], weights[mask], model.default_threshold
        )
    return model


def _calibrate_model(labelled_df: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Recalibrate the thresholds on all (``text``, ``label``) rows. Only histogram counts reach the driver."""
    scored_df = with_struct_fields(
        labelled_df,
        apply_text_udf(
            model.evidence, "language string, logit double", "text", budget=1 << 21
        ),
    )
    binned_logit = (F.round(col("logit") * _BINS_PER_LOGIT) / _BINS_PER_LOGIT).alias(
        "logit"
    )
    counts = (
        scored_df.groupBy("language", "label", binned_logit)
        .count()
        .toArrow()
        .to_pandas()
    )

    def fit_threshold(histogram: pd.DataFrame, prior: float) -> float:
        return calibrate_threshold(
            *histogram.groupby(["logit", "label"], as_index=False)["count"]
            .sum()
            .to_numpy()
            .T,
            prior,
        )

    default_threshold = fit_threshold(counts, 0.0)
    thresholds = {
        language: fit_threshold(group, default_threshold)
        for language, group in counts.groupby("language")
    }
    return replace(model, default_threshold=default_threshold, thresholds=thresholds)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    key_col: str = "doc_id",
    label_col: str = "toxic",
    sample_rows: int = 3_000,
    sample_bytes: int = 16 << 20,
    epochs: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``; other labels and null keys are ignored.

    The network trains on a bounded sample: per class, at most ``sample_rows`` keys and at most ``sample_bytes`` of
    deduplicated, untruncated text. Thresholds are calibrated on all labelled rows. A key with conflicting labels is
    treated as toxic. If the sample lacks either class, every text gets the same score, which is close to the toxic
    rate of the labels, or to 0 if there are no labels.
    """
    texts_df = documents.select(col(key_col).alias("key"), utf8(text_col).alias("text"))
    labels_df = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    labels_df = (
        labels_df.groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("key").distinct(), "key")
    )
    toxic_rate = labels_df.agg(avg("label")).first()[0] or 0.0

    sampled_df = texts_df.join(
        broadcast(bounded_sample(labels_df, "label", "key", sample_rows)), "key"
    )
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy(xxhash64("text"))
    )
    deduplicated_df = (
        sampled_df.select("label", "text")
        .distinct()
        .withColumn("so_far", cumulative_bytes)
    )
    sample = deduplicated_df.where(col("so_far") <= sample_bytes).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("label", "so_far", "text")]
    )
    texts = sample["text"].to_pylist()
    sample_labels = sample["label"].to_numpy()
    model = train_toxicity(texts, sample_labels, toxic_rate, identifier, epochs, seed)
    return (
        model
        if model.network is None
        else _calibrate_model(texts_df.join(build_id_lookup(labels_df), "key"), model)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when the score is at least 0.5.

    A single toxic passage makes the whole text toxic, regardless of its length. Null and empty texts get the same
    score as a text of out-of-vocabulary words.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(
            model.score, "score double, predicted int", text_col, budget=1 << 21
        ),
    )

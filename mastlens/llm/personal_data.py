"""PII detection and redaction with weak supervision, which requires no hand-labelled spans.

Labeling functions vote on candidate spans, and Spark counts the vote patterns across the corpus. From those counts,
expectation-maximisation (EM) estimates each labeler's reliability per entity type. The resulting soft labels are used
to train a span classifier.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, inline

from mastlens.llm.arrays import sigmoid
from mastlens.llm.batches import (
    decode_utf8,
    unused_column_name,
    apply_text_udf,
    with_struct_fields,
)
from mastlens.llm.personal_spans import KINDS, LABELERS, Candidate, find_candidate_spans
from mastlens.llm.selection import bounded_sample
from mastlens.runtime import checkpoint

_FEATURE_BUCKETS = 1 << 16
# Pseudo-count prior: each labeler starts with 16 correct votes out of 20, half of them on PII.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_WORD_SHAPE_PATTERN = re.compile(r"([0-9]+)|([A-Z]+)|([^\W\dA-Z_]+)")
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _hash_features(span: Candidate) -> list[int]:
    """Hash the span's word shape, length, prefix and surrounding context into feature indices."""
    shape = _WORD_SHAPE_PATTERN.sub(
        lambda match: "9Aa"[match.lastindex - 1], span.value
    )
    features = (
        shape,
        len(span.value) // 2,
        span.value[:4],
        span.words_before()[-1:],
        span.before[-2:],
        span.after[:2],
    )
    feature_names = (
        f"{span.kind} {index} {feature}" for index, feature in enumerate(features)
    )
    return [zlib.crc32(name.encode()) % _FEATURE_BUCKETS for name in feature_names]


def _featurize_span(span: Candidate) -> tuple[int, list[int], list[int]]:
    return KINDS.index(span.kind), _apply_labelers(span), _hash_features(span)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy when it does not abstain, and the fraction of spans that are PII.

    Takes vote patterns (1, 0, -1) and their counts. Uses the Dawid-Skene EM algorithm, assuming that labelers make
    independent errors and perform better than chance.
    """
    # Single-vote patterns carry no information about labeler accuracy and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    prior = 0.5
    delta = 1.0
    while delta > 1e-7:
        posteriors = sigmoid(_log_odds(prior) + votes @ _log_odds(reliabilities))
        expected_correct = counts @ (
            (votes > 0) * posteriors[:, None] + (votes < 0) * (1 - posteriors[:, None])
        )
        new_reliabilities = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        new_reliabilities = new_reliabilities.clip(0.55, 0.99)
        new_prior = (counts @ posteriors + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        delta = max(
            np.abs(new_reliabilities - reliabilities).max(), abs(new_prior - prior)
        )
        reliabilities = new_reliabilities
        prior = float(new_prior)
    return reliabilities, prior


@dataclass
class SpanClassifier:
    """Logistic regression over labeler votes and hashed features, along with the label model used to train it.

    ``reliabilities`` and ``vote_weights`` have one row per kind and one column per labeler; ``priors`` has one entry
    per kind. Methods take each candidate's kind as an index into ``KINDS``.
    """

    reliabilities: np.ndarray
    priors: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probabilities(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each candidate is PII."""
        return sigmoid(
            (votes * self.vote_weights[kinds]).sum(axis=1)
            + self.feature_weights[features].sum(axis=1)
        )

    def learn(
        self,
        kinds: np.ndarray,
        votes: np.ndarray,
        features: np.ndarray,
        steps: int = 150,
        ridge: float = 2.0,
    ) -> None:
        """Fit the soft labels. Each span is repeated with zeroed votes so the model can predict from features alone."""
        initial_weights = self.vote_weights.copy()
        targets = np.tile(
            sigmoid(
                _log_odds(self.priors)[kinds]
                + (votes * initial_weights[kinds]).sum(axis=1)
            ),
            2,
        )
        kinds = np.tile(kinds, 2)
        votes = np.vstack([votes, 0 * votes])
        features = np.vstack([features, features])
        kind_one_hot = np.eye(len(KINDS))[:, kinds]
        # Dividing each gradient by an upper bound on its curvature guarantees that every step reduces the loss.
        curvature = (votes.shape[1] + features.shape[1]) / 4
        vote_curvature = curvature * kind_one_hot @ np.abs(votes) + ridge
        feature_curvature = (
            curvature * np.bincount(features.ravel(), minlength=_FEATURE_BUCKETS)
            + ridge
        )
        for _ in range(steps):
            errors = self.probabilities(kinds, votes, features) - targets
            gradients = np.bincount(
                features.ravel(), errors.repeat(features.shape[1]), _FEATURE_BUCKETS
            )
            self.feature_weights -= (
                gradients + ridge * self.feature_weights
            ) / feature_curvature
            self.vote_weights -= (
                kind_one_hot * errors @ votes
                + ridge * (self.vote_weights - initial_weights)
            ) / vote_curvature

    def spans(self, text: str, threshold: float) -> list[tuple]:
        """Return all base spans, plus candidates that meet ``threshold`` and overlap no higher-ranked selected span."""
        candidates = find_candidate_spans(text)
        if not candidates:
            return []
        scores = self.probabilities(
            *map(np.array, zip(*map(_featurize_span, candidates)))
        )
        covered, selected = np.zeros(len(text), bool), []
        for is_base, score, span in sorted(
            zip(map(Candidate.is_base, candidates), scores, candidates), reverse=True
        ):
            if is_base or (
                span.is_optional()
                and score >= threshold
                and not covered[span.start : span.end].any()
            ):
                covered[span.start : span.end] = True
                selected.append((span.kind, span.start, span.end, is_base, score))
        return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def fit_span_classifier(
    documents: DataFrame, text: str = "text", sample_spans: int = 2_000
) -> SpanClassifier:
    """Train a span classifier on unlabelled documents.

    Reliabilities are estimated from all candidates, aggregated into at most 3 ** 5 vote patterns per kind. The
    classifier is then fitted on at most ``sample_spans`` distinct candidates per kind. Kinds with no candidates fall
    back to a majority vote.
    """

    def featurize_batch(texts: list[bytes]) -> list:
        return [
            [
                list(map(_featurize_span, find_candidate_spans(document)))
                for document in decode_utf8(texts)
            ]
        ]

    schema = (
        "spans array<struct<kind: int, votes: array<tinyint>, features: array<int>>>"
    )
    spans_df = documents.select(
        apply_text_udf(featurize_batch, schema, text).alias("found")
    ).select(inline("found.spans"))
    labeled_df = spans_df.filter(exists("votes", lambda vote: vote != 0))
    counts_df = checkpoint(labeled_df.groupBy("kind", "votes", "features").count())

    patterns = sorted(counts_df.groupBy("kind", "votes").agg(F.sum("count")).collect())
    patterns = np.array(
        [[kind, count, *votes] for kind, votes, count in patterns]
    ).reshape(-1, 2 + len(LABELERS))
    patterns_by_kind = (patterns[patterns[:, 0] == kind] for kind in range(len(KINDS)))
    reliabilities, priors = map(
        np.array,
        zip(
            *(
                estimate_reliabilities(group[:, 2:], group[:, 1])
                for group in patterns_by_kind
            )
        ),
    )
    classifier = SpanClassifier(
        reliabilities, priors, _log_odds(reliabilities), np.zeros(_FEATURE_BUCKETS)
    )
    if sample := sorted(
        bounded_sample(counts_df, "kind", "features", sample_spans)
        .drop("count")
        .collect()
    ):
        classifier.learn(*map(np.array, zip(*sample)))
    return classifier


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    threshold: float = 0.6,
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, base, score) structs, sorted by start and then kind.

    Offsets are in code points, with exclusive ends. Base spans are always reported and may overlap if their kinds
    differ: email addresses, IPv4 addresses, card numbers of 12 to 19 digits that pass the Luhn check, and
    international phone numbers of 9 to 15 digits. The classifier adds national phone numbers (``tel``), social
    security, bank and account numbers, secrets, street addresses and names that score at least ``threshold``. A null
    text has no spans.
    """

    def detect_spans(texts: list[bytes]) -> list:
        return [
            [classifier.spans(document, threshold) for document in decode_utf8(texts)]
        ]

    return with_struct_fields(
        documents, apply_text_udf(detect_spans, _SPANS_SCHEMA, text)
    )


def redact(
    documents: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    threshold: float = 0.6,
    length: str | None = None,
) -> DataFrame:
    """Replace each span reported by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    No columns are added. Overlapping spans are merged into one placeholder, named after the first span. If ``length``
    is given, that column is updated to the length in code points of each redacted text. Rows without spans, including
    those with null text, are unchanged.
    """

    def redact_text(original: str) -> str | None:
        parts, cursor = [], 0
        for kind, start, end, *_ in classifier.spans(original, threshold):
            if start >= cursor:
                parts += [original[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]]) if parts else None

    temp_column = unused_column_name(documents)
    redacted_df = documents.withColumn(
        temp_column,
        apply_text_udf(
            lambda texts: [list(map(redact_text, decode_utf8(texts)))],
            "text string",
            text,
        ),
    )
    redacted_text = col(temp_column)["text"]
    length_update = (
        {length: coalesce(F.length(redacted_text), length)} if length else {}
    )
    return redacted_df.withColumns(
        {text: coalesce(redacted_text, text), **length_update}
    ).drop(temp_column)

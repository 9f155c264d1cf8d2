"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from mastlens.llm.arrays import distinct, lengths_of, offsets_of, sigmoid
from mastlens.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_SIZE = 12
# Words below this document frequency in the training set fall back to their stem (the first STEM_BYTES bytes).
LEAST_TEXTS_PER_WORD, STEM_BYTES = 5, 6
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# The last embedding is fixed at zero. It represents unknown words and pads each text so that no filter spans two texts.
_PAD_ID = -1
_PADDING = np.full(_MAX_FILTER_WIDTH, _PAD_ID)
_BATCH_TEXTS = 32
_WORD_DROPOUT = 0.1
_STEP = 0.03
_EMBEDDING_STEP = 0.3


def hash_word_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return one array per text, with a row per word holding the hash buckets of the word and its stem.

    Uses 2 ** 32 buckets; with a small hash space, words in long texts would collide with a toxic word's bucket.
    """
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
    buckets = np.column_stack([words.hashes(), ~words.hashes(STEM_BYTES)])
    return np.split(buckets.astype(np.uint32), words.bounds[1:-1])


def _score_buckets(
    bucket_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
    doc_freq: np.ndarray,
) -> np.ndarray:
    """Score from 0 to about 6 how well each bucket predicts label 1, given (bucket, text) occurrence pairs.

    Half of the score is a log-count ratio with shrinkage. The other half is the probability that the bucket alone
    makes a text positive under a noisy-OR model, in which a text's predictive words explain away its other words.
    """
    bucket_ids = bucket_ids[labels[text_ids] == 1]
    text_ids = text_ids[labels[text_ids] == 1]
    pos_counts = np.bincount(bucket_ids, minlength=len(doc_freq))
    ratio = (
        (pos_counts + 0.5)
        / (labels.sum() + 1)
        / (doc_freq - pos_counts + 0.5)
        * ((1 - labels).sum() + 1)
    )
    activation_probs = np.where(doc_freq > 1, 1e-3, 0)
    for _ in range(25):
        text_probs = 1 - 0.999 * np.exp(
            np.bincount(text_ids, np.log1p(-activation_probs)[bucket_ids])
        )
        activation_probs = (
            activation_probs
            * np.bincount(bucket_ids, 1 / text_probs[text_ids], len(doc_freq))
            / (doc_freq + 2)
        )
    return (
        np.log(ratio).clip(0) * pos_counts / (pos_counts + 5) / 2 + 3 * activation_probs
    )


class ConvolutionalClassifier:
    """A text CNN with embeddings, filters of several widths, global max pooling and a logistic output.

    Rare and unseen words fall back to their stem's bucket, which shares statistics across inflections. Only buckets
    that occur in at least two training texts get an embedding. Max pooling propagates gradients to only a few words
    per text and would be slow to find the predictive ones, so the first dimension of each embedding is initialized to
    the bucket's count-based score, and one filter of each width is initialized to read that dimension.
    """

    def __init__(
        self, texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ):
        words, doc_freq = np.unique(
            np.concatenate([distinct(text[:, 0]) for text in texts]), return_counts=True
        )
        self._common_words = pd.Index(words[doc_freq >= LEAST_TEXTS_PER_WORD])
        bucket_sets = [distinct(self._word_or_stem(text)) for text in texts]
        buckets, bucket_ids, doc_freq = np.unique(
            np.concatenate(bucket_sets), return_inverse=True, return_counts=True
        )
        scores = _score_buckets(
            bucket_ids,
            np.arange(len(texts)).repeat(lengths_of(bucket_sets)),
            labels,
            doc_freq,
        )

        self.buckets = pd.Index(buckets[doc_freq > 1])
        self.embeddings = rng.normal(
            0, 0.02, (len(self.buckets) + 1, EMBEDDING_SIZE)
        ).astype(np.float32)
        self.embeddings[:_PAD_ID, 0], self.embeddings[_PAD_ID] = scores[doc_freq > 1], 0
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._within_width = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)
            < widths[:, None] * EMBEDDING_SIZE
        )
        self.filters = (
            rng.normal(0, 0.1, self._within_width.shape) * self._within_width
        ).astype(np.float32)
        self.filter_biases = np.zeros(len(widths))
        self.bias = np.array([-4.0])
        self.weights = rng.normal(0, 0.1, len(widths))
        self.filters[::FILTERS_PER_WIDTH, 0], self.weights[::FILTERS_PER_WIDTH] = (
            1,
            2 / len(FILTER_WIDTHS),
        )

    def _word_or_stem(self, buckets: np.ndarray) -> np.ndarray:
        words, stems = buckets.T
        return np.where(self._common_words.get_indexer(words) >= 0, words, stems)

    def _lay_out(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embedding ids of all texts, padded after each text, and each text's start offset."""
        lengths = lengths_of(texts)
        ids = self.buckets.get_indexer(self._word_or_stem(np.concatenate(texts)))
        ids = np.insert(ids, lengths.cumsum().repeat(_MAX_FILTER_WIDTH), _PAD_ID)
        return (
            np.append(ids, _PADDING[1:]),
            offsets_of(lengths + _MAX_FILTER_WIDTH)[:-1],
        )

    def _windows(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the embedding window at each position, zeroing those that span from padding into the next text."""
        flat_embeddings = self.embeddings.take(ids, axis=0).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(
            flat_embeddings, _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )[::EMBEDDING_SIZE].copy()
        windows[starts[1:, None] - np.arange(1, _MAX_FILTER_WIDTH)] = 0
        return windows

    def _pool(self, feature_maps: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            np.maximum.reduceat(feature_maps, starts, axis=1).T + self.filter_biases
        ).clip(0)

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the log-odds of label 1 for each text."""
        ids, starts = self._lay_out(texts)
        return (
            self._pool(self.filters @ self._windows(ids, starts).T, starts)
            @ self.weights
            + self.bias
        )

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (dense gradients by name, active embedding ids, embedding gradients)."""
        ids, starts = self._lay_out(texts)
        windows = self._windows(ids, starts)
        feature_maps = self.filters @ windows.T
        pooled = self._pool(feature_maps, starts)
        max_positions = starts[:, None] + [
            part.argmax(axis=1) for part in np.split(feature_maps, starts[1:], axis=1)
        ]

        logit_grads = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(texts)
        pool_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        dense_grads = {
            "bias": logit_grads.sum(),
            "weights": logit_grads @ pooled,
            "filter_biases": pool_grads.sum(axis=0),
            "filters": np.einsum("tf,tfw->fw", pool_grads, windows[max_positions])
            * self._within_width,
        }
        active_ids = ids[
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        embedding_grads = (pool_grads[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        return (
            dense_grads,
            active_ids[active_ids != _PAD_ID],
            embedding_grads[active_ids != _PAD_ID],
        )

    def train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on shuffled mini-batches with word dropout, using Adagrad for dense layers and SGD for embeddings."""
        grad_sq_sums = {}
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(texts)), -(-len(texts) // _BATCH_TEXTS)
            ):
                batch_texts = [
                    texts[row][rng.random(len(texts[row])) >= _WORD_DROPOUT]
                    for row in batch
                ]
                dense_grads, active_ids, embedding_grads = self.gradients(
                    batch_texts, labels[batch]
                )
                np.subtract.at(
                    self.embeddings,
                    active_ids,
                    _EMBEDDING_STEP * embedding_grads.astype(np.float32),
                )
                for name, grad in dense_grads.items():
                    grad_sq_sums[name] = grad_sq_sums.get(name, 1e-3) + grad**2
                    getattr(self, name)[:] -= _STEP * grad / np.sqrt(grad_sq_sums[name])

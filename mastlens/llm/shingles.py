"""Word shingle sets: prefix filtering on token combinations, and exact Jaccard matching within a bounded tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd

from mastlens.llm.arrays import (
    GOLDEN,
    run_start_mask,
    distinct,
    find_component_roots,
    lengths_of,
    mix64,
    offsets_of,
    concat_ranges,
)
from mastlens.llm.words import NON_BLANKS, TokenizedTexts

# A token is an integer whose value defines the global token order. From the most significant bit, it packs the
# frequency class, the inverted word length (long words are rare, so they sort first) and a hash of the words.
_CLASS_SHIFT, _HASH_BITS = 62, 57
_MAX_SHINGLE_LENGTH = (1 << _CLASS_SHIFT - _HASH_BITS) - 1
_COLUMNS_PER_BATCH = 4096


def shingle_tokens(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle tokens. A text with 1 to ``width - 1`` words yields one token."""
    words = TokenizedTexts(texts, NON_BLANKS)
    word_counts = np.diff(words.bounds)
    # Pad each text so that its shingles don't extend into the next one.
    offsets = offsets_of(word_counts + width)
    hashes, lengths = np.zeros((2, offsets[-1] + width), np.uint64)
    positions = concat_ranges(offsets[:-1], word_counts)
    hashes[positions], lengths[positions] = words.hashes(), np.minimum(
        words.ends - words.starts, 12
    )
    shingle_hashes = hashes[:-width]
    shingle_lengths = lengths[:-width]
    for shift in range(1, width):
        shingle_hashes = shingle_hashes * GOLDEN + hashes[shift : shift - width]
        shingle_lengths = shingle_lengths + lengths[shift : shift - width]
    tokens = (
        _MAX_SHINGLE_LENGTH - shingle_lengths * _MAX_SHINGLE_LENGTH // (12 * width)
    ) << _HASH_BITS | mix64(shingle_hashes) >> 64 - _HASH_BITS
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(tokens[start : start + count])
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


class PrefixScheme:
    """Prefix filter in which sets with Jaccard similarity >= ``threshold`` share a signature (Wang et al., 2016).

    Each rare token is a signature on its own. Frequent tokens fall into two classes, indexed as pairs (k = 2) and
    triples (k = 3), and are hashed into subclasses to limit the number of combinations. A set that shares no signature
    with a prefix contains fewer than k of the prefix's tokens from each subclass. The prefix is extended until such a
    set must be missing more tokens than the threshold allows.
    """

    def __init__(
        self, threshold: Fraction, frequent: np.ndarray, very_frequent: np.ndarray
    ):
        self._threshold = threshold
        self._frequent = pd.Index(frequent)
        self._classes = (
            np.append(1 + very_frequent, 0).astype(np.uint64) << _CLASS_SHIFT
        )

    def _least_overlap(self, size: int) -> int:
        return -(-size * self._threshold.numerator // self._threshold.denominator)

    def _level(self, size: int) -> int:
        """Return a set's level. A pair uses its smaller set's ``2 ** (level - 1)`` subclasses; 0 is single tokens."""
        overlap = self._least_overlap(size)
        return min(max(1, size - overlap), (overlap - 1) // 3).bit_length()

    def _extended(
        self, tokens: np.ndarray, min_missing: int, level: int
    ) -> tuple[np.ndarray, ...]:
        """Return the signatures of an extended prefix of frequent tokens.

        The prefix is the shortest for which a set sharing no signature must lack ``min_missing`` of its tokens.
        """
        if level == 0:
            return (tokens[:min_missing],)
        freq_class = (tokens >> _CLASS_SHIFT).astype(np.int64)
        subclass = (tokens % (1 << level - 1)).astype(np.int64) * 4 + freq_class
        order = subclass.argsort(kind="stable")
        subclass_rank = np.empty_like(order)
        subclass_rank[order] = np.arange(len(order)) - np.searchsorted(
            subclass[order], subclass[order]
        )
        order = order[
            order
            <= np.searchsorted((subclass_rank >= freq_class).cumsum(), min_missing)
        ]

        hashes = mix64(tokens[order])
        freq_class = freq_class[order]
        subclass_rank = subclass_rank[order]
        subclass_start = np.arange(len(order)) - subclass_rank
        second_idx = concat_ranges(subclass_start, subclass_rank)
        pairs = hashes.repeat(subclass_rank) + hashes[second_idx]
        triple_counts = subclass_rank[second_idx] * (freq_class[second_idx] == 2)
        return (
            pairs[freq_class[second_idx] == 1],
            pairs.repeat(triple_counts)
            + hashes[concat_ranges(subclass_start[second_idx], triple_counts)],
        )

    def signatures(
        self, sets: list[np.ndarray]
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the rare-token signatures and the frequent-token signatures of each set."""
        classes = self._classes[self._frequent.get_indexer(np.concatenate(sets))]
        rare_signatures, frequent_signatures = [], []
        for tokens, token_classes in zip(
            sets, np.split(classes, lengths_of(sets).cumsum())
        ):
            size = len(tokens)
            overlap = self._least_overlap(len(tokens))
            rare_signatures.append(tokens[token_classes == 0][: size - overlap + 1])
            min_missing = min(size, size - overlap + 1) - len(rare_signatures[-1])
            parts = [tokens[:0]]
            if min_missing:
                frequent = np.sort((tokens | token_classes)[token_classes > 0])
                for level in range(self._level(overlap), self._level(size) + 1):
                    parts += self._extended(frequent, min_missing, level)
            frequent_signatures.append(
                distinct(np.concatenate(parts)) if min_missing else parts[0]
            )
        return rare_signatures, frequent_signatures


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Sketch a set in 2-4 bits per token. Two sketches' Hamming distance is at most the sets' symmetric difference."""
    n_bits = max(64, 2 << len(tokens).bit_length())
    return np.packbits(
        np.bincount(tokens.view(np.int64) & n_bits - 1, minlength=n_bits) & 1
    ).tobytes()


def find_candidate_groups(
    sizes: Sequence[int], bitmaps: Sequence[bytes], threshold: Fraction
) -> Iterator[list[int]]:
    """Group sets using only their sketches, never separating a similar pair. Single-member groups are omitted."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes, n_words = np.array(sizes), lengths_of(bitmaps) // 8

    @cache
    def fold_bitmaps(length: int) -> np.ndarray:
        """XOR-fold every bitmap of at least ``length`` 64-bit words down to that length."""
        rows = (
            np.frombuffer(bitmap, np.uint64).reshape(-1, length)
            for bitmap in bitmaps
            if len(bitmap) >= 8 * length
        )
        return np.array([np.bitwise_xor.reduce(row) for row in rows])

    def filter_candidates(source: int, candidates: np.ndarray) -> np.ndarray:
        max_distance = (
            (sizes[source] + sizes[candidates])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        distance = np.abs(sizes[source] - sizes[candidates])
        lengths = np.minimum(n_words[source], n_words[candidates])
        for length in distinct(lengths[distance <= max_distance]).tolist():
            row_index = (n_words >= length).cumsum() - 1
            mask = (lengths == length) & (distance <= max_distance)
            distance[mask] = np.bitwise_count(
                fold_bitmaps(length)[row_index[candidates[mask]]]
                ^ fold_bitmaps(length)[row_index[source]]
            ).sum(axis=1)
        return candidates[distance <= max_distance]

    roots = find_component_roots(len(sizes), filter_candidates)
    return (
        np.flatnonzero(roots == root).tolist()
        for root in np.flatnonzero(np.bincount(roots) > 1)
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes via incidence matrix products. Only off-diagonal entries are valid."""
    tokens = np.concatenate(sets)
    order = tokens.argsort()
    is_run_start = run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.arange(len(sets)).repeat(lengths_of(sets))[order[is_shared]]
    columns = is_run_start[is_shared].cumsum() - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_BATCH))
    for batch_rows, batch_columns in zip(
        np.split(rows, batch_starts)[1:],
        np.split(columns % _COLUMNS_PER_BATCH, batch_starts)[1:],
    ):
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def find_similarity_roots(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Edges join sets with a Jaccard similarity of at least ``threshold``. All sets must be non-empty.
    """
    overlaps = _intersection_sizes(sets)
    sizes = lengths_of(sets)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = np.arange(len(sets))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = np.flatnonzero(unvisited[: root + 1])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots

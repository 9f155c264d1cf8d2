"""MinHash signatures with one byte per hash, and sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Two signatures are compared one batch of hashes at a time. After each batch, the match count gives a posterior for the
sets' similarity, and the pair is pruned once the probability of reaching the threshold is negligible. Most unrelated
pairs are pruned after the first batch.
"""

import math
from collections.abc import Sequence

import numpy as np

from mastlens.llm.arrays import GOLDEN, lengths_of, mix64, offsets_of

BATCH_HASHES = 32
# Maximum hashes per LSH band, and maximum bands worth the shuffle cost when shorter bands are an option.
_LONGEST_BAND, _MOST_BANDS = 8, 50
# Probability that two different hashes collide when reduced to one byte.
_RANDOM_MATCH_PROBABILITY = 1 / 256


def posterior_above(n_hashes: int, match_rate: float) -> np.ndarray:
    """Return the probability that the true rate is at least ``match_rate``, for each match count up to ``n_hashes``.

    A uniform prior gives a beta posterior, whose upper tail equals the lower tail of a binomial with one more trial.
    """
    if match_rate >= 1:
        return np.append(np.zeros(n_hashes), 1.0)
    trials = n_hashes + 1
    matches = np.arange(n_hashes + 1)
    log_binomials = np.array(
        [math.log(math.comb(trials, count)) for count in range(trials)]
    )
    return np.exp(
        log_binomials
        + matches * math.log(match_rate)
        + (trials - matches) * math.log1p(-match_rate)
    ).cumsum()


class SignatureScheme:
    """LSH bands and pruning bounds for finding pairs at or above ``similarity``.

    The false negative rate is at most about ``miss_probability``. Half of that budget goes to banding, and the other
    half is split across the batches of the sequential test.
    """

    def __init__(self, similarity: float, miss_probability: float, seed: int = 0):
        if not (0 < similarity <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "Expected a similarity above 0 and at most 1, and a miss probability between 0 and 1."
            )

        def count_required_bands(length: int) -> int:
            band_miss_probability = 1 - similarity**length
            return (
                math.ceil(
                    math.log(miss_probability / 2) / math.log1p(-(similarity**length))
                )
                if band_miss_probability
                else 1
            )

        feasible_lengths = [
            length
            for length in range(1, _LONGEST_BAND + 1)
            if count_required_bands(length) <= _MOST_BANDS
        ]
        self.band_length = max(feasible_lengths, default=1)
        self.bands = count_required_bands(self.band_length)
        n_batches = -(-self.bands * self.band_length // BATCH_HASHES)
        hash_seeds = np.arange(n_batches * BATCH_HASHES, dtype=np.uint64) + np.uint64(
            seed % 2**32 << 32 | 1
        )
        self._multipliers = mix64(hash_seeds * GOLDEN).astype(np.uint32) | 1

        match_rate = similarity + (1 - similarity) * _RANDOM_MATCH_PROBABILITY
        batch_miss_budget = miss_probability / 2 / n_batches
        hash_counts = range(BATCH_HASHES, len(hash_seeds) + 1, BATCH_HASHES)
        self.least_matches = [
            int(posterior_above(n_hashes, match_rate).searchsorted(batch_miss_budget))
            for n_hashes in hash_counts
        ]

    def sign(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a MinHash signature for each set of uniformly hashed tokens. Rows for empty sets are meaningless."""
        sizes = lengths_of(sets)
        tokens = np.concatenate(sets).astype(np.uint32) | 1
        starts = offsets_of(sizes)[:-1][sizes > 0]
        hashed = np.empty_like(tokens)
        min_hashes = np.zeros((len(self._multipliers), len(starts)), np.uint32)
        for multiplier, row in zip(self._multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(tokens, multiplier, out=hashed), starts, out=row
            )
        signatures = np.zeros((len(sets), len(min_hashes)), np.uint8)
        signatures[sizes > 0] = mix64(min_hashes.T.astype(np.uint64)) >> 56
        return signatures

    def survivors(
        self, signatures: np.ndarray, source: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in ``candidates`` that pass every batch of the test against row ``source``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            hashes = signatures[:, batch * BATCH_HASHES : (batch + 1) * BATCH_HASHES]
            matches += np.count_nonzero(hashes[candidates] == hashes[source], axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

"""Document fingerprints based on polynomial prefix hashes.

A text's fingerprint is the array of its prefix hashes. The hash of any substring follows from two entries, so
substrings compare in constant time, and binary search finds the longest common extension from any pair of offsets.
Only a compact form is stored: the full-text hash and the length.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from mastlens.llm.arrays import (
    run_start_mask,
    distinct,
    lengths_of,
    mix64,
    offsets_of,
    concat_ranges,
)
from mastlens.llm.batches import decode_utf8, apply_text_udf, with_struct_fields

# Three primes below 2 ** 32, each with an arbitrary base, for 96 bits in total. Not cryptographically secure.
PRIMES_AND_BASES = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)
# Number of (code point * power) products that can be summed in 64 bits without modular reduction.
_BLOCK_SIZE = 2048
# Minimum match length, in code points, between two differences. Shorter spans often match by chance.
_WINDOW = 16


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(
            powers, powers * np.uint64(pow(base, len(powers), prime)) % prime
        )
    return powers[:count]


def _count_occurrences(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys.searchsorted(keys, "right") - sorted_keys.searchsorted(keys)


def _match_one_to_one(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys with a match in ``other_keys``, using each of its entries at most once."""
    order = keys.argsort(kind="stable")
    matched = np.empty(len(keys), bool)
    keys = keys[order]
    matched[order] = np.arange(len(keys)) - keys.searchsorted(
        keys
    ) < _count_occurrences(keys, np.sort(other_keys))
    return matched


class _PrefixHashArray:
    """Prefix sums of ``code[j] * base ** j`` modulo a prime, stored as per-block cumulative sums."""

    def __init__(self, blocks: np.ndarray, prime: int, base: int):
        self._prime = prime
        self._within = blocks * _modular_powers(base, _BLOCK_SIZE, prime)
        np.cumsum(self._within, axis=1, out=self._within)
        self._scales = _modular_powers(
            pow(base, _BLOCK_SIZE, prime), len(blocks), prime
        )
        totals = self._within[:, -1] % prime * self._scales % prime
        self._before = (totals.cumsum() - totals) % prime
        self._block_inverses = _modular_powers(
            pow(base, -_BLOCK_SIZE, prime), len(blocks), prime
        )
        self._inverses = _modular_powers(pow(base, -1, prime), _BLOCK_SIZE + 1, prime)[
            1:
        ]

    def _prefix(self, lengths: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(lengths, _BLOCK_SIZE)
        return (
            self._within[block, offset] % self._prime * self._scales[block]
            + self._before[block]
        ) % self._prime

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        difference = (
            self._prefix(ends) + self._prime - self._prefix(starts)
        ) % self._prime
        return (
            difference
            * self._block_inverses[block]
            % self._prime
            * self._inverses[offset]
            % self._prime
        )


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take one offset or length per text, in code points."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = lengths_of(texts)
        offsets = offsets_of(self.lengths)
        self._starts = offsets[:-1]
        codes = np.zeros((offsets[-1] // _BLOCK_SIZE + 1) * _BLOCK_SIZE, np.uint32)
        codes[1 : offsets[-1] + 1] = (
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + 1
        )
        self._arrays = [
            _PrefixHashArray(codes.reshape(-1, _BLOCK_SIZE), *pair)
            for pair in PRIMES_AND_BASES
        ]

    def span_hashes(
        self, starts: np.ndarray | int, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the three hashes of one span per text. Equal spans hash equally regardless of position."""
        starts = self._starts + starts
        return np.stack(
            [array.span(starts, starts + lengths) for array in self._arrays], axis=1
        )

    def short_forms(self) -> list[str]:
        """Return each text's hash and length as a hex string."""
        hashes = self.span_hashes(0, self.lengths).astype(">u4")
        return [
            f"{row.tobytes().hex()}{length:08x}"
            for row, length in zip(hashes, self.lengths)
        ]

    def common_extension(
        self,
        pos: np.ndarray | int,
        other: "PrefixHashes",
        other_pos: np.ndarray | int,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of each text pair, forward or backward from the given positions."""
        limit = (
            np.minimum(pos, other_pos)
            if backward
            else np.minimum(self.lengths - pos, other.lengths - other_pos)
        )
        low = np.zeros_like(self.lengths)
        high = low + limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle * backward
            equal = (
                self.span_hashes(pos - shift, middle)
                == other.span_hashes(other_pos - shift, middle)
            ).all(axis=1)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def _windows(
        self, prefix_len: np.ndarray, suffix_len: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key (text index, first hash) of each sliding window between prefix and suffix."""
        counts = np.maximum(self.lengths - prefix_len - suffix_len - _WINDOW + 1, 0)
        starts = concat_ranges(self._starts + prefix_len, counts)
        rows = np.arange(len(counts), dtype=np.uint64)
        return starts, (rows << 32).repeat(counts) | self._arrays[0].span(
            starts, starts + _WINDOW
        )

    def _candidates(
        self, starts: np.ndarray, keys: np.ndarray, common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter to windows whose key is in ``common``, then mix the remaining hashes into their keys."""
        is_common = _count_occurrences(keys, common) > 0
        starts, keys = starts[is_common], keys[is_common]
        for array in self._arrays[1:]:
            keys = mix64(keys) ^ array.span(starts, starts + _WINDOW)
        return starts, keys

    def _covered(self, starts: np.ndarray) -> np.ndarray:
        """Count the code points per text covered by the windows at ``starts``, which must be sorted ascending."""
        increments = np.minimum(np.diff(starts, prepend=-_WINDOW), _WINDOW)
        return np.bincount(
            self._starts.searchsorted(starts, "right") - 1,
            increments,
            len(self.lengths),
        )

    def _shared_between(
        self, other: "PrefixHashes", prefix_len: np.ndarray, suffix_len: np.ndarray
    ) -> np.ndarray:
        """Count the code points between prefix and suffix that are covered by matching windows in both texts."""
        left = self._windows(prefix_len, suffix_len)
        right = other._windows(prefix_len, suffix_len)
        all_keys = np.sort(
            np.concatenate([distinct(keys) for _, keys in (left, right)])
        )
        common = all_keys[~run_start_mask(all_keys)]
        (starts, keys), (other_starts, other_keys) = self._candidates(
            *left, common
        ), other._candidates(*right, common)
        covered = self._covered(starts[_match_one_to_one(keys, other_keys)])
        return np.minimum(
            covered, other._covered(other_starts[_match_one_to_one(other_keys, keys)])
        )

    def likeness(self, other: "PrefixHashes") -> np.ndarray:
        """Return the fraction of each pair's longer text covered by the common prefix, suffix and inner spans."""
        shorter, longer = np.sort([self.lengths, other.lengths], axis=0)
        prefix_len = self.common_extension(0, other, 0)
        suffix_len = np.minimum(
            self.common_extension(self.lengths, other, other.lengths, True),
            shorter - prefix_len,
        )
        # Cap the overlap: reordered passages can cover both texts completely even though the texts differ.
        overlap = np.minimum(
            prefix_len
            + suffix_len
            + self._shared_between(other, prefix_len, suffix_len),
            longer - 1,
        )
        return np.where(prefix_len == longer, 1.0, overlap / np.maximum(longer, 1))


def add_fingerprints(
    documents: DataFrame, text: str = "text", versus: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``n_chars`` (code points) and ``fingerprint``, which matches for identical texts. Null is treated as empty.

    ``versus`` maps names to other text columns to compare against, such as an earlier crawl of the same page. Each
    entry adds ``<name>_fingerprint`` and the similarity ``near_<name>``: the fraction of the longer text covered by
    the common prefix, the common suffix and common spans of at least 16 code points in between. Spans may have moved,
    and count as many times as they occur in both texts. Only identical texts score 1. Fingerprinting uses about 30
    bytes of memory per code point, and comparison about twice that on top for the region between prefix and suffix.
    """
    versus = dict(versus or {})

    def compute_fingerprints(texts: list[bytes], *other_columns: list[bytes]) -> list:
        hashes = PrefixHashes(decode_utf8(texts))
        results = [hashes.lengths, hashes.short_forms()]
        for other_texts in other_columns:
            other_hashes = PrefixHashes(decode_utf8(other_texts))
            results += [other_hashes.short_forms(), hashes.likeness(other_hashes)]
        return results

    versus_fields = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in versus
    )
    schema = f"n_chars long, fingerprint string{versus_fields}"
    return with_struct_fields(
        documents,
        apply_text_udf(
            compute_fingerprints, schema, text, *versus.values(), budget=1 << 21
        ),
    )

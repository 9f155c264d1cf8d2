"""Find repeated substrings within one shard of strings using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed in order of increasing length (Beller, Gog, Ohlebusch and Schnattinger,
2013). The search stops at the requested length: adjacent suffixes still unresolved share at least that many bytes.
"""

from collections.abc import Sequence

import numpy as np

from mastlens.llm.arrays import run_start_mask, lengths_of, offsets_of, concat_ranges

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends in a unique symbol, using generalized prefix doubling."""
    size = len(symbols)
    if max(size, symbols.max() + 1) > MAX_SYMBOLS:
        raise ValueError(f"A shard can hold {MAX_SYMBOLS} symbols, not {size}.")
    positions = np.arange(size, dtype=np.uint64)
    position_bits = (size - 1).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        is_new_rank = run_start_mask(keys >> position_bits)
        if is_new_rank.all():
            return order
        ranks[order], prefix_length = (
            is_new_rank.cumsum(dtype=np.uint64) - 1,
            prefix_length * ranks_per_key,
        )


class BurrowsWheeler:
    """A suffix array and BWT index over a collection of strings, each with a unique terminator appended."""

    def __init__(self, strings: Sequence[bytes]):
        self.starts = offsets_of(lengths_of(strings) + 1)
        self._terminators = len(strings)
        symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.int32(
            len(strings)
        )
        symbols[self.starts[1:] - 1] = np.arange(len(strings))
        self.suffixes = suffix_array(symbols)
        self._first_column = symbols[self.suffixes]
        # The BWT is the symbol before each suffix. A stable sort gives the LF mapping to the suffix one symbol longer.
        bwt = (symbols[self.suffixes - 1] - len(strings) + 1).clip(0).astype(np.uint16)
        self._extended = np.empty(len(symbols), np.int64)
        self._extended[np.argsort(bwt, kind="stable")] = np.arange(len(symbols))

    def _extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the row intervals of substrings, return the intervals of all their one-byte left extensions."""
        sizes = ends - starts
        keys = np.sort(
            self._extended[concat_ranges(starts, sizes)] << 32 | starts.repeat(sizes)
        )
        keys = keys[keys.searchsorted(self._terminators << 32) :]
        rows = keys >> 32
        is_start = run_start_mask(keys.astype(np.int32)) | run_start_mask(
            self._first_column[rows]
        )
        return rows[is_start], np.append(rows[:-1][is_start[1:]], rows[-1:]) + 1

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP array: the common prefix length of each suffix and its predecessor, capped at ``limit``.

        A row's LCP value is determined by the substring length of the first interval that ends at that row. Only
        those intervals are extended, so their number is bounded by the row count.
        """
        size = len(self.suffixes)
        lcp = np.full(size + 1, limit, np.int32)
        starts = np.flatnonzero(run_start_mask(self._first_column))
        ends = np.append(starts[1:], size)
        lcp[0] = lcp[ends] = 0
        for length in range(1, limit):
            starts, ends = self._extend(starts, ends)
            is_unset = lcp[ends] == limit
            starts, ends = starts[is_unset], ends[is_unset]
            if not len(ends):
                break
            lcp[ends] = length
        return lcp[:-1]


def find_repeated_windows(
    strings: Sequence[bytes], counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of every ``window``-byte substring that occurs more than once.

    Occurrences are weighted by ``counts``, the number of copies of each string.
    """
    index = BurrowsWheeler(strings)
    string_ids = np.arange(len(strings)).repeat(np.diff(index.starts))
    group_ids = (index.common_prefixes(window) < window).cumsum()
    occurrences = np.bincount(group_ids, counts[string_ids[index.suffixes]])
    positions = np.sort(index.suffixes[occurrences[group_ids] > 1])
    positions = positions[positions + window < index.starts[string_ids[positions] + 1]]
    return string_ids[positions], positions - index.starts[string_ids[positions]]

"""numpy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Callable, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def lengths_of(sequences: Sequence) -> np.ndarray:
    """Return the length of each sequence."""
    return np.fromiter(map(len, sequences), np.int64, len(sequences))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.empty(len(values), bool)
    mask[:1] = True
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; on hashes and positions this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def find_component_roots(
    num_nodes: int, get_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each of ``num_nodes`` nodes, the smallest node index in its connected component.

    ``get_neighbours(node, candidates)`` returns the candidates adjacent to ``node``. Only unvisited nodes are candidates.
    """
    roots = np.arange(num_nodes)
    unvisited = np.ones(num_nodes, bool)
    for root in range(num_nodes):
        stack, unvisited[root] = [root] * int(unvisited[root]), False
        while stack and len(candidates := np.flatnonzero(unvisited)):
            neighbours = get_neighbours(stack.pop(), candidates)
            roots[neighbours], unvisited[neighbours] = root, False
            stack += neighbours.tolist()
    return roots


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

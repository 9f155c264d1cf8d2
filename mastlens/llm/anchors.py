"""Minimiser-based text segmentation, for matching identical windows without a global index.

A window's anchor (minimiser) is the smallest hash of its fixed-length substrings. Identical windows have the same
anchor, and adjacent windows usually do too. A segment is the text spanned by consecutive windows with the same anchor.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from mastlens.llm.arrays import (
    GOLDEN,
    run_start_mask,
    distinct,
    lengths_of,
    mix64,
    offsets_of,
)

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
# Windows hashed per block; small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


def anchor_lengths(window: int) -> Iterator[int]:
    """Yield non-decreasing anchor lengths indefinitely. Short anchors give fewer segments; long ones are more selective."""
    length = 1 << max(window // 3, 1).bit_length() - 1
    while True:
        yield length
        length = window - (window - length) // 8


def _iter_anchor_changes(
    data: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the offsets and anchors of windows whose anchor position differs from the previous window's."""
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        hashes = _BYTE_HASHES.take(
            data[block_start : block_start + _BLOCK_SIZE + window]
        )
        length = 1
        while step := min(length, anchor_length - length):
            hashes = (hashes ^ (hashes >> 29))[:-step] * (
                _BYTE_HASHES[length.bit_length()] | 1
            ) + hashes[step:]
            length += step
        min_hashes = hashes
        span = 1
        num_candidates = window - length + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        anchor_changed = (min_hashes[1:] != min_hashes[:-1]) | (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        change_offsets = np.flatnonzero(np.append(block_start == 0, anchor_changed))
        yield block_start + change_offsets, min_hashes[change_offsets]


def segment_texts(
    texts: Sequence[bytes], window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, length and anchor of each segment. Segments are shorter than three windows.

    Every window belongs to exactly one segment, and a window that occurs twice has two segments with its anchor. If
    ``anchor_length`` equals ``window``, every window is its own segment.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = offsets_of(lengths_of(texts))
    has_window = np.diff(offsets) >= window
    if not has_window.any():
        return tuple(np.zeros((4, 0), np.int64))
    change_offsets, anchors = map(
        np.concatenate, zip(*_iter_anchor_changes(data, window, anchor_length))
    )
    splits = distinct(
        np.concatenate(
            [
                change_offsets,
                offsets[:-1][has_window],
                offsets[1:][has_window] - window + 1,
            ]
        )
    )
    anchors = anchors[change_offsets.searchsorted(splits, "right") - 1]
    rows = np.minimum(offsets.searchsorted(splits, "right"), len(texts)) - 1
    in_bounds = splits + window <= offsets[rows + 1]
    # In periodic text the anchor position keeps changing but its hash doesn't. One split per window length is enough.
    same_anchor = (
        in_bounds
        & ~run_start_mask(anchors)
        & ~run_start_mask(rows)
        & (anchor_length < window)
    )
    keep = ~same_anchor | run_start_mask(same_anchor) | run_start_mask(splits // window)
    splits = splits[keep]
    anchors = anchors[keep]
    rows = rows[keep]
    in_bounds = np.flatnonzero(in_bounds[keep])
    lengths = splits[in_bounds + 1] - splits[in_bounds] + window - 1
    return (
        rows[in_bounds],
        splits[in_bounds] - offsets[rows[in_bounds]],
        lengths,
        mix64(anchors[in_bounds]).view(np.int64),
    )

"""An Aho-Corasick automaton over word ids for all windows of a set of texts, in flat arrays of about 33 bytes per word.

The trie is implicit: it contains the path of up to ``width`` words starting at each text position, but stores no nodes.
A state is a depth and the first position whose path passes through it. The transition on that text's next word is
implicit, so only the transition where a path diverges from all earlier paths is stored. A failure link drops the first
word, which advances the position by one and reduces the depth by one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from mastlens.llm.arrays import (
    run_start_mask,
    distinct,
    lengths_of,
    offsets_of,
    concat_ranges,
)
from mastlens.llm.batches import SLICE_BYTES, slice_by_size
from mastlens.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

# Sentinel for the end of a text, an out-of-vocabulary word or a missing transition.
_NONE = -1
# Words per lane. Lanes are scanned together, each after warming up on the end of the previous lane.
_LANE_WORDS = 48


class WindowAutomaton(NamedTuple):
    """Matches every window of ``width`` consecutive words in the texts. A shorter text is matched as a whole."""

    width: int
    # Sorted 64-bit hashes of the distinct words, and the first position of each word in ``words``.
    vocabulary: np.ndarray
    first_position: np.ndarray
    words: np.ndarray
    # Each position's path has a common prefix of ``shared`` words with the path at position ``earlier``.
    shared: np.ndarray
    earlier: np.ndarray
    # Transition table: sorted (state, word) keys and the target position of each transition.
    moves: np.ndarray
    targets: np.ndarray
    # Sorted accepting states, the source text index of each window, and the minimum accepting depth.
    outputs: np.ndarray
    owners: np.ndarray
    shortest: int

    @classmethod
    def build(cls, texts: Sequence[bytes], width: int) -> Self:
        """Build the automaton from texts totalling up to a few hundred million words."""
        slices = slice_by_size(lengths_of(texts), SLICE_BYTES) or [slice(0)]
        chunks = (
            TokenizedTexts(texts[text_slice], LETTERS_AND_DIGITS)
            for text_slice in slices
        )
        hashes, counts = map(
            np.concatenate,
            zip(*((chunk.hashes(), np.diff(chunk.bounds)) for chunk in chunks)),
        )
        vocabulary = distinct(hashes)
        starts = offsets_of(counts + 1)
        positions = concat_ranges(starts[:-1], counts).astype(np.int32)
        words = np.full(starts[-1], _NONE, np.int32)
        words[positions] = pd.Index(vocabulary).get_indexer(hashes)
        del hashes
        lcp, lcp_source = _longest_common_prefixes(words, positions, width)

        branches = positions[
            (lcp[positions] < width) & (words[positions + lcp[positions]] != _NONE)
        ]
        first_position = np.full(len(vocabulary) + 1, _NONE, np.int32)
        first_position[words[branches[lcp[branches] == 0]]] = branches[
            lcp[branches] == 0
        ]
        branches = branches[lcp[branches] > 0]
        transitions = (
            _encode_state(lcp_source[branches], lcp[branches], width) * len(vocabulary)
            + words[branches + lcp[branches]]
        )
        transitions, targets = _build_lookup_table(transitions, branches)

        window_sizes = np.minimum(counts, width).astype(np.int32)
        window_counts = (counts - window_sizes + 1) * (counts > 0)
        window_starts = concat_ranges(starts[:-1], window_counts)
        depth = window_sizes.repeat(window_counts)
        outputs = _encode_state(
            np.where(
                lcp[window_starts] < depth, window_starts, lcp_source[window_starts]
            ),
            depth,
            width,
        )
        outputs, text_ids = _build_lookup_table(
            outputs, np.arange(len(counts), dtype=np.int32).repeat(window_counts)
        )
        min_depth = int(depth.min(initial=width))
        return cls(
            width,
            vocabulary,
            first_position,
            words,
            lcp,
            lcp_source,
            transitions,
            targets,
            outputs,
            text_ids,
            min_depth,
        )

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, end word index and accepting state of every match, sorted by end index."""
        hash_indices, hashes = pd.factorize(words.hashes())
        vocab_indices = self.vocabulary.searchsorted(hashes)
        ids = np.where(
            self.vocabulary.searchsorted(hashes, "right") > vocab_indices,
            vocab_indices,
            _NONE,
        )[hash_indices]
        # Insert a separator after each text so that matches cannot cross text boundaries.
        stream_indices = concat_ranges(
            words.bounds[:-1] + np.arange(len(words.bounds) - 1), np.diff(words.bounds)
        )
        stream = np.full(len(ids) + len(words.bounds), _NONE, np.int32)
        stream[stream_indices] = ids
        position, depth = (values[stream_indices] for values in self._read(stream))

        end, depth, state = map(
            np.concatenate,
            zip(*self._outputs(np.arange(1, len(ids) + 1), position, depth)),
        )
        order = end.argsort(kind="stable")
        return (end - depth)[order], end[order], state[order]

    def texts_of(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the texts that have a window ending at any of the given states."""
        states = distinct(states)
        starts = self.outputs.searchsorted(states)
        return distinct(
            self.owners[
                concat_ranges(
                    starts, self.outputs.searchsorted(states, "right") - starts
                )
            ]
        )

    def _read(self, stream: np.ndarray) -> np.ndarray:
        """Return the state (position, depth) after each word. A state depends only on the last ``width`` words."""
        num_lanes = -(-len(stream) // _LANE_WORDS)
        warmup = self.width - 1
        padded = np.pad(
            stream,
            (warmup, num_lanes * _LANE_WORDS - len(stream)),
            constant_values=_NONE,
        )
        states = np.zeros((warmup + _LANE_WORDS + 1, 2, num_lanes), np.int32)
        for step in range(warmup + _LANE_WORDS):
            states[step + 1] = self._advance(
                *states[step], padded[step::_LANE_WORDS][:num_lanes]
            )
        return states[warmup + 1 :].transpose(1, 2, 0).reshape(2, -1)

    def _advance(
        self, position: np.ndarray, depth: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure links as needed.

        The root has a transition for every word in the vocabulary.
        """
        new_position = self.first_position[word]
        new_depth = (word != _NONE).astype(np.int32)
        active = np.flatnonzero((depth > 0) & (word != _NONE))
        position, depth = position[active], depth[active]
        while len(active):
            target = np.where(
                (depth < self.width) & (self.words[position + depth] == word[active]),
                position,
                _NONE,
            )
            lookup_keys = (
                _encode_state(position, depth, self.width) * len(self.vocabulary)
                + word[active]
            )
            indices = self.moves.searchsorted(lookup_keys)
            target = np.where(
                self.moves[indices] == lookup_keys, self.targets[indices], target
            )
            matched = target != _NONE
            new_position[active[matched]], new_depth[active[matched]] = (
                target[matched],
                depth[matched] + 1,
            )
            failed = ~matched & (depth > 1)
            active, (position, depth) = active[failed], self._fail(
                position[failed], depth[failed]
            )
        return new_position, new_depth

    def _fail(
        self, position: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the failure links of states of depth 2 or more."""
        position, depth = position + 1, depth - 1
        while (has_earlier := self.shared[position] >= depth).any():
            position[has_earlier] = self.earlier[position[has_earlier]]
        return position, depth

    def _outputs(
        self, end: np.ndarray, position: np.ndarray, depth: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (end, depth, encoded state) for accepting states, including those reached through failure links."""
        can_match = depth >= self.shortest
        end = end[can_match]
        position = position[can_match]
        depth = depth[can_match]
        while True:
            state = _encode_state(position, depth, self.width)
            is_accepting = self.outputs[self.outputs.searchsorted(state)] == state
            yield end[is_accepting], depth[is_accepting], state[is_accepting]
            if not (can_match := depth > self.shortest).any():
                return
            end, (position, depth) = end[can_match], self._fail(
                position[can_match], depth[can_match]
            )


def _encode_state(position: np.ndarray, depth: np.ndarray, width: int) -> np.ndarray:
    return position.astype(np.int64) * (width + 1) + depth


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key, and append a sentinel key that never matches."""
    order = keys.argsort()
    return np.append(keys[order], np.iinfo(np.int64).max), np.append(
        values[order], np.int32(_NONE)
    )


def _longest_common_prefixes(
    words: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's longest common prefix (LCP) length with an earlier path, and the first such path's position.

    Uses partition refinement, splitting groups by one more word per iteration.
    """
    lcp = np.zeros(len(words), np.min_scalar_type(width))
    lcp_source = np.zeros(len(words), np.int32)
    representative = np.zeros(len(positions), np.int32)
    for depth in range(width):
        has_word = words[positions + depth] != _NONE
        positions = positions[has_word]
        group_keys = (
            representative[has_word].astype(np.int64) << 32 | words[positions + depth]
        )
        order = group_keys.argsort(kind="stable")
        positions = positions[order]
        is_first = run_start_mask(group_keys[order])
        representative = positions[is_first][is_first.cumsum(dtype=np.int32) - 1]
        lcp[positions[~is_first]], lcp_source[positions[~is_first]] = (
            depth + 1,
            representative[~is_first],
        )
        non_singleton = ~(is_first & np.roll(is_first, -1))
        positions = positions[non_singleton]
        representative = representative[non_singleton]
    return lcp, lcp_source

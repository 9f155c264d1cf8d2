"""Byte-level BPE tokenization by merge replay.

Words are encoded in bulk. All distinct words from several megabytes of text are stored in one array-backed linked
list, and an inverted index maps each merge to the positions of its token pairs. Merges are replayed in rank order,
each vectorized over all its positions, and only the pairs adjacent to a merge are looked up again.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mastlens.llm.arrays import run_start_mask, distinct, lengths_of, offsets_of
from mastlens.llm.batches import slice_by_size, apply_text_udf, with_struct_fields
from mastlens.llm.words import split_at_spaces

# Pre-tokenization pattern that splits text into words for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT = regex.compile(SPLIT_PATTERN)
_NONE = -1
# Pair lookup and token decoding allocate several temporary arrays, so both run in batches of this size.
_POSITIONS_PER_BATCH = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and two tokens merge if their concatenation is also a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_bounds = split_at_spaces(texts)
        pieces = pieces.dictionary_encode()
        word_to_id = defaultdict(count().__next__)
        word_ids = array("i")
        piece_bounds = array("i", [0])
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False):
            word_ids.extend(
                map(
                    word_to_id.__getitem__,
                    _SPLIT.findall(piece.decode("utf-8", "replace")),
                )
            )
            piece_bounds.append(len(word_ids))
        tokens_by_word = _MergeReplay(
            self, [word.encode() for word in word_to_id]
        ).run()
        tokens_by_piece = _concat_list_groups(
            tokens_by_word.take(np.array(word_ids)), np.array(piece_bounds)
        )
        return _concat_list_groups(tokens_by_piece.take(pieces.indices), text_bounds)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        slices = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _POSITIONS_PER_BATCH
        )
        return pa.chunked_array(
            [self._spell(ids[row_slice]) for row_slice in slices], pa.binary()
        ).combine_chunks()

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = offsets_of(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def _concat_list_groups(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class _MergeReplay:
    """Applies BPE merges to words stored as one doubly linked list of tokens, with a sentinel on each side of a word."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self._vocabulary = vocabulary
        # A word already in the vocabulary is emitted as one token, even if no sequence of merges would produce it.
        whole_word_ids = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
        )
        words = [
            word if token == _NONE else b" "
            for word, token in zip(words, whole_word_ids.tolist())
        ]
        slot_counts = lengths_of(words) + 1
        self._borders = offsets_of(slot_counts)
        self._word = np.arange(len(words), dtype=np.int32).repeat(slot_counts)
        self._tokens = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._borders] = _NONE
        self._tokens[self._borders[:-1][whole_word_ids != _NONE] + 1] = whole_word_ids[
            whole_word_ids != _NONE
        ]

        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._due = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for batch in np.array_split(
            positions[:-1], 1 + len(positions) // _POSITIONS_PER_BATCH
        ):
            self._enter(batch)

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. ``_due`` records their current ranks to detect stale entries."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._due[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = run_start_mask(ranks).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._ranks, rank)
            self._index[rank].append(positions[start:end])

    def _in_turn(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the pairs to merge now, preserving left-to-right merge order when a word has several candidates.

        In a run of overlapping pairs, every other pair merges. If a merge creates a lower-ranked pair, the word's
        remaining candidates are deferred until that pair has been processed.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        positions = positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]
        successors = self._next[self._next[positions]]
        merged_ids = np.full(len(positions), rank)
        left_ids = np.where(
            np.append(False, successors[:-1] == positions[1:]),
            rank,
            self._tokens[self._previous[positions]],
        )
        new_ranks = self._vocabulary.merged(
            np.array([left_ids, merged_ids]),
            np.array([merged_ids, self._tokens[successors]]),
        )
        preemptions = offsets_of(
            ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        )[:-1]
        return positions[
            preemptions
            == np.maximum.accumulate(
                preemptions * run_start_mask(self._word[positions])
            )
        ]

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            candidates = np.concatenate(self._index.pop(rank))
            candidates = np.sort(candidates[self._due[candidates] == rank])
            if not len(candidates):
                continue
            left = (
                candidates
                if run_start_mask(self._word[candidates]).all()
                else self._in_turn(candidates, rank)
            )
            right = self._next[left]
            successors = self._next[right]
            self._tokens[left], self._tokens[right], self._due[right] = (
                rank,
                _NONE,
                _NONE,
            )
            self._next[left], self._previous[successors] = successors, left
            self._enter(distinct(np.concatenate([self._previous[left], candidates])))
        has_token = self._tokens != _NONE
        return pa.ListArray.from_arrays(
            has_token.cumsum(dtype=np.int32)[self._borders], self._tokens[has_token]
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    replay_bytes: int = 8 << 20,
) -> DataFrame:
    """Add an ``ids`` column matching tiktoken's output for the same ranks and ``SPLIT_PATTERN``, without special tokens.

    Null and empty texts produce an empty list. Each merge replay processes about ``replay_bytes`` of text; larger
    values are faster but use more memory.
    """
    encoded = apply_text_udf(
        lambda texts: [vocabulary.encode(texts)],
        "ids array<int>",
        text,
        budget=replay_bytes,
    )
    return with_struct_fields(documents, encoded)


def decode(documents: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a binary ``decoded`` column, which is null if the id list is null or contains a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return documents.withColumn("decoded", arrow_udf(decode_batches, "binary")(ids))


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    replay_bytes: int = 8 << 20,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two when chained."""

    def round_trip(texts: list[bytes]) -> tuple:
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return with_struct_fields(
        documents,
        apply_text_udf(
            round_trip, "ids array<int>, decoded binary", text, budget=replay_bytes
        ),
    )

"""Vectorised word tokenization and hashing for batches of UTF-8 texts."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from mastlens.llm.arrays import GOLDEN, lengths_of, mix64, offsets_of, concat_ranges

_SPACE = ord(" ")
_ASCII = set(map(chr, range(128)))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: set[str]) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps the separators to spaces."""
    return bytes(
        _SPACE if chr(byte) in separators else byte
        for byte in bytes(range(256)).lower()
    )


# All of these tables treat non-ASCII characters as word characters.
LETTERS = _build_translation_table(_ASCII - set(string.ascii_letters))
LETTERS_AND_DIGITS = _build_translation_table(
    _ASCII - set(string.ascii_letters + string.digits)
)
NON_BLANKS = _build_translation_table(set(string.whitespace))


def split_at_spaces(
    texts: Sequence[bytes], keep_spaces: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space between two visible ASCII characters, where common tokenizers also split.

    Return a flat array of the pieces of all texts, and the offset of each text's first piece.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = offsets_of(lengths_of(texts))
    is_visible = (data > _SPACE) & (data <= ord("~"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == _SPACE) & is_visible[:-2] & is_visible[2:]
    is_split[text_starts - 1] = False
    is_split[text_starts] = True
    split_offsets = np.flatnonzero(is_split)
    bounds = split_offsets.searchsorted(text_starts)
    if not keep_spaces:
        at_space = np.ones(len(split_offsets), bool)
        at_space[bounds] = False
        data = np.delete(data, split_offsets[at_space])
        split_offsets = split_offsets - offsets_of(at_space)[:-1]
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(split_offsets) - 1, buffers),
        bounds,
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively: text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into a single buffer that holds all the texts.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._inside = np.frombuffer(self._buffer, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = word_boundaries[::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.text_starts = offsets_of(lengths_of(texts) + 1) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def joined(self) -> bytes:
        """Return all words joined by single spaces, with a leading and a trailing space."""
        return np.frombuffer(self._buffer, np.uint8)[
            self._inside | np.append(True, self._inside[:-1])
        ].tobytes()

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN
            )

        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = long_word_indices.repeat(extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_word_indices] += np.add.reduceat(
            chunk_hashes, offsets_of(extra_chunks)[:-1]
        )
        return hashes

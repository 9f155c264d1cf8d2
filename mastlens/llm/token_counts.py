"""Count tokens with the tokenizer libraries, without moving token IDs out of the task.

Texts are split at spaces that no token can span. The pieces of each slice are deduplicated and encoded in batches of
similar byte size. A piece that is still long, as in non-ASCII text or text without spaces, is split again at word
ends. Only an unbroken run of letters, which has no safe split point, is passed to the library whole.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mastlens.llm.arrays import lengths_of, offsets_of
from mastlens.llm.batches import (
    slice_by_size,
    decode_utf8,
    apply_text_udf,
    with_struct_fields,
)
from mastlens.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from mastlens.llm.words import split_at_spaces

_BYTES_PER_CALL = 1 << 19
# Common phrases and varied characters around spaces, used to check that splitting at spaces preserves token counts.
_SPACE_SPLIT_PROBE = b"Of the 12 345 words in the text, one's (a b) is to be\n cut .  It 's not\tthe end ! ! A+ x = y; de la in der"
# Matches a space, line break or clause punctuation after a letter or digit of any script. The probe tests such splits.
_WORD_END = regex.compile(
    r"(?V1)(?<=[[\p{L}\p{Nd}]&&[\x00-\uffff]])[ ▁\r\n,.;:!?，。、；：！？]"
)
_WORD_END_PROBE = "Это текст, и он\nдлинный.  Да!\r\n12 345.6; 这是文本，很长。はい、そう！ok? é \n\nit's: x\r\n终；点：吗？"
# Prepended to a piece after a split, in place of the word that preceded it.
_PLACEHOLDER_CHAR = "a"
# Number of characters after which a piece is split at the next word end.
_LONG_PIECE_THRESHOLD = 2_000


class _JsonTokenizer:
    adds_space = False

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.has_spaced_tokens = any(
            token.rstrip or " " in token.content.lstrip() for token in added_tokens
        )
        self.has_compounds = any(
            _WORD_END.search(token.content) for token in added_tokens
        )

    def lengths(self, texts: list[str]) -> list[int]:
        # Spark gives each task one core, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceTokenizer:
    adds_space = True

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.has_spaced_tokens = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.has_compounds = any(map(_WORD_END.search, pieces))

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))


class _TiktokenTokenizer:
    adds_space = has_spaced_tokens = has_compounds = False

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._encoding = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(self._encoding.encode_ordinary(text)) for text in texts]


_TOKENIZERS_BY_EXTENSION = {
    ".json": _JsonTokenizer,
    ".model": _SentencePieceTokenizer,
    ".tiktoken": _TiktokenTokenizer,
}


class TokenCounter:
    """Counts tokens using an eagerly loaded ``.json`` (tokenizers), ``.model`` (sentencepiece) or ``.tiktoken`` file.

    Each splitting strategy is disabled if tokens may span its split points, or if it changes a probe's token count.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in _TOKENIZERS_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file must end in one of {', '.join(_TOKENIZERS_BY_EXTENSION)}: {path}"
            )
        self._library = _TOKENIZERS_BY_EXTENSION[Path(path).suffix](path)
        self.cuts_texts, self.cuts_pieces = (
            not self._library.has_spaced_tokens,
            not self._library.has_compounds,
        )
        self.cuts_pieces &= self._lengths(
            [_WORD_END_PROBE], 1
        ).tolist() == self._library.lengths([_WORD_END_PROBE])
        self.cuts_texts &= self.count(
            [_SPACE_SPLIT_PROBE]
        ).tolist() == self._library.lengths(decode_utf8([_SPACE_SPLIT_PROBE]))

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self.cuts_texts:
            pieces, bounds = split_at_spaces(
                texts, keep_spaces=not self._library.adds_space
            )
        else:
            pieces = pa.array(texts, pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        encoded = pieces.dictionary_encode()
        token_counts = np.zeros(len(encoded.dictionary), np.int32)
        for batch_slice in slice_by_size(
            pc.binary_length(encoded.dictionary).to_numpy(), _BYTES_PER_CALL
        ):
            token_counts[batch_slice] = self._lengths(
                decode_utf8(encoded.dictionary[batch_slice].to_pylist())
            )
        return np.diff(offsets_of(token_counts[encoded.indices.to_numpy()])[bounds])

    def _lengths(
        self, pieces: list[str], split_threshold: int = _LONG_PIECE_THRESHOLD
    ) -> np.ndarray:
        """Return the number of tokens in each piece.

        Long pieces are split into parts. Each part after the first gets a placeholder prefix, whose tokens are then
        subtracted from the total.
        """
        long_indices = np.flatnonzero(
            (lengths_of(pieces) > split_threshold) & self.cuts_pieces
        ).tolist()
        short_pieces = pieces.copy()
        for i in long_indices:
            short_pieces[i] = _PLACEHOLDER_CHAR
        token_counts = np.array(self._library.lengths(short_pieces))
        for i in long_indices:
            parts = list(_split_at_word_ends(pieces[i], split_threshold))
            batches = (
                parts[batch_slice]
                for batch_slice in slice_by_size(4 * lengths_of(parts), _BYTES_PER_CALL)
            )
            total = sum(sum(self._library.lengths(batch)) for batch in batches)
            token_counts[i] = total - (len(parts) - 1) * token_counts[i]
        return token_counts


def _split_at_word_ends(text: str, min_length: int) -> Iterator[str]:
    start, prefix = 0, ""
    while boundary := _WORD_END.search(text, start + min_length):
        yield prefix + text[start : boundary.start()]
        start = boundary.start()
        prefix = _PLACEHOLDER_CHAR
    yield prefix + text[start:]


def count_tokens(
    documents: DataFrame, path: str, text: str = "text", slice_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, using the tokenizer file at ``path``. Only the driver needs the file.

    No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens that appear in a text are counted
    according to the library's default behaviour. Null and empty texts have 0 bytes and 0 tokens.
    """
    counter = TokenCounter(path)

    def count_bytes_and_tokens(texts: list[bytes]) -> tuple:
        return lengths_of(texts), counter.count(texts)

    return with_struct_fields(
        documents,
        apply_text_udf(
            count_bytes_and_tokens,
            "n_bytes long, n_tokens long",
            text,
            budget=slice_bytes,
        ),
    )

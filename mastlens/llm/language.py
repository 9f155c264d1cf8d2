"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. Each phrase costs the
bits of a pointer into that reference, so phrases per byte estimate the cross-entropy. The language with the lowest
cross-entropy is predicted.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from mastlens.llm.arrays import lengths_of, offsets_of
from mastlens.llm.batches import decode_utf8, apply_text_udf, with_struct_fields
from mastlens.llm.selection import bounded_sample, filter_by_text
from mastlens.llm.words import LETTERS
from mastlens.runtime import checkpoint

UNDETERMINED = "und"
# Parsing is vectorised across all blocks of all texts. Each block warms up on the tail of the previous one.
BLOCK_BYTES, _RUN_UP_BYTES = 256, 64
_SNIPPET_CHARS = 200
_PADDING, _FOREIGN = 0, 1
_LETTER = regex.compile(r"\p{L}")


def normalise(text: str) -> bytes:
    """Lower-case a text and return its words, separated and surrounded by single spaces."""
    return b" ".join([b"", *text.lower().encode().translate(LETTERS).split(), b""])


def build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Return the transitions of each state in the suffix automaton, which reads every substring from state 0."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], state_link: int, state_depth: int
    ) -> int:
        transitions.append(state_transitions)
        link.append(state_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            link[last] = link[target] = clone = add_state(
                dict(transitions[target]), link[target], depth[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
    return transitions


class TextBlocks:
    """Texts padded to whole blocks. ``columns`` is column-major: every block's first byte, then the second, etc."""

    def __init__(self, texts: list[bytes]):
        counts = np.maximum(1, -(-lengths_of(texts) // BLOCK_BYTES))
        padded = b"".join(
            text.ljust(count * BLOCK_BYTES, b"\0") for text, count in zip(texts, counts)
        )
        self.columns = (
            np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.tobytes()
        )
        self.firsts = offsets_of(counts)[:-1]
        self.continues = np.ones(counts.sum(), bool)
        self.continues[self.firsts] = False


class CrossParser:
    """A reference text's suffix automaton, as a transition table in which a mismatch starts a new phrase.

    The first states, one per symbol, represent a phrase that has just started with that symbol.
    """

    def __init__(self, reference: bytes):
        alphabet = {
            byte: symbol
            for symbol, byte in enumerate(sorted(set(reference)), _FOREIGN + 1)
        }
        self._symbols = bytes(
            [_PADDING, *(alphabet.get(byte, _FOREIGN) for byte in range(1, 256))]
        )
        transitions = build_suffix_automaton(reference.translate(self._symbols))
        width = len(alphabet) + 2
        phrase_start_states = [
            {},
            {},
            *(transitions[transitions[0][symbol]] for symbol in alphabet.values()),
        ]
        states = phrase_start_states + transitions
        self._table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(len(states))), (len(states), 1)
        )
        for state, targets in enumerate(states):
            for symbol, target in targets.items():
                self._table[state, symbol] = width + target
        # A phrase is encoded as a position in the reference or as one of 256 literal bytes.
        self.phrase_bits = np.log2(len(reference) + 256)

    def _read_blocks(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's end state and the number of phrases that start in it."""
        table = self._table.ravel()
        width = self._table.shape[1]
        phrase_counts = np.zeros(len(states), np.int64)
        for symbols in columns:
            states = table.take(states * np.int64(width) + symbols)
            phrase_counts += states < width
        return states, phrase_counts

    def _read_block(self, state: int, symbols: bytes) -> tuple[int, int]:
        table = self._table.data
        width = self._table.shape[1]
        phrase_count = 0
        for symbol in symbols:
            state = table[state, symbol]
            phrase_count += state < width
        return state, phrase_count

    def parse(self, blocks: TextBlocks) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's phrases (of unbounded length) and its bytes that do not occur in the reference.

        Parses from different offsets synchronise quickly, so the warm-up almost always predicts the previous block's
        end state. On a misprediction, the block is re-parsed from the correct state.
        """
        columns = np.frombuffer(
            blocks.columns.translate(self._symbols), np.uint8
        ).reshape(BLOCK_BYTES, -1)
        predicted_ends, _ = self._read_blocks(
            np.zeros(columns.shape[1], self._table.dtype), columns[-_RUN_UP_BYTES:]
        )
        starts = np.roll(predicted_ends, 1) * blocks.continues
        ends, phrase_counts = self._read_blocks(starts, columns)
        for block in np.flatnonzero(
            blocks.continues & (starts != np.roll(ends, 1))
        ).tolist():
            while (
                block < len(starts)
                and blocks.continues[block]
                and starts[block] != ends[block - 1]
            ):
                starts[block] = ends[block - 1]
                ends[block], phrase_counts[block] = self._read_block(
                    int(starts[block]), columns[:, block].tobytes()
                )
                block += 1
        counts = phrase_counts - (columns == _PADDING).sum(axis=0), (
            columns == _FOREIGN
        ).sum(axis=0)
        return tuple(np.add.reduceat(counts, blocks.firsts, axis=1))


class LanguageIdentifier:
    """Classifies texts by language, using one reference text per language."""

    def __init__(self, references: Mapping[str, str]):
        self.languages = sorted(references)
        self._parsers = [
            CrossParser(normalise(references[language])) for language in self.languages
        ]

    def identify(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and score."""
        if not self._parsers or not texts:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        strings = decode_utf8(texts)
        has_letter = np.array([_LETTER.search(text) is not None for text in strings])
        normalised = list(map(normalise, strings))
        blocks = TextBlocks(normalised)
        phrase_counts, unknown_counts = np.stack(
            [parser.parse(blocks) for parser in self._parsers], axis=1
        )

        bits = np.array([parser.phrase_bits for parser in self._parsers])
        costs = phrase_counts * (bits / bits.mean())[:, None]
        best = costs.argmin(axis=0)
        coverage = 1 - unknown_counts[best, np.arange(len(texts))] / lengths_of(
            normalised
        )
        scores = coverage / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        return (
            np.where(has_letter, np.array(self.languages, object)[best], UNDETERMINED),
            scores * has_letter,
        )


def fit_languages(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 200,
    reference_chars: int = 32_000,
    total_chars: int = 1_600_000,
) -> LanguageIdentifier:
    """Fit a language identifier on the labelled rows whose text contains a letter; other rows are ignored.

    Model size is bounded: for each language, ``sample_rows`` rows are sampled by the hash of ``key``, and distinct
    snippets from anywhere in them form a reference of at most ``reference_chars``. Each task needs about 150 bytes per
    character, so ``total_chars`` is split evenly across all languages, with a minimum of one snippet each.
    """
    rows = labelled_df.select(
        col(key).alias("key"), col(text).alias("text"), col(language).alias("language")
    )
    sample = bounded_sample(
        rows.filter(col("text").rlike(_LETTER.pattern)), "language", "key", sample_rows
    )
    chunks = regexp_extract_all("text", lit(rf"(?s).{{1,{_SNIPPET_CHARS}}}"), 0)
    snippets = sample.select("language", explode(chunks).alias("snippet")).distinct()
    max_snippets = max(1, reference_chars // _SNIPPET_CHARS)
    rank = row_number().over(
        Window.partitionBy("language").orderBy(xxhash64("snippet"))
    )
    top_snippets = checkpoint(
        snippets.withColumn("place", rank).filter(col("place") <= max_snippets)
    )
    snippet_quota = max(
        1,
        total_chars
        // _SNIPPET_CHARS
        // max(1, top_snippets.filter("place = 1").count()),
    )

    references = defaultdict(str)
    for row in sorted(top_snippets.filter(col("place") <= snippet_quota).collect()):
        references[row.language] += f" {row.snippet}"
    return LanguageIdentifier(references)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1.

    The score is the predicted language's softmax probability over phrase costs, multiplied by the fraction of the
    text's bytes that occur in its reference, so text in an unknown script scores low. Ties are broken alphabetically.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was fitted.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(
            identifier.identify, "lang_pred string, score double", text, budget=1 << 21
        ),
    )


def drop_unidentified(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is not ``und`` and scores at least ``min_score``, without adding columns."""
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return filter_by_text(
        documents,
        text,
        lambda df: identify_languages(df, identifier).filter(is_identified),
    )

"""Benchmark decontamination: find passages from test items in a corpus using an Aho-Corasick automaton."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    pmod,
    size,
    try_element_at,
    when,
    xxhash64,
)

from mastlens.llm.arrays import merge_spans, offsets_of
from mastlens.llm.automaton import WindowAutomaton
from mastlens.llm.batches import unused_column_name, apply_text_udf, utf8
from mastlens.llm.selection import filter_by_text
from mastlens.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from mastlens.runtime import checkpoint

_PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, passages {_PASSAGES_SCHEMA}"


def _scan(automaton: WindowAutomaton, item_ids: pa.Array, texts: list[bytes]) -> tuple:
    """Return the word count, matched item ids and matched passages for each text."""
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
    first_word, end_word, states = automaton.find(words)
    match_bounds = np.searchsorted(end_word, words.bounds, "right")

    matched_ids = [[] for _ in texts]
    passages = [[] for _ in texts]
    for row in np.flatnonzero(np.diff(match_bounds)):
        word_offset = words.bounds[row]
        byte_offset = words.text_starts[row]
        match_slice = slice(*match_bounds[row : row + 2])
        matched_ids[row] = sorted(
            set(item_ids.take(automaton.texts_of(states[match_slice])).to_pylist())
            - {None}
        )
        span_starts, span_ends = merge_spans(
            first_word[match_slice], end_word[match_slice]
        )
        byte_to_char = offsets_of(np.frombuffer(texts[row], np.uint8) >> 6 != 0b10)
        char_starts = byte_to_char[words.starts[span_starts] - byte_offset]
        char_ends = byte_to_char[words.ends[span_ends - 1] - byte_offset]
        passages[row] = list(
            zip(
                span_starts - word_offset,
                span_ends - word_offset,
                char_starts,
                char_ends,
            )
        )
    return np.diff(words.bounds), matched_ids, passages


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge two automata's matches for the same text, combining overlapping or adjacent passages."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, passage.end_word))
        extended = extended.withField("end", greatest(last.end, passage.end))
        updated_acc = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(passage.first_word <= last.end_word, updated_acc).otherwise(
            array_append(acc, passage)
        )

    sorted_passages = array_sort(concat(left.passages, right.passages))
    merged = left.withField(
        "passages",
        aggregate(sorted_passages, array().cast(_PASSAGES_SCHEMA), merge_passage),
    )
    return merged.withField(
        "item_ids", array_sort(array_union(left.item_ids, right.item_ids))
    )


def find_benchmark_passages(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``passages`` columns describing overlap with benchmark items.

    ``items`` must have an ``item_id`` column and the ``item_texts`` columns, such as a question and its answer. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item text, or the whole text if it is shorter. ``passages`` holds the maximal runs of words
    covered by matching windows, as both word indices and code point offsets into the original text (end-exclusive).
    ``n_hit`` is the number of words in those passages. ``item_ids`` holds the distinct matched ids as sorted strings.

    Null items and items without words match nothing. An item with a null id still matches but is omitted from
    ``item_ids``. Each automaton covers up to about ``automaton_bytes`` of item text, is roughly five times the size of
    that text for typical prose, and is broadcast once to each executor. Larger benchmarks are hash-partitioned across
    several automata, each requiring its own pass over the corpus; the result is the same. Words are compared by
    64-bit hashes.
    """
    item_texts_df = items.select(
        col("item_id").cast("string"),
        explode(array(*map(utf8, item_texts))).alias("text"),
    )
    num_shards = (
        1
        + (item_texts_df.agg(F.sum(length("text") + 1)).first()[0] or 0)
        // automaton_bytes
    )

    def match_shard(shard_id: int) -> Column:
        shard_df = item_texts_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).distinct()
        item_ids, texts = shard_df.toArrow().columns
        # Broadcast plain arrays so that executors can deserialize them without this package installed.
        arrays = tuple(WindowAutomaton.build(texts.to_pylist(), window_words))
        shard_bc = items.sparkSession.sparkContext.broadcast(
            (arrays, item_ids.combine_chunks())
        )
        return apply_text_udf(
            lambda batch: _scan(
                WindowAutomaton(*shard_bc.value[0]), shard_bc.value[1], batch
            ),
            _MATCHES_SCHEMA,
            text,
        )

    matches_col = unused_column_name(documents)
    df = documents.withColumn(matches_col, match_shard(0))
    matches = col(matches_col)
    for shard_id in range(1, num_shards):
        shard_col = unused_column_name(df)
        df = checkpoint(df).withColumn(shard_col, match_shard(shard_id))
        df = df.withColumn(matches_col, _merge_matches(matches, col(shard_col))).drop(
            shard_col
        )
    n_hit = aggregate(
        matches.passages,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    output_cols = {
        "n_words": matches.n_words,
        "n_hit": n_hit,
        "item_ids": matches.item_ids,
        "passages": matches.passages,
    }
    return df.withColumns(output_cols).drop(matches_col)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_passages`` with the same options, leaving the other rows unchanged."""
    return filter_by_text(
        documents,
        text,
        lambda df: find_benchmark_passages(df, items, **options).filter("n_hit = 0"),
    )

"""Test suffix-array deduplication against a brute-force reference that counts every window."""

from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlens.llm.anchors import segment_texts
from mastlens.llm.burrows_wheeler import BurrowsWheeler
from mastlens.llm.queries import repeated_passages
from mastlens.llm.repeats import remove_repeats
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    encode_texts,
    column,
    make_corpus,
    random_text,
    sha256,
    stored,
    remove_repeated_spans,
)
from tests.support import assert_rows_equal, get_sample_dir

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=60).map(bytes),
    min_size=1,
    max_size=6,
)
PASSAGE = random_text(100, 1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{random_text(40, n)} {PASSAGE[n : n + 150 + 5 * n]}#{n}" for n in range(2, 30)),
    *["<" + random_text(60, 50)[:199] + ">", "[" + random_text(60, 50)[:199] + "]"],
    *["<" + random_text(60, 51)[:200] + ">", "[" + random_text(60, 51)[:200] + "]"],
    *[random_text(60, 52)[:120], random_text(60, 52)[120:], random_text(60, 52)],
    *[
        "z" * 200,
        "y" * 201,
        "é" + random_text(50, 53) + "é",
        "ũ" + random_text(50, 53) + "è",
    ],
    random_text(50, 54) + random_text(30_000, 55) + random_text(50, 54),
    *[random_text(70, 56)] * 20,
]


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 12))
def test_interval_expansion_returns_lcp_array_capped_at_limit(strings, limit):
    suffixes = sorted(
        string[offset:] for string in strings for offset in range(len(string) + 1)
    )
    expected = [0] + [
        min(limit, len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])
    ]
    assert BurrowsWheeler(strings).common_prefixes(limit).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(STRINGS, st.integers(1, 14), st.integers(1, 14))
def test_segments_cover_each_window_once_and_equal_windows_share_a_repeated_anchor(
    strings, window_size, anchor_length
):
    segments = list(
        zip(*segment_texts(strings, window_size, min(window_size, anchor_length)))
    )
    windows = [
        (row, offset, anchor)
        for row, start, size, anchor in segments
        for offset in range(start, start + size - window_size + 1)
    ]
    expected = [
        (row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string) - window_size + 1)
    ]
    assert [window[:2] for window in windows] == expected and all(
        size < 3 * window_size for _, _, size, _ in segments
    )
    anchor_counts = Counter(anchor for *_, anchor in segments)
    anchor_by_content = {}
    for row, offset, anchor in windows:
        content = strings[row][offset : offset + window_size]
        assert content not in anchor_by_content or (
            anchor_by_content[content] == anchor and anchor_counts[anchor] > 1
        )
        anchor_by_content[content] = anchor


@pytest.mark.parametrize(
    "anchor_bytes", [200_000, 600], ids=["in shards", "crowded anchors split"]
)
def test_removes_exactly_the_repeated_bytes(spark, anchor_bytes):
    result = remove_repeats(
        make_corpus(spark, TEXTS, kept="clash", id="clash"), anchor_bytes=anchor_bytes
    ).toArrow()
    actual = zip(map(len, column(result, "removed")), column(result, "kept"))
    assert list(actual) == remove_repeated_spans(encode_texts(TEXTS), 200)


def test_rows_with_null_or_duplicate_keys_get_separate_results(spark):
    rows = [
        (None, "abcdef-1"),
        (None, "uvwxyz"),
        (0, "uvwx"),
        (1, "2+abcdef"),
        (1, "other"),
        *[(2, "twice")] * 2,
    ]
    result = remove_repeats(
        create_local_df(spark, rows, "doc_id long, text string"), min_bytes=5
    )
    expected = [
        (None, b"-1"),
        (None, b"uvwxyz"),
        (0, b"uvwx"),
        (1, b"2+"),
        (1, b"other"),
        (2, b""),
        (2, b""),
    ]
    assert_rows_equal(result.select("doc_id", "kept"), expected)


@pytest.mark.parametrize(
    "anchor_bytes", [200_000, 600], ids=["in shards", "crowded anchors split"]
)
def test_removes_all_text_from_rows_duplicated_across_partitions(spark, anchor_bytes):
    texts = [
        f"{random_text(4, 100 + n)} {PASSAGE[:180]} {random_text(4, 200 + n)}"
        for n in range(40)
    ]
    rows = [(n if n % 2 else None, text) for n, text in enumerate(texts)]
    original_df, duplicates_df = (
        create_local_df(spark, batch, "doc_id long, text string")
        for batch in (rows, rows[:30])
    )
    result = remove_repeats(original_df.union(duplicates_df), anchor_bytes=anchor_bytes)
    expected = zip(
        rows + rows[:30], remove_repeated_spans(encode_texts(texts + texts[:30]), 200)
    )
    assert_rows_equal(
        result.select("doc_id", "kept"),
        [(key, kept_bytes) for (key, _), (_, kept_bytes) in expected],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(make_corpus(spark, [])).count() == 0


def test_report_matches_reference_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = encode_texts(column(stored(data_dir), "text"))
    rows = zip(
        column(stored(data_dir), "doc_id"), texts, remove_repeated_spans(texts, 200)
    )
    expected = [
        (key, len(text), len(text) - len(kept_bytes), num_spans, sha256(kept_bytes))
        for key, text, (num_spans, kept_bytes) in rows
    ]
    assert_rows_equal(repeated_passages(spark, data_dir), expected)

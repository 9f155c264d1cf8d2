"""Tests for prefix hashes, verified against direct string comparison."""

from os.path import commonprefix

import numpy as np

from mastlens.llm.fingerprints import PRIMES_AND_BASES, PrefixHashes, add_fingerprints
from mastlens.runtime import create_local_df
from tests.llm.plain import EDGE_CASE_TEXTS, column, make_corpus, random_text


def test_span_hash_matches_polynomial_hash_at_any_offset():
    text = "\U0010ffff" * 5_000 + random_text(900, 1, "a\0é🙂")
    hashes = PrefixHashes([text, text[7:]])
    for start, length in [(7, 0), (7, 1), (2047, 2), (100, 9_000)]:
        code_points = list(enumerate(map(ord, text[start : start + length])))
        expected = [
            sum((code + 1) * pow(base, n, p) for n, code in code_points) % p
            for p, base in PRIMES_AND_BASES
        ]
        assert hashes.span_hashes(np.array([start, start - 7]), length).tolist() == [
            expected,
            expected,
        ]


def test_binary_search_finds_longest_common_extensions():
    rng = np.random.default_rng(1)
    left, right = (
        ["".join(rng.choice(["a", "é"], n, p=[0.97, 0.03])) for n in range(300)]
        for _ in range(2)
    )
    left_offsets, right_offsets = rng.integers(0, np.arange(300) + 1, (2, 300))
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    cases = list(zip(left, left_offsets, right, right_offsets))
    expected_forward = [len(commonprefix([a[i:], b[j:]])) for a, i, b, j in cases]
    expected_backward = [
        len(commonprefix([a[:i][::-1], b[:j][::-1]])) for a, i, b, j in cases
    ]
    assert (
        left_hashes.common_extension(left_offsets, right_hashes, right_offsets).tolist()
        == expected_forward
    )
    assert (
        left_hashes.common_extension(
            left_offsets, right_hashes, right_offsets, backward=True
        ).tolist()
        == expected_backward
    )


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\0",
        random_text(100_000, 1) + "x",
        random_text(100_000, 1) + "y",
        *EDGE_CASE_TEXTS,
    ]
    result = add_fingerprints(make_corpus(spark, texts, n_chars="clash")).toArrow()
    fingerprints = column(result, "fingerprint")
    coalesced_texts = [text or "" for text in texts]
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(coalesced_texts.index, coalesced_texts)
    )
    assert column(result, "n_chars") == list(map(len, coalesced_texts))
    assert add_fingerprints(make_corpus(spark, [])).collect() == []


def test_similarity_is_fraction_of_unchanged_characters(spark):
    pairs = [
        ("abcd", "abcx"),
        ("ab-cd", "abcd"),
        ("aa", "aaaa"),
        ("abc", "xyz"),
        ("é", "é"),
        (None, ""),
        ("a", None),
    ]
    df = create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, text string, old string",
    )
    assert column(add_fingerprints(df, versus={"old": "old"}), "near_old") == [
        0.75,
        0.8,
        0.5,
        0,
        1,
        1,
        0,
    ]


def test_similarity_counts_matching_spans_between_edits():
    text = random_text(2_000, 1, "abcdefgé🙂")[:10_000]
    cases = [
        (text, f"<{text[1:-1]}>", 0.9998),
        (
            text,
            "".join("#" if i % 100 == 0 else char for i, char in enumerate(text)),
            0.99,
        ),
        (text, f"<{text[:3_000]}{text[5_000:]}>", 0.8),
        (text, text[5_000:] + text[:5_000], 0.9999),
        (text, random_text(2_000, 2, "ABCDEFG"), 0),
        ("x" * 980 + "y" * 20, "y" * 980 + "x" * 20, 0.04),
        ("", text, 0),
    ]
    left, right, expected = map(list, zip(*cases))
    assert PrefixHashes(left).likeness(PrefixHashes(right)).tolist() == expected
    assert PrefixHashes(right).likeness(PrefixHashes(left)).tolist() == expected

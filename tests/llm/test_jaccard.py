"""Tests for the Jaccard similarity join, verified against an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from mastlens.llm import components, jaccard, selection
from mastlens.llm.arrays import lengths_of
from mastlens.llm.components import connected_components
from mastlens.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from mastlens.llm.queries import near_duplicate_components
from mastlens.llm.shingles import PrefixScheme, parity_bitmap, find_candidate_groups
from mastlens.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    column,
    make_corpus,
    replace_random_words,
    jaccard_components,
    random_text,
    shingles,
)
from tests.support import assert_rows_equal, track_calls


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_despite_different_leading_tokens(threshold):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 80), 200, 1_000] * 4:
        tokens = np.sort(rng.integers(1 << 62, size=union_size)).astype(np.uint64)
        frequency_classes = rng.choice(3, union_size, p=rng.dirichlet([0.2, 1, 1]))
        scheme = PrefixScheme(
            threshold,
            tokens[frequency_classes > 0],
            frequency_classes[frequency_classes > 0] == 2,
        )
        unshared_indices = np.argsort(frequency_classes, kind="stable")[
            : int(union_size * (1 - threshold))
        ]
        drop_from_first = rng.random(len(unshared_indices)) < rng.choice([0, 0.5])
        token_sets = [
            np.delete(tokens, unshared_indices[mask])
            for mask in (drop_from_first, ~drop_from_first)
        ]
        rare, frequent = scheme.signatures(token_sets)
        assert set(rare[0]) & set(rare[1]) or set(frequent[0]) & set(frequent[1])
        assert list(
            find_candidate_groups(
                lengths_of(token_sets), list(map(parity_bitmap, token_sets)), threshold
            )
        )


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_signature_count_grows_linearly_with_set_size(size):
    tokens = np.sort(np.random.default_rng(1).integers(1 << 62, size=size)).astype(
        np.uint64
    )
    _, (signatures,) = PrefixScheme(
        Fraction(4, 5), tokens, np.ones(size, bool)
    ).signatures([tokens])
    assert size / 5 < len(signatures) < 4 * size


def test_single_common_frequent_token_gives_no_shared_signature():
    tokens = np.arange(1, 80, dtype=np.uint64)
    scheme = PrefixScheme(Fraction(4, 5), tokens, np.zeros(len(tokens), bool))
    rare, frequent = scheme.signatures(
        [tokens[:40], np.append(tokens[:1], tokens[40:])]
    )
    assert (
        not len(rare[0])
        and len(frequent[0])
        and not set(frequent[0]) & set(frequent[1])
    )


@pytest.mark.parametrize(
    ("width", "similarity", "tile_tokens"), [(5, "0.8", 200_000), (4, "0.85", 3_000)]
)
def test_near_duplicate_groups_match_brute_force(spark, width, similarity, tile_tokens):
    base_text = random_text(90, 1)
    long_text = random_text(20_000, 2)
    chain_words = random_text(400, 3).split()
    variants = [replace_random_words(base_text, 2, seed) for seed in range(200, 230)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *(replace_random_words(base_text, 1 + seed % 3, seed) for seed in range(90)),
        *(
            replace_random_words(text, 1, 300 + seed)
            for seed, text in enumerate(variants)
        ),
        *[base_text] * 40,
        *(
            " ".join(chain_words[start : start + 100])
            for start in random.Random(4).sample(range(0, 300, 6), 50)
        ),
        *[
            long_text,
            replace_random_words(long_text, 100, 5),
            long_text[: len(long_text) // 2],
            "Two Words",
            "two\twords",
            "two words more",
        ],
    ]
    options = {
        "shingle_words": width,
        "similarity": float(similarity),
        "tile_tokens": tile_tokens,
    }
    result = near_duplicate_groups(
        make_corpus(spark, texts, component_id="clash", size="clash"), **options
    ).toArrow()
    assert column(result, "n_shingles") == [
        len(shingles(text, width)) for text in texts
    ]
    assert column(result, "component_id") == jaccard_components(
        texts, width, Fraction(similarity)
    )


def make_templated_texts(
    template: str, prefix_length: int, suffix_lengths: list[int]
) -> list[str]:
    """Generate texts with a shared prefix of ``prefix_length`` words and a unique suffix of each given length."""
    prefix = [f"{template}{position}" for position in range(prefix_length)]
    return [
        " ".join(prefix + [f"{template}{i}_{position}" for position in range(length)])
        for i, length in enumerate(suffix_lengths)
    ]


def test_templated_texts_just_below_threshold_are_pruned_before_comparison(
    spark, monkeypatch
):
    calls = track_calls(monkeypatch, jaccard, "connect_in_tiles")
    result = near_duplicate_groups(
        make_corpus(spark, make_templated_texts("form", 100, [13] * 1_000))
    ).toArrow()
    assert column(result, "component_id") == list(range(1_000))
    assert calls[0][0].isEmpty()


def test_texts_sharing_only_a_template_are_grouped_correctly_near_threshold(spark):
    suffix_lengths = {
        "a": [12, 12, 13, 13],
        "b": [25, 24, 18, 0],
        "c": [20, 19, 5, 19, 20],
        "d": [13, 14, 11, 13],
    }
    texts = [
        text
        for template, lengths in suffix_lengths.items()
        for text in make_templated_texts(template, 100, lengths + [30] * 30)
    ]
    expected = jaccard_components(texts, 5, Fraction(4, 5))
    assert (
        column(near_duplicate_groups(make_corpus(spark, texts)), "component_id")
        == expected
    )
    assert len(texts) - len(set(expected)) == 7


def test_threshold_is_inclusive_and_null_duplicate_and_negative_keys_are_handled(spark):
    words = random_text(40, 1).split()
    word_counts = [
        (5, 20),
        (7, 17),
        (8, 14),
        (None, 20),
        (9, 40),
        (9, 40),
        (9, 1),
        (-3, 1),
    ]
    df = create_local_df(
        spark,
        [(key, " ".join(words[:n])) for key, n in word_counts],
        "doc_id long, text string",
    )
    expected = [
        (5, 20, 5),
        (7, 17, 5),
        (8, 14, 8),
        (None, 20, None),
        (9, 40, -3),
        (9, 40, -3),
        (9, 1, -3),
        (-3, 1, -3),
    ]
    assert_rows_equal(
        near_duplicate_groups(df, shingle_words=1, similarity=0.85), expected
    )


def test_keeps_one_row_per_group_without_broadcast_join(spark, monkeypatch, set_conf):
    monkeypatch.setattr(selection, "BROADCAST_IDS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = random_text(200, 1)
    expected = [
        (1, text, "a"),
        (4, "else", "d"),
        (5, None, "e"),
        (6, "", "f"),
        (None, text, "g"),
    ]
    rows = [
        *expected,
        expected[0],
        (2, replace_random_words(text, 1, 1), "b"),
        (3, text, "c"),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            create_local_df(spark, rows, "doc_id long, text string, node string")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).count() == 0


def test_path_graph_split_across_tasks_forms_one_component(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", 8)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(40), 40)
    edges_df = create_local_df(
        spark,
        [*zip(path, path[1:]), (50, 51), (60, 60), (None, 61)],
        "one long, other long",
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 40)), (51, 50)],
    )


def test_near_duplicate_components_match_reference_sql(
    spark, sample_dir, assert_states
):
    assert_states(
        NEAR_DUPLICATE_COMPONENTS_SQL, near_duplicate_components(spark, sample_dir)
    )

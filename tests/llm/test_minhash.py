"""Test MinHash grouping against an all-pairs reference, and the sequential test against its error bound."""

from fractions import Fraction

import numpy as np
import pytest

from mastlens.llm import tiling
from mastlens.llm.loners import find_loners
from mastlens.llm.minhash import drop_minhash_duplicates, minhash_groups
from mastlens.llm.queries import minhash_components
from mastlens.llm.signatures import SignatureScheme, posterior_above
from mastlens.llm.statements import MINHASH_COMPONENTS_SQL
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
from tests.support import assert_rows_equal


def make_signature_pairs(scheme, num_shared, num_pairs):
    """Return signatures for pairs of random sets that share `num_shared` of the 100 tokens in their union."""
    unions = np.random.default_rng(1).integers(
        1 << 57, size=(num_pairs, 100), dtype=np.uint64
    )
    num_unique = (100 - num_shared) // 2
    return scheme.sign(list(unions[:, num_unique:])), scheme.sign(
        list(unions[:, : 100 - num_unique])
    )


def measure_detection_rates(scheme, left_signatures, right_signatures):
    """Return the fraction of pairs that share an LSH band and the fraction that pass the sequential test."""
    band_matches = (left_signatures == right_signatures)[
        :, : scheme.bands * scheme.band_length
    ].reshape(len(left_signatures), scheme.bands, -1)
    passed = [
        len(scheme.survivors(np.array(pair), 0, np.array([1])))
        for pair in zip(left_signatures, right_signatures)
    ]
    return band_matches.all(axis=2).any(axis=1).mean(), np.mean(passed)


def test_posterior_matches_numerical_integration():
    rates = (np.arange(100_000) + 0.5) / 100_000
    likelihoods = [
        rates**matches * (1 - rates) ** (32 - matches) for matches in range(33)
    ]
    expected = [
        likelihood[rates > 0.8].sum() / likelihood.sum() for likelihood in likelihoods
    ]
    assert posterior_above(32, 0.8) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("miss_probability", [0.2, 0.02, 1e-6])
def test_false_negative_rate_at_threshold_is_within_miss_probability(miss_probability):
    scheme = SignatureScheme(0.8, miss_probability)
    band_match_rate, pass_rate = measure_detection_rates(
        scheme, *make_signature_pairs(scheme, 80, 3_000)
    )
    assert (1 - band_match_rate) + (1 - pass_rate) <= miss_probability


def test_hashes_match_independently_at_jaccard_rate_and_dissimilar_pairs_are_pruned():
    scheme = SignatureScheme(0.8, 1e-6)
    left_signatures, right_signatures = make_signature_pairs(scheme, 50, 2_000)
    match_rates = (left_signatures == right_signatures).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.502, abs=0.003)
    assert match_rates.std() == pytest.approx(
        (0.25 / left_signatures.shape[1]) ** 0.5, rel=0.1
    )
    assert measure_detection_rates(scheme, left_signatures, right_signatures)[1] == 0


def test_groups_match_all_pairs_reference_across_many_tiles(spark):
    base_text = random_text(90, 1)
    long_text = random_text(20_000, 2)
    chain_words = random_text(400, 3).split()
    distant_variants = [
        replace_random_words(base_text, 3, seed) for seed in range(200, 220)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *distant_variants,
        *(replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(60)),
        *(
            replace_random_words(text, 1, 300 + seed)
            for seed, text in enumerate(distant_variants)
        ),
        *[base_text] * 40,
        *(" ".join(chain_words[start : start + 100]) for start in range(294, -1, -6)),
        *[
            long_text,
            replace_random_words(long_text, 100, 5),
            long_text[: len(long_text) // 2],
            "Two Words",
            "two\twords",
            "two words more",
        ],
    ]
    result = minhash_groups(
        make_corpus(spark, texts, kept="clash", size="clash"), tile_tokens=4_000
    ).toArrow()
    expected = jaccard_components(texts, 5, Fraction(4, 5))
    assert column(result, "n_shingles") == [len(shingles(text, 5)) for text in texts]
    assert column(result, "component_id") == expected
    assert column(result, "kept") == [
        doc_id == component_id for doc_id, component_id in enumerate(expected)
    ]


def make_templated_texts(template, num_unique_words, count):
    """Return `count` texts, each the template followed by `num_unique_words` words unique to that text."""
    return [
        " ".join(
            [
                template,
                *(
                    f"own{num_unique_words}_{text_index}_{n}"
                    for n in range(num_unique_words)
                ),
            ]
        )
        for text_index in range(count)
    ]


def test_find_loners_returns_documents_with_too_many_unique_shingles_to_match_each_other(
    spark,
):
    template = " ".join(f"fixed{n}" for n in range(80))
    # With ten unique words each, two texts are exactly at the similarity threshold.
    texts = [
        *make_templated_texts(template, 10, 2),
        *make_templated_texts(template, 11, 4),
        "",
    ]
    rows = [*enumerate(texts), (4, template), (7, texts[5]), (8, texts[3])]
    rows = [(key, text.encode(), len(text.split())) for key, text in rows]
    df = create_local_df(spark, rows, "id long, bytes binary, size long").repartition(3)
    result = find_loners(
        spark.range(8), df.drop("size"), df.drop("bytes"), 1, Fraction(4, 5)
    )
    assert_rows_equal(result, [(2,), (3,)])


def test_templated_texts_avoid_all_pairs_comparison_without_losing_matches(
    spark, monkeypatch
):
    # The first group passes the sequential test but fails verification; the second fails the sequential test.
    similar_texts = make_templated_texts(random_text(100, 1), 13, 400)
    dissimilar_texts = make_templated_texts(random_text(100, 2), 45, 400)
    texts = [
        *similar_texts,
        *dissimilar_texts,
        *(text + " more" for text in (similar_texts[7], dissimilar_texts[7])),
        similar_texts[9].rsplit(" ", 1)[0],
    ]
    original_remaining_tiles = tiling._remaining_tiles
    row_counts = []

    def spy_remaining_tiles(*args):
        row_counts.append(original_remaining_tiles(*args).count())
        return original_remaining_tiles(*args)

    monkeypatch.setattr(tiling, "_remaining_tiles", spy_remaining_tiles)
    monkeypatch.setattr(tiling, "_FEW_CHUNKS", 1)
    result = minhash_groups(make_corpus(spark, texts), tile_tokens=4_000).toArrow()
    expected = jaccard_components(texts, 5, Fraction(4, 5))
    assert column(result, "component_id") == expected and expected[-3:] == [7, 407, 9]
    assert row_counts[-1] < 5 * len(similar_texts)


def test_threshold_is_inclusive_and_null_duplicate_and_negative_keys_are_handled(spark):
    words = random_text(100, 1).split()
    doc_sizes = [
        (5, 100),
        (7, 80),
        (8, 63),
        (None, 100),
        (9, 40),
        (9, 40),
        (9, 1),
        (-3, 1),
    ]
    df = create_local_df(
        spark,
        [(key, " ".join(words[:n])) for key, n in doc_sizes],
        "doc_id long, text string",
    )
    component_ids = [5, 5, 8, None, -3, -3, -3, -3]
    expected = [
        (key, size, component_id, key == component_id)
        for (key, size), component_id in zip(doc_sizes, component_ids)
    ]
    assert_rows_equal(minhash_groups(df, shingle_words=1), expected)


def test_empty_input_returns_empty_result(spark):
    deduplicated_df = drop_minhash_duplicates(
        make_corpus(spark, [], source="any"), similarity=1.0
    )
    assert (
        deduplicated_df.columns == ["doc_id", "text", "source"]
        and deduplicated_df.count() == 0
    )


def test_report_matches_reference_sql(spark, sample_dir, assert_states):
    assert_states(MINHASH_COMPONENTS_SQL, minhash_components(spark, sample_dir))

"""Tests for cross-parsing language identification, verified by substring search and held-out accuracy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlens.llm.language import (
    TextBlocks,
    CrossParser,
    LanguageIdentifier,
    fit_languages,
    identify_languages,
)
from mastlens.llm.queries import document_languages
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    encode_texts,
    column,
    make_corpus,
    random_text,
    stored,
)

FRONT, BACK = "abcdefghijklmn", "lmnopqrstuvwxy"


def parse_phrases(text, reference):
    n_phrases, start = 0, 0
    for end in range(1, len(text) + 1):
        if end == len(text) or text[start : end + 1] not in reference:
            n_phrases, start = n_phrases + 1, end
    return n_phrases


def assert_parsed_by_longest_matches(reference, texts):
    phrase_counts, unknown_char_counts = CrossParser(reference.encode()).parse(
        TextBlocks(encode_texts(texts))
    )
    assert phrase_counts.tolist() == [parse_phrases(text, reference) for text in texts]
    assert unknown_char_counts.tolist() == [
        sum(char not in reference for char in text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 90),
)
def test_phrase_counts_match_greedy_longest_match_parse(reference, texts, repeats):
    assert_parsed_by_longest_matches(reference, [text * repeats for text in texts])


def test_phrases_span_block_boundaries_even_when_parses_never_converge():
    reference = random_text(400, 1) + "z" * 7
    texts = [
        reference,
        reference[100:] * 3,
        "z" * 5_000,
        "",
        "z" * 512,
        random_text(3_000, 2),
    ]
    assert_parsed_by_longest_matches(reference, texts)


def test_prediction_uses_full_text_and_is_not_biased_to_short_references():
    identifier = LanguageIdentifier(
        {
            "front": random_text(900, 1, FRONT),
            "back": random_text(900, 2, BACK),
            "tiny": "no",
        }
    )
    mixed_text = random_text(20_000, 3, FRONT) + " " + random_text(60_000, 4, BACK)
    languages, scores = identifier.identify(
        encode_texts([mixed_text, "漢字かな漢字かな"])
    )
    assert languages[0] == "back" and scores[0] > 0.5 > scores[1]


def test_predicts_language_with_lowest_encoding_cost():
    references = {
        str(n_words): random_text(n_words, n_words, "abcde")
        for n_words in (150, 200, 260)
    }
    texts = [random_text(12, seed, "abcde") for seed in range(60)]

    def compute_bit_cost(text, language):
        reference = f" {references[language]} "
        return parse_phrases(f" {text} ", reference) * np.log2(len(reference) + 256)

    expected = [
        min(references, key=lambda language: compute_bit_cost(text, language))
        for text in texts
    ]
    assert (
        LanguageIdentifier(references).identify(encode_texts(texts))[0].tolist()
        == expected
        and len(set(expected)) == 3
    )


def test_ties_are_broken_alphabetically():
    languages, scores = LanguageIdentifier(
        {"b": "same words", "a": "same words"}
    ).identify([b"same"])
    assert (languages[0], scores[0]) == ("a", 0.5)


def test_texts_without_letters_are_undetermined_and_fit_ignores_unlabelled_rows(spark):
    rows = [
        (1, random_text(200, 1), "xx"),
        (1, random_text(200, 1), "xx"),
        (None, "yes", "yy"),
        (3, None, "zz"),
        (4, "a", None),
    ]
    train_df = create_local_df(spark, rows, "doc_id long, text string, lang string")
    identifier = fit_languages(train_df)
    assert identifier.languages == ["xx", "yy"]
    result = identify_languages(
        make_corpus(spark, EDGE_CASE_TEXTS, score="clash"), identifier
    ).toArrow()
    for text, language, score in zip(
        EDGE_CASE_TEXTS,
        column(result, "lang_pred"),
        column(result, "score"),
        strict=True,
    ):
        assert (language == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1


def test_reference_char_budget_is_shared_across_many_languages(spark):
    texts = [random_text(100, seed) for seed in range(250)]
    rows = [(doc_id, text, f"{doc_id:03d}") for doc_id, text in enumerate(texts)]
    identifier = fit_languages(
        create_local_df(spark, rows, "doc_id long, text string, lang string"),
        total_chars=100_000,
    )
    assert (
        identifier.identify(encode_texts(texts))[0].tolist()
        == identifier.languages
        == [row[2] for row in rows]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_corpus(spark, [], lang="xx")
    identifier = fit_languages(empty_df)
    assert identify_languages(empty_df, identifier).count() == 0
    assert identifier.identify([b"words"])[0].tolist() == ["und"]


def test_held_out_accuracy(spark, sample_dir):
    result = document_languages(spark, sample_dir).toArrow()
    is_correct = np.array(column(result, "lang_pred")) == column(
        stored(sample_dir), "lang"
    )
    held_out = np.array(column(result, "held_out"))
    assert 0.25 < held_out.mean() < 0.4 and is_correct[held_out].mean() >= 0.98

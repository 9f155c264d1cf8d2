"""Tests for benchmark decontamination, verified against a brute-force n-gram search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlens.llm.automaton import WindowAutomaton
from mastlens.llm.decontamination import drop_contaminated, find_benchmark_passages
from mastlens.llm.queries import benchmark_contamination
from mastlens.llm.statements import BENCHMARK_CONTAMINATION_SQL
from mastlens.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    column,
    measure_contamination,
    make_corpus,
    random_text,
)

QUESTION = random_text(30, 1).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:]) + " and more"),
    (3, "Où est-il?"),
    (3, "Où est-il?"),
    (None, "ab ab"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    "x" + " ".join(QUESTION[:10]),
    ",\n".join(QUESTION[3:14]).upper(),
    " ".join(QUESTION) + " and more où est il",
    random_text(20_000, 2) + " " + " ".join(QUESTION[-10:]),
]


def make_items_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=14)),
    st.lists(st.text("abcd", max_size=30), min_size=1),
    st.integers(1, 6),
)
def test_automaton_finds_all_matching_windows_and_their_items(items, texts, width):
    texts = [text * 5 for text in texts]
    automaton = WindowAutomaton.build(
        [" ".join(item).encode() for item in items], width
    )
    words = TokenizedTexts(
        [" ".join(text).encode() for text in texts], LETTERS_AND_DIGITS
    )
    expected = [
        (offset + start, offset + end, item_indices)
        for offset, text in zip(words.bounds, texts)
        for start in range(len(text))
        for end in range(start + 1, min(start + width, len(text)) + 1)
        if (
            item_indices := [
                i
                for i, item in enumerate(items)
                if text[start:end] in item and end - start == len(item[:width])
            ]
        )
    ]
    matches = zip(*automaton.find(words))
    assert (
        sorted(
            (start, end, automaton.texts_of(state[None]).tolist())
            for start, end, state in matches
        )
        == expected
    )


@pytest.mark.parametrize("automaton_bytes", [10_000, 120])
def test_single_and_sharded_automata_match_brute_force(spark, automaton_bytes):
    documents_df = make_corpus(spark, TEXTS, n_hit="clash", passages="clash")
    result = find_benchmark_passages(
        documents_df, make_items_df(spark), automaton_bytes=automaton_bytes
    ).toArrow()
    actual = zip(*(column(result, name) for name in ("n_words", "n_hit", "item_ids")))
    assert list(actual) == [
        measure_contamination(text, BENCHMARK_ITEMS) for text in TEXTS
    ]


def test_question_and_answer_offsets_refer_to_original_text(spark):
    text = "🙂 é -- WHO   wrote\nit? No idea... (The Poet)"
    items_df = create_local_df(
        spark,
        [("q1", "Who wrote it?", "the poet")],
        "item_id string, question string, answer string",
    )
    row = find_benchmark_passages(
        make_corpus(spark, [text]), items_df, item_texts=["question", "answer"]
    ).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "WHO   wrote\nit",
        "The Poet",
    ]
    assert row.item_ids == ["q1"]


def test_drop_contaminated_handles_empty_benchmark_and_empty_corpus(spark):
    assert drop_contaminated(
        make_corpus(spark, TEXTS), make_items_df(spark, [])
    ).count() == len(TEXTS)
    assert drop_contaminated(make_corpus(spark, []), make_items_df(spark)).count() == 0


def test_benchmark_contamination_matches_reference_sql(
    spark, sample_dir, assert_states
):
    assert_states(
        BENCHMARK_CONTAMINATION_SQL, benchmark_contamination(spark, sample_dir)
    )

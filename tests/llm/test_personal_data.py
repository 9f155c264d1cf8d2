"""Test PII base spans against reference patterns, the label model against known reliabilities, and redaction."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlens.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from mastlens.llm.personal_spans import find_candidate_spans
from mastlens.llm.queries import personal_data_spans
from mastlens.llm.tables import read_corpus
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    find_base_pii_spans,
    column,
    make_corpus,
    sha256,
    stored,
)

# All names, numbers, addresses and keys in this file are made up for the tests.
EXTENDED_PII_CASES = {
    "Please call (212) 555-0142 today.": ("tel", "(212) 555-0142"),
    "Her SSN is 123-45-6789.": ("ssn", "123-45-6789"),
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    'api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': (
        "secret",
        "0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    ),
    "We live at 12 Quince Hollow Road, by the mill.": (
        "address",
        "12 Quince Hollow Road",
    ),
    "Contact Maria Quibble about it.": ("name", "Maria Quibble"),
}
NON_PII_TEXTS = [
    "New York is large, and 3 Large Towns are near.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of order 12345678.",
    "Neither 4111111111111112 nor 1.2.3.456 nor +1 23 is anyone's.",
]
BASE_PII_TEXTS = [
    "é🙂 ann.b@mail.example.com, 192.0.2.7, 4111 1111 1111 1111 or +1 (212) 555-0142",
    "+4222222222222 overlaps",
]
TEXT_FRAGMENTS = [
    *"0149. -+@(_aé\n",
    "255",
    "256",
    "4111111111111111",
    "x@y.z",
    "1.2.3",
    "+12 345",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        make_corpus(
            spark,
            [*EXTENDED_PII_CASES, *NON_PII_TEXTS, *BASE_PII_TEXTS, *EDGE_CASE_TEXTS],
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_are_leftmost_valid_matches(text):
    assert sorted(
        span[:3] for span in find_candidate_spans(text) if span.is_base()
    ) == sorted(find_base_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "7", "1.", "1 ", "a@", "+1", "A1", "Ab "])
def test_long_runs_of_near_matches_take_linear_time(unit):
    assert [
        span.value
        for span in find_candidate_spans(unit * 100_000 + "\nx@y.org")
        if span.kind == "email"
    ] == ["x@y.org"]


@pytest.mark.parametrize("share", [0.5, 0.15])
def test_expectation_maximisation_recovers_reliabilities_and_prior(share):
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (30_000, 1), p=[1 - share, share])
    votes = np.where(
        rng.random((30_000, 5)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 5)) < 0.7)
    reliabilities, prior = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [*reliabilities, prior] == pytest.approx(
        [*true_reliabilities, share], abs=0.02
    )


def test_detects_unlisted_names_from_context(spark, sample_dir):
    templates_by_name = {
        "Priya Raman": "Dr. {} said",
        "Kenji Sato": "My name is {}.",
        "Oliver Smith": "Dear {},",
    }
    negative_texts = [
        "Visit the John Deere factory.",
        "Dear Valued Customer,",
        "The Minister said so.",
        "Rio Grande",
    ]
    model = fit_span_classifier(read_corpus(spark, sample_dir))
    texts = [
        template.format(name) for name, template in templates_by_name.items()
    ] + negative_texts
    detected = [
        [text[start:end] for _, start, end, *_ in model.spans(text, 0.6)]
        for text in texts
    ]
    assert detected == [[name] for name in templates_by_name] + [[]] * len(
        negative_texts
    )


def test_classifier_detects_extended_pii_without_false_positives(spark, classifier):
    texts = [*EXTENDED_PII_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    for text, spans in zip(
        texts,
        column(
            find_personal_data(make_corpus(spark, texts, spans="clash"), classifier),
            "spans",
        ),
    ):
        detected = [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        assert detected == (
            [EXTENDED_PII_CASES[text]] if text in EXTENDED_PII_CASES else []
        )


def test_classifier_generalises_to_spans_where_all_labelers_abstain(spark, classifier):
    keys = [f"zqk_{i:020d}" for i in range(60)]
    texts_with_keyword = [
        f'{"xyz"[: n % 4]} token {chr(97 + n % 26)}: "{key}"'
        for n, key in enumerate(keys)
    ]
    text_without_keyword = f'with: "{keys[0]}"'
    assert not classifier.spans(text_without_keyword, 0.6)
    assert [
        span[0]
        for span in fit_span_classifier(make_corpus(spark, texts_with_keyword)).spans(
            text_without_keyword, 0.6
        )
    ] == ["secret"]


def test_redact_changes_only_pii_spans(spark, classifier):
    redacted = column(
        redact(make_corpus(spark, BASE_PII_TEXTS + EDGE_CASE_TEXTS), classifier), "text"
    )
    assert redacted == [
        "é🙂 [EMAIL], [IP], [CARD] or [PHONE]",
        "[PHONE] overlaps",
        *EDGE_CASE_TEXTS,
    ]


def test_empty_corpus_falls_back_to_majority_vote(spark):
    untrained_model = fit_span_classifier(make_corpus(spark, []))
    assert find_personal_data(make_corpus(spark, []), untrained_model).count() == 0
    assert [untrained_model.spans(text, 0.6)[0][0] for text in EXTENDED_PII_CASES] == [
        kind for kind, _ in EXTENDED_PII_CASES.values()
    ]


def test_report_hashes_and_counts_base_spans(spark, sample_dir):
    result = (
        personal_data_spans(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()
    )
    for row, text in zip(result, column(stored(sample_dir), "text"), strict=True):
        serialized_spans = [
            ":".join(map(str, span)) for span in find_base_pii_spans(text)
        ]
        assert row["base_sha256"] == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(row["spans"].split(","))
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            serialized_spans
        )
        assert any(map(str.isdigit, text)) or not row["spans"]

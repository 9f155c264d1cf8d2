"""Test BPE encoding and token counting against the reference tokenizer libraries."""

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mastlens.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    read_ranks,
)
from mastlens.llm.queries import byte_pair_round_trip, document_token_counts
from mastlens.llm.tables import get_tokenizer_path
from mastlens.llm.token_counts import TokenCounter, count_tokens
from mastlens.runtime import create_local_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    encode_texts,
    column,
    make_corpus,
    random_text,
    sha256,
    stored,
)
from tests.support import track_calls, get_sample_dir

TOKENIZERS = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ",
    "b",
    " c",
    "the" * 3_000,
    random_text(30_000, 1),
    random_text(2_000, 2, "as' \n1.é漢<|>"),
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_reference_encoder(path):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(path).encode
    return make_reference_encoder(read_ranks(path))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("aab ", max_size=40), min_size=1),
)
def test_bpe_merges_match_tiktoken_even_when_longer_tokens_rank_first(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *encode_texts(tokens)]
        )
    }
    assert Vocabulary(ranks).encode(encode_texts(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    documents_df = make_corpus(spark, TEXTS, ids="clash", decoded="clash")
    result = decode(
        encode(documents_df, vocabulary, replay_bytes=5_000), vocabulary
    ).toArrow()
    assert column(result, "ids") == list(
        map(make_reference_encoder(vocabulary.ranks), [text or "" for text in TEXTS])
    )
    assert column(result, "decoded") == encode_texts(TEXTS)


def test_invalid_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [vocabulary.ranks[b"a"]], [1, None], [-1], [10**6]]
    df = create_local_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    assert column(decode(df, vocabulary), "decoded") == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_token_counts_match_full_text_counts(name):
    counter = TokenCounter(get_tokenizer_path(name))
    reference_encoder = load_reference_encoder(get_tokenizer_path(name))
    assert counter.cuts_texts
    assert counter.count(encode_texts(TEXTS)).tolist() == [
        len(reference_encoder(text or "")) for text in TEXTS
    ]
    assert counter.count([b""]).tolist() == [0]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_texts_in_any_script_are_tokenized_in_short_chunks(name, monkeypatch):
    texts = [
        random_text(8_000, 1, "абвгдеёжзиклмн"),
        random_text(8_000, 2, "的一是不了人我在有他").replace(" ", "，"),
        random_text(8_000, 3).replace(" ", "\n"),
        random_text(8_000, 4, "яé漢1's.,\n\r 。").replace(" ", "\xa0", 10_000),
    ]
    counter = TokenCounter(get_tokenizer_path(name))
    reference_encoder = load_reference_encoder(get_tokenizer_path(name))
    calls = track_calls(monkeypatch, type(counter._library), "lengths")
    assert counter.count(encode_texts(texts)).tolist() == [
        len(reference_encoder(text)) for text in texts
    ]
    assert max(len(chunk) for _, chunks in calls for chunk in chunks) < 2_200


def test_texts_are_not_chunked_when_a_token_spans_a_space(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["ice cream"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert TokenCounter(str(tmp_path / "phrases.json")).count(
        [b"ice cream"]
    ).tolist() == [1]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_count_tokens_handles_edge_case_texts_in_spark_tasks(spark, name):
    path = get_tokenizer_path(name)
    result = count_tokens(
        make_corpus(spark, EDGE_CASE_TEXTS, n_tokens="clash"), path
    ).toArrow()
    reference_encoder = load_reference_encoder(path)
    assert column(result, "n_tokens") == [
        len(reference_encoder(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert column(result, "n_bytes") == list(map(len, encode_texts(EDGE_CASE_TEXTS)))


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert (
        decode(encode(make_corpus(spark, []), vocabulary), vocabulary).collect() == []
    )
    assert (
        count_tokens(
            make_corpus(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_reports_match_reference_tokenizers(spark, vocabulary):
    data_dir = get_sample_dir("sf0.001")
    texts = column(stored(data_dir), "text")
    round_trip_report = byte_pair_round_trip(spark, data_dir).toArrow()
    expected_ids = map(make_reference_encoder(vocabulary.ranks), texts)
    assert column(round_trip_report, "ids_sha256") == [
        sha256(",".join(map(str, ids))) for ids in expected_ids
    ]
    assert column(round_trip_report, "decoded_sha256") == list(map(sha256, texts))
    count_report = document_token_counts(spark, data_dir).toArrow()
    expected_counts = list(
        map(
            len,
            map(load_reference_encoder(get_tokenizer_path("byte_bpe_50k.json")), texts),
        )
    )
    assert column(count_report, "n_tokens") == expected_counts and column(
        count_report, "over_limit"
    ) == [n > 512 for n in expected_counts]

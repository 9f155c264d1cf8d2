"""Test ranked search against a brute-force reference that scores every document."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlens.llm.best_positions import ImpactLists, Ranking
from mastlens.llm.queries import benchmark_search_results
from mastlens.llm.search import Bm25Params, build_index, search
from mastlens.llm.statements import BENCHMARK_SEARCH_RESULTS_SQL
from mastlens.runtime import create_local_df
from tests.llm.plain import EDGE_CASE_TEXTS, build_bm25_ranker, make_corpus, random_text
from tests.support import assert_rows_equal


def make_posting_lists(impacts, keys):
    """Build posting lists from a term-document impact matrix, where 0 means the document lacks the term."""
    return ImpactLists(
        np.count_nonzero(impacts, axis=1),
        impacts.nonzero()[1],
        impacts[impacts > 0],
        np.array(keys),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=2, max_size=40),
    st.integers(1, 5),
    st.randoms(),
)
def test_top_k_across_two_shards_is_exact_with_many_ties(documents, top_k, rng):
    impacts = np.array(documents).T
    query_term_counts = np.array([1, 2, 1])
    midpoint = len(documents) // 2
    keys = rng.sample(range(100), len(documents))
    ranking = Ranking()
    for shard in (slice(midpoint), slice(midpoint, None)):
        ranking = make_posting_lists(impacts[:, shard], keys[shard]).search(
            np.arange(3), query_term_counts, top_k, ranking
        )
    expected = sorted(
        (-score, key) for score, key in zip(query_term_counts @ impacts, keys) if score
    )[:top_k]
    assert list(zip(-ranking.scores, ranking.keys)) == expected


def test_positions_seen_by_random_access_allow_earlier_termination():
    # After two sorted accesses per list, the next impacts would beat the fourth-best score of 170,
    # but they have already been seen by random access.
    posting_lists = make_posting_lists(
        np.array([[90, 89, 88, 80, *[1] * 50], [80, 88, 89, 90, *[1] * 50]]), range(54)
    )
    assert (
        sorted(posting_lists.search(np.arange(2), np.ones(2, int), 4).keys)
        == [0, 1, 2, 3]
        and posting_lists.scored == 4
    )


def test_search_continues_when_threshold_equals_kth_score():
    posting_lists = make_posting_lists(np.full((1, 50), 7), range(50, 0, -1))
    assert posting_lists.search(np.arange(1), np.ones(1, int), 2).keys.tolist() == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "options"),
    [
        (1 << 20, {}),
        (700, {"top": 3, "scoring": Bm25Params(12, 100), "block_bytes": 9_000}),
    ],
)
def test_results_match_brute_force_bm25(spark, shard_bytes, options):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(5 + n, n, "ab") for n in range(60)),
        *["AB, ba"] * 25,
        random_text(50_000, 1, "abc"),
    ]
    documents = [
        *enumerate(texts, -5),
        (3, "twice ab"),
        (3, "twice ab"),
        (None, "twice"),
        (2**63 - 1, "twice"),
    ]
    queries = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ab AB_ba", "unknown", random_text(300, 7, "ab")]
        ),
        (4, "twice"),
        (None, "ba"),
    ]
    documents_df = create_local_df(
        spark,
        [(*row, "clash") for row in documents],
        "doc_id long, text string, key string",
    )
    queries_df = create_local_df(
        spark,
        [(*row, "clash") for row in queries],
        "item_id long, text string, score string",
    )
    result = search(
        build_index(documents_df.coalesce(3), shard_bytes=shard_bytes),
        queries_df,
        **options,
    )
    rank = build_bm25_ranker(documents, *options.get("scoring", Bm25Params()))
    assert_rows_equal(
        result,
        [
            (query_id, *hit)
            for query_id, text in queries
            for hit in rank(text)[: options.get("top", 10)]
        ],
    )


def test_empty_index_or_empty_queries_return_no_rows(spark):
    non_empty_df = make_corpus(spark, ["word"])
    empty_df = make_corpus(spark, [])
    for documents_df, queries_df in (
        (empty_df, non_empty_df),
        (make_corpus(spark, [None, "?"]), non_empty_df),
        (non_empty_df, empty_df),
    ):
        assert (
            search(
                build_index(documents_df), queries_df, query_key="doc_id", key="hit"
            ).collect()
            == []
        )


def test_report_matches_reference_sql(spark, sample_dir, assert_states):
    assert_states(
        BENCHMARK_SEARCH_RESULTS_SQL, benchmark_search_results(spark, sample_dir)
    )

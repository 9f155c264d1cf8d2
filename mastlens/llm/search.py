"""Ranked lexical search: exact top-k BM25 in integer arithmetic, over an inverted index sharded by document.

Each shard indexes a few megabytes of text in the partition that reads it, so postings are never shuffled and no term
becomes a hot key. Queries are sent to the shards in blocks. The first pass computes the document frequency of each
term in a block. The second runs the Best Position Algorithm on every shard (see ``best_positions``), accumulating each
query's ranking across the shards of a task. Spark then merges the per-task rankings.
"""

import io
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id, pmod, xxhash64

from mastlens.llm.arrays import run_start_mask, lengths_of, offsets_of, concat_ranges
from mastlens.llm.batches import split_batches, utf8
from mastlens.llm.best_positions import ImpactLists, Ranking
from mastlens.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from mastlens.operators.ranking import top_per_group
from mastlens.runtime import checkpoint

# A shard stores its documents' ``keys`` and ``lengths``, its ``terms`` with their document frequencies (``holders``),
# and the postings ordered by term: document indices (``documents``) and term frequencies (``occurrences``).
_SHARD_SCHEMA = """n_documents long, n_terms long, terms binary, holders binary,
    keys binary, lengths binary, documents binary, occurrences binary"""


class Bm25Params(NamedTuple):
    """BM25 parameters as integers: k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75


class _Postings(NamedTuple):
    """Distinct space-terminated terms, and sorted (major, minor) index pairs with their counts."""

    terms: bytes
    major: np.ndarray
    minor: np.ndarray
    counts: np.ndarray


def _term_array(terms: bytes) -> pa.Array:
    ends = np.flatnonzero(np.frombuffer(terms, np.uint8) == ord(" ")) + 1
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(terms)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)


def _count_terms(texts: Sequence[bytes], by_term: bool) -> tuple[_Postings, np.ndarray]:
    """Count (term, text) pairs if ``by_term``, else (text, term) pairs. Also return each text's length in terms."""
    words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
    encoded = _term_array(words.joined()[1:]).dictionary_encode()
    lengths = np.diff(words.bounds)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    text_ids = np.arange(len(texts)).repeat(lengths)
    pairs = np.sort(term_ids << 32 | text_ids if by_term else text_ids << 32 | term_ids)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    terms = b"".join(encoded.dictionary.to_pylist())
    return (
        _Postings(
            terms,
            *np.divmod(pairs[run_starts], 1 << 32),
            np.diff(run_starts, append=len(pairs))
        ),
        lengths,
    )


def _serialize_ints(values: np.ndarray) -> bytes:
    """Serialize integers using the smallest unsigned dtype that fits them."""
    unsigned = values.view(np.uint64)
    stream = io.BytesIO()
    np.save(stream, unsigned.astype(np.min_scalar_type(unsigned.max(initial=0))))
    return stream.getvalue()


def _deserialize_ints(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data)).astype(np.int64)


def _index(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, shard_bytes):
        postings, lengths = _count_terms(batch["bytes"].to_pylist(), by_term=True)
        arrays = {
            "holders": np.bincount(postings.major),
            "keys": batch["key"].to_numpy(),
            "lengths": lengths,
            "documents": postings.minor,
            "occurrences": postings.counts,
        }
        summary = {
            "n_documents": np.count_nonzero(lengths),
            "n_terms": lengths.sum(),
            "terms": postings.terms,
        }
        yield pa.RecordBatch.from_pylist(
            [
                summary
                | {name: _serialize_ints(values) for name, values in arrays.items()}
            ]
        )


def build_index(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Build a checkpointed inverted index, with one row per shard of about ``shard_bytes`` of text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Shards store no corpus-wide
    statistics, so an index can be extended by unioning it with another. Keys are integers. Rows with a null key are
    dropped, and rows with duplicate keys are indexed as separate documents. A null text has no terms, and other
    columns are ignored.
    """
    texts = documents.select(
        col(key).cast("long").alias("key"), utf8(text).alias("bytes")
    ).filter("key IS NOT NULL")
    return checkpoint(
        texts.mapInArrow(partial(_index, shard_bytes=shard_bytes), _SHARD_SCHEMA)
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (shard for batch in split_batches(batches) for shard in batch.to_pylist())


def _locate_postings(terms: bytes, shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each term's posting list in a shard."""
    doc_freqs = np.append(_deserialize_ints(shard["holders"]), 0)
    indices = (
        pc.index_in(_term_array(terms), _term_array(shard["terms"]))
        .fill_null(len(doc_freqs) - 1)
        .to_numpy()
    )
    return offsets_of(doc_freqs)[indices], doc_freqs[indices]


def _compute_idf(index: DataFrame, terms: bytes, n_documents: int) -> np.ndarray:
    """Return each term's inverse document frequency, in thousandths."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = sum(
            (_locate_postings(terms, shard)[1] for shard in _iter_shards(batches)),
            np.zeros(terms.count(b" "), int),
        )
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    partial_counts = index.select("terms", "holders").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    idf = np.zeros(terms.count(b" "), np.int64)
    for term_id, doc_freq in (
        partial_counts.groupBy("term").agg(F.sum("holders")).collect()
    ):
        idf[term_id] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return idf


def _search_block(
    index: DataFrame,
    block: pa.Table,
    corpus_stats: tuple[int, int],
    top: int,
    scoring: Bm25Params,
) -> DataFrame:
    """Return each task's top documents for a block of queries, as rows of ``query``, ``key`` and ``score``."""
    (terms, query_indices, term_ids, term_counts), _ = _count_terms(
        block["bytes"].to_pylist(), by_term=False
    )
    query_ids, (n_documents, n_terms) = block["query"].to_numpy(), corpus_stats
    idf = _compute_idf(index, terms, n_documents)
    bounds = query_indices.searchsorted(np.arange(1, len(block)))

    def build_impact_lists(shard: dict) -> ImpactLists:
        starts, sizes = _locate_postings(terms, shard)
        documents, term_freqs = (
            _deserialize_ints(shard[name])[concat_ranges(starts, sizes)]
            for name in ("documents", "occurrences")
        )
        # Use Python integers because the product could overflow 64 bits.
        relative_lengths = [
            scoring.b_percent * n * n_documents // n_terms
            for n in _deserialize_ints(shard["lengths"]).tolist()
        ]
        length_norms = scoring.k1_tenths * (
            100 - scoring.b_percent + np.array(relative_lengths)
        )
        impacts = idf.repeat(sizes) * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[documents])
        )
        return ImpactLists(sizes, documents, impacts, _deserialize_ints(shard["keys"]))

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = list(zip(np.split(term_ids, bounds), np.split(term_counts, bounds)))
        rankings = [Ranking()] * len(queries)
        for impact_lists in (
            build_impact_lists(shard)
            for shard in _iter_shards(batches)
            if shard["n_terms"]
        ):
            rankings = [
                impact_lists.search(*query, top, ranking)
                for query, ranking in zip(queries, rankings)
            ]
        scores, keys = zip(*rankings)
        columns = [
            query_ids.repeat(lengths_of(keys)),
            np.concatenate(keys),
            np.concatenate(scores),
        ]
        yield pa.record_batch(columns, ["query", "key", "score"])

    return index.mapInArrow(rank_partition, "query long, key long, score long")


def search(
    index: DataFrame,
    queries: DataFrame,
    query_key: str = "item_id",
    text: str = "text",
    key: str = "doc_id",
    top: int = 10,
    scoring: Bm25Params = Bm25Params(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each query's ``top`` documents that score above 0: ``query_key``, 1-based ``rank``, ``key`` and ``score``.

    Let N be the number of documents with at least one term, L their total length in terms, n a document's length, df
    the document frequency and tf the term frequency. Each query term, including repeats, adds to a document's score

        floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + k1_tenths * m)),

    where m is 100 - b_percent + b_percent * n * N // L. Ties are broken by ascending key.

    Each row of ``queries`` is a separate query, even if its key is null or duplicated. A query with a null text or no
    indexed terms returns no rows, as does an empty index. Other columns are ignored. The driver holds about
    ``block_bytes`` of queries at a time, and each block takes two passes over the index.
    """
    if top < 1 or scoring.k1_tenths < 0 or not 0 <= scoring.b_percent <= 100:
        raise ValueError(
            "Expected a top of 1 or more, k1 of 0 or more and b from 0 to 100 percent."
        )
    query_id = monotonically_increasing_id().alias("query")
    queries_with_id = checkpoint(
        queries.select(
            query_id, col(query_key).alias("name"), utf8(text).alias("bytes")
        )
    )
    n_blocks = (
        1
        + queries_with_id.selectExpr("zeroifnull(sum(length(bytes) + 8))").first()[0]
        // block_bytes
    )
    corpus_stats = tuple(
        index.selectExpr(
            "zeroifnull(sum(n_documents))", "zeroifnull(sum(n_terms))"
        ).first()
    )

    def search_block(block_id: int) -> DataFrame:
        block = (
            queries_with_id.filter(pmod(xxhash64("query"), n_blocks) == block_id)
            .select("query", "bytes")
            .toArrow()
        )
        candidates = _search_block(index, block, corpus_stats, top, scoring)
        return checkpoint(
            top_per_group(candidates, ["query"], [desc("score"), "key"], top, "rank")
        )

    ranked = reduce(lambda acc, df: acc.union(df), map(search_block, range(n_blocks)))
    return (
        ranked.join(queries_with_id, "query")
        .select("name", "rank", "key", "score")
        .toDF(query_key, "rank", key, "score")
    )

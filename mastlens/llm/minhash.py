"""Near-duplicate detection with MinHash LSH, in three stages that progressively narrow the candidate set.

1. Signatures are split into bands and hashed into buckets. All documents whose buckets have the same pivot (the
   bucket's minimum id) are candidates for each other.
2. Candidate pairs are pruned by the sequential test in ``signatures``. The remaining pairs form candidate clusters.
3. Texts are fetched only for those clusters, and the remaining pairs are verified on their full shingle sets.

Stages 2 and 3 run on tiles of bounded size and emit only enough edges to connect each component. When a large group
of candidates stays unconnected, as with templated documents, ``loners`` identifies the members that need not be
compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from mastlens.llm.arrays import run_start_mask, find_component_roots, lengths_of
from mastlens.llm.batches import split_batches, utf8
from mastlens.llm.loners import find_loners
from mastlens.llm.selection import filter_by_ids, build_id_lookup
from mastlens.llm.shingles import shingle_tokens
from mastlens.llm.signatures import SignatureScheme
from mastlens.llm.tiling import connect_in_tiles
from mastlens.operators.joins import skew_join
from mastlens.runtime import checkpoint, repartition_evenly

_LINKS_SCHEMA = "node long, component long"
_LINKS_PER_BATCH = 10_000


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = shingle_tokens(batch["bytes"].to_pylist(), width)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        signatures = list(map(bytes, scheme.sign(shingle_sets)))
        columns = [batch["id"], lengths_of(shingle_sets), digests, signatures]
        yield pa.record_batch(columns, ["id", "size", "digest", "signature"])


def _candidates(signatures_df: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return (``pivot``, ``id``) rows. Buckets may be skewed, so each one's pivot is aggregated and joined back."""
    band_length = scheme.band_length
    bands_df = signatures_df.select(
        "id", "signature", explode(lit(list(range(scheme.bands)))).alias("band")
    )
    buckets_df = bands_df.selectExpr(
        "id",
        f"xxhash64(band, substring(signature, band * {band_length} + 1, {band_length})) AS bucket",
    )
    pivots_df = (
        buckets_df.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return skew_join(buckets_df, pivots_df, ["bucket"]).select("pivot", "id").distinct()


def _link_tiles(
    rows: Iterable[tuple], find_roots: Callable[..., np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Link each (tile, id, ...) row to its component root, which ``find_roots`` computes from the other columns."""

    def iter_links() -> Iterator[tuple[int, int]]:
        for _, members in groupby(rows, itemgetter(0)):
            _, ids, *columns = zip(*members)
            yield from (
                (node, ids[root])
                for node, root in zip(ids, find_roots(*columns).tolist())
                if node != ids[root]
            )

    links = iter_links()
    while batch := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), ["node", "component"])


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    def find_cluster_roots(signatures: Sequence[bytes]) -> np.ndarray:
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        return find_component_roots(len(matrix), partial(scheme.survivors, matrix))

    return _link_tiles(
        (
            row
            for batch in split_batches(batches)
            for row in zip(*batch.to_pydict().values())
        ),
        find_cluster_roots,
    )


def _shared_token_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set, with a bit for every token that occurs in at least two sets."""
    tokens = np.concatenate(shingle_sets)
    order = tokens.argsort()
    is_first = run_start_mask(tokens[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_index = np.arange(len(shingle_sets)).repeat(lengths_of(shingle_sets))[
        order[is_shared]
    ]
    bit_index = is_first[is_shared].cumsum() - 1
    bitmaps = np.zeros(
        (len(shingle_sets), bit_index.max(initial=0) // 64 + 1), np.uint64
    )
    np.add.at(
        bitmaps.ravel(),
        set_index * bitmaps.shape[1] + bit_index // 64,
        np.uint64(1) << (bit_index % 64).astype(np.uint64),
    )
    return bitmaps


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    width: int,
    scheme: SignatureScheme,
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingle_sets = shingle_tokens(batch["bytes"].to_pylist(), width)
            yield from zip(
                batch["tile"].to_pylist(),
                batch["id"].to_pylist(),
                shingle_sets,
                scheme.sign(shingle_sets),
            )

    def find_verified_roots(
        shingle_sets: Sequence[np.ndarray], signatures: Sequence[np.ndarray]
    ) -> np.ndarray:
        matrix = np.array(signatures)
        sizes = lengths_of(shingle_sets)
        bitmaps = _shared_token_bitmaps(shingle_sets)

        def find_neighbors(node: int, others: np.ndarray) -> np.ndarray:
            candidates = scheme.survivors(matrix, node, others)
            intersection_sizes = np.bitwise_count(
                bitmaps[candidates] & bitmaps[node]
            ).sum(axis=1, dtype=np.int64)
            union_sizes = sizes[node] + sizes[candidates] - intersection_sizes
            return candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]

        return find_component_roots(len(shingle_sets), find_neighbors)

    return _link_tiles(iter_rows(), find_verified_roots)


def minhash_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_probability: float = 1e-6,
    seed: int = 0,
    tile_tokens: int = 200_000,
) -> DataFrame:
    """Group near duplicates, returning each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words; a shorter document has a single shingle of all its words. Two documents are linked if the
    Jaccard similarity of their sets is at least ``similarity``. ``component_id`` is the smallest key in the connected
    component, and that document is kept. Every link is verified on the full sets of 57-bit hashes. The false negative
    rate is about ``miss_probability`` at the threshold and far lower above it. ``tile_tokens`` bounds per-task memory.

    Texts that are null or have no words are never linked. Rows that share a key form one node with the links of all
    their texts. A row with a null key is never linked, has a null component and is kept. Other columns are ignored,
    and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("Expected at least one word per shingle.")
    scheme = SignatureScheme(similarity, miss_probability, seed)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts_df = documents.select(
        col(key).cast("long").alias("id"), utf8(text).alias("bytes")
    )
    signature_fn = partial(_compute_signatures, width=shingle_words, scheme=scheme)
    signatures_df = checkpoint(
        texts_df.mapInArrow(
            signature_fn, "id long, size long, digest binary, signature binary"
        )
    )

    # Deduplicate identical shingle sets by digest, so only the smallest id of each goes through the three stages.
    valid_df = signatures_df.filter("size > 0 AND id IS NOT NULL")
    deduped_df = checkpoint(
        valid_df.groupBy("digest", "size", "signature").agg(F.min("id").alias("id"))
    )
    exact_matches_df = skew_join(
        valid_df.select("digest", "id"),
        deduped_df.selectExpr("digest", "id AS first"),
        ["digest"],
    )

    def find_candidate_links(tiles_df: DataFrame) -> DataFrame:
        partitioned_df = repartition_evenly(
            skew_join(tiles_df, deduped_df, ["id"]).select("tile", "id", "signature"),
            "tile",
        )
        return partitioned_df.sortWithinPartitions("tile", "id").mapInArrow(
            partial(_prune_candidates, scheme=scheme), _LINKS_SCHEMA
        )

    def find_verified_links(tiles_df: DataFrame) -> DataFrame:
        partitioned_df = repartition_evenly(
            texts_df.join(build_id_lookup(tiles_df), "id").distinct(), "tile"
        ).sortWithinPartitions("tile", "id")
        return partitioned_df.mapInArrow(
            partial(
                _verify_candidates,
                width=shingle_words,
                scheme=scheme,
                threshold=threshold,
            ),
            _LINKS_SCHEMA,
        )

    find_isolated = partial(
        find_loners,
        texts=texts_df,
        sizes=valid_df,
        width=shingle_words,
        threshold=threshold,
    )
    find_components = partial(
        connect_in_tiles, tile_tokens=tile_tokens, loners_among=find_isolated
    )
    clusters_df = find_components(
        _candidates(deduped_df, scheme).withColumn("size", lit(0)), find_candidate_links
    )
    members_df = clusters_df.selectExpr(
        "component AS pivot", "explode(array(node, component)) AS id"
    ).distinct()
    members_df = members_df.join(
        deduped_df.groupBy("id").agg(F.sum("size").alias("size")), "id"
    )
    components_df = find_components(
        members_df, find_verified_links, known=exact_matches_df.select("id", "first")
    )

    result_df = skew_join(
        signatures_df.select("id", "size"),
        components_df.withColumnRenamed("node", "id"),
        ["id"],
        "left",
    )
    result_df = result_df.select(
        "id", "size", coalesce("component", "id"), col("component").isNull()
    )
    return result_df.toDF(key, "n_shingles", "component_id", "kept")


def drop_minhash_duplicates(
    documents: DataFrame, key: str = "doc_id", **options
) -> DataFrame:
    """Drop near duplicates, returning all columns of the rows that ``minhash_groups`` marks as ``kept``."""
    duplicates_df = (
        minhash_groups(documents, key, **options).filter("NOT kept").select(key)
    )
    return filter_by_ids(documents, duplicates_df, "left_anti")

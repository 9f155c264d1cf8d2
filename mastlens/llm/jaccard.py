"""Exact n-gram Jaccard self-join that returns near-duplicate groups without materialising all pairs.

Candidate pairs share a signature (see ``shingles``). Signatures with the same pivot document form one candidate
block, which is split into tiles of bounded size. Compact sketches prune most of each tile, so a text is shuffled
about once, and only if it has a likely match. The remaining candidates are verified on their full shingle sets,
and each tile emits only enough edges to connect its components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    last,
    log2,
    posexplode,
    when,
    zeroifnull,
)

from mastlens.llm.arrays import run_start_mask, lengths_of
from mastlens.llm.batches import to_list_array, split_batches, utf8
from mastlens.llm.selection import filter_by_ids, build_id_lookup
from mastlens.llm.shingles import (
    PrefixScheme,
    find_similarity_roots,
    parity_bitmap,
    find_candidate_groups,
    shingle_tokens,
)
from mastlens.llm.tiling import connect_in_tiles
from mastlens.operators.joins import skew_join
from mastlens.runtime import checkpoint, repartition_evenly

# Slices per counting chunk, and the minimum document frequency for a shingle to be counted in a chunk.
# A shingle that never reaches the minimum cannot be a hot key.
_SLICES_PER_STRETCH, _LEAST_IN_STRETCH = 32, 3
# Maximum number of frequent shingles (sent to every task), and the frequency from which they are combined in triples.
_FREQUENT_TOKENS, _VERY_FREQUENT = 500_000, 1_000


def _shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return shingle_tokens(batch["bytes"].to_pylist(), width)


def _count_shingles_locally(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    tokens_by_slice = (
        np.concatenate(_shingle_sets(batch, width)) for batch in split_batches(batches)
    )
    while chunk := list(islice(tokens_by_slice, _SLICES_PER_STRETCH)):
        tokens = np.concatenate(chunk)
        tokens.sort()
        repeats = tokens[_LEAST_IN_STRETCH - 1 :]
        repeats = repeats[repeats == tokens[: len(repeats)]]
        run_starts = np.flatnonzero(run_start_mask(repeats))
        counts = np.diff(run_starts, append=len(repeats)) + _LEAST_IN_STRETCH - 1
        yield pa.record_batch(
            [repeats[run_starts].view(np.int64), counts], ["token", "documents"]
        )


def _build_prefix_scheme(
    texts: DataFrame, width: int, threshold: Fraction
) -> PrefixScheme:
    """Classify shingles by approximate document frequency. The classes affect performance only, not the result."""
    counts = texts.select("bytes").mapInArrow(
        partial(_count_shingles_locally, width=width), "token long, documents long"
    )
    counts = checkpoint(
        counts.groupBy("token").agg(F.sum("documents").alias("documents"))
    )
    log_bucket = floor(4 * log2("documents"))
    histogram = np.array(
        sorted(counts.groupBy(log_bucket).count().collect(), reverse=True)
    ).reshape(-1, 2)
    excluded_buckets = histogram[histogram[:, 1].cumsum() > _FREQUENT_TOKENS, 0]
    frequent = counts.filter(
        log_bucket > int(excluded_buckets.max(initial=0))
    ).toArrow()
    is_very_frequent = frequent["documents"].to_numpy() >= _VERY_FREQUENT
    return PrefixScheme(
        threshold, frequent["token"].to_numpy().view(np.uint64), is_very_frequent
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = _shingle_sets(batch, width)
        signatures = [
            to_list_array([array.view(np.int64) for array in arrays])
            for arrays in scheme.signatures(sets)
        ]
        digests = list(map(xxhash.xxh3_128_digest, sets))
        bitmaps = list(map(parity_bitmap, sets))
        columns = [batch["id"], lengths_of(sets), digests, bitmaps, *signatures]
        yield pa.record_batch(
            columns, ["id", "size", "digest", "bitmap", "rare", "frequent"]
        )


def _max_candidate_size(overlap: str, threshold: Fraction) -> Column:
    """Return the largest set size that can match a set of ``size`` tokens while sharing at most ``overlap``."""
    return expr(
        f"({overlap}) * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size"
    )


def _rare_pivots(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each rare signature's documents by size, and start a new run where no smaller one can match the next.

    Positional filter: if a signature is the first that two sets share, their overlap is at most the number of tokens
    from that position on, which bounds the size of a match. The first document of each run is its pivot.
    """
    postings = profiles.select(
        "id", "size", posexplode("rare").alias("place", "signature")
    )
    max_size = _max_candidate_size("size - place", threshold)
    by_size = Window.partitionBy("signature").orderBy("size", "id")
    postings = postings.withColumn(
        "reached",
        F.max(max_size).over(by_size.rowsBetween(Window.unboundedPreceding, -1)),
    )
    run_start_id = when(col("size") > zeroifnull("reached"), col("id"))
    running_window = by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return postings.select(
        last(run_start_id, ignorenulls=True).over(running_window).alias("pivot"), "id"
    )


def _frequent_pivots(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Group each frequent signature's documents that could match without sharing a rare token.

    Such a pair overlaps only in frequent tokens, which bounds each side's maximum match size (``reach``). The smaller
    set must be an anchor, meaning ``reach >= size``. Templated documents that differ too much have no anchor and
    produce no candidates. A frequent signature may be a hot key, so its anchors are aggregated and joined back.
    The anchor with the smallest id is the pivot.
    """
    max_size = _max_candidate_size("size - size(rare)", threshold).alias("reach")
    postings = profiles.select(
        "id", "size", max_size, explode("frequent").alias("signature")
    )
    aggregates = (
        F.min("id").alias("pivot"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("reached"),
    )
    anchors = postings.filter("reach >= size").groupBy("signature").agg(*aggregates)
    return (
        skew_join(postings, anchors, ["signature"])
        .filter("size <= reached AND reach >= smallest")
        .select("pivot", "id")
    )


def _candidate_blocks(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``pivot``, ``id``) rows such that any two matching documents share a pivot."""
    pairs = (
        _rare_pivots(profiles, threshold)
        .union(_frequent_pivots(profiles, threshold))
        .filter("pivot != id")
    )
    return pairs.select("pivot", explode(F.array("pivot", "id")).alias("id")).distinct()


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Prune tiles to candidate groups, keyed by a hash of their members so identical groups can be deduplicated."""
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )

    def iter_memberships() -> Iterator[dict]:
        for _, members in groupby(rows, itemgetter(0)):
            _, ids, sizes, bitmaps = zip(*members)
            for group in find_candidate_groups(sizes, bitmaps, threshold):
                group = sorted({ids[member] for member in group})
                tile_id = xxhash.xxh3_64_intdigest(np.array(group)) - (1 << 63)
                yield from ({"id": member, "tile": tile_id} for member in group)

    memberships = iter_memberships()
    while chunk := list(islice(memberships, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in split_batches(batches):
            yield from zip(
                batch["tile"].to_pylist(),
                batch["id"].to_pylist(),
                _shingle_sets(batch, width),
            )

    for _, members in groupby(iter_rows(), itemgetter(0)):
        _, ids, sets = zip(*members)
        ids = np.array(ids)
        roots = ids[find_similarity_roots(list(sets), threshold)]
        if (is_non_root := roots != ids).any():
            yield pa.record_batch(
                [ids[is_non_root], roots[is_non_root]], ["node", "component"]
            )


def _similarity_join(
    documents: DataFrame,
    key: str,
    text: str,
    width: int,
    similarity: float,
    tile_tokens: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (``id``, ``size``), and the component of every id that is not its component's minimum."""
    if not (0 < similarity <= 1 and width >= 1):
        raise ValueError(
            "Expected a similarity above 0 and at most 1, and at least one word per shingle."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select(
        col(key).cast("long").alias("id"), utf8(text).alias("bytes")
    )
    compute_profiles = partial(
        _compute_signatures,
        width=width,
        scheme=_build_prefix_scheme(texts, width, threshold),
    )
    schema = "id long, size long, digest binary, bitmap binary, rare array<long>, frequent array<long>"
    profiles = checkpoint(texts.mapInArrow(compute_profiles, schema))
    valid_profiles = profiles.filter("size > 0 AND id IS NOT NULL")

    # Deduplicate identical shingle sets by digest, so only one representative of each is verified.
    representatives = checkpoint(
        valid_profiles.groupBy("digest", "size", "bitmap").agg(
            F.min("id").alias("first")
        )
    )
    id_mapping = skew_join(
        valid_profiles, representatives.select("digest", "first"), ["digest"]
    )
    id_mapping = checkpoint(id_mapping.select("id", "first", "size").distinct())
    members = skew_join(
        _candidate_blocks(valid_profiles, threshold), id_mapping, ["id"]
    )
    members = members.select("pivot", col("first").alias("id"), "size").distinct()

    def find_edges(tiles: DataFrame) -> DataFrame:
        sketches = tiles.join(representatives, col("id") == col("first")).select(
            "tile", "id", "size", "bitmap"
        )
        sketches = sketches.repartition("tile").sortWithinPartitions("tile")
        tiles = sketches.mapInArrow(
            partial(_filter_candidates, threshold=threshold), "id long, tile long"
        ).distinct()
        tile_texts = repartition_evenly(
            texts.join(build_id_lookup(tiles), "id").distinct(), "tile"
        ).sortWithinPartitions("tile", "id")
        return tile_texts.mapInArrow(
            partial(_verify_candidates, width=width, threshold=threshold),
            "node long, component long",
        )

    return profiles.select("id", "size"), connect_in_tiles(
        members, find_edges, tile_tokens, id_mapping.select("id", "first")
    )


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = 200_000,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles`` and ``component_id`` (its connected component's minimum key).

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingles are its distinct n-grams
    of ``shingle_words`` words; a shorter document has a single shingle of all its words. Two documents match if the
    Jaccard similarity of their shingle sets is at least ``similarity``. There are no false negatives; shingles are
    compared by 57-bit hashes. ``tile_tokens`` bounds memory per task and does not affect the result.

    Null texts and texts without words never match. Rows that share a key form one node with the edges of all their
    texts. Rows with a null key never match and get a null component. Other columns are ignored, and empty input
    returns no rows.
    """
    sizes, components = _similarity_join(
        documents, key, text, shingle_words, similarity, tile_tokens
    )
    joined_df = skew_join(
        sizes, components.withColumnRenamed("node", "id"), ["id"], "left"
    )
    return joined_df.select("id", "size", coalesce("component", "id")).toDF(
        key, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = 200_000,
) -> DataFrame:
    """Keep the document with the smallest key in each of the ``near_duplicate_groups``, preserving all columns.

    Rows with the same key and text are deduplicated. Rows with a null key are always kept.
    """
    sizes, components = _similarity_join(
        documents, key, text, shingle_words, similarity, tile_tokens
    )
    retained_df = filter_by_ids(
        documents, components.select(col("node").alias(key)), "left_anti"
    )
    duplicate_keys = (
        sizes.groupBy("id")
        .count()
        .filter("count > 1 AND id IS NOT NULL")
        .select(col("id").alias(key))
    )
    if duplicate_keys.count() == 0:
        return retained_df
    deduplicated_df = filter_by_ids(retained_df, duplicate_keys).dropDuplicates(
        [key, text]
    )
    return filter_by_ids(retained_df, duplicate_keys, "left_anti").unionByName(
        deduplicated_df
    )

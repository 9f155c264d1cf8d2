"""Suffix-array deduplication: remove every byte covered by a long substring that also occurs at another position.

A corpus-wide index does not fit on one machine, so it is sharded by content. Texts are split into segments by anchors
(see ``anchors``), and only segments with the same anchor can share a substring. Duplicate segments are counted and
indexed once. When a unique segment shares its anchor with others, all of them are loaded into a small shard, whose
Burrows-Wheeler transform identifies the bytes they share (see ``burrows_wheeler``). Segments of a skewed anchor, one
too frequent for a single shard, are split again with longer anchors until every group fits.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    pmod,
    shiftleft,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from mastlens.llm.anchors import anchor_lengths, segment_texts
from mastlens.llm.arrays import run_start_mask, lengths_of, merge_spans
from mastlens.llm.batches import split_batches, utf8
from mastlens.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_windows
from mastlens.llm.selection import build_id_lookup
from mastlens.runtime import checkpoint, repartition_evenly

# Up to this size, three ranks fit in one sort key and the whole index fits in the CPU cache.
_SHARD_BYTES = 1 << 16
# Maximum number of skewed segment locations to broadcast when joining to the texts: 20 MB before hashing.
_MAX_BROADCAST_SEGMENTS = 500_000
# A segment is identified by its text (id, version) and its start offset.
_LOCATION_COLUMNS = ["id", "version", "start"]
_SPANS_SCHEMA = "id long, version long, start long, end long"
_SEGMENTS_SCHEMA = (
    "id long, version long, start int, length int, anchor long, digest long"
)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments and yield their metadata, without the segment bytes."""
    for batch in split_batches(batches, 1 << 21):
        row_indices, starts, _, metadata = _compute_segment_metadata(
            batch, window, anchor_length
        )
        key_columns = batch.select(["id", "version"]).take(row_indices).columns
        yield pa.record_batch(
            [*key_columns, starts, *metadata],
            [*_LOCATION_COLUMNS, "length", "anchor", "digest"],
        )


def _resegment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into smaller ones that include their bytes and inherit the parent's ``copies`` count."""
    for batch in split_batches(batches, _SHARD_BYTES):
        row_indices, starts, segments, metadata = _compute_segment_metadata(
            batch, window, anchor_length
        )
        ids, versions, parent_starts, copies = (
            batch.select([*_LOCATION_COLUMNS, "copies"]).take(row_indices).columns
        )
        columns = [
            ids,
            versions,
            parent_starts.to_numpy() + starts,
            *metadata,
            copies,
            segments,
        ]
        yield pa.record_batch(
            columns,
            [*_LOCATION_COLUMNS, "length", "anchor", "digest", "copies", "bytes"],
        )


def _compute_segment_metadata(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> tuple:
    """Return each segment's row index, start offset and bytes, plus the length, anchor and digest columns."""
    texts = batch["bytes"].to_pylist()
    row_indices, starts, lengths, anchors = segment_texts(texts, window, anchor_length)
    locations = zip(row_indices.tolist(), starts.tolist(), (starts + lengths).tolist())
    segments = [texts[row][start:end] for row, start, end in locations]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, segments), np.uint64)
    return (
        row_indices,
        starts.astype(np.int32),
        segments,
        [lengths.astype(np.int32), anchors, digests.view(np.int64)],
    )


def _windows_to_spans(locations: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge consecutive repeated windows that overlap or touch into spans, given (id, version, start) rows."""
    ids, versions, starts = locations.T
    deltas = np.diff(starts, prepend=0)
    is_first = (
        run_start_mask(ids)
        | run_start_mask(versions)
        | (deltas < 0)
        | (deltas > window)
    )
    ends = starts[np.roll(is_first, -1)] + window
    return pa.record_batch(
        [ids[is_first], versions[is_first], starts[is_first], ends],
        [*_LOCATION_COLUMNS, "end"],
    )


def _pack_shards(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Pack rows sorted by anchor into shards, keeping rows with the same anchor together."""
    shard, shard_size = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        group = list(group)
        group_size = sum(len(row[-1]) + 1 for row in group)
        if shard and shard_size + group_size > _SHARD_BYTES:
            yield shard
            shard, shard_size = [], 0
        shard += group
        shard_size += group_size
    if shard:
        yield shard


def _index(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    for shard in _pack_shards(rows):
        _, ids, versions, starts, copies, segments = zip(*shard)
        segment_indices, offsets = find_repeated_windows(
            segments, np.array(copies), window
        )
        locations = np.array([ids, versions, starts]).T[segment_indices]
        locations[:, 2] += offsets
        yield _windows_to_spans(locations, window)


def _find_shared_segments(
    segments_df: DataFrame, segments_per_shard: int, salt: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their total ``copies`` and an ``indexed`` flag.

    Skewed anchors are flagged as ``crowded`` and salted into buckets of about ``segments_per_shard`` segments. Their
    ``copies`` are summed within each bucket.
    """
    skewed_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(ceil(count("*") / segments_per_shard).alias("parts"))
        .filter("parts > 1")
    )
    salt_bucket = pmod(
        xxhash64(*_LOCATION_COLUMNS, spark_partition_id(), lit(salt)), col("parts")
    )
    salted_df = (
        segments_df.join(build_id_lookup(skewed_anchors_df), "anchor", "left")
        .withColumn("part", salt_bucket)
        .drop("parts")
    )

    digest_window = Window.partitionBy("anchor", "part").orderBy("digest")
    partition_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shared_df = salted_df.withColumns(
        {
            "copies": F.sum("copies").over(digest_window.rangeBetween(0, 0)),
            "company": count("*").over(partition_window),
            "is_first": ~lag("digest").over(digest_window).eqNullSafe(col("digest")),
            "crowded": col("part").isNotNull(),
        }
    ).filter("company > 1 OR copies > 1 OR crowded")
    should_index = col("is_first") & (
        col("crowded") | (F.min("copies").over(partition_window) == 1)
    )
    return checkpoint(
        shared_df.select(*segments_df.columns, "crowded", should_index.alias("indexed"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each text's repeated ``spans``, which may overlap, with start and end packed into one long."""
    anchor_length_iter = anchor_lengths(window)
    segments_per_shard = anchor_bytes // window
    segments_df = texts.mapInArrow(
        partial(
            _segment_batches, window=window, anchor_length=next(anchor_length_iter)
        ),
        _SEGMENTS_SCHEMA,
    )
    segments_df = _find_shared_segments(
        segments_df.withColumn("copies", lit(1)), segments_per_shard, 0
    )

    def fetch_segment_bytes(locations_df: DataFrame) -> DataFrame:
        content = substring("bytes", col("start") + 1, col("length")).alias("bytes")
        # Duplicate input rows fan out the join. They are already counted in ``copies``, so drop the extra matches.
        return (
            locations_df.join(texts, ["id", "version"])
            .select("anchor", *_LOCATION_COLUMNS, "copies", content)
            .distinct()
        )

    def select_duplicate_spans(shared_df: DataFrame) -> DataFrame:
        return shared_df.filter("copies > 1").select(
            *_LOCATION_COLUMNS, col("start") + col("length")
        )

    shards_df = fetch_segment_bytes(segments_df.filter("indexed AND NOT crowded"))
    span_dfs = [select_duplicate_spans(segments_df)]
    # Segments of duplicate rows share a location but may land in different salt buckets, so sum their copies.
    skewed_locations_df = segments_df.filter("indexed AND crowded")
    skewed_count = skewed_locations_df.count()
    skewed_locations_df = skewed_locations_df.groupBy(
        "anchor", *_LOCATION_COLUMNS, "length"
    ).agg(F.sum("copies").alias("copies"))
    skewed_df = fetch_segment_bytes(
        broadcast(skewed_locations_df)
        if skewed_count <= _MAX_BROADCAST_SEGMENTS
        else skewed_locations_df
    )
    while skewed_count:
        resegment = partial(
            _resegment_batches, window=window, anchor_length=next(anchor_length_iter)
        )
        subsegments_df = checkpoint(
            skewed_df.mapInArrow(
                resegment, f"{_SEGMENTS_SCHEMA}, copies long, bytes binary"
            )
        )
        subsegments_df = _find_shared_segments(
            subsegments_df, segments_per_shard, len(span_dfs)
        )
        shards_df = shards_df.union(
            subsegments_df.filter("indexed AND NOT crowded").select(shards_df.columns)
        )
        span_dfs.append(select_duplicate_spans(subsegments_df))
        skewed_df = subsegments_df.filter("indexed AND crowded")
        skewed_count = skewed_df.count()

    shard_spans_df = (
        repartition_evenly(shards_df, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_index, window=window), _SPANS_SCHEMA)
    )
    packed_spans = collect_set(shiftleft("start", 32) + col("end")).alias("spans")
    return (
        reduce(lambda acc, df: acc.union(df), span_dfs, shard_spans_df)
        .groupBy("id", "version")
        .agg(packed_spans)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_batches(batches):
        texts, removed_spans = batch["bytes"].to_pylist(), [
            [] for _ in range(len(batch))
        ]
        original_sizes = lengths_of(texts)
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = merge_spans(
                *np.divmod(batch["spans"][row].values.to_numpy(), 1 << 32)
            )
            removed_spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][left:right]
                for left, right in zip([0, *ends], [*starts, None])
            )
        columns = [
            batch["key"],
            original_sizes,
            pa.array(removed_spans, spans_type),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", "n_bytes", "removed", "kept"])


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = 200,
    anchor_bytes: int = 200_000,
) -> DataFrame:
    """Remove repeated substrings, returning each row's integer ``key``, ``n_bytes``, ``removed`` and ``kept``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at any other
    position, in the same text or another, overlapping or not. All occurrences are removed, including the first.
    ``removed`` lists the maximal spans as (start, end) byte offsets. ``kept`` holds the remaining bytes and is binary,
    since a span may end inside a multi-byte character.

    Null text is treated as empty. Keys may be null or non-unique; duplicate rows count as repeats of each other. Other
    columns are ignored, and empty input returns no rows. ``anchor_bytes`` bounds per-shard memory and does not affect
    the result. Duplicate segments are identified by about 120 bits of hashes.
    """
    if not 2 <= 2 * min_bytes <= anchor_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(
            f"Expected 2 <= 2 * min_bytes <= anchor_bytes <= {MAX_SYMBOLS // 4}."
        )
    # The join key is the document key plus a content hash, whose lowest bit distinguishes a null key from 0. Both
    # joins read the same three columns, so the texts are shuffled only once.
    numeric_key = col(key).cast("long")
    version = shiftleft(xxhash64(utf8(text)), 1) + numeric_key.isNull().cast("long")
    texts_df = documents.select(
        coalesce(numeric_key, lit(0)), version, utf8(text)
    ).toDF("id", "version", "bytes")

    with_spans_df = texts_df.join(
        _find_repeated_spans(texts_df, min_bytes, anchor_bytes),
        ["id", "version"],
        "left",
    )
    with_spans_df = with_spans_df.select(
        when(col("version") % 2 == 0, col("id")).alias("key"), "bytes", "spans"
    )
    schema = "key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return with_spans_df.mapInArrow(_remove_spans, schema).withColumnRenamed("key", key)

"""Exact AUCs for many score series over the same blocks of examples, computed with a single shuffle.

Scores and weights are losslessly downcast before the shuffle, and each series is ranked in one task. A large series
is range-partitioned by score into slices, whose results are merged from three sums per slice. Its blocks first
pre-aggregate label weights per distinct score, so heavily tied scores don't skew a slice.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from mastlens.operators.blocks import Block, BlockDataset

SeriesKey = tuple[int, ...]
ScoreFunction = Callable[[Block], Iterable[tuple[SeriesKey, np.ndarray]]]

# Approximate maximum number of examples of one series ranked by a single task.
SLICE_ROWS = 1_000_000


def compute_exact_aucs(
    blocks: BlockDataset,
    num_rows: int,
    score_fn: ScoreFunction,
    slice_rows: int = SLICE_ROWS,
) -> dict[SeriesKey, float | None]:
    """Compute each series' AUC: the probability that a positive outscores a negative, with ties counting half.

    The blocks hold ``num_rows`` examples, with ``labels`` and ``weights``. ``score_fn`` yields the key of each series
    that a block belongs to, along with one score per example. The AUC is ``None`` if a series is missing a class.
    """
    boundaries = _estimate_slice_boundaries(
        blocks, score_fn, -(-num_rows // slice_rows)
    )

    def serialize_slices(block: Block) -> Iterator[pa.RecordBatch]:
        signed_weights = _downcast_if_lossless(
            np.where(block["labels"], block["weights"], -block["weights"])
        )
        records = []
        for series, scores in score_fn(block):
            slices = (
                _split_into_slices(scores, signed_weights, boundaries[series])
                if boundaries
                else [(scores, signed_weights)]
            )
            records += [
                (
                    series,
                    slice_id,
                    pickle.dumps(list(map(_downcast_if_lossless, arrays))),
                )
                for slice_id, arrays in enumerate(slices)
                if len(arrays[0])
            ]
        if records:
            yield pa.record_batch(
                list(map(list, zip(*records))), ["series", "slice", "counts"]
            )

    counts_df = blocks.emit(
        serialize_slices, "series array<long>, slice long, counts binary"
    )
    partitioned_df = counts_df.repartition("series", "slice").sortWithinPartitions(
        "series", "slice"
    )
    slice_sums_df = partitioned_df.mapInArrow(
        _rank_slices, "series array<long>, slice long, sums array<double>"
    )
    sums_by_series = defaultdict(list)
    for series, _, sums in sorted(slice_sums_df.collect()):
        sums_by_series[tuple(series)].append(sums)
    return {
        series: _auc_of_slices(*np.array(sums).T)
        for series, sums in sums_by_series.items()
    }


def _estimate_slice_boundaries(
    blocks: BlockDataset, score_fn: ScoreFunction, num_slices: int
) -> dict[SeriesKey, np.ndarray]:
    """Average the per-block quantiles. Any boundaries give the same AUC; these keep slice sizes balanced."""
    probabilities = np.arange(1, num_slices) / num_slices
    if not len(probabilities):
        return {}

    def weighted_quantiles(block: Block) -> dict:
        return {
            series: len(scores) * np.append(np.quantile(scores, probabilities), 1)
            for series, scores in score_fn(block)
        }

    return {
        series: np.sort(sums[:-1] / sums[-1])
        for series, sums in blocks.total(weighted_quantiles).items()
    }


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast floats to a narrow integer type if every value is preserved exactly."""
    if values.dtype.kind == "f" and (max_abs := np.abs(values).max()) < 1 << 31:
        int_values = values.astype(np.min_scalar_type(-int(max_abs) - 1))
        if np.array_equal(int_values, values):
            return int_values
    return values


def _argsort_scores(scores: np.ndarray) -> np.ndarray:
    """Argsort the scores. Narrow integers are packed with their indices into int64, as a plain sort is faster."""
    if scores.dtype.kind == "i" and scores.itemsize <= 4:
        return (
            np.sort(scores.astype(np.int64) << 32 | np.arange(len(scores))) & 0xFFFFFFFF
        )
    return scores.argsort()


def _aggregate_by_score(
    scores: np.ndarray, signed_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct scores with their total weight per class. A weight below 0 marks a negative."""
    order = _argsort_scores(scores)
    scores, signed_weights = scores.take(order), signed_weights.take(order)
    run_ends = np.flatnonzero(np.append(scores[1:] != scores[:-1], True))
    cumsums = (
        np.maximum(weights, 0).astype(float).cumsum().take(run_ends)
        for weights in (signed_weights, -signed_weights)
    )
    return scores.take(run_ends), *(np.diff(sums, prepend=0) for sums in cumsums)


def _split_into_slices(
    scores: np.ndarray, signed_weights: np.ndarray, boundaries: np.ndarray
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Split scores and signed weights at the boundaries, with one entry per distinct score and class."""
    sorted_scores, positives, negatives = _aggregate_by_score(
        _downcast_if_lossless(scores), signed_weights
    )
    signed_weights = np.column_stack([positives, -negatives]).ravel()
    nonzero_indices = np.flatnonzero(signed_weights != 0)
    sorted_scores = sorted_scores.take(nonzero_indices // 2)
    split_indices = sorted_scores.searchsorted(boundaries)
    return zip(
        np.split(sorted_scores, split_indices),
        np.split(signed_weights.take(nonzero_indices), split_indices),
    )


def _rank_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each slice's consecutive records to its positive weight, negative weight and Mann-Whitney U."""
    records = (
        record for batch in batches for record in zip(*batch.to_pydict().values())
    )
    results = []
    for slice_key, group in groupby(records, lambda record: record[:2]):
        columns = zip(*(pickle.loads(counts) for *_, counts in group))
        _, positives, negatives = _aggregate_by_score(*map(np.concatenate, columns))
        u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
        results.append((*slice_key, [positives.sum(), negatives.sum(), u_statistic]))
    if results:
        yield pa.record_batch(
            list(map(list, zip(*results))), ["series", "slice", "sums"]
        )


def _auc_of_slices(
    positives: np.ndarray, negatives: np.ndarray, u_statistics: np.ndarray
) -> float | None:
    num_pairs = positives.sum() * negatives.sum()
    return (
        float(
            (u_statistics.sum() + positives @ (negatives.cumsum() - negatives))
            / num_pairs
        )
        if num_pairs
        else None
    )

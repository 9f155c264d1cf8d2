"""Pairwise comparison of two vector sets in bounded-size tiles, using matrix multiplication within each task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from mastlens.functions.draws import random_int
from mastlens.runtime import repartition_evenly

# Approximate limits on the rows per side of a tile and on the distances a task holds in memory at once.
TILE_ROWS = 8_192
_DISTANCE_BATCH_SIZE = 1 << 18


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering every left/right row pair within a group exactly once.

    Both inputs need a unique ``id`` plus ``left_parts`` and ``right_parts``, the number of parts each side
    of the group is split into. ``compare`` receives one part from each side and reduces them to a few rows
    per left row, so the cross join is never materialized in Spark. Either part may be empty.
    """
    tile_keys = [*group_cols, "left_part", "right_part"]

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted_df = df.withColumn(
            f"{side}_part",
            random_int(col(f"{side}_parts"), 0, "tile", "id").cast("int"),
        )
        replicated_df = salted_df.withColumn(
            f"{other_side}_part", expr(f"explode(sequence(1, {other_side}_parts))")
        )
        return repartition_evenly(
            replicated_df.drop("left_parts", "right_parts"), *tile_keys
        ).groupBy(*tile_keys)

    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(compare, schema)
    )


def compute_num_parts(num_rows: int, tile_rows: int) -> int:
    """Return the number of parts needed to limit each to roughly ``tile_rows`` rows."""
    return max(-(-num_rows // tile_rows), 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the left rows with their squared Euclidean distances to all right rows.

    Rounding error is a few ULPs of the two rows' squared norms, so a distance can be slightly negative.
    """
    # Augment both matrices so that a single product computes |a|^2 - 2 a.b + |b|^2.
    left = np.column_stack([left, np.ones(len(left)), (left**2).sum(axis=1)])
    right = np.column_stack(
        [-2 * right, (right**2).sum(axis=1), np.ones(len(right))]
    ).T.copy()
    batch_rows = max(_DISTANCE_BATCH_SIZE // right.shape[1], 64)
    for start in range(0, len(left), batch_rows):
        yield slice(start, start + batch_rows), left[start : start + batch_rows] @ right

"""Nearest-centre search for 2D points, with no distance limit.

Centres are indexed in a hierarchical grid. Each point descends the grid with one equi-join per level, pruning cells
that cannot contain a centre as close as the best one seen so far. A point is therefore compared with only a few
cells per level, even when it is far from every centre.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    hypot,
    inline,
    min_by,
    shiftright,
    struct,
)

from mastlens.operators.joins import BROADCAST_ROWS, skew_join
from mastlens.runtime import checkpoint, repartition_evenly

POINT_COLUMNS = ["x", "y"]
CENTRE_COLUMNS = ["centre_x", "centre_y"]
# Each grid cell is divided into 2 ** _BITS_PER_LEVEL child cells along each axis.
_BITS_PER_LEVEL = 3
_GRID_CELL_COLUMNS = ["square_column", "square_row"]


def distance() -> Column:
    """Return the Euclidean distance between a row's point and its centre."""
    return expr("hypot(x - centre_x, y - centre_y)")


def select_nearest(pairs_df: DataFrame, key_col: str, tolerance: float) -> DataFrame:
    """Return the ``key_col`` and ``distance`` of each point's nearest centre among the candidate pairs.

    Distances within ``tolerance`` of the minimum count as ties, which are broken by the smallest key.
    """
    distances_df = pairs_df.withColumn("distance", distance())
    distances_df = distances_df.withColumn(
        "least", F.min("distance").over(Window.partitionBy(POINT_COLUMNS))
    )
    tied_df = distances_df.filter(col("distance") <= col("least") + tolerance)
    return tied_df.groupBy(POINT_COLUMNS).agg(
        F.min(key_col).alias(key_col), min_by("distance", key_col).alias("distance")
    )


def find_nearest_centres(
    points_df: DataFrame,
    centres_df: DataFrame,
    key_col: str,
    cell_size: float,
    tolerance: float,
) -> DataFrame:
    """Find the nearest centre (``centre_x``, ``centre_y``) for each distinct point (``x``, ``y``).

    ``cell_size`` is the side length of the finest grid cells. Set it to roughly the spacing between centres; it does
    not affect the result. Centres are first deduplicated by location, and ties are broken as in ``select_nearest``.
    The result is empty if there are no centres.
    """
    unique_centres_df = checkpoint(
        centres_df.groupBy(CENTRE_COLUMNS).agg(F.min(key_col).alias(key_col))
    )
    num_centres, min_x, max_x, min_y, max_y = unique_centres_df.selectExpr(
        "count(*)",
        *(
            f"zeroifnull({agg}({name}))"
            for name in CENTRE_COLUMNS
            for agg in ("min", "max")
        ),
    ).first()
    grid_bits = int(max(max_x - min_x, max_y - min_y) / cell_size).bit_length()

    def get_grid_cell(shift: int) -> list[Column]:
        """Return a centre's cell indices at the level where cells are 2 ** ``shift`` times the finest width."""
        indices = (
            floor((col(name) - origin) / cell_size)
            for name, origin in zip(CENTRE_COLUMNS, (min_x, min_y))
        )
        return [
            shiftright(index, shift).alias(name)
            for index, name in zip(indices, _GRID_CELL_COLUMNS)
        ]

    def compute_bounding_boxes(shift: int) -> DataFrame:
        """Return each non-empty cell with the bounding box of its centres and one representative (``witness``)."""
        bounds = (
            expr(f"{agg}({name}) AS {agg}_{name}")
            for name in CENTRE_COLUMNS
            for agg in ("min", "max")
        )
        return unique_centres_df.groupBy(get_grid_cell(shift)).agg(
            *bounds, F.min(struct(CENTRE_COLUMNS)).alias("witness")
        )

    def join_children(
        candidates_df: DataFrame, children_df: DataFrame, max_rows: int
    ) -> DataFrame:
        lookup_df = (
            broadcast(children_df) if max_rows <= BROADCAST_ROWS else children_df
        )
        return skew_join(candidates_df, lookup_df, _GRID_CELL_COLUMNS).drop(
            *_GRID_CELL_COLUMNS
        )

    top_shift, *lower_shifts = reversed(range(0, max(grid_bits, 1), _BITS_PER_LEVEL))
    top_boxes = (
        compute_bounding_boxes(top_shift).agg(collect_list(struct("*"))).scalar()
    )
    candidates_df = repartition_evenly(
        points_df.select(POINT_COLUMNS).distinct(), *POINT_COLUMNS
    ).withColumn("boxes", top_boxes)
    candidates_df = _prune_grid_cells(
        candidates_df.select(*POINT_COLUMNS, inline("boxes")), tolerance
    )
    for shift in lower_shifts:
        parent_cols = (
            shiftright(name, _BITS_PER_LEVEL).alias(name) for name in _GRID_CELL_COLUMNS
        )
        children_df = compute_bounding_boxes(shift).select(
            *parent_cols, struct("*").alias("child")
        )
        pairs_df = join_children(
            candidates_df, children_df, min(num_centres, 4 ** (grid_bits - shift))
        )
        candidates_df = _prune_grid_cells(
            pairs_df.select(*POINT_COLUMNS, "child.*"), tolerance
        )
    return select_nearest(
        join_children(
            candidates_df, unique_centres_df.select("*", *get_grid_cell(0)), num_centres
        ),
        key_col,
        tolerance,
    )


def _prune_grid_cells(pairs_df: DataFrame, tolerance: float) -> DataFrame:
    """Keep the cells whose bounding box is no farther from the point than its nearest representative centre."""
    box_distance = hypot(
        *(
            expr(f"greatest(min_centre_{axis} - {axis}, {axis} - max_centre_{axis}, 0)")
            for axis in POINT_COLUMNS
        )
    )
    upper_bound = F.min(expr("hypot(x - witness.centre_x, y - witness.centre_y)")).over(
        Window.partitionBy(POINT_COLUMNS)
    )
    return (
        pairs_df.withColumn("reach", upper_bound + tolerance)
        .filter(box_distance <= col("reach"))
        .select(*POINT_COLUMNS, *_GRID_CELL_COLUMNS)
    )

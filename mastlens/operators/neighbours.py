"""K-nearest-neighbour search using Voronoi partitioning (based on Lu et al., VLDB 2012).

1. Assign each point to the cell of its nearest centroid.
2. Use its k-th neighbour among the points in and around that cell as an upper bound on its true k-NN distance.
3. Probe only the cells within that bound by three measures: the cell boundary, the cell radius, and the bounding box
   of the cell's points along the leading principal axes. Each probe returns at most k + 1 rows.

Large cells and large groups of queries are split into tiles, and only the first k + 1 of any identical vectors are
searched, so neither dense regions nor duplicates cause task skew.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    when,
    xxhash64,
)

from mastlens.functions.draws import random_fraction, random_int
from mastlens.operators.ranking import top_per_group
from mastlens.operators.tiles import (
    TILE_ROWS,
    as_matrix,
    compare_in_tiles,
    compute_num_parts,
    squared_distances,
)
from mastlens.runtime import checkpoint, create_local_df, repartition_evenly

log = logging.getLogger(__name__)

# Half squared distances (and hence cosines) equal to this many decimals are ties, broken by the smaller key.
TIE_DECIMALS = 9

_MAX_CELLS = 4_096
_SAMPLE_PER_CELL = 24
# Maximum number of values (rows times dimensions) in the centroid training sample and on one side of a tile.
_MAX_SAMPLE_VALUES = 1 << 23
_CENTROID_ITERATIONS = 6
# Number of principal axes used for cell bounding boxes.
_BOUNDING_BOX_AXES = 12
# Number of extra nearby cells a point is replicated to, to tighten other points' bounds in an exact search.
_NEARBY_PROBE_CELLS = 2
_RECALL_SAMPLE_SIZE = 1_000
# Conservative bound on the floating-point error of a squared distance, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-12


class SearchFilters(NamedTuple):
    """SQL predicates that select the query points (``seeks``) and the reference points to search (``hosts``)."""

    seeks: str = "true"
    hosts: str = "true"

    def columns(self) -> list[str]:
        """Return SQL expressions for the boolean ``seeks`` and ``hosts`` columns."""
        return [
            f"({condition}) IS TRUE AS {name}"
            for name, condition in self._asdict().items()
        ]


class _CellIndex(NamedTuple):
    """The cell centroids and the leading principal axes of the data, stored as row vectors."""

    centres: np.ndarray
    mean: np.ndarray
    axes: np.ndarray

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Project onto the principal axes and append the residual norm. This never increases pairwise distances."""
        projected = (vectors - self.mean) @ self.axes.T
        return np.column_stack(
            [
                projected,
                np.linalg.norm(vectors - self.mean - projected @ self.axes, axis=1),
            ]
        )


class _CellBounds(NamedTuple):
    """The cells that contain reference points, with the radius and bounding box of those points."""

    cells: np.ndarray
    radii: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def find_nearest_neighbours(
    points_df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    recall: float = 1.0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each point's k nearest neighbours: ``key_col``, 1-based ``rn``, ``neighbour`` and Euclidean ``distance``.

    The result is exact unless ``recall`` is below 1. In that case, an exact search on a sample of points
    estimates the probe depth needed to reach the target recall, and all points are searched to that depth.
    ``points_df`` is read several times, so checkpoint it first.
    """
    renamed_df = points_df.selectExpr(
        f"{key_col} AS id", f"{vector_col} AS vector", *SearchFilters().columns()
    )
    candidates_df = _candidates(renamed_df, k, recall, tile_rows)
    return _top_k_neighbours(candidates_df, k).selectExpr(
        f"id AS {key_col}", "rn", "neighbour", "sqrt(squared) AS distance"
    )


def find_most_similar(
    points_df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    recall: float = 1.0,
    tile_rows: int = TILE_ROWS,
    roles: SearchFilters = SearchFilters(),
) -> DataFrame:
    """Return each point's top k neighbours by cosine similarity: ``key_col``, ``rn``, ``neighbour`` and ``similarity``.

    For unit vectors, the squared distance is 2 - 2 * cosine. A zero vector has similarity 0 with every other
    vector, so its ties are resolved without a search. See ``find_nearest_neighbours`` for ``recall``.
    """
    norm_expr = (
        f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x))"
    )
    norms_df = points_df.selectExpr(
        f"{key_col} AS id",
        f"{vector_col} AS vector",
        f"{norm_expr} AS length",
        *roles.columns(),
    )
    normalised_df = checkpoint(
        norms_df.withColumn(
            "vector", expr("transform(vector, x -> try_divide(x, length))")
        )
    )

    def get_smallest_ids(df: DataFrame):
        return (
            df.filter("hosts")
            .select("id")
            .orderBy("id")
            .limit(k + 1)
            .agg(collect_list("id"))
            .scalar()
        )

    is_zero = col("length") == 0
    zero_similarity_ids = when(is_zero, get_smallest_ids(normalised_df)).otherwise(
        get_smallest_ids(normalised_df.filter(is_zero))
    )
    zero_pairs_df = normalised_df.filter("seeks").select(
        "id", zero_similarity_ids.alias("ids")
    )
    zero_pairs_df = zero_pairs_df.selectExpr(
        "id", "explode(ids) AS neighbour", "2D AS squared"
    )
    candidates_df = _candidates(
        normalised_df.filter(~is_zero).drop("length"), k, recall, tile_rows
    ).unionByName(zero_pairs_df)
    return _top_k_neighbours(candidates_df, k).selectExpr(
        f"id AS {key_col}", "rn", "neighbour", "1 - squared / 2 AS similarity"
    )


def _top_k_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    rounded_distance = expr(f"rint(squared / 2 * 1e{TIE_DECIMALS})")
    return top_per_group(
        candidates_df.filter("id != neighbour"),
        ["id"],
        [rounded_distance, "neighbour"],
        k,
    )


def _candidates(
    points_df: DataFrame, k: int, recall: float, tile_rows: int
) -> DataFrame:
    """Return candidate pairs (``id``, ``neighbour``, ``squared`` distance) from which each point's top k are chosen."""
    num_points, dimensions, has_references = points_df.selectExpr(
        "count(*)", "max(size(vector))", "any(hosts)"
    ).first()
    if not has_references:
        return points_df.selectExpr("id", "id AS neighbour", "0D AS squared")
    max_rows = max(_MAX_SAMPLE_VALUES // dimensions, _SAMPLE_PER_CELL)
    tile_rows = min(tile_rows, max_rows)
    # An approximate search may probe only a point's own cell, so its bound must cover k neighbours from that cell.
    cells_per_point = 1 + _NEARBY_PROBE_CELLS * (recall == 1)
    cell_index, cell_fractions = _lay_out(
        points_df, num_points, max_rows, cells_per_point
    )
    assigned_df = checkpoint(
        _add_distance_bounds(
            points_df,
            cell_index,
            cell_fractions * num_points,
            cells_per_point,
            k,
            tile_rows,
        )
    )
    query_df = assigned_df.filter("seeks").select("id", "vector", "cell", "bound")
    reference_df = assigned_df.filter("hosts")
    cell_bounds = _compute_cell_bounds(reference_df, len(cell_index.axes) + 1)
    hashed_df = reference_df.withColumn("digest", xxhash64("vector"))
    indexed_df = top_per_group(hashed_df, ["digest", "vector"], ["id"], k + 1).select(
        "id", "vector", "cell"
    )

    depth = 1.0
    if recall < 1:
        sample_df = query_df.filter(
            random_fraction(0, "audit", "id") * query_df.count() < _RECALL_SAMPLE_SIZE
        )
        exact_df = _top_k_neighbours(
            _search_cells(
                _expand_to_probes(sample_df, cell_index, cell_bounds, depth),
                indexed_df,
                k,
                num_points,
                tile_rows,
            ),
            k,
        )
        depths = exact_df.select("depth").toArrow()["depth"].to_numpy()
        depth = (
            float(np.quantile(depths, recall, method="higher")) if len(depths) else 0.0
        )
    return _search_cells(
        _expand_to_probes(query_df, cell_index, cell_bounds, depth),
        indexed_df,
        k,
        num_points,
        tile_rows,
    ).drop("depth")


def _compute_cell_bounds(reference_df: DataFrame, num_coordinates: int) -> _CellBounds:
    corners = [
        ", ".join(f"{agg}(coordinates[{i}])" for i in range(num_coordinates))
        for agg in ("min", "max")
    ]
    bounds_df = reference_df.groupBy("cell").agg(
        F.max("from_centre"), *(expr(f"array({corner})") for corner in corners)
    )
    return _CellBounds(*map(np.array, zip(*bounds_df.collect())))


def _lay_out(
    points_df: DataFrame, num_points: int, max_rows: int, cells_per_point: int
) -> tuple[_CellIndex, np.ndarray]:
    """Fit centroids and principal axes on a bounded sample, and estimate the fraction of points assigned to each cell.

    These only affect performance; the result of an exact search does not depend on them.
    """
    num_cells = min(
        math.ceil(math.sqrt(num_points) / 2), _MAX_CELLS, max_rows // _SAMPLE_PER_CELL
    )
    sample_df = points_df.select(
        "vector", random_fraction(0, "centres", "id").alias("draw")
    )
    sample_df = sample_df.filter(
        col("draw") < num_cells * _SAMPLE_PER_CELL / num_points
    )
    sample = as_matrix(sample_df.toArrow().sort_by("draw")["vector"])
    centres = np.unique(sample[:num_cells], axis=0)
    for _ in range(_CENTROID_ITERATIONS):
        labels = _nearest_cells(sample, centres, 1)[:, 0]
        centres = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    mean = sample.mean(axis=0)
    cell_index = _CellIndex(
        centres,
        mean,
        np.linalg.svd(sample - mean, full_matrices=False).Vh[:_BOUNDING_BOX_AXES],
    )
    return cell_index, np.bincount(
        _nearest_cells(sample, centres, cells_per_point).ravel(), minlength=len(centres)
    ) / len(sample)


def _nearest_cells(
    vectors: np.ndarray, centres: np.ndarray, num_cells: int
) -> np.ndarray:
    """Return one row per vector with the indices of its nearest cells, ordered by distance."""
    ranks = range(min(num_cells, len(centres)))
    return np.concatenate(
        [
            block.argpartition(ranks)[:, ranks]
            for _, block in squared_distances(vectors, centres)
        ]
    )


def _add_distance_bounds(
    points_df: DataFrame,
    cell_index: _CellIndex,
    cell_sizes: np.ndarray,
    cells_per_point: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Add each point's ``cell``, an upper ``bound`` on its k-th squared distance, ``from_centre`` and ``coordinates``."""
    centres = cell_index.centres

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rank, cell_ids in enumerate(
                _nearest_cells(as_matrix(batch["vector"]), centres, cells_per_point).T
            ):
                assigned_batch = batch.append_column(
                    "cell", pa.array(cell_ids, pa.int32())
                )
                yield assigned_batch.append_column(
                    "own", pa.repeat(rank == 0, len(batch))
                )

    def add_bound(tile: pa.Table) -> pa.Table:
        tile_vectors = as_matrix(tile["vector"])
        is_primary = tile["own"].to_numpy()
        vectors = tile_vectors[is_primary]
        references = tile_vectors[tile["hosts"].to_numpy()]
        bound = np.full(is_primary.sum(), np.inf)
        if len(references) > k:
            for rows, block in squared_distances(vectors, references):
                bound[rows] = np.partition(block, k, axis=1)[:, k].clip(0)
        bound += (
            _ROUNDING_TOLERANCE * (bound + (vectors**2).sum(axis=1))
            + 4 * 10.0**-TIE_DECIMALS
        )
        centre_distances = np.linalg.norm(
            vectors - centres[tile["cell"][0].as_py()], axis=1
        )
        coords = cell_index.coordinates(vectors)
        coords = pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * coords.shape[1], coords.ravel()
        )
        result = (
            tile.select(passthrough_cols)
            .filter(is_primary)
            .append_column("bound", pa.array(bound))
        )
        return result.append_column(
            "from_centre", pa.array(centre_distances)
        ).append_column("coordinates", coords)

    passthrough_cols = [*points_df.columns, "cell"]
    schema = f"{points_df.schema.toDDL().replace(' NOT NULL', '')}, cell int"
    part_counts = [
        (cell, compute_num_parts(int(size), tile_rows))
        for cell, size in enumerate(cell_sizes)
    ]
    part_counts = broadcast(
        create_local_df(points_df.sparkSession, part_counts, "cell int, parts int")
    )
    assigned_df = points_df.mapInArrow(assign_cells, f"{schema}, own boolean").join(
        part_counts, "cell"
    )
    tiles_df = repartition_evenly(
        assigned_df.withColumn("part", random_int(col("parts"), 0, "own cell", "id")),
        "cell",
        "part",
    )
    added_fields = "bound double, from_centre double, coordinates array<double>"
    return tiles_df.groupBy("cell", "part").applyInArrow(
        add_bound, f"{schema}, {added_fields}"
    )


def _expand_to_probes(
    query_df: DataFrame,
    cell_index: _CellIndex,
    cell_bounds: _CellBounds,
    max_depth: float,
) -> DataFrame:
    """Explode each query point into one row per cell it must probe.

    A cell's ``depth`` is the largest of three distances, as a fraction of the point's distance bound: to the hyperplane
    bisecting that cell's centroid and the point's own, and to the bounding sphere and the bounding box of the cell's
    reference points. Cells with a depth above 1 cannot contain a neighbour.
    """
    centres = cell_index.centres
    cells = cell_bounds.cells.astype(np.int32)
    centre_sq_norms = (centres**2).sum(axis=1) + (
        cell_index.mean**2
    ).sum() * _ROUNDING_TOLERANCE

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            primary_cells = batch["cell"].to_numpy()
            bound = batch["bound"].to_numpy()
            blocks = zip(
                squared_distances(vectors, centres),
                squared_distances(centres[primary_cells], centres),
            )
            for (rows, centre_sq_dist), (_, inter_centre_sq_dist) in blocks:
                error = (
                    _ROUNDING_TOLERANCE
                    * (
                        centre_sq_norms
                        + (vectors[rows] ** 2).sum(axis=1, keepdims=True)
                    )
                    + 1e-300
                )
                excess_sq_dist = (
                    centre_sq_dist - centre_sq_dist.min(axis=1, keepdims=True) - error
                ).clip(0)
                plane_dist = excess_sq_dist / (
                    2 * np.sqrt(inter_centre_sq_dist.clip(0) + error)
                )
                sphere_dist = np.sqrt((centre_sq_dist - error).clip(0))[
                    :, cells
                ] - cell_bounds.radii * (1 + _ROUNDING_TOLERANCE)
                per_axis = zip(
                    cell_index.coordinates(vectors[rows]).T[:, :, None],
                    cell_bounds.lows.T,
                    cell_bounds.highs.T,
                )
                box_dist = np.sqrt(
                    sum(
                        (coord - coord.clip(low, high)) ** 2
                        for coord, low, high in per_axis
                    )
                )
                box_dist -= np.sqrt(error[:, cells])
                depth = np.max(
                    [plane_dist[:, cells], sphere_dist, box_dist], axis=0
                ) / np.sqrt(bound[rows, None])
                row_idx, cell_idx = np.nonzero(depth <= max_depth)
                probes = pa.StructArray.from_arrays(
                    [cells[cell_idx], depth[row_idx, cell_idx]], ["cell", "depth"]
                )
                probe_lists = pa.ListArray.from_arrays(
                    row_idx.searchsorted(np.arange(len(depth) + 1)), probes
                )
                yield batch[rows].append_column("route", probe_lists)

    probes_df = query_df.mapInArrow(
        add_probes,
        f"{query_df.schema.toDDL()}, route array<struct<cell int, depth double>>",
    )
    return probes_df.select("id", "vector", "bound", inline("route"))


def _search_cells(
    probes_df: DataFrame,
    reference_df: DataFrame,
    k: int,
    num_points: int,
    tile_rows: int,
) -> DataFrame:
    """Find, for each probe, the k + 1 nearest reference points in the cell that are within the query's bound."""
    if num_points <= tile_rows:
        single_tile = {"left_parts": lit(1), "right_parts": lit(1)}
        probes_df = probes_df.withColumns(single_tile)
        reference_df = reference_df.withColumns(single_tile)
    else:
        combined_df = probes_df.selectExpr("cell", "true AS visits").union(
            reference_df.selectExpr("cell", "false")
        )
        cell_counts = (
            combined_df.groupBy("cell")
            .agg(expr("count_if(visits)"), expr("count_if(NOT visits)"))
            .collect()
        )
        log.info(
            "Comparing %.2f%% of all pairs",
            100 * sum(left * right for _, left, right in cell_counts) / num_points**2,
        )
        part_counts = [
            (
                cell,
                compute_num_parts(left, tile_rows),
                compute_num_parts(right, tile_rows),
            )
            for cell, left, right in cell_counts
        ]
        part_counts = broadcast(
            create_local_df(
                probes_df.sparkSession,
                part_counts,
                "cell int, left_parts int, right_parts int",
            )
        )
        probes_df = probes_df.join(part_counts, "cell")
        reference_df = reference_df.join(part_counts, "cell")

    def search_tile(queries: pa.Table, references: pa.Table) -> pa.Table:
        references = references.sort_by("id")
        query_idx = np.empty(0, int)
        reference_idx = np.empty(0, int)
        sq_dist = np.empty(0)
        if len(queries) and len(references):
            query_idx, reference_idx, sq_dist = _closest_pairs(
                as_matrix(queries["vector"]),
                queries["bound"].to_numpy(),
                as_matrix(references["vector"]),
                k + 1,
            )
        matches = queries.select(["id", "depth"]).take(query_idx)
        return matches.append_column(
            "neighbour", references["id"].take(reference_idx)
        ).append_column("squared", [sq_dist])

    id_type = reference_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, depth double, neighbour {id_type}, squared double"
    return compare_in_tiles(probes_df, reference_df, ["cell"], search_tile, schema)


def _closest_pairs(
    left: np.ndarray, bounds: np.ndarray, right: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices and squared distances of each left row's ``top_k`` nearest right rows, breaking ties by index."""
    matches = []
    for rows, block in squared_distances(left, right):
        within_bound = block <= bounds[rows, None]
        dense_rows = np.flatnonzero(np.count_nonzero(within_bound, axis=1) > 8 * top_k)
        if len(dense_rows):
            kth_sq_dist = np.partition(block[dense_rows], top_k - 1, axis=1)[
                :, [top_k - 1]
            ]
            within_bound[dense_rows] = (
                block[dense_rows] <= kth_sq_dist + 4 * 10.0**-TIE_DECIMALS
            )
        row, column = np.nonzero(within_bound)
        order = np.lexsort(
            (column, np.round(block[row, column] / 2, TIE_DECIMALS), row)
        )
        top_idx = order[np.arange(len(row)) - row.searchsorted(row) < top_k]
        row = row[top_idx] + rows.start
        column = column[top_idx]
        # Recompute distances directly so that they are symmetric and exactly 0 for identical vectors.
        matches.append((row, column, ((left[row] - right[column]) ** 2).sum(axis=1)))
    return tuple(np.concatenate(arrays) for arrays in zip(*matches))

"""Find connected components within candidate groups of documents, using bounded tiles instead of enumerating pairs.

A group that fits in one tile is processed in a single pass. A larger group is first hashed into overlapping tiles,
which connects a large cluster of near-duplicates in linear work. Only members outside the largest component are then
compared with the rest of the group. Singletons (``loners``) are known not to match each other, so those comparisons
are skipped too.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from mastlens.llm.components import connected_components
from mastlens.operators.joins import skew_join
from mastlens.runtime import checkpoint

# Fixed overhead added to each document's size, which bounds the number of documents per tile.
_DOCUMENT_WEIGHT = 400
# Up to this many chunks of unconnected members, comparing all pairs is cheaper than detecting singletons.
_FEW_CHUNKS = 8
# Values of the ``side`` column. Only ``_OTHERS`` members need to be compared within their own side.
_OTHERS, _LONERS, _LARGEST = range(3)

Transform = Callable[[DataFrame], DataFrame]


def _tile_id(first_chunk: Column, second_chunk: Column) -> Column:
    return xxhash64("pivot", first_chunk, second_chunk)


def _chunk_id(chunk_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("id", lit(seed)), col(chunk_count_col))


def _chunk_count(condition: Column, tile_tokens: int) -> Column:
    weight = least(col("size") + _DOCUMENT_WEIGHT, lit(tile_tokens))
    return ceil(F.sum(when(condition, weight).otherwise(0)) / tile_tokens)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each group into chunks with two seeds. A small group forms one tile; the tiles of a large group overlap."""
    tiles = array_distinct(
        array(*(_tile_id(_chunk_id("chunks", seed), lit(0)) for seed in (0, 1)))
    )
    return members.select("id", explode(tiles).alias("tile"))


def _flag_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``side`` column marking whether each member is in its group's largest component so far."""
    members = skew_join(
        members, components.withColumnRenamed("node", "id"), ["id"], "left"
    )
    members = members.withColumn("component", coalesce("component", "id"))
    sizes = members.groupBy("pivot", "component").count()
    largest = sizes.groupBy("pivot").agg(
        F.max(struct("count", "component")).component.alias("largest")
    )
    side = when(col("component") == col("largest"), _LARGEST).otherwise(_OTHERS)
    return checkpoint(
        skew_join(members, largest, ["pivot"]).select(
            "pivot", "id", "size", side.alias("side")
        )
    )


def _separate_singletons(
    members: DataFrame, loners_among: Transform, tile_tokens: int
) -> DataFrame:
    """Move singletons to their own side, detecting them only in groups with many unconnected members."""
    is_unconnected = col("side") == _OTHERS
    chunk_counts = members.groupBy("pivot").agg(
        _chunk_count(is_unconnected, tile_tokens).alias("chunks")
    )
    if (large_groups := chunk_counts.filter(col("chunks") > _FEW_CHUNKS)).isEmpty():
        return members
    singletons = loners_among(
        skew_join(members.filter(is_unconnected), large_groups, ["pivot"])
        .select("id")
        .distinct()
    )
    members = skew_join(
        members,
        checkpoint(singletons).withColumn("is_loner", lit(True)),
        ["id"],
        "left",
    )
    side = when(is_unconnected & col("is_loner"), _LONERS).otherwise(col("side"))
    return checkpoint(members.select("pivot", "id", "size", side.alias("side")))


def _remaining_tiles(members: DataFrame, tile_tokens: int) -> DataFrame:
    """Assign a tile to each pair of chunks from different sides, and to each pair within ``_OTHERS``."""
    side_names = {_OTHERS: "others", _LONERS: "loners", _LARGEST: "largest"}
    chunk_counts = [
        _chunk_count(col("side") == side, tile_tokens).alias(name)
        for side, name in side_names.items()
    ]
    members = skew_join(
        members,
        members.groupBy("pivot").agg(*chunk_counts).filter("others + loners > 0"),
        ["pivot"],
    )
    side_offset = expr("array(0, others, others + loners)[side]")
    n_skipped = expr("array(0, loners, largest)[side]")
    members = members.withColumn("chunks", expr("array(others, loners, largest)[side]"))
    chunk_id = side_offset + _chunk_id("chunks")
    paired_chunks = sequence(lit(0), expr("others + loners + largest - 1") - n_skipped)
    paired_chunks = transform(
        paired_chunks,
        lambda other: when(other < side_offset, other).otherwise(other + n_skipped),
    )
    tiles = transform(
        paired_chunks,
        lambda other: _tile_id(least(chunk_id, other), greatest(chunk_id, other)),
    )
    return members.select("id", explode(tiles).alias("tile"))


def connect_in_tiles(
    members: DataFrame,
    links_in: Transform,
    tile_tokens: int,
    known: DataFrame | None = None,
    loners_among: Transform | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of all edges between ``members`` with the same ``pivot``.

    ``members`` has distinct rows of ``pivot``, ``id`` and ``size``. ``links_in`` takes rows of ``id`` and ``tile``, and
    returns enough edges to span each component within a tile. ``known`` supplies additional edges. ``loners_among``
    takes rows of ``id``, and returns a subset whose members don't need to be compared with each other.
    """
    members = checkpoint(members)
    chunk_count = _chunk_count(lit(True), tile_tokens).alias("chunks")
    group_counts = members.groupBy("pivot").agg(count("*").alias("rows"), chunk_count)
    members = checkpoint(
        skew_join(members, group_counts.filter("rows > 1").drop("rows"), ["pivot"])
    )
    edges = links_in(_assign_initial_tiles(members))
    components = connected_components(edges if known is None else edges.union(known))
    if (large_group_members := members.filter("chunks > 1")).isEmpty():
        return components
    large_group_members = _flag_largest_component(large_group_members, components)
    if loners_among:
        large_group_members = _separate_singletons(
            large_group_members, loners_among, tile_tokens
        )
    return connected_components(
        components.union(links_in(_remaining_tiles(large_group_members, tile_tokens)))
    )

"""Pairwise comparison within groups of any size, with bounded work per task.

Large groups are split into blocks, and a tile is a single block or a pair of blocks. Tasks compare
members within a tile and emit only their connectivity, so pairs are never materialized as rows.

Members are rows with a ``group``, a ``node`` ID, and a ``load``: the fraction of a block's capacity
that the member uses.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.batches import rebatch_by_group
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.keyed import broadcast_if_small, look_up
from ledgerloom.scratch import Scratch
from ledgerloom.session import rows_per_task

EDGE_SCHEMA = "node long, neighbour long"
_TILE_KEYS = ("group", "low_block", "high_block")
_MIN_BLOCK_ROWS = 32

# Takes a batch of complete tiles and the row offsets that delimit them.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def into_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Replicate members across tiles to pair each ``is_inner`` member with the rest of its group.

    Each pair is covered once: within a single-``block`` tile, or across the two blocks of a tile.
    """
    is_inner = col("is_inner")
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(col("load") * is_inner.cast("int"))).alias("inner_blocks"),
        F.ceil(F.sum(col("load") * (~is_inner).cast("int"))).alias("outer_blocks"),
    )
    node_hash = xxhash64("node")
    assigned = members.join(
        scratch.lookup_table(block_counts.filter(num_inner > 0)), "group"
    ).select(
        *members.columns,
        when(is_inner, pmod(node_hash, num_inner))
        .otherwise(num_inner + pmod(node_hash, num_outer))
        .alias("block"),
        explode(
            sequence(lit(0), num_inner + num_outer * is_inner.cast("int") - 1)
        ).alias("partner"),
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return assigned.withColumns(tile_columns).drop("partner", "load", "is_inner")


def map_tiles(tiled: DataFrame, compare_fn: TileFunction, schema: str) -> DataFrame:
    """Repartition rows by tile and apply ``compare_fn`` to batches of complete tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_group(batches, _TILE_KEYS):
            yield from compare_fn(rows, bounds)

    # Assign a group's tiles to partitions round-robin, as hashing would spread them unevenly.
    group, low, high = (col(name).cast("long") for name in _TILE_KEYS)
    tile_idx = F.hash(group) + shiftright(high * (high + 1), 1) + low
    num_partitions = _get_shuffle_partitions(tiled)
    partitioned = tiled.repartitionById(
        num_partitions, pmod(tile_idx, num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        compare_partition, schema
    )


def connect_within_groups(
    members: DataFrame, link_fn: TileFunction, scratch: Scratch
) -> DataFrame:
    """Return the connected components that an all-pairs comparison in each group would produce.

    Members that are already connected need not be compared. A large group is therefore first
    linked within random blocks, two per member, all of which include the member with the highest
    ``centrality``. This connects a large cluster of duplicates in linear time, even if they are
    similar only to the original. Only members outside the group's largest component are then
    compared with all the others. See ``find_connected_components`` for the output format.
    """
    # A block larger than the average partition would create a straggler task.
    target_block_rows = max(
        members.count() / _get_shuffle_partitions(members), _MIN_BLOCK_ROWS
    )
    members = members.withColumn("load", greatest("load", lit(1 / target_block_rows)))
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks"),
        max_by("node", "centrality").alias("centre"),
    )
    large_groups = scratch.lookup_table(group_stats.filter("blocks > 1"))
    block_ids = [
        zeroifnull(pmod(xxhash64("node", "group", lit(salt)), "blocks"))
        for salt in (1, 2)
    ]
    all_blocks = when(col("node") == col("centre"), sequence(lit(0), col("blocks") - 1))
    assigned = members.join(large_groups, "group", "left").select(
        *members.columns,
        explode(all_blocks.otherwise(array_distinct(array(*block_ids)))).alias(
            "low_block"
        ),
        lit(0).alias("high_block"),
    )
    components = find_connected_components(
        map_tiles(assigned.drop("load"), link_fn, EDGE_SCHEMA), scratch
    )
    if large_groups.isEmpty():
        return components

    large_group_members = scratch.table(
        with_component(members.join(large_groups, "group", "left_semi"), components)
    )
    sizes = large_group_members.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    flagged = large_group_members.join(scratch.lookup_table(largest), "group").select(
        *members.columns,
        (col("component") != col("largest.component")).alias("is_inner"),
    )
    extra_edges = map_tiles(into_tiles(flagged, scratch), link_fn, EDGE_SCHEMA)
    return find_connected_components(extra_edges.union(components), scratch)


def find_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, component``, where ``component`` is the smallest reachable node ID.

    Root nodes are omitted. Each task contracts a bounded partition of the edges into star graphs,
    and iterative joins then merge the results across partitions.
    """
    links = scratch.table(links.distinct())
    num_edges = links.count()
    num_partitions = max(1, ceil(num_edges / rows_per_task(links.sparkSession)))
    star_edges = links.repartition(num_partitions).mapInArrow(
        _contract_to_stars, EDGE_SCHEMA
    )
    if num_partitions > 1:
        star_edges = connected_components(star_edges)
    return broadcast_if_small(
        scratch.table(star_edges.toDF("node", "component")), num_edges
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to ``node`` for nodes absent from ``components``."""
    return look_up(rows, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]``; ``roots`` holds each set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the root of its set."""
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack(batch.columns) for batch in batches]:
        nodes, node_idx = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        yield build_star_edges(
            nodes, union_sets(np.arange(len(nodes)), node_idx[::2], node_idx[1::2])
        )

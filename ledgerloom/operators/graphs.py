"""Iterative graph algorithms built on joins and aggregations, with no iteration limit.

Each iteration is materialized, so plans stay short and executor loss costs at most one iteration.
Adjacency lists are never collected, so a node with millions of neighbours is just a skewed key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import broadcast_if_small, look_up, union_all
from ledgerloom.session import materialize

_LEVELS_PER_UNION = 32


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node, neighbour`` edge in both directions."""
    forward = struct("node", "neighbour")
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the minimum reachable node.

    The minimum node itself is omitted. Large-star and small-star steps alternate until only stars
    remain, in a number of iterations polylogarithmic in component size (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    node = col("node")
    neighbour = col("neighbour")
    oriented_edges = edges.filter(node != neighbour).select(
        greatest(node, neighbour).alias("node"),
        least(node, neighbour).alias("neighbour"),
    )
    # Neither step adds edges, so the initial count is an upper bound for every iteration.
    edges, edge_count = materialize_counted(oriented_edges.distinct())
    change_count = edge_count
    while change_count:
        edges, large_star_changes = materialize_counted(
            _large_star(edges, edge_count), col("moved")
        )
        edges, small_star_changes = materialize_counted(
            _small_star(edges, edge_count), col("moved")
        )
        change_count = large_star_changes + small_star_changes
    return edges.select(node, neighbour.alias("component"))


def _with_min_neighbour(edges: DataFrame, join_key: str, edge_count: int) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("neighbour").alias("least")
    )
    return look_up(edges, broadcast_if_small(min_neighbours, edge_count), [join_key])


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return _with_min_neighbour(edges, "neighbour", edge_count).select(
        "node",
        coalesce("least", "neighbour").alias("neighbour"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Rewire each node and its smaller neighbours to the node's minimum neighbour."""
    is_rewired = col("neighbour") != col("least")
    return (
        _with_min_neighbour(edges, "node", edge_count)
        .groupBy(
            when(is_rewired, col("neighbour")).otherwise(col("node")).alias("node"),
            col("least").alias("neighbour"),
        )
        .agg(bool_or(is_rewired).alias("moved"))
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source BFS and return ``node, hops, source`` for each reachable node.

    Ties go to the smallest source. ``edges`` must contain both directions and is read once per
    hop, so materialize it first. A neighbour of the frontier is either unvisited or in one of the
    last two levels, so older levels are never rescanned.
    """
    node, hops = col("node"), col("hops")
    initial_frontier = sources.select(node, lit(0).alias("hops"), node.alias("source"))
    frontier, frontier_size = materialize_counted(initial_frontier)
    levels, recent_levels = [frontier], [frontier]
    while frontier_size:
        candidates = edges.join(
            broadcast_if_small(frontier, frontier_size), "node"
        ).select(col("neighbour").alias("node"), (hops + 1).alias("hops"), "source")
        # Visited nodes enter the aggregation with null hops, excluding them from the next frontier.
        reached = (
            union_all([candidates, *[level.select(node) for level in recent_levels]])
            .groupBy(node)
            .agg(
                when(bool_and(hops.isNotNull()), F.min(hops)).alias("hops"),
                F.min("source").alias("source"),
            )
        )
        frontier, frontier_size = materialize_counted(reached.dropna(subset="hops"))
        recent_levels = [recent_levels[-1], frontier]
        levels.append(frontier)
        if len(levels) == _LEVELS_PER_UNION:
            levels = [materialize(union_all(levels))]
    return union_all(levels)


def resolve_pointer_chains(df: DataFrame, id_col: str, pointer_col: str) -> DataFrame:
    """Add ``end``, the first id in each row's chain that is not in ``df``, and the ``steps`` to it.

    Both are null if the chain enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. A chain has a row at every intermediate depth, so once an iteration resolves no new
    rows, only chains that enter cycles remain.
    """
    ids = df.select(col(id_col).alias("end"), lit(False).alias("done"))
    state = df.withColumns({"end": col(pointer_col), "steps": lit(1).cast("long")})
    state, row_count = materialize_counted(
        state.join(ids, "end", "left").fillna(True, "done")
    )

    resolved_count = row_count
    while resolved_count:
        successors = state.select(
            col(id_col).alias("end"), struct("end", "steps", "done").alias("onward")
        )
        next_state = state.join(
            broadcast_if_small(successors, row_count), "end", "left"
        ).select(
            *df.columns,
            coalesce("onward.end", "end").alias("end"),
            (col("steps") + zeroifnull("onward.steps")).alias("steps"),
            coalesce("onward.done", "done").alias("done"),
            col("onward.done").alias("arrived"),
        )
        state, resolved_count = materialize_counted(next_state, col("arrived"))

    result_cols = [
        when(col("done"), col(name)).alias(name) for name in ("end", "steps")
    ]
    return state.select(*df.columns, *result_cols)

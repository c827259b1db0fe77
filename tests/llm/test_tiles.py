"""Tests that large groups are fully compared across multiple tasks without quadratic work."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col, lit

from ledgerloom.llm.batches import segment_ids
from ledgerloom.llm.tiles import (
    find_connected_components,
    connect_within_groups,
    into_tiles,
    build_star_edges,
)
from ledgerloom.scratch import Scratch
from tests.support.compare import tuples_of


def test_tiles_cover_each_pair_with_an_inner_member_exactly_once(spark):
    node = col("node")
    members_df = spark.range(90).toDF("node")
    members_df = members_df.withColumns(
        {"group": node % 3, "is_inner": node < 44, "load": lit(0.2)}
    )
    with Scratch(spark, "test") as scratch:
        rows = into_tiles(members_df, scratch).collect()
    tiles = defaultdict(list)
    for row in sorted(rows):
        tiles[row.group, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for (_, low_block, high_block), tile in tiles.items()
        for left, right in combinations(tile, 2)
        if low_block == high_block or left.block != right.block
    )
    all_pairs = combinations(range(90), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in all_pairs if a < 44 and a % 3 == b % 3
    )
    assert max(map(len, tiles.values())) < 20


def test_connects_large_duplicate_group_with_linear_work(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def connect_all(batch, offsets):
        assert np.diff(offsets).max() < 300
        rows_processed.add(len(batch))
        yield build_star_edges(batch["node"].to_numpy(), offsets[segment_ids(offsets)])

    constant_columns = {"group": lit(1), "load": lit(0.01), "centrality": lit(0)}
    duplicates_df = spark.range(20_000).toDF("node").withColumns(constant_columns)
    with Scratch(spark, "test") as scratch:
        components_df = connect_within_groups(duplicates_df, connect_all, scratch)
        assert tuples_of(components_df.groupBy("component").count()) == [(0, 19_999)]
    assert rows_processed.value < 2.1 * 20_000


def test_finds_connected_components_when_edges_exceed_task_limit(spark, set_option):
    set_option("spark.ledgerloom.rowsPerTask", 10)
    edges_df = spark.range(2, 40).select(col("id").alias("node"), col("id") - 2)
    with Scratch(spark, "test") as scratch:
        actual = tuples_of(
            find_connected_components(edges_df.toDF("node", "neighbour"), scratch)
        )
    assert actual == [(node, node % 2) for node in range(2, 40)]

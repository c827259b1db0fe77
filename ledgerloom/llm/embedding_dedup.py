"""Near-duplicate vector detection with an exact similarity join over subspaces.

Unit vectors with a cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``.
After a rotation, their coordinates are split into subspaces, each with a share of that distance
budget proportional to its dimensions. By the pigeonhole principle, a similar pair is within budget
in at least one subspace, so a range join per subspace has no false negatives. Candidates are
verified on the original vectors, in the first subspace that finds them.

Each range join partitions its subspace into a grid. A vector is assigned to a primary cell and
replicated to the higher-numbered cells within range. Identical vectors are deduplicated before the
join, and skewed cells are split across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.batches import to_byte_buffer, to_binary_array, to_list_array
from ledgerloom.llm.tiles import (
    EDGE_SCHEMA,
    find_connected_components,
    into_tiles,
    map_tiles,
    union_sets,
    with_component,
)
from ledgerloom.operators.keyed import look_up
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize

# Rotated coordinates are quantized to integers. Distances between them are then exact in single
# precision, so all tasks agree on which subspace finds a pair first.
_QUANTIZATION_STEPS = 1024
_GRID_SAMPLE_SIZE = 4096
# The matrix product of two chunks of this size fits in the CPU cache.
_ROWS_PER_CHUNK = 256
_FINGERPRINT_COLUMNS = ("high_hash", "low_hash")
# Replicas that fit in the space of one primary. Primaries cost more because they also self-join.
_REPLICAS_PER_PRIMARY = 4
_CELL_ASSIGNMENTS_TYPE = "array<struct<subspace: int, cell: long, is_home: boolean>>"


@dataclass(frozen=True)
class _Subspaces:
    """The split of vectors into subspaces, and the distance budget for candidate pairs in each."""

    threshold: float
    width: int

    def of(self, dimensions: int) -> list[tuple[slice, float]]:
        """Return each subspace's axes and squared quantized radius, padded for rounding error."""
        num_subspaces = ceil(dimensions / self.width)
        bounds = [dimensions * i // num_subspaces for i in range(num_subspaces + 1)]
        axis_radius = (
            _QUANTIZATION_STEPS * np.sqrt((2 - 2 * self.threshold) / dimensions) + 1.001
        )
        return [
            (slice(a, b), float((b - a) * axis_radius**2)) for a, b in pairwise(bounds)
        ]


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    subspace_width: int = 8,
    cell_rows: int = 8192,
) -> DataFrame:
    """Cluster similar vectors and return ``vec_id, n_links, component_id, kept`` for each row.

    ``n_links`` counts the other rows with a cosine similarity of at least ``threshold``, including
    duplicate rows. ``component_id`` is the smallest id in the connected component (nulls last), and
    rows with that id are ``kept``. Vectors that are null, empty or zero, or contain a null or
    non-finite value, match nothing. Vectors of different lengths never match each other. Other
    columns are ignored, and empty input returns an empty result.

    Args:
        embeddings: Rows with ``vec_id`` and ``embedding``, an array of floats or doubles.
        subspace_width: The number of dimensions per subspace.
        cell_rows: The approximate maximum number of primary vectors per grid cell. Cell
            boundaries are estimated from a sample of 4,096 vectors and never affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    subspaces = _Subspaces(threshold, subspace_width)
    # Identify equal vectors by a 128-bit fingerprint, which is far cheaper to shuffle and compare.
    hash_columns = [
        xxhash64(lit(name), "embedding").alias(name) for name in _FINGERPRINT_COLUMNS
    ]
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_embedding = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    rows = embeddings.select("vec_id", valid_embedding.alias("embedding")).select(
        "*", *hash_columns
    )
    distinct = rows.groupBy(*_FINGERPRINT_COLUMNS).agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    with Scratch(embeddings.sparkSession, "embedding-dedup") as scratch:
        indexed = distinct.withColumn("node", monotonically_increasing_id())
        nodes = scratch.table(indexed.dropna(subset="embedding"))
        assign_cells = partial(
            _assign_cells,
            subspaces=subspaces,
            grids=_build_quantile_grids(nodes, subspaces, cell_rows),
        )
        nodes = scratch.table(
            nodes.mapInArrow(
                assign_cells,
                f"{nodes.schema.toDDL()}, steps binary, places {_CELL_ASSIGNMENTS_TYPE}",
            )
        )
        tiled = into_tiles(_build_cell_groups(nodes, block_rows=2 * cell_rows), scratch)
        compare = partial(_compare_tiles, subspaces=subspaces)
        edges = scratch.table(map_tiles(tiled, compare, f"{EDGE_SCHEMA}, links long"))

        components = find_connected_components(
            edges.filter("node != neighbour").drop("links"), scratch
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = with_component(nodes.join(degrees, "node", "left"), components)
        return materialize(_build_dedup_decisions(rows, nodes))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to keep its squares in range."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _rotate_vectors(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows by vector length, with their unit vectors quantized after a fixed rotation."""
    lengths = rows["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        length_group = rows.filter(lengths == length)
        vectors = _to_scaled_matrix(length_group["embedding"])
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(length, length))
        ).Q
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        yield length_group, np.rint(
            unit_vectors @ rotation * _QUANTIZATION_STEPS
        ).astype(np.int16)


def _build_quantile_grids(
    nodes: DataFrame, subspaces: _Subspaces, cell_rows: int
) -> dict[tuple, np.ndarray]:
    """Return quantile split points, keyed by vector length and axis."""
    num_nodes, grids = nodes.count(), {}
    sample = (
        nodes.select("embedding")
        .orderBy(xxhash64("embedding"))
        .limit(_GRID_SAMPLE_SIZE)
    )
    for batch in sample.toArrow().combine_chunks().to_batches():
        for _, quantized in _rotate_vectors(batch):
            num_rows, length = quantized.shape
            num_splits = ceil(log2(num_nodes * num_rows / len(batch) / cell_rows))
            for axes, _ in subspaces.of(length):
                for axis_offset, axis in enumerate(range(length)[axes]):
                    num_bins = 2 ** len(
                        range(axis_offset, num_splits, axes.stop - axes.start)
                    )
                    grids[length, axis] = np.quantile(
                        quantized[:, axis], np.arange(1, num_bins) / num_bins
                    )
    return grids


def _assign_cells(
    batches: Iterator[pa.RecordBatch],
    subspaces: _Subspaces,
    grids: dict[tuple, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's quantized coordinates (``steps``) and cell assignments (``places``)."""
    for length_group, quantized in (
        group for batch in batches for group in _rotate_vectors(batch)
    ):
        length = quantized.shape[1]
        splits_by_axis = [
            grids.get((length, axis), np.zeros(0)) for axis in range(length)
        ]
        for start in range(0, len(length_group), _ROWS_PER_CHUNK):
            chunk = quantized[start : start + _ROWS_PER_CHUNK]
            assignments = []
            for subspace_id, (axes, budget) in enumerate(subspaces.of(length)):
                row_ids, cell_ids, is_primary = _find_candidate_cells(
                    chunk[:, axes], splits_by_axis[axes], budget
                )
                assignments.append(
                    (
                        row_ids,
                        np.full(len(row_ids), subspace_id, np.int32),
                        cell_ids,
                        is_primary,
                    )
                )
            row_ids, *fields = map(np.concatenate, zip(*assignments, strict=True))
            order = np.argsort(row_ids)
            row_bounds = np.arange(len(chunk) + 1)
            assignments = pa.StructArray.from_arrays(
                fields, ["subspace", "cell", "is_home"]
            ).take(order)
            yield (
                length_group.slice(start, len(chunk))
                .append_column(
                    "steps",
                    to_binary_array(chunk.ravel(), row_bounds * chunk[0].nbytes),
                )
                .append_column(
                    "places",
                    to_list_array(
                        assignments, np.searchsorted(row_ids[order], row_bounds)
                    ),
                )
            )


def _find_candidate_cells(
    points: np.ndarray, splits_by_axis: list[np.ndarray], budget: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(point, cell, is_primary)`` for primary and higher-numbered cells within budget."""
    point_ids = np.arange(len(points))
    primary_cells = np.zeros_like(point_ids)
    cell_ids = np.zeros_like(point_ids)
    sq_distances = np.zeros(len(points))
    for values, splits in zip(points.T, splits_by_axis, strict=True):
        bin_edges = np.concatenate(([-np.inf], splits, [np.inf]))
        gaps = np.maximum(
            bin_edges[:-1] - values[point_ids, None],
            values[point_ids, None] - bin_edges[1:],
        )
        bin_sq_distances = sq_distances[:, None] + gaps.clip(min=0) ** 2
        candidates, bins = np.nonzero(bin_sq_distances <= budget)
        point_ids = point_ids[candidates]
        cell_ids = cell_ids[candidates] * (len(splits) + 1) + bins
        sq_distances = bin_sq_distances[candidates, bins]
        primary_cells = primary_cells * (len(splits) + 1) + np.searchsorted(
            splits, values
        )
    is_assigned = cell_ids >= primary_cells[point_ids]
    return (
        point_ids[is_assigned],
        cell_ids[is_assigned],
        (cell_ids == primary_cells[point_ids])[is_assigned],
    )


def _build_cell_groups(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Build one group per cell, in which primary vectors are compared with all other members."""
    capacity = when(col("is_home"), block_rows).otherwise(
        _REPLICAS_PER_PRIMARY * block_rows
    )
    return nodes.select("*", inline("places")).select(
        xxhash64(size("embedding"), "subspace", "cell").alias("group"),
        *("node", "copies", "embedding", "steps", "subspace"),
        col("is_home").alias("is_inner"),
        (1 / capacity).alias("load"),
    )


def _compare_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, subspaces: _Subspaces
) -> Iterator[pa.RecordBatch]:
    """Yield the tile-local component root and degree of each node that has edges in a tile."""
    for start, stop in pairwise(bounds):
        tile = rows.slice(start, stop - start)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for left, right in _find_tile_edges(tile, subspaces):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_sets(roots, left, right)
        edges = pa.record_batch(
            {"node": nodes, "neighbour": nodes[roots], "links": degrees}
        )
        yield edges.filter(degrees > 0)


def _find_tile_edges(
    tile: pa.RecordBatch, subspaces: _Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile's edge endpoints in chunks, excluding edges found by an earlier subspace."""
    vectors = _to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    quantized = (
        to_byte_buffer(tile["steps"])[0]
        .view(np.int16)
        .reshape(vectors.shape)
        .astype(np.float32)
    )
    *prev_subspaces, (axes, budget) = subspaces.of(quantized.shape[1])[
        : tile["subspace"][0].as_py() + 1
    ]
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    targets = _augment_targets(quantized[high_rows, axes])
    for start in range(0, len(low_rows), _ROWS_PER_CHUNK):
        right_start = start if low_block == high_block else 0
        left = low_rows[start : start + _ROWS_PER_CHUNK]
        right = high_rows[right_start:]
        is_edge = _is_within_distance(
            quantized[left, axes], targets[right_start:], budget
        )
        if low_block == high_block:
            is_edge[:, : len(left)] &= left[:, None] < left
        left_mask = is_edge.any(axis=1)
        right_mask = is_edge.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_edge = is_edge[left_mask][:, right_mask]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_edge &= cosines >= subspaces.threshold
        if not is_edge.any():
            continue
        for prev_axes, prev_budget in prev_subspaces:
            prev_targets = _augment_targets(quantized[right, prev_axes])
            is_edge &= ~_is_within_distance(
                quantized[left, prev_axes], prev_targets, prev_budget
            )
        left_indices, right_indices = np.nonzero(is_edge)
        yield left[left_indices], right[right_indices]


def _augment_targets(points: np.ndarray) -> np.ndarray:
    """Augment points with two columns so one matrix product gives budget minus squared distance."""
    sq_norms = (points**2).sum(axis=1)
    return np.column_stack((2 * points, -sq_norms, np.ones_like(sq_norms)))


def _is_within_distance(
    points: np.ndarray, targets: np.ndarray, budget: float
) -> np.ndarray:
    """Return a mask of the point-target pairs whose squared distance is at most ``budget``."""
    slack = int(budget) - (points**2).sum(axis=1)
    probes = np.vstack((points.T, np.ones_like(slack), slack))
    is_within = np.empty((len(targets), len(points)), bool)
    for start in range(0, len(targets), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        np.greater_equal(targets[chunk] @ probes, 0, out=is_within[chunk])
    return is_within.T


def _build_dedup_decisions(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    component_ids = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    degree = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    labeled_nodes = look_up(nodes, component_ids, ["component"]).select(
        *_FINGERPRINT_COLUMNS, degree, "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return look_up(rows, labeled_nodes, _FINGERPRINT_COLUMNS).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )

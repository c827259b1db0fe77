"""Near-duplicate document detection with an inverted index on MinHash signature coordinates.

1. Documents with the same shingle set become one node, which is indexed under each coordinate-value
   pair of its signature.
2. Two nodes that collide in ``needed`` of ``n`` posting lists also collide in the
   ``n - needed + 1`` shortest lists of each. Only those prefixes are merged. The long lists caused
   by boilerplate are skipped, and their collisions are counted by comparing the two signatures (Li,
   Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
3. Pages generated from one template have long lists even in their prefixes. Those with too many
   unique shingles to reach the threshold are pruned from such lists.
4. Pairs with enough collisions connect nodes into candidate clusters. Within each cluster, matches
   are verified on the full shingle sets, comparing words rather than hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from ledgerloom.llm.batches import (
    SLICE_BYTES,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    configure_arrow_batch_size,
    segment_ids,
    find_run_bounds,
    slice_batches_by_bytes,
)
from ledgerloom.llm.rows import row_key, text_or_empty
from ledgerloom.llm.tiles import (
    connect_within_groups,
    build_star_edges,
    union_sets,
    with_component,
)
from ledgerloom.llm.words import distinct_per_text, compute_minhashes, split_words
from ledgerloom.operators.keyed import look_up
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize

# Shingles budgeted per row when sizing a block; longer texts count as multiple rows.
_SHINGLES_PER_ROW = 1024
_SHINGLES_PER_PRODUCT = 4096


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, row_key`` for each row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words match nothing.
    ``component_id`` is the smallest id in the connected component (nulls last), and rows with that
    id are ``kept``. Each row is compared on its own full text, even if ids are duplicated. Other
    columns are ignored, and empty input returns an empty result.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        threshold: The minimum Jaccard similarity. Pairs below it never match directly.
        coordinates: The MinHash signature length.
        miss_rate: The false negative rate for a pair at the threshold; it drops quickly above it.
        block_rows: Posting lists and clusters with more members than this are split across tasks.
    """
    configure_arrow_batch_size(documents.sparkSession)
    needed = compute_required_collisions(coordinates, threshold, miss_rate)
    texts = documents.select(row_key(), text_or_empty())
    compute_signatures = partial(
        _compute_signatures, shingle_words=shingle_words, coordinates=coordinates
    )
    schema = (
        f"{texts.select('row_key').schema.toDDL()}, "
        "n_shingles long, fingerprint binary, postings array<long>, signature binary"
    )
    with Scratch(documents.sparkSession, "near-dedup") as scratch:
        signatures = scratch.table(
            texts.mapInArrow(compute_signatures, schema).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        shingle_sets = scratch.table(
            signatures.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("node").alias("node"), F.min("row_key.doc_id").alias("least_id"))
        )
        excluded_nodes = scratch.lookup_table(
            signatures.select("node").join(shingle_sets, "node", "left_anti")
        )
        nodes = signatures.join(excluded_nodes, "node", "left_anti")

        prefixes = scratch.table(_build_prefixes(nodes, needed, scratch))
        candidate_keys = scratch.lookup_table(prefixes.drop("prefix", "signature"))
        candidate_texts = scratch.table(
            texts.join(candidate_keys, "row_key")
            .drop("row_key")
            .dropDuplicates(["node"])
        )
        postings = prefixes.select(
            explode("prefix").alias("group"), "node", "centrality", "signature"
        )
        postings = _prune_posting_lists(
            postings, candidate_texts, shingle_words, threshold, block_rows, scratch
        )
        postings = postings.withColumn("load", lit(1 / block_rows))
        clusters = connect_within_groups(
            postings, partial(_cluster_posting_lists, needed=needed), scratch
        )

        members = scratch.table(
            candidate_texts.join(_get_cluster_memberships(clusters), "node")
        )
        load = greatest(col("n_shingles") / _SHINGLES_PER_ROW, lit(1.0)) / block_rows
        verify = partial(
            _verify_candidates, shingle_words=shingle_words, threshold=threshold
        )
        components = connect_within_groups(
            members.withColumn("load", load), verify, scratch
        )
        return materialize(
            _build_dedup_decisions(signatures, with_component(shingle_sets, components))
        )


def compute_required_collisions(
    coordinates: int, threshold: float, miss_rate: float
) -> int:
    """Return the highest collision cutoff that meets ``miss_rate`` for a pair at the threshold."""
    probabilities = (
        comb(coordinates, hits)
        * threshold**hits
        * (1 - threshold) ** (coordinates - hits)
        for hits in range(coordinates)
    )
    needed = sum(
        miss_probability <= miss_rate for miss_probability in accumulate(probabilities)
    )
    if not needed:
        raise ValueError(
            f"{coordinates} coordinates are too few for a threshold of {threshold}."
        )
    return needed


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    starts, sizes, bounds = words.shingles(shingle_words, or_shorter=True)
    return distinct_per_text(words.run_hashes(starts, sizes), bounds)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, coordinates: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``postings`` (coordinate-value keys) and ``signature`` (the low byte of each key)."""
    for batch in slice_batches_by_bytes(batches):
        shingles, bounds = _build_shingle_sets(batch["text"], shingle_words)
        postings = compute_minhashes(shingles, bounds, coordinates).ravel()
        row_offsets = np.arange(len(batch) + 1) * coordinates
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": np.diff(bounds),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)
                ],
                "postings": to_list_array(postings.view(np.int64), row_offsets),
                "signature": to_binary_array(postings.astype(np.uint8), row_offsets),
            }
        )


def _build_prefixes(nodes: DataFrame, needed: int, scratch: Scratch) -> DataFrame:
    """Return nodes with a ``prefix``: their shared posting lists minus the ``needed - 1`` longest.

    ``centrality`` is the total length of a node's shared lists. The original of many edited copies
    appears in the longest lists, so it scores highest.
    """
    postings = nodes.select("node", explode("postings").alias("list"))
    shared_lists = scratch.table(postings.groupBy("list").count().filter("count > 1"))
    lists_by_length = sort_array(collect_list(struct("count", "list")))["list"]
    prefix = F.slice("lists", 1, size("lists") - needed + 1).alias("prefix")
    return (
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(lists_by_length.alias("lists"), F.sum("count").alias("centrality"))
        .filter(size("lists") >= needed)
        .select("node", "centrality", prefix)
        .join(nodes.select("node", "row_key", "n_shingles", "signature"), "node")
    )


def _prune_posting_lists(
    postings: DataFrame,
    candidate_texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Prune posting lists longer than a block, removing nodes that cannot match any other member.

    Uses an upper bound on Jaccard similarity. A node's intersection with another excludes its
    unique shingles. Their union includes all of its shingles, plus the other node's unique ones
    and any that exceed the largest possible intersection.
    """
    long_lists = scratch.lookup_table(
        postings.groupBy("group").count().filter(col("count") > block_rows)
    )
    if long_lists.isEmpty():
        return postings
    long_postings = postings.join(long_lists, "group", "left_semi")
    count_shingles = partial(_holders, shingle_words=shingle_words)
    unique_counts = (
        candidate_texts.join(long_postings.select("node").distinct(), "node")
        .mapInArrow(count_shingles, "shingle long, node long, n long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("n").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    sizes = (
        candidate_texts.select("node", "n_shingles")
        .join(unique_counts, "node", "left")
        .fillna(0, "own")
    )
    long_postings = long_postings.join(scratch.lookup_table(sizes), "node")
    group_minimums = long_postings.groupBy("group").agg(
        F.min("own").alias("least_own"), F.min("n_shingles").alias("least_size")
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + greatest(
        "least_own", col("least_size") - max_intersection
    )
    retained_postings = long_postings.join(
        scratch.lookup_table(group_minimums), "group"
    ).filter(max_intersection / min_union >= threshold)
    short_postings = postings.join(long_lists, "group", "left_anti")
    return scratch.table(
        short_postings.unionByName(retained_postings.select(postings.columns))
    )


def _holders(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per batch slice, with one node that contains it."""
    for batch in slice_batches_by_bytes(batches):
        shingles, bounds = _build_shingle_sets(batch["text"], shingle_words)
        shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        nodes = batch["node"].take(segment_ids(bounds)[first_indices])
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "node": nodes, "n": counts}
        )


def _cluster_posting_lists(
    rows: pa.RecordBatch, bounds: np.ndarray, needed: int
) -> Iterator[pa.RecordBatch]:
    """Cluster the nodes in each posting list that have at least ``needed`` signature collisions.

    Each iteration compares nodes a fixed distance apart in the list. Already connected pairs and
    fully connected lists are skipped. Accidental byte collisions only add extra candidates.
    """
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    signatures = to_byte_buffer(rows["signature"])[0].reshape(len(rows), -1)
    list_ids = segment_ids(bounds)
    roots = np.arange(len(nodes))
    left = np.arange(len(rows))
    for distance in count(1):
        if distance.bit_count() == 1:
            is_disconnected = (
                roots[node_indices] != roots[node_indices[bounds[list_ids]]]
            )
            left = left[
                np.logical_or.reduceat(is_disconnected, bounds[:-1])[list_ids[left]]
            ]
        left = left[left + distance < bounds[list_ids[left] + 1]]
        if not len(left):
            break
        unmerged = left[
            roots[node_indices[left]] != roots[node_indices[left + distance]]
        ]
        matches = unmerged[
            (signatures[unmerged] == signatures[unmerged + distance]).sum(axis=1)
            >= needed
        ]
        roots = union_sets(
            roots, node_indices[matches], node_indices[matches + distance]
        )
    yield build_star_edges(nodes, roots)


def _get_cluster_memberships(clusters: DataFrame) -> DataFrame:
    """Return ``group, node`` for each node in a non-singleton cluster."""
    nodes = explode(array("node", "component")).alias("node")
    return clusters.select(col("component").alias("group"), nodes).distinct()


def _verify_candidates(
    rows: pa.RecordBatch, bounds: np.ndarray, shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Connect the texts in each tile whose exact Jaccard similarity meets the threshold."""
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    roots = np.arange(len(rows))
    tile_offsets = to_byte_buffer(rows["text"])[1][bounds[:-1]]
    for first_tile, next_tile in pairwise(find_run_bounds(tile_offsets // SLICE_BYTES)):
        base = bounds[first_tile]
        words = split_words(rows["text"][base : bounds[next_tile]])
        starts, sizes, set_bounds = words.shingles(shingle_words, or_shorter=True)
        shingles, set_bounds = distinct_per_text(
            words.run_numbers(starts, sizes), set_bounds
        )
        for start, stop in pairwise(bounds[first_tile : next_tile + 1]):
            tile_set_bounds = set_bounds[start - base : stop - base + 1]
            intersections = _intersection_sizes(
                shingles[tile_set_bounds[0] : tile_set_bounds[-1]], tile_set_bounds
            )
            unions = (
                np.add.outer(np.diff(tile_set_bounds), np.diff(tile_set_bounds))
                - intersections
            )
            edges = np.nonzero(
                intersections * min_jaccard.denominator
                >= unions * min_jaccard.numerator
            )
            roots[start:stop] = start + union_sets(np.arange(stop - start), *edges)
    yield build_star_edges(rows["node"].to_numpy(), roots)


def _intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise set intersection sizes. Only off-diagonal entries are exact."""
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    set_ids = segment_ids(bounds)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    num_sets = len(bounds) - 1
    num_shared = np.count_nonzero(frequencies > 1)
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (num_sets, min(_SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _build_dedup_decisions(signatures: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    component_ids = shingle_sets.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_sets = look_up(shingle_sets, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    doc_id = col("row_key.doc_id")
    component_id = coalesce("component_id", doc_id)
    return look_up(signatures, labeled_sets, ["fingerprint"]).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "row_key",
    )

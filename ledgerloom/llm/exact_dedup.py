"""Exact deduplication: rows are grouped by a 128-bit hash, then compared byte for byte.

Uses only built-in SQL functions. Content is compared in an aggregation, so a text with millions of
copies is partially aggregated before the shuffle. The joins back to its copies carry no text, and
Spark can split them if they are skewed. Rows are joined on content only after a hash collision.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from ledgerloom.llm.rows import row_key, text_or_empty
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize


def without_white_space(text: Column) -> Column:
    """Remove all ASCII spaces, tabs and line breaks from the text."""
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]+", "")


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = True,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, row_key`` for each row.

    Exactly one row per duplicate group is kept, even if that row is repeated: the one with the
    smallest ``doc_id`` (nulls last). Null text is treated as empty, and texts are compared in full
    regardless of length. Other columns are ignored, and empty input returns an empty result.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        normalize: Applied to each text before comparison. ``text_sha256`` hashes its output.
        prefer_longest: Keep the text with the most code points, using ids only to break ties.
        hash_bytes: The number of digest bytes to group by. Collisions affect only performance.
    """
    group_columns = {"hash": substring("digest", 1, hash_bytes), "variant": lit(0)}

    def with_digest(texts: DataFrame) -> DataFrame:
        contents = texts.withColumn("content", normalize(col("text")).cast("binary"))
        return contents.withColumn("digest", unhex(sha2("content", 256)))

    texts = documents.select(row_key(), text_or_empty())
    with Scratch(documents.sparkSession, "exact-dedup") as scratch:
        digests = with_digest(texts).select(
            "row_key", "digest", _dedup_sort_key(prefer_longest)
        )
        rows = scratch.table(digests).withColumns(group_columns)
        groups = scratch.lookup_table(_find_duplicate_groups(rows))
        candidates = rows.join(groups, "hash", "left_semi")
        candidate_keys = scratch.lookup_table(candidates.select("row_key").distinct())

        # Recheck the content only for rows that share a hash.
        contents = with_digest(
            texts.join(candidate_keys, "row_key", "left_semi")
        ).withColumns(group_columns)
        variant_counts = (
            contents.select("hash", "content").distinct().groupBy("hash").count()
        )
        collisions = scratch.lookup_table(variant_counts.filter("count > 1"))
        if not collisions.isEmpty():
            rows = _resolve_hash_collisions(
                rows, contents.join(collisions, "hash", "left_semi"), scratch
            )
            groups = scratch.lookup_table(_find_duplicate_groups(rows))
        return materialize(_build_dedup_decisions(rows, groups))


def _dedup_sort_key(prefer_longest: bool) -> Column:
    """Build a sort key that orders the row to keep first. Keys are unique once materialized."""
    return struct(
        (-length("text") if prefer_longest else lit(0)).alias("shortness"),
        isnull("row_key.doc_id").alias("lacks_id"),
        col("row_key.doc_id").alias("doc_id"),
        monotonically_increasing_id().alias("row"),
    ).alias("precedence")


def _find_duplicate_groups(rows: DataFrame) -> DataFrame:
    min_sort_key = F.min("precedence").alias("best")
    group_size = count("*").alias("group_size")
    return (
        rows.groupBy("hash", "variant")
        .agg(min_sort_key, group_size)
        .filter("group_size > 1")
    )


def _resolve_hash_collisions(
    rows: DataFrame, colliding_rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign a unique ``variant`` id to each distinct content value in ``colliding_rows``."""
    colliding_rows = scratch.table(
        colliding_rows.select("row_key", "digest", "content").distinct()
    )
    variant_id = monotonically_increasing_id()
    content_ids = scratch.table(
        colliding_rows.select("content").distinct().withColumn("variant", variant_id)
    )
    variants = scratch.lookup_table(
        colliding_rows.join(content_ids, "content").drop("content")
    )
    return (
        rows.drop("variant")
        .join(variants, ["row_key", "digest"], "left")
        .fillna(0, "variant")
    )


def _build_dedup_decisions(rows: DataFrame, groups: DataFrame) -> DataFrame:
    min_sort_key = coalesce("best", "precedence")
    return rows.join(groups, ["hash", "variant"], "left").select(
        "row_key.doc_id",
        min_sort_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("precedence.row") == min_sort_key["row"]).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )

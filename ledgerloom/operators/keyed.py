"""Joins and deduplication for tables with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, percentile_approx, struct

from ledgerloom.operators.counting import materialize_counted

MAX_BROADCAST_ROWS = 500_000
# Accurate enough to find the cutoff for the lowest few hundred thousand of ten billion keys.
_CUTOFF_ACCURACY = 100_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Uses an aggregation, so each key's versions are combined map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_newest")
    )
    return latest.select(
        *[name if name in keys else f"_newest.{name}" for name in rows.columns]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality (inner or any left join type). See also ``look_up``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), conditions or lit(True), how
    )
    return joined.drop(*right_keys.values())


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    has_duplicate_keys: bool = True,
) -> DataFrame:
    """Left join a lookup table with unique keys, allowing Spark to split skewed partitions.

    Skew join optimization applies only if both sides are shuffled for that join, and a table
    already aggregated by the join keys needs no such shuffle. Null-safe equality forces one.
    If ``has_duplicate_keys`` is false, ``rows`` has no skew to handle and the shuffle is skipped.
    """
    if not has_duplicate_keys:
        return rows.join(table, list(keys), "left")
    return join_null_safe(rows, table.dropna(subset=list(keys)), keys, "left")


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for data that grows with the input, regardless of estimated size.

    Spark auto-broadcasts based on compressed size, but the driver's hash table is many times larger.
    """
    return rows.hint("merge")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows of a large table that match ``keys``.

    Intended for keys of changed records, whose first column is an id or timestamp. Most changes
    affect recent rows, with a few scattered across older ones. If there are too many keys to
    broadcast, the lowest are still broadcast, so only rows above that range are shuffled.
    """
    keys, key_count = materialize_counted(keys.distinct())
    if key_count <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(keys), keys.columns, how)

    leading_key = col(keys.columns[0])
    broadcast_fraction = MAX_BROADCAST_ROWS / 2 / key_count
    cutoff = keys.agg(
        percentile_approx(leading_key, broadcast_fraction, _CUTOFF_ACCURACY)
    ).first()[0]
    is_old = (
        lit(False)
        if cutoff is None
        else leading_key.isNotNull() & (leading_key < cutoff)
    )
    old_keys = broadcast_if_small(*materialize_counted(keys.filter(is_old)))
    old_rows = join_null_safe(rows.filter(is_old), old_keys, keys.columns, how)
    return old_rows.unionByName(
        join_null_safe(rows.filter(~is_old), keys, keys.columns, how)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)

"""Running totals and previous non-null values over ordered groups of any size.

A standard window processes each group in one task, and a single business account can hold a third
of the ledger. Large groups are therefore range-partitioned into slices using sampled boundaries,
as in a distributed sort. The window runs within each slice, and state from earlier slices is
carried in from a summary with one row per slice. Every row is preserved and shuffled once, and the
result does not depend on the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.session import rows_per_task

SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 8
# Limits both broadcasts: at most twice this many boundaries, with two summary rows for each.
MAX_SLICES = 50_000
# A binary search with more steps is too large for Spark to inline as a single expression.
_MAX_INLINED_STEPS = 4


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add running totals and previous non-null values, partitioned by ``keys``.

    Args:
        df: Input data. Read up to four times, so materialize it first if it is expensive.
        order_by: Sort columns within each group, ascending with nulls first. End with an id as a
            tiebreaker: tied rows have no defined order and cannot be split across slices.
        totals: Output columns mapped to expressions to sum up to and including the current row.
        previous: Output columns mapped to expressions whose last non-null value before the
            current row is returned.
        row_count: Approximate number of rows, if known, to avoid an extra count.
    """
    totals, previous = totals or {}, previous or {}
    row_count = df.count() if row_count is None else row_count
    df = df.withColumns({**totals, **previous})
    sliced = _slice_large_groups(df, keys, order_by, row_count)
    if sliced is None:
        return df.withColumns(_running_columns(keys, order_by, totals, previous))

    slice_keys = [*keys, "_slice"]
    slice_carry = _compute_slice_carry(
        sliced.filter("_is_cut"), keys, order_by, totals, previous
    )
    windowed = sliced.withColumns(
        _running_columns(slice_keys, order_by, totals, previous)
    )
    joined = join_null_safe(windowed, broadcast(slice_carry), slice_keys, "left")

    carry = col("_carry")
    combined = {
        name: coalesce(col(name) + carry[name], name, carry[name]) for name in totals
    }
    combined |= {name: coalesce(name, carry[name]) for name in previous}
    return joined.withColumns(combined).drop("_slice", "_is_cut", "_carry")


def slice_count(spark: SparkSession) -> int:
    """Return the target slice count N. Groups above 1/N of a large input are worth splitting."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)


def with_bisect_right(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_size: int
) -> DataFrame:
    """Add the count of elements <= ``value`` in a sorted array of at most ``max_size`` elements.

    Uses binary search with one projection per step to stay within codegen. When planning a join or
    filter on the result, Spark would inline the steps, tripling the expression size with each one.
    Long searches therefore end with an ``explode``, which acts as an optimization barrier.
    """
    df = df.withColumns(
        {output_col: lit(0), "_sought": when(sorted_array.isNotNull(), value)}
    )
    for bit in reversed(range(max_size.bit_length())):
        candidate = col(output_col) + (1 << bit)
        can_advance = get(sorted_array, candidate - 1) <= col("_sought")
        df = df.withColumn(
            output_col, when(can_advance, candidate).otherwise(col(output_col))
        )
    if max_size.bit_length() > _MAX_INLINED_STEPS:
        df = df.withColumn(output_col, explode(array(output_col)))
    return df.drop("_sought")


def _running_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
    totals_until: int = Window.currentRow,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    totals_window = window.rowsBetween(Window.unboundedPreceding, totals_until)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.sum(name).over(totals_window) for name in totals},
        **{
            name: last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        },
    }


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
) -> DataFrame | None:
    """Add ``_slice``, the row's slice index in its group, or return None if no group is split."""
    spark = df.sparkSession
    if row_count <= rows_per_task(spark):
        return None
    num_slices = slice_count(spark)
    sample_size = SAMPLES_PER_SLICE * num_slices

    sort_key = struct(*order_by)
    sample = (
        df.select(*keys, *order_by)
        .sample(min(sample_size / row_count, 1.0), seed=0)
        .limit(2 * sample_size)
    )
    split_points = F.filter(
        sort_array(collect_set(sort_key)),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    boundaries = (
        sample.groupBy(*keys).agg(split_points.alias("_cuts")).filter(size("_cuts") > 0)
    )
    boundaries, large_group_count = materialize_counted(boundaries)
    if large_group_count == 0:
        return None

    sliced = join_null_safe(df, broadcast(boundaries), keys, "left")
    sliced = with_bisect_right(
        sliced, "_slice", col("_cuts"), sort_key, max_size=2 * num_slices
    )
    return sliced.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")


def _compute_slice_carry(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return one row per slice, with the totals and last values of earlier slices in ``_carry``."""
    sort_key = struct(*order_by)
    summary = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in totals],
        *[
            max_by(name, when(isnotnull(name), sort_key)).alias(name)
            for name in previous
        ],
    )
    carry_cols = _running_columns(keys, ["_slice"], totals, previous, totals_until=-1)
    carry = struct(*[column.alias(name) for name, column in carry_cols.items()])
    return summary.select(*keys, "_slice", carry.alias("_carry"))

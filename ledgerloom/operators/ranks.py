"""Exact ranks and medians for groups too large for a single task.

Spark's ``median`` and ``cume_dist`` process each group in one task. This module counts rows per
distinct value, then ranks the values with a distributed running total. Medians alone need no
ranking: a quantile sketch bounds the median, and only values within the bounds go to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    lit,
    median,
    nanvl,
    percentile_approx,
    raise_error,
    when,
)

from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.session import rows_per_task

# A sketch's relative rank error is at most 1 / accuracy. The bounds extend this many times as far.
_MARGIN = 4
_MIN_ACCURACY = 1000


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` (the column name) and ``value`` (cast to double)."""
    double_cols = [col(name).cast("double").alias(name) for name in columns]
    return df.unpivot(list(keep), double_cols, "feature", "value")


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its cumulative count.

    ``up_to`` counts the values less than or equal to it; ``value_count`` is the group's total.
    """
    counts = df.dropna(subset="value").groupBy(*keys, "value").count()
    counts, row_count = materialize_counted(counts)
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    totals = {"up_to": col("count")}
    ranked = with_running_aggregates(
        counts, keys, ["value"], totals=totals, row_count=row_count
    )
    # Every value has a matching group, but an inner join could let Spark broadcast the ranked side.
    return join_null_safe(ranked.drop("count"), group_sizes, keys, "left")


def quantile_of_ranked(numerator: int, denominator: int) -> Column:
    """Aggregate ``rank_values`` output to the discrete ``numerator / denominator`` quantile."""
    reaches_quantile = denominator * col("up_to") >= numerator * col("value_count")
    return F.min(when(reaches_quantile, col("value")))


def median_of_ranked() -> Column:
    """Aggregate ``rank_values`` output to the median, averaging the middle two for even counts."""
    is_past_half = 2 * col("up_to") > col("value_count")
    return (quantile_of_ranked(1, 2) + F.min(when(is_past_half, col("value")))) / 2


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, largest_group: int
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of ``value`` per group, ignoring null values.

    ``largest_group`` is an upper bound on rows per group. A group is processed whole in a single
    task only if it fits the per-task row limit.
    """
    aggregated = aggregate_with_medians(
        df, keys, ["value"], *aggregates, largest_group=largest_group
    )
    return aggregated.withColumn("median", col("medians")[0]).drop("medians")


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
    largest_group: int,
) -> DataFrame:
    """Compute ``aggregates`` and an array of exact ``medians`` of numeric ``columns`` per group.

    In large groups, values are first clipped to a narrow range around the median. This preserves
    the median while leaving few distinct values for a single task to count.
    """
    medians = map(median, columns)
    max_task_rows = rows_per_task(df.sparkSession)
    if columns and largest_group > max_task_rows:
        bounds = array(
            *[_median_bounds(name, max_task_rows / largest_group) for name in columns]
        )
        group_bounds = df.groupBy(*keys).agg(
            count("*").alias("_size"), bounds.alias("_middles")
        )
        large_groups = group_bounds.filter(col("_size") > max_task_rows)
        clipped_cols = {
            f"_moved_{index}": _clip_to_bounds(name, col("_middles")[index])
            for index, name in enumerate(columns)
        }
        df = join_null_safe(df, broadcast(large_groups), keys, "left").withColumns(
            clipped_cols
        )
        medians = map(_median_of_clipped, columns, clipped_cols)
    medians = array(*medians).cast("array<double>")
    return df.groupBy(*keys).agg(*aggregates, medians.alias("medians"))


def _median_bounds(column: str, max_fraction: float) -> Column:
    """Estimate bounds around the median that span at most ``max_fraction`` of the values."""
    accuracy = max(math.ceil(2 * (_MARGIN + 1) / max_fraction), _MIN_ACCURACY)
    percentiles = [0.5 - _MARGIN / accuracy, 0.5 + _MARGIN / accuracy]
    return percentile_approx(_nan_safe_sort_value(column), percentiles, accuracy)


def _clip_to_bounds(column: str, bounds: Column) -> Column:
    sort_value = _nan_safe_sort_value(column)
    low = bounds[0]
    high = bounds[1]
    return (
        when(sort_value < low, low).when(sort_value > high, high).otherwise(col(column))
    )


def _median_of_clipped(column: str, moved: str) -> Column:
    """Compute the exact median of the clipped column, failing if a middle value was clipped."""
    is_below = col(column) < col(moved)
    is_above = col(column) > col(moved)
    max_clipped = greatest(F.sum(when(is_below, 1)), F.sum(when(is_above, 1)))
    error = raise_error(
        f"The median of {column} lies outside the range that was found for it."
    )
    return when(2 * max_clipped >= count(column), error).otherwise(median(moved))


def _nan_safe_sort_value(column: str) -> Column:
    """Replace NaN with infinity, since Spark sorts NaN last but the sketch cannot order it."""
    return nanvl(col(column).cast("double"), lit(math.inf))

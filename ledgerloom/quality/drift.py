"""Measure feature drift between snapshots and the impact of changing feature definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    ln,
    try_divide,
    when,
    zip_with,
)

from ledgerloom.features.table import FEATURES, NUMERIC_FEATURES
from ledgerloom.operators import ranks
from ledgerloom.session import materialize

NUM_BINS = 10
DECIMAL_PLACES = 5
# Keeps the logarithm finite when a bin is empty in either distribution.
MIN_BIN_SHARE = 0.0001

_DISTRIBUTION_KEYS = ["feature_date", "feature"]


def feature_drift(
    snapshots: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the exact median and population stability index (PSI) per date and feature.

    PSI compares each date's distribution with the baseline (the earliest date), binned by baseline
    deciles. As a rule of thumb, below 0.1 is stable, and above 0.25 a model should be retrained.
    """
    values = ranks.stack_columns(snapshots, features, keep=["feature_date"])
    values = values.withColumn("value", F.round("value", DECIMAL_PLACES))
    deciles = array(
        *[ranks.quantile_of_ranked(i, NUM_BINS) for i in range(1, NUM_BINS)]
    )
    summaries = materialize(
        ranks.rank_values(values, _DISTRIBUTION_KEYS)
        .groupBy(*_DISTRIBUTION_KEYS)
        .agg(
            ranks.median_of_ranked().alias("median_value"),
            array_distinct(deciles).alias("cuts"),
        )
    )

    baseline_date = snapshots.agg(F.min("feature_date")).first()[0]
    is_baseline = col("feature_date") == lit(baseline_date)
    # One row per feature, so it is safe to broadcast.
    bin_edges = broadcast(summaries.filter(is_baseline).select("feature", "cuts"))
    binned = _shares_per_bin(values.join(bin_edges, "feature", "left"))

    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("feature")
    )
    psi = _population_stability_index(col("shares"), col("baseline"))
    return (
        binned.withColumn("baseline", baseline)
        .join(summaries, _DISTRIBUTION_KEYS, "left")
        .select(
            *_DISTRIBUTION_KEYS,
            "value_count",
            "median_value",
            psi.alias("stability_index")
        )
    )


def redefinition_impact(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare two tables of the same members, returning change counts and means per feature.

    Flags count as 0 and 1. A model whose inputs change must be retrained before the switch.
    """
    old_value = col("old_value")
    new_value = col("new_value")

    def unpivot_features(df: DataFrame, name: str) -> DataFrame:
        return ranks.stack_columns(df, features, ["member_id"]).withColumnRenamed(
            "value", name
        )

    return (
        unpivot_features(old_df, "old_value")
        .join(unpivot_features(new_df, "new_value"), ["member_id", "feature"])
        .groupBy("feature")
        .agg(
            count("*").alias("member_count"),
            count_if(~old_value.eqNullSafe(new_value)).alias("changed_count"),
            _exact_mean(old_value).alias("old_mean"),
            _exact_mean(new_value).alias("new_mean"),
            F.max(F.abs(new_value - old_value)).alias("largest_change"),
        )
    )


def _exact_mean(value: Column) -> Column:
    """Compute the mean from a decimal sum, as doubles lose small values when large ones cancel."""
    return F.sum(value.cast("decimal(28,6)")).cast("double") / count(value)


def _shares_per_bin(values: DataFrame) -> DataFrame:
    """Bin each value by the number of ``cuts`` below it and return bin shares, null if no data."""
    value = col("value")
    bin_index = sum(
        when(get("cuts", i) < value, 1).otherwise(0) for i in range(NUM_BINS - 1)
    )
    shares = [
        try_divide(count_if(col("bin") == i), count(value)) for i in range(NUM_BINS)
    ]
    return (
        values.withColumn("bin", when(value.isNotNull(), bin_index))
        .groupBy(*_DISTRIBUTION_KEYS)
        .agg(count(value).alias("value_count"), array(*shares).alias("shares"))
    )


def _population_stability_index(shares: Column, baseline: Column) -> Column:
    def compute_term(share: Column, baseline_share: Column) -> Column:
        p = _clip_share(share)
        q = _clip_share(baseline_share)
        return (p - q) * ln(p / q)

    terms = zip_with(shares, baseline, compute_term)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _clip_share(share: Column) -> Column:
    return when(share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(share)

"""Portfolio-level reports: product affinity, branch rollups and feature percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.features.table import NUMERIC_FEATURES
from ledgerloom.functions.rules import is_open_or_dormant_account
from ledgerloom.operators import ranks
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import join_null_safe, look_up
from ledgerloom.session import materialize
from ledgerloom.sources.tables import of_active_members

_DIMENSIONS = ("primary_branch_id", "member_type")
_GRAINS = {"branch_type": _DIMENSIONS, "branch": _DIMENSIONS[:1], "all": ()}
_MEDIANS = {
    "tenure_years": "median_tenure_years",
    "avg_balance_trend": "median_balance_trend",
}


def compute_product_affinity(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute co-occurrence, confidence and lift for account type pairs held by active members.

    Members are first counted by their set of account types, so pairs are generated once per
    distinct set, regardless of the number of members or accounts.
    """
    eligible_accounts = accounts.filter(is_open_or_dormant_account()).dropna(
        subset="account_type_code"
    )
    account_types = sort_array(collect_set("account_type_code")).alias("types")
    member_baskets = of_active_members(
        eligible_accounts.groupBy("member_id").agg(account_types), members
    )
    basket_counts = materialize(member_baskets.groupBy("types").count())

    basket_items = basket_counts.withColumn("held_type", explode("types"))
    holder_counts = basket_items.groupBy("held_type").agg(
        F.sum("count").alias("holders")
    )
    support = col("holders") / basket_counts.agg(F.sum("count")).scalar()
    support_by_type = holder_counts.select(
        col("held_type").alias("other_type"), support.alias("share")
    )
    return (
        basket_items.withColumn(
            "other_type", explode(array_remove("types", col("held_type")))
        )
        .groupBy("held_type", "other_type")
        .agg(F.sum("count").alias("both_count"))
        .join(holder_counts, "held_type")
        .join(support_by_type, "other_type")
        .withColumn("confidence", col("both_count") / col("holders"))
        .withColumn("lift", col("confidence") / col("share"))
        .select("held_type", "other_type", "both_count", "confidence", "lift")
    )


def compute_branch_rollup(features: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up features by branch and member type, by branch, and overall, labelled by ``grain``."""
    member_features = features.join(
        members.select("member_id", *_DIMENSIONS), "member_id"
    )
    member_features, member_count = materialize_counted(member_features)
    exploded = member_features.withColumn(
        "group", explode(array(*map(_grouping_key, _GRAINS)))
    )

    totals = exploded.groupBy("group").agg(
        count("*").alias("member_count"),
        count_if(col("nsf_count_6m") > 0).alias("nsf_member_count"),
        avg(col("has_direct_deposit").cast("int")).alias("direct_deposit_share"),
        avg("product_count").alias("mean_product_count"),
    )
    unpivoted = ranks.stack_columns(exploded, _MEDIANS, keep=["group"])
    medians = (
        ranks.aggregate_with_median(
            unpivoted, ["group", "feature"], largest_group=member_count
        )
        .groupBy("group")
        .agg(
            *[
                _value_for_feature(name, "median").alias(label)
                for name, label in _MEDIANS.items()
            ]
        )
    )
    return (
        join_null_safe(totals, medians, ["group"], "left")
        .select("group.*", "*")
        .drop("group")
    )


def compute_feature_percentiles(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute percentiles per column: the fraction of non-null values at or below each member's."""
    unpivoted = ranks.stack_columns(features, columns, keep=["member_id"])
    percentiles = ranks.rank_values(unpivoted, ["feature"]).select(
        "feature", "value", (col("up_to") / col("value_count")).alias("share")
    )
    return (
        look_up(unpivoted, percentiles, ["feature", "value"])
        .groupBy("member_id")
        .agg(
            *[
                _value_for_feature(name, "share").alias(f"{name}_pct")
                for name in columns
            ]
        )
    )


def _grouping_key(grain: str) -> Column:
    dimension_columns = [
        when(lit(name in _GRAINS[grain]), col(name)).alias(name) for name in _DIMENSIONS
    ]
    return struct(lit(grain).alias("grain"), *dimension_columns)


def _value_for_feature(feature: str, column: str) -> Column:
    """Return an aggregate that selects ``column`` for the given feature from unpivoted rows."""
    return F.max(when(col("feature") == feature, col(column)))

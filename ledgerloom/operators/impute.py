"""Missing-value imputation, with a report of null counts and fill values."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.ranks import aggregate_with_medians

log = logging.getLogger(__name__)

# The relative rank error of an approximate median is at most 1 / accuracy.
APPROXIMATE_MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class FillRules:
    """Per-column imputation rules. Numeric columns are cast to double; NaN counts as missing.

    Attributes:
        medians: Columns to fill with their median. Left null if every value is missing.
        zeros: Columns to fill with 0.
        flags: Columns to fill with false.
        approximate: Whether to approximate medians with a single-pass sketch.
    """

    medians: Sequence[str] = ()
    zeros: Sequence[str] = ()
    flags: Sequence[str] = ()
    approximate: bool = False

    @property
    def columns(self) -> list[str]:
        """All columns to impute."""
        return [*self.medians, *self.zeros, *self.flags]


def fill_report(df: DataFrame, rules: FillRules, by: str | None = None) -> DataFrame:
    """Report each column's null count and imputation action, with one row per ``feature``.

    ``action`` is ``none``, ``median`` (see ``fill_value``), ``zero``, ``false`` or ``left_null``.
    """
    df, row_count = _cast_and_materialize(df, rules)
    report = _build_report(df, row_count, rules, by)
    if row_count or by:
        return report
    features = df.sparkSession.range(1).select(
        explode(lit(rules.columns)).alias("feature")
    )
    return features.join(report, "feature", "left").fillna(
        {"row_count": 0, "null_count": 0, "action": "none"}
    )


def fill_missing(
    df: DataFrame, rules: FillRules, by: str | None = None, count_as: str | None = None
) -> DataFrame:
    """Impute missing values and log the report. Non-missing values are unchanged.

    Args:
        by: Low-cardinality column, such as a snapshot date, to group by when computing medians.
        count_as: Name of an optional output column counting the imputed values in each row.
    """
    df, row_count = _cast_and_materialize(df, rules)
    report = _build_report(df, row_count, rules, by).collect()
    for row in sorted(report, key=lambda row: rules.columns.index(row.feature)):
        _log(row, by)

    columns = df.columns
    df = _with_medians(df, report, rules, by)
    fills = {name: col("_medians")[index] for index, name in enumerate(rules.medians)}
    fills |= {name: lit(0.0) for name in rules.zeros}
    fills |= {name: lit(False) for name in rules.flags}
    if count_as:
        imputed_flags = [
            (isnull(name) & fill.isNotNull()).cast("int")
            for name, fill in fills.items()
        ]
        columns = [*columns, count_as]
        df = df.withColumn(count_as, sum(imputed_flags, lit(0)))
    return df.withColumns({name: coalesce(name, fills[name]) for name in fills}).select(
        columns
    )


def _cast_and_materialize(df: DataFrame, rules: FillRules) -> tuple[DataFrame, int]:
    """Cast numeric columns to double and materialize once for both reporting and imputation."""
    numeric_cols = [*rules.medians, *rules.zeros]
    double_cols = {
        name: nanvl(col(name).cast("double"), lit(None)) for name in numeric_cols
    }
    return materialize_counted(df.withColumns(double_cols))


def _build_report(
    df: DataFrame, row_count: int, rules: FillRules, by: str | None
) -> DataFrame:
    group_cols = [by] if by else []
    non_null_counts = array(*map(count, rules.columns)).alias("known")
    counts = [count("*").alias("row_count"), non_null_counts]
    if rules.approximate:
        medians = [
            percentile_approx(n, 0.5, APPROXIMATE_MEDIAN_ACCURACY)
            for n in rules.medians
        ]
        medians = array(*medians).cast("array<double>")
        group_stats = df.groupBy(*group_cols).agg(*counts, medians.alias("medians"))
    else:
        group_stats = aggregate_with_medians(
            df, group_cols, rules.medians, *counts, largest_group=row_count
        )
    features = posexplode(lit(rules.columns)).alias("_index", "feature")
    exploded = group_stats.filter(col("row_count") > 0).select("*", features)
    null_count = (col("row_count") - get("known", "_index")).alias("null_count")
    median = get("medians", "_index").alias("median")
    feature_stats = exploded.select(
        *group_cols, "feature", "row_count", null_count, median
    )

    action = (
        when(col("null_count") == 0, "none")
        .when(col("feature").isin(*rules.zeros), "zero")
        .when(col("feature").isin(*rules.flags), "false")
        .when(isnull("median"), "left_null")
        .otherwise("median")
    )
    fill_value = when(action == "median", col("median"))
    return feature_stats.withColumns({"action": action, "fill_value": fill_value}).drop(
        "median"
    )


def _with_medians(
    df: DataFrame, report: Sequence[Row], rules: FillRules, by: str | None
) -> DataFrame:
    """Add ``_medians``, an array of the group's fill values for the ``rules.medians`` columns."""
    fills = {(by and row[by], row.feature): row.fill_value for row in report}
    groups = list({group for group, _ in fills}) or [None]

    def get_medians(group: object) -> Column:
        return lit([fills.get((group, name)) for name in rules.medians]).cast(
            "array<double>"
        )

    if len(groups) == 1:
        return df.withColumn("_medians", get_medians(groups[0]))
    structs = [
        struct(lit(group).alias(by), get_medians(group).alias("_medians"))
        for group in groups
    ]
    lookup = df.sparkSession.range(1, numPartitions=1).select(inline(array(*structs)))
    return join_null_safe(df, broadcast(lookup), [by], "left")


def _log(row: Row, by: str | None) -> None:
    label = f"{row.feature} of {row[by]}" if by else row.feature
    if row.action == "left_null":
        log.warning(
            "%s has no known value in %d rows and stays null", label, row.row_count
        )
        return
    fill = f"median {row.fill_value}" if row.action == "median" else row.action
    log.info(
        "%s: %d of %d missing, fill: %s", label, row.null_count, row.row_count, fill
    )

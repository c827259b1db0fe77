"""Feature scaling that puts counts, years and dollar amounts on a common scale."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log1p,
    signum,
    stddev_pop,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class Scaling:
    """Applies a signed log transform to dampen outliers, then standardises each column."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the mean and standard deviation of each log-transformed column in one pass."""
        log_cols = [_signed_log(name) for name in columns]
        stats = [array(*map(agg_func, log_cols)) for agg_func in (avg, _stddev_or_null)]
        means, stddevs = df.agg(*stats).first()
        return cls(
            list(columns),
            [*map(_round_for_determinism, means)],
            [*map(_round_for_determinism, stddevs)],
        )

    def values(self) -> list[Column]:
        """Return the scaled columns. Nulls and constant columns scale to 0."""
        return [
            zeroifnull((_signed_log(name) - mean) / stddev) if stddev else lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def vector(self) -> Column:
        """Return the scaled columns as a ``features`` vector for Spark ML estimators."""
        return array_to_vector(array(*self.values())).alias("features")


def _signed_log(column: str) -> Column:
    value = col(column).cast("double")
    return signum(value) * log1p(F.abs(value))


def _stddev_or_null(value: Column) -> Column:
    """Return the stddev, or null for a constant column, where float error can make it nonzero."""
    return when(F.min(value) < F.max(value), stddev_pop(value))


def _round_for_determinism(measure: float | None) -> float:
    """Round off the trailing digits, which depend on the order in which partitions are summed."""
    return float(f"{measure or 0:.12g}")

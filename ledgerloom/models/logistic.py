"""Logistic regression on scaled features, with a holdout split and lift report for evaluation."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
)

from ledgerloom.models.scaling import Scaling
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.session import materialize

HOLDOUT_MODULUS = 5
DECILES = 10

# Round weights to the solver's reliable precision so that scores are reproducible across runs.
_WEIGHT_DECIMAL_PLACES = 6


def is_holdout() -> Column:
    """Return whether a member is in the holdout set, which is reserved for evaluation."""
    return col("member_id") % HOLDOUT_MODULUS == 0


@dataclass(frozen=True)
class LogisticModel:
    """A binary classifier. Has no weights and predicts ``base_rate`` unless fit on both classes."""

    scaling: Scaling
    training_rows: int
    base_rate: float
    intercept: float | None = None
    weights: list[float] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, scaling: Scaling, label_col: str, l2_penalty: float
    ) -> "LogisticModel":
        """Minimise the mean log loss plus ``l2_penalty`` times the sum of the squared weights.

        ``df`` is read three times, so materialize it first if it is expensive to compute.
        """
        row_count, positives = df.agg(count("*"), count_if(label_col)).first()
        base_rate = positives / max(row_count, 1)
        if positives in (0, row_count):
            return cls(scaling, row_count, base_rate)

        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-8
        )
        examples = df.select(
            scaling.vector(), col(label_col).cast("int").alias("label")
        )
        fitted = estimator.fit(examples)
        terms = [fitted.intercept, *fitted.coefficients.toArray().tolist()]
        intercept, *weights = (round(term, _WEIGHT_DECIMAL_PLACES) for term in terms)
        return cls(scaling, row_count, base_rate, intercept, weights)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the model's feature columns."""
        if self.weights is None:
            return lit(self.base_rate)
        terms = zip(self.scaling.values(), self.weights, strict=True)
        log_odds = sum((value * weight for value, weight in terms), lit(self.intercept))
        return 1 / (1 + exp(-log_odds))

    def terms(self) -> dict[str, float | None]:
        """Return the weights by feature name, along with the ``intercept``."""
        weights = self.weights or [None] * len(self.scaling.columns)
        return dict(
            zip(self.scaling.columns, weights, strict=True), intercept=self.intercept
        )


def lift_by_decile(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Report ``positives`` and lift for each score decile, with the highest scores in decile 1.

    ``lift`` is the decile's positive rate divided by the overall rate. ``captured_share`` is the
    cumulative share of all positives up to and including that decile.
    """
    ranking = scored.select(
        "member_id", score_col, label_col, (-col(score_col)).alias("descending")
    )
    ranking = materialize(ranking.withColumn("model", lit(score_col)))
    member_count, positives = ranking.agg(count("*"), count_if(label_col)).first()
    ranked = with_running_aggregates(
        ranking,
        ["model"],
        ["descending", "member_id"],
        totals={"place": lit(1)},
        row_count=member_count,
    )
    decile = call_function("div", DECILES * (col("place") - 1), lit(member_count)) + 1
    cumulative_positives = F.sum("positives").over(
        Window.partitionBy("model").orderBy("decile")
    )
    positive_rate = col("positives") / col("member_count")
    return (
        ranked.groupBy("model", decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("member_count"),
            count_if(label_col).alias("positives"),
            avg(score_col).alias("mean_score"),
        )
        .withColumn("lift", try_divide(positive_rate * member_count, lit(positives)))
        .withColumn("captured_share", try_divide(cumulative_positives, lit(positives)))
        .drop("model")
    )

"""Churn prediction from the seven member features."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from ledgerloom.features.table import FEATURES
from ledgerloom.models.logistic import LogisticModel, is_holdout
from ledgerloom.models.saved import SavedModel
from ledgerloom.models.scaling import Scaling
from ledgerloom.operators.keyed import force_shuffle_join
from ledgerloom.quality.checks import Validation, validate
from ledgerloom.session import materialize
from ledgerloom.store.feature_store import FeatureStore

log = logging.getLogger(__name__)

REG_PARAM = 0.005

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class ScoringResult:
    """Outcome of scoring a snapshot: either a rejection reason or the validation result."""

    feature_date: str
    refusal: str | None = None
    validation: Validation | None = None


def with_churn_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``churned`` and the ``member_set`` split (``train``, ``holdout`` or ``unlabelled``)."""
    is_unlabelled = isnull("churned")
    member_set = (
        when(is_unlabelled, UNLABELLED).when(is_holdout(), HOLDOUT).otherwise(TRAIN)
    )
    churn_labels = force_shuffle_join(labels.select("member_id", "churned"))
    labelled = features.join(churn_labels, "member_id", "left")
    return materialize(labelled.withColumn("member_set", member_set))


def fit_churn_model(labelled: DataFrame) -> LogisticModel:
    """Fit the churn model on the ``train`` split only."""
    training = labelled.filter(col("member_set") == TRAIN)
    return LogisticModel.fit(
        training, Scaling.fit(training, FEATURES), "churned", REG_PARAM
    )


def with_churn_score(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``churn_score``, the probability of churning within 90 days."""
    return features.withColumn("churn_score", model.probability())


def publish_scored(
    features: DataFrame, saved_model: SavedModel, store: FeatureStore
) -> Validation:
    """Score, publish and validate one date's features, which must match the model's definition."""
    [snapshot] = store.publish(
        with_churn_score(features, saved_model.model), saved_model.definition
    )
    return validate(store.read(snapshot.feature_date))


def score_snapshots(
    store: FeatureStore,
    saved_model: SavedModel,
    versions: Iterable[str | date],
    target_store: FeatureStore | None = None,
) -> list[ScoringResult]:
    """Republish stored snapshots with churn scores, writing to ``target_store`` if given.

    A snapshot whose feature definition does not match the model's is rejected, since its scores
    would be wrong yet pass validation. Nothing is written for it; other dates are still scored.
    """
    results = []
    for feature_date in [store.stored_date(version) for version in versions]:
        if reason := saved_model.objection_to(store.definition(feature_date)):
            log.error("Not scoring the snapshot of %s: %s", feature_date, reason)
            results.append(ScoringResult(feature_date, refusal=reason))
        else:
            validation = publish_scored(
                store.read(feature_date), saved_model, target_store or store
            )
            results.append(ScoringResult(feature_date, validation=validation))
    return results


def weights_report(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return one row per term. Features share a scale, and positive weights raise churn risk."""
    terms = [
        struct(lit(term).alias("term"), lit(weight).cast("double").alias("weight"))
        for term, weight in model.terms().items()
    ]
    training_rows = lit(model.training_rows).cast("long").alias("training_rows")
    return spark.range(1).select(inline(array(*terms)), training_rows)

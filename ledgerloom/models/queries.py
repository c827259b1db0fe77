"""Queries that train and apply the models on a directory of source tables.

If ``model_dir`` is not set, artifacts are saved to a new workspace in the shared directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.features.queries import member_features_corrected
from ledgerloom.features.table import CORRECTED
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.models import churn, next_product, nsf_risk, unusual
from ledgerloom.models.logistic import lift_by_decile
from ledgerloom.models.saved import SavedModel, save_model
from ledgerloom.models.segments import SegmentModel
from ledgerloom.session import new_workspace
from ledgerloom.sources.tables import read_activity, read_sources, read_table
from ledgerloom.store.feature_store import FeatureStore


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    model_dir: str = "",
) -> DataFrame:
    """Return the churn score for every active member.

    The model is saved in ``model_dir/model``, and the scored snapshot in ``model_dir/features``.
    """
    model_dir = model_dir or new_workspace(spark, "churn")
    labelled = _build_labelled_features(spark, data_dir, as_of)
    saved_model = SavedModel(churn.fit_churn_model(labelled), CORRECTED.definition())
    save_model(spark, saved_model, f"{model_dir}/model")
    store = FeatureStore(spark, f"{model_dir}/features")
    churn.publish_scored(labelled.drop("churned", "member_set"), saved_model, store)
    scored = churn.with_churn_score(labelled, saved_model.model)
    return scored.select("member_id", "member_set", "churned", "churn_score")


def churn_weights(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the churn model's signed weight for each feature."""
    model = churn.fit_churn_model(_build_labelled_features(spark, data_dir, as_of))
    return churn.weights_report(spark, model)


def churn_model_lift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return churner counts and lift by score decile on the holdout set."""
    labelled = _build_labelled_features(spark, data_dir, as_of)
    holdout = labelled.filter(col("member_set") == churn.HOLDOUT)
    scored = churn.with_churn_score(holdout, churn.fit_churn_model(labelled))
    lift = lift_by_decile(scored, "churn_score", "churned")
    return lift.withColumnRenamed("positives", "churner_count")


def nsf_risk_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active member's 30-day insufficient-funds risk, with backtest results."""
    return nsf_risk.nsf_risk_scores(read_activity(spark, data_dir), as_of)


def member_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    model_dir: str = "",
) -> DataFrame:
    """Assign each active member a behavioural segment and save the model in ``model_dir``."""
    features = member_features_corrected(spark, data_dir, as_of)
    saved_model = SavedModel(SegmentModel.fit(features), CORRECTED.definition())
    save_model(spark, saved_model, model_dir or new_workspace(spark, "segments"))
    return saved_model.model.assign(features)


def next_product_suggestions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the account type that each active member is most likely to open next."""
    account_pulls = read_table(spark, data_dir, "account_pulls")
    sources = read_sources(spark, data_dir)
    return next_product.suggest_products(account_pulls, sources, as_of)


def next_product_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count correct next-product predictions on the holdout set, by account type."""
    account_pulls = read_table(spark, data_dir, "account_pulls")
    sources = read_sources(spark, data_dir)
    return next_product.backtest_suggestions(
        next_product.build_training_data(account_pulls, sources, as_of)
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with an anomaly score relative to the member's usual activity."""
    return unusual.score_transactions(read_activity(spark, data_dir))


def _build_labelled_features(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    features = member_features_corrected(spark, data_dir, as_of)
    return churn.with_churn_labels(
        features, read_table(spark, data_dir, "churn_labels")
    )

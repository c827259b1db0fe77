"""Predict each member's risk of an insufficient-funds (NSF) event in the next 30 days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when

from ledgerloom.features.activity import compute_login_frequency
from ledgerloom.features.runs import MEMBER_RUN_KEYS, Measure, Runs, RunAggregator
from ledgerloom.functions import rules
from ledgerloom.functions.clock import LONG_LOOKBACK_DAYS, LookbackPeriod, instant
from ledgerloom.models.logistic import LogisticModel, is_holdout
from ledgerloom.models.scaling import Scaling
from ledgerloom.session import materialize
from ledgerloom.sources.tables import Sources, active_member_ids

HORIZON_DAYS = 30
REG_PARAM = 0.002


def nsf_risk_scores(sources: Sources, as_of: datetime) -> DataFrame:
    """Return each active member's current ``risk_score`` and backtest results.

    The model is trained on features from 30 days before ``as_of``, labelled by whether an NSF event
    followed (``had_nsf``). ``backtest_score`` is the prediction at that cutoff. Members flagged
    ``is_holdout`` are excluded from training, so their backtest measures out-of-sample performance.
    """
    training_cutoff = as_of - timedelta(days=HORIZON_DAYS)
    features = build_risk_features(
        sources, Runs.at(training_cutoff, as_of, exclude_future=True)
    )
    feature_cols = [name for name in features.columns if name not in MEMBER_RUN_KEYS]
    labels = _build_nsf_labels(sources.transactions, after=training_cutoff, until=as_of)
    labelled = materialize(
        features.join(labels, "member_id", "left").fillna(False, "had_nsf")
    )

    training = labelled.filter(
        (col("as_of") == instant(training_cutoff)) & ~is_holdout()
    )
    model = LogisticModel.fit(
        training, Scaling.fit(training, feature_cols), "had_nsf", REG_PARAM
    )
    return (
        labelled.withColumn("score", model.probability())
        .groupBy("member_id", is_holdout().alias("is_holdout"), "had_nsf")
        .agg(
            min_by("score", "as_of").alias("backtest_score"),
            max_by("score", "as_of").alias("risk_score"),
        )
    )


def build_risk_features(sources: Sources, runs: Runs) -> DataFrame:
    """Build features for each run and active member over a 180-day lookback window."""
    ledger = sources.transactions.filter(rules.is_unreversed())
    ledger_features = RunAggregator(
        runs, "transaction_date", _ledger_measures()
    ).per_run(ledger, "member_id")
    return (
        runs.assign(active_member_ids(sources.members))
        .join(ledger_features, MEMBER_RUN_KEYS, "left")
        .join(compute_login_frequency(sources.logins, runs), MEMBER_RUN_KEYS, "left")
        .fillna(0)
    )


def _ledger_measures() -> dict[str, Measure]:
    long_lookback = LookbackPeriod(LONG_LOOKBACK_DAYS)
    short_lookback = LookbackPeriod(HORIZON_DAYS)
    is_nsf = rules.is_nsf_event()
    balance = col("running_balance")
    amount = col("amount")
    return {
        "entries": Measure(lit(1), long_lookback),
        "events": Measure.count(is_nsf, long_lookback),
        "overdrawn_entries": Measure.count(balance < 0, long_lookback),
        "recent_events": Measure.count(is_nsf, short_lookback),
        "recent_overdrawn_entries": Measure.count(balance < 0, short_lookback),
        "recent_lowest_balance": Measure(balance, short_lookback, F.min),
        "recent_inflow": Measure(when(amount > 0, amount), short_lookback),
        "recent_outflow": Measure(when(amount < 0, -amount), short_lookback),
    }


def _build_nsf_labels(
    transactions: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    event_time = col("transaction_date")
    in_label_window = (event_time > instant(after)) & (event_time <= instant(until))
    events = transactions.filter(in_label_window & rules.is_nsf_event())
    return events.select("member_id", lit(True).alias("had_nsf")).distinct()

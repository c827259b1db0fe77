"""The features that count a member's events: deposits, insufficient funds, swipes and logins.

All of them follow from counters that can be added and subtracted, which is what lets the batch,
incremental and streaming jobs share one definition.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullifzero, when, zeroifnull

from ledgerloom.features.runs import MEMBER_RUN_KEYS, Measure, Runs, RunAggregator
from ledgerloom.functions import rules
from ledgerloom.functions.clock import (
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    LookbackPeriod,
    lookback,
)

SWIPE_PERIOD_DAYS = 30
LOGIN_LOOKBACK = LookbackPeriod(90)

TRANSACTION_FLAGS = ("is_direct_deposit", "is_nsf", "is_debit_swipe")
# Maps each counter to the flag and lookback period of the transactions it counts.
COUNTERS = {
    "recent_swipes": ("is_debit_swipe", LookbackPeriod(SWIPE_PERIOD_DAYS)),
    "prior_swipes": (
        "is_debit_swipe",
        LookbackPeriod(2 * SWIPE_PERIOD_DAYS, until_days=SWIPE_PERIOD_DAYS),
    ),
    "deposits": ("is_direct_deposit", lookback(LOOKBACK_DAYS)),
    "nsf_events": ("is_nsf", lookback(LONG_LOOKBACK_DAYS)),
}
# Maps each ledger feature to the counters it is derived from.
LEDGER_FEATURES = {
    "debit_swipe_delta": ("recent_swipes", "prior_swipes"),
    "has_direct_deposit": ("deposits",),
    "nsf_count_6m": ("nsf_events",),
}


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """Flag every ledger row as direct deposit, insufficient-funds event or debit swipe."""
    return transactions.select(
        "transaction_id",
        rules.holds(rules.is_direct_deposit()).alias("is_direct_deposit"),
        rules.holds(rules.is_nsf()).alias("is_nsf"),
        rules.holds(rules.is_nsf(whole_word=True)).alias("is_nsf_whole_word"),
        rules.holds(rules.is_debit_swipe()).alias("is_debit_swipe"),
    )


def add_transaction_flags(
    transactions: DataFrame, nsf_whole_word: bool = False
) -> DataFrame:
    """Add the ``TRANSACTION_FLAGS`` columns, so counters no longer need the description."""
    return transactions.withColumns(
        {
            "is_direct_deposit": rules.is_direct_deposit(),
            "is_nsf": rules.is_nsf(nsf_whole_word),
            "is_debit_swipe": rules.is_debit_swipe(),
        }
    )


def build_counter_conditions(as_of: datetime) -> dict[str, Column]:
    """Return a predicate per counter, matching the flagged transactions it counts at ``as_of``."""
    return {
        counter: period.holds(col("transaction_date"), as_of) & col(flag)
        for counter, (flag, period) in COUNTERS.items()
    }


def build_counter_features(*feature_names: str) -> list[Column]:
    """Build the named feature columns. Each is null, not 0 or false, if no events match."""
    recent = zeroifnull("recent_swipes")
    prior = zeroifnull("prior_swipes")
    features = {
        "has_direct_deposit": when(col("deposits") > 0, True),
        "login_freq_90d": nullifzero("logins"),
        "nsf_count_6m": nullifzero("nsf_events"),
        "debit_swipe_delta": when(recent + prior > 0, recent - prior),
    }
    return [features[name].alias(name) for name in feature_names]


def compute_ledger_features(
    events: DataFrame,
    runs: Runs,
    feature_names: Sequence[str] = tuple(LEDGER_FEATURES),
    lookbacks: bool = True,
) -> DataFrame:
    """Compute the named features per run and member from flagged transactions in one aggregation.

    Pass ``lookbacks=False`` for extracts, whose lookback was already applied at extraction time.
    """
    measures = {}
    for name in feature_names:
        for counter in LEDGER_FEATURES[name]:
            flag, period = COUNTERS[counter]
            apply_period = lookbacks or not period.from_midnight
            measures[counter] = Measure.count(
                col(flag), period if apply_period else None
            )
    counts = RunAggregator(runs, "transaction_date", measures).per_run(
        events, "member_id"
    )
    return counts.select(*MEMBER_RUN_KEYS, *build_counter_features(*feature_names))


def compute_login_frequency(logins: DataFrame, runs: Runs) -> DataFrame:
    """Compute ``login_freq_90d`` per run and member. Logins are not deduplicated."""
    measures = {"login_freq_90d": Measure(lit(1), LOGIN_LOOKBACK)}
    return RunAggregator(runs, "login_date", measures).per_run(logins, "member_id")

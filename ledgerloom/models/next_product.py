"""Recommend the next account type to offer each member.

Each additional account a member opened is a training example: their holdings the day before,
labelled with the type they opened. If an earlier nightly extract is archived, the example also
includes that date's features. A one-vs-rest model per type predicts whether it is opened next.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    get,
    lit,
    months_between,
    struct,
    to_date,
    when,
)

from ledgerloom.features.history import with_extract_as_of
from ledgerloom.features.runs import Runs
from ledgerloom.features.table import (
    CORRECTED,
    FEATURES,
    FeatureInputs,
    build_features,
    features_from_sources,
)
from ledgerloom.functions.clock import format_iso_date, utc_date
from ledgerloom.functions.rules import holds, is_open_or_dormant_account, is_real_member
from ledgerloom.models.logistic import LogisticModel, is_holdout
from ledgerloom.models.scaling import Scaling
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import look_up
from ledgerloom.operators.running import with_bisect_right
from ledgerloom.session import run_concurrently, materialize
from ledgerloom.sources.tables import Sources, distinct_dates, of_real_members

REG_PARAM = 0.001
# Rarer types, including mistyped codes, are never offered. This caps the number of models at 100.
MIN_SHARE_OF_OPENINGS = 0.01

_ACCOUNT_TYPE_COLUMN = "account_type_code"


@dataclass(frozen=True)
class TrainingData:
    """Eligible account ``types``, most frequent first, and past ``openings`` with their features."""

    types: list[str]
    openings: DataFrame


@dataclass(frozen=True)
class NextProductModel:
    """One classifier per account type, predicting whether a member opens that type next."""

    by_type: dict[str, LogisticModel]

    @classmethod
    def fit(cls, training_data: TrainingData) -> "NextProductModel":
        """Fit one model per account type on the output of ``build_training_data``."""
        feature_cols = [
            *FEATURES,
            "age_years",
            *_holding_columns(training_data.types).values(),
        ]
        scaling = Scaling.fit(training_data.openings, feature_cols)

        def fit_for_type(code: str) -> LogisticModel:
            labelled = training_data.openings.withColumn(
                "is_chosen", col(_ACCOUNT_TYPE_COLUMN) == code
            )
            return LogisticModel.fit(labelled, scaling, "is_chosen", REG_PARAM)

        tasks = [partial(fit_for_type, code) for code in training_data.types]
        models = run_concurrently(training_data.openings.sparkSession, tasks)
        return cls(dict(zip(training_data.types, models, strict=True)))

    def best_offer(self) -> Column:
        """Return a struct of the top-scoring type, its ``probability`` and ``already_held``.

        The result is null if there was no training data.
        """
        offer_schema = f"struct<probability: double, {_ACCOUNT_TYPE_COLUMN}: string, already_held: boolean>"
        offers = [
            struct(self.by_type[code].probability(), lit(code), col(holding_col)).cast(
                offer_schema
            )
            for code, holding_col in _holding_columns(list(self.by_type)).items()
        ]
        return array_max(array(*offers).cast(f"array<{offer_schema}>"))

    def most_opened(self) -> str | None:
        """Return the most frequently opened type, used as the popularity baseline."""
        return max(
            self.by_type, key=lambda code: self.by_type[code].base_rate, default=None
        )


def suggest_products(
    account_pulls: DataFrame, sources: Sources, as_of: datetime
) -> DataFrame:
    """Predict each active member's next account type, which may be one they already hold."""
    tasks = [
        lambda: build_training_data(account_pulls, sources, as_of),
        lambda: features_from_sources(sources, as_of, CORRECTED),
    ]
    training_data, features = run_concurrently(sources.members.sparkSession, tasks)
    scoring_features = features.withColumn("day", date_add(lit(utc_date(as_of)), 1))
    offers = _with_member_profile(
        scoring_features, sources, training_data.types
    ).withColumn("offer", NextProductModel.fit(training_data).best_offer())
    return offers.select(
        "member_id",
        f"offer.{_ACCOUNT_TYPE_COLUMN}",
        "offer.probability",
        "offer.already_held",
    )


def backtest_suggestions(
    training_data: TrainingData, is_test_row: Column | None = None
) -> DataFrame:
    """Count held-out openings and correct predictions for each account type.

    ``baseline_hits`` counts the hits from always suggesting the most frequently opened type.
    """
    is_test_row = is_holdout() if is_test_row is None else is_test_row
    actual = col(_ACCOUNT_TYPE_COLUMN)
    model = NextProductModel.fit(
        replace(training_data, openings=training_data.openings.filter(~is_test_row))
    )
    return (
        training_data.openings.filter(is_test_row)
        .withColumn("offer", model.best_offer())
        .groupBy(actual)
        .agg(
            count("*").alias("openings"),
            count_if(actual == col(f"offer.{_ACCOUNT_TYPE_COLUMN}")).alias("hits"),
            count_if(actual == model.most_opened()).alias("baseline_hits"),
        )
    )


def build_training_data(
    account_pulls: DataFrame, sources: Sources, as_of: datetime
) -> TrainingData:
    """Build examples from real members' openings after their first open date, up to ``as_of``."""
    day = col("day")
    accounts = sources.accounts.select(
        "member_id", _ACCOUNT_TYPE_COLUMN, col("open_date").alias("day")
    )
    first_open_dates = accounts.groupBy("member_id").agg(F.min(day).alias("first_day"))
    additional_accounts = look_up(
        accounts.dropna(), first_open_dates, ["member_id"]
    ).filter((day > col("first_day")) & (day <= utc_date(as_of)))
    openings, opening_count = materialize_counted(
        of_real_members(additional_accounts, sources.members)
    )
    is_common = col("count") >= MIN_SHARE_OF_OPENINGS * opening_count
    common_types = (
        openings.groupBy(_ACCOUNT_TYPE_COLUMN)
        .count()
        .filter(is_common)
        .orderBy(desc("count"), _ACCOUNT_TYPE_COLUMN)
    )
    account_types = [code for code, _ in common_types.collect()]

    extract_dates = distinct_dates(account_pulls, "pulled_at")
    date_array = lit(extract_dates).cast("array<date>")
    dated_openings = with_bisect_right(
        openings, "nights_before", date_array, day - 1, len(extract_dates)
    ).withColumn(
        "feature_date", format_iso_date(get(date_array, col("nights_before") - 1))
    )
    features = _build_features_for_dates(extract_dates, account_pulls, sources)
    examples = look_up(dated_openings, features, ["member_id", "feature_date"])
    return TrainingData(
        account_types,
        materialize(_with_member_profile(examples, sources, account_types)),
    )


def _build_features_for_dates(
    dates: Sequence[date], account_pulls: DataFrame, sources: Sources
) -> DataFrame:
    inputs = replace(
        FeatureInputs.from_sources(sources, CORRECTED),
        members=sources.members.filter(is_real_member()),
        accounts=with_extract_as_of(account_pulls),
        ids_repeat=True,
    )
    return build_features(inputs, Runs.on_past_nights(dates), CORRECTED)


def _with_member_profile(
    df: DataFrame, sources: Sources, account_types: Sequence[str]
) -> DataFrame:
    """Add the member's age, tenure and account holdings as of the start of each row's ``day``.

    An account type counts as held from its earliest open date to its latest close date.
    """
    day = col("day")
    holding_cols = _holding_columns(account_types)
    min_date, max_date = (to_date(lit(str(bound))) for bound in (date.min, date.max))
    held_from = coalesce("open_date", min_date)
    held_until = when(is_open_or_dormant_account(), max_date).otherwise(
        col("close_date")
    )
    holding_periods = [
        struct(
            F.min(when(col(_ACCOUNT_TYPE_COLUMN) == code, held_from)).alias("since"),
            F.max(when(col(_ACCOUNT_TYPE_COLUMN) == code, held_until)).alias("until"),
        ).alias(name)
        for code, name in holding_cols.items()
    ]
    holdings = sources.accounts.groupBy("member_id").agg(
        count("*").alias("accounts"), *holding_periods
    )
    profiles = sources.members.select(
        "member_id", "date_of_birth", "membership_open_date"
    )
    feature_exprs = {
        "age_years": months_between(day, "date_of_birth") / 12,
        "tenure_years": months_between(day, "membership_open_date") / 12,
    }
    for name in holding_cols.values():
        feature_exprs[name] = holds(
            (col(name)["since"] < day) & (col(name)["until"] >= day)
        )
    profiles = profiles.join(holdings, "member_id", "left")
    return look_up(df, profiles, ["member_id"]).withColumns(feature_exprs)


def _holding_columns(account_types: Sequence[str]) -> dict[str, str]:
    return {code: f"holds_{index}" for index, code in enumerate(account_types)}

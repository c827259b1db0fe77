"""The member feature table: seven features per active member, imputed and timestamped."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.features import holdings
from ledgerloom.features.activity import (
    TRANSACTION_FLAGS,
    add_transaction_flags,
    compute_ledger_features,
    compute_login_frequency,
)
from ledgerloom.features.runs import MEMBER_RUN_KEYS, Runs
from ledgerloom.functions.clock import (
    LOOKBACK_DAYS,
    format_iso_date,
    format_iso_timestamp,
    lookback,
)
from ledgerloom.functions.coerce import coerce_timestamp_columns, coerce_money
from ledgerloom.functions.rules import (
    in_lookback,
    is_active_member,
    is_open_or_dormant_account,
    is_unreversed,
)
from ledgerloom.operators.counting import CountedRows
from ledgerloom.operators.impute import FillRules, fill_missing
from ledgerloom.operators.keyed import look_up, force_shuffle_join, union_all
from ledgerloom.session import configure
from ledgerloom.sources.extracts import Extracts
from ledgerloom.sources.tables import Sources, non_test_member_ids

log = logging.getLogger(__name__)

# The feature columns, in output order.
FEATURES = (
    "tenure_years",
    "product_count",
    "has_direct_deposit",
    "login_freq_90d",
    "avg_balance_trend",
    "nsf_count_6m",
    "debit_swipe_delta",
)
FLAG_FEATURES = ("has_direct_deposit",)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in FLAG_FEATURES)
COUNT_FEATURES = (
    "product_count",
    "login_freq_90d",
    "nsf_count_6m",
    "debit_swipe_delta",
)


@dataclass(frozen=True)
class FeatureOptions:
    """Options that affect feature values. The defaults preserve existing models' inputs.

    Attributes:
        nsf_whole_word: Match NSF (insufficient funds) as a whole word, so "traNSFer" is excluded.
        absent_counts_as_zero: Impute 0 instead of the median count for members with no events.
        approximate_medians: Impute with approximate medians from a single-pass sketch.
    """

    nsf_whole_word: bool = False
    absent_counts_as_zero: bool = False
    approximate_medians: bool = False

    def definition(self, has_logins: bool = True) -> dict[str, bool]:
        """Return the settings that must match between a snapshot and its model's training data."""
        return asdict(self) | {"has_logins": has_logins}

    def fill_rules(self, has_logins: bool = True) -> FillRules:
        """Return the imputation rules. Without a logins table, login counts are unknown, not 0."""
        zero_columns = COUNT_FEATURES if self.absent_counts_as_zero else ()
        zero_columns = [
            name for name in zero_columns if has_logins or name != "login_freq_90d"
        ]
        median_columns = [name for name in NUMERIC_FEATURES if name not in zero_columns]
        return FillRules(
            median_columns, zero_columns, FLAG_FEATURES, self.approximate_medians
        )


CLASSIC = FeatureOptions()
CORRECTED = FeatureOptions(nsf_whole_word=True, absent_counts_as_zero=True)


@dataclass(frozen=True)
class FeatureInputs:
    """Input DataFrames for feature computation.

    Attributes:
        members: Each row yields one output row per run. Null and duplicate IDs are kept for
            validation.
        accounts: Eligible accounts. As with members, an optional ``as_of`` column selects the run.
        transactions: Unreversed ledger rows used to derive opening balances.
        events: Unreversed, flagged ledger rows used for event counts.
        logins: Login events, or None if there is no logins table.
        source_members: Set if the ledger rows come directly from the source and still need
            filtering to non-test members and each run's lookback periods. None for extracts.
        ids_repeat: Whether members or accounts may have any number of duplicate or null IDs.
    """

    members: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    events: DataFrame
    logins: DataFrame | None
    source_members: DataFrame | None = None
    ids_repeat: bool = False

    @classmethod
    def from_sources(
        cls, sources: Sources, options: FeatureOptions = CLASSIC
    ) -> "FeatureInputs":
        """Select active members, open or dormant accounts and unreversed transactions."""
        ledger = sources.transactions.filter(is_unreversed())
        return cls(
            members=sources.members.filter(is_active_member()),
            accounts=sources.accounts
            and sources.accounts.filter(is_open_or_dormant_account()),
            transactions=ledger,
            events=add_transaction_flags(ledger, options.nsf_whole_word),
            logins=sources.logins,
            source_members=sources.members,
        )


def features_from_sources(
    sources: Sources, runs: Runs | datetime, options: FeatureOptions = CLASSIC
) -> DataFrame:
    """Build the feature table from the source tables for one timestamp or several runs."""
    runs = runs if isinstance(runs, Runs) else Runs.at(runs)
    return build_features(FeatureInputs.from_sources(sources, options), runs, options)


def features_from_extracts(
    members: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    transactions_6m: DataFrame | None = None,
    *,
    as_of: datetime,
    logins: DataFrame | None = None,
    options: FeatureOptions = CLASSIC,
    nested: bool = False,
) -> DataFrame:
    """Build the feature table from extracts, which are not re-filtered and may be string-typed.

    Without ``transactions_6m``, insufficient-funds events are counted in ``transactions``.

    Args:
        nested: Whether ``transactions`` is exactly the 90-day lookback subset of
            ``transactions_6m``. If so, all events are counted in one pass over the six-month
            extract, and each table is scanned once.
    """
    transactions = _cast_transactions(transactions)
    runs = Runs.at(as_of)
    if nested and transactions_6m is not None:
        extracts = Extracts(
            members, accounts, transactions, _cast_transactions(transactions_6m)
        )
        return build_features(
            build_nightly_inputs(extracts, as_of, logins, options), runs, options
        )
    events = add_transaction_flags(transactions, options.nsf_whole_word)
    events = events.select("member_id", "transaction_date", *TRANSACTION_FLAGS)
    if transactions_6m is None:
        log.warning(
            "No six-month transactions were supplied: nsf_count_6m covers only 90 days"
        )
    else:
        events_6m = add_transaction_flags(
            _cast_transactions(transactions_6m), options.nsf_whole_word
        )
        events = union_all(
            [events.drop("is_nsf"), events_6m.select("member_id", "is_nsf")]
        )
    inputs = FeatureInputs(members, accounts, transactions, events, logins)
    return build_features(inputs, runs, options)


def build_nightly_inputs(
    extracts: Extracts,
    as_of: datetime,
    logins: DataFrame | None,
    options: FeatureOptions,
) -> FeatureInputs:
    """Build inputs that let all events be counted in one pass.

    Expects typed extracts whose 90-day transactions are a subset of the 180-day transactions.
    """
    events = add_transaction_flags(extracts.transactions_180d, options.nsf_whole_word)
    is_recent_deposit = in_lookback(as_of, LOOKBACK_DAYS) & col("is_direct_deposit")
    events = events.withColumn("is_direct_deposit", is_recent_deposit)
    members, accounts, transactions, _ = extracts
    return FeatureInputs(members, accounts, transactions, events, logins)


def build_features(
    inputs: FeatureInputs, runs: Runs, options: FeatureOptions
) -> DataFrame:
    """Compute the features once, impute missing values per feature date, and log row counts."""
    period = None if inputs.source_members is None else lookback(LOOKBACK_DAYS)
    transactions_in_range = inputs.transactions.filter(
        runs.can_see(col("transaction_date"), period)
    )
    members, accounts, transactions = map(
        CountedRows, (inputs.members, inputs.accounts, transactions_in_range)
    )
    instrumented_inputs = replace(
        inputs,
        members=members.rows,
        accounts=accounts.rows,
        transactions=transactions.rows,
    )
    raw_features = CountedRows(unfilled_features(instrumented_inputs, runs))
    fill_rules = options.fill_rules(has_logins=inputs.logins is not None)
    features = fill_missing(raw_features.rows, fill_rules, by="feature_date")
    log.info(
        "Built %d rows of %d features from %d members, %d accounts and %d transactions%s",
        raw_features.count(),
        len(FEATURES),
        members.count(),
        accounts.count(),
        transactions.count(),
        "" if period is None else " (source rows, before the check of their member)",
    )
    return features


def unfilled_features(inputs: FeatureInputs, runs: Runs) -> DataFrame:
    """Compute the timestamped features without imputation.

    Each table is aggregated to one row per member and run before it is joined to the members, so
    high-volume members do not skew the joins. No table is collected to the driver.
    """
    configure(inputs.members.sparkSession)
    members = runs.assign(
        coerce_timestamp_columns(inputs.members, "membership_open_date")
    )
    id_columns = [name for name in ("row_id", "member_id") if name in members.columns]
    tenure = holdings.tenure_years(col("as_of"))
    features = members.select("as_of", *id_columns, tenure.alias("tenure_years"))

    opening_balances, ledger_features = _aggregate_ledger(inputs, runs)
    accounts = coerce_money(inputs.accounts, "current_balance")
    balances = holdings.with_opening_balances(
        accounts, force_shuffle_join(opening_balances), runs
    )
    feature_groups = [
        holdings.compute_account_features(balances, runs),
        ledger_features,
    ]
    if inputs.logins is None:
        log.warning("No logins were supplied: login_freq_90d is null for every member")
        features = features.withColumn("login_freq_90d", lit(None).cast("long"))
    else:
        feature_groups.append(
            compute_login_frequency(
                coerce_timestamp_columns(inputs.logins, "login_date"), runs
            )
        )

    for feature_group in feature_groups:
        features = look_up(
            features,
            force_shuffle_join(feature_group),
            MEMBER_RUN_KEYS,
            inputs.ids_repeat,
        )
    audit_columns = [
        format_iso_date("as_of").alias("feature_date"),
        format_iso_timestamp("as_of").alias("pulled_at"),
    ]
    return features.select(*id_columns, *FEATURES, *audit_columns)


def _aggregate_ledger(inputs: FeatureInputs, runs: Runs) -> tuple[DataFrame, DataFrame]:
    """Return opening balances per run and account, and ledger features per run and member."""
    if inputs.source_members is None:
        opening_balances = holdings.opening_balances_from_extract(
            inputs.transactions, runs
        )
        return opening_balances, compute_ledger_features(
            inputs.events, runs, lookbacks=False
        )
    opening_balances = holdings.opening_balances_from_ledger(
        inputs.transactions, inputs.source_members, runs
    )
    # Opening balances are joined to the same distinct IDs, so Spark reuses the scan and shuffle.
    member_ids = force_shuffle_join(
        non_test_member_ids(inputs.source_members).distinct()
    )
    return opening_balances, compute_ledger_features(inputs.events, runs).join(
        member_ids, "member_id"
    )


def _cast_transactions(transactions: DataFrame) -> DataFrame:
    configure(transactions.sparkSession)
    typed_transactions = coerce_timestamp_columns(transactions, "transaction_date")
    return coerce_money(typed_transactions, "amount", "running_balance")

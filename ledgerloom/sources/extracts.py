"""Source table extracts for the nightly run. All are lazily evaluated and write nothing."""

from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.clock import (
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    instant,
    format_iso_timestamp,
)
from ledgerloom.functions.rules import (
    in_lookback,
    is_active_member,
    is_open_or_dormant_account,
    is_unreversed,
)
from ledgerloom.schemas import ACCOUNT_COLUMNS, MEMBER_COLUMNS, TRANSACTION_COLUMNS
from ledgerloom.session import configure
from ledgerloom.sources.tables import Sources, of_real_members


class Extracts(NamedTuple):
    """The four extracts of one run."""

    members: DataFrame
    accounts: DataFrame
    transactions_90d: DataFrame
    transactions_180d: DataFrame


def take_extracts(sources: Sources, as_of: datetime) -> Extracts:
    """Build all four extracts as of the same timestamp."""
    return Extracts(
        member_extract(sources.members, as_of),
        account_extract(sources.accounts, sources.members, as_of),
        transaction_extract(sources.transactions, sources.members, as_of),
        transaction_extract(
            sources.transactions, sources.members, as_of, LONG_LOOKBACK_DAYS
        ),
    )


def member_extract(members: DataFrame, as_of: datetime) -> DataFrame:
    """Return active members with all profile columns."""
    return select_with_pulled_at(
        members.filter(is_active_member()), MEMBER_COLUMNS, as_of
    )


def account_extract(
    accounts: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Return open and dormant accounts of non-test members, regardless of membership status."""
    eligible_accounts = of_real_members(
        accounts.filter(is_open_or_dormant_account()), members
    )
    return select_with_pulled_at(eligible_accounts, ACCOUNT_COLUMNS, as_of)


def transaction_extract(
    transactions: DataFrame,
    members: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    member_filter: Callable[[DataFrame, DataFrame], DataFrame] = of_real_members,
) -> DataFrame:
    """Return unreversed transactions of non-test members within the lookback window.

    The window starts at midnight ``days`` days before ``as_of`` and has no upper bound.
    """
    recent_df = transactions.filter(in_lookback(as_of, days) & is_unreversed())
    return select_with_pulled_at(
        member_filter(recent_df, members), TRANSACTION_COLUMNS, as_of
    )


def select_with_pulled_at(
    df: DataFrame, columns: Iterable[str], as_of: datetime
) -> DataFrame:
    """Select the extract's columns and add the run timestamp as ``pulled_at``."""
    configure(df.sparkSession)
    return df.select(*columns, format_iso_timestamp(instant(as_of)).alias("pulled_at"))

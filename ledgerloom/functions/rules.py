"""What counts as an active member, an open account, a direct deposit, and so on.

Each rule is a predicate on the columns of one source table. Codes are compared exactly. A rule
is null where a value that it needs is null, so as a filter it drops that row.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.functions.clock import lookback

_WORD_START = r"(?<![\p{L}\p{N}_])"
# Regular expressions that match direct deposit and insufficient funds (NSF) descriptions.
# Each must start with a literal letter, optionally preceded by ``_WORD_START``.
DIRECT_DEPOSIT_TERMS = (r"PAYROLL", r"DIRECT\s+DEP", r"DIR\s*DEP", r"ACH\s+CREDIT")
NSF_TERMS = (r"NSF", r"NON.SUFFICIENT", r"INSUFFICIENT\s+FUNDS", r"OVERDRAFT\s+FEE")
WHOLE_WORD_NSF_TERMS = (_WORD_START + r"NSF(?![\p{L}\p{N}_])", *NSF_TERMS[1:])

# The banking system's codes for channels, account types and member-initiated transactions.
CHANNELS = ("ATM", "ACH", "WEB", "TEL", "BR", "POS", "WIRE")
ACCOUNT_TYPES = ("SHR", "CHK", "SAV", "CD", "IRA")
MEMBER_INITIATED_TYPES = ("DEP", "WD", "TRF", "PMT")


def is_real_member() -> Column:
    """Match members explicitly flagged as non-test, regardless of status."""
    return ~col("is_test_account")


def is_active_member() -> Column:
    """Match active, non-test members: the population for which features are computed."""
    return (col("membership_status") == "A") & is_real_member()


def is_closed_member() -> Column:
    """Match members whose membership is closed."""
    return col("membership_status") == "C"


def is_open_or_dormant_account() -> Column:
    """Match open or dormant accounts."""
    return col("account_status").isin("O", "D")


def is_unreversed() -> Column:
    """Match transactions explicitly flagged as not reversed, including reversal entries."""
    return ~col("is_reversed")


def in_lookback(as_of: datetime, days: int) -> Column:
    """Match transactions since midnight ``days`` days before ``as_of``, even if future-dated."""
    return lookback(days).holds(col("transaction_date"), as_of)


def description_matches(terms: Sequence[str]) -> Column:
    """Match transactions whose description contains any of the regex terms, ignoring case.

    ``\\s`` matches any Unicode whitespace, and ``.`` any character except a line feed.
    """
    return col("description").rlike("(?iUd)" + "|".join(terms))


def is_direct_deposit() -> Column:
    """Match credits that arrived by ACH or have a direct deposit description."""
    is_ach = col("channel_code") == "ACH"
    return (col("amount") > 0) & (
        is_ach | _matches_with_first_letter_filter(DIRECT_DEPOSIT_TERMS)
    )


def is_nsf(whole_word: bool = False) -> Column:
    """Transactions: described as insufficient funds or an overdraft fee, whatever the amount.

    Without ``whole_word``, the letters NSF also match inside a word, notably in "transfer".
    """
    # Every term contains an F, so this prefilter skips the expensive regex for most rows.
    has_f = col("description").contains("F") | col("description").contains("f")
    return has_f & _matches_with_first_letter_filter(
        WHOLE_WORD_NSF_TERMS if whole_word else NSF_TERMS
    )


def is_nsf_event() -> Column:
    """Match unreversed insufficient-funds transactions, using whole-word matching for NSF."""
    return is_unreversed() & is_nsf(whole_word=True)


def is_debit_swipe() -> Column:
    """Match point-of-sale card debits."""
    return (col("amount") < 0) & (col("channel_code") == "POS")


def is_web_debit() -> Column:
    """Match online banking debits."""
    return (col("amount") < 0) & (col("channel_code") == "WEB")


def is_internal_transfer() -> Column:
    """Match either leg of an unreversed internal transfer."""
    return col("is_internal_transfer") & is_unreversed()


def is_member_initiated() -> Column:
    """Match unreversed, member-initiated transactions, as opposed to fees or dividends."""
    return is_unreversed() & col("transaction_type_code").isin(*MEMBER_INITIATED_TYPES)


def holds(predicate: Column) -> Column:
    """Evaluate the predicate, treating null as false."""
    return coalesce(predicate, lit(False))


def _matches_with_first_letter_filter(terms: Sequence[str]) -> Column:
    """Apply ``description_matches`` with a first-letter lookahead to skip non-matches early."""
    first_letters = "".join(
        sorted({term.removeprefix(_WORD_START)[0] for term in terms})
    )
    return description_matches([f"(?=[{first_letters}])(?:{'|'.join(terms)})"])

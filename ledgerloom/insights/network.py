"""Graph analysis of members linked by shared contact details or transfers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from ledgerloom.functions import rules
from ledgerloom.functions.money import total
from ledgerloom.operators import graphs
from ledgerloom.operators.keyed import look_up, union_all
from ledgerloom.session import materialize
from ledgerloom.sources.tables import of_real_members, non_test_member_ids


def build_households(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each non-test member's household, with its size, product count and total balance.

    A household is a connected component of members linked by a shared email address, phone number
    or street address. Its ID is the minimum ``member_id`` in the component.
    """
    components = graphs.connected_components(
        _build_shared_contact_edges(members.filter(rules.is_real_member()))
    )
    member_households = (
        non_test_member_ids(members)
        .join(components.toDF("member_id", "least_id"), "member_id", "left")
        .select("member_id", coalesce("least_id", "member_id").alias("household_id"))
    )
    product_balances = (
        accounts.filter(rules.is_open_or_dormant_account())
        .groupBy("member_id", "account_type_code")
        .agg(F.sum("current_balance").alias("balance"))
        .join(member_households, "member_id")
    )
    household_totals = (
        union_all([member_households, product_balances.drop("member_id")])
        .groupBy("household_id")
        .agg(
            count("member_id").alias("household_size"),
            count_distinct("account_type_code").alias("household_product_count"),
            total("balance").alias("household_balance"),
        )
    )
    return look_up(member_households, household_totals, ["household_id"])


def _build_shared_contact_edges(members: DataFrame) -> DataFrame:
    """Link members to the minimum member ID per contact key, forming a star to avoid all pairs."""
    street = regexp_replace(_trim_and_lowercase("address_line1"), " +", " ")
    contact_keys = array(
        _contact_key("email", _trim_and_lowercase("email_address")),
        _contact_key("phone", regexp_replace("phone_number", "[^0-9]", "")),
        _contact_key("address", street, col("zip_code")),
    )
    contacts = members.select(
        "member_id", explode(contact_keys).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("member_id").alias("neighbour"), count("*").alias("sharers"))
        .filter(col("sharers") > 1)
    )
    edges = look_up(contacts, shared_contacts, ["contact"])
    return edges.select(col("member_id").alias("node"), "neighbour")


def _trim_and_lowercase(column: str) -> Column:
    return translate(trim(column), ascii_uppercase, ascii_lowercase)


def _contact_key(contact_type: str, *parts: Column) -> Column:
    """Build a join key for matching members, or return null if any part is null or empty."""
    key = array(lit(contact_type), *parts)
    return when(~array_contains(key, ""), key)


def compute_hops_to_closed(
    members: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each non-test member's transfer graph degree and hops to the nearest closed member."""
    edges = materialize(_build_transfer_edges(members, accounts, transactions))
    closed_nodes = non_test_member_ids(members.filter(rules.is_closed_member())).toDF(
        "node"
    )
    nearest_closed = graphs.find_nearest_sources(edges, closed_nodes).toDF(
        "member_id", "hops", "nearest_closed_id"
    )
    degrees = edges.groupBy("node").count().toDF("member_id", "neighbour_count")
    return (
        non_test_member_ids(members)
        .join(degrees, "member_id", "left")
        .join(nearest_closed, "member_id", "left")
        .fillna(0, "neighbour_count")
    )


def _build_transfer_edges(
    members: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build bidirectional edges between non-test members with a transfer in either direction."""
    owners = of_real_members(accounts.select("account_id", "member_id"), members)
    outgoing_transfers = transactions.filter(
        rules.is_internal_transfer() & (col("amount") < 0)
    )
    edges = (
        outgoing_transfers.select("account_id", "related_account_id")
        .distinct()
        .join(owners.toDF("account_id", "node"), "account_id")
        .join(owners.toDF("related_account_id", "neighbour"), "related_account_id")
        .filter(col("node") != col("neighbour"))
    )
    return graphs.symmetrize_edges(edges).distinct()

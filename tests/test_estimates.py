"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest

from ledgerloom.features.queries import member_features_approx_median
from ledgerloom.features.table import NUMERIC_FEATURES
from ledgerloom.insights.queries import approx_amount_quantiles
from ledgerloom.insights.spending import QUANTILES
from ledgerloom.quality.queries import source_column_profile
from ledgerloom.sql_text import expand_sql, load_sql
from tests.support.compare import collect_dicts, run_sql
from tests.support.tables import link_tables


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def tables(request, tmp_path) -> str:
    table_names = ["members", "accounts", "txns", "logins"]
    return link_tables(request.getfixturevalue(request.param), table_names, tmp_path)


def test_imputed_values_approximate_the_median(spark, tables):
    features_df = member_features_approx_median(spark, tables)
    imputed_by_member = {row["member_id"]: row for row in collect_dicts(features_df)}
    raw_rows = run_sql(load_sql("unfilled_tonight"), tables)
    assert len(imputed_by_member) == len(raw_rows)
    for feature in NUMERIC_FEATURES:
        pairs = [
            (row[feature], imputed_by_member[row["member_id"]][feature])
            for row in raw_rows
        ]
        observed = [before for before, _ in pairs if before is not None]
        assert [
            after for before, after in pairs if before is not None
        ] == pytest.approx(observed)
        fill_values = {after for before, after in pairs if before is None}
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            assert sum(value < fill_value for value in observed) <= 0.501 * len(
                observed
            )
            assert sum(value > fill_value for value in observed) <= 0.501 * len(
                observed
            )


def test_amount_quantiles_are_within_rank_error(spark, tables):
    amounts_by_group = defaultdict(list)
    query = (
        "SELECT channel_code, transaction_type_code, amount FROM ${transactions_180d}"
    )
    for *group_key, amount in map(dict.values, run_sql(expand_sql(query), tables)):
        if amount is not None:
            amounts_by_group[tuple(group_key)].append(abs(amount))

    for row in collect_dicts(approx_amount_quantiles(spark, tables)):
        abs_amounts = amounts_by_group.pop(
            (row["channel_code"], row["transaction_type_code"])
        )
        assert (row["txn_count"], row["max_size"]) == (
            len(abs_amounts),
            max(abs_amounts),
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in abs_amounts
            assert sum(x <= row[name] for x in abs_amounts) >= (quantile - 0.001) * len(
                abs_amounts
            )
            assert sum(x < row[name] for x in abs_amounts) <= (quantile + 0.001) * len(
                abs_amounts
            )
    assert not amounts_by_group


def test_column_profile_matches_exact_counts_within_tolerance(spark, tables):
    profile = collect_dicts(source_column_profile(spark, tables))
    assert (
        len({(row["source_table"], row["column_name"]) for row in profile})
        == 27 + 25 + 20 + 2
    )
    for table, column, *counts, approx_distinct in map(dict.values, profile):
        [exact_row] = run_sql(
            f"SELECT count(*), count(*) - count({column}), "
            f"count(*) FILTER (trim({column}::TEXT, ' ') = ''), "
            f"count(DISTINCT {column}) FROM {table}",
            tables,
        )
        *exact_counts, distinct = exact_row.values()
        assert counts == exact_counts
        assert approx_distinct == (
            pytest.approx(distinct, rel=0.05, abs=2) if distinct else 0
        )

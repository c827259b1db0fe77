"""Tests for the command-line interface."""

import inspect

import pytest

from ledgerloom import Destination, cli
from ledgerloom.ledger.feed import StoredLedger
from ledgerloom.sql_text import load_sql
from tests.support.compare import assert_matches_sql


def test_nightly_pipeline_end_to_end(spark, example_dir, tmp_path, caplog, capsys):
    source_arg = f"--source={example_dir}"
    dest_arg = f"--destination={tmp_path}"
    as_of_arg = "--as-of=2024-01-30T21:00-05:00"
    store = Destination.at(spark, str(tmp_path)).features

    assert cli.run(spark, ["nightly", source_arg, dest_arg, as_of_arg]) == 0
    assert_matches_sql(store.read(), load_sql("nightly_features"), example_dir)
    assert cli.run(spark, ["validate", dest_arg]) == 1

    cli.run(
        spark, ["resume", dest_arg, as_of_arg, "--corrected", f"--logins={example_dir}"]
    )
    assert_matches_sql(store.read(), load_sql("member_features_corrected"), example_dir)

    cli.run(
        spark,
        ["backfill", source_arg, dest_arg, "--first=2024-01-29", "--last=2024-01-30"],
    )
    assert store.dates() == ["2024-01-29", "2024-01-30", "2024-01-31"]

    cli.run(
        spark, ["query", "churn_scores", source_arg, f"--model-dir={tmp_path}/churn"]
    )
    score_command = ["score", dest_arg, f"--model={tmp_path}/churn/model"]
    assert cli.run(spark, [*score_command, "--date", "20240130", "latest"]) == 1
    assert (
        "snapshot of 2024-01-30: absent_counts_as_zero is False but was True"
        in caplog.text
    )
    assert "has_logins is False but was True in training" in caplog.text
    assert "churn_score" not in store.read("2024-01-30").columns
    assert "churn_score" in store.read().columns
    assert cli.run(spark, score_command) == 0

    capsys.readouterr()
    cli.run(spark, ["obsolete", dest_arg])
    assert capsys.readouterr().out.splitlines() == store.obsolete()
    assert len(store.obsolete()) == 2


def test_merge_matches_reference_sql(spark, odd_dir, tmp_path):
    cli.run(spark, ["merge", f"--source={odd_dir}", f"--destination={tmp_path}"])
    merged_df = StoredLedger(spark, str(tmp_path)).transactions.read()
    assert_matches_sql(merged_df, load_sql("merged_ledger"), odd_dir)


def test_query_prints_or_writes_results(spark, example_dir, tmp_path, capsys):
    command = ["query", "tenure_years", f"--source={example_dir}"]
    cli.run(spark, command)
    assert "0.9966" in capsys.readouterr().out
    cli.run(spark, [*command, f"--output={tmp_path}/tenure"])
    assert spark.read.parquet(f"{tmp_path}/tenure").count() == 5


def test_query_rejects_unsupported_option(spark, example_dir):
    with pytest.raises(SystemExit, match="takes no state_dir"):
        cli.run(
            spark,
            ["query", "tenure_years", f"--source={example_dir}", "--state-dir=unused"],
        )


def test_queries_require_only_session_and_data_dir():
    for query in cli.discover_queries().values():
        inspect.signature(query).bind("session", "folder")
        assert query.__doc__

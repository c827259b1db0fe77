"""Run the member feature jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.features.table import CLASSIC, CORRECTED
from ledgerloom.functions.clock import LOOKBACK_DAYS, as_utc
from ledgerloom.ledger.feed import StoredLedger
from ledgerloom.models.churn import score_snapshots
from ledgerloom.models.logistic import LogisticModel
from ledgerloom.models.saved import load_model
from ledgerloom.plans.backfill import backfill_nights
from ledgerloom.plans.nightly import Destination, resume_from_raw, run_nightly
from ledgerloom.quality.checks import validate
from ledgerloom.scratch import Scratch
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.sources.pulls import PULLS, pull_and_save
from ledgerloom.sources.tables import read_sources, read_table
from ledgerloom.store.dated import LATEST

QUERY_PACKAGES = (
    "sources features quality plans ledger insights streaming models".split()
)

# The query arguments that can be given on the command line, to the queries that take them.
_QUERY_OPTIONS = ("as_of", "archive_dir", "state_dir", "model_dir")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if ``validate`` fails or ``score`` refuses a date."""
    command = _build_parser().parse_args(arguments).command
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    return run(build_session(f"ledgerloom {command}"), arguments)


def run(spark: SparkSession, arguments: Sequence[str] | None) -> int:
    """Like ``main``, in a session that is already running."""
    options = _build_parser().parse_args(arguments)
    return options.action(spark, options) or 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query that takes a session and a folder of source tables, by name."""
    modules = [
        import_module(f"ledgerloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract, archive, build the features, publish and validate."""
    as_of = options.as_of or datetime.now(timezone.utc)
    with Scratch(spark, "pulls") as scratch:
        if options.source:
            sources = read_sources(spark, options.source, with_logins=False)
        else:
            sources = Database(spark, scratch=scratch).sources(as_of)
        run_nightly(
            replace(sources, logins=_logins(spark, options)),
            Destination.at(spark, options.destination),
            as_of,
            options=options.features,
            require_valid=options.require_valid,
        )


def _pull(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pull one extract alone from the database, and save its raw snapshot."""
    as_of = options.as_of or datetime.now(timezone.utc)
    archive = Destination.at(spark, options.destination).raw
    with Scratch(spark, "pulls") as scratch:
        pull_and_save(
            Database(spark, scratch=scratch),
            options.table,
            archive,
            as_of,
            options.days,
        )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish a night from its saved raw snapshots."""
    resume_from_raw(
        Destination.at(spark, options.destination),
        options.as_of,
        _logins(spark, options),
        options=options.features,
        require_valid=options.require_valid,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a range of past nights."""
    sources = read_sources(spark, options.source, with_logins=False)
    sources = replace(sources, logins=_logins(spark, options))
    store = Destination.at(spark, options.destination).features
    backfill_nights(sources, store, options.first, options.last, options.features)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks on a published snapshot."""
    snapshot = Destination.at(spark, options.destination).features.read(options.date)
    return 0 if validate(snapshot).passed else 1


def _score(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish snapshots again with the scores of a saved churn model, if they suit it."""
    store = Destination.at(spark, options.destination).features
    outcomes = score_snapshots(
        store, load_model(spark, LogisticModel, options.model), options.date
    )
    return 1 if any(outcome.refusal for outcome in outcomes) else 0


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the change feed into a stored ledger, which is first copied if there is none."""
    ledger = StoredLedger(spark, options.destination)
    ledger.load(read_table(spark, options.source, "txns"))
    ledger.merge(read_table(spark, options.source, "txn_feed"))


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that failed or were replaced, which a retention job may remove."""
    nightly = Destination.at(spark, options.destination)
    ledger = StoredLedger(spark, options.destination)
    for table in (
        nightly.raw,
        nightly.features,
        ledger.transactions,
        ledger.quarantine,
    ):
        for folder in table.obsolete():
            print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any query over a folder of source tables, and show or write its result."""
    query = discover_queries()[options.name]
    given = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' and no '.join(sorted(unknown))}.")
    result = query(spark, options.source, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _logins(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return read_table(spark, options.logins, "logins") if options.logins else None


def _instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        return added

    actions = (
        _nightly,
        _pull,
        _resume,
        _backfill,
        _validate,
        _score,
        _merge,
        _obsolete,
        _query,
    )
    nightly, pull, resume, backfill, check, score, merge, obsolete, query = map(
        command, actions
    )

    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    nightly.add_argument(
        "--source", help="folder of source tables (default: the database)"
    )
    for each in (backfill, merge, query):
        each.add_argument("--source", required=True, help="folder of source tables")
    for each in (nightly, pull, resume, backfill, check, score, merge, obsolete):
        each.add_argument(
            "--destination", required=True, help="folder that the jobs write to"
        )
    for each in (nightly, pull, resume, query):
        each.add_argument(
            "--as-of", type=_instant, required=each is resume, help="run instant"
        )
    for each in (nightly, resume, backfill):
        each.add_argument("--logins", help="folder that holds logins.parquet")
        each.add_argument(
            "--corrected",
            dest="features",
            action="store_const",
            const=CORRECTED,
            default=CLASSIC,
            help="count absent events as 0, and transfers as no insufficient-funds events",
        )
    for each in (nightly, resume):
        each.add_argument(
            "--require-valid", action="store_true", help="publish only if valid"
        )
    pull.add_argument("table", choices=PULLS)
    pull.add_argument(
        "--days", type=int, default=LOOKBACK_DAYS, help="lookback of transactions"
    )
    check.add_argument("--date", default=LATEST, help="snapshot (default: latest)")
    score.add_argument(
        "--date", nargs="+", default=[LATEST], help="snapshots (default: latest)"
    )
    for night in ("--first", "--last"):
        backfill.add_argument(
            night, type=date.fromisoformat, required=True, help="a night's date"
        )
    score.add_argument("--model", required=True, help="folder of the saved model")
    query.add_argument(
        "--output", help="new Parquet folder for the result (default: show it)"
    )
    query.add_argument("--archive-dir", help="where an extract saves its raw snapshot")
    query.add_argument(
        "--state-dir", help="where a stream keeps its tables and resumes from"
    )
    query.add_argument("--model-dir", help="where a model is saved")
    return parser

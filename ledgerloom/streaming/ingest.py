"""Streaming ingestion of the ledger's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from ledgerloom.ledger.feed import (
    ACCEPTED,
    get_accepted_changes,
    get_rejected_changes,
    parse_changes,
)
from ledgerloom.session import run_concurrently, materialize
from ledgerloom.sources.tables import distinct_dates
from ledgerloom.store.landing import LandingTable
from ledgerloom.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingest each change once, by pull date: parsed in ``landed``, or as text in ``quarantine``.

    Redelivered changes are deduplicated against their pull date's partition, so there is no
    streaming state that would grow with the feed or need to be evicted.
    """

    def __init__(self, feed: DataFrame, root: str):
        super().__init__(feed, root)
        changes = parse_changes(feed)
        self.landed = self._by_pull_date("landed", get_accepted_changes(changes))
        self.quarantine = self._by_pull_date(
            "quarantine", get_rejected_changes(changes)
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = materialize(parse_changes(batch))
        dates = distinct_dates(changes, "pulled_at")
        writes = [
            lambda: self.landed.append_new(get_accepted_changes(changes), dates),
            lambda: self.quarantine.append_new(get_rejected_changes(changes), dates),
        ]
        run_concurrently(self._spark, writes)

    def read(self) -> DataFrame:
        """Return both accepted and rejected changes, parsed, with their ``outcome``."""
        accepted = self.landed.read().withColumn("outcome", lit(ACCEPTED))
        return accepted.unionByName(
            parse_changes(self.quarantine.read()).drop("original")
        )

    def _by_pull_date(self, name: str, template_df: DataFrame) -> LandingTable:
        root = f"{self._root}/{name}"
        day = to_date("pulled_at")
        return LandingTable(
            self._spark, root, ["change_id"], template_df.schema, "pull_date", day
        )

"""Base class for streaming jobs, providing checkpointing and two trigger modes."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import configure
from ledgerloom.store.files import FileSystem


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables under ``root``.

    A job restarted with the same ``root`` resumes from its checkpoint. Spark then replays the
    unfinished batch, so ``store_batch`` must be idempotent.

    Args:
        settings: Values the stored state depends on. The job cannot resume with different ones.
    """

    def __init__(self, stream: DataFrame, root: str, **settings: str):
        self._spark = stream.sparkSession
        self._stream = stream
        self._root = root
        configure(self._spark)
        fs = FileSystem(self._spark, root)
        path = f"{root}/settings.json"
        settings = {"job": type(self).__name__, **settings}
        if (saved_settings := fs.read_json(path)) is None:
            fs.write_json(path, settings)
        elif saved_settings != settings:
            raise ValueError(
                f"The state in {root} is that of {saved_settings}, not of {settings}."
            )

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, every: timedelta) -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._start(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = self._stream.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self._root}/checkpoint"
        )

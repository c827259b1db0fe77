"""Row counts collected as observed metrics, avoiding an extra pass over the data."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from ledgerloom.session import materialize


class CountedRows:
    """Observes a DataFrame's row count. Run one action on ``rows``, then call ``count()``."""

    def __init__(self, rows: DataFrame, condition: Column | None = None):
        self._source = rows
        self._where = lit(True) if condition is None else condition
        self._observation = Observation()
        self.rows = rows.observe(self._observation, count_if(self._where).alias("rows"))

    def count(self) -> int:
        """Return the number of rows matching ``condition``. Blocks until the action finishes."""
        try:
            return self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # Spark drops an observation when it prunes a branch that cannot affect the result.
            return self._source.filter(self._where).count()


def materialize_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same job.

    Task retries can only inflate the count, so it is safe as an upper bound and for zero checks.
    """
    counted = CountedRows(rows, condition)
    return materialize(counted.rows), counted.count()

"""Tests for the Arrow batch size limit."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from ledgerloom.llm.batches import BATCH_BYTES, configure_arrow_batch_size

TEXT_BYTES = 1 << 20


@pytest.mark.parametrize("own_limit", [None, 2 * TEXT_BYTES])
def test_limits_batch_size_without_truncating_long_texts(spark, set_option, own_limit):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    if own_limit:
        set_option("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    configure_arrow_batch_size(spark)
    texts_df = spark.range(30, numPartitions=1).select(repeat(lit("a"), TEXT_BYTES))
    sizes = [
        size
        for (size,) in texts_df.toDF("text")
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    ]
    assert sum(sizes) == 30 * TEXT_BYTES
    assert max(sizes) <= (own_limit or BATCH_BYTES) + TEXT_BYTES

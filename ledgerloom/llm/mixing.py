"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. To fill the
remainder, each document gets an inclusion probability proportional to its priority, and is ranked
by its random odds divided by its inclusion odds. The sample is a prefix of that ranking. Its size
is fixed in words, so a source misses its target by at most half a document.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.batches import configure_arrow_batch_size, slice_batches_by_bytes
from ledgerloom.llm.rows import join_decisions_to_rows, row_key, text_or_empty
from ledgerloom.llm.words import split_words
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize

# Clamp probabilities this far from 0 and 1 so that all odds are finite.
_PROBABILITY_EPSILON = 1e-15
_RANDOM_BITS = 52


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources in code point order (nulls last)."""
    weight_index = pmod(col("source_rank") - 1, len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), weight_index)


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default_weight))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source, row_key`` for each row.

    Sizes are word counts of the full text; null and empty texts have size 0. A null source is
    treated like any other source. Duplicate rows and rows without an id are all counted. Sampling
    is deterministic given the rows and the ``seed``. Other columns are ignored, and empty input
    returns an empty result.

    Args:
        documents: Rows with ``doc_id``, ``text`` and ``source``.
        weight: A source's weight, from ``source``, ``source_size`` and ``source_rank`` (1-based).
        budget: The size of the mix, as a fraction of the total word count.
        max_copies: Caps each target at this multiple of its source; the excess is redistributed.
        priority: A document's relative probability of a copy beyond the guaranteed ones. Defaults
            to the logarithm of its size, so very short documents are least likely to be repeated.
    """
    configure_arrow_batch_size(documents.sparkSession)
    explicit_priority = lit(None) if priority is None else greatest(priority, lit(0))
    texts = documents.select(
        row_key("source"),
        "source",
        explicit_priority.cast("double").alias("priority"),
        text_or_empty(),
    )
    word_counts = texts.mapInArrow(
        _count_words, texts.drop("text").schema.add("size", "long")
    )
    with Scratch(documents.sparkSession, "mixing") as scratch:
        word_counts = scratch.table(
            word_counts.withColumn("priority", coalesce("priority", log1p("size")))
        )
        sources = word_counts.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            # Sum as decimal so the result does not depend on row order.
            F.sum((col("size") * col("priority")).cast("decimal(28,9)")).alias("mass"),
        )
        targets = _with_targets(scratch.table(sources), weight, budget, max_copies)
        rows = join_null_safe(
            word_counts, scratch.lookup_table(targets), ["source"], "inner"
        )
        plan = _with_copies(rows, seed).select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "source",
            "row_key",
        )
        return materialize(plan)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``documents``, with all columns, as many times as ``plan_mix`` specifies."""
    copies = (
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled = join_decisions_to_rows(documents, row_key("source"), copies)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches):
        sizes = np.diff(split_words(batch["text"]).bounds)
        yield batch.drop_columns("text").append_column("size", pa.array(sizes))


def _with_targets(
    sources: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling the budget: weight times a common level, capped per source.

    Sources saturate in order of limit divided by weight. Treating any prefix of that order as
    saturated gives a lower bound on the level, and the correct prefix gives the maximum.
    """
    num_sources = sources.count()
    keyed_sources = sources.withColumns({"all": lit(0), "is_null": isnull("source")})
    ranked = with_running_aggregates(
        keyed_sources,
        ["all"],
        ["is_null", "source"],
        totals={"source_rank": lit(1)},
        row_count=num_sources,
    )
    weighted = ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    total_words, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    weight = col("weight")
    limit = col("source_size") * max_copies
    running_totals = with_running_aggregates(
        weighted.filter(weight > 0).withColumn("full_at", limit / weight),
        ["all"],
        ["full_at", "source_rank"],
        totals={"limits": limit, "weights": weight},
        row_count=num_sources,
    )
    remaining_words = budget * total_words - (col("limits") - limit)
    remaining_weight = greatest(total_weight - col("weights"), lit(0.0)) + weight
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return weighted.select(
        *sources.columns, least(limit, level * weight).alias("target")
    )


def _with_copies(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` without sorting an entire source in a single task.

    Ranks are split into range buckets. The random log-odds have a density of at most 1/4, so no
    bucket holds more than one partition's share of its source.
    """
    base_copies = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - base_copies * col("source_size")
    probability = zeroifnull(try_divide(remainder * col("priority"), col("mass")))
    probability = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "row_key"), 64 - _RANDOM_BITS)
    rank = _log_odds((random_bits + 0.5) / 2.0**_RANDOM_BITS) - _log_odds(probability)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = struct("source", floor(col("rank") * num_partitions / 4).alias("number"))
    ranked = rows.withColumn("rank", rank).withColumn("band", bucket)

    def sum_preceding_words(window) -> Column:
        return zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_sizes = ranked.groupBy("band").agg(F.sum("size").alias("size"))
    bucket_offset = sum_preceding_words(
        Window.partitionBy("band.source").orderBy("band.number")
    )
    rows_with_offsets = ranked.join(
        bucket_sizes.select("band", bucket_offset.alias("earlier")), "band"
    )
    word_offset = col("earlier") + sum_preceding_words(
        Window.partitionBy("band").orderBy("rank", "row_key")
    )
    is_sampled = word_offset + col("size") / 2 < remainder
    return rows_with_offsets.withColumn("copies", base_copies + is_sampled.cast("long"))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))

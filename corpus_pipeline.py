"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``, including extra columns. Null text is treated as
empty, text is never truncated, ids and sources may be missing, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.minhash import find_near_duplicates
from ledgerloom.llm.mixing import apply_mix, cycling_weights, plan_mix
from ledgerloom.llm.rows import select_kept_rows
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.scratch import Scratch
from ledgerloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labels in ``sf_dir``. Does not deduplicate."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return select_kept_rows(docs, find_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one lowest-id row per cluster."""
    return select_kept_rows(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Duplicated rows keep their id."""
    return apply_mix(docs, plan_mix(docs, cycling_weights(*queries.SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into segments packed into 1,024-token sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet on shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-stages") as staging:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            scratch = (
                staging
                if stage_number < len(STAGES)
                else Scratch(spark, "packed-corpus")
            )
            docs = scratch.table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

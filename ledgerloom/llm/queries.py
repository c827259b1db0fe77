"""Queries that run the corpus operators on a directory of tables with production settings.

Each query takes ``(spark, data_dir)``. The directory contains ``<name>.parquet`` for these tables:

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``labels``: ``doc_id, toxic`` (0 or 1), for a subset of the documents
- ``pages``: ``page_id, url, html``
- ``embeddings``: ``vec_id, embedding``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from ledgerloom.llm.embedding_dedup import find_similar_vectors
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.minhash import find_near_duplicates
from ledgerloom.llm.mixing import cycling_weights, plan_mix
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.passages import remove_repeated_passages
from ledgerloom.llm.pii import replace_personal_data
from ledgerloom.llm.toxicity import ToxicityModel, score_documents, train_toxicity_model
from ledgerloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from ledgerloom.llm.warc import read_archives, resolve_revisits, write_archives
from ledgerloom.session import materialize, new_workspace

PII_KEY_SETTING = "spark.ledgerloom.pii.secret"
# Small enough to cap each archive file at about 400 MB, regardless of page length.
SEGMENT_BYTES = 8192
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"
# Host, path prefix and verdict.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus.

    Source weights cycle through 1, 2, 3, and no source is upsampled more than 3x.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, cycling_weights(*SOURCE_WEIGHTS)).drop("row_key")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=3, threshold=0.85).drop(
        "row_key"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_with_checksums(documents, tokenizer_dir).drop("ids")


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed chunks with ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    chunks = pack_documents(documents, os.path.join(vocab_dir, TOKENIZER_NAME))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(*chunks.columns[:3], checksum, *chunks.columns[3:])


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``PII_KEY_SETTING``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return replace_personal_data(documents, spark.conf.get(PII_KEY_SETTING, None))


def warc_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new ``folder``, then read back and summarize each page."""
    folder = folder or new_workspace(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder, SEGMENT_BYTES)
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    captures = read_archives(spark, folder).withColumns(payload_stats)
    captures = materialize(captures.drop("payload", "record_id", "url"))
    if corrupt := captures.dropna(subset="fault").first():
        raise OSError(
            f"Page {corrupt.page_id} did not come back from {folder}: {corrupt.fault}."
        )
    resolved = resolve_revisits(captures, *payload_stats)
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate cluster and neighbour count at cosine similarity >= 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Held-out labels are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(
        documents, toxicity_model(spark, data_dir), TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

"""Toxicity scoring with a factorization machine over hashed terms.

A term is the hash of a word or of a word prefix, which serves as a language-agnostic stem. Features
are binary, so an insult has the same weight regardless of document length. The latent factors
capture pairwise term interactions, such as an insult co-occurring with the name of a group.

Spark selects the terms that discriminate toxic from clean documents and encodes each labelled text
as a bitmap of those terms. The model is fitted on the bitmaps. Scoring is one pass with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    row_number,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.batches import (
    bounds_from_sizes,
    to_byte_buffer,
    to_binary_array,
    configure_arrow_batch_size,
    segment_ids,
    slice_batches_by_bytes,
)
from ledgerloom.llm.factorization import (
    FactorizationMachine,
    FitOptions,
    fit_factorization_machine,
)
from ledgerloom.llm.rows import text_or_empty
from ledgerloom.llm.words import (
    WHITESPACE,
    distinct_per_text,
    compute_minhashes,
    split_words,
)
from ledgerloom.operators.keyed import broadcast_if_small
from ledgerloom.scratch import Scratch

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_STEM_BYTES = (4, 6, 8)
_DEDUP_SHINGLE_WORDS = 5
# Critical value of the G-test at p = 0.01.
_MIN_CHI_SQUARE = 6.63
_TERM_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.machine.probabilities(
                    *_extract_features(batch["text"], self.terms)
                )
                for batch in slice_batches_by_bytes([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(text.cast("string"))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 4096,
    options: FitOptions | None = None,
) -> ToxicityModel:
    """Train a toxicity classifier on labelled documents.

    Null labels and labels with no matching document are ignored. Conflicting labels for an id
    resolve to toxic. Exact duplicates and most near-duplicates count once. If either class has no
    examples, the returned model scores every text 0. Other columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``, which is 0 or 1.
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of the id.
        max_terms: Maximum number of terms in the model. Training collects ``max_rows`` times
            ``max_terms`` bits to the driver, which is 20 MB by default.
    """
    configure_arrow_batch_size(documents.sparkSession)
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with Scratch(documents.sparkSession, "toxicity") as scratch:
        labelled = documents.select("doc_id", text_or_empty()).join(
            broadcast_if_small(scratch.table(sampled_labels), max_rows), "doc_id"
        )
        examples = scratch.table(
            _deduplicate_examples(labelled.select("toxic", "text"))
        )
        num_examples, num_toxic = examples.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        if num_toxic in (0, num_examples):
            zero_predictor = FactorizationMachine(
                np.array([-np.inf]), np.zeros(0), np.zeros((0, 0))
            )
            return ToxicityModel(np.zeros(0, np.int64), zero_predictor)

        term_counts = examples.mapInArrow(
            _count_terms, "term long, holders long, hits long"
        )
        term_counts = (
            term_counts.groupBy("term")
            .sum("holders", "hits")
            .toDF(*term_counts.columns)
        )
        candidate_terms = scratch.table(term_counts.filter("holders > 1"))
        terms, prior_weights = _select_informative_terms(
            candidate_terms, num_examples, num_toxic, max_terms
        )
        encoded_examples = examples.withColumn(
            "order", xxhash64("toxic", "text")
        ).mapInArrow(
            partial(_encode_feature_bitmaps, terms=terms),
            "order long, toxic int, bits binary",
        )
        train_table = encoded_examples.orderBy("order").limit(max_rows).toArrow()

    bitmaps = to_byte_buffer(train_table["bits"].combine_chunks())[0].reshape(
        len(train_table), -1
    )
    features = [
        np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32) for bitmap in bitmaps
    ]
    machine = fit_factorization_machine(
        np.concatenate(features),
        bounds_from_sizes(list(map(len, features))),
        train_table["toxic"].to_numpy(),
        prior_weights,
        options or FitOptions(),
    )
    return ToxicityModel(terms, machine)


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Texts are never truncated, and null is scored as an empty string. Duplicate rows and rows with
    a null id are preserved. Other columns are ignored, and empty input produces empty output.
    """
    scored = documents.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score(col("text")) < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all term hashes, including duplicates, and the per-text bounds."""
    words = split_words(texts, _SEPARATORS)
    terms = np.column_stack(
        [words.hashes(prefix_bytes) for prefix_bytes in (None, *_STEM_BYTES)]
    )
    return terms.ravel().view(np.int64), words.bounds * terms.shape[1]


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``vocabulary`` indices found in each text, and the per-text bounds."""
    terms, bounds = _extract_terms(texts)
    feature_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    match_positions = np.flatnonzero(feature_ids >= 0)
    return distinct_per_text(
        feature_ids[match_positions], np.searchsorted(match_positions, bounds)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value, applying two hash functions in sequence.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """

    def add_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            words = split_words(batch["text"])
            starts, sizes, bounds = words.shingles(
                _DEDUP_SHINGLE_WORDS, or_shorter=True
            )
            minhashes = compute_minhashes(
                words.run_hashes(starts, sizes), bounds, 2
            ).view(np.int64)
            first_hash, second_hash = map(pa.array, minhashes.T)
            yield batch.append_column("one", first_hash).append_column(
                "other", second_hash
            )

    df = examples.mapInArrow(
        add_minhashes, "toxic int, text string, one long, other long"
    )
    for minhash_col in ("one", "other"):
        window = Window.partitionBy(minhash_col, "toxic").orderBy("text")
        df = df.withColumn("number", row_number().over(window)).filter("number = 1")
    return df.select("toxic", "text")


def _select_informative_terms(
    term_counts: DataFrame, num_examples: int, num_toxic: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the terms most associated with the label by G-test, with a prior weight for each.

    Insults tend to co-occur, so without a prior each would get too little weight to flag a text on
    its own. The prior is the term's smoothed log odds ratio, floored at zero, times the probability
    that the association is real after correcting for multiple comparisons.
    """

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = [
            zeroifnull(n * log(try_divide(n, trials)))
            for n in (successes, trials - successes)
        ]
        return parts[0] + parts[1]

    toxic_freq = col("hits")
    doc_freq = col("holders")
    base_rate = num_toxic / num_examples
    alt_loglik = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    g_statistic = 2 * (alt_loglik - log_likelihood(lit(num_toxic), lit(num_examples)))
    odds_ratio = (toxic_freq / base_rate + 1) / (
        (doc_freq - toxic_freq) / (1 - base_rate) + 1
    )
    association_prob = 1 / (1 + term_counts.count() * exp(-col("evidence") / 2))
    top_terms = (
        term_counts.withColumn("evidence", g_statistic)
        .filter(col("evidence") >= _MIN_CHI_SQUARE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .select(
            "term",
            (association_prob * log(greatest(odds_ratio, lit(1.0)))).alias("prior"),
        )
        .toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["prior"].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, _TERM_COUNT_BATCH_BYTES):
        terms, bounds = distinct_per_text(*_extract_terms(batch["text"]))
        term_codes = pa.array(terms).dictionary_encode()
        term_ids = term_codes.indices.to_numpy()
        labels = batch["toxic"].to_numpy()[segment_ids(bounds)]
        yield pa.record_batch(
            {
                "term": term_codes.dictionary,
                "holders": np.bincount(term_ids),
                "hits": np.bincount(term_ids, labels).astype(np.int64),
            }
        )


def _encode_feature_bitmaps(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bytes_per_row = len(terms) // 8 + 1
    for batch in slice_batches_by_bytes(batches):
        features, bounds = _extract_features(batch["text"], terms)
        feature_mask = np.zeros((len(batch), 8 * bytes_per_row), bool)
        feature_mask[segment_ids(bounds), features] = True
        bitmaps = to_binary_array(
            np.packbits(feature_mask), np.arange(len(batch) + 1) * bytes_per_row
        )
        yield batch.select(["order", "toxic"]).append_column("bits", bitmaps)

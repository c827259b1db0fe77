"""Tests for the corpus queries on realistic data."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.sql_text import load_sql
from tests.llm import test_embedding_dedup, test_minhash
from tests.llm.test_passages import removed_words
from tests.support.compare import assert_same_rows, collect_dicts, tuples_of

STATEMENTS = {
    queries.exact_dedup: "exact_duplicates",
    queries.warc_archive: "archived_pages",
    queries.url_filter: "url_verdicts",
}


@pytest.fixture(scope="module")
def texts(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        expected = conn.sql(load_sql(STATEMENTS[query])).to_arrow_table().to_pylist()
    assert_same_rows(collect_dicts(query(spark, data_dir)), expected)


def test_minhash_dedup_matches_brute_force(spark, data_dir, texts):
    expected = test_minhash.by_brute_force(texts.items(), 3, 85)
    assert tuples_of(queries.minhash_dedup(spark, data_dir)) == expected


def test_embedding_dedup_matches_brute_force(spark, data_dir):
    embeddings_df = queries.read_corpus_table(spark, data_dir, "embeddings")
    expected = test_embedding_dedup.brute_force_dedup(
        tuples_of(embeddings_df.drop("label")), 0.95
    )
    assert tuples_of(queries.embedding_dedup(spark, data_dir)) == expected


def test_toxicity_on_held_out_documents(spark, large_data_dir):
    labels_df = queries.read_corpus_table(spark, large_data_dir, "labels")
    scored_rows = (
        queries.toxicity_scores(spark, large_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in scored_rows if row.held_out]
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.005


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, data_dir, texts):
    pseudonymized_texts = dict(
        tuples_of(queries.pii_surrogates(spark, data_dir), "doc_id", "text")
    )
    original_pii, surrogate_pii = (
        set(
            re.findall(
                r"\S+@\S+|\(\d+\) [\d-]+|\d+(?:\.\d+){3}", " ".join(corpus.values())
            )
        )
        for corpus in (texts, pseudonymized_texts)
    )
    assert len(original_pii) == len(surrogate_pii) > 0 and original_pii.isdisjoint(
        surrogate_pii
    )
    pii_free_ids = [
        doc_id for doc_id, text in texts.items() if not re.search(r"\d\d|@|AKIA", text)
    ]
    assert all(pseudonymized_texts[doc_id] == texts[doc_id] for doc_id in pii_free_ids)


def test_source_mix_preserves_corpus_size(spark, data_dir):
    size_ratio = F.sum("taken") / F.sum("size")
    assert queries.source_mix(spark, data_dir).agg(size_ratio).first()[
        0
    ] == pytest.approx(1, abs=0.02)


def test_packing_checksums_match_token_ids(spark, data_dir, texts, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    tokens_by_doc = {
        doc_id: np.array([*encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.sequence_packing(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )

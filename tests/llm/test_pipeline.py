"""End-to-end tests for the five-stage corpus pipeline on synthetic data with known cases."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.session import get_shared_folder
from tests.llm.support import replace_random_words, random_words, table
from tests.support.compare import tuples_of

SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, toxic int"
CLEAN = [
    (i, " ".join(random_words(i, 200)), "web" if i % 4 else "books") for i in range(80)
]
TOXIC = [
    (i, " ".join([*random_words(i, 200), "zorbish"]), "web") for i in range(100, 130)
]
EXACT_DUPLICATES = [
    CLEAN[0],
    (200, CLEAN[1][1], None),
    (None, CLEAN[2][1], "web"),
    (201, "", "web"),
]
NEAR_DUPLICATES = [
    (300 + i, replace_random_words(random_words(i, 200), 2, i), "web") for i in range(3)
]
EDGE_CASES = [
    (90, None, None),
    (None, "no id", None),
    (5, "same id, other text", "books"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    documents_df = table(
        spark, CLEAN + TOXIC + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASES, SCHEMA
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, *_ in CLEAN[:60] + TOXIC[:20]]
    documents_df.write.parquet(f"{directory}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_produces_expected_output(spark, corpus_dir, tmp_path):
    outputs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], corpus_dir).write.parquet(f"{tmp_path}/{name}")
        outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    *document_dfs, pieces_df = outputs
    assert all(df.dtypes == outputs[0].dtypes for df in document_dfs)

    _, non_toxic, exact_deduped, near_deduped, mixed = (
        sorted(tuples_of(df, "doc_id", "text", "source"), key=str)
        for df in document_dfs
    )
    assert non_toxic == sorted(
        CLEAN + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASES, key=str
    )
    assert exact_deduped == sorted(CLEAN + NEAR_DUPLICATES + EDGE_CASES, key=str)
    assert near_deduped == sorted(CLEAN + EDGE_CASES, key=str)
    # The weights are 1 for books and 2 for web, and their long documents are all the same size.
    sources = [source for _, text, source in mixed if len(text or "") > 100]
    assert (sources.count("books"), sources.count("web")) == (27, 53)
    assert set(mixed) <= set(near_deduped)
    assert tuples_of(pieces_df.filter("start = 0"), "doc_id") == tuples_of(
        document_dfs[-1], "doc_id"
    )


def test_deduplicates_long_document_without_truncation(spark, tmp_path, tokenizer_file):
    words = random_words(0, 100_000)
    texts = [" ".join(words), "\n".join(words), replace_random_words(words, 9, 0)]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, 0)], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert Tokenizer.from_file(tokenizer_file).decode(token_ids[:-1]) == " ".join(words)


def test_empty_corpus_returns_no_rows_and_cleans_up_stage_outputs(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert not list(Path(get_shared_folder(spark)).glob("corpus-stages-*"))

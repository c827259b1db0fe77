"""Tests for tokenization and sequence packing against the reference tokenizer."""

from collections import defaultdict
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.packing import assemble_sequences, pack_documents
from ledgerloom.llm.tokenizing import Encoder
from tests.llm.support import sort_nulls_first, random_words, table

TEXT_FRAGMENTS = [
    *"a1é.'s漢😀\0",
    *" \n\n\t\r\x1c\x85\xa0\u2003\u3000",
    " ",
    "the",
    "<|endoftext|>",
]
ROWS = [
    *[(doc_id, " ".join(random_words(doc_id, doc_id))) for doc_id in range(30)],
    (30, " ".join(random_words(30, 20_000))),
    *[(31, "twice  \n\n over"), (31, "twice  \n\n over"), (32, None), (None, "no id")],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(tokenizer_file, request):
    tokenizer_json = (
        Path(tokenizer_file).with_name(request.param).read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    slices = [pa.array(chunk, pa.string()) for chunk in (texts[:2], texts[2:])]
    actual = [
        token_ids[start:stop].tolist()
        for token_ids, offsets in encoder.encode(slices, np.dtype("<u2"))
        for start, stop in pairwise(offsets)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=[0, 70_000])
def separator(request):
    return request.param


@pytest.fixture(scope="module")
def pieces(spark, tokenizer_file, separator):
    return pack_documents(table(spark, ROWS), tokenizer_file, 64, separator)


def test_pieces_reconstruct_each_tokenized_document(pieces, tokenizer_file, separator):
    tokens_by_doc = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        token_ids = tokens_by_doc[piece.doc_position, piece.doc_id, piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(token_ids), len(piece.ids))
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    encode = partial(
        Tokenizer.from_file(tokenizer_file).encode, add_special_tokens=False
    )
    expected = [(doc_id, [*encode(text or "").ids, separator]) for doc_id, text in ROWS]
    assert sort_nulls_first(
        (doc_id, ids) for (_, doc_id, _), ids in tokens_by_doc.items()
    ) == sort_nulls_first(expected)
    assert all(
        token_count == len(ids) for (*_, token_count), ids in tokens_by_doc.items()
    )


def test_sequences_have_no_gaps_and_only_the_last_is_padded(pieces):
    token_stream, piece_ends = [], defaultdict(list)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(len(token_stream), 64) == (piece.sequence_id, piece.offset)
        token_stream += np.frombuffer(piece.ids, "<u4").tolist()
        piece_ends[piece.sequence_id].append(
            (piece.doc_id, piece.offset + piece.length)
        )
    sequences = (
        assemble_sequences(pieces, 64, padding_id=-1).orderBy("sequence_id").collect()
    )
    assert [i for row in sequences for i in row.input_ids] == token_stream + [-1] * (
        -len(token_stream) % 64
    )
    for row in sequences:
        assert (
            list(zip(row.doc_ids, row.piece_ends, strict=True))
            == piece_ends[row.sequence_id]
        )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(table(spark, []), tokenizer_file).collect() == []

"""Batch tokenization of texts, using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.batches import (
    bounds_from_sizes,
    to_byte_buffer,
    to_binary_array,
    find_run_bounds,
)

_BYTES_PER_CALL = 1 << 16
_BYTES_PER_LINE = 1 << 10
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split into
    words and each distinct word is encoded once across all slices, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.vocabulary_size = tokenizer.get_vocab_size()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and not any(
                token.lstrip
                or token.rstrip
                or not all("!" <= c <= "~" for c in token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(
        self, slices: Sequence[pa.Array], id_type: np.dtype
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text bounds for each slice of texts."""
        if not self._by_word:
            yield from (self._encode_each(texts, id_type) for texts in slices)
            return
        words, bounds_per_slice = zip(*map(_pretokenize, slices), strict=True)
        word_codes = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, bounds = self._encode_words(word_codes.dictionary, id_type)
        ids_by_word = to_binary_array(ids, bounds * id_type.itemsize)
        for start, text_bounds in zip(
            bounds_from_sizes(list(map(len, words))), bounds_per_slice, strict=False
        ):
            ids, bounds = to_byte_buffer(
                ids_by_word.take(word_codes.indices[start : start + text_bounds[-1]])
            )
            yield ids.view(id_type), bounds[text_bounds] // id_type.itemsize

    def _encode_words(
        self, words: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that cannot merge as one line, then recover word bounds from token lengths."""
        data, offsets = to_byte_buffer(words)
        is_line_end = ~np.isin(offsets, _find_word_boundaries(data, offsets[:1]))
        is_line_end[find_run_bounds(offsets[:-1] // _BYTES_PER_LINE)] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_line_end]).cast(pa.string()), id_type
        )
        return ids, np.searchsorted(bounds_from_sizes(self._token_bytes[ids]), offsets)

    def _encode_each(
        self, texts: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start, stop in pairwise(
            find_run_bounds(to_byte_buffer(texts)[1][:-1] // _BYTES_PER_CALL)
        ):
            batch = texts[start:stop].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, id_type) for encoding in encodings]
        return np.concatenate([np.zeros(0, id_type), *ids]), bounds_from_sizes(
            list(map(len, ids))
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. Byte-level tokens use one character per byte."""
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        return np.array(list(map(len, tokens)), np.uint16)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading whitespace, and the per-text bounds."""
    data, offsets = to_byte_buffer(texts)
    word_offsets = _find_word_boundaries(data, offsets)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus the position of each space or newline after known non-whitespace."""
    candidates = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    lead_bytes = data[candidates - 1]
    for lookback in (2, 3, 4):
        continuation_indices = np.flatnonzero(lead_bytes >> 6 == 2)
        lead_bytes[continuation_indices] = data[
            candidates[continuation_indices] - lookback
        ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (lead_bytes > ord(" ")) & ~np.isin(
        lead_bytes, _WHITE_SPACE_LEAD_BYTES, kind="sort"
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

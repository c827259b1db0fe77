"""Vectorized tokenization, shingling and hashing for batches of text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.batches import (
    bounds_from_sizes,
    to_byte_buffer,
    to_binary_array,
    ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at
    byte ``offsets[t]`` and contains the words in ``[bounds[t], bounds[t + 1])``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        sizes = (self.ends - self.starts).clip(max=max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix_bits(head ^ sizes.view(np.uint64) * np.uint64(_GOLDEN))
        long_words = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[long_words] - offset
            chunk = (
                uint64_view[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = mix_bits(hashes[long_words] ^ chunk)
            long_words = long_words[remaining > 8]
        for index, start in zip(long_words, self.starts[long_words], strict=True):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + sizes[index]]
            )
        return hashes

    def shingles(self, width: int, or_shorter: bool = False) -> tuple[np.ndarray, ...]:
        """Return the start index and size of each ``width``-word shingle, plus per-text bounds.

        With ``or_shorter``, a text with 1 to ``width - 1`` words produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & or_shorter
        )
        sizes = np.repeat(np.minimum(word_counts, width), shingle_counts)
        return (
            ranges(self.bounds[:-1], shingle_counts),
            sizes,
            bounds_from_sizes(shingle_counts),
        )

    def run_hashes(self, first_word: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each word n-gram, in constant time per n-gram."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_bits(
            (prefix_sums[first_word + sizes] - prefix_sums[first_word])
            * inverse_powers[first_word]
        )

    def run_numbers(self, first_word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode short word n-grams as small integer IDs that are collision-free in this batch."""
        edges = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        word_ids = (
            _dictionary_encode(
                to_binary_array(self.data, edges).take(np.arange(0, len(edges) - 1, 2))
            )
            + 1
        )
        ngram_ids = word_ids[first_word]
        for step in range(1, sizes.max(initial=0)):
            next_word_ids = np.where(
                step < sizes, word_ids.take(first_word + step, mode="clip"), 0
            )
            ngram_ids = _dictionary_encode(pa.array(ngram_ids << 32 | next_word_ids))
        return ngram_ids

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse powers for the polynomial rolling hash over word hashes."""
        count = len(self.starts)
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.full(count, _GOLDEN, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(count, pow(_GOLDEN, -1, 1 << 64), np.uint64).cumprod(),
        )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    data, offsets = to_byte_buffer(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    # Pad the buffer so any word can be read eight bytes at a time.
    data = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    is_word_byte = data != ord(" ")
    is_continuation = np.concatenate(([False], is_word_byte[1:] & is_word_byte[:-1]))
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation)
    ends = np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(_MIX_1)
    values = (values ^ values >> np.uint64(27)) * np.uint64(_MIX_2)
    return values ^ values >> np.uint64(31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a pseudorandom permutation of hashes."""
    return mix_bits(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
    ) | np.uint64(1)


def compute_minhashes(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return each text's MinHash signature, with each minimum salted by its multiplier."""
    multipliers = hash_multipliers(num_hashes)
    non_empty = np.flatnonzero(np.diff(bounds))
    minhashes = np.zeros((len(bounds) - 1, num_hashes), np.uint64)
    for index, multiplier in enumerate(multipliers):
        minhashes[non_empty, index] = np.minimum.reduceat(
            shingles * multiplier, bounds[non_empty]
        )
    return mix_bits(minhashes + multipliers)


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's ``values``, returning them with the updated bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)

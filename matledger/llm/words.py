"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matledger.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    expand_spans,
    get_bytes_and_offsets,
    wrap_texts,
)

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` has words ``borders[i]:borders[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    borders: np.ndarray


def find_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans. Null texts have no words."""
    data, text_offsets = get_bytes_and_offsets(wrap_texts(texts, "", " "))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, text_offsets))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
    data, starts, lengths, _ = words
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        return uint64_windows[starts[indices] + offset] & mask

    hashes = splitmix64(
        read_chunk(slice(None), 0) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[remaining] = splitmix64(
            hashes[remaining] ^ read_chunk(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for i in remaining:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts and their per-text offsets.

    A text with fewer than ``n`` items yields one hash of all its items. An empty text yields none.
    """
    counts = np.diff(offsets)
    # Zero-pad between texts so that no n-gram crosses a text boundary.
    starts = offsets[:-1] + np.arange(len(counts)) * n
    padded = np.zeros(len(hashes) + len(counts) * n + n, np.uint64)
    padded[expand_spans(starts, counts)] = hashes
    ngrams = padded[:-n].copy()
    for shift in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += padded[shift : shift - n]
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
    return splitmix64(ngrams[expand_spans(starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted hashes, ignoring ASCII case."""
    words = find_words(pc.ascii_lower(texts))
    shingles, offsets = hash_ngrams(hash_words(words), words.borders, n)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices].view(np.int64), np.searchsorted(
        unique_indices, offsets
    )

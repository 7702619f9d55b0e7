"""Vectorised tokenisation of texts into words and word shingles.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from funnelscope.llm.arrays import (
    GOLDEN_RATIO_64,
    split_bytes,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Maps word bytes to their lowercase form and separator bytes to 0.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the UTF-8 words in all texts, and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    # Insert a separator before each text and after the last so that words never span texts.
    normalised = np.insert(data, offsets, 0).tobytes().translate(_NORMALISATION_TABLE)
    in_word = np.frombuffer(normalised, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(normalised.translate(None, b"\0"), np.uint8)
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return split_bytes(word_bytes, ends - starts), counts


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles, and the shingle count of each text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words, n_words = split_words(texts)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = _hash_words(words)

    rolling_hashes = padded[: starts[-1]].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : starts[-1] + step]
    return mix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)]), n_shingles


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its eight-byte blocks."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(0, n_blocks)
    blocks = sliding_uint64(data)[np.repeat(offsets[:-1], n_blocks) + block_offsets]
    # Shift out the bytes that belong to the next word.
    blocks <<= (
        8 * np.maximum(block_offsets + 8 - np.repeat(lengths, n_blocks), 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_blocks)[:-1],
    )

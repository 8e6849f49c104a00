"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017).

Each round hashes every shingle into one of the sketch's bins, and a bin keeps the minimum hash from the first
round that filled it. As with MinHash, two sets match in a bin with probability equal to their Jaccard
similarity, and the number of matches satisfies Chernoff bounds. Unlike MinHash, a long text needs only a single
round instead of one per bin.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallyhouse.llm.slabs import (
    GOLDEN_GAMMA,
    NOT_WHITESPACE,
    TextChunk,
    mix64,
    concat_ranges,
    prefix_sums,
    window_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def count_shingles(n_words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Count shingles per text, including duplicates. A text with 1 to ``shingle_size`` words has one shingle."""
    return np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)


def hash_shingles(chunk: TextChunk, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text, and the offsets that delimit the texts."""
    words = chunk.words(NOT_WHITESPACE)
    n_words = words.counts()
    n_shingles = count_shingles(n_words, shingle_size)
    offsets = prefix_sums(n_shingles)
    short_text_hashes = np.zeros(len(chunk), np.uint64)
    for length, ngram_hashes in window_hashes(words.fingerprints(), shingle_size):
        short_text_hashes[n_words == length] = ngram_hashes[
            words.firsts[:-1][n_words == length]
        ]
    hashes = ngram_hashes.take(concat_ranges(words.firsts[:-1], n_shingles))
    hashes[offsets[:-1][n_shingles == 1]] = short_text_hashes[n_shingles == 1]

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, np.bool_)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_fast_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch for each set of hashes, as one row of ``n_bins`` 16-bit values.

    A set is skipped once all its bins are filled. After ``n_bins`` rounds of random assignment, one extra round
    per bin assigns all shingles to that bin, so even a single shingle is guaranteed to fill every bin.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    set_indices = np.repeat(np.arange(len(sketches)), np.diff(offsets))
    active_sets = np.flatnonzero(np.diff(offsets))
    salts = np.arange(2 * n_bins, dtype=np.uint64) * GOLDEN_GAMMA
    for round_index, salt in enumerate(salts):
        if not len(active_sets):
            break
        salted_hashes = mix64(hashes + salt)
        bins = (
            ((salted_hashes & 0xFFFF) * n_bins >> 16).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            set_indices * n_bins + bins,
            salted_hashes >> 16 | round_index << 48,
        )
        has_empty_bins = np.zeros(len(sketches), np.bool_)
        has_empty_bins[active_sets] = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        is_active = has_empty_bins[set_indices]
        active_sets = np.flatnonzero(has_empty_bins)
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
    return sketches.astype("<u2")

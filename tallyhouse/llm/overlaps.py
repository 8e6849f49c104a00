"""Exact pairwise shingle overlap counts for a bounded block of texts, comparing words rather than their hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.sketches import count_shingles
from tallyhouse.llm.slabs import NOT_WHITESPACE, TextChunk, binary_array, concat_ranges

# Shingles that occur in at least this many texts are cheaper to count with a matrix product than pair by pair.
COMMON_SHINGLE_MIN_DOCS = 16
COLUMNS_PER_PRODUCT = 1024


def build_shingle_postings(
    chunk: TextChunk, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs as parallel arrays, sorted by shingle and then by text."""
    words = chunk.words(NOT_WHITESPACE)
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    words_and_separators = binary_array(
        np.frombuffer(words.data, np.uint8), np.append(boundaries, len(words.data))
    )
    word_ids = np.append(_dictionary_encode(words_and_separators)[::2], np.int32(-1))

    n_windows = count_shingles(words.counts(), width)
    text_indices = np.repeat(np.arange(len(chunk)), n_windows)
    starts = concat_ranges(words.firsts[:-1], n_windows)
    ends = words.firsts[text_indices + 1]
    windows = np.column_stack(
        [word_ids[np.where(starts + i < ends, starts + i, -1)] for i in range(width)]
    )
    shingle_ids = _dictionary_encode(
        binary_array(windows.ravel(), np.arange(len(text_indices) + 1) * width)
    ).astype(np.int64)
    pair_keys = np.sort(shingle_ids * len(chunk) + text_indices)
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], len(chunk))


def compute_overlap_matrix(
    shingle_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a matrix whose ``[i, j]`` entry, for ``i < j``, is the number of shingles shared by those two texts.

    Expects the postings returned by :func:`build_shingle_postings`.
    """
    overlaps = np.zeros((n_texts, n_texts), np.int32)
    is_common = np.bincount(shingle_ids)[shingle_ids] >= COMMON_SHINGLE_MIN_DOCS

    columns = np.cumsum(np.diff(shingle_ids[is_common], prepend=-1) != 0) - 1
    rows = text_indices[is_common]
    for start_col in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_PRODUCT):
        batch = slice(
            *np.searchsorted(columns, [start_col, start_col + COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros((n_texts, columns[batch][-1] - start_col + 1), np.float32)
        incidence[rows[batch], columns[batch] - start_col] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")

    padded_ids = np.append(shingle_ids, -1)
    positions = np.flatnonzero(~is_common)
    for offset in range(1, min(COMMON_SHINGLE_MIN_DOCS, n_texts)):
        positions = positions[padded_ids[positions + offset] == padded_ids[positions]]
        np.add.at(
            overlaps.ravel(),
            text_indices[positions] * n_texts + text_indices[positions + offset],
            np.int32(1),
        )
    return overlaps


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()

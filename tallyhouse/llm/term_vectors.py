"""TF-IDF vectorization over a given vocabulary. Terms are lowercased words and their stems, identified by hash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.block_max import SparseRows
from tallyhouse.llm.hash_table import NOT_FOUND, HashTable
from tallyhouse.llm.slabs import (
    ALPHANUMERIC,
    TextChunk,
    Spans,
    limit_arrow_batches,
    iter_text_chunks,
)

# Stem by truncating to a fixed-length prefix, which needs no language-specific rules.
STEM_LETTERS = 5


def hash_terms(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of the stem of every word longer than ``STEM_LETTERS``."""
    cleaned = pc.replace_substring_regex(
        chunk.to_arrow(), r"[^\x00-\x7f\pL\pN\pM]+", " "
    )
    words = TextChunk.of(pc.utf8_lower(cleaned)).words(ALPHANUMERIC)
    utf8_bytes = np.frombuffer(words.data + bytes(STEM_LETTERS), np.uint8)
    stem_ends = words.starts
    for _ in range(STEM_LETTERS):
        lead_bytes = utf8_bytes.take(stem_ends)
        stem_ends = stem_ends + (
            1
            + (lead_bytes >= 0xC0).view(np.uint8)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
    long_words = np.flatnonzero(stem_ends < words.ends)
    stems = Spans(
        words.data,
        words.starts[long_words],
        stem_ends[long_words],
        np.searchsorted(long_words, words.firsts),
    )
    hashes = np.concatenate([words.fingerprints(), stems.fingerprints()])
    return np.concatenate([words.texts(), stems.texts()]), hashes.view(np.int64)


def build_count_matrix(
    n_texts: int, text_indices: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> SparseRows:
    """Build a sparse document-term count matrix from (text index, term id) pairs."""
    flat_indices, counts = np.unique(
        text_indices * n_terms + term_ids, return_counts=True
    )
    return SparseRows(n_texts, *np.divmod(flat_indices, n_terms), counts)


def count_vocabulary_terms(
    chunk: TextChunk, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's vocabulary term counts and its total term count, including out-of-vocabulary terms."""
    term_lookup = HashTable.with_room_for(16 * len(vocabulary))
    term_lookup.insert(vocabulary.view(np.uint64), np.arange(len(vocabulary)))
    rows, hashes = hash_terms(chunk)
    term_ids = term_lookup.get(hashes.view(np.uint64))
    in_vocab = term_ids != NOT_FOUND
    return build_count_matrix(
        len(chunk), rows[in_vocab], term_ids[in_vocab], len(vocabulary)
    ), np.bincount(rows, minlength=len(chunk))


def tf_idf(counts: SparseRows, n_terms: np.ndarray, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors.

    Out-of-vocabulary (OOV) terms share the last dimension, with an IDF of 1. Their count tends to be large,
    so it is log-scaled.
    """
    oov_counts = n_terms - np.bincount(counts.rows, counts.values, counts.n_rows)
    oov_rows = np.flatnonzero(oov_counts)
    row_ends = np.searchsorted(counts.rows, oov_rows, "right")
    rows = np.insert(counts.rows, row_ends, oov_rows)
    terms = np.insert(counts.terms, row_ends, len(idf))
    weights = np.insert(
        counts.values * idf[counts.terms], row_ends, 1 + np.log(oov_counts[oov_rows])
    )
    norms = np.sqrt(np.bincount(rows, weights * weights, counts.n_rows))
    return SparseRows(counts.n_rows, rows, terms, weights / norms[rows])


def inverse_document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF over all documents.

    Each task emits one document frequency per term, followed by its total document count.
    """
    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_document_frequencies, vocabulary), "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _count_document_frequencies(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        for _, chunk in iter_text_chunks(batch["text"]):
            counts, _ = count_vocabulary_terms(chunk, vocabulary)
            doc_freqs += np.append(
                np.bincount(counts.terms, minlength=len(vocabulary)), len(chunk)
            )
    yield pa.record_batch({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})

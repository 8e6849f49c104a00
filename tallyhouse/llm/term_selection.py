"""Sample a bounded set of labelled examples and select the terms associated with toxic text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, broadcast, explode, inline, lit, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.vectors import to_lists
from tallyhouse.llm.block_max import SparseRows
from tallyhouse.llm.grouping import TILE_KEYS, apply_to_groups, replicate_to_tiles
from tallyhouse.llm.overlaps import compute_overlap_matrix, build_shingle_postings
from tallyhouse.llm.sketches import hash_shingles
from tallyhouse.llm.slabs import TextChunk, concat_ranges, chunked_udf, struct_array
from tallyhouse.llm.term_vectors import hash_terms, build_count_matrix
from tallyhouse.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
    materialize_and_reset_estimate,
)
from tallyhouse.runtime import materialize, num_tasks_for_rows

N_FOLDS = 5
# Minimum ratio of a term's frequency in toxic text to its frequency in clean text.
MIN_RATE_RATIO = 4
# Number of smallest shingle hashes used as LSH keys. Examples that share a key are compared with each other.
N_LSH_KEYS = 4
SHINGLE_WORDS = 5
# Minimum Jaccard similarity of their shingle sets for two examples to be near-duplicates.
MIN_SIMILARITY = 0.75
TILE_SIDE = 256
EXAMPLES_PER_TASK = 4000

_TEXT_FEATURES_SCHEMA = "struct<term: array<bigint>, count: array<int>, n_terms: bigint, family_keys: array<bigint>>"
_BUCKET_KEYS = ("key", "toxic")


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a deduplicated document sample with its ``toxic`` label, ``fold``, and ``term`` and ``count`` arrays."""
    spark = docs.sparkSession
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(toxic="max(toxic) = 1"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    texts = labelled.groupBy("doc_id", "toxic").agg(*named_exprs(text="max(text)"))
    fold_sql = f"pmod(xxhash64(doc_id), {N_FOLDS})"
    featurized = materialize(
        texts.repartition(
            num_tasks_for_rows(spark, max_examples, EXAMPLES_PER_TASK), "doc_id"
        )
        .withColumn(
            "content",
            chunked_udf(spark, _extract_text_features, _TEXT_FEATURES_SCHEMA)("text"),
        )
        .select(
            *named_exprs(doc_id="bigint(doc_id)", fold=fold_sql),
            "toxic",
            "text",
            "content.*",
        )
    )
    return lookup_join(
        featurized.drop("text"),
        _find_near_duplicate_ids(featurized),
        ["doc_id"],
        "left_anti",
    )


def select_terms(examples: DataFrame) -> list[np.ndarray]:
    """Return the vocabulary selected from all examples, followed by one per fold with that fold held out."""
    metrics = {
        "toxic": "if(toxic, 1 + ln(count), 0)",
        "clean": "if(toxic, 0, 1 + ln(count))",
        "texts": "int(toxic)",
    }
    agg_exprs = {
        f"{name}_{fold}": f"sum(if(fold = {fold}, double({expr}), 0))"
        for name, expr in metrics.items()
        for fold in range(N_FOLDS)
    }
    occurrences = _explode_term_counts(examples)
    corpus_totals = np.array(
        [total or 0 for total in occurrences.agg(*named_exprs(**agg_exprs)).first()]
    ).reshape(-1, N_FOLDS)
    candidate_terms = materialize_with_stats(
        occurrences.where("toxic")
        .groupBy("term")
        .count()
        .where("count >= 2")
        .select("term")
    )
    term_stats = (
        lookup_join(occurrences, candidate_terms, ["term"], "left_semi")
        .groupBy("term")
        .agg(*named_exprs(**agg_exprs))
    )
    significant_terms = term_stats.mapInArrow(
        partial(_select_significant_terms, corpus_totals, candidate_terms.n_rows),
        "term bigint, vocabulary bigint",
    )
    terms, vocabulary_ids = (
        column.to_numpy() for column in significant_terms.toArrow().sort_by("term")
    )
    return [
        terms[vocabulary_ids == vocabulary_id] for vocabulary_id in range(N_FOLDS + 1)
    ]


def collect_term_counts(
    examples: DataFrame, doc_ids: np.ndarray, vocabulary: np.ndarray
) -> SparseRows:
    """Collect a sparse document-term count matrix for the terms in ``vocabulary``."""
    vocabulary_df = broadcast(
        examples.sparkSession.createDataFrame(pa.table({"term": vocabulary}))
    )
    entries = (
        _explode_term_counts(examples)
        .join(vocabulary_df, "term")
        .select("doc_id", "term", "count")
        .toArrow()
    )
    entry_doc_ids, terms, counts = (
        column.to_numpy()
        for column in entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )
    return SparseRows(
        len(doc_ids),
        np.searchsorted(doc_ids, entry_doc_ids),
        np.searchsorted(vocabulary, terms),
        counts,
    )


def _find_near_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each verified near-duplicate of a retained example with a smaller id.

    Each iteration drops unresolved examples that match a retained one. The rest are retained, except those that
    match an unresolved example with a smaller id, which are deferred until it is resolved. Most of a large
    duplicate cluster is therefore dropped after one comparison.
    """
    lsh_entries = examples.select(
        *named_exprs(node="doc_id"),
        "toxic",
        "text",
        explode("family_keys").alias("key"),
    )
    buckets = (
        lsh_entries.groupBy(*_BUCKET_KEYS)
        .agg(*named_exprs(first="min(node)", size="count(*)"))
        .where("size > 1")
    )
    candidates = materialize_with_stats(
        lookup_join(lsh_entries, buckets.drop("size"), _BUCKET_KEYS, "inner")
    ).frame
    unresolved = materialize_with_stats(
        candidates.where("node > first").select("node").distinct()
    )
    duplicates = candidates.select("node").limit(0)
    while unresolved.n_rows:
        retained, candidates = (
            lookup_join(candidates, unresolved, ["node"], how)
            for how in ("left_anti", "left_semi")
        )
        new_duplicates = _find_similar_nodes(candidates, retained)
        duplicates = materialize(duplicates.union(new_duplicates.frame))
        candidates = materialize_with_stats(
            lookup_join(candidates, new_duplicates, ["node"], "left_anti")
        ).frame
        unresolved = _find_similar_nodes(candidates, candidates)
    return duplicates.toDF("doc_id")


def _find_similar_nodes(
    candidates: DataFrame, references: DataFrame
) -> MaterializedTable:
    """Find each candidate ``node`` that has a near-duplicate in ``references`` with a smaller id and the same bucket."""
    combined = candidates.withColumn("is_left", lit(True)).union(
        references.withColumn("is_left", lit(False))
    )
    bucket_sizes = combined.groupBy(*_BUCKET_KEYS).agg(
        *named_exprs(
            n_left="count_if(is_left)",
            n_right="count_if(NOT is_left)",
            has_pairs="max(if(is_left, node, NULL)) > min(if(is_left, NULL, node))",
        )
    )
    with_sizes = lookup_join(
        combined, bucket_sizes.where("has_pairs"), _BUCKET_KEYS, "inner"
    )
    left, right = replicate_to_tiles(
        with_sizes.where("is_left"), with_sizes.where("NOT is_left"), TILE_SIDE
    )
    verified = apply_to_groups(
        left.union(right),
        [*_BUCKET_KEYS, *TILE_KEYS],
        _verify_tile_candidates,
        "node bigint",
    )
    return materialize_and_reset_estimate(verified.distinct())


def _verify_tile_candidates(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    shingles, text_indices = build_shingle_postings(
        TextChunk.of(tile["text"].combine_chunks()), SHINGLE_WORDS
    )
    set_sizes = np.bincount(text_indices, minlength=len(tile))
    overlaps = compute_overlap_matrix(shingles, text_indices, len(tile))[
        np.ix_(~is_left, is_left)
    ]
    is_similar = overlaps >= MIN_SIMILARITY * (
        set_sizes[~is_left, None] + set_sizes[is_left] - overlaps
    )
    return pa.table(
        {
            "node": nodes[is_left][
                (is_similar & (nodes[~is_left, None] < nodes[is_left])).any(axis=0)
            ]
        }
    )


def _extract_text_features(slab: TextChunk) -> pa.StructArray:
    text_indices, hashes = hash_terms(slab)
    unique_hashes, term_indices = np.unique(hashes, return_inverse=True)
    counts = build_count_matrix(
        len(slab), text_indices, term_indices, len(unique_hashes)
    )
    n_distinct = np.bincount(counts.rows, minlength=len(slab))
    shingles, offsets = hash_shingles(slab, SHINGLE_WORDS)
    n_keys = np.minimum(np.diff(offsets), N_LSH_KEYS)
    return struct_array(
        term=to_lists(unique_hashes[counts.terms], n_distinct),
        count=to_lists(counts.values.astype(np.int32), n_distinct),
        n_terms=np.bincount(text_indices, minlength=len(slab)),
        family_keys=to_lists(
            shingles[concat_ranges(offsets[:-1], n_keys)].view(np.int64), n_keys
        ),
    )


def _explode_term_counts(examples: DataFrame) -> DataFrame:
    return examples.select(
        "doc_id", "toxic", "fold", inline(arrays_zip("term", "count"))
    )


def _select_significant_terms(
    all_text: np.ndarray, n_tested: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the significant terms for each vocabulary id. Input columns are the term, then sums by metric and fold."""
    for batch in batches:
        terms, *sums = (column.to_numpy() for column in batch.columns)
        term_stats = np.array(sums).reshape(*all_text.shape, len(terms))
        for vocabulary_id, fold_mask in enumerate(
            [np.ones(N_FOLDS), *(1 - np.eye(N_FOLDS))]
        ):
            significant_terms = terms[
                _is_significant(fold_mask @ term_stats, all_text @ fold_mask, n_tested)
            ]
            yield pa.record_batch(
                {
                    "term": significant_terms,
                    "vocabulary": np.full(len(significant_terms), vocabulary_id),
                }
            )


def _is_significant(
    term_stats: np.ndarray, all_text: np.ndarray, n_tested: int
) -> np.ndarray:
    """Flag terms overrepresented in toxic text, using a likelihood-ratio test corrected for ``n_tested`` comparisons."""
    (toxic_tf, clean_tf, n_toxic_docs), (toxic_total, clean_total, _) = (
        term_stats,
        all_text + 1,
    )
    observed = np.array([toxic_tf, clean_tf])
    expected = np.outer([toxic_total, clean_total], toxic_tf + clean_tf) / (
        toxic_total + clean_total
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    log_likelihood_ratio = (observed * np.log(ratios)).sum(axis=0).round(9)
    is_overrepresented = (n_toxic_docs >= 2) & (
        toxic_tf / toxic_total >= MIN_RATE_RATIO * clean_tf / clean_total
    )
    return is_overrepresented & (log_likelihood_ratio >= math.log(n_tested + 1))

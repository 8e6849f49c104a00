"""Toxicity scoring with exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

The similarity of two long texts is dominated by topic and language, and a few insults barely affect it. As is
usual for k-NN text classifiers, feature selection therefore keeps only the terms that are predictive of the label.
All other terms share one out-of-vocabulary dimension, which down-weights an isolated word in a long text. Votes are
weighted by inverse distance and calibrated to a probability by a logistic regression on out-of-fold votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.learning.vectors import to_lists
from tallyhouse.llm.block_max import MAX_EXAMPLES, NO_EXAMPLE, BlockMaxIndex, SparseRows
from tallyhouse.llm.slabs import TextChunk, chunked_udf, struct_array
from tallyhouse.llm.term_selection import (
    collect_term_counts,
    sample_examples,
    select_terms,
)
from tallyhouse.llm.term_vectors import (
    count_vocabulary_terms,
    inverse_document_frequencies,
    tf_idf,
)

# Added to every distance so that an exact match does not dominate the vote.
DISTANCE_OFFSET = 0.1

_TOXICITY_SCHEMA = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic: boolean>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the indexed examples, sorted vocabulary hashes, and calibration slope and intercept."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    k: int
    calibration: np.ndarray

    def judge(self, spark: SparkSession) -> Column:
        """Return a struct column of ``score`` and ``evidence``, computed only from each row's ``text``."""
        broadcast = spark.sparkContext.broadcast(
            {**vars(self), "index": vars(self.index)}
        )

        def score_chunk(chunk: TextChunk) -> pa.StructArray:
            return ToxicityModel(
                **{
                    **broadcast.value,
                    "index": BlockMaxIndex(**broadcast.value["index"]),
                }
            )._judge(chunk)

        return chunked_udf(spark, score_chunk, _TOXICITY_SCHEMA)("text")

    def _judge(self, chunk: TextChunk) -> pa.StructArray:
        neighbours, cosines = self.index.nearest(
            tf_idf(*count_vocabulary_terms(chunk, self.vocabulary), self.idf), self.k
        )
        found = neighbours != NO_EXAMPLE
        evidence = struct_array(
            doc_id=self.doc_ids[neighbours[found]],
            cosine=cosines[found],
            toxic=self.toxic[neighbours[found]],
        )
        score = _fit_platt_scaling(
            np.polyval(
                self.calibration,
                _compute_weighted_votes(neighbours, cosines, self.toxic),
            )
        )
        return struct_array(score=score, evidence=to_lists(evidence, found.sum(axis=1)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, k: int = 9, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` documents are sampled by id hash, and every term selected from them enters the vocabulary.
    Document frequencies are computed over all of ``docs``. Terms are lowercased words and their five-letter prefixes.
    Duplicate and near-duplicate examples are counted once.

    Null ids and null labels are skipped. An id with conflicting labels is treated as toxic, and an id with several
    texts uses the lexicographically greatest. If there are no examples, every text scores 0.5.
    """
    if max_examples > MAX_EXAMPLES:
        raise ValueError(f"more than {MAX_EXAMPLES} examples")
    examples = sample_examples(docs, labels, max_examples)
    vocabulary, *fold_vocabularies = select_terms(examples)
    all_terms = np.unique(np.concatenate([vocabulary, *fold_vocabularies]))
    idf = inverse_document_frequencies(docs, all_terms)
    metadata = (
        examples.select("doc_id", "toxic", "fold", "n_terms")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, toxic, folds, n_terms = (column.to_numpy() for column in metadata)
    counts = collect_term_counts(examples, doc_ids, all_terms)

    votes = np.zeros(len(doc_ids))
    for fold, fold_terms in enumerate(fold_vocabularies):
        vectors = tf_idf(
            counts.where(np.isin(all_terms, fold_terms)[counts.terms]), n_terms, idf
        )
        held_out = folds[vectors.rows] == fold
        index = _build_index(vectors.where(~held_out), len(all_terms), k)
        votes += _compute_weighted_votes(
            *index.nearest(vectors.where(held_out), k), toxic
        )

    in_vocab = np.isin(all_terms, vocabulary)
    counts = counts.where(in_vocab[counts.terms])
    reindexed = SparseRows(
        counts.n_rows,
        counts.rows,
        (np.cumsum(in_vocab) - 1)[counts.terms],
        counts.values,
    )
    index = _build_index(tf_idf(reindexed, n_terms, idf[in_vocab]), len(vocabulary), k)
    return ToxicityModel(
        all_terms[in_vocab],
        idf[in_vocab],
        index,
        doc_ids,
        toxic,
        k,
        _calibrate(votes, toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct with a ``score`` from 0 to 1 and ``evidence`` listing the neighbours, nearest first.

    A text without words, such as a null or empty one, has no neighbours and scores as if all its neighbours were
    non-toxic. Ties in cosine similarity go to the smaller id. All rows are preserved, including duplicates.
    """
    return docs.withColumn("toxicity", model.judge(docs.sparkSession))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, without adding any columns."""
    return docs.where(model.judge(docs.sparkSession)["score"] < threshold)


def _build_index(vectors: SparseRows, vocab_size: int, k: int) -> BlockMaxIndex:
    """Build the nearest-neighbour index, keeping only the first ``k`` entirely out-of-vocabulary examples.

    These examples all have the same vector, so the rest could never be returned as neighbours.
    """
    is_oov_only = (vectors.terms == vocab_size) & (vectors.values == 1)
    return BlockMaxIndex.of(
        vectors.where(~is_oov_only | (np.cumsum(is_oov_only) <= k)), vocab_size + 1
    )


def _compute_weighted_votes(
    neighbours: np.ndarray, cosines: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the fraction of toxic neighbours, weighted by inverse distance.

    Adding 1 to the denominator shrinks the vote towards 0 when neighbours are few or distant.
    """
    distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
    weights = (neighbours != NO_EXAMPLE) / (distances + DISTANCE_OFFSET)
    return (np.append(toxic, False)[neighbours] * weights).sum(axis=1) / (
        1 + weights.sum(axis=1)
    )


def _fit_platt_scaling(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to smoothed labels using Newton's method."""
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])

    def loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    while True:
        scores = _fit_platt_scaling(design @ coefs)
        hessian = design.T * (scores * (1 - scores)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - scores))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-10:
            return coefs + step
        coefs += step

"""Exact top-k cosine search in a block-max inverted index (after Ding and Suel 2011).

Examples are partitioned into blocks, and the index stores each term's maximum weight per block, which gives an
upper bound on the block's scores. A query scans blocks in descending order of that bound, and terminates early
once no remaining block can change its top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.slabs import concat_ranges, prefix_sums

BLOCK_SIZE = 128
NO_EXAMPLE = -1

# Results are ranked by a packed integer key: cosine quantized to about 12 decimal places, then lowest example index.
_COSINE_STEPS = 1 << 40
_NUMBER_BITS = 22
MAX_EXAMPLES = (1 << _NUMBER_BITS) - 1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row and term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return a matrix with only the entries selected by ``mask``."""
        return SparseRows(
            self.n_rows, self.rows[mask], self.terms[mask], self.values[mask]
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists sorted by term and block. Each row of ``examples`` holds one block's example indices."""

    examples: np.ndarray
    block_max: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, n_terms: int) -> BlockMaxIndex:
        """Index non-negative unit vectors, grouping them into blocks by their highest-weighted term."""
        by_weight = np.lexsort((-vectors.values, vectors.rows))
        top_entries = by_weight[np.unique(vectors.rows, return_index=True)[1]]
        order = vectors.rows[
            top_entries[
                np.lexsort((vectors.values[top_entries], vectors.terms[top_entries]))
            ]
        ]
        n_blocks = len(order) // BLOCK_SIZE + 1
        position = np.zeros(vectors.n_rows, np.int64)
        position[order] = np.arange(len(order))

        blocks, slots = np.divmod(position[vectors.rows], BLOCK_SIZE)
        list_ids = vectors.terms * n_blocks + blocks
        block_max = np.zeros(n_terms * n_blocks)
        np.maximum.at(block_max, list_ids, vectors.values)
        postings = np.argsort(list_ids, kind="stable")
        return cls(
            examples=np.resize(order, (n_blocks, BLOCK_SIZE)),
            block_max=block_max.reshape(n_terms, n_blocks),
            offsets=prefix_sums(np.bincount(list_ids, minlength=len(block_max))),
            places=slots[postings],
            weights=vectors.values[postings],
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest examples and cosine similarities, padded with ``NO_EXAMPLE`` and 0.

        Only examples that share a term with the query are considered. Ties go to the lowest example index.
        """
        bounds = np.zeros((queries.n_rows, len(self.examples)))
        nonempty_rows, row_starts = np.unique(queries.rows, return_index=True)
        bounds[nonempty_rows] = np.add.reduceat(
            self.block_max[queries.terms] * queries.values[:, None], row_starts
        )
        top_k = np.zeros((queries.n_rows, k), np.int64)
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[np.arange(queries.n_rows), blocks] * _COSINE_STEPS
            queries = queries.where(
                ((bound > 0) & (bound + 1 >= top_k[:, -1] >> _NUMBER_BITS))[
                    queries.rows
                ]
            )
            if not len(queries.rows):
                break
            active, rank_keys = self._score_blocks(queries, blocks)
            top_k[active] = -np.sort(-np.hstack([top_k[active], rank_keys]), axis=1)[
                :, :k
            ]
        quantized = top_k >> _NUMBER_BITS
        return (
            np.where(quantized > 0, MAX_EXAMPLES - (top_k & MAX_EXAMPLES), NO_EXAMPLE),
            quantized / _COSINE_STEPS,
        )

    def _score_blocks(
        self, queries: SparseRows, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty query indices and, for each, the ranking keys of all examples in ``blocks[query]``."""
        active, inverse_idx = np.unique(queries.rows, return_inverse=True)
        list_ids = queries.terms * len(self.examples) + blocks[queries.rows]
        lengths = self.offsets[list_ids + 1] - self.offsets[list_ids]
        postings = concat_ranges(self.offsets[list_ids], lengths)
        flat_idx = np.repeat(inverse_idx, lengths) * BLOCK_SIZE + self.places[postings]
        products = np.repeat(queries.values, lengths) * self.weights[postings]
        cosines = np.bincount(flat_idx, products, len(active) * BLOCK_SIZE).reshape(
            -1, BLOCK_SIZE
        )
        quantized = np.rint(cosines * _COSINE_STEPS).astype(np.int64)
        return (
            active,
            quantized << _NUMBER_BITS | MAX_EXAMPLES - self.examples[blocks[active]],
        )

"""Locality-sensitive hashing (LSH) to group vectors by cosine similarity without shuffling the vectors themselves.

A signature stores the signs of 256 random projections (Charikar 2002) in 32 bytes, regardless of dimension. The
normalized Hamming distance between two signatures estimates the angle between their vectors. Each LSH table sorts
the signatures by a hash code built from a different sample of bits, and compares each row with its neighbors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    posexplode,
    shiftright,
    size,
    xxhash64,
)

from tallyhouse.learning.vectors import from_matrix, to_matrix
from tallyhouse.llm.grouping import apply_to_groups, split_large_groups
from tallyhouse.llm.slabs import TextChunk, binary_array, limit_arrow_batches, mix64
from tallyhouse.operators.joins import MaterializedTable

SIGNATURE_BITS = 256
CODE_BITS = 62
# A task sorts a bucket of about this many rows by code. Each row is compared with at least half a window on each side.
BUCKET_ROWS = 2048
WINDOW_ROWS = 256
# False negative rate: the fraction of pairs exactly at the angle threshold that are not compared in any table.
MISS_RATE = 0.02

# Callback that takes a window's rows and the indices of the query rows to produce results for.
WindowFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows. Vectors must be finite, non-zero and of equal dimension."""
    matrix = to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors (see :func:`normalize_embeddings`) for each distinct dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, normalize_embeddings(embeddings.take(rows))


def with_signatures(vectors: DataFrame) -> DataFrame:
    """Add the ``signature`` of each ``embedding``, and its dimension as ``n_dims``."""
    limit_arrow_batches(vectors.sparkSession)
    return vectors.withColumns(
        {
            "signature": arrow_udf(_compute_signatures, "binary")("embedding"),
            "n_dims": size("embedding"),
        }
    )


def estimate_hamming_distance(angle: float) -> tuple[float, float]:
    """Return the expected Hamming distance for vectors at ``angle``, and a bound five standard deviations above it."""
    mismatch_probability = angle / math.pi
    mean_distance = SIGNATURE_BITS * mismatch_probability
    return mean_distance, mean_distance + 5 * math.sqrt(
        mean_distance * (1 - mismatch_probability)
    )


def compute_hamming_distances(window: pa.Table, own: np.ndarray) -> np.ndarray:
    """Compute Hamming distances from the rows indexed by ``own`` to all window rows. Self-distances are infinite."""
    signs = (
        2 * _unpack_bits(window["signature"].combine_chunks()).astype(np.float32) - 1
    )
    distances = (SIGNATURE_BITS - signs[own] @ signs.T) / 2
    distances[np.arange(len(own)), own] = np.inf
    return distances


def compare_in_windows(
    rows: MaterializedTable,
    angle: float,
    seed: int,
    compare: WindowFunction,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to sliding windows in enough LSH tables that rows within ``angle`` are likely to be compared.

    ``rows`` must have the columns added by :func:`with_signatures`. In each table, every ``node`` is a query row in
    exactly one window, and comparisons are symmetric. All vectors in a window have the same dimension.
    """
    prefix_bits = math.log2(max(rows.n_rows / WINDOW_ROWS, 1))
    table_miss_rate = 1 - (1 - angle / math.pi) ** prefix_bits
    n_tables = math.ceil(
        math.log(MISS_RATE) / math.log(max(table_miss_rate, MISS_RATE))
    )
    shift = CODE_BITS - (rows.n_rows // BUCKET_ROWS).bit_length()
    rng = np.random.default_rng(seed)
    bit_indices = np.concatenate(
        [rng.choice(SIGNATURE_BITS, 64, replace=False) for _ in range(n_tables)]
    )

    @arrow_udf("array<bigint>")
    def compute_hash_codes(signatures: pa.Array) -> pa.Array:
        packed_bits = np.packbits(
            _unpack_bits(signatures).take(bit_indices, axis=1), axis=1
        ).view(">u8")
        return from_matrix((packed_bits >> 64 - CODE_BITS).astype(np.int64))

    entries = rows.frame.select(
        "*", posexplode(compute_hash_codes("signature")).alias("table", "code")
    )
    buckets = entries.withColumn(
        "group", xxhash64(lit(seed), "table", "n_dims", shiftright("code", shift))
    )
    # Split oversized buckets by a longer code prefix to keep similar vectors together. Split by id only as a fallback.
    for split_key in (shiftright("code", shift - 8), col("node")):
        buckets = split_large_groups(buckets, split_key, 4 * BUCKET_ROWS)
    compare_bucket = partial(_compare_sliding_windows, compare, WINDOW_ROWS // 2)
    return apply_to_groups(
        buckets.drop("table", "n_dims"), ["group"], compare_bucket, schema
    )


def random_tiebreakers(rows: pa.Table) -> np.ndarray:
    """Return a deterministic pseudorandom tiebreaker for each row of a window. Values differ between LSH tables."""
    return mix64((rows["node"].to_numpy() ^ rows["group"].to_numpy()).view(np.uint64))


def _compute_signatures(embeddings: pa.Array) -> pa.Array:
    bits = np.zeros((len(embeddings), SIGNATURE_BITS), np.bool_)
    for rows, matrix in group_by_dimension(embeddings):
        shape = matrix.shape[1], SIGNATURE_BITS
        bits[rows] = matrix @ np.random.default_rng(shape).normal(size=shape) > 0
    return binary_array(
        np.packbits(bits), np.arange(len(bits) + 1) * SIGNATURE_BITS // 8
    )


def _unpack_bits(signatures: pa.Array) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(TextChunk.of(signatures).data, np.uint8)
    ).reshape(-1, SIGNATURE_BITS)


def _compare_sliding_windows(
    compare: WindowFunction, step: int, bucket: pa.Table
) -> pa.Table:
    """Sort a bucket by code and compare each block of ``step`` rows with itself and its adjacent blocks."""
    bucket = bucket.take(
        np.lexsort((random_tiebreakers(bucket), bucket["code"].to_numpy()))
    )
    results = []
    for start in range(0, len(bucket), step):
        window_start = max(start - step, 0)
        query_indices = np.arange(start, min(start + step, len(bucket))) - window_start
        results.append(compare(bucket[window_start : start + 2 * step], query_indices))
    return pa.concat_tables(results).combine_chunks()

"""Exact token counts, computed entirely map-side with a two-tier pre-token lookup.

The first tier is a small broadcast hash table with the token counts of the corpus's frequent pre-tokens.
The second is a per-worker cache, which calls the tokenizer when both tiers miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.hash_table import NOT_FOUND, HashTable
from tallyhouse.llm.slabs import (
    TextChunk,
    limit_arrow_batches,
    prefix_sums,
    chunked_udf,
    iter_text_chunks,
)
from tallyhouse.llm.tokenizing import Tokenizer

# Number of task summaries merged at a time.
MERGE_FAN_IN = 16

_SUMMARY_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), ("length", "<i4")])


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, lookup_table: HashTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer library produces for each full text.

    ``lookup_table`` must come from :func:`frequent_pretokens` with the same tokenizer, and is built from ``docs``
    by default. It only affects performance, so a table from an earlier run can be reused to save a pass. Null and
    empty texts have 0 tokens. All rows are preserved, including duplicates; an existing ``n_tokens`` is replaced.
    """
    lookup_table = lookup_table or frequent_pretokens(docs, tokenizer)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (lookup_table.keys, lookup_table.values)
    )

    def count_chunk_tokens(chunk: TextChunk) -> pa.Array:
        encoder = tokenizer.encoder()
        pretokens = encoder.pretokens(chunk)
        fingerprints = pretokens.fingerprints()
        lengths = HashTable(*broadcast_table.value).get(fingerprints)
        misses = np.flatnonzero(lengths == NOT_FOUND)
        lengths[misses] = encoder.lengths(pretokens, fingerprints, misses)
        return pa.array(np.diff(prefix_sums(lengths)[pretokens.firsts]))

    return docs.withColumn(
        "n_tokens", chunked_udf(docs.sparkSession, count_chunk_tokens, "bigint")("text")
    )


def frequent_pretokens(
    docs: DataFrame, tokenizer: Tokenizer, size: int = 1 << 16
) -> HashTable:
    """Build a lookup table of token counts for up to ``size`` frequent pre-tokens, using 24 bytes per entry.

    Each task keeps a bounded summary of its heavy hitters. Only these summaries are shuffled, in a tree reduction.
    """
    limit_arrow_batches(docs.sparkSession)
    summaries = docs.select("text").mapInArrow(
        partial(_summarize_heavy_hitters, tokenizer, size), "summary binary"
    )
    n_summaries = summaries.rdd.getNumPartitions()
    while n_summaries > MERGE_FAN_IN:
        n_summaries = -(-n_summaries // MERGE_FAN_IN)
        repartitioned = summaries.withColumn(
            "task", spark_partition_id()
        ).repartitionById(n_summaries, "task")
        summaries = repartitioned.mapInArrow(
            partial(_merge_summaries, size), "summary binary"
        )
    entries = _select_heavy_hitters(
        (np.frombuffer(row.summary, _SUMMARY_DTYPE) for row in summaries.collect()),
        size,
    )
    table = HashTable.with_room_for(len(entries))
    table.insert(entries["key"].copy(), entries["length"])
    return table


def _summarize_heavy_hitters(
    tokenizer: Tokenizer, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = (
        _count_repeated_pretokens(chunk, tokenizer)
        for batch in batches
        for _, chunk in iter_text_chunks(batch["text"])
    )
    yield pa.record_batch(
        {"summary": [_select_heavy_hitters(summaries, size).tobytes()]}
    )


def _merge_summaries(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = (
        np.frombuffer(summary.as_py(), _SUMMARY_DTYPE)
        for batch in batches
        for summary in batch["summary"]
    )
    yield pa.record_batch(
        {"summary": [_select_heavy_hitters(summaries, size).tobytes()]}
    )


def _count_repeated_pretokens(chunk: TextChunk, tokenizer: Tokenizer) -> np.ndarray:
    """Count the pre-tokens that occur more than once in a chunk. Singletons are dropped, as in lossy counting."""
    encoder = tokenizer.encoder()
    pretokens = encoder.pretokens(chunk)
    fingerprints = pretokens.fingerprints()
    order = np.argsort(fingerprints)
    keys, counts = np.unique(fingerprints[order], return_counts=True)
    is_repeated = counts > 1
    lengths = encoder.lengths(
        pretokens, fingerprints, order[prefix_sums(counts)[:-1][is_repeated]]
    )
    return np.rec.fromarrays(
        [keys[is_repeated], counts[is_repeated], lengths], _SUMMARY_DTYPE
    )


def _select_heavy_hitters(summaries: Iterable[np.ndarray], size: int) -> np.ndarray:
    merged = np.empty(0, _SUMMARY_DTYPE)
    for batch in batched(summaries, MERGE_FAN_IN):
        entries = np.concatenate([merged, *batch])
        _, first_indices, inverse = np.unique(
            entries["key"], return_index=True, return_inverse=True
        )
        merged = entries[first_indices]
        merged["count"] = np.bincount(inverse, entries["count"])
        if len(merged) > size:
            merged = merged[np.sort(np.argpartition(-merged["count"], size)[:size])]
    return merged

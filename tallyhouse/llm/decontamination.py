"""Detect and remove benchmark contamination in training text.

The hashes of all benchmark windows (word n-grams) are broadcast. Each document's windows are hashed and looked up
within its partition, and every hash match is verified against the actual words, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.llm.columns import replace_spans, text_or_empty, wrap_in_struct
from tallyhouse.llm.slabs import (
    ALPHANUMERIC,
    TextChunk,
    Spans,
    prefix_sums,
    chunked_udf,
    struct_array,
    window_hashes,
)
from tallyhouse.operators.joins import materialize_with_stats
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.runtime import materialize

# A prefilter indexed by the leading hash bits rejects most document windows with a single lookup.
FILTER_SLOTS_PER_WINDOW = 16
MIN_FILTER_SLOTS = 1 << 20

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CONTAMINATION_SCHEMA = "struct<n_words: bigint, n_hit: bigint, item_ids: array<bigint>, spans: array<struct<start: int, end: int>>>"

ItemIds = frozenset[int | None]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``contamination`` struct: ``n_words``, ``n_hit``, and the matched ``item_ids`` (sorted) and byte ``spans``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or all words of a shorter item. A
    document word counts as a hit if it falls within any occurrence of a window.

    At most ``max_benchmark_bytes`` of items, plus one item, are indexed and broadcast at a time. A larger
    benchmark is split into shards and takes one pass over the documents per shard, with the same result.

    Null and empty texts have no words in either input. An item with a null id produces hits but is omitted from
    ``item_ids``, and duplicate ids are listed once. Duplicate document rows are preserved.
    """
    annotated_docs = _mark_contamination(docs, benchmark, window, max_benchmark_bytes)
    return annotated_docs.select(
        col("row").withField("contamination", col("found")).alias("row")
    ).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = 10,
    max_benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, or remove only their contaminated spans.

    The columns are preserved, and clean rows are returned unchanged, including those with null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated_docs = _mark_contamination(docs, benchmark, window, max_benchmark_bytes)
    if remove == "documents":
        return annotated_docs.where("found.n_hit = 0").select("row.*")
    cleaned_text = replace_spans(col("row.text"), col("found.spans"), "")
    return annotated_docs.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _WindowIndex:
    """Index of benchmark windows, sorted by hash. Each window is a byte range of the space-separated ``words``."""

    flags: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[int | None]
    words: bytes
    lengths: set[int]

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> _WindowIndex:
        words = TextChunk.of(benchmark["text"].combine_chunks()).words(ALPHANUMERIC)
        item_indices = words.texts()
        lengths = np.minimum(words.counts(), window)[item_indices]
        window_starts = np.flatnonzero(
            np.arange(len(item_indices)) + lengths <= words.firsts[item_indices + 1]
        )
        hashes = np.empty(len(window_starts), np.uint64)
        for length, all_hashes in window_hashes(words.fingerprints(), window):
            length_mask = lengths[window_starts] == length
            hashes[length_mask] = all_hashes[window_starts[length_mask]]
        order = np.argsort(hashes)
        window_starts = window_starts[order]
        hashes = hashes[order]

        prefilter = np.zeros(
            max(
                1 << (FILTER_SLOTS_PER_WINDOW * len(hashes)).bit_length(),
                MIN_FILTER_SLOTS,
            ),
            np.bool_,
        )
        prefilter[_leading_bits(hashes, prefilter)] = True
        byte_offsets = prefix_sums(words.ends - words.starts + 1).astype(np.int32)
        return cls(
            flags=prefilter,
            hashes=hashes,
            starts=byte_offsets[window_starts],
            ends=byte_offsets[window_starts + lengths[window_starts]] - 1,
            items=item_indices[window_starts].astype(np.int32),
            item_ids=benchmark["item_id"].to_pylist(),
            words=b" ".join(words.contents(slice(None))),
            lengths=set(np.unique(lengths).tolist()),
        )

    def occurrences(self, words: Spans) -> Iterator[tuple[int, slice, ItemIds]]:
        """Yield the document index, word range and item ids of every verified window match.

        Many items may share a passage, such as an instruction, so the matching ids are cached per n-gram.
        """
        ids_by_ngram: dict[bytes, ItemIds] = {}
        for length, hashes in window_hashes(
            words.fingerprints(), max(self.lengths, default=0)
        ):
            if length not in self.lengths:
                continue
            window_starts = np.flatnonzero(
                self.flags.take(_leading_bits(hashes, self.flags))
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[window_starts], side)
                for side in ("left", "right")
            )
            doc_indices = np.searchsorted(words.firsts, window_starts, "right") - 1
            is_candidate = (low < high) & (
                window_starts + length <= words.firsts[doc_indices + 1]
            )
            for doc_idx, start, *index_bounds in np.column_stack(
                [doc_indices, window_starts, low, high]
            )[is_candidate].tolist():
                word_range = slice(start, start + length)
                ngram = b" ".join(words.contents(word_range))
                if ngram not in ids_by_ngram:
                    matches = (
                        i
                        for i in range(*index_bounds)
                        if ngram == self.words[self.starts[i] : self.ends[i]]
                    )
                    ids_by_ngram[ngram] = frozenset(
                        self.item_ids[self.items[i]] for i in matches
                    )
                if ids_by_ngram[ngram]:
                    yield doc_idx, word_range, ids_by_ngram[ngram]


def _leading_bits(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(prefilter).bit_length())).view(np.int64)


def _mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches across all benchmark shards in ``found``."""
    spark = docs.sparkSession
    annotated_docs = wrap_in_struct(docs, found=lit(None).cast(_CONTAMINATION_SCHEMA))
    for shard_idx, shard in enumerate(_split_benchmark(benchmark, max_bytes)):
        broadcast_index = spark.sparkContext.broadcast(
            vars(_WindowIndex.of(shard.toArrow(), window))
        )
        scan_udf = chunked_udf(
            spark, partial(_scan_batch, broadcast_index), _CONTAMINATION_SCHEMA
        )
        annotated_docs = (
            materialize(annotated_docs) if shard_idx else annotated_docs
        ).withColumn("found", scan_udf("row.text", "found"))
    return annotated_docs


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = materialize_with_stats(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    )
    if items.n_bytes <= max_bytes:
        return [items.frame]
    items_with_totals = materialize(
        with_running_totals(
            items.frame, {"bytes": "40 + octet_length(text)"}, ["item_id", "text"]
        )
    )
    last_shard_idx = items_with_totals.first().total_bytes // max_bytes
    return [
        items_with_totals.where(f"running_bytes div {max_bytes} = {shard_idx}")
        for shard_idx in range(last_shard_idx + 1)
    ]


def _scan_batch(
    shared: Broadcast, slab: TextChunk, earlier: pa.StructArray
) -> pa.StructArray:
    """Match a text chunk against one benchmark shard and merge the hits with those from ``earlier`` shards."""
    words = slab.words(ALPHANUMERIC)
    hit_mask = np.zeros(len(words.starts), np.bool_)
    id_sets_by_doc: dict[int, set[ItemIds]] = {}
    for doc_idx, previous in enumerate(earlier.to_pylist()):
        if previous and previous["n_hit"]:
            id_sets_by_doc[doc_idx] = {frozenset(previous["item_ids"])}
            for span in previous["spans"]:
                start, end = np.searchsorted(
                    words.starts, slab.offsets[doc_idx] + [span["start"], span["end"]]
                )
                hit_mask[start:end] = True
    for doc_idx, word_range, matched_ids in _WindowIndex(**shared.value).occurrences(
        words
    ):
        hit_mask[word_range] = True
        id_sets_by_doc.setdefault(doc_idx, set()).add(matched_ids)

    n_hit = np.zeros(len(slab), np.int64)
    item_ids = [[]] * len(slab)
    spans = [[]] * len(slab)
    for doc_idx, id_sets in id_sets_by_doc.items():
        start, end = words.firsts[doc_idx : doc_idx + 2]
        hit_runs = start + np.flatnonzero(
            np.diff(hit_mask[start:end], prepend=False, append=False)
        ).reshape(-1, 2)
        byte_spans = (
            np.column_stack(
                [words.starts[hit_runs[:, 0]], words.ends[hit_runs[:, 1] - 1]]
            )
            - slab.offsets[doc_idx]
        )
        n_hit[doc_idx] = np.count_nonzero(hit_mask[start:end])
        item_ids[doc_idx], spans[doc_idx] = sorted(
            set().union(*id_sets) - {None}
        ), list(map(tuple, byte_spans.tolist()))
    return struct_array(
        n_words=words.counts(),
        n_hit=n_hit,
        item_ids=pa.array(item_ids, pa.list_(pa.int64())),
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )

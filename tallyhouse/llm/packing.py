"""Pack tokenized documents into fixed-length context windows with little padding and few splits.

Each document is split into full windows and a remainder. Bin packing runs only on the histogram of piece lengths,
which has at most ``capacity`` entries. Each piece's position is then derived from its rank among pieces of the same
length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    substring,
    transform,
    xxhash64,
)

from tallyhouse.functions.columns import named_exprs
from tallyhouse.llm.bin_slack import plan_windows
from tallyhouse.llm.slabs import (
    binary_array,
    limit_arrow_batches,
    concat_ranges,
    prefix_sums,
    iter_text_chunks,
)
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.runtime import create_literal_df, materialize

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_LAYOUT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, first_place bigint, per_window bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 1024,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    Each token of a document, including its ``end_id``, is in exactly one piece, binary-encoded as the tokenizer's
    ``id_type``. Sequence ids and offsets within a sequence are contiguous from 0. Pieces whose best window would
    exceed the ``max_padding`` fraction are instead concatenated into the final sequences and split at sequence
    boundaries, so only the last sequence can have more padding. With ``max_padding=1``, a document that fits in a
    window is never split.

    A null or empty text produces only ``end_id``. Duplicate rows and null ids are packed like any other rows, and
    ties are broken by a content hash. Other columns are ignored, and an empty input produces no pieces.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, end_id, capacity), _PIECE_SCHEMA
    )
    pieces = materialize(tokenized.withColumn("piece", monotonically_increasing_id()))
    piece_lengths = materialize(
        pieces.select(
            "piece", "length", xxhash64("doc_id", "start", "ids").alias("draw")
        )
    )

    histogram = dict(piece_lengths.groupBy("length").count().collect())
    layout = create_literal_df(
        spark,
        _LAYOUT_SCHEMA,
        list(_plan_layout(histogram, capacity, int(max_padding * capacity))),
    )
    positions = (
        lookup_join(
            with_row_numbers(piece_lengths, ["draw", "piece"], by=["length"]),
            layout,
            ["length"],
            "inner",
        )
        .withColumn("nth", expr("row_no - 1 - first_rank"))
        .where("nth >= 0 AND nth < n_pieces")
        .select(
            "piece",
            *named_exprs(
                place=f"first_place + nth div per_window * {capacity} + nth % per_window * length"
            ),
        )
    )
    return _split_at_sequence_boundaries(
        lookup_join(pieces, positions, ["piece"], "inner"),
        capacity,
        tokenizer.id_type.itemsize,
    )


def assemble_sequences(
    pieces: DataFrame, tokenizer: Tokenizer, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence with padded binary ``ids``, ``n_tokens``, and ``pieces`` for an attention mask."""
    padding = lit(np.full(capacity, pad_id, tokenizer.id_type).tobytes())
    sequences = pieces.groupBy("sequence_id").agg(
        *named_exprs(
            parts="sort_array(collect_list(struct(offset, length, doc_id, start, ids)))",
            n_tokens="sum(length)",
        )
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        substring(
            concat(token_ids, padding), 1, capacity * tokenizer.id_type.itemsize
        ).alias("ids"),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split(
    tokenizer: Tokenizer, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["text"]):
            token_ids, token_offsets = tokenizer.encoder().encode(chunk, end_id)
            doc_tokens = np.diff(token_offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(token_ids, prefix_sums(lengths)),
                }
            )


def _plan_layout(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[tuple[int, ...]]:
    """Yield a layout row per piece length and rank range. Positions are token offsets from the first window's start."""
    patterns, unplaced = plan_windows(histogram, capacity, max_slack)
    next_rank, window_start = Counter(), 0
    for pattern in patterns:
        position = window_start
        for length, count in pattern.counts.items():
            yield length, next_rank[length], count * pattern.repeats, position, count
            next_rank[length] += count * pattern.repeats
            position += length * count
        window_start += capacity * pattern.repeats
    position = window_start
    for length, count in unplaced.items():
        yield length, next_rank[length], count, position, count
        position += length * count


def _split_at_sequence_boundaries(
    pieces: DataFrame, capacity: int, id_bytes: int
) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    remaining = f"{capacity} - place % {capacity}"
    splits_expr = f"array((0L AS skip, least(length, {remaining}) AS size), ({remaining} AS skip, length - ({remaining}) AS size))"
    return (
        pieces.select("*", inline(expr(splits_expr)))
        .where("size > 0")
        .select(
            "doc_id",
            *named_exprs(start="start + skip", length="size"),
            "doc_tokens",
            *named_exprs(
                sequence_id=f"(place + skip) div {capacity}",
                offset=f"(place + skip) % {capacity}",
                ids=f"substring(ids, int(skip) * {id_bytes} + 1, int(size) * {id_bytes})",
            ),
        )
    )

"""Vectorized tokenization and hashing with NumPy, over chunks of whole texts stored in one byte buffer.

Processing half a megabyte at a time keeps temporary arrays in the CPU cache, and makes a task's memory
usage depend on its longest text rather than on its partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 19
ARROW_BATCH_BYTES = 2 << 20

_LANE_BYTES = 8
_LONG_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Lookup tables marking which bytes are part of a word. Both include every byte of a non-ASCII character.
NOT_WHITESPACE = bytes(byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class TextChunk:
    """Consecutive texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextChunk:
        """Build a chunk from all texts in an Arrow array, treating nulls as empty strings."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def words(self, word_bytes: bytes) -> Spans:
        """Tokenize each text into maximal runs of the bytes marked in ``word_bytes``, lowercasing ASCII letters."""
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(word_bytes) + b"\0", np.bool_
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return Spans(
            self.data.lower(), starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a chunk. Spans in the slice ``firsts[i]:firsts[i + 1]`` belong to text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.firsts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def contents(self, selection: np.ndarray | slice) -> list[bytes]:
        """Return the bytes of the selected spans."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[selection].tolist(), self.ends[selection].tolist()
            )
        ]

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full content."""
        lanes = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(_LANE_BYTES), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lanes[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending_spans = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_SPAN_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending_spans] - offset
            lane = lanes[self.starts[pending_spans] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_spans] = mix64(hashes[pending_spans] + lane)
            pending_spans = pending_spans[remaining_bytes > _LANE_BYTES]
        hashes[pending_spans] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.contents(pending_spans)), np.uint64
        )
        return hashes


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, TextChunk]]:
    """Split an array into chunks of whole texts, yielding each row slice and chunk. Nulls are treated as empty."""
    for rows in slice_by_bytes(pc.binary_length(texts).fill_null(0).to_numpy()):
        yield rows, TextChunk.of(texts[rows])
    # Python workers are reused, so Arrow's allocator would otherwise retain one job's peak memory in all later jobs.
    pa.default_memory_pool().release_unused()


def slice_by_bytes(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``CHUNK_BYTES``."""
    chunk_starts = np.flatnonzero(
        np.diff(prefix_sums(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    return starmap(slice, pairwise([*chunk_starts.tolist(), len(sizes)]))


def chunked_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on each chunk of its first column and the same rows of the others."""
    limit_arrow_batches(spark)

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        return pa.concat_arrays(
            [
                function(chunk, *(column[rows] for column in other_columns))
                for rows, chunk in iter_text_chunks(texts)
            ]
        )

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return arrow_udf(apply_to_chunks, result_type).asNondeterministic()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def window_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes of the n-grams starting at every position.

    The caller must discard n-grams that cross text boundaries. The output array is reused between iterations.
    """
    padded = np.concatenate([word_hashes, np.zeros(max_length, np.uint64)])
    hashes = np.zeros(len(word_hashes), np.uint64)
    for length in range(1, max_length + 1):
        hashes += padded[length - 1 : length - 1 + len(word_hashes)]
        hashes *= GOLDEN_GAMMA
        yield length, hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)

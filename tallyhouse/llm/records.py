"""Read and write token ids as length-delimited binary records, with a separate offset index for random access.

Records use TFRecord framing: an 8-byte payload length, the masked CRC-32C of those bytes, the payload, and its
masked CRC-32C, all little-endian. The payload is one document's token ids, using 2 bytes each if the vocabulary
allows and 4 otherwise. Data files are stored in ``<path>/records``, and ``<path>/index`` is a Parquet table with
one row per record.

Each task attempt writes a uniquely named file, and only files referenced by the committed index are read. A failed
or duplicate attempt can therefore leave an orphaned file, but never an incorrect record.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.crc32c import masked_crc32c
from tallyhouse.llm.slabs import (
    binary_array,
    limit_arrow_batches,
    slice_by_bytes,
    iter_text_chunks,
)
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.operators.joins import lookup_join, materialize_with_stats
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.runtime import as_uri

INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint, id_bytes int, tokens_before bigint"
TOKENS_PER_READ_TASK = 16 << 20

_HEADER = "<QI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_FRAME_BYTES = _HEADER_BYTES + 4


def write_records(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    end_id: int,
    text_bytes_per_file: int = 64 << 20,
) -> None:
    """Write each document's token ids and ``end_id`` as one record to a new directory, in ascending ``doc_id`` order.

    ``path`` must be on a file system accessible to both Spark and PyArrow. A null or empty text produces a record
    containing only ``end_id``. Null ids sort first; rows with the same id are all written, ordered by text hash.
    Other columns are ignored, and an empty input produces an empty index.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_files = (
        texts.agg(F.sum(octet_length("text") + _FRAME_BYTES)).first()[0] or 0
    ) // text_bytes_per_file + 1
    # Use the input partition id as the final tiebreaker so that a long run of identical rows can span files.
    keyed = texts.select(
        "*", *named_exprs(text_hash="xxhash64(text)", origin="spark_partition_id()")
    )
    partitioned = keyed.repartitionByRange(n_files, "doc_id", "text_hash", "origin")
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    index = sorted_texts.mapInArrow(
        partial(_write_file, tokenizer, end_id, f"{as_uri(path)}/records"), INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record with its ``file``, byte ``offset`` in that file, and global token offset ``start``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    tokens_per_file = materialize_with_stats(
        index.groupBy("file").agg(*named_exprs(tokens="sum(n_tokens)"))
    ).frame
    running_totals = with_running_totals(
        tokens_per_file, {"tokens": "tokens"}, ["file"]
    )
    with_file_start = lookup_join(
        index,
        running_totals.select(
            "file", *named_exprs(file_start="running_tokens - tokens")
        ),
        ["file"],
    )
    return with_file_start.withColumn("start", expr("file_start + tokens_before")).drop(
        "file_start", "tokens_before"
    )


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` (little-endian 32-bit integers).

    Records are returned in file order, or in a reproducible random order if ``shuffle_seed`` is set. Only the index
    is shuffled. A record with an invalid length or checksum raises an error.
    """
    index = read_index(spark, path)
    n_tasks = (index.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_READ_TASK + 1
    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [xxhash64(lit(shuffle_seed), "start"), "start"]
    )
    sorted_index = index.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return sorted_index.mapInArrow(
        partial(_read_record_batches, f"{as_uri(path)}/records"), schema
    )


def frame(payloads: list[bytes]) -> bytes:
    """Encode payloads as consecutive records with TFRecord framing."""
    length_crcs = masked_crc32c(
        [struct.pack("<Q", len(payload)) for payload in payloads]
    )
    return b"".join(
        struct.pack(_HEADER, len(payload), length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, length_crcs.tolist(), masked_crc32c(payloads).tolist()
        )
    )


def decode_records(content: bytes) -> list[bytes]:
    """Return the payloads of consecutive complete records, validating every length and checksum."""
    payloads, position = [], 0
    while position + _FRAME_BYTES <= len(content):
        length, _ = struct.unpack_from(_HEADER, content, position)
        payloads.append(
            content[position + _HEADER_BYTES : position + _HEADER_BYTES + length]
        )
        position += length + _FRAME_BYTES
    if frame(payloads) != content:
        raise ValueError("a record is cut off or does not match its checksum")
    return payloads


def _write_file(
    tokenizer: Tokenizer, end_id: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    file_name = f"part-{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.tfrecord"
    id_bytes = tokenizer.id_type.itemsize
    tokens_written = 0
    with fs.open_output_stream(f"{root}/{file_name}") as stream:
        for batch in chain([first_batch], batches):
            for rows, chunk in iter_text_chunks(batch["text"]):
                token_ids, token_offsets = tokenizer.encoder().encode(chunk, end_id)
                byte_offsets = (
                    stream.tell()
                    + token_offsets[:-1] * id_bytes
                    + np.arange(len(chunk)) * _FRAME_BYTES
                )
                stream.write(frame(binary_array(token_ids, token_offsets).to_pylist()))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "file": pa.repeat(file_name, len(chunk)),
                        "offset": byte_offsets,
                        "n_tokens": np.diff(token_offsets),
                        "id_bytes": np.full(len(chunk), id_bytes, np.int32),
                        "tokens_before": tokens_written + token_offsets[:-1],
                    }
                )
                tokens_written += len(token_ids)


def _read_record_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the indexed records in chunks sized by byte count."""
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        sizes = (
            batch["n_tokens"].to_numpy() * batch["id_bytes"].to_numpy() + _FRAME_BYTES
        )
        for rows in slice_by_bytes(sizes):
            payloads = decode_records(
                b"".join(_read_byte_ranges(fs, root, batch[rows], sizes[rows]))
            )
            if [len(payload) + _FRAME_BYTES for payload in payloads] != sizes[
                rows
            ].tolist():
                raise ValueError("the records do not match their index")
            payloads_with_widths = zip(payloads, batch["id_bytes"][rows].to_pylist())
            token_ids = [
                np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes()
                for payload, width in payloads_with_widths
            ]
            yield batch[rows].select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", pa.array(token_ids)
            )


def _read_byte_ranges(
    fs: FileSystem, root: str, index: pa.RecordBatch, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of the indexed records, coalescing adjacent records into a single read."""
    file_names = index["file"].to_numpy(zero_copy_only=False)
    starts = index["offset"].to_numpy()
    ends = starts + sizes
    run_boundaries = 1 + np.flatnonzero(
        (file_names[1:] != file_names[:-1]) | (starts[1:] != ends[:-1])
    )
    for run_start, run_end in pairwise([0, *run_boundaries, len(index)]):
        with fs.open_input_file(f"{root}/{file_names[run_start]}") as stream:
            yield stream.read_at(
                ends[run_end - 1] - starts[run_start], starts[run_start]
            )

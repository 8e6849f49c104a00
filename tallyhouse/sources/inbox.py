"""List, filter and read landed files as DataFrame rows.

Every load takes a DataFrame with one row per file in an inbox: ``folder``, ``file_name``, ``modified_at``
and a unique ``file_id``. A table populated by a landing service also has ``file_bytes``. A directory listing has
``file_uri`` and ``file_size`` instead, and each file is opened only by the task that needs it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.text import has_affixes
from tallyhouse.operators.joins import lookup_join, materialize_with_stats
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.runtime import (
    as_uri,
    create_literal_df,
    materialize,
    materialize_with_count,
    estimate_num_tasks,
    num_tasks_for_rows,
    num_tasks_for_bytes,
)
from tallyhouse.sources.tables import read_table

FILE_KEY = ("folder", "file_name")
FILE_RECENCY_COLUMNS = ("modified_at", "file_id")
# A file with the same name but a new modification time counts as a new delivery.
DELIVERY_KEY = (*FILE_KEY, "modified_at")
FOLDERS_PER_TASK = 100

_ENTRY_SCHEMA = (
    "entry string, is_file boolean, modified_micros bigint, file_size bigint"
)


def filter_by_inbox(landed_files: DataFrame, inbox: str) -> DataFrame:
    """Return the files that belong to ``inbox``."""
    return landed_files.where(col("inbox") == inbox).drop("inbox")


def read_inbox(spark: SparkSession, data_dir: str, inbox: str) -> DataFrame:
    """Read the files for ``inbox`` from the ``landed_files`` table."""
    return filter_by_inbox(read_table(spark, data_dir, "landed_files"), inbox)


def scan_directory(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot the file listing under ``path``, which need not exist. ``folder`` is the relative parent path.

    Tasks list subdirectories with PyArrow because Spark's listing omits empty and hidden files, and the latest
    delivery may be empty. ``file_id`` is the relative path, so timestamp ties go to the name that sorts last.
    """
    root = as_uri(path)
    root_df = create_literal_df(spark, "entry string", [("",)])
    children, n_entries = materialize_with_count(
        root_df.mapInArrow(partial(_list_entries, root, False), _ENTRY_SCHEMA)
    )
    folders = children.where("NOT is_file").repartition(
        num_tasks_for_rows(spark, n_entries, FOLDERS_PER_TASK), "entry"
    )
    entries = children.union(
        folders.mapInArrow(partial(_list_entries, root, True), _ENTRY_SCHEMA)
    )
    uri = concat(
        lit(f"{root}/"),
        expr("replace(replace(url_encode(entry), '+', '%20'), '%2F', '/')"),
    )
    metadata_columns = named_exprs(
        file_id="entry",
        folder=r"regexp_replace(entry, '/?[^/]*\\z', '')",
        file_name="substring_index(entry, '/', -1)",
        modified_at="CAST(timestamp_micros(modified_micros) AS timestamp_ntz)",
    )
    return materialize(
        entries.where("is_file").select(
            *metadata_columns, uri.alias("file_uri"), "file_size"
        )
    )


def filter_files_by_name(files: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Return the files whose names match ``prefix`` and ``suffix``, ignoring case."""
    return files.where(has_affixes("file_name", prefix, suffix))


def get_latest_file_metadata(files: DataFrame) -> DataFrame:
    """Return the name, modification time and id of each folder's latest file, without reading its content."""
    return latest_per_key(
        files.select(*FILE_KEY, *FILE_RECENCY_COLUMNS), ["folder"], FILE_RECENCY_COLUMNS
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file in each folder, breaking ties by highest file id."""
    return _filter_by_file_ids(files, get_latest_file_metadata(files))


def get_pending_files(files: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the files whose ``DELIVERY_KEY`` has no match in ``receipts``."""
    return _filter_by_file_ids(
        files, files.join(receipts, list(DELIVERY_KEY), "left_anti")
    )


def content_column(files: DataFrame) -> str:
    """Return the name of the column whose values can be passed to :func:`open_content`."""
    return "file_bytes" if "file_bytes" in files.columns else "file_uri"


def open_content(content: pa.Scalar) -> pa.NativeFile:
    """Open an input stream from a file's bytes or URI."""
    if isinstance(content, pa.StringScalar):
        fs, path = FileSystem.from_uri(content.as_py())
        return fs.open_input_file(path)
    return pa.BufferReader(content.as_buffer())


def estimate_read_tasks(files: DataFrame) -> int:
    """Estimate the number of tasks needed to read the files' content."""
    if content_column(files) == "file_bytes":
        return estimate_num_tasks(files)
    return num_tasks_for_bytes(
        files.sparkSession, files.agg(F.sum("file_size")).first()[0] or 0
    )


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Add ``file_bytes`` if missing. Files are read once and materialized, so all consumers see the same content."""
    if content_column(files) == "file_bytes":
        return files

    @arrow_udf("binary")
    def read(uris: pa.Array) -> pa.Array:
        return pa.array([read_content(uri) for uri in uris], pa.binary())

    return materialize(
        files.repartition(estimate_read_tasks(files), *FILE_KEY).withColumn(
            "file_bytes", read("file_uri")
        )
    )


def read_content(content: pa.Scalar) -> bytes:
    """Read an entire file as bytes."""
    with open_content(content) as stream:
        return stream.read()


def _filter_by_file_ids(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter ``files`` to the ids in ``selected_files``, materializing the ids first without any file content.

    The id range is pushed down to the scan, which can then skip files that landed earlier. Filtering on
    ``modified_at`` would not help: Spark does not push ``timestamp_ntz`` predicates down to Parquet.
    """
    ids = materialize_with_stats(
        selected_files.select("file_id"), lowest="min(file_id)", highest="max(file_id)"
    )
    in_range = col("file_id").between(ids.facts["lowest"], ids.facts["highest"])
    return lookup_join(files.where(in_range), ids, ["file_id"], "left_semi")


def _list_entries(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for folder in (
        folder for batch in batches for folder in batch["entry"].to_pylist()
    ):
        selector = FileSelector(
            f"{base_path}/{folder}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        if entries := [
            info
            for info in fs.get_file_info(selector)
            if info.is_file or info.type == FileType.Directory
        ]:
            yield pa.record_batch(
                {
                    "entry": [
                        info.path.removeprefix(f"{base_path}/") for info in entries
                    ],
                    "is_file": [info.is_file for info in entries],
                    "modified_micros": [
                        (info.mtime_ns or 0) // 1000 for info in entries
                    ],
                    "file_size": [info.size or 0 for info in entries],
                }
            )

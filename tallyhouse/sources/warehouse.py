"""Output tables stored as plain Parquet folders and published through atomic commits.

Overwriting a Parquet path deletes the old rows before the new ones are durable, and cannot update two
tables atomically. Instead, each write is staged in a new folder, and a small JSON manifest then lists the
folders that make up each table. A job that fails before publishing the manifest has no visible effect.
Folders are never deleted. Only one job may write to a location at a time.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.operators.joins import materialize_with_stats, upserted
from tallyhouse.runtime import (
    estimate_num_tasks,
    run_concurrently,
    new_scratch_path,
    num_tasks_for_bytes,
)
from tallyhouse.sources.targets import Mode, Tables, Target, align_columns, check_mode

# Compact this many appended folders of one generation into one folder of the next, to keep the folder count low.
FOLDERS_PER_MERGE = 32


@dataclass(frozen=True)
class StagedWrite:
    """The schema and data folders of a write, which readers cannot see until it is committed."""

    schema: StructType
    folders: Sequence[str]


class Warehouse(Target):
    """Parquet tables stored under ``root``, which defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._lock = threading.RLock()
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "progress": {}}

    def tables(self) -> list[str]:
        return sorted(self._current()["tables"])

    def progress(self, job: str) -> Any:
        """Return the last committed progress for ``job``, or None."""
        return self._current()["progress"].get(job)

    def write(self, tables: Tables, mode: Mode) -> Tables:
        check_mode(mode)
        self.commit(**{mode: tables})
        published = {name: self._published(name) for name in tables}
        return {
            name: self._load(table.schema, table.folders[-1:])
            for name, table in published.items()
        }

    def update(
        self, name: str, assignments: Mapping[str, Column], where: Column | None = None
    ) -> None:
        """Update columns in all rows, or only in rows matching ``where``. Column types are preserved."""
        df = self.read(name)
        if where is not None:
            assignments = {
                column: when(where, value).otherwise(as_column(column))
                for column, value in assignments.items()
            }
        self.commit(
            replace={name: align_columns(df.withColumns(dict(assignments)), df.schema)}
        )

    def upserted(self, name: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the result of upserting ``changes`` into the table on ``keys``, without committing it."""
        return (
            upserted(self.read(name), changes, keys)
            if name in self.tables()
            else changes
        )

    def stage(self, name: str, df: DataFrame, generation: int = 0) -> StagedWrite:
        """Write ``df`` to a new folder for a later commit to publish."""
        folder = f"{name}/{generation}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return StagedWrite(df.schema, [folder])

    def stage_merge(
        self,
        name: str,
        changes: DataFrame,
        partition_expr: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> StagedWrite:
        """Stage a rewrite of the partitions affected by ``changes``, using ``merge_fn(existing_df, changes)``.

        ``partition_expr`` is a SQL expression that maps each row to one of at most a few thousand integers, such as
        its day or a bucket of its key. Other partitions are neither read nor written.
        """
        incoming = materialize_with_stats(
            changes, slices=f"collect_set({partition_expr})"
        )
        affected = tuple(
            f"/slice={partition_id}" for partition_id in incoming.facts["slices"]
        )
        table = self._published(name) or StagedWrite(changes.schema, [])
        unchanged = {
            folder
            for folder in table.folders
            if "/slice=" in folder and not folder.endswith(affected)
        }
        existing_df = self._load(
            table.schema,
            [folder for folder in table.folders if folder not in unchanged],
        )
        merged = merge_fn(existing_df, incoming.frame)

        parent = f"{name}/{uuid.uuid4().hex}"
        n_tasks = max(
            estimate_num_tasks(existing_df),
            num_tasks_for_bytes(self.spark, incoming.n_bytes),
        )
        salt = pmod(
            xxhash64(*map(as_column, merged.columns)),
            lit(math.ceil(n_tasks / max(len(affected), 1))),
        )
        partitioned_df = merged.withColumn("slice", expr(partition_expr)).repartition(
            n_tasks, "slice", salt
        )
        partitioned_df.write.partitionBy("slice").parquet(f"{self.root}/{parent}")
        return StagedWrite(
            merged.schema,
            sorted(
                [*unchanged, *(f for f in self._children(parent) if "/slice=" in f)]
            ),
        )

    def commit(
        self,
        replace: Mapping[str, DataFrame | StagedWrite] | None = None,
        append: Tables | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and record job progress."""
        replace, append = replace or {}, append or {}
        if replace.keys() & append.keys():
            raise ValueError("a table cannot be replaced and appended to in one commit")
        writes = {
            name: partial(self.stage, name, df)
            for name, df in replace.items()
            if isinstance(df, DataFrame)
        }
        writes |= {
            name: partial(self._stage_append, name, df) for name, df in append.items()
        }
        entries = {
            name: {
                "schema": table.schema.toNullable().jsonValue(),
                "folders": list(table.folders),
            }
            for name, table in {
                **replace,
                **run_concurrently(self.spark, writes),
            }.items()
        }
        with self._lock:
            state = self._current()
            new_progress = {**state["progress"], **(progress or {})}
            self._publish(
                {
                    "version": state["version"] + 1,
                    "tables": state["tables"] | entries,
                    "progress": new_progress,
                }
            )

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded and uncommitted folders. They are safe to delete only while no job is running."""
        referenced = {
            folder.partition("/slice=")[0] for folder in self._published(name).folders
        }
        return sorted(
            f"{self.root}/{folder}"
            for folder in self._children(name)
            if folder not in referenced
        )

    def _stage_append(self, name: str, df: DataFrame) -> StagedWrite:
        """Stage an append, compacting existing folders as needed. The folder with the new rows is listed last."""
        table = self._published(name)
        if table is None:
            return self.stage(name, df)
        appended = self.stage(name, align_columns(df, table.schema))
        folders, generation = list(table.folders), 0
        while (
            len(
                to_compact := [
                    f for f in folders if f.startswith(f"{name}/{generation}-")
                ]
            )
            >= FOLDERS_PER_MERGE
        ):
            generation += 1
            compacted = self.stage(
                name, self._load(table.schema, to_compact), generation
            )
            folders = [*(f for f in folders if f not in to_compact), *compacted.folders]
        return StagedWrite(table.schema, [*folders, *appended.folders])

    def _published(self, name: str) -> StagedWrite | None:
        table = self._current()["tables"].get(name)
        return table and StagedWrite(
            StructType.fromJson(table["schema"]), table["folders"]
        )

    def _stored(self, name: str) -> DataFrame | None:
        table = self._published(name)
        return table and self._load(table.schema, table.folders)

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _children(self, folder: str) -> list[str]:
        entries = self._files.listStatus(self._path(f"{self.root}/{folder}"))
        return [f"{folder}/{entry.getPath().getName()}" for entry in entries]

    def _version_file(self, version: int) -> Any:
        return self._path(f"{self.root}/_version-{version:012}.json")

    def _current(self) -> dict[str, Any]:
        """Return the latest state. Versions are contiguous, so exponential search avoids a directory listing."""
        with self._lock:
            version, step = self._state["version"], 1
            while step:
                exists = self._files.exists(self._version_file(version + step))
                version, step = (
                    (version + step, 2 * step) if exists else (version, step // 2)
                )
            if version != self._state["version"]:
                stream = self._files.open(self._version_file(version))
                try:
                    self._state = json.loads(bytes(stream.readAllBytes()))
                finally:
                    stream.close()
            return self._state

    def _publish(self, state: Mapping[str, Any]) -> None:
        temp_path = self._path(f"{self.root}/_draft-{uuid.uuid4().hex}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        manifest_path = self._version_file(state["version"])
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(f"another job is writing to {self.root}")

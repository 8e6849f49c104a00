"""Run log that records the start and end of each job step.

It shares the process log's schema, so the anomaly report can be run on it: a failed step leaves
a start entry with no matching end entry.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import timestamp_lit
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.runtime import create_literal_df, materialize_with_count
from tallyhouse.sources.targets import Target

LOG_TABLE = "run_log"
LOG_SCHEMA = (
    "id bigint, name_pr string, folder string, status string, created_at timestamp_ntz"
)
STATUS = "done"


class RunLog:
    """Creates log entries with increasing ids, timestamped as ``as_of`` plus the elapsed time."""

    def __init__(self, target: Target, as_of: datetime):
        self._target = target
        self._as_of = as_of
        self._started = time.monotonic()
        self._last_id = 0
        if LOG_TABLE in target.tables():
            self._last_id = target.read(LOG_TABLE).agg(F.max("id")).first()[0] or 0

    def entries(self, *names: str) -> DataFrame:
        """Build log entries for the caller to commit together with the changes they describe."""
        first_id = self._take_ids(len(names))
        rows = [
            (first_id + offset, name, None, STATUS, self._now())
            for offset, name in enumerate(names)
        ]
        return create_literal_df(self._target.spark, LOG_SCHEMA, rows).coalesce(1)

    def start_folders(
        self, step_name: str, folders: DataFrame
    ) -> Callable[[], DataFrame]:
        """Log ``<step_name>_start`` for each ``folder`` of a load that processes folders independently.

        Returns a function that builds the matching end entries. The caller decides which of them to commit.
        """
        numbered_folders, n_folders = materialize_with_count(
            with_row_numbers(folders.select("folder"), ["folder"])
        )

        def build_entries(name: str) -> DataFrame:
            return numbered_folders.select(
                (col("row_no") + (self._take_ids(n_folders) - 1)).alias("id"),
                lit(name).alias("name_pr"),
                "folder",
                lit(STATUS).alias("status"),
                timestamp_lit(self._now()).alias("created_at"),
            )

        start_name, end_name = step_names(step_name)
        self._target.append(LOG_TABLE, build_entries(start_name))
        return partial(build_entries, end_name)

    @contextmanager
    def step(self, step_name: str) -> Iterator[None]:
        """Log ``<step_name>_start`` on entry, and ``<step_name>_end`` only if the block succeeds."""
        start_name, end_name = step_names(step_name)
        self._target.append(LOG_TABLE, self.entries(start_name))
        yield
        self._target.append(LOG_TABLE, self.entries(end_name))

    def _take_ids(self, count: int) -> int:
        first_id = self._last_id + 1
        self._last_id += count
        return first_id

    def _now(self) -> datetime:
        return self._as_of + timedelta(seconds=time.monotonic() - self._started)


def step_names(step_name: str) -> list[str]:
    """Return the names of a step's start and end log entries."""
    return [f"{step_name}_start", f"{step_name}_end"]

"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import named_exprs

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_BYTES_PER_TASK = 64 * 1024
MAX_BYTES_PER_TASK = 16 * 1024 * 1024
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which lasts
    as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def as_uri(path: str) -> str:
    """Convert a directory path to a URI for PyArrow. Paths without a scheme are treated as local."""
    return (
        path if "://" in path else Path(path.removeprefix("file:")).absolute().as_uri()
    ).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate SQL aggregates over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *named_exprs(**aggregates)))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows="count(*)")
    return materialized_df, metrics["rows"]


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def num_tasks_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the smallest positive multiple of the core count that keeps tasks within ``rows_per_task``."""
    cores = core_count(spark)
    return cores * max(math.ceil(rows / rows_per_task / cores), 1)


def num_tasks_for_bytes(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` bytes: one per core, unless the input is very small or very large."""
    return min(
        max(size // MAX_BYTES_PER_TASK, core_count(spark)),
        size // MIN_BYTES_PER_TASK + 1,
    )


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the task count for ``df`` from its plan statistics, without running a job.

    Adaptive execution sizes tasks by compressed shuffle bytes, which produces oversized tasks when rows
    are repetitive or expensive to process. Size estimates multiply at every join, so the result exceeds
    the session's shuffle partition count only as far as the size of the source files justifies.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    estimated_tasks = num_tasks_for_bytes(spark, _estimated_bytes(plan))
    default_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark)
    )
    if estimated_tasks <= default_tasks:
        return estimated_tasks
    leaves = plan.collectLeaves()
    source_bytes = sum(
        _stored_bytes(spark, leaves.apply(i)) for i in range(leaves.size())
    )
    return min(
        estimated_tasks, max(num_tasks_for_bytes(spark, source_bytes), default_tasks)
    )


def _estimated_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _stored_bytes(spark: SparkSession, source: Any) -> int:
    """Return the total file size of a table or checkpoint, or 0 if unknown."""
    if (
        source.nodeName() == "LogicalRDD"
        and (checkpoint_dir := source.rdd().getCheckpointFile()).isDefined()
    ):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir.get())
        return (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .getContentSummary(path)
            .getLength()
        )
    size = _estimated_bytes(source)
    return size if size < _UNKNOWN_BYTES else 0


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently, waiting for all of them to finish before raising any failure."""
    if len(jobs) < 2:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}

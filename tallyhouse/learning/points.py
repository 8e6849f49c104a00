"""Materialized feature vectors for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.columns import named_exprs
from tallyhouse.runtime import (
    collect_bounded,
    core_count,
    materialize,
    materialize_with_metrics,
)

MIN_POINTS_PER_TASK = 1000
MAX_CLASSES = 1000
# Maximum number of partial sums merged by any one task or by the driver.
FAN_IN = 32

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


@dataclass(frozen=True)
class Points:
    """Materialized ``rows`` partitioned across the cores, with their ``count`` and number of ``dimensions``."""

    rows: DataFrame
    count: int
    dimensions: int
    partitions: int

    @classmethod
    def of(cls, df: DataFrame) -> Points:
        """Materialize ``df``, repartitioning only if it has too few partitions."""
        rows, metrics = materialize_with_metrics(
            df, count="count(*)", dimensions="coalesce(max(size(features)), 0)"
        )
        partitions = rows.rdd.getNumPartitions()
        target_partitions = min(
            core_count(df.sparkSession), metrics["count"] // MIN_POINTS_PER_TASK
        )
        if partitions < target_partitions:
            rows = materialize(rows.repartition(target_partitions, "id"))
            partitions = target_partitions
        return cls(rows, metrics["count"], metrics["dimensions"], partitions)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def moments(self) -> list[tuple[float, float]]:
        """Return the mean and population standard deviation of each feature."""
        moment_exprs = (
            f"struct(avg(features[{i}]), stddev_pop(features[{i}]))"
            for i in range(self.dimensions)
        )
        return [
            tuple(pair) for pair in self.rows.selectExpr(*moment_exprs).first() or ()
        ]

    def standardized(self) -> Points:
        """Return the points with every feature scaled to a z-score. Constant features become 0."""
        z_score_exprs = (
            f"(features[{position}] - ({mean!r}D)) / {std!r}D" if std else "0D"
            for position, (mean, std) in enumerate(self.moments())
        )
        return replace(
            self,
            rows=self.rows.withColumn(
                "features", expr(f"array({', '.join(z_score_exprs)})")
            ),
        )

    def sample(self, size: int, seed: int) -> pa.Table:
        """Sample at most ``size`` rows, in a random order that depends only on their ids and the seed."""
        random_key = expr(f"xxhash64(id, {seed:d}) / pow(2, 64) + 0.5D")
        oversampled_df = self.rows.where(
            random_key <= (size + 5 * math.sqrt(size)) / max(self.count, 1)
        )
        return oversampled_df.orderBy(random_key).limit(size).toArrow()

    def total(
        self, stats_fn: Callable[[pa.RecordBatch], np.ndarray], columns: Sequence[str]
    ) -> np.ndarray:
        """Return the flattened sum of ``stats_fn`` over all batches, using a single-pass tree aggregation."""
        sums = _sum_per_partition(self.rows.select(*columns), stats_fn)
        n_partitions = self.partitions
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            repartitioned_df = sums.withColumn(
                "part", spark_partition_id()
            ).repartitionById(n_partitions, "part")
            sums = _sum_per_partition(repartitioned_df, _add_partial_sums)
        return _add_partial_sums(sums.toArrow())


def with_fingerprint(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the :data:`FINGERPRINT` columns, a 128-bit hash of ``features`` and ``extra_columns``.

    The hash is a much cheaper sort and join key than the vectors themselves.
    """
    hash_input = ", ".join(["features", *extra_columns])
    return df.select(
        "*",
        *named_exprs(
            **{
                name: f"xxhash64({salt}, {hash_input})"
                for salt, name in enumerate(FINGERPRINT)
            }
        ),
    )


def explode_features(points: DataFrame) -> DataFrame:
    """Convert to long format, with one row per point and 1-based ``feature_no``."""
    return points.selectExpr("label", "posexplode(features)").selectExpr(
        "label", "pos + 1 AS feature_no", "col AS value"
    )


def class_sizes(train: DataFrame) -> dict[int, int]:
    """Return the row count per label, in ascending label order."""
    return dict(
        sorted(collect_bounded(train.groupBy("label").count(), MAX_CLASSES, "classes"))
    )


def _sum_per_partition(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(stats_fn(batch).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"total": pa.array([total.astype(np.float64).tobytes()], pa.binary())}
            )

    return df.mapInArrow(sum_batches, "total binary")


def _add_partial_sums(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total.as_buffer()) for total in sums["total"])

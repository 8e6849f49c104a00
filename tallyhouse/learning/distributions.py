"""Class-conditional feature distributions for Naive Bayes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    explode,
    expr,
    flatten,
    lit,
)

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.vectors import from_matrix
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import collect_bounded, core_count, create_literal_df

MAX_MODEL_ROWS = 100_000
# Kernel density lookup tables: the tile width in bandwidths, and the number of grid steps per bandwidth.
TILE_WIDTH = 8
STEPS_PER_TILE = 32

# Finite substitute for log(0), since -inf cannot be interpolated.
_LOG_ZERO = -1e305


class Distribution(ABC):
    """Base class for distributions that fit and score any number of features at once."""

    @abstractmethod
    def fit(self, values: DataFrame) -> DataFrame:
        """Fit to training rows of ``label``, ``feature_no`` and ``value``, and return the model table."""

    @abstractmethod
    def score(
        self,
        rows: DataFrame,
        model_df: DataFrame,
        feature_nos: Sequence[int],
        labels: Sequence[int],
    ) -> DataFrame:
        """Add ``log_likelihood``: for each of ``labels``, the row's log density summed over ``feature_nos``."""


class ParametricDistribution(Distribution):
    """A distribution defined by a few parameters. Subclasses only supply the ``estimates`` and ``log_density`` SQL."""

    # Maps each parameter name to the SQL aggregate over ``value`` that estimates it.
    estimates: ClassVar[Mapping[str, str]]
    # SQL template for the natural log of the density, with ``{value}`` and the parameters as placeholders.
    log_density: ClassVar[str]

    def fit(self, values: DataFrame) -> DataFrame:
        model_df = values.groupBy("label", "feature_no").agg(
            *named_exprs(**self.estimates)
        )
        rows = collect_bounded(
            model_df, MAX_MODEL_ROWS, "combinations of class and feature"
        )
        return create_literal_df(values.sparkSession, model_df.schema.toDDL(), rows)

    def score(
        self,
        rows: DataFrame,
        model_df: DataFrame,
        feature_nos: Sequence[int],
        labels: Sequence[int],
    ) -> DataFrame:
        # The model table is already local. Inline its values as literals so that scoring needs no shuffle.
        terms: dict[int, list[str]] = {label: [] for label in labels}
        for row in sorted(model_df.collect()):
            parameters = {name: f"double('{row[name]}')" for name in self.estimates}
            terms[row.label].append(
                self.log_density.format(
                    value=f"features[{row.feature_no - 1}]", **parameters
                )
            )
        class_exprs = (
            " + ".join(f"({term})" for term in class_terms)
            for class_terms in terms.values()
        )
        return rows.withColumn(
            "log_likelihood", expr(f"array({', '.join(class_exprs)})")
        )


@dataclass(frozen=True)
class Gaussian(ParametricDistribution):
    """The normal distribution with the class's mean and population variance, which is kept above zero."""

    estimates = {"mean": "avg(value)", "variance": "greatest(var_pop(value), 1e-9)"}
    log_density = "-0.5D * (ln(2 * pi() * {variance}) + ({value} - {mean}) * ({value} - {mean}) / {variance})"


@dataclass(frozen=True)
class KernelDensity(Distribution):
    """A Gaussian kernel density estimate whose kernels have standard deviation ``bandwidth``.

    Scoring each value against every training value would be quadratic. Instead, training values are
    binned, the log density is tabulated only for the tiles (fixed-width intervals) that contain a
    scored value, and each value is interpolated within its tile. Log densities stay finite and
    nearly exact, however far a value is from the training data.
    """

    bandwidth: float = 1.0

    def fit(self, values: DataFrame) -> DataFrame:
        # Two kernels, one standard deviation either side of a bin's mean, preserve both its mean and its variance.
        kernel_exprs = (
            f"struct(mean {sign} std AS centre, n / 2 AS weight)" for sign in "-+"
        )
        return (
            self._tiled(values)
            .groupBy(
                "label",
                "feature_no",
                "tile",
                *named_exprs(pool=f"rint(position * {STEPS_PER_TILE})"),
            )
            .agg(
                *named_exprs(
                    n="count(*)", mean="avg(position)", std="stddev_pop(position)"
                )
            )
            .groupBy("label", "feature_no", "tile")
            .agg(
                *named_exprs(
                    n="sum(n)",
                    kernels=f"flatten(collect_list(array({', '.join(kernel_exprs)})))",
                )
            )
        )

    def score(
        self,
        rows: DataFrame,
        model_df: DataFrame,
        feature_nos: Sequence[int],
        labels: Sequence[int],
    ) -> DataFrame:
        exploded = rows.select(
            "id", "features", explode(lit(list(feature_nos))).alias("feature_no")
        )
        values = self._tiled(
            exploded.selectExpr("id", "feature_no", "features[feature_no - 1] AS value")
        )
        density_tables = self._curves(
            model_df, values.select("feature_no", "tile").distinct(), labels
        )
        grid_positions = values.select(
            "*",
            *named_exprs(
                offset=f"least(greatest((position - (tile - 0.5D) * {TILE_WIDTH}) * {STEPS_PER_TILE}, 0), {TILE_WIDTH * STEPS_PER_TILE})",
                step=f"least(int(offset), {TILE_WIDTH * STEPS_PER_TILE - 1})",
            ),
        )
        class_exprs = ", ".join(
            f"sum({_interpolation_sql(f'curves[{class_idx}]')})"
            for class_idx in range(len(labels))
        )
        joined = lookup_join(
            grid_positions, density_tables, ["feature_no", "tile"], "inner"
        )
        return rows.join(
            joined.groupBy("id").agg(
                *named_exprs(log_likelihood=f"array({class_exprs})")
            ),
            "id",
        )

    def _tiled(self, values: DataFrame) -> DataFrame:
        position = f"value / {float(self.bandwidth)!r}D"
        return values.select(
            "*",
            *named_exprs(position=position, tile=f"rint({position} / {TILE_WIDTH})"),
        )

    def _curves(
        self, model_df: DataFrame, requested_tiles: DataFrame, labels: Sequence[int]
    ) -> DataFrame:
        """Build a log density lookup table per class for each requested tile.

        Only the tile's own kernels and those of the two nearest non-empty tiles on each side matter:
        any other kernel lies a full tile beyond one of these and contributes less than 1e-13 as much.
        """
        partition_clause = "PARTITION BY label, feature_no"
        neighbor_exprs = (
            f"{window_fn}(kernels, {offset}) IGNORE NULLS OVER ({partition_clause} ORDER BY tile)"
            for window_fn in ("lag", "lead")
            for offset in (1, 2)
        )
        tiles = (
            requested_tiles.select(
                "*",
                explode(lit(list(labels))).alias("label"),
                lit(True).alias("wanted"),
            )
            .join(model_df, ["label", "feature_no", "tile"], "full")
            .select(
                "*",
                *named_exprs(
                    total=f"sum(n) OVER ({partition_clause})",
                    near=f"array(kernels, {', '.join(neighbor_exprs)})",
                ),
            )
            .where("wanted")
            .repartition(core_count(requested_tiles.sparkSession), "feature_no", "tile")
        )
        scale = col("total") * (self.bandwidth * np.sqrt(2 * np.pi))
        curve = arrow_udf(_tabulate_log_densities, "array<double>")(
            "tile", flatten(array_compact("near")), scale
        )
        sorted_curves_sql = "sort_array(collect_list(struct(label, curve))).curve"
        return (
            tiles.withColumn("curve", curve)
            .groupBy("feature_no", "tile")
            .agg(*named_exprs(curves=sorted_curves_sql))
        )


def _tabulate_log_densities(
    tiles: pa.Array, kernel_lists: pa.Array, scales: pa.Array
) -> pa.Array:
    """Compute four log densities per grid step: the left and right kernels' contributions at its start and end.

    In a gap between training values the total log density curves too sharply to interpolate,
    but the contribution from each side is always smooth.
    """
    tables = []
    for tile, kernels, scale in zip(tiles.to_numpy(), kernel_lists, scales.to_numpy()):
        centres, weights = (column.to_numpy() for column in kernels.values.flatten())
        offsets = (
            tile + np.linspace(-0.5, 0.5, TILE_WIDTH * STEPS_PER_TILE + 1)[:, None]
        ) * TILE_WIDTH - centres
        log_terms = np.log(weights / scale) - 0.5 * np.square(
            np.clip(offsets, -1e150, 1e150)
        )
        side_masks = (offsets[:-1] >= 0, offsets[:-1] < 0)
        endpoint_terms = (log_terms[:-1], log_terms[1:])
        columns = [
            _logsumexp(np.where(mask, terms, _LOG_ZERO))
            for mask in side_masks
            for terms in endpoint_terms
        ]
        tables.append(np.column_stack(columns).ravel())
    return from_matrix(np.array(tables))


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    row_max = terms.max(axis=1)
    return row_max + np.log(
        np.exp(np.maximum(terms - row_max[:, None], -50)).sum(axis=1)
    )


def _interpolation_sql(table: str) -> str:
    """Build SQL to interpolate the log density at ``offset`` within ``step`` of a :func:`_tabulate_log_densities` table."""
    left, right = (
        f"({table}[4 * step + {side}] * (step + 1 - offset) + {table}[4 * step + {side + 1}] * (offset - step))"
        for side in (0, 2)
    )
    return f"greatest({left}, {right}) + ln(1 + exp(-abs({left} - {right})))"

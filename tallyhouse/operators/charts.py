"""Compute chart data: bars, shares and density curves. Plotting is left to the caller."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import join_null_safe, lookup_join, with_totals
from tallyhouse.operators.quantiles import row_weight_sql, describe
from tallyhouse.runtime import materialize, materialize_with_count, num_tasks_for_rows

SQRT_TWO_PI = math.sqrt(2 * math.pi)
# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
# Binning at this resolution changes a kernel density estimate by less than 0.05% of its peak.
BINS_PER_BANDWIDTH = 32
KERNEL_TERMS_PER_TASK = 500_000_000

_SCOTTS_RULE = "std * pow(n, -0.2)"


def histogram(values: DataFrame, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and densities in equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge. A constant group gets a range of width 1 around its value.
    ``values`` may be a frequency table.
    """
    padding = "if(min(value) = max(value), 0.5D, 0)"
    ranges = values.groupBy(*by).agg(
        *named_exprs(lo=f"min(value) - {padding}", hi=f"max(value) + {padding}")
    )
    bin_no = (
        f"int(least(1 + floor(try_divide({bins:d} * (value - lo), hi - lo)), {bins}))"
    )
    counts = (
        lookup_join(values, ranges, by, "inner")
        .groupBy(*ranges.columns, *named_exprs(bin_no=bin_no))
        .agg(*named_exprs(n=f"sum({row_weight_sql(values)})"))
        .groupBy(*ranges.columns)
        .agg(
            *named_exprs(
                total="sum(n)",
                counts="map_from_entries(collect_list(struct(bin_no, n)))",
            )
        )
    )
    return counts.select(
        "*", *named_exprs(bin_no=f"explode(sequence(1, {bins}))")
    ).select(
        *by,
        "bin_no",
        *named_exprs(
            bin_low=f"lo + (bin_no - 1) * (hi - lo) / {bins}",
            bin_high=f"lo + bin_no * (hi - lo) / {bins}",
            n="coalesce(counts[bin_no], 0)",
            density=f"try_divide(n / total, (hi - lo) / {bins})",
        ),
    )


def shares_of_total(values: DataFrame, label: str) -> DataFrame:
    """Return each label's value count, ``total`` and percentage of the grand total."""
    totals = materialize(
        values.groupBy(label).agg(*named_exprs(n="count(value)", total="sum(value)"))
    )
    grand_total = totals.agg(*named_exprs(overall="sum(total)"))
    share = named_exprs(share_percent="try_divide(100 * total, overall)")
    return with_totals(totals, grand_total).select(*totals.columns, *share)


def stacked_bars(
    values: DataFrame, category: str, series: str, height: str = "avg(value)"
) -> DataFrame:
    """Compute each bar segment's ``height``, ``error_bar`` (sample standard deviation) and position in its stack."""
    segments = values.groupBy(category, series).agg(
        *named_exprs(n="count(*)", height=height, error_bar="stddev_samp(value)")
    )
    preceding_window = (
        Window.partitionBy(category)
        .orderBy(series)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stacked = segments.withColumn(
        "stack_bottom", coalesce(F.sum("height").over(preceding_window), lit(0.0))
    )
    return stacked.withColumn("stack_top", expr("stack_bottom + height"))


def kernel_density(
    values: DataFrame,
    curves: DataFrame,
    points: int,
    by: Sequence[str] = (),
    pooled: bool = False,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate (KDE) at ``points`` evenly spaced ``x`` per row of ``curves``.

    ``curves`` provides each group's ``n``, ``min_value``, ``max_value`` and ``bandwidth``; its other
    columns are preserved. Equal values share one weighted kernel. With ``pooled``, nearby values are also
    binned into one kernel, making the evaluation cost independent of the number of values.
    """
    curves = materialize(
        curves.withColumn("step", expr(f"(max_value - min_value) / {points - 1:d}"))
    )
    curve_columns = [*by, "min_value", "step", "bandwidth"]
    bin_key = (
        f"floor((value - min_value) / bandwidth * {BINS_PER_BANDWIDTH})"
        if pooled
        else "value"
    )
    kernels, n_kernels = materialize_with_count(
        lookup_join(values, curves.select(*curve_columns), by)
        .where("bandwidth IS NOT NULL")
        .groupBy(*curve_columns, *named_exprs(pool=bin_key))
        .agg(
            *named_exprs(
                centre="avg(value)" if pooled else "min(value)", weight="count(*)"
            )
        )
    )

    def cutoff_point_sql(sign: str) -> str:
        return f"int(least(greatest((centre {sign} {KERNEL_CUTOFF} * bandwidth - min_value) / step + 1, 1), {points}))"

    x = "min_value + (point_no - 1) * step"
    kernel_sums = (
        kernels.repartition(
            num_tasks_for_rows(
                values.sparkSession, n_kernels * points, KERNEL_TERMS_PER_TASK
            )
        )
        .select(
            "*",
            *named_exprs(
                point_no=f"explode(sequence({cutoff_point_sql('-')}, {cutoff_point_sql('+')}))"
            ),
        )
        .withColumn("z", expr(f"({x} - centre) / bandwidth"))
        .groupBy(*by, "point_no")
        .agg(*named_exprs(height="sum(weight * exp(-0.5D * z * z))"))
    )
    grid = curves.select("*", *named_exprs(point_no=f"explode(sequence(1, {points}))"))
    density = f"coalesce(height, 0) / (n * bandwidth * {SQRT_TWO_PI!r}D)"
    joined = join_null_safe(grid, kernel_sums, [*by, "point_no"], "left")
    return joined.select("*", *named_exprs(x=x, density=density)).drop("step", "height")


def density_curves(
    values: DataFrame,
    by: Sequence[str] = (),
    points: int = 100,
    bandwidth: float | None = None,
) -> DataFrame:
    """Compute an exact KDE over each group's range, using Scott's rule unless ``bandwidth`` is given."""
    curves = _summarize_distributions(values, by).withColumn(
        "bandwidth", lit(bandwidth) if bandwidth else expr(_SCOTTS_RULE)
    )
    return kernel_density(values, curves, points, by).select(
        *by, "point_no", "x", "density", "bandwidth"
    )


def violin_plot_stats(
    values: DataFrame, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Compute each group's exact KDE (Scott's rule), minimum, median and maximum. Constant groups are excluded."""
    curves = (
        describe(values, by)
        .where("min_value < max_value")
        .select(
            *by,
            "n",
            *named_exprs(bandwidth=_SCOTTS_RULE),
            "min_value",
            "median",
            "max_value",
        )
    )
    return kernel_density(values, curves, points, by).select(
        *by, "point_no", "x", "density", "bandwidth", "min_value", "median", "max_value"
    )


def compare_density_to_normal(
    values: DataFrame, by: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Return each group's binned KDE alongside its fitted normal PDF. The bandwidth is one fifth of the range."""
    curves = _summarize_distributions(values, by).withColumn(
        "bandwidth", expr("(max_value - min_value) / 5")
    )
    log_density = f"-0.5D * pow((x - mean) / population_std, 2) - ln(population_std * {SQRT_TWO_PI!r}D)"
    return kernel_density(values, curves, points, by, pooled=True).select(
        *by,
        "point_no",
        "x",
        "bandwidth",
        *named_exprs(
            normal_pdf=f"exp({log_density})",
            normal_logpdf=log_density,
            kernel_pdf="density",
        ),
    )


def _summarize_distributions(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, minimum, maximum, mean and standard deviations of each non-constant group."""
    agg_exprs = named_exprs(
        n="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        mean="avg(value)",
        std="stddev_samp(value)",
        population_std="stddev_pop(value)",
    )
    return values.groupBy(*by).agg(*agg_exprs).where("min_value < max_value")

"""Deterministic sampling. Randomness comes from a hash of each row's ID, independent of partitioning and row order."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import conv, expr, lit, substring

from tallyhouse.functions.columns import named_exprs, quoted
from tallyhouse.operators.joins import with_totals
from tallyhouse.operators.ordering import first_rows
from tallyhouse.runtime import create_literal_df, materialize

# Confidence interval half-widths in standard errors, keyed by output column suffix.
Z_LEVELS = {"z196": 1.96, "z3": 3.0}


def random_sort_key(id_column: str, seed: int) -> Column:
    """Return a hash key that sorts rows in a reproducible pseudorandom order."""
    return expr(f"md5(concat('{seed:d}:', {quoted(id_column)}))")


def exact_sample(df: DataFrame, size: int, id_column: str, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows (all if fewer), numbered by ``draw_no``. A smaller sample is a prefix of a larger one."""
    keyed = df.withColumn("_key", random_sort_key(id_column, seed))
    return first_rows(keyed, size, ["_key"], "draw_no").drop("_key")


def mean_intervals(
    df: DataFrame, by: Sequence[str] = (), levels: Mapping[str, float] = Z_LEVELS
) -> DataFrame:
    """Compute each group's mean, its standard error (using ``stddev_pop``), and a confidence interval per level."""
    estimates = df.groupBy(*by).agg(
        *named_exprs(
            n="count(value)",
            mean="avg(value)",
            standard_error="try_divide(stddev_pop(value), sqrt(count(value)))",
        )
    )
    bounds = {
        f"{side}_{suffix}": f"mean {sign} {z!r}D * standard_error"
        for suffix, z in levels.items()
        for side, sign in (("low", "-"), ("high", "+"))
    }
    return estimates.select("*", *named_exprs(**bounds))


def sampling_distribution(
    df: DataFrame, id_column: str, size: int, draws: int, seed: int = 0
) -> DataFrame:
    """Return the means of ``draws`` independent samples of ``size`` rows, with summary and population statistics.

    The samples are drawn as row indices first. The mapping from index to row is arbitrary, so the
    sampled indices are assigned to the first rows in random order. That takes one top-k pass over the
    table instead of one per draw.
    """
    population = df.agg(
        *named_exprs(n="count(*)", mean="avg(value)", std="stddev_samp(value)")
    ).first()
    rng = random.Random(seed)
    pool_positions: dict[int, int] = {}
    assignments = [
        (draw_no, pool_positions.setdefault(row_index, len(pool_positions) + 1))
        for draw_no in range(1, draws + 1)
        if population.n >= size
        for row_index in rng.sample(range(population.n), size)
    ]
    # Prefilter so that no task emits thousands of top-k rows, while still keeping far more rows than needed.
    uniform_hash = (
        conv(substring(random_sort_key(id_column, seed), 1, 15), 16, 10).cast("double")
        / 16**15
    )
    candidates = df.where(uniform_hash * population.n < 2 * len(pool_positions) + 1000)
    pool = exact_sample(
        candidates.select(id_column, "value"), len(pool_positions), id_column, seed
    )
    samples = materialize(
        create_literal_df(df.sparkSession, "draw_no int, place int", assignments)
        .join(pool.withColumnRenamed("draw_no", "place"), "place")
        .groupBy("draw_no")
        .agg(
            *named_exprs(
                row_ids=f"sort_array(collect_list({quoted(id_column)}))",
                sample_mean="avg(value)",
            )
        )
    )
    summary = samples.agg(
        *named_exprs(
            mean_of_means="avg(sample_mean)", std_of_means="stddev_samp(sample_mean)"
        ),
        lit(population["mean"]).cast("double").alias("population_mean"),
        lit(population["std"]).cast("double").alias("population_std"),
    )
    return with_totals(samples, summary)

"""Market basket analysis: top items, frequent itemsets and association rules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    explode_outer,
    expr,
    row_number,
)

from tallyhouse.functions.columns import named_exprs, quoted
from tallyhouse.operators.joins import lookup_join, with_totals
from tallyhouse.operators.ordering import first_rows
from tallyhouse.runtime import materialize


def to_baskets(df: DataFrame, item_columns: Sequence[str]) -> DataFrame:
    """Replace ``item_columns`` with an ``items`` array, dropping nulls and keeping duplicates."""
    items = expr(f"array_compact(array({', '.join(map(quoted, item_columns))}))")
    return df.withColumn("items", items).drop(*item_columns)


def top_items(baskets: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most purchased items, with their share of all purchases and their purchases per basket."""
    purchases = baskets.select(explode_outer("items").alias("item")).where(
        "item IS NOT NULL"
    )
    counts = materialize(
        purchases.groupBy("item").agg(*named_exprs(occurrences="count(*)"))
    )
    top_k = first_rows(counts, k, [-col("occurrences"), "item"], "item_rank")
    totals = with_totals(
        counts.agg(*named_exprs(purchases="sum(occurrences)")),
        baskets.agg(*named_exprs(baskets="count(*)")),
    )
    return with_totals(top_k, totals).select(
        "item",
        "item_rank",
        "occurrences",
        *named_exprs(
            share="occurrences / purchases", per_basket="occurrences / baskets"
        ),
    )


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.04) -> DataFrame:
    """Find all itemsets that meet ``min_support`` using parallel FP-Growth. Each ``item_set`` is sorted."""
    total = max(baskets.count(), 1)
    min_count = max(math.ceil(Fraction(str(min_support)) * total), 1)
    # MLlib computes ceil(support * total) in floating point; subtracting 0.5 makes it exactly min_count.
    fp_growth = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total)
    itemsets = fp_growth.fit(
        baskets.select(array_distinct("items").alias("items"))
    ).freqItemsets
    return itemsets.select(
        *named_exprs(
            item_set="sort_array(items)",
            set_size="size(items)",
            n_baskets="freq",
            support=f"freq / {total}",
            all_baskets=f"{total}L",
        )
    )


def _ratio_at_least_sql(
    numerator: Sequence[str], denominator: Sequence[str], threshold: float
) -> str:
    """Build a SQL predicate for a ratio of count products >= ``threshold``, cross-multiplied to compare exactly."""
    min_ratio = Fraction(str(threshold))
    left, right = (
        " * ".join([f"CAST({factor} AS decimal(38, 0))", *counts])
        for factor, counts in (
            (min_ratio.denominator, numerator),
            (min_ratio.numerator, denominator),
        )
    )
    return f"{left} >= {right}"


def association_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.2,
    min_lift: float = 0.0,
    strong_confidence: float = 0.3,
    strong_lift: float = 1.0001,
) -> DataFrame:
    """Generate association rules from :func:`frequent_itemsets`, with any number of items on either side.

    MLlib only generates single-item consequents, so every split of each itemset is enumerated here. A rule
    is ``strong`` if it also meets ``strong_confidence`` and ``strong_lift``.
    """
    itemsets = materialize(itemsets)
    candidates = (
        itemsets.where("set_size > 1")
        .withColumn("mask", expr("explode(sequence(1L, shiftleft(1L, set_size) - 2))"))
        .select(
            *named_exprs(
                antecedent="filter(item_set, (item, i) -> getbit(mask, i) = 1)",
                consequent="filter(item_set, (item, i) -> getbit(mask, i) = 0)",
            ),
            "n_baskets",
            "support",
            "all_baskets",
        )
    )
    for side in ("antecedent", "consequent"):
        candidates = candidates.join(
            itemsets.select(
                *named_exprs(**{side: "item_set", f"n_{side}": "n_baskets"})
            ),
            side,
        )

    confidence = ["n_baskets"], ["n_antecedent"]
    lift = ["n_baskets", "all_baskets"], ["n_antecedent", "n_consequent"]
    rules = candidates.where(_ratio_at_least_sql(*confidence, min_confidence)).where(
        _ratio_at_least_sql(*lift, min_lift)
    )
    return rules.select(
        "antecedent",
        "consequent",
        "n_baskets",
        "support",
        *named_exprs(
            confidence="n_baskets / n_antecedent",
            lift="confidence / (n_consequent / all_baskets)",
            strong=f"{_ratio_at_least_sql(*confidence, strong_confidence)} AND {_ratio_at_least_sql(*lift, strong_lift)}",
        ),
        "n_antecedent",
    )


def recommend(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend items not already in each basket, using matching rules with a single-item consequent.

    Each item is attributed to its highest-confidence rule, with ties broken by antecedent length and then
    sort order. A basket is joined only to rules whose first antecedent item it contains.
    """
    # Compare confidence to 30 decimal places: this distinguishes any two ratios of counts, while a double might not.
    scale = "CAST(1e15 AS decimal(16))"
    scaled_count = f"n_baskets * {scale}"
    confidence_sort_key = f"(-({scaled_count} div n_antecedent), -({scaled_count} % n_antecedent * {scale} div n_antecedent))"
    keyed_rules = rules.where("size(consequent) = 1").select(
        *named_exprs(
            held="antecedent[0]",
            item="consequent[0]",
            rule=f"struct({confidence_sort_key} AS doubt, size(antecedent) AS length, antecedent, confidence, lift)",
        )
    )
    best_rules = (
        lookup_join(
            baskets.withColumn("held", explode(array_distinct("items"))),
            keyed_rules,
            ["held"],
            "inner",
        )
        .where(
            "NOT array_contains(items, item) AND size(array_except(rule.antecedent, items)) = 0"
        )
        .groupBy("basket_id", "item")
        .agg(*named_exprs(rule="min(rule)"))
    )
    rank = row_number().over(
        Window.partitionBy("basket_id").orderBy("rule.doubt", "item")
    )
    return best_rules.select(
        "basket_id",
        "item",
        rank.alias("item_rank"),
        "rule.antecedent",
        "rule.confidence",
        "rule.lift",
    )

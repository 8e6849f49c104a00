"""Market basket analysis jobs: top items, frequent itemsets, association rules and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets
from tallyhouse.sources.tables import read_table


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases_df = read_table(spark, data_dir, "baskets")
    return baskets.to_baskets(
        purchases_df,
        [name for name in purchases_df.columns if name.startswith("item_")],
    )


def top_basket_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most purchased items, with their share of all purchases and their purchases per basket.

    An item that appears twice in a basket counts twice.
    """
    return baskets.top_items(_read_baskets(spark, data_dir), k)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.04
) -> DataFrame:
    """Find all itemsets with a support of at least ``min_support``.

    Empty baskets count towards the total, and an item counts once per basket.
    """
    return baskets.frequent_itemsets(_read_baskets(spark, data_dir), min_support).drop(
        "all_baskets"
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.04,
    min_confidence: float = 0.2,
    min_lift: float = 0.0,
) -> DataFrame:
    """Mine association rules with their support, confidence and lift.

    Antecedents and consequents may have multiple items. A rule is strong if confidence >= 0.3 and lift >= 1.0001.
    """
    itemsets_df = baskets.frequent_itemsets(_read_baskets(spark, data_dir), min_support)
    return baskets.association_rules(itemsets_df, min_confidence, min_lift).drop(
        "n_antecedent"
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.04,
    min_confidence: float = 0.2,
    min_lift: float = 1.0001,
) -> DataFrame:
    """Use association rules to recommend items not already in each basket, highest confidence first.

    Each recommendation includes the rule that produced it. Baskets that match no rule get no recommendations.
    """
    baskets_df = _read_baskets(spark, data_dir)
    rules_df = baskets.association_rules(
        baskets.frequent_itemsets(baskets_df, min_support), min_confidence, min_lift
    )
    return baskets.recommend(baskets_df, rules_df)

"""Tests for inclusive thresholds and association rules with multi-item antecedents and consequents."""

from tallyhouse.operators import baskets
from tallyhouse.runtime import create_literal_df
from tests.support.comparing import assert_rows


def test_thresholds_are_inclusive(spark):
    # 0.07 * 100 is slightly above 7 in floating point.
    rows = (
        [("b", "a", "c", "a")] * 7
        + [(None, "a", None, None)] * 28
        + [("B", None, None, None)] * 6
        + [(None,) * 4] * 59
    )
    baskets_df = baskets.to_baskets(
        create_literal_df(spark, "w string, x string, y string, z string", rows),
        list("wxyz"),
    )
    itemsets_df = baskets.frequent_itemsets(baskets_df, 0.07)
    expected = [
        (["a"], 35),
        *((list(items), 7) for items in ("b", "c", "ab", "ac", "bc", "abc")),
    ]
    assert_rows(itemsets_df.select("item_set", "n_baskets"), expected)

    rules_df = baskets.association_rules(itemsets_df, min_confidence=0.2)
    assert rules_df.count() == 12
    assert baskets.association_rules(itemsets_df, min_lift=3).count() == 6
    antecedent_a_df = rules_df.where("antecedent = array('a')").select(
        "consequent", "confidence", "lift", "strong"
    )
    assert_rows(
        antecedent_a_df,
        [(list(items), 0.2, 0.2 / 0.07, False) for items in ("b", "c", "bc")],
    )

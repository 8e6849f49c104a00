"""Naive Bayes with a configurable distribution for each feature."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.distributions import MAX_MODEL_ROWS, Distribution
from tallyhouse.learning.points import MAX_CLASSES, explode_features
from tallyhouse.learning.scoring import (
    argmax_label,
    label_array,
    with_log_softmax,
    with_softmax,
)
from tallyhouse.runtime import collect_bounded, create_literal_df

NEGLIGIBLE_PROBABILITY = 1e-100
CERTAIN_LOG_PROBABILITY = -1e-8


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: class priors in ascending label order, and each distribution's feature numbers and table."""

    priors: Mapping[int, float]
    features: Mapping[Distribution, list[int]]
    fitted: Mapping[Distribution, DataFrame]

    @classmethod
    def fit(cls, train: DataFrame, distributions: Sequence[Distribution]) -> NaiveBayes:
        """Fit the model. ``distributions`` must have one entry per feature, in feature order."""
        size_check_sql = f"every(size(features) = {len(distributions)})"
        class_stats = train.groupBy("label").agg(
            *named_exprs(size="count(*)", complete=size_check_sql)
        )
        class_stats = sorted(collect_bounded(class_stats, MAX_CLASSES, "classes"))
        if not all(row.complete for row in class_stats):
            raise ValueError(
                f"{len(distributions)} distributions were given, but each feature needs exactly one"
            )
        features: dict[Distribution, list[int]] = {}
        for feature_no, distribution in enumerate(distributions, start=1):
            features.setdefault(distribution, []).append(feature_no)

        values_df = explode_features(train)
        fitted = {
            dist: dist.fit(values_df.where(col("feature_no").isin(feature_nos)))
            for dist, feature_nos in features.items()
        }
        n_rows = sum(row.size for row in class_stats)
        return cls(
            {row.label: row.size / n_rows for row in class_stats}, features, fitted
        )

    def parameter_table(self, distribution: Distribution) -> DataFrame:
        """Return a parametric distribution's parameters, one row per class and feature, with the class prior."""
        params_df = self.fitted[distribution]
        priors_df = create_literal_df(
            params_df.sparkSession, "label int, prior double", list(self.priors.items())
        )
        return priors_df.join(params_df, "label").coalesce(1)

    @classmethod
    def from_parameter_table(
        cls, table: DataFrame, distribution: Distribution
    ) -> NaiveBayes:
        """Load a model from a stored :meth:`parameter_table`."""
        rows = sorted(
            collect_bounded(table, MAX_MODEL_ROWS, "combinations of class and feature")
        )
        params_df = create_literal_df(
            table.sparkSession, table.schema.toDDL(), rows
        ).drop("prior")
        feature_nos = sorted({row.feature_no for row in rows})
        return cls(
            {row.label: row.prior for row in rows},
            {distribution: feature_nos},
            {distribution: params_df},
        )

    def predict(self, queries: DataFrame) -> DataFrame:
        """Add per-class ``log_joints`` and their argmax label ``predicted``, breaking ties by smallest label."""
        log_priors = lit([math.log(prior) for prior in self.priors.values()]).cast(
            "array<double>"
        )
        scored_df = queries.withColumn("log_joints", log_priors)
        if not self.priors:
            return scored_df.select("*", *named_exprs(predicted="int(NULL)"))
        for distribution, feature_nos in self.features.items():
            scored_df = distribution.score(
                scored_df, self.fitted[distribution], feature_nos, list(self.priors)
            )
            log_joints = expr(
                "zip_with(log_joints, log_likelihood, (so_far, more) -> so_far + more)"
            )
            scored_df = scored_df.withColumn("log_joints", log_joints).drop(
                "log_likelihood"
            )
        return scored_df.withColumn(
            "predicted", argmax_label(list(self.priors), "log_joints")
        )

    def probabilities(self, queries: DataFrame) -> DataFrame:
        """Return ``log_joint``, ``probability`` and ``predicted`` for each query ``id`` and ``class_label``."""
        exploded_classes = posexplode(label_array(list(self.priors))).alias(
            "class_no", "class_label"
        )
        score_cols = named_exprs(
            log_joint="log_joints[class_no]",
            probability=f"if(probabilities[class_no] < {NEGLIGIBLE_PROBABILITY}, 0, probabilities[class_no])",
        )
        scored_df = with_softmax(self.predict(queries), "log_joints")
        return scored_df.select("*", exploded_classes).select(
            "id", "class_label", *score_cols, "predicted"
        )

    def log_probabilities(self, queries: DataFrame) -> DataFrame:
        """Return the normalised ``log_probability`` and ``predicted`` for each query and ``class_label``.

        The log probability stays finite when the probability underflows, and is 0 when it is effectively 1.
        """
        exploded_classes = posexplode(label_array(list(self.priors))).alias(
            "class_no", "class_label"
        )
        log_prob_sql = "log_probabilities[class_no]"
        score_cols = named_exprs(
            log_probability=f"if({log_prob_sql} > {CERTAIN_LOG_PROBABILITY}, 0, {log_prob_sql})"
        )
        scored_df = with_log_softmax(self.predict(queries), "log_joints")
        return scored_df.select("*", exploded_classes).select(
            *queries.columns, "class_label", *score_cols, "predicted"
        )

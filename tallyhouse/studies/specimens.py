"""Specimen filters for each type of analysis. The results have ``id``, ``features`` and ``label`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_exprs

FEATURE_COUNT = 12

_COMPLETE_FEATURES_PREDICATE = f"(size(features) = {FEATURE_COUNT} AND forall(features, x -> abs(x) < double('inf'))) IS TRUE"


def complete(specimens: DataFrame) -> DataFrame:
    """Return specimens whose features are all present and finite."""
    return specimens.where(_COMPLETE_FEATURES_PREDICATE).withColumnRenamed(
        "specimen_id", "id"
    )


def labelled(specimens: DataFrame) -> DataFrame:
    """Return complete specimens with a non-null label. Duplicate feature vectors are kept."""
    return complete(specimens).where("label IS NOT NULL")


def deduplicate_complete_specimens(specimens: DataFrame) -> DataFrame:
    """Deduplicate complete specimens by feature vector, keeping the row with the smallest id."""
    deduplicated_df = (
        complete(specimens)
        .groupBy("features")
        .agg(*named_exprs(id="min(id)", label="min_by(label, id)"))
    )
    return deduplicated_df.select("id", "features", "label")


def build_completeness_report(specimens: DataFrame) -> DataFrame:
    """Count the total, unusable and complete rows for each label."""
    return specimens.groupBy("label").agg(
        *named_exprs(
            n_rows="count(*)",
            n_unusable=f"count_if(NOT {_COMPLETE_FEATURES_PREDICATE})",
            n_complete=f"count_if({_COMPLETE_FEATURES_PREDICATE})",
        )
    )

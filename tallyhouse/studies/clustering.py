"""Unsupervised clustering of the specimens dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.dbscan import dbscan
from tallyhouse.learning.embedding import embed
from tallyhouse.learning.kmeans import fit_kmeans
from tallyhouse.learning.neighbors import APPROXIMATE
from tallyhouse.learning.points import Points
from tallyhouse.learning.silhouette import mean_silhouettes
from tallyhouse.learning.ward import ward_clusters
from tallyhouse.runtime import create_literal_df, materialize, run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.studies.specimens import (
    deduplicate_complete_specimens,
    build_completeness_report,
)

NUM_CLUSTERS = 2
CLUSTER_RANGE = range(2, 10)
CLUSTER_SEED = 123
DBSCAN_RADIUS = 1.67
DBSCAN_MIN_POINTS = 8
EMBEDDING_SEED = 92
# Relative tolerance on inertia. Comparing values of k needs only about this much precision.
SWEEP_MIN_GAIN = 1e-3

EMBEDDING_TABLE = "cluster_map"

_CENTRES_SCHEMA = (
    "centre_no int, cluster_id int, cluster_size bigint, center array<double>"
)


def run_kmeans(
    points: Points, k: int = NUM_CLUSTERS, seed: int = CLUSTER_SEED
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the point assignments (cluster ID, size and centroid) and a table of clusters.

    Clusters are numbered in order of their smallest point ID.
    """
    assignments = points.rows.select("id", "label", lit(0).alias("centre_no"))
    rows = []
    if points.count:
        model = fit_kmeans(points, [k], seed)[k]
        assignments = materialize(
            points.rows.select("id", "label", model.nearest().alias("centre_no"))
        )
        min_ids = (
            assignments.groupBy("centre_no")
            .agg(*named_exprs(first="min(id)"))
            .orderBy("first")
            .take(k)
        )
        rows = [
            (index, rank, int(model.sizes[index]), model.centres[index].tolist())
            for rank, (index, _) in enumerate(min_ids)
        ]
    centroids = create_literal_df(points.spark, _CENTRES_SCHEMA, rows)
    # Broadcast the centroids to avoid skew: there are only k join keys, each matching a large share of the points.
    return assignments.join(broadcast(centroids), "centre_no").drop(
        "centre_no"
    ), centroids.drop("centre_no").coalesce(1)


def run_kmeans_sweep(
    points: Points, k_values: Sequence[int] = CLUSTER_RANGE, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Return centroids, inertia and mean silhouette for each ``k`` below the point count, flagging the best silhouette."""
    k_values = [k for k in k_values if k < points.count]
    rows = []
    if k_values:
        models = fit_kmeans(
            points, k_values, seed, max_shift=0, min_gain=SWEEP_MIN_GAIN
        )
        silhouettes = dict(
            zip(models, mean_silhouettes(points, list(models.values()), seed))
        )
        best_k = max(sorted(k_values), key=silhouettes.get)
        rows = [
            (
                k,
                models[k].centres.tolist(),
                models[k].inertia,
                silhouettes[k],
                k == best_k,
            )
            for k in k_values
        ]
    schema = "k int, centers array<array<double>>, inertia double, silhouette double, is_best boolean"
    return create_literal_df(points.spark, schema, rows)


def run_dbscan(
    points: Points, radius: float = DBSCAN_RADIUS, min_points: int = DBSCAN_MIN_POINTS
) -> DataFrame:
    """Run DBSCAN on standardised features."""
    return dbscan(points.standardized(), radius, min_points)


def compute_2d_embedding(points: Points, seed: int = EMBEDDING_SEED) -> DataFrame:
    """Compute a 2D embedding. Neighbour search is approximate, since a few misses have no visible effect."""
    return embed(points, seed, effort=APPROXIMATE)


def compute_group_sizes(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count rows per group for each of ``group_columns``, such as cluster assignments and true labels."""
    memberships = df.unpivot([], list(group_columns), "grouping", "group_id")
    return memberships.groupBy("grouping", "group_id").agg(
        *named_exprs(size="count(*)")
    )


def compare_clusterings(specimens: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run k-means, Ward and DBSCAN clustering, and join the assignments and true labels to a 2D embedding.

    Writes the removed row counts, k-means centroids, group sizes and embedding table. Returns the embedding table.
    """
    points = Points.of(deduplicate_complete_specimens(specimens))
    methods = {
        "kmeans": lambda: run_kmeans(points),
        "ward": lambda: ward_clusters(points, NUM_CLUSTERS, CLUSTER_SEED),
        "dbscan": lambda: run_dbscan(points),
        "map": lambda: compute_2d_embedding(points),
    }
    results = run_concurrently(points.spark, methods)
    (kmeans_assignments, centroids), (ward_assignments, _) = (
        results["kmeans"],
        results["ward"],
    )

    combined = points.rows.select("id", "label")
    assignments_by_column = {
        "kmeans_cluster": kmeans_assignments,
        "ward_cluster": ward_assignments,
        "dbscan_cluster": results["dbscan"],
    }
    for column, assignments in assignments_by_column.items():
        combined = combined.join(
            assignments.select("id", col("cluster_id").alias(column)), "id"
        )
    embedding = warehouse.replace(EMBEDDING_TABLE, combined.join(results["map"], "id"))
    removed_counts = build_completeness_report(specimens).agg(
        *named_exprs(
            n_unusable="coalesce(sum(n_unusable), 0)",
            n_repeated=f"coalesce(sum(n_complete), 0) - {points.count}",
        )
    )
    group_sizes = compute_group_sizes(embedding, ["label", *assignments_by_column])
    warehouse.commit(
        replace={
            "removed_rows": removed_counts,
            "kmeans_centers": centroids,
            "group_sizes": group_sizes,
        }
    )
    return embedding

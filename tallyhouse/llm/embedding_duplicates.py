"""Find near-duplicate embeddings by cosine similarity, using an NN-descent graph with a recall audit.

Identical vectors are deduplicated by hash and initial neighbours are found by signature, so only vectors with a
neighbour enter NN-descent. If a group is so dense that even the enlarged neighbour lists overflow, its links are
counted exactly without being stored, and it is compared with every vector in range, whether isolated or in another
group. Recall is then measured by comparing a sample of vectors with all others; while it is too low, the graph is
reseeded and NN-descent runs again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.components import connected_components
from tallyhouse.llm.dense_groups import count_links, find_cross_component_links
from tallyhouse.llm.nn_descent import (
    NNDescentConfig,
    run_nn_descent,
    links,
    init_neighbor_lists,
)
from tallyhouse.llm.signatures import group_by_dimension, with_signatures
from tallyhouse.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
    materialize_and_reset_estimate,
)
from tallyhouse.runtime import materialize

MAX_SEEDINGS = 6
# The audited vectors are compared with this many rows at a time.
AUDIT_BLOCK = 1024
# The audit keeps sampling until it has this many linked vectors outside dense components.
MIN_AUDITED = 256
# Minimum number of vectors requested in each additional audit sample.
AUDIT_EXTRA_SAMPLE_SIZE = 4096

_VALID_EMBEDDING_SQL = (
    "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
)


def find_embedding_duplicates(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    min_recall: float = 0.98,
    audit_size: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each (``vec_id``, ``embedding``) row.

    Every link has a cosine similarity of at least the threshold in double precision. ``audited_recall`` is the mean
    link recall of the sampled vectors outside dense components, or null if no vector there has a link. The audit
    samples ``audit_size`` vectors by hash, then continues until it has ``MIN_AUDITED`` such linked vectors or the
    input is exhausted: the rarer links are, the closer it gets to an all-pairs comparison. An error is raised if
    recall stays below ``min_recall`` either outside or inside dense components. ``embeddings`` is scanned several
    times rather than copied, so it should be a stored table.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. A row with a null id is kept and has a null component. Rows that share an id are
    treated as one vector, the maximum valid one, and are all returned. Other columns are ignored.
    """
    rows = embeddings.select(*named_exprs(node="bigint(vec_id)"), "embedding")
    vectors = _deduplicate_by_node(
        rows.where(f"node IS NOT NULL AND {_VALID_EMBEDDING_SQL}")
    )
    content_hash = expr("struct(xxhash64(embedding), xxhash64(1, embedding))")
    signatures = materialize(
        with_signatures(vectors).withColumn("content", content_hash).drop("embedding")
    )
    distinct_nodes = signatures.groupBy("content", "signature", "n_dims").agg(
        *named_exprs(node="min(node)", copies="count(*)")
    )
    nodes, recall = _search_with_recall_audit(
        materialize_with_stats(distinct_nodes), vectors, descent, min_recall, audit_size
    )

    results_by_hash = nodes.select(
        "content", "component", *named_exprs(n_links="n_links + copies - 1")
    )
    linked_nodes = lookup_join(
        signatures.select("node", "content"),
        results_by_hash.where("n_links > 0"),
        ["content"],
        "inner",
    )
    return lookup_join(
        rows.select("node"), linked_nodes.drop("content"), ["node"]
    ).select(
        *named_exprs(
            vec_id="node",
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component, node)",
            kept="coalesce(component = node, true)",
        ),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _deduplicate_by_node(vectors: DataFrame) -> DataFrame:
    """Keep the maximum vector per id. Ids are counted first, as duplicates are rare and ids are cheaper to shuffle."""
    duplicate_ids = materialize_with_stats(
        vectors.groupBy("node").count().where("count > 1").select("node")
    )
    if not duplicate_ids.n_rows:
        return vectors
    max_vectors = (
        lookup_join(vectors, duplicate_ids, ["node"], "left_semi")
        .groupBy("node")
        .agg(*named_exprs(embedding="max(embedding)"))
    )
    return materialize(
        lookup_join(vectors, duplicate_ids, ["node"], "left_anti").union(max_vectors)
    )


def _search_with_recall_audit(
    distinct_nodes: MaterializedTable,
    vectors: DataFrame,
    descent: NNDescentConfig,
    min_recall: float,
    audit_size: int,
) -> tuple[DataFrame, float | None]:
    """Return each distinct vector's component and number of links to other vectors, along with the audited recall."""
    nodes = distinct_nodes.frame.select("node", "content", "copies")
    signatures = MaterializedTable(
        distinct_nodes.frame.drop("content", "copies"),
        distinct_nodes.n_rows,
        distinct_nodes.n_bytes,
    )
    audit = _RecallAudit(nodes, vectors, descent.threshold, audit_size)
    graph = components = None
    for seed in range(MAX_SEEDINGS):
        neighbor_lists = init_neighbor_lists(signatures, descent, seed, graph)
        candidate_vectors = materialize_with_stats(
            vectors.join(
                materialize_with_stats(neighbor_lists.select("node")).for_join(),
                "node",
                "left_semi",
            )
        )
        graph = run_nn_descent(neighbor_lists, candidate_vectors, descent, seed)
        components = _merge_components(links(graph), components)
        components, dense = _expand_dense_components(
            components, graph, nodes.select("node"), vectors, descent
        )
        link_counts = materialize(
            _with_link_counts(nodes, components, graph, dense, vectors, descent)
        )
        sparse_recall, dense_recall = audit.recalls(link_counts, dense)
        worst_recall = min(
            (recall for recall in (sparse_recall, dense_recall) if recall is not None),
            default=None,
        )
        if worst_recall is None or worst_recall >= min_recall:
            return link_counts, sparse_recall
    raise RuntimeError(
        f"after {MAX_SEEDINGS} seedings the graph holds only {worst_recall:.1%} of the audited links"
    )


class _RecallAudit:
    """Estimates recall against exact link counts, sampling nodes in hash order as needed."""

    def __init__(
        self,
        nodes: DataFrame,
        vectors: DataFrame,
        threshold: float,
        initial_sample_size: int,
    ):
        self._count = partial(_count_exact_links, vectors=vectors, threshold=threshold)
        self._nodes = self._undrawn = nodes.select(
            "node", *named_exprs(draw="xxhash64(node)")
        )
        self._further_draw = max(initial_sample_size, AUDIT_EXTRA_SAMPLE_SIZE)
        self._truth: DataFrame | None = None
        self._exhausted = False
        self._draw(self._undrawn, initial_sample_size)

    def recalls(
        self, link_counts: DataFrame, dense: MaterializedTable
    ) -> tuple[float | None, float | None]:
        """Return the mean recall of sampled nodes outside and inside ``dense``, or None for a group with no links."""
        recall_sql = "least(n_links / true_links, 1)"
        agg_exprs = named_exprs(
            n_outside="count_if(component IS NULL)",
            outside=f"avg(if(component IS NULL, {recall_sql}, NULL))",
            inside=f"avg(if(component IS NULL, NULL, {recall_sql}))",
        )
        while True:
            sample_counts = self._truth.join(
                link_counts.select("node", "n_links"), "node"
            )
            metrics = (
                lookup_join(sample_counts, dense, ["node"]).agg(*agg_exprs).first()
            )
            if metrics.n_outside >= MIN_AUDITED or self._exhausted:
                return metrics.outside, metrics.inside
            self._draw(
                lookup_join(self._undrawn, dense, ["node"], "left_anti"),
                self._further_draw,
            )

    def _draw(self, pool: DataFrame, size: int) -> None:
        sample = materialize_with_stats(
            pool.orderBy("draw").limit(size), last="max(draw)"
        )
        exact_counts = self._count(sample.frame.select("node"))
        self._truth = materialize_with_stats(
            exact_counts if self._truth is None else self._truth.union(exact_counts)
        ).frame
        self._exhausted = sample.n_rows < size
        if sample.n_rows:
            self._undrawn = self._nodes.where(col("draw") > sample.facts["last"])


def _merge_components(
    edges: DataFrame, components: MaterializedTable | None
) -> MaterializedTable:
    """Compute connected components from ``edges``, merged with any existing ``components``."""
    return materialize_and_reset_estimate(
        connected_components(edges.union(components.frame) if components else edges)
    )


def _with_component(nodes: DataFrame, components: MaterializedTable) -> DataFrame:
    return lookup_join(nodes, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _find_dense_members(
    nodes: DataFrame, components: MaterializedTable, graph: DataFrame
) -> MaterializedTable:
    """Return each ``node`` whose ``component`` contains a dense node."""
    dense_components = (
        _with_component(graph.where("dense").select("node"), components)
        .select("component")
        .distinct()
    )
    return materialize_and_reset_estimate(
        lookup_join(
            _with_component(nodes, components),
            dense_components,
            ["component"],
            "left_semi",
        )
    )


def _expand_dense_components(
    components: MaterializedTable,
    graph: DataFrame,
    nodes: DataFrame,
    vectors: DataFrame,
    descent: NNDescentConfig,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Expand dense components until they have no outgoing links; return all components and the dense ones' members.

    The neighbour lists of dense nodes cannot hold all their links. Newly added members are searched in the next
    iteration.
    """
    members = frontier = _find_dense_members(nodes, components, graph)
    while frontier.n_rows:
        cross_links = find_cross_component_links(
            frontier, _with_component(nodes, components), vectors, descent
        )
        if cross_links is None:
            break
        components = _merge_components(cross_links, components)
        visited = members
        members = _find_dense_members(nodes, components, graph)
        frontier = materialize_with_stats(
            lookup_join(members.frame, visited, ["node"], "left_anti")
        )
    return components, members


def _with_link_counts(
    nodes: DataFrame,
    components: MaterializedTable,
    graph: DataFrame,
    dense: MaterializedTable,
    vectors: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Add ``component`` and ``n_links``, recomputing exact counts for the members of ``dense`` components."""
    edges = links(graph)
    symmetric_edges = (
        edges.union(edges.select("b", "a")).distinct().toDF("counted", "node")
    )
    weighted_edges = lookup_join(
        symmetric_edges, nodes.where("copies > 1").select("node", "copies"), ["node"]
    )
    graph_counts = weighted_edges.groupBy(*named_exprs(node="counted")).agg(
        *named_exprs(listed="sum(coalesce(copies, 1))")
    )

    labeled_nodes = _with_component(nodes, components)
    link_counts = labeled_nodes.join(graph_counts, "node", "left").withColumn(
        "n_links", expr("coalesce(listed, 0)")
    )
    if dense.n_rows:
        members = lookup_join(
            labeled_nodes.drop("content"), dense, ["node"], "left_semi"
        )
        exact_counts = count_links(
            lookup_join(vectors, members, ["node"], "inner"), descent
        )
        link_counts = link_counts.join(exact_counts, "node", "left").withColumn(
            "n_links", coalesce("exact", "n_links")
        )
    return link_counts.select(*labeled_nodes.columns, "n_links")


def _count_exact_links(
    drawn: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compute ``true_links`` by brute force for sampled nodes that have links, excluding their exact duplicates."""
    hashed_vectors = vectors.withColumn("hash", xxhash64("embedding"))
    sample = hashed_vectors.join(broadcast(drawn), "node", "left_semi").toArrow()
    ids = sample["node"].to_numpy()
    hashes = sample["hash"].to_numpy()
    queries_by_dim = {
        unit_vectors.shape[1]: (ids[rows], hashes[rows], unit_vectors)
        for rows, unit_vectors in group_by_dimension(sample["embedding"])
    }
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries_by_dim)
    counts = hashed_vectors.mapInArrow(
        partial(_count_links_in_batches, broadcast_queries, threshold),
        "node bigint, links bigint",
    )
    return counts.groupBy("node").agg(*named_exprs(true_links="sum(links)"))


def _count_links_in_batches(
    shared: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(start, AUDIT_BLOCK)
        for batch in batches
        for start in range(0, len(batch), AUDIT_BLOCK)
    ):
        for rows, matrix in group_by_dimension(block["embedding"]):
            if matrix.shape[1] in shared.value:
                nodes, hashes, queries = shared.value[matrix.shape[1]]
                adjacency = (queries @ matrix.T >= threshold) & (
                    hashes[:, None] != block["hash"].to_numpy()[rows]
                )
                yield pa.record_batch(
                    {"node": nodes, "links": adjacency.sum(axis=1)}
                ).filter(adjacency.any(axis=1))

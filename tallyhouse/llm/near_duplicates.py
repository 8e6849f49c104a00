"""Near-duplicate detection on word shingles using fast similarity sketches, LSH banding and exact verification.

Two documents are candidates if their sketches match on an entire band. Bucket sizes are not capped, and candidate
pairs are never materialized as rows:

1. Identical shingle sets are deduplicated before banding.
2. Buckets with the same central document are merged into one candidate group, so each text is shuffled about once
   rather than once per band.
3. Each task takes a bounded block of a group, computes all pairwise overlaps exactly, and returns a spanning forest
   of the links.
4. The centre of a larger group is replicated to every block, which connects a cluster of near-duplicates at linear
   cost. Counting shared shingles then prunes documents that only quote the same passage. Only the remaining
   documents outside the largest component are compared across blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode, struct, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.learning.components import connected_components, union_roots
from tallyhouse.learning.vectors import from_matrix, to_lists
from tallyhouse.llm.columns import wrap_in_struct
from tallyhouse.llm.grouping import TILE_KEYS, apply_to_groups, replicate_to_tiles
from tallyhouse.llm.overlaps import compute_overlap_matrix, build_shingle_postings
from tallyhouse.llm.sketches import compute_fast_sketches, hash_shingles
from tallyhouse.llm.slabs import TextChunk, chunked_udf, struct_array
from tallyhouse.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from tallyhouse.runtime import materialize, materialize_with_metrics

# Four 16-bit bins make one band, which is stored as one bigint.
BINS_PER_BAND = 4
SHINGLES_PER_BLOCK = 400_000
# Each text counts as at least this many shingles, which also bounds the number of texts per block.
MIN_WEIGHT = 320

Amount = TypeVar("Amount", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The sketch is sized so that banding misses a pair exactly at the threshold with probability
    ``miss_probability``. The false negative rate is much lower for more similar pairs.
    """

    threshold: float = 0.75
    width: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_probability < 1 and self.width >= 1
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and width must be positive"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-self.threshold**BINS_PER_BAND)
        )

    def links(self, overlap: Amount, size: Amount, other_size: Amount) -> Amount:
        """Check whether sets with these sizes and overlap meet the threshold, using exact integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width is a single
    shingle. Null or blank texts have no shingles and are never linked. Rows with a null id are never linked either;
    they are kept with a null component. Rows with the same id are all returned and share a component. Other columns
    are ignored.
    """
    texts = docs.select(
        *named_exprs(node="xxhash64(doc_id, text)", doc_id="bigint(doc_id)"), "text"
    )
    sketch_type = "struct<n_shingles: bigint, set_key: binary, bands: array<bigint>>"
    sketch = chunked_udf(
        docs.sparkSession, partial(_compute_sketches, similarity), sketch_type
    )("text")
    sketches = materialize(
        texts.select("node", "doc_id", sketch.alias("sketch")).select(
            "node", "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    shingle_sets = materialize_with_stats(
        valid_sketches.groupBy("set_key")
        .agg(
            *named_exprs(
                first="min(struct(doc_id, node, n_shingles, bands))", copies="count(*)"
            )
        )
        .select("set_key", "copies", "first.*")
    ).frame

    canonical_ids = shingle_sets.where("copies > 1").select(
        "set_key", *named_exprs(b="doc_id")
    )
    exact_links = lookup_join(
        valid_sketches.select("set_key", *named_exprs(a="doc_id")),
        canonical_ids,
        ["set_key"],
        "inner",
    )
    verified_links = _find_verified_links(shingle_sets, texts, similarity)
    components = connected_components(
        exact_links.select("a", "b").union(verified_links)
    )
    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component"),
        ["doc_id"],
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        *named_exprs(
            component_id="coalesce(component, doc_id)", kept="component IS NULL"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns.

    Rows with the same non-null id and the same text are deduplicated to one row.
    """
    status_counts = (
        find_near_duplicates(docs, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize_with_stats(
        status_counts.where("NOT kept OR count > 1").drop("count"),
        repeated="count_if(kept)",
    )
    flagged = lookup_join(
        wrap_in_struct(docs, doc_id=col("doc_id")), duplicate_ids, ["doc_id"]
    )
    deduplicated = flagged.where("kept IS NULL").select("row")
    if duplicate_ids.facts["repeated"]:
        repeated_id_rows = flagged.where("kept").withColumn(
            "text_hash", xxhash64("row.text")
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.dropDuplicates(["doc_id", "text_hash"]).select("row")
        )
    return deduplicated.select("row.*")


def _compute_sketches(similarity: SimilarityConfig, slab: TextChunk) -> pa.StructArray:
    hashes, offsets = hash_shingles(slab, similarity.width)
    return struct_array(
        n_shingles=np.diff(offsets),
        set_key=pa.array(
            [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
        ),
        bands=from_matrix(
            compute_fast_sketches(
                hashes, offsets, similarity.n_bands * BINS_PER_BAND
            ).view("<i8")
        ),
    )


def _find_verified_links(
    shingle_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return id pairs (``a``, ``b``) with the same connected components as the full set of verified links."""
    members = _group_candidates(shingle_sets)
    group_stats = members.frame.groupBy("group").agg(
        *named_exprs(
            centre="max(rank).node",
            n_blocks=f"if(count(*) > 2, ceil(sum(weight) / {SHINGLES_PER_BLOCK}), 1)",
        )
    )
    candidates = lookup_join(
        texts,
        lookup_join(members.frame, group_stats, ["group"]).drop("rank"),
        ["node"],
        "inner",
    )
    candidates, metrics = materialize_with_metrics(
        candidates, rows="count(*)", any_large="any(n_blocks > 1)"
    )
    if metrics["rows"] > members.n_rows:
        # The input contains duplicate rows, which would all hash to the same block.
        candidates = materialize(candidates.distinct())

    block_ids_expr = "if(node = centre, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    blocks = candidates.select(
        "group", "doc_id", "text", *named_exprs(block=f"explode({block_ids_expr})")
    )
    links = materialize_with_stats(
        _verify(blocks, ["group", "block"], similarity)
    ).frame
    if not metrics["any_large"]:
        return links
    labelled = lookup_join(
        candidates.where("n_blocks > 1"),
        connected_components(links).toDF("doc_id", "component"),
        ["doc_id"],
    )
    remaining = _prune_candidates(
        labelled.withColumn("component", coalesce("component", "doc_id")), similarity
    )
    return links.union(
        _verify(_build_cross_block_tiles(remaining), ["group", *TILE_KEYS], similarity)
    )


def _group_candidates(shingle_sets: DataFrame) -> MaterializedTable:
    """Assign each ``node`` to groups so that any two nodes sharing an LSH bucket also share a ``group``.

    A set's ``rank`` is its collision count, which in a cluster of near-duplicates is highest for the original. Each
    bucket's leader is its highest-ranked member, and its group is the highest-ranked set in any of the leader's
    buckets.
    """
    banded = shingle_sets.select(
        "node",
        posexplode("bands"),
        *named_exprs(weight=f"greatest(n_shingles, {MIN_WEIGHT})"),
    )
    entries = banded.select("node", "weight", *named_exprs(bucket="xxhash64(pos, col)"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*named_exprs(others="count(*) - 1"))
        .where("others > 0")
    )
    rank = struct(
        F.sum("others").over(Window.partitionBy("node")).alias("collisions"), "node"
    )
    members = materialize_with_stats(
        lookup_join(entries, shared_buckets, ["bucket"], "inner").withColumn(
            "rank", rank
        )
    ).frame

    bucket_leaders = members.groupBy("bucket").agg(*named_exprs(leader="max(rank)"))
    node_leaders = materialize_with_stats(
        lookup_join(members, bucket_leaders, ["bucket"])
        .select("node", "weight", "rank", "leader")
        .distinct()
    ).frame
    leader_groups = node_leaders.groupBy(*named_exprs(leader="node")).agg(
        F.max("leader")["node"].alias("group")
    )
    grouped = lookup_join(
        node_leaders.withColumn("leader", col("leader.node")), leader_groups, ["leader"]
    )
    return materialize_with_stats(grouped.drop("leader").distinct())


def _verify(
    rows: DataFrame, block: list[str], similarity: SimilarityConfig
) -> DataFrame:
    texts = rows.select(*block, "doc_id", "text")
    return apply_to_groups(
        texts, block, partial(_find_spanning_links, similarity), "a bigint, b bigint"
    )


def _find_spanning_links(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Link each document to the smallest id in its component within the block, using exact Jaccard similarity."""
    block = block.sort_by("doc_id")
    shingle_ids, text_indices = build_shingle_postings(
        TextChunk.of(block["text"].combine_chunks()), similarity.width
    )
    sizes = np.bincount(text_indices)
    overlaps = compute_overlap_matrix(shingle_ids, text_indices, len(block))
    left, right = np.nonzero(
        np.triu(overlaps >= np.floor(sizes * similarity.threshold), 1)
    )
    is_linked = similarity.links(
        overlaps[left, right].astype(np.int64), sizes[left], sizes[right]
    )
    doc_ids = block["doc_id"].to_numpy()
    roots = doc_ids[
        union_roots(np.arange(len(block)), left[is_linked], right[is_linked])
    ]
    return pa.table({"a": doc_ids[doc_ids != roots], "b": roots[doc_ids != roots]})


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop members that share too few shingles with the other components in their group to meet the threshold."""

    def compute_shingle_lists(slab: TextChunk) -> pa.Array:
        hashes, offsets = hash_shingles(slab, similarity.width)
        return to_lists(hashes.view(np.int64), np.diff(offsets))

    postings = (
        members.withColumn(
            "shingles",
            chunked_udf(members.sparkSession, compute_shingle_lists, "array<bigint>")(
                "text"
            ),
        )
        .select(
            "group",
            "node",
            "component",
            *named_exprs(size="bigint(size(shingles))", shingle="explode(shingles)"),
        )
        .withColumn("shingle", xxhash64("group", "shingle"))
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*named_exprs(is_shared="min(component) != max(component)"))
        .where("is_shared")
    )
    overlap_bounds = (
        lookup_join(
            postings, shared_shingles.select("shingle"), ["shingle"], "left_semi"
        )
        .groupBy("group", "node", "size")
        .count()
    )

    max_overlap, size = col("count"), col("size")
    candidates = materialize_with_stats(
        overlap_bounds.where(similarity.links(max_overlap, size, max_overlap))
    ).frame
    min_sizes = candidates.groupBy("group").agg(*named_exprs(smallest="min(size)"))
    remaining = lookup_join(candidates, min_sizes, ["group"]).where(
        similarity.links(max_overlap, size, col("smallest"))
    )
    return materialize(
        lookup_join(
            members, remaining.select("group", "node"), ["group", "node"], "left_semi"
        )
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every member of the group."""
    component_weights = members.groupBy("group", "component").agg(
        *named_exprs(weight="sum(weight)")
    )
    size_exprs = named_exprs(n_left="sum(weight) - max(weight)", n_right="sum(weight)")
    group_stats = component_weights.groupBy("group").agg(
        *named_exprs(main="max(struct(weight, component)).component"), *size_exprs
    )
    with_stats = lookup_join(
        members, group_stats.where("n_left > 0"), ["group"], "inner"
    )
    left_tiles, right_tiles = replicate_to_tiles(
        with_stats.where("component != main"), with_stats, SHINGLES_PER_BLOCK
    )
    return left_tiles.union(right_tiles)

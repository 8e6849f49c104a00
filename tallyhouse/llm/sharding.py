"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots by text, which co-locates duplicates in one shard. A small, versioned map assigns each
slot to a shard, so rebalancing or adding shards updates the map and moves only the records in reassigned slots.
The map also lists the few hot keys, texts whose duplicates would overflow a shard. Those records are hashed by id.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import text_or_empty, wrap_in_struct
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import collect_bounded, create_literal_df
from tallyhouse.sources.warehouse import Warehouse

MAX_SLOTS = 1 << 18
ID_BYTES = 8
MAP_TABLE = "shard_maps"
MAP_SCHEMA = "version int, n_shards int, virtual_slot int, shard int, bytes bigint, spread array<bigint>"


@dataclass(frozen=True, eq=False)
class ShardMap:
    """A mapping from virtual slots to shards, with each slot's size in bytes when this version was created.

    ``spread`` holds the hot text hashes whose records are distributed by id.
    """

    version: int
    n_shards: int
    shards: np.ndarray
    slot_bytes: np.ndarray
    spread: frozenset[int] = frozenset()

    def virtual_slot(self) -> Column:
        """Return an expression for each record's virtual slot."""
        key = when(
            _text_hash().isin(sorted(self.spread)), xxhash64("doc_id")
        ).otherwise(_text_hash())
        return pmod(key, lit(len(self.shards))).cast("int")

    def shard_bytes(self) -> np.ndarray:
        """Return the size of each shard in bytes."""
        return np.bincount(self.shards, self.slot_bytes, self.n_shards).astype(np.int64)

    def save(self, warehouse: Warehouse) -> None:
        """Append this version to the shard map table. It must directly follow the latest stored version."""
        if self.version != (warehouse.progress(MAP_TABLE) or 0) + 1:
            raise ValueError(
                f"version {self.version} does not follow the latest stored shard map"
            )
        n_slots = len(self.shards)
        rows = [
            (
                self.version,
                self.n_shards,
                slot,
                shard,
                size,
                [text_hash for text_hash in self.spread if text_hash % n_slots == slot],
            )
            for slot, (shard, size) in enumerate(
                zip(self.shards.tolist(), self.slot_bytes.tolist())
            )
        ]
        map_df = create_literal_df(warehouse.spark, MAP_SCHEMA, rows).coalesce(1)
        warehouse.commit(append={MAP_TABLE: map_df}, progress={MAP_TABLE: self.version})

    @classmethod
    def load(cls, warehouse: Warehouse, version: int | None = None) -> ShardMap | None:
        """Load the given version, or the latest by default. Return None if it does not exist."""
        version = version or warehouse.progress(MAP_TABLE)
        map_df = warehouse.read(MAP_TABLE, MAP_SCHEMA).where(col("version") == version)
        rows = sorted(collect_bounded(map_df, MAX_SLOTS, "virtual slots"))
        if not rows:
            return None
        shards, slot_bytes = np.array([(row.shard, row.bytes) for row in rows]).T
        return cls(
            version,
            rows[0].n_shards,
            shards,
            slot_bytes,
            frozenset(text_hash for row in rows for text_hash in row.spread),
        )


def record_size() -> Column:
    """Return an expression for the record size in bytes: its UTF-8 text plus its id."""
    return octet_length(text_or_empty()).cast("bigint") + ID_BYTES


def plan_shards(docs: DataFrame, n_shards: int, n_slots: int = 4096) -> ShardMap:
    """Build the initial shard map for ``docs``, balancing bytes across shards without splitting slots.

    Null text is treated as empty, duplicate rows all count toward the size, and null ids are hashed like any other
    id. For an empty table, slots are distributed evenly across shards.
    """
    if n_slots > MAX_SLOTS:
        raise ValueError(f"more than {MAX_SLOTS} virtual slots")
    unassigned = ShardMap(
        0, n_shards, np.full(n_slots, n_shards), np.zeros(n_slots, np.int64)
    )
    return rebalance(unassigned, docs, tolerance=0)


def rebalance(
    shard_map: ShardMap,
    docs: DataFrame,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> ShardMap:
    """Build the next version of a shard map for the current ``docs``, optionally changing the number of shards.

    Slots are reassigned only as needed to keep shard sizes from differing by more than ``tolerance`` times the
    mean size. Ties are broken by the lowest slot and shard index.
    """
    n_shards = n_shards or shard_map.n_shards
    n_slots = len(shard_map.shards)
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"the number of shards must lie between 1 and {n_slots}")
    slot_bytes = _compute_slot_bytes(docs, shard_map)
    if (
        new_hot_keys := _find_oversized_text_hashes(
            docs, shard_map, slot_bytes, n_shards
        )
        - shard_map.spread
    ):
        shard_map = replace(shard_map, spread=shard_map.spread | new_hot_keys)
        slot_bytes = _compute_slot_bytes(docs, shard_map)
    shards = shard_map.shards.copy()
    _place_unassigned_slots(shards, slot_bytes, n_shards)
    _balance_shards(
        shards, slot_bytes, n_shards, tolerance * slot_bytes.sum() / n_shards
    )
    return ShardMap(
        shard_map.version + 1, n_shards, shards, slot_bytes, shard_map.spread
    )


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard`` on every row, without a shuffle."""
    docs_with_slots = docs.withColumn("virtual_slot", shard_map.virtual_slot())
    return docs_with_slots.withColumn("shard", _lookup_by_slot(shard_map.shards))


def write_shards(
    docs: DataFrame, shard_map: ShardMap, path: str, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write all rows to a new Parquet directory partitioned by shard, and read it back with :func:`read_shards`.

    Each task writes a range of one shard's slots totaling about ``file_bytes``. Larger slots are split by salting.
    """
    first_file_ids = np.zeros(len(shard_map.shards), np.int64)
    n_files = 0
    for shard in range(shard_map.n_shards):
        in_shard = shard_map.shards == shard
        sizes = shard_map.slot_bytes[in_shard]
        first_file_ids[in_shard] = n_files + (np.cumsum(sizes) - sizes) // file_bytes
        n_files += int(sizes.sum()) // file_bytes + 1
    salt = pmod(
        xxhash64("doc_id", spark_partition_id()),
        _lookup_by_slot(shard_map.slot_bytes // file_bytes + 1),
    )
    with_file_ids = wrap_in_struct(
        assign_shards(docs, shard_map),
        file=(_lookup_by_slot(first_file_ids) + salt).cast("int"),
    )
    repartitioned = with_file_ids.repartitionById(n_files, "file").select("row.*")
    sorted_docs = repartitioned.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id", "text"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, repartitioned.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the rows and add a contiguous, 0-based ``position`` per shard. An empty directory requires ``schema``."""
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    file_metadata = stored.metadataColumn("_metadata")
    rows = wrap_in_struct(
        stored,
        shard=col("shard"),
        file=file_metadata["file_name"],
        row_index=file_metadata["row_index"],
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("file")
    ) - col("count")
    file_offsets = (
        rows.groupBy("shard", "file").count().withColumn("rows_before", rows_before)
    )
    row_with_position = col("row").withField(
        "position", expr("rows_before + row_index")
    )
    return (
        lookup_join(rows, file_offsets, ["shard", "file"])
        .select(row_with_position.alias("row"))
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _compute_slot_bytes(docs: DataFrame, shard_map: ShardMap) -> np.ndarray:
    slot_bytes = np.zeros(len(shard_map.shards), np.int64)
    for slot, size in (
        docs.groupBy(shard_map.virtual_slot()).agg(F.sum(record_size())).collect()
    ):
        slot_bytes[slot] = size
    return slot_bytes


def _find_oversized_text_hashes(
    docs: DataFrame, shard_map: ShardMap, slot_bytes: np.ndarray, n_shards: int
) -> set[int]:
    """Find text hashes whose records total more than the mean shard size. There are always fewer than ``n_shards``."""
    mean_shard_bytes = int(slot_bytes.sum()) // n_shards
    oversized_slots = np.flatnonzero(slot_bytes > mean_shard_bytes).tolist()
    if not oversized_slots:
        return set()
    grouped_by_hash = docs.where(
        shard_map.virtual_slot().isin(oversized_slots)
    ).groupBy(_text_hash().alias("key"))
    return {
        row.key
        for row in grouped_by_hash.agg(F.sum(record_size()).alias("bytes"))
        .where(f"bytes > {mean_shard_bytes}")
        .collect()
    }


def _lookup_by_slot(values: np.ndarray) -> Column:
    """Look up ``values`` by virtual slot. The array is passed as one string literal and constant-folded by Spark."""
    return split(lit(",".join(map(str, values.tolist()))), ",").cast("array<int>")[
        col("virtual_slot")
    ]


def _place_unassigned_slots(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int
) -> None:
    """Place unassigned slots, largest first, on the least loaded shard, or if empty, on the shard with fewest slots."""
    is_assigned = shards < n_shards
    loads = np.bincount(shards[is_assigned], slot_bytes[is_assigned], n_shards)
    slot_counts = np.bincount(shards[is_assigned], minlength=n_shards)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        shard = shards[slot] = np.argmin(loads if slot_bytes[slot] else slot_counts)
        loads[shard] += slot_bytes[slot]
        slot_counts[shard] += 1


def _balance_shards(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, allowed_gap: float
) -> None:
    """Balance shards in place by repeatedly moving a slot to the least loaded shard, or swapping if no move helps.

    Every step reduces the sum of squared loads, which guarantees termination.
    """
    while True:
        loads = np.bincount(shards, slot_bytes, n_shards)
        target = np.argmin(loads)
        sources = (
            shard
            for shard in np.argsort(-loads, kind="stable")
            if loads[shard] - loads[target] > allowed_gap
        )
        if not any(
            _balance_shard_pair(
                shards, slot_bytes, source, target, loads[source] - loads[target]
            )
            for source in sources
        ):
            return


def _balance_shard_pair(
    shards: np.ndarray, slot_bytes: np.ndarray, source: int, target: int, gap: float
) -> bool:
    """Transfer close to half of ``gap`` with a single slot move or swap. Return whether the gap was reduced."""
    source_slots = np.flatnonzero(shards == source)
    target_slots = np.flatnonzero(shards == target)
    remaining_gaps = np.abs(gap - 2 * slot_bytes[source_slots])
    if remaining_gaps.min() < gap:
        shards[source_slots[np.argmin(remaining_gaps)]] = target
        return True
    if not len(target_slots):
        return False
    target_slots = target_slots[np.argsort(slot_bytes[target_slots], kind="stable")]
    swap_slots = target_slots.take(
        np.searchsorted(slot_bytes[target_slots], slot_bytes[source_slots] - gap / 2),
        mode="clip",
    )
    remaining_gaps = np.abs(
        gap - 2 * (slot_bytes[source_slots] - slot_bytes[swap_slots])
    )
    best = np.argmin(remaining_gaps)
    if remaining_gaps[best] < gap:
        shards[source_slots[best]], shards[swap_slots[best]] = target, source
    return remaining_gaps[best] < gap

"""Distribute records across shards of similar byte size using a fixed set of virtual slots.

A record's slot depends only on its hash, and a small, versioned map assigns each slot to a shard.
Rebalancing updates that map, so only records in reassigned slots move. Records are processed with
built-in Spark functions only and shuffled once; planning collects one row per slot, or per split
of a slot that is too large for one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.ranges import array_literal
from tillroll.llm.columns import pack_columns, unpack_columns
from tillroll.session import shuffle_partitions
from tillroll.sources.files import Location

_UNASSIGNED_SHARD = -1
# Split slots so that each task gets at least this many splits, which keeps tasks balanced.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners`` holds the shard of each slot.

    Identical texts share a slot unless they exceed the target shard size. Such a skewed slot is
    listed in ``scattered``, and its records are redistributed across all slots by id hash.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    def slot_of(self, record_id: Column, text: Column) -> Column:
        num_slots = lit(len(self.owners))
        slot = pmod(xxhash64(text), num_slots)
        if self.scattered:
            slot_by_id = pmod(xxhash64(record_id), num_slots)
            slot = when(slot.isin(sorted(self.scattered)), slot_by_id).otherwise(slot)
        return slot.cast("int")

    def shard_of(self, slot: Column) -> Column:
        return array_literal(self.owners, "int")[slot]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. An existing version is never overwritten."""
        slot = col("id").cast("int")
        spark.range(0, len(self.owners), numPartitions=1).select(
            slot.alias("slot"),
            self.shard_of(slot).alias("shard"),
            array_contains(array_literal(self.scattered, "int"), slot).alias(
                "scattered"
            ),
            lit(self.shards).alias("shards"),
        ).write.parquet(f"{map_dir}/version={self.version}")


def shard_records(
    df: DataFrame,
    num_shards: int,
    map_dir: str,
    *,
    slots: int = 4096,
    tolerance: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (zero-based per shard) and ``map_version``.

    The first call saves a map of ``slots`` slots in ``map_dir``. Later calls load the latest
    version and save an updated one if the number of shards has changed or a shard deviates from
    its target byte size by more than ``tolerance``.

    A record's size is its text's UTF-8 byte length plus one, so null and empty texts have size
    one. All rows are returned, including those with a null id; duplicate rows get adjacent
    positions. Records are never split, so one very long text can leave the shards unbalanced. A
    map is saved even for empty input. Other columns are preserved unless their names collide with
    the added ones.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    stored_map = load_slot_map(spark, map_dir) or SlotMap(
        0, num_shards, (_UNASSIGNED_SHARD,) * slots
    )
    record_id = col(id_column)
    text = col(text_column)

    slot_map = stored_map
    slots = len(stored_map.owners)
    sizes, counts = _compute_partition_sizes(
        df, slot_map.slot_of(record_id, text), slots, text
    )
    target_size = sum(sizes) / num_shards
    skewed_slots = {
        slot
        for slot, size in enumerate(sizes)
        if size > target_size and counts[slot] > 1
    }
    if skewed_slots - slot_map.scattered:
        slot_map = replace(slot_map, scattered=slot_map.scattered | skewed_slots)
        sizes, counts = _compute_partition_sizes(
            df, slot_map.slot_of(record_id, text), slots, text
        )
    owners = rebalance(slot_map.owners, sizes, num_shards, tolerance)
    slot_map = replace(slot_map, shards=num_shards, owners=owners)
    if slot_map != stored_map:
        slot_map = replace(
            slot_map, version=max(_list_versions(spark, map_dir), default=0) + 1
        )
        slot_map.save(spark, map_dir)

    slotted_df = pack_columns(
        df, id=record_id, virtual_slot=slot_map.slot_of(record_id, text)
    )
    numbered_df = _add_positions(
        slotted_df, col("row")[text_column], owners, sizes, counts
    )
    shard = slot_map.shard_of(col("virtual_slot"))
    version = lit(slot_map.version)
    sharded_df = numbered_df.withColumns({"shard": shard, "map_version": version})
    return unpack_columns(
        sharded_df, "virtual_slot", "shard", "position", "map_version"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard_records`` output to ``output_dir/shard=N``, each file sorted by position."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def record_size(text: Column) -> Column:
    """Return the text's byte length plus one for the trailing separator."""
    return zeroifnull(octet_length(text)).cast("bigint") + 1


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (by default the latest complete one), or return None if missing."""
    versions = (
        sorted(_list_versions(spark, map_dir), reverse=True)
        if version is None
        else [version]
    )
    for version in versions:
        path = f"{map_dir}/version={version}"
        if any(name.endswith(".parquet") for name in Location(spark, path).names()):
            rows = sorted(spark.read.parquet(path).collect())
            scattered = frozenset(row.slot for row in rows if row.scattered)
            return SlotMap(
                version, rows[0].shards, tuple(row.shard for row in rows), scattered
            )
    return None


def rebalance(
    owners: Sequence[int], sizes: Sequence[int], num_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Balance bytes across ``num_shards`` shards, reassigning slots only as needed.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most to
    the least loaded shard until both are within ``tolerance`` or no single move would help.
    """
    owners = [owner if owner < num_shards else _UNASSIGNED_SHARD for owner in owners]
    loads = _sum_per_shard(owners, sizes, num_shards)
    slot_counts = Counter(owners)
    for slot in sorted(range(len(owners)), key=lambda slot: -sizes[slot]):
        if owners[slot] == _UNASSIGNED_SHARD:
            # Balance empty slots by slot count so that future records also spread evenly.
            owner = min(
                range(num_shards),
                key=(loads if sizes[slot] else slot_counts).__getitem__,
            )
            owners[slot] = owner
            loads[owner] += sizes[slot]
            slot_counts[owner] += 1

    target_size = sum(sizes) / num_shards
    while (
        max(max(loads) - target_size, target_size - min(loads))
        > tolerance * target_size
    ):
        src, dst = loads.index(max(loads)), loads.index(min(loads))
        gap, ideal_size = loads[src] - loads[dst], min(
            loads[src] - target_size, target_size - loads[dst]
        )
        candidates = [
            (abs(size - ideal_size), slot)
            for slot, size in enumerate(sizes)
            if owners[slot] == src and 0 < size < gap
        ]
        if not candidates:
            break
        _, slot = min(candidates)
        owners[slot] = dst
        loads[src] -= sizes[slot]
        loads[dst] += sizes[slot]
    return tuple(owners)


def _add_positions(
    slotted_df: DataFrame,
    text: Column,
    owners: Sequence[int],
    sizes: list[int],
    counts: list[int],
) -> DataFrame:
    """Number each shard's records, ordered by slot and then by id hash.

    Large slots are split into hash ranges. The splits' byte sizes determine their task assignment
    and their row counts determine their starting positions. This avoids sampling or materializing
    the records and keeps positions deterministic across task retries.
    """
    num_tasks = shuffle_partitions(slotted_df.sparkSession)
    total_bytes = sum(sizes) + 1
    splits_per_slot = [
        math.ceil(size * num_tasks * _SPLITS_PER_TASK / total_bytes) or 1
        for size in sizes
    ]
    split_owners = [
        owner
        for owner, n in zip(owners, splits_per_slot, strict=True)
        for _ in range(n)
    ]
    slot = col("virtual_slot")
    id_hash = shiftrightunsigned(xxhash64("id"), 32)
    first_split = array_literal(accumulate(splits_per_slot, initial=0))[slot]
    split = (
        first_split + shiftright(id_hash * array_literal(splits_per_slot)[slot], 32)
    ).cast("int")
    if len(split_owners) > len(owners):
        sizes, counts = _compute_partition_sizes(
            slotted_df, split, len(split_owners), text
        )

    split_tasks = [0] * len(sizes)
    split_offsets = [0] * len(sizes)
    rows_per_shard = Counter()
    byte_offset = 0
    for split_idx, owner in sorted(enumerate(split_owners), key=lambda entry: entry[1]):
        split_tasks[split_idx], split_offsets[split_idx] = (
            byte_offset * num_tasks // total_bytes,
            rows_per_shard[owner],
        )
        byte_offset += sizes[split_idx]
        rows_per_shard[owner] += counts[split_idx]

    row_number = F.row_number().over(
        Window.partitionBy("task", "piece").orderBy(id_hash, "id")
    )
    return (
        slotted_df.withColumn("piece", split)
        .withColumn("task", array_literal(split_tasks, "int")[col("piece")])
        .repartitionById(num_tasks, "task")
        .withColumn(
            "position", array_literal(split_offsets)[col("piece")] + row_number - 1
        )
    )


def _compute_partition_sizes(
    df: DataFrame, partition: Column, num_partitions: int, text: Column
) -> tuple[list[int], list[int]]:
    """Return the byte size and row count of each logical partition, such as a slot or split."""
    sizes = [0] * num_partitions
    counts = [0] * num_partitions
    stats_df = df.groupBy(partition.alias("part")).agg(
        F.sum(record_size(text)), F.count("*")
    )
    for partition_idx, size, count in stats_df.collect():
        sizes[partition_idx], counts[partition_idx] = size, count
    return sizes, counts


def _sum_per_shard(
    owners: Sequence[int], slot_values: Sequence[int], num_shards: int
) -> list[int]:
    totals = Counter()
    for owner, value in zip(owners, slot_values, strict=True):
        totals[owner] += value
    return [totals[shard] for shard in range(num_shards)]


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    names = Location(spark, map_dir).names()
    return [
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    ]

"""Size-balanced sharding using a fixed set of virtual slots.

A record's key always hashes to the same slot. Only the slot-to-shard map changes, so rebalancing or adding a
shard moves whole slots and leaves all other records in place. All per-record work uses built-in Spark
expressions, and the map has one entry per slot regardless of corpus size.
"""

import bisect
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from starhatch import folders

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: ``shards[slot]`` is the shard assigned to a virtual slot."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned slot map storage in Parquet folders named ``version=<number>``. Written versions are immutable."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = folders.glob_paths(self.spark, f"{self.folder}/version=*/_SUCCESS")
        return sorted(
            _parse_version(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version. By default, return the latest, or None if no version has been committed."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        rows = sorted(
            self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        )
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def append(
        self, shards: Sequence[int], n_shards: int, slot_bytes: Sequence[int]
    ) -> SlotMap:
        """Write the next version and the slot sizes it is based on. Incomplete writes still use up a version number."""
        version = 1 + max(
            map(
                _parse_version,
                folders.glob_paths(self.spark, f"{self.folder}/version=*"),
            ),
            default=0,
        )
        slot = col("id").cast("int")
        slot_map_df = self.spark.range(0, len(shards), numPartitions=1).select(
            slot.alias("virtual_slot"),
            _array_literal(shards)[slot].cast("int").alias("shard"),
            _array_literal(slot_bytes)[slot].alias("bytes"),
            lit(n_shards).alias("n_shards"),
        )
        slot_map_df.write.parquet(f"{self.folder}/version={version}")
        return SlotMap(version, n_shards, tuple(shards))


def record_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus the per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def virtual_slot(key: Column | str, n_slots: int) -> Column:
    """Hash a key to its virtual slot. Equal keys share a slot, as do all null keys."""
    return pmod(xxhash64(key), lit(n_slots)).cast("int")


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    size: Column | str,
    key: str = "doc_id",
    tolerance: float = 0.01,
    n_slots: int = VIRTUAL_SLOTS,
) -> SlotMap:
    """Sum the bytes per slot and rebalance the store's latest map to even out shard sizes.

    A new version is written only if the map changes. ``n_slots`` applies to the first version and is fixed from
    then on; choose a few hundred times the maximum expected shard count. Null sizes count as 0. With no records,
    unassigned slots are distributed round-robin.
    """
    current_map = store.read()
    slot_bytes = [0] * (len(current_map.shards) if current_map else n_slots)
    for slot, total_bytes in (
        records.groupBy(virtual_slot(key, len(slot_bytes))).agg(F.sum(size)).collect()
    ):
        slot_bytes[slot] = total_bytes or 0
    shards = balance_shards(
        slot_bytes, n_shards, current_map.shards if current_map else None, tolerance
    )
    if current_map and (current_map.shards, current_map.n_shards) == (shards, n_shards):
        return current_map
    return store.append(shards, n_shards, slot_bytes)


def balance_shards(
    slot_bytes: Sequence[int],
    n_shards: int,
    current_shards: Sequence[int] | None = None,
    tolerance: float = 0.01,
) -> tuple[int, ...]:
    """Assign every slot to a shard, making few changes to the current assignment.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move from the most-loaded shard to the
    least-loaded until all loads are within ``tolerance`` of the mean or no move improves the balance.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for size, slot in sorted(zip(slot_bytes, range(len(slot_bytes)))):
        (
            slots_by_shard[current_shards[slot]]
            if current_shards and current_shards[slot] < n_shards
            else unassigned
        ).append((size, slot))
    load_heap = sorted(
        (sum(size for size, _ in slots), len(slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for size, slot in reversed(unassigned):
        if size:
            load, count, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, count + 1, shard))
        else:
            shard = slot % n_shards
        bisect.insort(slots_by_shard[shard], (size, slot))
    _rebalance_slots(slots_by_shard, tolerance)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    return tuple(shard_by_slot[slot] for slot in range(len(slot_bytes)))


def _rebalance_slots(
    slots_by_shard: list[list[tuple[int, int]]], tolerance: float
) -> None:
    """Move (size, slot) pairs between the sorted per-shard lists in place.

    Each move reduces the sum of squared loads, which guarantees termination.
    """
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    mean_load = sum(loads) / len(loads)
    source_shards = list(range(len(loads)))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        excess, deficit = loads[source] - mean_load, mean_load - loads[target]
        if max(excess, deficit) <= tolerance * mean_load:
            return
        candidates = [
            entry
            for entry in slots_by_shard[source]
            if 0 < entry[0] < loads[source] - loads[target]
        ]
        if not candidates:
            source_shards.remove(source)
            continue
        moved = min(candidates, key=lambda entry: abs(entry[0] - min(excess, deficit)))
        slots_by_shard[source].remove(moved)
        bisect.insort(slots_by_shard[target], moved)
        loads[source] -= moved[0]
        loads[target] += moved[0]


def assign_shards(
    records: DataFrame, slot_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle. Preserves all rows."""
    slot = virtual_slot(key, len(slot_map.shards))
    return records.withColumns(
        {
            "virtual_slot": slot,
            "shard": _array_literal(slot_map.shards)[slot].cast("int"),
        }
    )


def with_positions(
    sharded_df: DataFrame, slot_map: SlotMap, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace ``position``, a contiguous zero-based index per shard. Duplicate rows get distinct positions.

    Rows are numbered within each partition in ``key_cols`` order, then offset by the row count of the shard's
    preceding partitions, so no task has to sort a whole shard. Each virtual slot is one partition, except that skewed
    slots with over twice the average row count (such as a hot key's) are salted into several.
    """
    slot = col("virtual_slot")
    n_slots = len(slot_map.shards)
    slot_counts = dict(sharded_df.groupBy(slot).count().collect())
    skew_threshold = 2 * sum(slot_counts.values()) // n_slots + 1
    salt_counts = [
        1 + slot_counts.get(slot_id, 0) // skew_threshold for slot_id in range(n_slots)
    ]
    first_partition_ids = list(accumulate(salt_counts, initial=0))
    partition = _array_literal(first_partition_ids)[slot] + pmod(
        F.hash(*key_cols), _array_literal(salt_counts)[slot]
    )
    # There are at most 1.5 times as many partitions as slots.
    partition_counts = dict(
        sharded_df.groupBy(partition.alias("part")).count().collect()
    )
    shard_counts = [0] * slot_map.n_shards
    partition_offsets = []
    for shard, (start, end) in zip(slot_map.shards, pairwise(first_partition_ids)):
        for partition_id in range(start, end):
            partition_offsets.append(shard_counts[shard])
            shard_counts[shard] += partition_counts.get(partition_id, 0)
    rows = sharded_df.select(
        partition.cast("int").alias("part"), struct("*").alias("row")
    )
    window_spec = Window.partitionBy("part").orderBy(
        *(col("row")[name] for name in key_cols)
    )
    position = _array_literal(partition_offsets)[col("part")] + col("turn") - 1
    rows = rows.withColumn("turn", row_number().over(window_spec))
    return rows.select(col("row").withField("position", position).alias("row")).select(
        "row.*"
    )


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with ``old_shard`` and the new ``shard``."""
    old_assignments = assign_shards(records, old_map, key).withColumn(
        "old_shard", col("shard")
    )
    return assign_shards(old_assignments, new_map, key).filter(
        col("shard") != col("old_shard")
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a single array constant, since ``lit`` would create one expression per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def _parse_version(path: str) -> int:
    return int(path.rpartition("=")[2])

"""Upsert sink for streams that update previously written rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starhatch.operators.joins import Lookup
from starhatch.operators.keyed import get_latest_records
from starhatch.scratch import materialize
from starhatch.sinks.tables import Table, Write

METADATA_COLUMNS = "_batch bigint, _removed boolean"
BUCKET_COLUMN = "bucket"


class _Piece(NamedTuple):
    """Segment metadata parsed from a write's tag: its compaction level and bucket count (``2 ** bits``)."""

    level: int
    bits: int

    @classmethod
    def of(cls, write: Write) -> "_Piece":
        return cls(*map(int, (write.tag or "0x0").split("x")))


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key, updated by a stream's numbered micro-batches.

    Each batch writes a segment with only the keys it changes, and readers take each key from its latest batch.
    Replaying a batch after a failure is therefore idempotent. Every ``compact_after`` segments of one level are
    compacted into one segment of the next level, so a row is rewritten only a logarithmic number of times.

    With ``indexed_by``, each segment is hash-partitioned on these columns into buckets of at most roughly
    ``bucket_rows`` rows. A batch then reads only the buckets for its own keys, regardless of table size.
    """

    changes: Table
    key: Sequence[str]
    indexed_by: Sequence[str] = ()
    compact_after: int = 16
    bucket_rows: int = 100_000

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        paths = self.changes.current_paths()
        df = self.changes.load(paths)
        return self._visible(self._newest(df) if len(paths) > 1 else df)

    def before(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the snapshot preceding a batch, optionally only the rows matching ``keys_df`` on ``indexed_by``."""
        if batch_id == 0:
            return self._visible(self.changes.load([]).limit(0))
        df = self.changes.read() if keys_df is None else self._matching(keys_df)
        return self._visible(self._newest(df.filter(col("_batch") < batch_id)))

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert a batch, which must have at most one row per key, and delete the keys in ``removed``."""
        self._compact(batch_id)
        df = df.withColumn("_removed", lit(False))
        if removed is not None:
            df = df.unionByName(
                removed.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self._store(df.withColumn("_batch", lit(batch_id)), level=0, replacing=[])

    def accumulate(
        self, df: DataFrame, batch_id: int, add_up: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a batch into the stored totals. ``add_up`` must return one row per key and accept its own output."""
        batch_totals = materialize(add_up(df))
        stored_totals = self.before(batch_id, batch_totals if self.indexed_by else None)
        self.upsert(add_up(stored_totals.unionByName(batch_totals)), batch_id)

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        keys = Lookup.of(keys_df.select(*self.indexed_by).distinct(), self.indexed_by)
        bits_by_path = {
            write.path: _Piece.of(write).bits for write in self.changes.current_writes()
        }
        max_bits = max(bits_by_path.values(), default=0)
        bucket_ids = (
            [
                row[0]
                for row in keys.table.select(self._bucket(max_bits))
                .distinct()
                .collect()
            ]
            if max_bits
            else []
        )
        paths = []
        for path, segment_bits in bits_by_path.items():
            segment_buckets = {
                str(bucket_id % (1 << segment_bits)) for bucket_id in bucket_ids
            }
            bucket_paths = self.changes.splits(path)
            paths += (
                [bucket_paths[name] for name in segment_buckets & bucket_paths.keys()]
                if segment_bits
                else [path]
            )
        return keys.join(self.changes.load(paths), "left_semi").select(
            self.changes.schema.names
        )

    def _compact(self, batch_id: int) -> None:
        while True:
            writes = self.changes.current_writes()
            recent = writes[-self.compact_after :]
            if (
                len(recent) < self.compact_after
                or _Piece.of(recent[0]).level != _Piece.of(recent[-1]).level
            ):
                return
            df = self._newest(
                self.changes.load([write.path for write in recent]).filter(
                    col("_batch") < batch_id
                )
            )
            # Keep tombstones while older segments may still contain the deleted keys.
            df = df.filter(~col("_removed")) if recent == writes else df
            self._store(df, _Piece.of(recent[0]).level + 1, replacing=recent)

    def _store(self, df: DataFrame, level: int, replacing: Sequence[Write]) -> None:
        df, bits = df.select(self.changes.schema.names), 0
        if self.indexed_by:
            df = materialize(df)
            bits = (df.count() // self.bucket_rows).bit_length()
            df = df.withColumn(BUCKET_COLUMN, self._bucket(bits))
        self.changes.supersede(
            replacing,
            df.hint("rebalance", BUCKET_COLUMN) if bits else df,
            f"{level}x{bits}",
        )

    def _bucket(self, bits: int) -> Column:
        return pmod(xxhash64(*self.indexed_by), lit(1 << bits))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, ["_batch"])

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter(~col("_removed")).drop("_batch", "_removed")

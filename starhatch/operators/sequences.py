"""Skew-resistant running totals, previous/next values and row numbers.

A standard window sorts all rows of a key in one task. Here the ordered rows are split into blocks and windows
run within each block. A carry table, with one row per key at a block boundary, propagates results across blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starhatch.scratch import materialize


@dataclass(frozen=True)
class WindowAggregate:
    """A sum or nearest non-null value over the rows preceding or following the current row."""

    value: Column
    summed: bool
    inclusive: bool = False
    ahead: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = desc if self.ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        window = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return (
            F.sum(self.value) if self.summed else last(self.value, ignorenulls=True)
        ).over(window)

    def of_block(self, order_by: Sequence[str]) -> Column:
        if self.summed:
            return F.sum(self.value)
        return (min_by if self.ahead else max_by)(
            self.value, when(self.value.isNotNull(), struct(*order_by))
        )

    def joined(self, block_result: Column, carry: Column) -> Column:
        if self.summed:
            return coalesce(block_result, lit(0)) + coalesce(carry, lit(0))
        return coalesce(block_result, carry)


def sum_so_far(value: Column) -> WindowAggregate:
    """Sum the values up to and including the current row."""
    return WindowAggregate(value, summed=True, inclusive=True)


def sum_before(value: Column) -> WindowAggregate:
    """Sum the values in the preceding rows; 0 for the first row."""
    return WindowAggregate(value, summed=True)


def sum_after(value: Column) -> WindowAggregate:
    """Sum the values in the following rows; 0 for the last row."""
    return WindowAggregate(value, summed=True, ahead=True)


def last_so_far(value: Column) -> WindowAggregate:
    """Take the last non-null value at or before the current row (forward fill)."""
    return WindowAggregate(value, summed=False, inclusive=True)


def last_before(value: Column) -> WindowAggregate:
    """Take the last non-null value in the preceding rows."""
    return WindowAggregate(value, summed=False)


def first_after(value: Column) -> WindowAggregate:
    """Take the first non-null value in the following rows."""
    return WindowAggregate(value, summed=False, ahead=True)


@dataclass(frozen=True)
class Ordered:
    """Rows with a total order within each key. Keys must not be null; an empty key means a global order.

    ``edges`` holds the rows of keys that may span a block boundary, when there are known to be few such keys.
    """

    blocks: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_cut: bool = True
    edges: DataFrame | None = None

    @classmethod
    def by_range(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Range-partition the rows into blocks of roughly equal size, regardless of skew.

        Range boundaries are sampled, so the blocks are materialized: all downstream reads must see the same ones.
        """
        blocks = materialize(
            df.repartitionByRange(*key, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
        block_key = struct(*key, "_block")
        boundary_keys = blocks.groupBy("_block").agg(
            array(F.min(block_key), F.max(block_key)).alias("_ends")
        )
        # Safe to broadcast: two rows per shuffle partition.
        edges = blocks.join(
            broadcast(boundary_keys.select(inline("_ends"))),
            [*key, "_block"],
            "left_semi",
        )
        return cls(
            blocks,
            key,
            order_by,
            len(blocks.inputFiles()) > 1,
            edges if key else blocks,
        )

    @classmethod
    def by_counter(
        cls,
        df: DataFrame,
        key: Sequence[str],
        counter_col: str,
        block_rows: int = 1 << 16,
    ) -> "Ordered":
        """Split into blocks by an integer column that is unique per key, which bounds block size without sampling."""
        return cls(
            df.withColumn("_block", floor(col(counter_col) / block_rows)),
            key,
            [counter_col],
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_block")

    def scan(self, **aggregates: WindowAggregate) -> "Ordered":
        """Add a column for each window aggregate. A chained scan may reference columns added by an earlier one."""
        block_key = [*self.key, "_block"]
        carry_df = self._carried(aggregates) if self.is_cut else None
        result_cols = {
            name: agg.joined(
                col(name), col("_carried")[name] if self.is_cut else lit(None)
            )
            for name, agg in aggregates.items()
        }

        def apply_aggregates(blocks: DataFrame) -> DataFrame:
            df = blocks.withColumns(
                {
                    name: agg.over(block_key, self.order)
                    for name, agg in aggregates.items()
                }
            )
            df = df.join(carry_df, block_key, "left") if self.is_cut else df
            return df.withColumns(result_cols).select(*self.blocks.columns, *aggregates)

        has_edges = self.is_cut and self.edges is not None
        return replace(
            self,
            blocks=apply_aggregates(self.blocks),
            edges=apply_aggregates(self.edges) if has_edges else None,
        )

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Build the carry table: per key and block, the contribution of the key's other blocks to each aggregate."""
        summaries = (
            (self.blocks if self.edges is None else self.edges)
            .groupBy(*self.key, "_block")
            .agg(
                *(
                    agg.of_block(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_cols = [
            replace(agg, value=col(name), inclusive=False)
            .over(self.key, ["_block"])
            .alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = summaries.select(
            *self.key, "_block", struct(*carry_cols).alias("_carried")
        )
        return carry_df if self.edges is None else broadcast(carry_df)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number using one distributed sort. ``order_by`` must define a total order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks = materialize(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = blocks.groupBy("_block").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    offsets = sizes.select(
        "_block",
        (F.sum("_rows").over(Window.orderBy("_block")) - col("_last_id")).alias(
            "_shift"
        ),
    )
    # Safe to broadcast: one row per shuffle partition.
    with_offsets = blocks.join(broadcast(offsets), "_block")
    return with_offsets.select(
        (col("_id") + col("_shift")).alias(output_col), *df.columns
    )

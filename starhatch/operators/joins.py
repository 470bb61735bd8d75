"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and switches to a
broadcast join only after the large side has been shuffled. Measuring the small side first avoids both limitations.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from starhatch.scratch import materialize, materialize_with_size

ROWS_PER_SALT = 20_000
MAX_SALTS = 50_000
MAX_HOT_KEYS = 100_000

# Minimum size of a broadcast value, regardless of how well Parquet compresses it.
BYTES_PER_VALUE = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, prepared for joining to a DataFrame with many rows per key.

    The table is materialized and measured first. If both its file size and the size estimated from its value count
    are within the session's broadcast threshold, it is broadcast and the other side is not shuffled. Otherwise a
    shuffle join is used, with hot keys salted.
    """

    table: DataFrame
    on: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, lookup_df: DataFrame, on: Sequence[str]) -> "Lookup":
        return cls.of_stored(*materialize_with_size(lookup_df), on)

    @classmethod
    def of_stored(
        cls, lookup_df: DataFrame, size_bytes: int, on: Sequence[str]
    ) -> "Lookup":
        """Create a lookup from a table already stored as Parquet files totaling ``size_bytes``."""
        threshold = get_broadcast_threshold(lookup_df.sparkSession)
        max_rows = threshold // (BYTES_PER_VALUE * len(lookup_df.columns))
        # Distinct keys take at least one byte each even when compressed, so very small tables can skip the count.
        return cls(
            lookup_df,
            list(on),
            size_bytes <= threshold
            and (size_bytes <= max_rows or lookup_df.count() <= max_rows),
        )

    def join(
        self, df: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``df`` to the lookup table. Supports inner, left, left_semi and left_anti joins.

        The shuffle join reads ``df`` twice, the first time only its keys. Set ``costly`` to materialize it first if
        it is expensive to recompute, such as the result of an aggregation or parsing.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        df = materialize(df) if costly else df
        return salted_join(df, self.table, self.on, find_hot_keys(df, self.on), how)

    @contextmanager
    def repeatedly(self, df: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins ``df`` to successive versions of the table, with the same keys and new values.

        ``df`` is salted and shuffled once and cached until the context exits, so each join shuffles only the table.
        """
        if self.is_small:
            yield lambda lookup_df: df.join(broadcast(lookup_df), self.on)
            return
        hot_keys_df = materialize(find_hot_keys(df, self.on))
        join_keys = [*self.on, "_salt"]
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = (
            _salt_by_partition(df, self.on, hot_keys_df)
            .repartition(n_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            # Populate the cache first; the planner does not know its partitioning until then.
            salted_df.count()
            yield lambda lookup_df: salted_df.join(
                _replicate_across_salts(lookup_df, self.on, hot_keys_df), join_keys
            ).drop("_salt")
        finally:
            salted_df.unpersist()

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows ahead of a join if that needs no shuffle; otherwise return ``df`` unchanged."""
        return self.join(df, "left_semi") if self.is_small else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup.of(lookup_df, on).join(df, how, costly)


def with_group_totals(
    df: DataFrame,
    on: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
    **aggs: Column,
) -> DataFrame:
    """Join each row to the aggregates for its key, for groups that satisfy the ``having`` condition.

    Unlike a window function, this splits hot keys across tasks. They are detected in the same aggregation, so
    ``df`` is read only twice.
    """
    having_col = (lit(True) if having is None else having).alias("_wanted")
    groups = df.groupBy(*on).agg(
        count("*").alias("_rows"), having_col, *(v.alias(k) for k, v in aggs.items())
    )
    groups = Lookup.of(groups.filter("_wanted").drop("_wanted"), on)
    if groups.is_small:
        return groups.join(df, how).drop("_rows")
    return salted_join(
        df, groups.table, on, _top_hot_keys(groups.table, on, ROWS_PER_SALT), how
    ).drop("_rows")


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its number of salt buckets in ``_salts``.

    The result is capped at ``MAX_HOT_KEYS`` keys so it can be broadcast. Any key beyond the cap accounts for less
    than ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    return _top_hot_keys(
        df.groupBy(*on).agg(count("*").alias("_rows")), on, rows_per_salt
    )


def _top_hot_keys(
    counts_df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    n_salts = least(ceil(col("_rows") / rows_per_salt), lit(MAX_SALTS)).alias("_salts")
    return (
        counts_df.select(*on, n_salts)
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that spreads each hot key, including null, across multiple tasks.

    The salt is derived from a row's input partition id. This spreads even exact duplicates and is deterministic
    across task retries.
    """
    return (
        _salt_by_partition(df, on, hot_keys_df)
        .join(_replicate_across_salts(lookup_df, on, hot_keys_df), [*on, "_salt"], how)
        .drop("_salt")
    )


def _salt_by_partition(
    df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return _add_salt(
        df, on, hot_keys_df, lambda n_salts: spark_partition_id() % n_salts
    )


def _replicate_across_salts(
    lookup_df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    return _add_salt(
        lookup_df,
        on,
        hot_keys_df,
        lambda n_salts: explode(sequence(lit(0), n_salts - 1)),
    )


def _add_salt(
    df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    hot_keys_df = broadcast(hot_keys_df.select(struct(*on).alias("_hot"), "_salts"))
    joined_df = df.join(hot_keys_df, struct(*on) == col("_hot"), "left")
    return joined_df.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
        "_hot", "_salts"
    )


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows where ``column`` is between its minimum and maximum in ``keys_df``.

    Ids mostly increase over time, so applying this before a join lets Spark skip old data using Parquet statistics.
    """
    min_key, max_key = keys_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_key, max_key))

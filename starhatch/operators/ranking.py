"""Rank groups by member count.

A *level* is a distinct count. Since k distinct counts require k(k-1)/2 members, N members produce at most
about sqrt(2N) levels: 1.4 million for 10^12. Only the levels are therefore sorted in a single task and
broadcast, regardless of the number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starhatch.operators.frames import union_by_name


def align_counts_to_dimension(
    counts: DataFrame, dimension: DataFrame, key: str, name_col: str, count_col: str
) -> DataFrame:
    """Return a count for every dimension key (0 if unused), plus one null group for all unmatched keys.

    This is a full outer join written as a union, which tolerates duplicate keys on both sides.
    """
    dimension_keys = dimension.filter(col(key).isNotNull()).select(
        key, name_col, col(key).alias("_listed")
    )
    counts_by_key = (
        union_by_name([counts.select(key, count_col), dimension_keys])
        .groupBy(key)
        .agg(
            F.max("_listed").alias("_listed"),
            F.min(name_col).alias(name_col),
            F.sum(count_col).alias(count_col),
        )
    )
    return counts_by_key.groupBy(col("_listed").alias(key)).agg(
        F.min(name_col).alias(name_col),
        coalesce(F.sum(count_col), lit(0)).alias(count_col),
    )


def _with_count_ranks(
    groups: DataFrame, count_col: str, within: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    desc_window = Window.partitionBy(*within).orderBy(desc(count_col))
    levels = groups.groupBy(*within, count_col).agg(
        count("*").alias("_tied"), *extra_aggs
    )
    levels = levels.withColumns(
        {
            "level": row_number().over(desc_window).cast("bigint"),
            "rank": F.sum("_tied").over(desc_window) - col("_tied") + 1,
            "next_diff": lag(count_col).over(desc_window) - col(count_col),
            "prev_diff": col(count_col) - lead(count_col).over(desc_window),
        }
    )
    return groups.join(broadcast(levels.drop("_tied")), [*within, count_col], "left")


def with_rank_gaps(
    groups: DataFrame, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``level``, ``rank``, and the gaps to the next larger and smaller counts. Ties get the same values."""
    return _with_count_ranks(groups, count_col, within).select(
        *groups.columns, "level", "rank", "next_diff", "prev_diff"
    )


def with_row_gaps(groups: DataFrame, count_col: str, key: str) -> DataFrame:
    """Add the count gaps to the adjacent rows, ordered by count descending and then by key, nulls last.

    Gaps between tied rows are 0, so only a level's first and last keys get its gaps and the rows need no sort.
    """
    sort_key = struct(col(key).isNull().alias("is_null"), col(key))
    ranked = _with_count_ranks(
        groups,
        count_col,
        (),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    return ranked.select(
        *groups.columns,
        when(sort_key == col("_first"), col("next_diff"))
        .otherwise(0)
        .alias("next_diff"),
        when(sort_key == col("_last"), col("prev_diff"))
        .otherwise(0)
        .alias("prev_diff"),
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    if not within:
        df = df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)

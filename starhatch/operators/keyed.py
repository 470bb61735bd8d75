"""Per-key deduplication and upserts. All use map-side aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, min_by, struct, when

from starhatch.functions.basics import calendar_start
from starhatch.scratch import materialize


def get_latest_records(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    smallest: str | None = None,
    **aggs: Column,
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, plus any ``aggs`` over all rows of that key.

    Ties are broken by the lowest non-null value in the column named by ``smallest``. Supports streaming DataFrames.
    """
    payload = struct(
        *(column for column in df.columns if column not in key and column not in aggs)
    )
    if smallest:
        latest_record = min_by(
            payload,
            struct(*_reverse_sort_keys(df, order_by), col(smallest).isNull(), smallest),
        )
    else:
        latest_record = max_by(payload, struct(*order_by))
    latest_df = df.groupBy(*key).agg(
        latest_record.alias("_winner"), *(agg.alias(name) for name, agg in aggs.items())
    )
    return latest_df.select(*key, "_winner.*", *aggs).select(
        *dict.fromkeys([*df.columns, *aggs])
    )


def _reverse_sort_keys(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Return expressions that reverse the sort order of the given non-null timestamp and integer columns."""
    dtypes = dict(df.dtypes)
    return [
        (
            calendar_start() - col(name)
            if dtypes[name] == "timestamp_ntz"
            else bitwise_not(name)
        )
        for name in order_by
    ]


def with_reject_key(df: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Add the grouping key ``_reject``: null for valid rows, and ``lineage_cols`` for rows with a reject ``reason``."""
    return df.withColumn(
        "_reject", when(col("reason").isNotNull(), struct(*lineage_cols))
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rows with a reject ``reason``, materializing it so it is computed only once."""
    materialized_df = materialize(df.drop("_reject"))
    is_rejected = col("reason").isNotNull()
    return materialized_df.filter(~is_rejected).drop("reason"), materialized_df.filter(
        is_rejected
    )


def get_latest_and_rejects(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lineage_cols: Sequence[str],
    smallest: str | None = None,
    **aggs: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid record per key and the rejected rows, deduplicated by ``lineage_cols``, in one pass."""
    return split_rejects(
        get_latest_records(
            with_reject_key(df, lineage_cols),
            [*key, "_reject"],
            order_by,
            smallest,
            **aggs,
        )
    )


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, replacing matched rows in full and keeping unmatched ones.

    ``order_by`` resolves duplicate keys within each input, and columns missing from an input are filled with null.
    The ``action`` column is ``kept``, ``inserted`` or ``replaced``.
    """
    existing_df = existing_df.withColumn("_new", lit(False))
    updates_df = updates_df.withColumn("_new", lit(True))
    action = (
        when(F.min("_new"), "inserted")
        .when(F.max("_new"), "replaced")
        .otherwise("kept")
    )
    return get_latest_records(
        existing_df.unionByName(updates_df, allowMissingColumns=True),
        key,
        ["_new", *order_by],
        action=action,
    ).drop("_new")

"""Pivot and unpivot count matrices, with columns that are specified explicitly or derived from the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when


def collect_pivot_columns(columns: DataFrame) -> list[Row]:
    """Fetch the rows that are to become columns, refusing more than ``spark.sql.pivotMaxValues``."""
    max_values = int(columns.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = columns.limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(
            f"More than {max_values} columns; raise spark.sql.pivotMaxValues if that is intended."
        )
    return rows


def pivot_counts(
    counts: DataFrame,
    row_key: str,
    pivot_key: str,
    count_col: str,
    columns: Mapping[str, Sequence],
) -> DataFrame:
    """Pivot to one row per ``row_key`` and one column per header, summing the counts of the header's keys.

    Empty cells are 0. A row is retained even if none of its keys maps to a column.
    """
    if not columns:
        return counts.select(row_key).distinct()
    aggregates = [
        F.sum(when(col(pivot_key).isin(*keys), col(count_col)).otherwise(0)).alias(
            header
        )
        for header, keys in columns.items()
    ]
    return counts.groupBy(row_key).agg(*aggregates)


def unpivot_counts(
    matrix: DataFrame, labels: Sequence[str], label_col: str, count_col: str
) -> DataFrame:
    """Unpivot a matrix to one row per cell, with its column's label and 1-based ``position``."""
    row_key = matrix.columns[0]
    value_cols = [f"_{index}" for index in range(len(labels))]
    values = array(*value_cols).cast("array<bigint>")
    long_df = matrix.toDF(row_key, *value_cols).select(
        row_key, posexplode(values).alias("_index", count_col)
    )
    label_array = lit(list(labels)).cast("array<string>")
    return long_df.select(
        row_key,
        label_array[col("_index")].alias(label_col),
        (col("_index") + 1).alias("position"),
        count_col,
    )

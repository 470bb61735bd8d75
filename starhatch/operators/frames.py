"""Small helpers for building DataFrame query plans."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is computed once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, which would parse a
    document once per predicate. It does not push filters through a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def distinct_names(names: Iterable[str]) -> list[str]:
    """Make column or field names unique by numbering duplicates. Like Spark, compare names case-insensitively."""
    seen: Counter[str] = Counter()
    unique_names = []
    for name in names:
        seen[name.lower()] += 1
        occurrence = seen[name.lower()]
        unique_names.append(name if occurrence == 1 else f"{name} ({occurrence})")
    return unique_names


def restore_original_names(names: Iterable[str]) -> list[str]:
    """Undo ``distinct_names``, assuming no original name ended in a parenthesized number."""
    return [re.sub(r" \(\d+\)\Z", "", name) for name in names]

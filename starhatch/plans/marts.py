"""The four marts: type popularity, move popularity, rating, and types by generation.

The builders accept any DataFrame with the required columns, so they work on both the wide fact and bridge tables.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    count,
    desc,
    every,
    format_number,
    inline,
    lit,
    some,
    struct,
    when,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.pivot import (
    collect_pivot_columns,
    pivot_counts,
    unpivot_counts,
)
from starhatch.operators.ranking import (
    align_counts_to_dimension,
    top_n_per_group,
    with_rank_gaps,
    with_row_gaps,
)
from starhatch.session import scoped_settings, together
from starhatch.sinks.lake import Lake, sort_mart
from starhatch.sources.star import compute_ratings, read_fact, deduplicate_dimension
from starhatch.sources.tables import read_table

PUBLISHED_GENERATIONS = range(1, 9)


def count_creatures_by_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the ``creature_count`` per dimension id; null and unmatched ids are grouped into one null row."""
    key, name = dimension.columns[:2]
    pairs = df.select("creature_id", key).distinct()
    counts = pairs.groupBy(key).agg(count("creature_id").alias("creature_count"))
    return align_counts_to_dimension(counts, dimension, key, name, "creature_count")


def build_type_mart(type_counts: DataFrame) -> DataFrame:
    """Return distinct (type name, count) rows with the count gaps to the adjacent ranks."""
    distinct_counts = type_counts.select("type_name", "creature_count").distinct()
    return with_rank_gaps(distinct_counts, "creature_count").drop("level", "rank")


def move_mart(move_counts: DataFrame) -> DataFrame:
    """Add the count gaps to adjacent rows. Unused moves are filtered out afterwards, so they still affect the gaps."""
    return with_row_gaps(move_counts, "creature_count", "move_id").filter(
        col("creature_count") > 0
    )


def build_rating_mart(stats: DataFrame, dim_creature: DataFrame) -> DataFrame:
    """Return every creature in ``stats`` with its name and rating."""
    ratings = compute_ratings(stats).join(
        deduplicate_dimension(dim_creature), "creature_id", "left"
    )
    return ratings.select("creature_id", "creature_name", "rating")


def assign_type_generations(type_history: DataFrame) -> DataFrame:
    """Return distinct (creature, generation, type) rows recording when each creature acquired each type.

    If a creature's types never changed, they are assigned to its own generation. Otherwise its current types are
    assigned to the generation after each change, and its past types to its own generation; past types that ended
    in that same generation are excluded.
    """
    own_generation = col("generation_id")
    end_generation = col("past_types_generation_id")
    has_past_type = col("past_type_id").isNotNull()

    def build_assignment(generation: Column, type_column: str, source: str) -> Column:
        type_id = col(type_column).alias("type_id")
        return struct(
            generation.alias("generation_id"), type_id, lit(source).alias("source")
        )

    current = build_assignment(
        when(has_past_type, end_generation + 1).otherwise(own_generation),
        "type_id",
        "current",
    )
    past = when(
        has_past_type & (end_generation != own_generation),
        build_assignment(own_generation, "past_type_id", "past"),
    )
    history = type_history.select(
        "creature_id", own_generation, "type_id", "past_type_id", end_generation
    ).distinct()
    assignments = history.select(
        "creature_id", inline(array_compact(array(current, past)))
    )
    is_past = col("source") == "past"
    source = (
        when(every(is_past), "past").when(some(is_past), "both").otherwise("current")
    )
    return assignments.groupBy("creature_id", "generation_id", "type_id").agg(
        source.alias("source")
    )


def count_by_type_and_generation(
    type_history: DataFrame, dim_type: DataFrame, dim_generation: DataFrame
) -> DataFrame:
    """Return the ``creature_count`` and names for each observed (type, generation) pair matching both dimensions."""
    grouped = assign_type_generations(type_history).groupBy("type_id", "generation_id")
    counts = grouped.agg(count("creature_id").alias("creature_count"))
    return counts.join(deduplicate_dimension(dim_type), "type_id").join(
        deduplicate_dimension(dim_generation), "generation_id"
    )


def collect_generation_names(dim_generation: DataFrame) -> list[str]:
    """Collect the distinct generation names, oldest first."""
    generations = deduplicate_dimension(dim_generation).filter(
        col("generation_name").isNotNull()
    )
    columns = collect_pivot_columns(
        generations.groupBy("generation_name").agg(
            F.min("generation_id").alias("first_id")
        )
    )
    return [
        column.generation_name
        for column in sorted(columns, key=lambda column: column.first_id)
    ]


def build_matrix_mart(counts: DataFrame, generations: list[str]) -> DataFrame:
    """Pivot ``count_by_type_and_generation`` output to a row per type name and a column per quoted generation name."""
    columns = {f"_{index}": [name] for index, name in enumerate(generations)}
    matrix = pivot_counts(
        counts, "type_name", "generation_name", "creature_count", columns
    )
    return matrix.toDF("type_name", *(f"'{name}'" for name in generations))


def matrix_cells(matrix: DataFrame) -> DataFrame:
    """Unpivot the wide mart to long format, which has a fixed schema."""
    return unpivot_counts(
        matrix,
        [header[1:-1] for header in matrix.columns[1:]],
        "generation_name",
        "creature_count",
    )


def _read_creature_counts(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    return count_creatures_by_dimension(
        read_fact(spark, data_dir), read_table(spark, data_dir, f"dim_{dimension}")
    )


def _read_rating_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rating_mart(
        read_fact(spark, data_dir), read_table(spark, data_dir, "dim_creature")
    )


def _read_type_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    read = partial(read_table, spark, data_dir)
    return count_by_type_and_generation(
        read("fact_table"), read("dim_type"), read("dim_generation")
    )


def type_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the creature count per type and its gaps to the adjacent ranks.

    ``next_diff`` is the gap to the next larger count and ``prev_diff`` the gap to the next smaller one, so tied
    types share both. Unused types are kept with a count of 0, and null or unmatched type ids are counted in
    one row with a null name. Rows are deduplicated on name and count.
    """
    mart = build_type_mart(_read_creature_counts(spark, data_dir, "type"))
    return Lake(spark, out_dir).publish("type_popularity", mart)


def move_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the creature count per move and its gaps to the adjacent rows in the ranking.

    Moves are ranked by count and then by id. ``next_diff`` is the gap to the row above and ``prev_diff`` to the row
    below, so both are 0 inside a tie. Unused moves are ranked but excluded from the output. Null or unmatched
    move ids are counted in one row with a null id.
    """
    mart = move_mart(_read_creature_counts(spark, data_dir, "move"))
    return Lake(spark, out_dir).publish("move_popularity", mart)


def creature_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every creature's rating, the sum of its stats, in descending order with nulls first.

    Each distinct (stat, value) pair counts once, regardless of join fan-out or duplicate loads. Fact rows
    without a creature are aggregated into one row with a null id.
    """
    return Lake(spark, out_dir).publish(
        "creature_rating", _read_rating_mart(spark, data_dir)
    )


def type_generation_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish how many creatures acquired each type in each generation, with a column per generation in the data.

    Generations are assigned as in ``dated_creature_types``, and only rows matching both dimensions count. The mart is
    published in wide format, with a row per type name, and returned in long format so the result has a fixed schema.
    """
    generations = collect_generation_names(
        read_table(spark, data_dir, "dim_generation")
    )
    mart = build_matrix_mart(_read_type_generation_counts(spark, data_dir), generations)
    return matrix_cells(Lake(spark, out_dir).publish("type_generation_matrix", mart))


def type_generation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type-by-generation matrix with columns ``gen_1`` to ``gen_8``, for consumers that need a fixed schema.

    Columns are keyed by generation id. A type that was only acquired in other generations keeps a row of zeros.
    """
    columns = {
        f"gen_{generation}": [generation] for generation in PUBLISHED_GENERATIONS
    }
    return pivot_counts(
        _read_type_generation_counts(spark, data_dir),
        "type_name",
        "generation_id",
        "creature_count",
        columns,
    )


def dated_creature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation in which each creature acquired each type: the long-format input to the matrix.

    If a creature's types never changed, they are assigned to its own generation. Otherwise its current types are
    assigned to the generation after each change, and its past types to its own, unless they ended there. ``source``
    indicates whether a row comes from a current type, a past one, or both.
    """
    return assign_type_generations(read_fact(spark, data_dir))


def export_mart(lake: Lake, name: str, mart: DataFrame) -> DataFrame:
    """Write a mart as CSV with an upper-case header, preserving its sort order across part files, and read it back."""
    export_df = sort_mart(name, mart).drop("creature_id")
    # Spark's CSV writer strips one pair of single quotes from a header.
    headers = [
        f"'{column}'" if column.startswith("'") else column.upper()
        for column in export_df.columns
    ]
    # Generation names may differ only by case.
    with scoped_settings(
        lake.spark,
        {"spark.sql.caseSensitive": "true"} if name == "type_generation_matrix" else {},
    ):
        return (
            lake.csv(f"exports/{name}")
            .replace(export_df.toDF(*headers))
            .toDF(*export_df.columns)
        )


def export_mart_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four marts as CSV, and return the ratings as read back from their files."""
    lake = Lake(spark, out_dir)
    generations = collect_generation_names(
        read_table(spark, data_dir, "dim_generation")
    )
    marts = {
        "creature_rating": _read_rating_mart(spark, data_dir),
        "type_popularity": build_type_mart(
            _read_creature_counts(spark, data_dir, "type")
        ),
        "move_popularity": move_mart(_read_creature_counts(spark, data_dir, "move")),
        "type_generation_matrix": build_matrix_mart(
            _read_type_generation_counts(spark, data_dir), generations
        ),
    }
    exported_ratings, *_ = together(
        spark, *(partial(export_mart, lake, name, mart) for name, mart in marts.items())
    )
    return exported_ratings


def mart_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten types, moves and creatures, with values formatted for display."""
    columns = ("id", "name", "value")
    mart_dfs = {
        dimension: _read_creature_counts(spark, data_dir, dimension)
        .toDF(*columns)
        .filter(col("value") > 0)
        for dimension in ("type", "move")
    }
    mart_dfs["rating"] = (
        _read_rating_mart(spark, data_dir).toDF(*columns).dropna(subset=["id", "value"])
    )
    order = [desc("value"), asc_nulls_last("id")]
    top_rows = union_by_name(
        top_n_per_group(df, order, 10).withColumn("mart", lit(mart))
        for mart, df in mart_dfs.items()
    )
    return top_rows.select(
        "mart", "position", *columns, format_number("value", 0).alias("display")
    )

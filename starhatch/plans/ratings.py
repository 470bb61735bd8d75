"""Rankings and summaries of creature ratings and stats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    struct,
    when,
)

from starhatch.operators.joins import Lookup, lookup_join
from starhatch.operators.ranking import top_n_per_group
from starhatch.operators.sequences import (
    Ordered,
    first_after,
    last_before,
    last_so_far,
    sum_after,
    sum_before,
    sum_so_far,
)
from starhatch.scratch import materialize
from starhatch.sources.star import (
    get_distinct_attributes,
    get_creature_moves,
    profiles,
    get_rated_creatures,
    compute_ratings,
    read_fact,
    read_names,
    get_max_stat_values,
)

# Stats that are pivoted into columns on the stat sheet.
SHEET_STATS = ("vigor", "might", "guard", "focus", "ward", "haste")

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def rating_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated creatures and compute the rating differences to adjacent levels and adjacent rows.

    ``position`` is the row number with ties broken by id, ``rank`` is the rank with gaps, and ``level`` is the dense
    rank. "Next" means higher-ranked and "prev" lower-ranked. Rows are range-partitioned to avoid a single-task sort.
    """
    rating = col("rating")
    above = col("above")
    below = col("below")
    rated = get_rated_creatures(read_fact(spark, data_dir)).withColumn(
        "downwards", bitwise_not(rating)
    )
    is_new_level = ~rating.eqNullSafe(above)
    ranked = (
        Ordered.by_range(rated, [], ["downwards", "creature_id"])
        .scan(
            position=sum_so_far(lit(1)),
            above=last_before(rating),
            below=first_after(rating),
        )
        .scan(
            level_below=first_after(when(is_new_level, rating)),
            level=sum_so_far(is_new_level.cast("int")),
            opening=last_so_far(when(is_new_level, struct("position", "above"))),
        )
    )
    return ranked.rows.select(
        "creature_id",
        rating,
        "position",
        col("opening.position").alias("rank"),
        "level",
        (col("opening.above") - rating).alias("next_level_diff"),
        (rating - col("level_below")).alias("prev_level_diff"),
        (above - rating).alias("next_row_diff"),
        (rating - below).alias("prev_row_diff"),
    )


def _get_attributes_with_rating(fact: DataFrame, *columns: str) -> DataFrame:
    """Join each creature's distinct values of ``columns`` to its ``rating``. Assumes few values per creature."""
    return get_distinct_attributes(fact, *columns).join(
        compute_ratings(fact), "creature_id"
    )


def top_rated_per_type_generation(
    spark: SparkSession, data_dir: str, max_rank: int = 3
) -> DataFrame:
    """Return the top-rated creatures per type and generation, with the gap to the top rating as ``behind_best``.

    Keeps all creatures ranked up to ``max_rank``, including ties. Distinct ratings are ranked first, so a large
    group of ties never ends up in a single task.
    """
    group_keys = ["type_id", "generation_id"]
    candidates = materialize(
        _get_attributes_with_rating(read_fact(spark, data_dir), *group_keys).dropna()
    )
    top_ratings = top_n_per_group(
        candidates.groupBy(*group_keys, "rating").count(),
        [desc("rating")],
        max_rank,
        within=group_keys,
    )
    rating_window = Window.partitionBy(*group_keys).orderBy(desc("rating"))
    ranked_ratings = top_ratings.select(
        *group_keys,
        "rating",
        (F.sum("count").over(rating_window) - col("count") + 1).alias("rank"),
        (F.max("rating").over(rating_window) - col("rating")).alias("behind_best"),
    )
    top_creatures = lookup_join(
        candidates,
        ranked_ratings.filter(col("rank") <= max_rank),
        [*group_keys, "rating"],
    )
    with_names = top_creatures.join(
        read_names(spark, data_dir, "creature"), "creature_id", "left"
    )
    return with_names.select(
        *group_keys, "creature_id", "creature_name", "rating", "rank", "behind_best"
    )


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by type and generation, by each alone, and overall; ``grain`` identifies the grouping set.

    A creature with two types must count once in its generation's subtotal, so creatures are first deduplicated
    within each group. A null type or generation in the data forms its own group.
    """
    group_keys = ["type_id", "generation_id"]
    creature_columns = ["creature_id", "rating"]
    grains = {
        "type_generation": group_keys,
        "type": group_keys[:1],
        "generation": group_keys[1:],
        "all": [],
    }
    attributes = _get_attributes_with_rating(read_fact(spark, data_dir), *group_keys)
    members = attributes.groupingSets(
        [[*creature_columns, *keys] for keys in grains.values()],
        *creature_columns,
        *group_keys,
    )
    members = members.agg(lit(list(grains))[grouping_id()].alias("grain"))
    return members.groupBy("grain", *group_keys).agg(
        count("*").alias("creatures"),
        count("rating").alias("rated"),
        avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _with_cumulative_counts(
    histogram: DataFrame, partition_key: str, value_column: str
) -> DataFrame:
    """Add ``below`` and ``above``: the total ``count`` of lower and higher values with the same partition key."""
    ordered = Ordered.by_range(histogram, [partition_key], [value_column])
    return ordered.scan(
        below=sum_before(col("count")), above=sum_after(col("count"))
    ).rows


def species_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count, distinct move count, min/median/max rating and top-rated creature per species.

    Unrated creatures are counted but excluded from the rating statistics, and the smallest id breaks ties for the
    top rating. The exact median uses cumulative counts over distinct ratings, to avoid collecting a whole species.
    """
    fact = read_fact(spark, data_dir)
    species_lookup = Lookup.of(
        _get_attributes_with_rating(fact, "species_id").filter(
            col("species_id").isNotNull()
        ),
        ["creature_id"],
    )
    species_moves = species_lookup.join(get_creature_moves(fact), costly=True)
    move_counts = species_moves.groupBy("species_id").agg(
        count_distinct("move_id").alias("moves")
    )

    histogram = species_lookup.table.groupBy("species_id", "rating").agg(
        count("*").alias("creatures"),
        count("rating").alias("count"),
        F.min("creature_id").alias("first_id"),
    )
    is_median_bin = F.abs(col("below") - col("above")) <= col("count")
    rating_summary = _with_cumulative_counts(histogram, "species_id", "rating").groupBy(
        "species_id"
    )
    rating_summary = rating_summary.agg(
        F.sum("creatures").alias("creatures"),
        F.min("rating").alias("min_rating"),
        avg(when(is_median_bin, col("rating"))).alias("median_rating"),
        F.max("rating").alias("max_rating"),
        max_by("first_id", "rating").alias("best_creature_id"),
    )
    species = rating_summary.join(move_counts, "species_id", "left").fillna(
        {"moves": 0}
    )
    species = species.join(read_names(spark, data_dir, "species"), "species_id", "left")
    return species.select(
        "species_id", "species_name", "creatures", "moves", *rating_summary.columns[2:]
    )


def stat_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each creature's stats into columns and identify the stat with its highest percentile rank.

    A stat with multiple values uses the maximum. The percentile rank (``standing``) is the fraction of creatures
    with that stat whose value is lower. Ties are broken by the smallest stat id.
    """
    stat_values = materialize(get_max_stat_values(read_fact(spark, data_dir)))
    histogram = _with_cumulative_counts(
        stat_values.dropna().groupBy("stat_id", "value").count(), "stat_id", "value"
    )
    percentile_rank = col("below") / (col("below") + col("count") + col("above"))
    rank_lookup = histogram.select(
        "stat_id", "value", percentile_rank.alias("standing")
    )
    ranked_stats = lookup_join(stat_values, rank_lookup, ["stat_id", "value"], "left")
    ranked_stats = lookup_join(
        ranked_stats,
        read_names(spark, data_dir, "stat"),
        ["stat_id"],
        "left",
        costly=True,
    )
    sort_key = when(
        col("standing").isNotNull(), struct("standing", bitwise_not("stat_id"))
    )
    return ranked_stats.groupBy("creature_id").agg(
        *(
            F.max(when(col("stat_name") == name, col("value"))).alias(name)
            for name in SHEET_STATS
        ),
        max_by("stat_id", sort_key).alias("best_stat_id"),
        F.max("standing").alias("best_standing"),
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating percentiles per generation and for the whole catalog (reported with a null generation).

    Each estimate is an actual rating from its group, with a rank error of at most 0.01% of the group size.
    ``creatures`` is the exact number of rated creatures in the group.
    """
    fact = read_fact(spark, data_dir)
    creatures = profiles(fact, "generation_ids").join(
        get_rated_creatures(fact), "creature_id"
    )
    ratings = creatures.select(
        "rating", explode(array_append("generation_ids", None)).alias("generation_id")
    )
    quantiles = percentile_approx(
        "rating", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    summary = ratings.groupBy("generation_id").agg(
        count("rating").alias("creatures"), quantiles.alias("quantiles")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    ).alias("percent", "rating")
    return summary.select("*", exploded_quantiles).select(
        "generation_id", "percent", "creatures", "rating"
    )

"""Models that enrich the catalog: archetype clustering, type prediction, move recommendation and stat imputation.

The predictive jobs hold out a deterministic, id-based subset of known values and predict it along with the
missing values, so that every run can be evaluated. The underlying model functions take the training data
as an argument and are independent of the holdout rule.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    row_number,
    sequence,
    sinh,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starhatch.functions.basics import fingerprint
from starhatch.operators.frames import union_by_name, with_column_computed_once
from starhatch.operators.itemsets import (
    frequent_pairs,
    count_item_holders,
    materialize_holdings,
)
from starhatch.operators.joins import Lookup, lookup_join, with_group_totals
from starhatch.operators.ranking import top_n_per_group
from starhatch.operators.sequences import with_global_row_number
from starhatch.operators.vectors import (
    fit_per_feature_regressions,
    k_means,
    matrix,
    nearest_centre,
    predict,
)
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sources.star import (
    build_complete_stat_vectors,
    filter_creature_rows,
    get_creature_moves,
    read_fact,
    read_stat_ids,
    stat_array,
    get_max_stat_values,
)

# Stat values are integers, so centroids that move by less than half a point have converged.
CENTRE_TOLERANCE = 0.5

# Pseudocount added to each feature's counts, so that rare features carry little weight.
TYPE_SMOOTHING = 20

# Pseudocounts that shrink each rule's confidence and each type's effect towards zero.
RULE_SMOOTHING = 5
EFFECT_SMOOTHING = 1


def stat_archetypes(
    spark: SparkSession,
    data_dir: str,
    num_archetypes: int = 6,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster creatures with complete stats using k-means, which is more informative than a single summed rating.

    Clusters are initialised by grouping creatures by their highest stat. Archetypes are numbered from 0 by centroid
    sum. Each creature gets the nearest centroid as ``centre``, with one value per stat in id order, and its
    Euclidean ``distance`` from it. A warning is logged if k-means does not converge within ``max_iterations``.
    """
    stat_ids = read_stat_ids(spark, data_dir)
    vector = col("vector")
    vectors = materialize(
        build_complete_stat_vectors(read_fact(spark, data_dir), stat_ids)
    )
    top_stat = array_position(vector, array_max(vector))
    centroids = sorted(
        k_means(
            vectors,
            len(stat_ids),
            num_archetypes,
            top_stat,
            CENTRE_TOLERANCE,
            max_iterations,
        ),
        key=sum,
    )
    assignments = vectors.select(
        "creature_id", inline(array(nearest_centre(vector, centroids)))
    )
    return assignments.select(
        "creature_id", col("index").alias("archetype"), "centre", "distance"
    )


def build_type_features(fact: DataFrame) -> DataFrame:
    """Build hashed ``feature`` rows for each creature: one per move and one per (stat, rank within the creature)."""
    rank_window = Window.partitionBy("creature_id").orderBy(
        desc("value"), desc("stat_id")
    )
    ranked_stats = (
        get_max_stat_values(fact)
        .dropna()
        .withColumn("place", row_number().over(rank_window))
    )
    stat_features = ranked_stats.select(
        "creature_id", xxhash64(lit("stat"), "stat_id", "place").alias("feature")
    )
    return stat_features.union(
        get_creature_moves(fact).select("creature_id", xxhash64(lit("move"), "move_id"))
    )


def classify_types(
    labels: DataFrame, training_features: DataFrame, inference_features: DataFrame
) -> DataFrame:
    """Return a Naive Bayes ``predicted_type_id`` per ``creature_id``, from its ``feature`` rows in ``inference_features``.

    ``labels`` has a ``label`` per training creature, and ``training_features`` a (``label``, ``feature``) row for each
    of their features. The model grows with the number of moves, so it is joined as a DataFrame rather than collected.
    """
    num_examples = labels.agg(count("*")).scalar()
    priors = (
        labels.groupBy("label")
        .count()
        .select("label", (col("count") / num_examples).alias("prior"))
    )
    weight = log1p(col("count") / (TYPE_SMOOTHING * col("prior")))
    counts = training_features.groupBy("feature", "label").count()
    model = lookup_join(counts, priors, ["label"], costly=True).withColumn(
        "weight", weight
    )

    scores = lookup_join(inference_features, model.drop("count"), ["feature"]).groupBy(
        "creature_id", "label"
    )
    scores = scores.agg((log(F.max("prior")) + F.sum("weight")).alias("score"))
    best_label = min_by("label", struct(-F.round("score", 9), "label")).alias(
        "predicted_type_id"
    )
    return scores.groupBy("creature_id").agg(best_label)


def predict_creature_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for each untyped creature, training on the moves and stats of single-typed creatures.

    Untyped creatures form the ``untyped`` split. Single-typed creatures whose id is divisible by 5 are held out as
    the ``test`` split, and their predictions are returned with their ``actual_type_id``.
    """
    fact = read_fact(spark, data_dir)
    label = col("label")
    types = filter_creature_rows(fact).groupBy("creature_id")
    types = types.agg(F.min("type_id").alias("label"), F.max("type_id").alias("last"))
    split = (
        when(label.isNull(), "untyped")
        .when(col("creature_id") % 5 == 0, "test")
        .otherwise("training")
    )
    creatures = types.filter(label.eqNullSafe(col("last"))).select(
        "creature_id", split.alias("split"), label
    )
    creatures = Lookup.of(creatures, ["creature_id"])

    # A constant bias feature makes every label a candidate, even for a creature with no moves or stats.
    bias_features = creatures.table.withColumn("feature", xxhash64(lit("any")))
    features = materialize(
        union_by_name(
            [creatures.join(build_type_features(fact), costly=True), bias_features]
        )
    )
    is_training = col("split") == "training"
    inference_features = features.filter(~is_training).select("creature_id", "feature")
    predictions = classify_types(
        creatures.table.filter(is_training),
        features.filter(is_training),
        inference_features,
    )
    inference_creatures = creatures.table.filter(~is_training).withColumnRenamed(
        "label", "actual_type_id"
    )
    return inference_creatures.join(predictions, "creature_id", "left")


def _mine_move_rules(
    creature_moves: DataFrame, min_cases: int, min_confidence: float
) -> DataFrame:
    """Mine association rules from an antecedent move ``item`` to a consequent ``move_id``, with their ``confidence``."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = col("together") / (col(f"{antecedent}.holders") + RULE_SMOOTHING)
        move_id = col(f"{consequent}.item").alias("move_id")
        return struct(
            f"{antecedent}.item",
            move_id,
            f"{consequent}.holders",
            confidence.alias("confidence"),
        )

    both_directions = inline(
        array(build_rule("rarer", "commoner"), build_rule("commoner", "rarer"))
    )
    return (
        frequent_pairs(creature_moves, min_cases)
        .select(both_directions)
        .filter(col("confidence") >= min_confidence)
    )


def _find_moveset_representatives(creature_moves: DataFrame) -> DataFrame:
    """Map each ``creature_id`` to the smallest ``owner`` id with an identical moveset."""
    digest = fingerprint(sort_array(collect_list("item")).cast("string")).alias(
        "digest"
    )
    moveset_digests = materialize(
        creature_moves.groupBy(col("owner").alias("creature_id")).agg(digest)
    )
    return materialize(
        with_group_totals(moveset_digests, ["digest"], owner=F.min("creature_id")).drop(
            "digest"
        )
    )


def suggest_moves(
    creature_moves: DataFrame, size: int, min_cases: int, min_confidence: float
) -> DataFrame:
    """Return the top ``size`` moves that each creature lacks, given distinct (creature, move) rows.

    A move's score is the summed confidence of the rules that lead to it from the creature's existing moves, with
    ties broken by popularity. A move with no matching rule can only qualify by popularity, so the most popular moves
    are the only extra candidates needed for an exact result. Creatures with identical movesets are scored once.
    """
    creature_moves = materialize_holdings(creature_moves)
    moves = (
        count_item_holders(creature_moves)
        .withColumnRenamed("item", "move_id")
        .withColumn("rarity", -col("holders"))
    )
    representatives, rules, popularity_ranking = together(
        creature_moves.sparkSession,
        lambda: _find_moveset_representatives(creature_moves),
        lambda: Lookup.of(
            _mine_move_rules(creature_moves, min_cases, min_confidence), ["item"]
        ),
        lambda: Lookup.of(
            with_global_row_number(moves, ["rarity", "move_id"], "place"), ["place"]
        ),
    )
    creature_moves = creature_moves.join(
        representatives.filter(col("owner") == col("creature_id")), "owner", "left_semi"
    )
    rank_range = sequence(lit(1), col("count") + size)
    ranks = (
        creature_moves.groupBy("owner")
        .count()
        .select("owner", explode(rank_range).alias("place"))
    )
    known_moves = creature_moves.select(
        "owner", col("item").alias("move_id"), lit(True).alias("own")
    )
    score = F.round(coalesce(F.sum("confidence"), lit(0.0)), 9).alias("score")
    candidates = union_by_name(
        [rules.join(creature_moves), popularity_ranking.join(ranks), known_moves]
    ).groupBy("owner", "move_id")
    candidates = candidates.agg(
        score, F.max("holders").alias("holders"), count("own").alias("own")
    )
    order = [desc("score"), desc("holders"), col("move_id")]
    top_moves = top_n_per_group(
        candidates.filter(col("own") == 0), order, size, within=["owner"]
    )
    return lookup_join(representatives, top_moves, ["owner"]).select(
        "creature_id", "position", "move_id", "score"
    )


def recommend_moves(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    min_cases: int = 3,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Recommend ``size`` moves per creature that are likely missing from the catalog, highest ``score`` first.

    An association rule needs a support count of at least ``min_cases`` and a confidence of at least ``min_confidence``.
    (creature, move) pairs whose ids sum to a multiple of 10 are held out to measure the model's recall.
    """
    is_holdout = (col("creature_id") + col("move_id")) % 10 == 0
    return suggest_moves(
        get_creature_moves(read_fact(spark, data_dir)).filter(~is_holdout),
        size,
        min_cases,
        min_confidence,
    )


def _fit_type_effects(creatures: DataFrame, num_stats: int) -> DataFrame:
    """Estimate the leave-one-out ``effects`` of each typed creature's types on each ``centred`` stat.

    The model has a row for every type and stat, so it is joined as a DataFrame rather than collected.
    """
    type_shares = creatures.withColumn("type_id", explode("type_ids")).withColumn(
        "share", 1 / F.size("type_ids")
    )
    stat_rows = type_shares.select(
        "creature_id", "type_id", "share", posexplode("centred").alias("index", "value")
    )
    weight = when(col("value").isNotNull(), col("share")).otherwise(0)
    weighted_value = weight * coalesce("value", lit(0))
    model = stat_rows.groupBy("type_id", "index").agg(
        F.sum(weighted_value).alias("total"), F.sum(weight).alias("weight")
    )
    effect = (
        col("share")
        * (col("total") - weighted_value)
        / (col("weight") - weight + EFFECT_SMOOTHING)
    )
    effects = array(
        *(F.sum(when(col("index") == index, effect)) for index in range(num_stats))
    )
    joined = lookup_join(stat_rows, model, ["type_id", "index"])
    return joined.groupBy("creature_id").agg(
        effects.cast("array<double>").alias("effects")
    )


def estimate_stats(creatures: DataFrame, num_stats: int) -> DataFrame:
    """Fit regressions on each creature's ``known`` and ``type_ids`` arrays, and add an ``estimate`` array.

    Each stat's residual after removing type effects is regressed on the residuals of the creature's other stats.
    Stats scale with each other, so the fit uses a log-like (asinh) scale. Estimates are clamped to the stat's
    observed range, and are null if the stat has no observed values.
    """
    values = creatures.select(posexplode("known").alias("index", "value")).withColumn(
        "value", asinh("value")
    )
    summary_df = (
        values.dropna()
        .groupBy("index")
        .agg(avg("value"), F.min("value"), F.max("value"))
    )
    summary_by_index = {index: summary for index, *summary in summary_df.collect()}
    summaries = matrix([summary_by_index.get(index) for index in range(num_stats)])

    centred = creatures.withColumn(
        "centred",
        zip_with("known", summaries, lambda x, summary: asinh(x) - summary[0]),
    )
    effects = coalesce("effects", array_repeat(lit(0.0), num_stats))
    features = concat(
        zip_with("centred", effects, lambda x, effect: x - effect),
        effects,
        array(lit(1.0)),
    )
    features_df = centred.join(
        _fit_type_effects(centred, num_stats), "creature_id", "left"
    )
    features_df = materialize(
        features_df.withColumns({"effects": effects, "features": features})
    )
    weights = matrix(
        fit_per_feature_regressions(features_df, num_stats, 2 * num_stats + 1)
    )

    def estimate_stat(summary: Column, index: Column) -> Column:
        value = (
            summary[0]
            + col("effects")[index]
            + predict(col("features"), weights[index])
        )
        return sinh(least(greatest(value, summary[1]), summary[2]))

    return with_column_computed_once(
        features_df, "estimate", transform(summaries, estimate_stat)
    ).select(*creatures.columns, "estimate")


def impute_stat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every missing stat value, so that creatures with incomplete stats can be rated fairly.

    These rows have the kind ``missing``. Values whose creature and stat ids sum to a multiple of 20 are held out,
    and their estimates are returned with the kind ``hidden`` and their ``actual`` value.
    """
    stat_ids = read_stat_ids(spark, data_dir)
    stat_ids_col = lit(stat_ids).cast("array<bigint>")
    values = filter_creature_rows(read_fact(spark, data_dir)).groupBy(
        "creature_id", "type_id", "stat_id"
    )
    values = values.agg(F.max("stat_value").alias("value")).groupBy("creature_id")
    creatures = values.agg(
        stat_array(stat_ids).alias("actual"), collect_set("type_id").alias("type_ids")
    )
    known = zip_with(
        "actual",
        stat_ids_col,
        lambda value, stat_id: when((col("creature_id") + stat_id) % 20 != 0, value),
    )
    creatures = materialize(creatures.withColumn("known", known))

    estimates = estimate_stats(creatures, len(stat_ids)).withColumn(
        "stat_id", stat_ids_col
    )
    estimates = estimates.select(
        "creature_id", inline(arrays_zip("stat_id", "known", "actual", "estimate"))
    )
    kind = when(col("actual").isNull(), "missing").otherwise("hidden")
    return estimates.filter(col("known").isNull()).select(
        "creature_id",
        "stat_id",
        kind.alias("kind"),
        "actual",
        F.round("estimate", 3).alias("estimate"),
    )

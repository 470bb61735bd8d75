"""k-means and ridge regression for low-dimensional vectors.

Spark aggregates over all rows; the driver collects only aggregates whose size depends on the vector length.
"""

import json
import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    avg,
    col,
    count,
    desc,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

MAX_SUM_AGGREGATES = 2_000_000

logger = logging.getLogger(__name__)


def matrix(rows: Sequence[Sequence[float]]) -> Column:
    """Encode a small numeric matrix as one literal; plain ``lit`` would send each number to the JVM separately."""
    return from_json(lit(json.dumps(rows)), "array<array<double>>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def nearest_centre(vector: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the Euclidean ``distance`` to the nearest centre, its ``index`` and the ``centre`` itself."""

    def score_centre(centre: Column, index: Column) -> Column:
        distance = sqrt(
            _array_sum(zip_with(vector, centre, lambda x, y: (x - y) * (x - y)))
        )
        return struct(
            distance.alias("distance"), index.alias("index"), centre.alias("centre")
        )

    return array_min(transform(matrix(centres), score_centre))


def k_means(
    points: DataFrame,
    width: int,
    k: int,
    initial_cluster: Column,
    tolerance: float,
    max_iterations: int = 20,
) -> list[list[float]]:
    """Cluster the ``vector`` column and return ``k`` centres, or fewer if there are fewer distinct points.

    Runs Lloyd's algorithm from the assignments in ``initial_cluster``, which each iteration can only improve.
    MLlib accepts no initial assignments, and its random initialization may converge with two clusters merged.
    While there are fewer than ``k`` clusters, the points farthest from their centres seed new ones. Logs a
    warning if the centres have not converged after ``max_iterations``.
    """
    vector, centres = col("vector"), []
    assignment = struct(lit(0.0).alias("distance"), initial_cluster.alias("index"))
    mean = array(*(avg(vector[index]) for index in range(width))).alias("mean")
    for _ in range(max_iterations):
        clusters = points.select(vector, inline(array(assignment))).groupBy("index")
        clusters = clusters.agg(
            mean,
            count("*").alias("size"),
            F.max(struct("distance", vector)).alias("farthest"),
        )
        clusters = clusters.orderBy(desc("size"), "index").limit(k).collect()
        outliers = sorted(
            (cluster.farthest for cluster in clusters if cluster.farthest.distance > 0),
            reverse=True,
        )
        prev_centres, centres = (
            centres,
            [
                *(cluster.mean for cluster in clusters),
                *(point.vector for point in outliers),
            ][:k],
        )
        converged = all(
            any(math.dist(centre, prev) <= tolerance for prev in prev_centres)
            for centre in centres
        )
        if converged and len(centres) == len(clusters):
            return centres
        assignment = nearest_centre(vector, centres)
    logger.warning("k-means has not settled after %d passes", max_iterations)
    return centres


def fit_per_feature_regressions(
    df: DataFrame, targets: int, width: int, penalty: float = 1.0
) -> list[list[float]]:
    """Fit ridge regression weights to predict each of the first ``targets`` elements of ``features`` from the others.

    Null predictors are treated as 0, and rows with a null target are excluded from that target's regression.
    Tasks accumulate the normal equations, whose size depends on the array ``width`` and not on the row count.
    """
    shape = (targets, width, width)
    if np.prod(shape) > MAX_SUM_AGGREGATES:
        raise ValueError(
            f"{targets} targets with {width} features are too many for the normal equations."
        )

    def accumulate_gram_matrices(batches):
        partial_grams = np.zeros(shape)
        for batch in batches:
            features = (
                batch["features"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
            )
            for target in range(targets):
                training_rows = np.nan_to_num(features[~np.isnan(features[:, target])])
                partial_grams[target] += training_rows.T @ training_rows
        yield pa.record_batch(
            {"cell": np.arange(partial_grams.size), "value": partial_grams.ravel()}
        )

    partial_sums = df.select("features").mapInArrow(
        accumulate_gram_matrices, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram_matrices = np.zeros(shape)
    gram_matrices.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()

    weights = np.zeros((targets, width))
    for target, gram in enumerate(gram_matrices):
        predictor_mask = np.arange(width) != target
        regularized_gram = gram[
            np.ix_(predictor_mask, predictor_mask)
        ] + penalty * np.eye(width - 1)
        weights[target, predictor_mask] = np.linalg.solve(
            regularized_gram, gram[predictor_mask, target]
        )
    return weights.tolist()


def predict(features: Column, weights: Column) -> Column:
    """Return the dot product of ``features`` and ``weights``, treating null elements as 0."""
    return _array_sum(
        array_compact(
            zip_with(features, weights, lambda feature, weight: feature * weight)
        )
    )

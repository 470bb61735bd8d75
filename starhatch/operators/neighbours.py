"""Approximate nearest neighbour search over low-dimensional, integer-valued vectors.

Points are sorted along several Z-order curves, each with its own random rotation and shift, and compared
only within fixed-size blocks (Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in
MapReduce", 2012). Nearby points that one curve separates are likely to share a block on another. The cost
is linear in the number of points, regardless of their distribution.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    flatten,
    floor,
    posexplode,
    sort_array,
    xxhash64,
)

from starhatch.operators.sequences import with_global_row_number

BLOCK_POINTS = 512
NUM_CURVES = 5
SEED = 7


def nearest_neighbours(
    points: DataFrame,
    k: int,
    block_points: int = BLOCK_POINTS,
    curves: int = NUM_CURVES,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``id`` and ``vector``.

    Each result row has a ``position``, a ``neighbour_id`` and the exact ``distance``. ``points`` is read more
    than once, so it should be materialized. The result is exact if all points fit in one block.
    """
    blocks = _assign_curve_blocks(points, block_points, curves)
    schema = "id bigint, distances array<double>, ids array<bigint>"
    candidates = blocks.groupBy("block").applyInArrow(_make_block_knn_search(k), schema)
    sorted_candidates = sort_array(
        array_distinct(flatten(collect_list(arrays_zip("distances", "ids"))))
    )
    top_k = candidates.groupBy("id").agg(F.slice(sorted_candidates, 1, k).alias("best"))
    return top_k.select("id", posexplode("best").alias("index", "near")).select(
        "id",
        (col("index") + 1).alias("position"),
        col("near.ids").alias("neighbour_id"),
        col("near.distances").alias("distance"),
    )


def estimate_recall(
    points: DataFrame, neighbours: DataFrame, k: int, probes: int
) -> float:
    """Estimate the fraction of ``neighbours`` that are in the true top ``k``, including ties.

    Samples at most ``probes`` points by hash, and each task compares them with all points in its partition.
    Returns 1 if the sampled points have no neighbours.
    """
    sample = points.select("id", "vector").orderBy(xxhash64("id")).limit(probes)
    probe_rows = (
        sample.join(neighbours, "id")
        .groupBy("id", "vector")
        .agg(collect_list("distance"))
        .collect()
    )
    if not probe_rows:
        return 1.0

    def count_closer_points(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            closer_counts = []
            for probe_id, probe_vector, neighbour_distances in probe_rows:
                distances = np.linalg.norm(
                    vectors[ids != probe_id] - probe_vector, axis=1
                )
                closer_counts.extend(
                    (distances[:, None] < neighbour_distances).sum(axis=0)
                )
            yield pa.record_batch(
                {"neighbour": np.arange(len(closer_counts)), "closer": closer_counts}
            )

    counts = points.mapInArrow(count_closer_points, "neighbour bigint, closer bigint")
    hits = counts.groupBy("neighbour").agg(
        (F.sum("closer") < k).cast("int").alias("hit")
    )
    return hits.agg(avg("hit")).first()[0]


def _assign_curve_blocks(
    points: DataFrame, block_points: int, curves: int
) -> DataFrame:
    """Assign each point to one ``block`` per curve. Blocks are evenly sized and never span two curves."""
    schema = "id bigint, vector array<double>, curve int, code binary"
    ordered = with_global_row_number(
        points.mapInArrow(_make_z_order_encoder(curves, SEED), schema),
        ["curve", "code", "id"],
    )
    num_points = points.count()
    num_blocks = math.ceil(num_points / block_points)
    curve_fraction = (col("position") - 1) % num_points / num_points
    return ordered.select(
        "id",
        "vector",
        (col("curve") * num_blocks + floor(curve_fraction * num_blocks)).alias("block"),
    )


def _make_z_order_encoder(curves: int, seed: int):
    """Build a ``mapInArrow`` function that computes each point's Z-order code on every curve.

    The code interleaves the bits of the point's rotated and shifted coordinates.
    """

    def encode(batches):
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            dimensions = vectors.shape[1]
            for curve in range(curves):
                rng = np.random.default_rng([seed, curve])
                rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
                transformed = vectors @ rotation + rng.integers(
                    1 << 30, 3 << 30, dimensions
                )
                quantized = np.clip(transformed, 0, (1 << 32) - 1).astype(">u4")
                bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
                    len(batch), dimensions, 32
                )
                codes = np.packbits(
                    bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "vector": batch["vector"],
                        "curve": np.full(len(batch), curve, np.int32),
                        "code": pa.array(map(bytes, codes), pa.binary()),
                    }
                )

    return encode


def _make_block_knn_search(k: int):
    """Build an ``applyInArrow`` function that runs a kNN search within one block using a single matrix product."""

    def search_block(block):
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        vectors = (
            block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        num_neighbours = min(k, len(ids) - 1)
        centred = vectors - np.median(vectors, axis=0)
        # Squared distances, minus a per-row constant that does not affect the ranking.
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        nearest_indices = np.argpartition(distance_scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        distances = np.linalg.norm(vectors[nearest_indices] - vectors[:, None], axis=2)
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * num_neighbours
        return pa.table(
            {
                "id": ids,
                "distances": pa.ListArray.from_arrays(offsets, distances.ravel()),
                "ids": pa.ListArray.from_arrays(offsets, ids[nearest_indices].ravel()),
            }
        )

    return search_block

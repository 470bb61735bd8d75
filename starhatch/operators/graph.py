"""Connected components and PageRank."""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from starhatch.operators.joins import Lookup
from starhatch.scratch import materialize
from starhatch.session import together

EDGES_IN_MEMORY = 2_000_000
CHECKPOINT_INTERVAL = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph, given as bigint pairs, with its connected ``component``.

    Nodes that have only self-loops are omitted. Each label is the id of a node in that component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each step maps every node to its minimum-hash neighbour. The graph shrinks by a constant factor
    per step, for both long chains and hubs. Before each step, every task contracts its local edges into
    star graphs. The partition count is at least the session's default parallelism, with up to ``EDGES_IN_MEMORY``
    edges per partition. A single partition is used only once the graph has shrunk to the initial partition size.
    """
    edges, label_mappings = materialize(edges.toDF("node", "other")), []
    edge_count = edges.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    initial_partition_size = min(edge_count // parallelism, EDGES_IN_MEMORY)
    for step in itertools.count():
        num_tasks = (
            1
            if edge_count <= initial_partition_size
            else max(parallelism, 1 + edge_count // EDGES_IN_MEMORY)
        )
        edges = (
            edges.filter(F.col("node") != F.col("other"))
            .distinct()
            .repartition(num_tasks)
        )
        hashed = edges.withColumns(
            {f"{col}_hash": xxhash64(lit(step), col) for col in edges.columns}
        )
        stars = materialize(
            hashed.mapInArrow(
                _contract_local_components(EDGES_IN_MEMORY), "node bigint, other bigint"
            )
        )
        if not (edge_count := stars.count()):
            return _compose_label_mappings(
                label_mappings, stars.toDF("node", "component")
            )
        target_lookup = Lookup.of(_smallest_neighbours(stars, step), ["node"])
        label_mappings.append(target_lookup.table)
        edges = stars
        # Each pass relabels one endpoint of every edge and swaps the endpoints.
        for _ in edges.columns:
            edges = target_lookup.join(edges).select(
                F.col("other").alias("node"), F.col("target").alias("other")
            )


def _smallest_neighbours(edges: DataFrame, step: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(step), col), F.col(col).alias("id"))
            for col in edges.columns
        )
    )
    endpoints = edges.select(
        explode(array(*edges.columns)).alias("node"), min_endpoint.alias("smaller")
    )
    return endpoints.groupBy("node").agg(F.min("smaller")["id"].alias("target"))


def _compose_label_mappings(moves: list[DataFrame], labels: DataFrame) -> DataFrame:
    """Compose the per-step node-to-target mappings in reverse order, starting with the last (smallest) one."""
    for mapping in reversed(moves):
        joined = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _contract_local_components(chunk_size: int):
    """Return a ``mapInArrow`` function that contracts bounded chunks of edges into star graphs.

    Within each chunk, every node is linked directly to the minimum-hash node in its component.
    """

    def contract_chunk(chunk):
        node, other, node_hash, other_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.concatenate([node, other]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([node_hash, other_hash])[first_indices], kind="stable"
        )
        ids = ids[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        # Nodes are now indexed in hash order. Union-find: link each edge's larger root to the smaller, compress paths.
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        non_root_mask = ids != ids[root]
        return pa.record_batch(
            {"node": ids[non_root_mask], "other": ids[root][non_root_mask]}
        )

    def contract_partition(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition


def item_page_rank(
    owner_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank on the undirected bipartite graph of distinct (owner, item) rows.

    Returns each ``item`` with its ``degree`` and ``score``. Scores are scaled to a mean of 1 over all nodes.
    Item scores depend only on the previous owner scores and vice versa, so each iteration computes only
    the side that the final iteration depends on.
    """
    # Sorting lets partial aggregation do most of each owner's sum before the shuffle, yet still splits skewed owners.
    edges = materialize(owner_items.toDF("owner", "item").orderBy("owner", "item"))
    degree = count("*")

    def compute_contribs(df: DataFrame, side: str, score: Column) -> DataFrame:
        return df.groupBy(side).agg(
            degree.alias("degree"), (score / degree).alias("share")
        )

    def init_side(side: str) -> Lookup:
        return Lookup.of(compute_contribs(edges, side, lit(1.0)), [side])

    sides = dict(
        zip(
            edges.columns,
            together(
                edges.sparkSession, *(partial(init_side, col) for col in edges.columns)
            ),
        )
    )
    source, target = ("owner", "item") if iterations % 2 else ("item", "owner")
    contribs = sides[source].table
    with sides["owner"].repeatedly(edges) as join_on_owner, sides["item"].repeatedly(
        edges
    ) as join_on_item:
        for iteration in range(1, iterations + 1):
            incoming_contribs = (
                join_on_owner(contribs) if source == "owner" else join_on_item(contribs)
            )
            contribs = compute_contribs(
                incoming_contribs, target, 1 - damping + damping * F.sum("share")
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                contribs = materialize(contribs)
            source, target = target, source
    return contribs.select(
        "item", "degree", (F.col("share") * F.col("degree")).alias("score")
    )

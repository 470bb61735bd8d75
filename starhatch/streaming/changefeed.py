"""Consumers of the staging change feed. Each batch reads only new documents and writes only the changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starhatch.functions.basics import sorted_distinct_ids
from starhatch.functions.records import compute_rating, stat_pairs
from starhatch.operators.frames import union_by_name
from starhatch.operators.keyed import with_reject_key, get_latest_records, split_rejects
from starhatch.operators.ranking import align_counts_to_dimension, with_rank_gaps
from starhatch.plans.dimensions import get_latest_names
from starhatch.plans.history import explode_count_deltas
from starhatch.plans.marts import move_mart
from starhatch.schemas import MARTS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.staging import (
    DOCUMENT_ORDER,
    parse_creature_records,
    get_latest_creatures,
    listing_entries,
    filter_valid,
    typed_members,
)
from starhatch.sources.tables import stream_table
from starhatch.streaming.runner import process_available_batches

CREATURE_SCHEMA = (
    "creature_id bigint, name string, species_id bigint, move_ids array<bigint>, type_ids array<bigint>, "
    "document_id bigint, records bigint"
)
_SOURCE_FIELDS = "copied_at timestamp_ntz, document_id bigint"
# Placeholder for creatures with no ids. It matches no listing, so it is counted in the row for unlisted ids.
_NULL_ID_SENTINEL = -1


def stream_merge_creatures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each creature's latest staged record, with its moves and types as sorted, deduplicated arrays.

    A late-arriving older document is counted in ``records`` but does not overwrite newer data. Records with invalid
    keys are quarantined.
    """
    lake = Lake(spark, out_dir)
    creatures = lake.keyed_table("live/creatures", CREATURE_SCHEMA, ["creature_id"])
    lineage_columns = ["document_id", "record_key"]

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        valid, rejected = split_rejects(changes)
        together(
            spark,
            lambda: creatures.upsert(valid, batch_id),
            lambda: lake.quarantine("live_creatures").append(
                rejected.select(*lineage_columns, "reason"), f"batch{batch_id}"
            ),
        )

    documents = stream_table(spark, data_dir, "staged_documents", files_per_batch)
    incoming = typed_members(
        documents, "creature", ["name", "species_id", "move_ids", "type_ids"]
    )
    key = ["creature_id", "_reject"]
    latest = get_latest_records(
        with_reject_key(incoming, lineage_columns),
        key,
        DOCUMENT_ORDER,
        records=count("*"),
    )
    latest = latest.withColumns(
        {name: sorted_distinct_ids(col(name)) for name in ("move_ids", "type_ids")}
    )
    process_available_batches(latest, lake, "creatures", apply_batch, mode="update")
    return creatures.read()


def stream_creature_rating(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each creature's name and rating from its latest staged record, without rebuilding the star schema."""
    lake = Lake(spark, out_dir)
    records = parse_creature_records(
        stream_table(spark, data_dir, "staged_documents", files_per_batch),
        "name",
        "stats",
    )
    rating = compute_rating(stat_pairs(col("stats"))).alias("rating")
    ratings = records.select(
        "creature_id", col("name").alias("creature_name"), rating, *DOCUMENT_ORDER
    )
    table = lake.keyed_table(
        "live/creature_rating", MARTS["creature_rating"].schema, ["creature_id"]
    )
    process_available_batches(
        get_latest_records(ratings, ["creature_id"], DOCUMENT_ORDER),
        lake,
        "creature_rating",
        table.upsert,
        mode="update",
    )
    return table.read()


class NameState:
    """State table mapping each id to its name in the latest staged document that contains it."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.table = lake.keyed_table(
            name, f"id bigint, name string, {_SOURCE_FIELDS}", ["id"], indexed_by=["id"]
        )

    def update(self, entries: DataFrame, batch_id: int) -> None:
        incoming = entries.select("id", "name", *DOCUMENT_ORDER)
        self.table.upsert(
            get_latest_names(
                union_by_name([self.table.before(batch_id, incoming), incoming]), ["id"]
            ),
            batch_id,
        )

    def read(self, dimension: str) -> DataFrame:
        return (
            self.table.read()
            .select("id", "name")
            .toDF(f"{dimension}_id", f"{dimension}_name")
        )


class RecordState:
    """State table with selected columns of each creature's latest staged record, used for change detection."""

    def __init__(self, lake: Lake, name: str, columns: str) -> None:
        key = ["creature_id"]
        self.table = lake.keyed_table(
            name,
            f"creature_id bigint, {columns}, {_SOURCE_FIELDS}",
            key,
            indexed_by=key,
        )

    def update(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the records newer than the stored ones, each with its previous version in ``earlier``."""
        incoming = materialize(incoming)
        staged_at = struct(*DOCUMENT_ORDER)
        existing = self.table.before(batch_id, incoming)
        existing = existing.select(
            "creature_id", struct("*").alias("earlier"), staged_at.alias("as_of")
        )
        updates = incoming.join(existing, "creature_id", "left").filter(
            isnull("as_of") | (staged_at > col("as_of"))
        )
        updates = materialize(updates)
        self.table.upsert(updates, batch_id)
        return updates


class CountState:
    """State table with a ``creature_count`` per key, updated by deltas. The first key column must not be null."""

    def __init__(self, lake: Lake, name: str, key_schema: str) -> None:
        key = StructType.fromDDL(key_schema).names
        self.table = lake.keyed_table(
            name, f"{key_schema}, creature_count bigint", key, indexed_by=key[:1]
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        total = F.sum(coalesce("creature_count", "delta")).alias("creature_count")
        counts = union_by_name([self.table.before(batch_id, deltas), deltas]).groupBy(
            *self.table.key
        )
        self.table.upsert(
            counts.agg(total, F.sum("delta").alias("delta")).filter(col("delta") != 0),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("creature_count") > 0)


class PopularityMartState:
    """State tables for a streaming popularity mart: each creature's type or move ids, and each id's count and name.

    A streaming aggregation cannot retract ids removed from a creature, so each batch diffs its records against the
    stored ones and applies the deltas to the counts.
    """

    def __init__(
        self, lake: Lake, feed: str, rank: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.lake, self.feed, self.rank = lake, feed, rank
        self.holdings = RecordState(lake, f"live/creature_{feed}s", "ids array<bigint>")
        self.counts = CountState(lake, f"live/{feed}_counts", "id bigint")
        self.names = NameState(lake, f"live/{feed}_names")

    def follow(self, documents: DataFrame) -> DataFrame:
        """Process all available batches of staged documents and return the published mart."""
        name = f"live_{self.feed}_popularity"

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            entries = filter_valid(listing_entries(batch_df, [self.feed]))
            together(
                self.lake.spark,
                lambda: self._count(batch_df, batch_id),
                lambda: self.names.update(entries, batch_id),
            )
            self.lake.publish(name, self._mart())

        process_available_batches(documents, self.lake, name, apply_batch)
        return self.lake.mart(name).read()

    def _count(self, documents: DataFrame, batch_id: int) -> None:
        """Update the counts for the ids that newer records add or remove."""
        ids = sorted_distinct_ids(col(f"{self.feed}_ids"))
        ids_or_sentinel = (
            when(size(ids) > 0, ids)
            .otherwise(array(lit(_NULL_ID_SENTINEL)))
            .alias("ids")
        )
        incoming = get_latest_creatures(documents, f"{self.feed}_ids").select(
            "creature_id", ids_or_sentinel, *DOCUMENT_ORDER
        )
        updates = self.holdings.update(incoming, batch_id)
        self.counts.add(
            updates.select(explode_count_deltas(col("earlier.ids"), col("ids"))),
            batch_id,
        )

    def _mart(self) -> DataFrame:
        """Build the ranked mart. Counts are stored by raw id, so they leave the null row once their id is listed."""
        key, name = f"{self.feed}_id", f"{self.feed}_name"
        counts = self.counts.read().withColumnRenamed("id", key)
        return self.rank(
            align_counts_to_dimension(
                counts, self.names.read(self.feed), key, name, "creature_count"
            )
        )


def stream_type_popularity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Republish type popularity after each batch of staged documents, retracting types removed from creatures.

    Returns one row per listed type, plus a null-id row for unlisted types and creatures with no type. Gaps are
    computed as in ``type_popularity``.
    """
    mart = PopularityMartState(
        Lake(spark, out_dir),
        "type",
        lambda counts: with_rank_gaps(counts, "creature_count"),
    )
    return mart.follow(
        stream_table(spark, data_dir, "staged_documents", files_per_batch)
    )


def stream_move_popularity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Republish move popularity after each batch of staged documents, retracting moves removed from creatures.

    Rows and gaps are computed as in ``move_popularity``, with the staged move listings as the dimension.
    """
    mart = PopularityMartState(Lake(spark, out_dir), "move", move_mart)
    return mart.follow(
        stream_table(spark, data_dir, "staged_documents", files_per_batch)
    )

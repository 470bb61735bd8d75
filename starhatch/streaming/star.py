"""Incrementally update the star schema and the type-by-generation mart from staging."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starhatch.functions.basics import sorted_distinct_ids
from starhatch.functions.records import CREATURE_COLUMNS, past_type_pairs
from starhatch.operators.frames import union_by_name
from starhatch.operators.joins import lookup_join
from starhatch.operators.keyed import get_latest_records
from starhatch.plans import marts
from starhatch.plans.dimensions import explode_stats
from starhatch.plans.publishing import StreamingStarSchema, StarSchema
from starhatch.plans.staging import STAGED_ORDER
from starhatch.schemas import BRIDGES, STAR_TABLE_SCHEMAS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.landing import filter_feed_files
from starhatch.sources.staging import (
    DOCUMENT_ORDER,
    parse_creature_records,
    generation_members,
    get_latest_creatures,
    listing_entries,
    filter_valid,
    species_entries,
    extract_species_links,
    typed_members,
)
from starhatch.sources.tables import stream_table
from starhatch.streaming.changefeed import CountState, NameState, RecordState
from starhatch.streaming.ingest import auto_ingest
from starhatch.streaming.runner import process_available_batches

_LINK_TARGET = "link"
_PROFILE_FIELDS = "species_id bigint, type_ids array<bigint>, past_types array<struct<type_id:bigint,generation_id:bigint>>"


def _extract_star_changes(documents: DataFrame) -> DataFrame:
    """Return the latest row per ``target`` (dimension or species link) and ``id``, plus records with invalid keys."""

    def with_target_key(members: DataFrame, feed: str) -> DataFrame:
        return members.withColumnRenamed(f"{feed}_id", "id").withColumn(
            "target", lit(feed)
        )

    generations = generation_members(documents)
    species = filter_valid(species_entries(generations)).withColumn(
        "target", explode(lit(["species", _LINK_TARGET]))
    )
    changes = union_by_name(
        [
            with_target_key(
                typed_members(documents, "creature", CREATURE_COLUMNS), "creature"
            ),
            with_target_key(generations.drop("species_entries"), "generation"),
            species.withColumn(
                "generation_id",
                when(col("target") == _LINK_TARGET, col("generation_id")),
            ),
            explode_stats(parse_creature_records(documents, "stats"))
            .drop("stats")
            .withColumn("target", lit("stat")),
            filter_valid(listing_entries(documents)).withColumnRenamed(
                "feed", "target"
            ),
        ]
    )
    reject_key = when(
        col("reason").isNotNull(),
        struct("file_id", "doc_index", "record_key", "reason"),
    ).alias("bad")
    changes = changes.select(
        "target", "id", "generation_id", reject_key, *CREATURE_COLUMNS, *STAGED_ORDER
    )
    return get_latest_records(
        changes, ["target", "id", "generation_id", "bad"], STAGED_ORDER, smallest="name"
    )


def _count_creatures_per_id(star: StarSchema) -> DataFrame:
    bridges = {name: star.bridges[name] for name in ("species", "stat", "type", "move")}
    bridges["creature"] = bridges["species"]
    bridges["generation"] = lookup_join(
        bridges["species"], star.bridges["generation"], ["species_id"]
    )
    dimensions = (
        df.toDF("id", "name").withColumn("dimension", lit(name))
        for name, df in star.dimensions.items()
    )
    creature_links = (
        df.select(
            lit(name).alias("dimension"), col(f"{name}_id").alias("id"), "creature_id"
        ).dropna()
        for name, df in bridges.items()
    )
    counts = (
        union_by_name(creature_links)
        .distinct()
        .groupBy("dimension", "id")
        .agg(count("*").alias("creatures"))
    )
    return (
        union_by_name(dimensions)
        .join(counts, ["dimension", "id"], "left")
        .fillna({"creatures": 0})
    )


def stream_load_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stage incoming files and upsert the new staging rows into the star schema's dimensions and facts.

    Each id takes its name from the latest document containing it, each creature uses its latest record, and a species
    stays linked to every generation that ever listed it. Malformed files and records with invalid keys are quarantined.
    Returns one row per ``dimension`` and id, with its name and the number of associated ``creatures``.
    """
    lake = Lake(spark, out_dir)
    staging = auto_ingest(
        filter_feed_files(
            stream_table(spark, data_dir, "landing_files", files_per_batch)
        ),
        lake,
    )
    star = StreamingStarSchema(lake)

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)

        def get_valid_changes(target: str, dimension: str) -> DataFrame:
            valid = changes.filter((col("target") == target) & isnull("bad"))
            return valid.withColumns(
                {f"{dimension}_id": col("id"), f"{dimension}_name": col("name")}
            )

        rejected = changes.filter(isnotnull("bad")).select(
            col("target").alias("feed"), "bad.*"
        )
        together(
            spark,
            *(
                partial(table.upsert, get_valid_changes(name, name), batch_id)
                for name, table in star.dimensions.items()
            ),
            lambda: star.facts.upsert(
                get_valid_changes("creature", "creature"), batch_id
            ),
            lambda: star.links.upsert(
                get_valid_changes(_LINK_TARGET, "species"), batch_id
            ),
            lambda: lake.quarantine("live_record_keys").append(
                rejected, f"batch{batch_id}"
            ),
        )

    documents = staging.change_feed().select("feed", "json_data", *STAGED_ORDER)
    process_available_batches(
        _extract_star_changes(documents), lake, "star", apply_batch, mode="update"
    )
    return _count_creatures_per_id(star.read())


class MatrixMartState:
    """State tables for the streaming type-by-generation mart.

    Creatures with the same species, current types and past types map to the same cells, so they are counted as one
    *profile*. Each batch recomputes cells for profiles whose count changed or whose species gained a generation link.
    """

    name = "live_type_generation_matrix"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.creatures = RecordState(
            lake, "live/matrix_creatures", f"profile struct<{_PROFILE_FIELDS}>"
        )
        self.profiles = CountState(lake, "live/matrix_profiles", _PROFILE_FIELDS)
        self.cells = CountState(
            lake, "live/matrix_cells", "type_id bigint, generation_id bigint"
        )
        self.types, self.generations = (
            NameState(lake, f"live/matrix_{name}s") for name in ("type", "generation")
        )
        link_schema = STAR_TABLE_SCHEMAS["bridge_generation"]
        self.links = lake.keyed_table(
            "live/matrix_links",
            link_schema,
            BRIDGES["generation"],
            indexed_by=["species_id"],
        )

    def apply_batch(self, documents: DataFrame, batch_id: int) -> None:
        generations = materialize(generation_members(documents))
        together(
            self.lake.spark,
            lambda: self._count(
                documents, extract_species_links(generations), batch_id
            ),
            lambda: self.types.update(
                filter_valid(listing_entries(documents, ["type"])), batch_id
            ),
            lambda: self.generations.update(
                filter_valid(generations).withColumnRenamed("generation_id", "id"),
                batch_id,
            ),
        )
        names = self.generations.read("generation")
        counts = (
            self.cells.read()
            .join(self.types.read("type"), "type_id")
            .join(names, "generation_id")
        )
        self.lake.publish(
            self.name,
            marts.build_matrix_mart(counts, marts.collect_generation_names(names)),
        )

    def _count(
        self, documents: DataFrame, incoming_links: DataFrame, batch_id: int
    ) -> None:
        type_columns = [
            sorted_distinct_ids(col("type_ids")).alias("type_ids"),
            past_type_pairs(col("past_types")).alias("past_types"),
        ]
        incoming = get_latest_creatures(
            documents, "species_id", "type_ids", "past_types"
        )
        incoming = incoming.select(
            "creature_id",
            struct("species_id", *type_columns).alias("profile"),
            *DOCUMENT_ORDER,
        )
        updates = self.creatures.update(incoming, batch_id)
        increments = updates.select("profile.*", lit(1).alias("delta"))
        decrements = updates.filter(isnotnull("earlier")).select(
            "earlier.profile.*", lit(-1).alias("delta")
        )
        deltas = increments.unionByName(decrements)

        existing_links = materialize(
            self.links.before(batch_id, union_by_name([deltas, incoming_links]))
        )
        new_links = materialize(
            incoming_links.join(existing_links, incoming_links.columns, "left_anti")
        )
        relinked_profiles = self.profiles.table.before(
            batch_id, new_links
        ).withColumnRenamed("creature_count", "delta")
        cell_deltas = self._dated(
            deltas.unionByName(relinked_profiles), existing_links.unionByName(new_links)
        )
        retractions = self._dated(
            relinked_profiles.withColumn("delta", -col("delta")), existing_links
        )
        together(
            self.lake.spark,
            lambda: self.cells.add(cell_deltas.unionByName(retractions), batch_id),
            lambda: self.profiles.add(deltas.filter(isnotnull("species_id")), batch_id),
            lambda: self.links.upsert(new_links, batch_id),
        )

    @staticmethod
    def _dated(profiles: DataFrame, links: DataFrame) -> DataFrame:
        """Expand each profile's ``delta`` to one row per (type, generation) cell it contributes to."""
        profiles = profiles.groupBy(*profiles.drop("delta").columns).agg(
            F.sum("delta").alias("delta")
        )
        joined = lookup_join(
            profiles.withColumn("creature_id", struct("*")),
            links,
            ["species_id"],
            "left",
            costly=True,
        )
        joined = joined.withColumn("type_id", explode_outer("type_ids"))
        history = joined.select(
            "*", inline_outer("past_types").alias(*BRIDGES["past_type"][1:])
        )
        return (
            marts.assign_type_generations(history)
            .select("type_id", "generation_id", "creature_id.delta")
            .dropna()
        )


def stream_type_generation_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Republish the type-by-generation mart after each batch of staged documents, retracting stale counts.

    Types are assigned to generations as in ``dated_creature_types``, using each creature's latest record and all
    generations that ever listed its species. Columns of the wide mart are added or renamed as generations are added
    or renamed. Returns the mart unpivoted, with one row per cell.
    """
    lake = Lake(spark, out_dir)
    matrix = MatrixMartState(lake)
    documents = stream_table(
        spark, data_dir, "staged_documents", files_per_batch
    ).filter(col("feed") != "move")
    process_available_batches(documents, lake, matrix.name, matrix.apply_batch)
    return marts.matrix_cells(lake.published(matrix.name))

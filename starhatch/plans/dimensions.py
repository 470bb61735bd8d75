"""Load the six dimensions from staging. Each load overwrites its table, so reruns never create duplicate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    when,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.keyed import get_latest_records, get_latest_and_rejects
from starhatch.schemas import NAME_FEEDS, RECORD_FEEDS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.staging import (
    DOCUMENT_ORDER,
    parse_creature_records,
    generation_members,
    listing_entries,
    filter_valid,
    species_entries,
    typed_members,
)
from starhatch.sources.star import read_dimension_rows
from starhatch.sources.tables import read_table

MERGED_DIMENSIONS = ("creature", "species", "generation", "type", "move")


def store_dimension(
    lake: Lake, dimension: str, ids_and_names: DataFrame, tag: str = ""
) -> DataFrame:
    """Overwrite a dimension table with a two-column DataFrame of id and name."""
    dimension_df = ids_and_names.toDF(f"{dimension}_id", f"{dimension}_name")
    return lake.star_table(f"dim_{dimension}").replace(dimension_df, tag)


def write_dimensions(lake: Lake, df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Overwrite several dimension tables from one DataFrame of ``dimension``, ``id`` and ``name``, and return it."""
    df = materialize(df)

    def write_dimension(dimension: str) -> None:
        store_dimension(
            lake,
            dimension,
            df.filter(col("dimension") == dimension).select("id", "name"),
        )

    together(
        lake.spark, *(partial(write_dimension, dimension) for dimension in dimensions)
    )
    return df


def get_latest_names(
    entries: DataFrame, keys: Sequence[str], order_by: Sequence[str] = DOCUMENT_ORDER
) -> DataFrame:
    """Return the latest document for each key, with the key's minimum non-null ``name`` in that document."""
    return get_latest_records(
        entries.select(*keys, *order_by, "name"), keys, order_by, smallest="name"
    )


def explode_stats(records: DataFrame) -> DataFrame:
    """Explode ``stats`` into one row per entry with a non-null ``id``. ``name`` becomes the stat's name."""
    return (
        records.drop("name").select("*", inline("stats")).filter(col("id").isNotNull())
    )


def _load_keyed_dimension(
    documents: DataFrame, lake: Lake, feed: str, **aggregations: Column
) -> DataFrame:
    key = f"{feed}_id"
    lineage_columns = ["document_id", "record_key"]
    names, rejects = get_latest_and_rejects(
        typed_members(documents, feed, ["name"]),
        [key],
        DOCUMENT_ORDER,
        lineage_columns,
        **aggregations,
    )
    together(
        lake.spark,
        lambda: store_dimension(lake, feed, names.select(key, "name")),
        lambda: lake.quarantine(f"dim_{feed}").replace(
            rejects.select(*lineage_columns, "name", "reason")
        ),
    )
    return names.select(
        key, col("name").alias(f"{feed}_name"), "document_id", *aggregations
    )


def load_generation_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the generation dimension, taking each name from the generation's latest document, even if it is null.

    The JSON member key is the id. Members with non-integer keys are quarantined.
    """
    return _load_keyed_dimension(
        read_table(spark, data_dir, "staged_documents"),
        Lake(spark, out_dir),
        "generation",
    )


def load_creature_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the creature dimension from each creature's latest record, counting its staged versions in ``records``.

    The JSON member key is the id. Members with non-integer keys are quarantined.
    """
    documents = read_table(spark, data_dir, "staged_documents")
    return _load_keyed_dimension(
        documents, Lake(spark, out_dir), "creature", records=count("*")
    )


def load_species_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the species dimension from the arrays nested in generation records, deduplicated by id.

    Each species takes its minimum name from the latest document that lists it. Entries with invalid ids are
    quarantined.
    """
    lake = Lake(spark, out_dir)
    entries = species_entries(
        generation_members(read_table(spark, data_dir, "staged_documents"))
    )
    lineage_columns = ["document_id", "generation_id", "entry_pos"]
    names, rejects = get_latest_and_rejects(
        entries, ["id"], DOCUMENT_ORDER, lineage_columns, smallest="name"
    )
    together(
        spark,
        lambda: store_dimension(lake, "species", names.select("id", "name")),
        lambda: lake.quarantine("dim_species").replace(rejects.drop("id")),
    )
    return names.select(
        col("id").alias("species_id"), col("name").alias("species_name"), "document_id"
    )


def load_listing_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the type and move dimensions from listing documents, retaining ids that later documents omit.

    Each id takes its minimum name from the latest document that lists it. Entries with invalid ids are quarantined.
    """
    lake = Lake(spark, out_dir)
    entries = listing_entries(read_table(spark, data_dir, "staged_documents"))
    lineage_columns = ["document_id", "entry_pos"]
    names, rejects = get_latest_and_rejects(
        entries, ["feed", "id"], DOCUMENT_ORDER, lineage_columns, smallest="name"
    )

    def write_dimension(feed: str) -> None:
        store_dimension(
            lake, feed, names.filter(col("feed") == feed).select("id", "name")
        )

    together(
        spark,
        *(partial(write_dimension, feed) for feed in NAME_FEEDS),
        lambda: lake.quarantine("listing_entries").replace(rejects.drop("id")),
    )
    return names.select("feed", "id", "name", "document_id")


def load_stat_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stat dimension from all creature record versions, and return the creature count per name variant.

    The stored dimension has one row per id, with its minimum name.
    """
    lake = Lake(spark, out_dir)
    entries = explode_stats(
        parse_creature_records(read_table(spark, data_dir, "staged_documents"), "stats")
    )
    name_variants = entries.groupBy(
        col("id").alias("stat_id"), col("name").alias("stat_name")
    )
    name_variants = name_variants.agg(count_distinct("creature_id").alias("creatures"))
    name_variants = lake.table("storage/stat_spellings").replace(name_variants)
    store_dimension(
        lake, "stat", name_variants.groupBy("stat_id").agg(F.min("stat_name"))
    )
    return name_variants


def _get_latest_staged_names(documents: DataFrame) -> DataFrame:
    """Return the latest staged ``name`` for each ``dimension`` and ``id``."""
    record_dfs = [
        filter_valid(typed_members(documents, feed, ["name"])).select(
            lit(feed).alias("dimension"),
            col(f"{feed}_id").alias("id"),
            "name",
            *DOCUMENT_ORDER,
        )
        for feed in RECORD_FEEDS
    ]
    species_df = filter_valid(
        species_entries(generation_members(documents))
    ).withColumn("dimension", lit("species"))
    listings_df = filter_valid(listing_entries(documents)).withColumnRenamed(
        "feed", "dimension"
    )
    return get_latest_names(
        union_by_name([*record_dfs, species_df, listings_df]), ["dimension", "id"]
    )


def merge_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged names into the existing dimensions, avoiding the duplicate keys a plain insert would create.

    Ids are never deleted, and nulls never overwrite existing names. The merged tables are written to the lake without
    modifying the inputs. Returns every id with its name and whether it was inserted, updated or unchanged.
    """
    existing_df = read_dimension_rows(spark, data_dir, MERGED_DIMENSIONS).filter(
        col("id").isNotNull()
    )
    existing_df = existing_df.withColumnRenamed("name", "old_name").withColumn(
        "existed", lit(True)
    )
    combined_df = union_by_name(
        [
            existing_df,
            _get_latest_staged_names(read_table(spark, data_dir, "staged_documents")),
        ]
    )
    old_name = F.min("old_name")
    name = coalesce(F.min("name"), old_name)
    action = when(count("existed") == 0, "inserted").when(
        name.eqNullSafe(old_name), "unchanged"
    )
    merged_df = combined_df.groupBy("dimension", "id").agg(
        name.alias("name"), action.otherwise("updated").alias("action")
    )
    return write_dimensions(Lake(spark, out_dir), merged_df, MERGED_DIMENSIONS)

"""Load the facts as either a wide fact table or bridge tables.

The wide fact table has one row per combination of a creature's generations, moves, types, past types and stats.
The bridges store the same data in one narrow table per relationship, so they grow additively rather than
multiplicatively. Both are exploded from one row per creature; only the generations require a join.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    inline_outer,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starhatch.functions.basics import sorted_distinct_ids
from starhatch.functions.records import past_type_pairs, stat_pairs
from starhatch.operators.copies import KeyFilter
from starhatch.operators.frames import union_by_name
from starhatch.operators.joins import Lookup
from starhatch.operators.keyed import get_latest_and_rejects
from starhatch.plans.audits import audit_staged_casts
from starhatch.schemas import BRIDGES, FACT_COLUMNS
from starhatch.scratch import materialize
from starhatch.session import scoped_settings, together
from starhatch.sinks.lake import Lake
from starhatch.sources.staging import (
    DOCUMENT_ORDER,
    generation_members,
    get_latest_creatures,
    rejected,
    extract_species_links,
    typed_members,
)
from starhatch.sources.star import profiles, read_fact
from starhatch.sources.tables import read_table

FACT_SOURCE_COLUMNS = ("species_id", "move_ids", "type_ids", "stats", "past_types")

# The merged fact table is bucketed by ranges of consecutive ids, so recent creatures fall into few buckets.
IDS_PER_RANGE = 1024
FACT_BUCKETS = 4096

# A fact row takes under a byte in Parquet but about 100 bytes in memory, so merge tasks are sized by row count.
ROWS_PER_TASK = 1_000_000
MIN_SPLIT_SIZE = "64k"


def _bridge_member_columns() -> dict[str, Column]:
    """Map each array-based bridge to an expression for its distinct members in a typed creature record."""
    return {
        "past_type": past_type_pairs(col("past_types")),
        "type": arrays_zip(sorted_distinct_ids(col("type_ids"))),
        "move": arrays_zip(sorted_distinct_ids(col("move_ids"))),
        "stat": stat_pairs(col("stats")),
    }


def build_list_bridge(creatures: DataFrame, bridge: str) -> DataFrame:
    """Build the move, type, past_type or stat bridge from typed creature records."""
    return creatures.select(
        "creature_id", inline(_bridge_member_columns()[bridge])
    ).toDF(*BRIDGES[bridge])


def bridges(creatures: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """Build the six bridges from typed creature records and (species, generation) links."""
    direct_sources = {"species": creatures, "generation": links}
    return {
        bridge: (
            direct_sources[bridge].select(*columns)
            if bridge in direct_sources
            else build_list_bridge(creatures, bridge)
        )
        for bridge, columns in BRIDGES.items()
    }


def store_bridge(lake: Lake, bridge: str, rows: DataFrame, tag: str = "") -> DataFrame:
    return lake.star_table(f"bridge_{bridge}").replace(rows, tag)


def union_bridges(bridge_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the six bridges, given in ``BRIDGES`` order, as ``bridge``, ``owner_id``, ``member_id`` and ``detail``."""
    output_columns = ("owner_id", "member_id", "detail")
    return union_by_name(
        df.toDF(*output_columns[: len(df.columns)]).select(
            lit(bridge).alias("bridge"), "*"
        )
        for bridge, df in zip(BRIDGES, bridge_dfs)
    )


def build_creature_facts(
    creatures: DataFrame, links: Lookup, min_partitions: int = 1
) -> DataFrame:
    """Build wide fact rows from materialized, typed creature records. Missing attributes are null; no creature is lost.

    Each record explodes over a hundredfold, so the records are first repartitioned evenly to avoid skew by species.
    """
    member_columns = _bridge_member_columns()
    num_partitions = max(
        creatures.sparkSession.sparkContext.defaultParallelism,
        len(creatures.inputFiles()),
        min_partitions,
    )
    df = (
        links.join(creatures, "left")
        .repartition(num_partitions, "creature_id", "generation_id")
        .withColumns(member_columns)
    )
    for bridge in member_columns:
        df = df.select("*", inline_outer(bridge).alias(*BRIDGES[bridge][1:]))
    return df.select(*FACT_COLUMNS)


def find_unmatched_links(creatures: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose species has no matching creature."""
    return links.join(
        creatures.select("species_id").distinct(), "species_id", "left_anti"
    )


def build_quarantine_rows(
    lineage_columns: Sequence[str], **members_by_feed: DataFrame
) -> DataFrame:
    """Union the rejected members of several feeds into one quarantine DataFrame."""
    return union_by_name(
        rejected(df).select(
            lit(feed).alias("feed"), *lineage_columns, "record_key", "reason"
        )
        for feed, df in members_by_feed.items()
    )


def _read_star_sources(
    spark: SparkSession, data_dir: str, lake: Lake, strict: bool
) -> tuple[DataFrame, ...]:
    """Return the latest creature records, the species links and the members with invalid keys, parsing each once."""
    if strict:
        audit_staged_casts(spark, data_dir, lake.root, strict=True)
    documents = read_table(spark, data_dir, "staged_documents")
    members = typed_members(documents, "creature", FACT_SOURCE_COLUMNS)
    (creatures, creature_rejects), generations = together(
        spark,
        lambda: get_latest_and_rejects(
            members, ["creature_id"], DOCUMENT_ORDER, ["document_id", "record_key"]
        ),
        lambda: materialize(generation_members(documents)),
    )
    rejects = build_quarantine_rows(
        ["document_id"], creature=creature_rejects, generation=generations
    )
    return creatures, extract_species_links(generations), rejects


def load_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the nine-column wide fact table from each creature's latest staged record, overwriting the previous table.

    Missing attributes are null, and a species without creatures yields a row with only its generation. Members with
    invalid keys are quarantined. Invalid ids and values load as null, or fail the load if ``strict`` is set.
    """
    lake = Lake(spark, out_dir)
    creatures, links, rejects = _read_star_sources(spark, data_dir, lake, strict)
    links = Lookup.of(links, ["species_id"])
    fact_df = union_by_name(
        [
            build_creature_facts(creatures, links),
            find_unmatched_links(creatures, links.table).select("generation_id"),
        ]
    )
    stored_df, _ = together(
        spark,
        lambda: lake.star_table("fact_table").replace(fact_df),
        lambda: lake.quarantine("record_keys").replace(rejects),
    )
    return stored_df


def load_star_bridges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the star schema's six bridge tables, which together hold all the data in the wide fact table.

    Returns their union as ``bridge``, ``owner_id``, ``member_id`` and ``detail``. The owner is a creature, or a
    species in the generation bridge; the detail is a past type's last generation or a stat's value. Invalid keys and
    values are handled as in ``load_fact_table``.
    """
    lake = Lake(spark, out_dir)
    creatures, links, rejects = _read_star_sources(spark, data_dir, lake, strict)
    _, *stored_dfs = together(
        spark,
        lambda: lake.quarantine("record_keys").replace(rejects),
        *(
            partial(store_bridge, lake, bridge, df)
            for bridge, df in bridges(creatures, links).items()
        ),
    )
    return union_bridges(stored_dfs)


def _fact_bucket() -> Column:
    return pmod(
        expr(f"coalesce(creature_id div {IDS_PER_RANGE}, -1)"), lit(FACT_BUCKETS)
    )


def _exclude_creatures(fact_df: DataFrame, creatures: DataFrame) -> DataFrame:
    """Anti-join the fact rows against ``creatures``, with minimal shuffle even if there are too many ids to broadcast.

    One key filter keeps the definite non-matches. A second, built from its false positives, drops the definite matches.
    """
    ids = Lookup.of(creatures.select("creature_id"), ["creature_id"])
    if ids.is_small:
        return ids.join(fact_df, "left_anti")
    candidates_df, unmatched_df = KeyFilter.of(ids.table, ids.on).split(fact_df)
    # Materialize the distinct ids, or Catalyst pushes the join below the aggregate, where it sorts every row.
    false_positives = materialize(candidates_df.select("creature_id").distinct()).join(
        ids.table, "creature_id", "left_anti"
    )
    ambiguous_df, _ = KeyFilter.of(false_positives, ids.on).split(candidates_df)
    return unmatched_df.unionByName(ids.join(ambiguous_df, "left_anti", costly=True))


def _find_changed_creatures(
    creatures: DataFrame, links: Lookup, fact_df: DataFrame
) -> DataFrame:
    """Return the records whose rebuilt fact rows differ from the stored ones, by comparing sums of row hashes."""
    row_hash = xxhash64(*FACT_COLUMNS, *map(isnull, FACT_COLUMNS)).cast("decimal(38,0)")
    stored_df, _ = KeyFilter.of(creatures, ["creature_id"]).split(fact_df)
    rebuilt_df = build_creature_facts(creatures, links)
    hashes = union_by_name(
        [
            rebuilt_df.withColumn("hash", row_hash),
            stored_df.withColumn("hash", -row_hash),
        ]
    )
    changed_ids = (
        hashes.groupBy("creature_id")
        .agg(F.sum("hash").alias("hash"))
        .filter(col("hash") != 0)
    )
    return materialize(creatures.join(changed_ids, "creature_id", "left_semi"))


def _write_merged(
    write: Callable[[DataFrame], object],
    existing_df: DataFrame,
    records: DataFrame,
    links: Lookup,
) -> None:
    """Write the fact rows built from ``records`` and the existing rows of all other creatures, with their ``bucket``.

    The read, explode and write stages each use enough tasks to stay near ``ROWS_PER_TASK``. A write task sorts its
    rows and opens one file per bucket, so it is assigned a range of buckets, or part of a skewed one.
    """
    spark = existing_df.sparkSession
    max_rows = existing_df.count() + build_creature_facts(records, links).count()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 1 + max_rows // ROWS_PER_TASK
    )
    merged_df = _exclude_creatures(existing_df, records).unionByName(
        build_creature_facts(records, links, num_partitions)
    )
    merged_df = merged_df.withColumn("bucket", _fact_bucket())
    split_conf = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.files.openCostInBytes": MIN_SPLIT_SIZE,
    }
    with scoped_settings(spark, split_conf):
        write(
            merged_df.repartitionByRange(
                num_partitions, "bucket", *FACT_COLUMNS, spark_partition_id()
            )
        )


def merge_staged_creatures(
    lake: Lake, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the upsert for ``merge_fact_table``. Returns the fact table before and after, and the staged records."""
    table = replace(lake.star_table("fact_table"), split_by="bucket")
    fact_df = table.read() if table.writes() else read_fact(lake.spark, data_dir)
    documents = read_table(lake.spark, data_dir, "staged_documents")
    existing_links = fact_df.select("species_id", "generation_id").dropna()
    all_links = (
        extract_species_links(generation_members(documents))
        .unionByName(existing_links)
        .distinct()
    )
    creatures, links = together(
        lake.spark,
        lambda: materialize(get_latest_creatures(documents, *FACT_SOURCE_COLUMNS)),
        lambda: Lookup.of(all_links, ["species_id"]),
    )
    if not (bucket_paths := table.current_splits()):
        _write_merged(table.replace, fact_df, creatures, links)
        return fact_df, table.read(), creatures
    changed_df = _find_changed_creatures(creatures, links, fact_df)
    if (
        affected_buckets := changed_df.select(_fact_bucket().cast("string"))
        .distinct()
        .collect()
    ):
        existing_df = table.load(
            [
                path
                for (bucket,) in affected_buckets
                for path in bucket_paths.get(bucket, [])
            ]
        )
        _write_merged(table.swap, existing_df, changed_df, links)
    return fact_df, table.read(), creatures


def merge_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into the wide fact table, rebuilding the rows of staged creatures and leaving all others unchanged.

    Species-to-generation links come from both staging and the existing fact table. The first merge copies the input
    fact table into the lake, bucketed by creature, without modifying the input. Later merges rewrite only the buckets
    that contain changed rows. Returns one row per creature with its action (inserted, replaced or kept), its row
    counts before and after, and its rating after the merge.
    """
    fact_df, merged_df, creatures = merge_staged_creatures(
        Lake(spark, out_dir), data_dir
    )
    summary_dfs = [
        fact_df.groupBy("creature_id").agg(count("*").alias("old_rows")),
        merged_df.groupBy("creature_id", "stat_id", "stat_value").agg(
            count("*").alias("new_rows")
        ),
        creatures.select("creature_id", lit(True).alias("staged")),
    ]
    action = (
        when(count("staged") == 0, "kept")
        .when(count("old_rows") == 0, "inserted")
        .otherwise("replaced")
    )
    return (
        union_by_name(summary_dfs)
        .groupBy("creature_id")
        .agg(
            action.alias("action"),
            coalesce(F.sum("old_rows"), lit(0)).alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.sum("stat_value").alias("rating"),
        )
    )


def species_generation_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged creatures to generations on species, flagging unmatched rows on either side.

    ``status`` is ``matched``, ``no_species``, ``no_generation``, or ``no_creature`` for a listed species with no
    creatures. The full outer join is written as a left join plus an anti join, because only those can split a skewed
    species key.
    """
    documents = read_table(spark, data_dir, "staged_documents")
    creatures, links = together(
        spark,
        lambda: materialize(
            get_latest_creatures(documents, "species_id").select(
                "creature_id", "species_id"
            )
        ),
        lambda: Lookup.of(
            extract_species_links(generation_members(documents)), ["species_id"]
        ),
    )
    status = (
        when(col("creature_id").isNull(), "no_creature")
        .when(col("species_id").isNull(), "no_species")
        .when(col("generation_id").isNull(), "no_generation")
        .otherwise("matched")
    )
    spine_df = union_by_name(
        [links.join(creatures, "left"), find_unmatched_links(creatures, links.table)]
    )
    return spine_df.select(
        "creature_id", "species_id", "generation_id", status.alias("status")
    )


def nest_fact_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the wide fact table into one nested record per creature, for lookups and comparisons.

    Each attribute becomes a sorted array of its distinct values, which is empty if the creature has none.
    """
    id_columns = ("species_ids", "generation_ids", "move_ids", "type_ids")
    nested_df = profiles(
        read_fact(spark, data_dir), *id_columns, "past_types", "stats"
    ).select(
        "creature_id",
        *id_columns,
        F.filter(
            "past_types", lambda past_type: past_type["type_id"].isNotNull()
        ).alias("past_types"),
        F.filter("stats", lambda stat: stat["stat_id"].isNotNull()).alias("stats"),
    )
    return Lake(spark, out_dir).table("storage/nested_creatures").replace(nested_df)

"""Jobs that track catalog changes between staged versions, between staging and the warehouse, and between crawls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    map_zip_with,
    row_number,
    sequence,
    size,
    some,
    sort_array,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

from starhatch.functions.basics import bind_once, sorted_distinct_ids
from starhatch.functions.records import compute_rating, stat_pairs
from starhatch.functions.urls import get_int_query_param, url_id
from starhatch.operators.frames import union_by_name
from starhatch.operators.joins import Lookup
from starhatch.operators.keyed import get_latest_records
from starhatch.operators.sequences import (
    Ordered,
    first_after,
    last_before,
    sum_after,
    sum_so_far,
)
from starhatch.scratch import materialize
from starhatch.sinks.lake import Lake
from starhatch.sources.api import LISTING_ORDER, parse_valid_listings
from starhatch.sources.staging import (
    DOCUMENT_ORDER,
    parse_creature_records,
    get_latest_creatures,
)
from starhatch.sources.star import get_distinct_attributes, read_fact
from starhatch.sources.tables import read_table


def creature_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each creature's latest staged record with the warehouse to preview what a merge would change.

    Returns the added and removed moves and types, and the old and new ratings. ``change`` is new, changed or same.
    Creatures that exist only in the warehouse are excluded.
    """
    staged = get_latest_creatures(
        read_table(spark, data_dir, "staged_documents"), "move_ids", "type_ids", "stats"
    )
    id_sets = [
        sorted_distinct_ids(col(name)).alias(name) for name in ("move_ids", "type_ids")
    ]
    new_rating = compute_rating(stat_pairs(col("stats"))).alias("new_rating")
    staged = Lookup.of(
        staged.select("creature_id", *id_sets, new_rating), ["creature_id"]
    )
    fact = staged.prefilter(read_fact(spark, data_dir))

    def diff_ids(attribute: str) -> DataFrame:
        """Return the added and removed ids, without collecting any creature's full set from the fact table."""
        key, net_change = f"{attribute}_id", F.sum("side")
        new = staged.table.select(
            "creature_id", explode(f"{attribute}_ids").alias(key), lit(1).alias("side")
        )
        old = (
            get_distinct_attributes(fact, key)
            .dropna()
            .join(staged.table, "creature_id", "left_semi")
        )
        ids = union_by_name([new, old.withColumn("side", lit(-1))]).groupBy(
            "creature_id", key
        )
        added = when(net_change > 0, col(key))
        removed = when(net_change < 0, col(key))
        ids = ids.agg(
            added.alias(f"{attribute}s_added"), removed.alias(f"{attribute}s_removed")
        )
        return ids.dropna(how="all", subset=ids.columns[2:])

    stats = get_distinct_attributes(fact, "stat_id", "stat_value").withColumn(
        "is_stored", lit(True)
    )
    combined = union_by_name(
        [
            staged.table.withColumn("is_staged", lit(True)),
            stats,
            diff_ids("move"),
            diff_ids("type"),
        ]
    )
    diff_columns = ["moves_added", "moves_removed", "types_added", "types_removed"]
    old_rating = F.sum(when(isnotnull("stat_id"), col("stat_value")))
    new_rating = F.max("new_rating")
    is_unchanged = (count(coalesce(*diff_columns)) == 0) & old_rating.eqNullSafe(
        new_rating
    )
    creatures = combined.groupBy("creature_id").agg(
        when(count("is_stored") == 0, "new")
        .when(is_unchanged, "same")
        .otherwise("changed")
        .alias("change"),
        *(sort_array(collect_list(name)).alias(name) for name in diff_columns),
        old_rating.alias("old_rating"),
        new_rating.alias("new_rating"),
        some("is_staged").alias("is_staged"),
    )
    return creatures.filter("is_staged").drop("is_staged")


def creature_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history table, with one row per version of a creature's name, species, types and moves.

    Staged records that change none of these extend the current version, and ``records`` counts them. Reverting to
    an earlier state starts a new version. ``valid_to`` is the next version's ``valid_from``, or null for the latest.
    """
    scalar_columns = ("name", "species_id")
    array_columns = ("type_ids", "move_ids")
    records = parse_creature_records(
        read_table(spark, data_dir, "staged_documents"), *scalar_columns, *array_columns
    )
    state = struct(
        *scalar_columns,
        *(sorted_distinct_ids(col(name)).alias(name) for name in array_columns),
    )
    states = materialize(
        records.select("creature_id", *DOCUMENT_ORDER, state.alias("state"))
    )

    is_new_version = ~col("state").eqNullSafe(col("earlier_state"))
    timeline = (
        Ordered.by_range(states, ["creature_id"], DOCUMENT_ORDER)
        .scan(earlier_state=last_before(col("state")), records_after=sum_after(lit(1)))
        .scan(
            following=first_after(
                when(is_new_version, struct("copied_at", "records_after"))
            ),
            version_no=sum_so_far(is_new_version.cast("int")),
        )
    )
    versions = timeline.rows.filter(is_new_version).select(
        "creature_id",
        "version_no",
        "state.name",
        "state.species_id",
        "state.type_ids",
        size("state.move_ids").cast("bigint").alias("move_count"),
        (col("records_after") - coalesce("following.records_after", lit(-1))).alias(
            "records"
        ),
        col("copied_at").alias("valid_from"),
        col("following.copied_at").alias("valid_to"),
    )
    return Lake(spark, out_dir).table("storage/creature_history").replace(versions)


def explode_count_deltas(old_ids: Column, new_ids: Column) -> Column:
    """Explode the difference between two id sets into (id, delta) rows: +1 if added, -1 if removed."""
    old_ids = coalesce(old_ids, array())

    def build_deltas(ids: Column, delta: int) -> Column:
        return transform(
            ids, lambda item_id: struct(item_id.alias("id"), lit(delta).alias("delta"))
        )

    return inline(
        concat(
            build_deltas(array_except(new_ids, old_ids), 1),
            build_deltas(array_except(old_ids, new_ids), -1),
        )
    )


def weekly_type_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged records to count the creatures per type at the end of each week that had a load.

    Weeks start on Monday, and each creature is counted using its latest record as of the week's end. ``change`` is
    relative to the previous reported week. Only deltas are summed, so the cost does not scale with creatures times
    weeks, and every window partition has at most one row per calendar week.
    """
    documents = read_table(spark, data_dir, "staged_documents").filter(
        col("feed") == "creature"
    )
    documents = documents.withColumn("week_start", trunc(to_date("copied_at"), "week"))
    week_window = Window.orderBy("week_start")
    weeks = documents.select("week_start").distinct()
    weeks = weeks.withColumns(
        {
            "week": row_number().over(week_window),
            "weeks": count("*").over(Window.partitionBy()),
        }
    )
    # Small enough to broadcast: at most 53 rows per year.
    weeks = broadcast(weeks)

    states = get_latest_records(
        parse_creature_records(documents, "type_ids"),
        ["creature_id", "week_start"],
        DOCUMENT_ORDER,
    )
    states = states.withColumn(
        "earlier", lag("type_ids").over(week_window.partitionBy("creature_id"))
    )
    changes = explode_count_deltas(col("earlier"), col("type_ids")).alias(
        "type_id", "delta"
    )
    deltas = states.select("week_start", changes).dropna()
    deltas = (
        deltas.groupBy("type_id", "week_start")
        .agg(F.sum("delta").alias("delta"))
        .join(weeks, "week_start")
    )

    type_window = week_window.partitionBy("type_id")
    intervals = deltas.select(
        "type_id",
        "delta",
        F.sum("delta").over(type_window).alias("creature_count"),
        col("week").alias("since"),
        coalesce(lead("week").over(type_window) - 1, "weeks").alias("until"),
    )
    weekly_counts = intervals.filter(col("creature_count") > 0).withColumn(
        "week", explode(sequence("since", "until"))
    )
    change = when(col("week") > col("since"), 0).when(col("week") > 1, col("delta"))
    return weekly_counts.join(weeks, "week").select(
        "week_start", "type_id", "creature_count", change.alias("change")
    )


def _names_by_id(results: Column) -> Column:
    """Map each URL id in a listing's entries to a struct containing its smallest non-null name."""

    def build_sortable_entry(entry: Column) -> Column:
        name = entry["name"]
        return struct(
            url_id(entry["url"]).alias("id"),
            struct(name.isNull(), name.alias("name")).alias("named"),
        )

    def deduplicate_by_id(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["id"].eqNullSafe(get(entries, index - 1)["id"]),
        )

    # Null ids sort first and match the null returned for index -1, so entries without an id are dropped too.
    return map_from_entries(
        bind_once(
            sort_array(transform(results, build_sortable_entry)), deduplicate_by_id
        )
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries that the source added, removed or renamed between consecutive crawls of a section.

    A crawl is a run's latest valid listing of one feed and section. Returns one row per newer listing and changed id.
    """
    listings = read_table(spark, data_dir, "api_listings").withColumn(
        "section", get_int_query_param(col("url"), "section")
    )
    crawl_keys = ["feed", "section", "run_id"]
    listings = (
        parse_valid_listings(listings)
        .dropna(subset=crawl_keys)
        .select(*crawl_keys, *LISTING_ORDER, "results")
    )
    crawls = (
        get_latest_records(listings, crawl_keys, LISTING_ORDER)
        .withColumn("names", _names_by_id(col("results")))
        .drop("results")
    )
    sections = Ordered.by_range(crawls, ["feed", "section"], LISTING_ORDER)
    crawls = sections.scan(earlier=last_before(col("names"))).rows

    name_pairs = map_zip_with(
        "earlier",
        "names",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    entries = crawls.select(
        "listing_id", "feed", "section", explode(name_pairs).alias("id", "sides")
    )
    old, new = col("sides.old"), col("sides.new")
    return entries.filter(~old.eqNullSafe(new)).select(
        "listing_id",
        "id",
        "feed",
        "section",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("renamed")
        .alias("change"),
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
    )

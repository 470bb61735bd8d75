"""Jobs that write to and maintain the landing area.

A landed feed is a folder of text files with one valid JSON document per line. Many small documents can be
written and read in parallel, unlike a single document for the whole catalog.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starhatch.functions.jsontext import (
    format_json_member,
    format_json_object,
    parse_as,
    to_json_with_nulls,
)
from starhatch.functions.literal import repair_json
from starhatch.functions.records import (
    CREATURE_COLUMNS,
    GENERATION_COLUMNS,
    LANDED_FIELDS,
    landed_creature,
    landed_generation,
    build_struct_schema,
)
from starhatch.functions.urls import parent_folder, path_segment, url_id
from starhatch.operators.copies import deduplicate_by_key
from starhatch.operators.frames import with_column_computed_once
from starhatch.operators.keyed import get_latest_records, get_latest_and_rejects, upsert
from starhatch.operators.sequences import with_global_row_number
from starhatch.schemas import NAME_FEEDS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import LOG_FILE_NAME, Lake
from starhatch.sources.api import (
    LISTING_ORDER,
    RESPONSE_ORDER,
    parse_valid_listings,
    parse_valid_responses,
    filter_by_route,
    parse_responses,
)
from starhatch.sources.landing import (
    FILE_ORDER,
    filter_feed_files,
    explode_file_documents,
)
from starhatch.sources.staging import DOCUMENT_ORDER, members, filter_valid
from starhatch.sources.tables import read_table

RECORDS_PER_DOCUMENT = 200

# Ids that differ only in these low bits share a listing document, which caps it at 1,024 entries.
_LISTING_ID_BITS = 10


def land_feed(
    lake: Lake, feed: str, lines: DataFrame, delivery: int | None = None
) -> None:
    """Overwrite the feed with ``lines``, or append them as a numbered delivery. Both writes are idempotent."""
    if delivery:
        lake.feed(feed).append(lines, f"delivery{delivery}")
    else:
        count, checksum = lines.agg(
            F.count("*"), F.sum(xxhash64("line").cast("decimal(38,0)"))
        ).first()
        lake.feed(feed).replace(
            lines, f"content{count}x{int(checksum or 0) % (1 << 64):x}"
        )


def build_keyed_document(feed: str) -> Column:
    """Build the ``line`` column by serializing a parsed response as the document ``{"<id>": record}``."""
    record_id = col("body_id")
    record = {"creature": landed_creature, "generation": landed_generation}[feed](
        record_id
    )
    return format_json_object(array(format_json_member(record_id, record))).alias(
        "line"
    )


def split_valid_and_rejected(
    parsed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid response per key, and all rejected responses with their reason and body."""
    pruned = parsed.withColumn("body", when(col("reason").isNotNull(), col("body")))
    valid, rejected = get_latest_and_rejects(
        pruned, [key], RESPONSE_ORDER, ["response_id"]
    )
    return valid, rejected.select(
        "response_id", "run_id", "url", "fetched_at", "status", "reason", "body"
    )


def land_names(
    listings: DataFrame, lake: Lake, delivery: int | None = None
) -> DataFrame:
    """Land valid type and move listings as ``{feed: [{id, name}]}`` documents, and return the names."""
    entries = listings.select(
        "feed", *LISTING_ORDER, posexplode("results").alias("entry_pos", "entry")
    )
    entries = entries.select("*", "entry.*", url_id(col("entry.url")).alias("id")).drop(
        "entry"
    )
    entries = entries.withColumn("reason", when(col("id").isNull(), "bad_id"))
    entry_keys = ["listing_id", "entry_pos"]
    names, rejected = get_latest_and_rejects(
        entries, ["feed", "id"], [*LISTING_ORDER, "entry_pos"], entry_keys
    )

    def land_name_feed(feed: str) -> None:
        id_buckets = names.filter(col("feed") == feed).groupBy(
            shiftright("id", _LISTING_ID_BITS)
        )
        documents = id_buckets.agg(
            sort_array(collect_list(struct("id", "name"))).alias(feed)
        )
        land_feed(
            lake,
            feed,
            documents.select(to_json_with_nulls(struct(feed)).alias("line")),
            delivery,
        )

    together(
        lake.spark,
        *(partial(land_name_feed, feed) for feed in NAME_FEEDS),
        lambda: lake.quarantine("listed_names").replace(
            rejected.select("feed", *entry_keys, "name", "url", "reason")
        ),
    )
    return names.select("feed", "id", "name", "listing_id")


def land_name_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the ids and names of all types and moves, overwriting the previously landed data.

    Returns one row per feed and id, with the name from the latest listing that contains it. Ids omitted from later
    listings are retained. Entries whose URL has no id are quarantined.
    """
    return land_names(
        parse_valid_listings(read_table(spark, data_dir, "api_listings"), *NAME_FEEDS),
        Lake(spark, out_dir),
    )


def _land_route(
    responses: DataFrame, lake: Lake, feed: str, columns: tuple[str, ...], key: str
) -> DataFrame:
    records, rejected = split_valid_and_rejected(
        parse_responses(filter_by_route(responses, feed), *columns), key
    )
    together(
        lake.spark,
        lambda: land_feed(lake, feed, records.select(build_keyed_document(feed))),
        lambda: lake.quarantine(f"{feed}_responses").replace(rejected),
    )
    return records.withColumnRenamed("body_id", f"{feed}_id")


def land_creature_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each creature's latest valid response, projected to the wanted keys and with URLs replaced by ids.

    Returns the landed records as typed columns. Arrays preserve order and duplicates, and a link without a valid id
    becomes a null element. Invalid creature responses are quarantined.
    """
    responses = read_table(spark, data_dir, "api_responses")
    records = _land_route(
        responses, Lake(spark, out_dir), "creature", CREATURE_COLUMNS, key="body_id"
    )
    return records.select("creature_id", *CREATURE_COLUMNS, "response_id")


def land_generation_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the latest valid response for each page of a generation's species, and quarantine invalid responses.

    Pages are keyed by URL, so the result has one row per URL and may have several per generation.
    """
    responses = read_table(spark, data_dir, "api_responses")
    pages = _land_route(
        responses, Lake(spark, out_dir), "generation", GENERATION_COLUMNS, key="url"
    )
    return pages.select("url", "generation_id", *GENERATION_COLUMNS, "response_id")


def upsert_landed_creatures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched creatures into the landed feed, replacing matched records and retaining the rest.

    Retained records are rewritten as valid JSON with all their keys and values. Malformed files are quarantined.
    Returns one row per creature with its ``action`` (kept, inserted or replaced) and the name, species and
    move count of its merged record.
    """
    lake = Lake(spark, out_dir)
    documents = materialize(
        explode_file_documents(
            filter_feed_files(
                read_table(spark, data_dir, "landing_files"), ["creature"]
            )
        )
    )
    landed = filter_valid(members(documents, "creature")).select(
        "creature_id", "record", *FILE_ORDER, "doc_index"
    )
    fetched = parse_valid_responses(
        filter_by_route(read_table(spark, data_dir, "api_responses"), "creature"),
        *CREATURE_COLUMNS,
    )
    fetched = fetched.select(
        col("body_id").alias("creature_id"), *CREATURE_COLUMNS, *RESPONSE_ORDER
    )
    merged = upsert(
        landed, fetched, ["creature_id"], [*FILE_ORDER, "doc_index", *RESPONSE_ORDER]
    )

    creature_id = col("creature_id")
    is_kept = col("action") == "kept"
    report_fields = {
        name: LANDED_FIELDS[name] for name in ("name", "species_id", "move_ids")
    }
    merged, old_record = with_column_computed_once(
        merged,
        "old",
        parse_as(col("record"), build_struct_schema(report_fields.values())),
    ), col("old")
    name, species_id, move_ids = (
        when(is_kept, field.read(old_record)).otherwise(col(column))
        for column, field in report_fields.items()
    )
    record = when(is_kept, col("record")).otherwise(landed_creature(creature_id))
    merged = merged.select(
        creature_id,
        "action",
        name.alias("name"),
        species_id.alias("species_id"),
        F.size(move_ids).cast("bigint").alias("move_count"),
        format_json_object(array(format_json_member(creature_id, record))).alias(
            "line"
        ),
    )
    merged = materialize(merged)
    malformed_files = (
        documents.filter("broken").select("file_id", "path", "content").distinct()
    )
    together(
        spark,
        lambda: lake.feed("creature").replace(merged),
        lambda: lake.quarantine("creature_files").replace(
            malformed_files.withColumn("reason", lit("broken"))
        ),
    )
    return merged.drop("line")


def repair_landing_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite every landed ``.json`` file as valid JSON, preserving string values exactly.

    Returns one row per file version. Its ``form`` is json, literal (a Python repr), blank (repaired to ``{}``)
    or broken. Broken files have no ``json_text`` and are quarantined.
    """
    lake = Lake(spark, out_dir)
    files = read_table(spark, data_dir, "landing_files").filter(
        col("path").endswith(".json")
    )
    files = deduplicate_by_key(files, ["file_id"])
    is_broken = col("form") == "broken"
    repaired = files.select(
        "file_id", "path", "content", inline(array(repair_json(col("content"))))
    )
    repaired = materialize(
        repaired.withColumn("content", when(is_broken, col("content")))
    )
    valid = repaired.filter(~is_broken).drop("content")
    rejected = repaired.filter(is_broken).drop("json_text")
    together(
        spark,
        lambda: lake.table("landing/repaired").replace(valid),
        lambda: lake.quarantine("unrepaired_files").replace(
            rejected.withColumnRenamed("form", "reason")
        ),
    )
    return repaired.select("file_id", "form", "json_text")


def find_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing area by folder, showing where files are stored and how often they are overwritten.

    ``files`` and ``bytes`` cover each path's latest version, and ``rewrites`` counts the earlier versions.
    ``log_path`` is the folder's first fetch log in path order, if it has one.
    """
    size_bytes = coalesce(octet_length("content"), lit(0)).alias("bytes")
    file_versions = (
        read_table(spark, data_dir, "landing_files")
        .select("path", *FILE_ORDER, size_bytes)
        .distinct()
    )
    latest_files = get_latest_records(
        file_versions, ["path"], FILE_ORDER, rewrites=F.count("*") - 1
    )
    path, folder = col("path"), col("folder")
    folders = latest_files.groupBy(parent_folder(path).alias("folder")).agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("rewrites").alias("rewrites"),
        F.max("modified_at").alias("last_modified"),
        F.min(when(path.contains(LOG_FILE_NAME), path)).alias("log_path"),
    )
    bucket = path_segment(folder, 2).alias("bucket")
    prefix = path_segment(folder, 3).alias("prefix")
    return folders.select(folder, bucket, prefix, *folders.columns[1:])


def pack_keyed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = RECORDS_PER_DOCUMENT,
) -> DataFrame:
    """Deduplicate the staged creatures and repack them into documents of ``size`` records, ordered by id.

    Staged documents hold one to hundreds of records and contain duplicates; packed ones load in evenly sized tasks.
    Each creature's latest record is copied unchanged. Returns one row per document, with its id range.
    """
    versions = filter_valid(
        members(read_table(spark, data_dir, "staged_documents"), "creature")
    )
    records = get_latest_records(versions, ["creature_id"], DOCUMENT_ORDER)
    member = format_json_member(col("creature_id"), col("record")).alias("member")
    numbered = with_global_row_number(
        materialize(records.select("creature_id", member)), ["creature_id"]
    )
    sorted_members = sort_array(collect_list(struct("creature_id", "member")))
    documents = numbered.groupBy(ceil(col("position") / size).alias("doc_no")).agg(
        F.min("creature_id").alias("first_id"),
        F.max("creature_id").alias("last_id"),
        F.count("*").alias("records"),
        format_json_object(sorted_members["member"]).alias("document"),
    )
    documents = materialize(documents)
    Lake(spark, out_dir).text("landing/packed/creature.json").replace(
        documents.select(col("document").alias("line"))
    )
    return documents

"""The staging layer: copies landing files into append-only tables of JSON documents."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_user,
    lit,
    octet_length,
    posexplode_outer,
    to_date,
    when,
)

from starhatch.functions.basics import utc_now
from starhatch.functions.jsontext import object_keys
from starhatch.operators.frames import with_column_computed_once
from starhatch.schemas import FEEDS, STAGING_SCHEMA
from starhatch.sinks.lake import Lake
from starhatch.sinks.tables import Write
from starhatch.sources.landing import (
    current_writes,
    filter_feed_files,
    explode_file_documents,
)
from starhatch.sources.staging import parse_creature_records
from starhatch.sources.tables import read_table, read_staged_rows, create_stream_reader

STAGED_ORDER = ("modified_at", "file_id", "doc_index")


class Staging:
    """One staging table per feed, ``stg_<feed>``, and a quarantine table for malformed files.

    The tables are partitions of shared writes, so a load parses each file once and commits to all
    tables atomically. The tables themselves track which files have been loaded.
    """

    def __init__(self, lake: Lake) -> None:
        self._store = replace(
            lake.table("staging", STAGING_SCHEMA, split_by="table"), watched=True
        )

    def load(self, files: DataFrame) -> None:
        """Stage the feed files that have not been staged yet. ``files`` must not contain duplicates."""
        new_files = self._store.unseen(files, ["file_id", "path"])
        if new_files is None:
            return
        target_table = (
            when(col("broken"), "quarantine")
            .when(col("doc_index").isNull(), "empty_files")
            .otherwise(concat(lit("stg_"), "feed"))
        )
        metadata_columns = {
            "copied_at": utc_now(),
            "copied_by": current_user(),
            "table": target_table,
        }
        self._store.append(
            explode_file_documents(new_files).withColumns(metadata_columns)
        )

    @property
    def version(self) -> str:
        """A version tag for the current contents, which changes whenever files are added."""
        return f"staging{len(self._store.writes())}"

    def loads(self) -> list[Write]:
        """Return the completed loads, oldest first."""
        return self._store.writes()

    def loaded(self, load: Write, *feeds: str) -> DataFrame:
        """Return the documents that a single load added for the given feeds."""
        partitions = self._store.splits(load.path)
        return self._store.load(
            [partitions[f"stg_{feed}"] for feed in feeds if f"stg_{feed}" in partitions]
        )

    def change_feed(self) -> DataFrame:
        """Return the documents of all feeds as a stream that reads each load once."""
        return read_staged_rows(
            create_stream_reader(self._store.spark), self._store.path
        )

    def table(self, feed: str) -> DataFrame:
        """Return a feed's documents, with audit columns for the load time, user and source file."""
        return self._store.read(f"stg_{feed}").drop("broken", "content")

    def documents(self) -> DataFrame:
        """Return the documents of all feeds."""
        return (
            self._store.read()
            .filter(col("doc_index").isNotNull())
            .drop("broken", "content")
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed files with their raw content."""
        return self._store.read("quarantine").drop(
            "doc_index", "members", "json_data", "broken"
        )

    def load_history(self) -> DataFrame:
        """Return one row per file, with its status (loaded or rejected) and its document and member counts."""
        status = when(col("broken"), "rejected").otherwise("loaded").alias("status")
        return (
            self._store.read()
            .groupBy("file_id", "feed", status)
            .agg(
                count("doc_index").alias("documents"),
                coalesce(F.sum("members"), lit(0)).alias("members"),
            )
        )

    def create_views(self) -> None:
        """Register each staging table as a temporary view with the same name."""
        for feed in FEEDS:
            self.table(feed).createOrReplaceTempView(f"stg_{feed}")


def stage_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the landing area's current feed files into their staging tables, and return the staged documents.

    Files are selected by name and staged once, so reruns are idempotent. A top-level array is exploded into one
    document per element, literal text is converted to JSON, and malformed files are quarantined. Every row gets
    audit columns for the load time, user and source file.
    """
    staging = Staging(Lake(spark, out_dir))
    staging.load(
        current_writes(filter_feed_files(read_table(spark, data_dir, "landing_files")))
    )
    staging.create_views()
    return staging.documents().drop("path", "modified_at")


def flatten_past_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the past types of every staged record, including old versions, with zero-based positions.

    An outer explode keeps a null-padded row for each record without past entries and each entry without types,
    showing what a plain explode would drop. Rows with a non-null ``type_pos`` match a plain explode exactly.
    """
    records = parse_creature_records(
        read_table(spark, data_dir, "staged_documents"), "past_types"
    )
    entries = records.select(
        "*", posexplode_outer("past_types").alias("entry_pos", "entry")
    )
    types = entries.select(
        "*", posexplode_outer("entry.type_ids").alias("type_pos", "past_type_id")
    )
    return types.select(
        "document_id",
        "creature_id",
        "entry_pos",
        "type_pos",
        "entry.generation_id",
        "past_type_id",
    )


def staging_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load volume by day, staging table and user, based on the audit columns.

    ``unreadable`` counts documents that are not JSON objects and so have no members; ``members`` is the total
    number of top-level keys in the remaining documents.
    """
    json_data = col("json_data")
    documents = with_column_computed_once(
        read_table(spark, data_dir, "staged_documents"),
        "keys",
        array_size(object_keys(json_data)),
    )
    return documents.groupBy(
        to_date("copied_at").alias("day"), "feed", "copied_by"
    ).agg(
        count("*").alias("documents"),
        count_if(col("keys").isNull()).alias("unreadable"),
        coalesce(F.sum("keys"), lit(0)).alias("members"),
        coalesce(F.sum(octet_length(json_data)), lit(0)).alias("bytes"),
    )

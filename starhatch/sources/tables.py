"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory.

The landing zone and the log may also be directories of raw files, ``<data_dir>/landing_files`` and
``<data_dir>/run_log``. Every job supports both forms. When the input is a lake, ``staged_documents`` resolves to the
lake's own staging tables, so the loaders and change feeds can run downstream of the staging jobs.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned
from pyspark.sql.streaming import DataStreamReader

from starhatch import folders
from starhatch.schemas import INPUT_TABLE_SCHEMAS, STAGING_SCHEMA
from starhatch.sources.files import (
    BINARY_FILE_SCHEMA,
    arriving_log_lines,
    landing_writes,
    to_run_log_rows,
)

BYTES_PER_CORE_AND_BATCH = 256 << 20

_FILE_STREAM_READERS = {"landing_files": landing_writes, "run_log": arriving_log_lines}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table with its declared schema."""
    return _load(spark, spark.read, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with micro-batches sized to the cluster unless ``files_per_batch`` is set.

    Spark tracks processed files by path, so new rows must arrive in new files.
    """
    return _load(spark, create_stream_reader(spark, files_per_batch), data_dir, name)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that picks up files regardless of their age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism,
    )


def read_staged_rows(
    reader: DataFrameReader | DataStreamReader, staging_dir: str
) -> DataFrame:
    """Read the documents from all four staging tables of a lake."""
    df = (
        reader.schema(STAGING_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{staging_dir}/[0-9]*")
    )
    return df.filter(col("doc_index").isNotNull()).drop("broken", "content")


def list_input_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the input tables present in ``data_dir``."""
    return [
        name
        for name in INPUT_TABLE_SCHEMAS
        if folders.glob_paths(spark, f"{data_dir}/{{{name},{name}.parquet}}")
    ]


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    data_dir: str,
    name: str,
) -> DataFrame:
    if name in _FILE_STREAM_READERS and folders.glob_paths(spark, f"{data_dir}/{name}"):
        reader = reader.option("recursiveFileLookup", "true")
        if name == "run_log" and isinstance(reader, DataFrameReader):
            return to_run_log_rows(reader.text(f"{data_dir}/{name}"))
        return _FILE_STREAM_READERS[name](
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(f"{data_dir}/{name}")
        )
    if name == "staged_documents" and folders.glob_paths(
        spark, f"{data_dir}/staging/[0-9]*"
    ):
        return _as_staged_documents(read_staged_rows(reader, f"{data_dir}/staging"))
    # The braces make the path a glob, which is the only way a streaming source accepts a single file.
    return reader.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def _as_staged_documents(df: DataFrame) -> DataFrame:
    """Convert staging rows to ``staged_documents``, using file timestamps so recency reflects landing, not staging.

    Bit-rotating ``file_id`` leaves room for the document index and preserves the order of IDs below 2^39.
    """
    base_id = shiftleft("file_id", 24).bitwiseOR(shiftrightunsigned("file_id", 40))
    document_id = (base_id + col("doc_index")).alias("document_id")
    return df.select(
        document_id,
        "feed",
        "json_data",
        col("modified_at").alias("copied_at"),
        "copied_by",
    )

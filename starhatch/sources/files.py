"""Convert raw landing files and log files to the schemas of the corresponding input tables.

Paths come from the file metadata, so filtering on them prunes files without opening them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    timestamp_add,
    unix_micros,
    xxhash64,
)

from starhatch.operators.joins import lookup_join
from starhatch.scratch import materialize

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def landing_writes(files: DataFrame) -> DataFrame:
    """Convert a ``binaryFile`` source to the ``landing_files`` schema. A rewritten file gets a new ``file_id``."""
    path = col("_metadata.file_path")
    micros = unix_micros("modificationTime")
    return files.select(
        xxhash64(path, micros, "length").alias("file_id"),
        path.alias("path"),
        timestamp_add(
            "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("modified_at"),
        col("content").cast("string"),
    )


def to_run_log_rows(text_df: DataFrame) -> DataFrame:
    """Convert a text source to the ``run_log`` schema. Each file is one run, identified by the hash of its path.

    Large files are read in splits, so line numbers are offset to continue from the preceding splits.
    """
    split_keys = {
        "run_id": xxhash64("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
    }
    lines = materialize(
        text_df.withColumns({**split_keys, "id": monotonically_increasing_id()})
    )
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    offset = F.sum("lines").over(Window.partitionBy("run_id").orderBy("split")) - col(
        "last_id"
    )
    joined_df = lookup_join(
        lines, splits.select(*split_keys, offset.alias("shift")), list(split_keys)
    )
    line_no = (col("id") + col("shift")).cast("int")
    return joined_df.select(
        "run_id", line_no.alias("line_no"), col("value").alias("line")
    )


def arriving_log_lines(files: DataFrame) -> DataFrame:
    """Streaming equivalent of ``to_run_log_rows`` for a ``binaryFile`` source, where each row is a whole file."""
    lines = split(
        regexp_replace(col("content").cast("string"), r"\r?\n\z", ""), r"\r?\n"
    )
    df = files.select(
        xxhash64("_metadata.file_path").alias("run_id"),
        posexplode(lines).alias("index", "line"),
    )
    return df.select("run_id", (col("index") + 1).alias("line_no"), "line")

"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhatch.scratch import materialize
from starhatch.session import scoped_settings

# Upstream shuffle files are no longer needed once a result is written to shared storage.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LARGE_STEP_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep Arrow batches small, since each task holds several copies off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with stronger compression and clean up its shuffle files."""
    with scoped_settings(df.sparkSession, _LARGE_STEP_SETTINGS):
        return materialize(df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (bigint) and ``text`` (string) to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

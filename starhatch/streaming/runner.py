"""Shared streaming helpers for deduplicating rows and processing all available micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first

from starhatch.scratch import short_lived_scratch
from starhatch.session import scoped_settings
from starhatch.sinks.lake import Lake

# Without a watermark, state is unbounded, so store it on disk in RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream of narrow rows by key, within and across batches.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so a heavily duplicated key would
    skew a single task. An aggregation avoids this. It requires the ``update`` output mode, which emits the keys
    present in each batch; a key is new if its first and last batch are the same. Batches are identified by their
    timestamp, which Spark checkpoints and reuses on replay.
    """
    timestamped = df.withColumn("_batch_time", current_timestamp())
    first_values = [first(name).alias(name) for name in df.columns if name not in key]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*key)
        .agg(is_new.alias("_is_new"), *first_values)
        .filter("_is_new")
        .select(df.columns)
    )


def process_available_batches(
    stream: DataFrame,
    lake: Lake,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``apply_batch`` on each available micro-batch, checkpointing to the lake's ``checkpoints/<name>``.

    On restart, Spark replays an uncommitted batch with the same batch id, so ``apply_batch`` must be
    idempotent. State store settings already set on the session take precedence.
    """
    spark = stream.sparkSession

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            apply_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply_batch_with_cleanup)
        .trigger(availableNow=True)
    )
    with scoped_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()},
    ):
        query = writer.option(
            "checkpointLocation", lake.path(f"checkpoints/{name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starhatch import folders

# Stored as a Spark local property so that threads started within the scope inherit it.
_SCOPE_PROPERTY = "starhatch.scratchScope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starhatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starhatch-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage and reading it back.

    Unlike ``checkpoint()``, this gives downstream reads compression, column pruning and a known size. The
    files are deleted when the application exits.
    """
    return materialize_with_size(df)[0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the number of bytes written."""
    spark = df.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    df.write.parquet(path)
    if not scope_dir:
        fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), folders.get_size_bytes(
        spark, path
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Store DataFrames materialized within this context in a temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scratch")
    previous_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope_dir)
        fs, hadoop_path = folders.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)

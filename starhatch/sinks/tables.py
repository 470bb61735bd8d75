"""Atomic, crash-safe table writes.

Spark's ``overwrite`` deletes the old files before the new ones exist, and its ``append`` duplicates rows when a job
is rerun. Each write therefore goes to a new numbered subdirectory and is committed only once Spark has written its
``_SUCCESS`` marker. Readers see either the old or the new snapshot, never a mix of both.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starhatch import folders
from starhatch.operators.joins import Lookup, filter_to_key_range
from starhatch.scratch import materialize


class Write(NamedTuple):
    """A single write, stored in the subdirectory ``<number>-<kind>-<attempt>[-<tag>]``.

    Kind ``part`` appends to earlier writes and ``full`` replaces them. ``from<number>`` replaces the writes from that
    number onward, and ``swap`` replaces only the partitions it contains. The random ``attempt`` ID prevents
    concurrent writers from using the same directory.
    """

    number: int
    kind: str
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Write":
        number, kind, _, *tag = path.rsplit("/", 1)[1].split("-", 3)
        return cls(int(number), kind, "".join(tag), path)


@dataclass
class Table:
    """A table stored as a directory of writes. A declared schema is enforced on write; otherwise the data's is used.

    A write may have a tag identifying its input, such as a batch ID. Repeating a tagged write is a no-op.
    Set ``watched`` if readers only list files: each write then stays under a hidden name until it is complete.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    watched: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def writes(self) -> list[Write]:
        """List all committed writes, oldest first."""
        markers = folders.glob_paths(self.spark, f"{self.path}/[0-9]*-*/_SUCCESS")
        return sorted(Write.at(marker.removesuffix("/_SUCCESS")) for marker in markers)

    def current_writes(self) -> list[Write]:
        """List the writes that make up the current snapshot."""
        current: list[Write] = []
        for write in self.writes():
            if write.kind == "full":
                current = []
            elif write.kind.startswith("from"):
                current = [
                    prior
                    for prior in current
                    if prior.number < int(write.kind.removeprefix("from"))
                ]
            current.append(write)
        return current

    def current_paths(self) -> list[str]:
        """List the directories an external tool must read to get the current snapshot."""
        writes = self.current_writes()
        if all(write.kind != "swap" for write in writes):
            return [write.path for write in writes]
        return [path for paths in self.current_splits().values() for path in paths]

    def splits(self, path: str) -> dict[str, str]:
        """Map each ``split_by`` partition value in one write to its subdirectory."""
        return {
            subdir.rpartition("=")[2]: subdir
            for subdir in folders.glob_paths(self.spark, f"{path}/*=*")
        }

    def current_splits(self) -> dict[str, list[str]]:
        """Map each ``split_by`` partition value to the directories that contain its current rows."""
        partitions: dict[str, list[str]] = {}
        for write in self.current_writes():
            for value, path in self.splits(write.path).items():
                partitions[value] = (
                    [path]
                    if write.kind == "swap"
                    else [*partitions.get(value, []), path]
                )
        return partitions

    def written_at(self) -> int:
        """Return the commit time of the latest write in epoch milliseconds, or 0 if there is none."""
        writes = self.writes()
        return (
            folders.get_modification_time_ms(self.spark, f"{writes[-1].path}/_SUCCESS")
            if writes
            else 0
        )

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to one ``split_by`` partition."""
        return self.load(
            self.current_paths()
            if partition is None
            else self.current_splits().get(partition, [])
        )

    def load(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the rows in the given table directories."""
        schema = self.schema or schema
        if not paths and schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        reader = self.spark.read.format(self.file_format).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.load(list(paths), schema=schema)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        if tag and [write.tag for write in self.current_writes()] == [tag]:
            return self.load(self.current_paths(), df.schema)
        return self.load([self._commit(df, "full", tag)], df.schema)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df``, unless a write with this tag has already been committed."""
        if not tag or all(write.tag != tag for write in self.writes()):
            self._commit(df, "part", tag)

    def supersede(
        self, last_writes: Sequence[Write], df: DataFrame, tag: str = ""
    ) -> None:
        """Replace the table's most recent writes with ``df``, or append if ``last_writes`` is empty."""
        self._commit(df, f"from{last_writes[0].number}" if last_writes else "part", tag)

    def swap(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._commit(df, "swap", "")

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Return the rows of ``df`` whose key is not in the table yet, or None if all keys already exist.

        Keys must be non-null. Only keys are compared, so the full rows are not shuffled when few keys are new.
        """
        paths = self.current_paths()
        if not paths:
            return df
        input_keys = materialize(df.select(*key).distinct())
        stored_keys = (
            filter_to_key_range(self.load(paths, input_keys.schema), input_keys, key[0])
            .select(*key)
            .distinct()
        )
        new_keys = Lookup.of(input_keys.join(stored_keys, list(key), "left_anti"), key)
        return (
            None
            if new_keys.table.isEmpty()
            else new_keys.join(df, "left_semi").select(df.columns)
        )

    def _commit(self, df: DataFrame, kind: str, tag: str) -> str:
        attempt_paths = folders.glob_paths(self.spark, f"{self.path}/[0-9]*-*")
        number = max((Write.at(path).number for path in attempt_paths), default=0) + 1
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:8]}" + (
            f"-{tag}" if tag else ""
        )
        if self.watched:
            folders.rename(
                self.spark,
                self._write(df, f"{self.path}/_{name}"),
                f"{self.path}/{name}",
            )
            return f"{self.path}/{name}"
        return self._write(df, f"{self.path}/{name}")

    def _write(self, df: DataFrame, path: str) -> str:
        partition_cols = [self.split_by] if self.split_by else []
        if self.schema is not None:
            df = df.select(
                *(col(column.name).cast(column.dataType) for column in self.schema),
                *partition_cols,
            )
        writer = (
            df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*partition_cols)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

"""A job's output directory, with factory methods for the tables it contains."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starhatch.operators.frames import distinct_names, restore_original_names
from starhatch.schemas import MARTS, STAR_TABLE_SCHEMAS
from starhatch.scratch import new_scratch_path
from starhatch.sinks.journal import JobLog, ExactlyOnceTextLog
from starhatch.sinks.tables import Table
from starhatch.sinks.upserts import METADATA_COLUMNS, BUCKET_COLUMN, KeyedTable

# If this setting names a database, marts are also published there as permanent views.
MART_DATABASE_SETTING = "spark.starhatch.martDatabase"

# RFC 4180 quoting, with nulls written as empty fields and strings preserved verbatim.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keeps landing files small enough for loaders that read a whole file at once.
LINES_PER_FILE = 10_000

LOG_FILE_NAME = "fetch.log"


def sort_mart(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart into its display and export order."""
    return mart.sparkSession.sql(
        f"SELECT * FROM {{mart}} ORDER BY {MARTS[name].order}", mart=mart
    )


class Lake:
    """Named tables under one root; without a root, under a fresh folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str | None = None, split_by: str | None = None
    ) -> Table:
        """Return a Parquet table, optionally partitioned by ``split_by``."""
        return Table(self.spark, self.path(name), schema, split_by=split_by)

    def star_table(self, name: str) -> Table:
        """Return a dimension, bridge or wide fact table with its declared schema."""
        return self.table(f"storage/{name}", STAR_TABLE_SCHEMAS[name])

    def mart(self, name: str) -> Table:
        """Return a mart's backing table with its declared schema."""
        return self.table(f"marts/{name}", MARTS[name].schema)

    def published(self, name: str) -> DataFrame:
        """Read a mart in its published form: sorted and with its original column names."""
        return self._shown(name, self.mart(name).read())

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], indexed_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a Parquet table for streaming upserts, with lookups on the ``indexed_by`` columns."""
        changelog = self.table(
            name, f"{schema}, {METADATA_COLUMNS}", BUCKET_COLUMN if indexed_by else None
        )
        return KeyedTable(changelog, key, indexed_by)

    def quarantine(self, name: str) -> Table:
        """Return a table that stores rejected input and the rejection reason for manual review."""
        return self.table(f"quarantine/{name}")

    def csv(self, name: str) -> Table:
        """Return a table of CSV files with a header row."""
        return Table(
            self.spark, self.path(name), file_format="csv", options=CSV_OPTIONS
        )

    def text(self, name: str) -> Table:
        """Return a table of text files with a single ``line`` column."""
        return Table(
            self.spark,
            self.path(name),
            "line string",
            "text",
            {"maxRecordsPerFile": str(LINES_PER_FILE)},
        )

    def feed(self, feed: str) -> Table:
        """Return a feed's landing table. It is stored under ``landing_files`` so staging can use the lake as input."""
        return replace(self.text(f"landing_files/{feed}.json"), watched=True)

    def log(self) -> Table:
        """Return the text log shared by all jobs."""
        return self.text(f"logs/{LOG_FILE_NAME}")

    def line_log(self, ledger_name: str, text_table: Table) -> ExactlyOnceTextLog:
        """Return an exactly-once writer for ``text_table`` that deduplicates against the named ledger."""
        return ExactlyOnceTextLog(text_table, self.table(f"ledgers/{ledger_name}"))

    def journal(self) -> JobLog:
        """Return a ``JobLog`` that records job stages in the shared log."""
        return JobLog(self.log())

    def publish(self, name: str, mart: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite a mart and register it as a sorted SQL view of the same name."""
        table = self.mart(name)
        view = self._shown(
            name, table.replace(mart.toDF(*distinct_names(mart.columns)), tag)
        )
        view.createOrReplaceTempView(name)
        database = self.spark.conf.get(MART_DATABASE_SETTING, None)
        if database:
            (path,) = table.current_paths()
            query = f"SELECT * FROM parquet.`{path}` ORDER BY {MARTS[name].order}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        return view

    @staticmethod
    def _shown(name: str, stored_df: DataFrame) -> DataFrame:
        return sort_mart(name, stored_df).toDF(
            *restore_original_names(stored_df.columns)
        )

"""Text log sinks. Each append creates a new file, so lines cannot be lost to a writer overwriting the whole log."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starhatch.functions.basics import utc_now
from starhatch.functions.loglines import format_line
from starhatch.sinks.tables import Table

logger = logging.getLogger(__name__)


@dataclass
class JobLog:
    """Progress log for a multi-stage job."""

    text: Table

    def record(self, level: str, message: str, tag: str = "") -> None:
        """Append a log line, unless one has already been written with this tag."""
        logger.log(logging.getLevelName(level), message)
        line = format_line(utc_now(), lit(level), lit(message))
        self.text.append(
            self.text.spark.range(1, numPartitions=1).select(line.alias("line")), tag
        )

    @contextmanager
    def stage(self, name: str, once: bool = False) -> Iterator[None]:
        """Log a stage's success or failure, re-raising any exception. With ``once``, success is logged only once."""
        try:
            yield
        except Exception as error:
            first_line = str(error).strip().partition("\n")[0]
            self.record("ERROR", f"{name} failed: {type(error).__name__}: {first_line}")
            raise
        self.record(
            "INFO", f"{name} finished", name.lower().replace(" ", "_") if once else ""
        )


@dataclass
class ExactlyOnceTextLog:
    """Append-only text log that writes each keyed line exactly once.

    Text files cannot store keys, so lines are first committed to a ledger table. Each ledger write is then copied
    to the text log, tagged with its sequence number. This also recovers appends interrupted in an earlier run.
    """

    text: Table
    ledger: Table

    def append_once(self, lines: DataFrame, key: Sequence[str]) -> None:
        """Append the ``line`` column of the rows whose key has not been logged yet."""
        lines = lines.select(*key, "line")
        new_df = self.ledger.unseen(lines, key)
        if new_df is not None:
            self.ledger.append(new_df)
        copied_tags = {write.tag for write in self.text.writes()}
        for write in self.ledger.writes():
            tag = f"{self.ledger.path.rpartition('/')[2]}{write.number}"
            if tag not in copied_tags:
                pending_df = self.ledger.load([write.path], lines.schema)
                self.text.append(
                    pending_df.sortWithinPartitions(*key).select("line"), tag
                )

"""Test helpers for building input tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhatch.schemas import INPUT_TABLE_SCHEMAS
from starhatch.sinks.tables import Table
from starhatch.statements import load_sql_statements

# Exercise large-data code paths on small inputs: disable auto-broadcast joins and spread sorts over several partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, **tables):
    """Append row tuples to each named input table as one Parquet file. Create any other missing tables empty."""
    for name, schema_ddl in INPUT_TABLE_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, schema_ddl.split(","))
            )
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
            )
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
    return str(data_dir)


def query(data_dir, sql):
    """Return a DuckDB relation for a SQL query over the input tables."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset for order-independent comparison."""
    return Counter(
        map(_to_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def query_expected_rows(name, data_dir):
    """Run a job's reference SQL and return the expected rows as a multiset."""
    return to_multiset(query(data_dir, load_sql_statements()[name]).fetchall())


def strict_json(text):
    """Parse JSON, rejecting the non-standard NaN and Infinity constants that Python accepts by default."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def parse_json_object(text):
    """Parse text into a dict, or return None if it is not a valid JSON object."""
    try:
        value = strict_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_canonical_json(value):
    """Serialize a value to JSON with sorted keys, keeping 12 and 12.0 distinct."""
    return json.dumps(value, sort_keys=True)


def read_text_lines(table):
    """Read the raw lines of a text or CSV table in filename order, as an external tool would."""
    files = [
        file
        for path in table.current_paths()
        for file in sorted(Path(path.removeprefix("file:")).glob("part-*"))
    ]
    return [
        line
        for file in files
        for line in file.read_bytes().decode("utf-8").split("\n")[:-1]
    ]


@contextmanager
def stopped_while_writing(name):
    """Inject a failure between writing and committing the named table's files, and expect the job to raise."""
    original_write = Table._write

    def write_then_fail(table, *args):
        path = original_write(table, *args)
        if table.path.endswith(name):
            (Path(path) / "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")
        return path

    with patch.object(Table, "_write", write_then_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

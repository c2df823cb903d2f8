"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.tables import SCHEMAS

START = datetime(2025, 1, 6, tzinfo=UTC)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


@cache
def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    result = _connect_duckdb(data_dir).cursor().sql(query)
    return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected_rows) -> None:
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (collect_rows(df), expected_rows)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_rows(df, rows)


def plan_nodes(df: DataFrame) -> list[tuple]:
    """Return a (node, ancestor names) pair for each node in the physical plan."""
    nodes = []
    stack = [(df._jdf.queryExecution().executedPlan(), ())]
    while stack:
        node, ancestors = stack.pop()
        nodes.append((node, ancestors))
        is_adaptive = node.nodeName() == "AdaptiveSparkPlan"
        java_children = node.children()
        children = (
            [node.executedPlan()]
            if is_adaptive
            else map(java_children.apply, range(java_children.size()))
        )
        stack += [(child, (*ancestors, node.nodeName())) for child in children]
    return nodes


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value + 1e-11, 7) if isinstance(value, float) else value

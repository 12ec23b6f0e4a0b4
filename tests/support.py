"""Shared test helpers for building small tables and comparing results with DuckDB."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicktide.session import STARTUP_SETTINGS
from clicktide.sources.tables import Table

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local SparkSession with a non-UTC time zone to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_tables(scale_factor: str) -> str:
    """Return the directory of the sample shop tables for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Convert full rows, including ``seq``, to an Arrow table with the declared schema."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(tables_dir: Path, table: Table, rows: Iterable[Sequence]) -> str:
    """Write rows to Parquet, adding ``seq`` in arrival order, and return the tables directory."""
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows, 1)]
    tables_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, numbered_rows), table.path(str(tables_dir)))
    return str(tables_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(tables_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for every Parquet table in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that schema and rows match DuckDB, ignoring row order, and return the row count."""
    actual, expected = df.toArrow(), query_duckdb(tables_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-11
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
    return actual.num_rows

"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vintagelake.operators import joins
from vintagelake.queries import sql
from vintagelake.sources.tables import create_literal_df

# Simulate large, skewed tables: disable broadcast joins and treat nearly every key as a hot key.
LARGE_DATA_CONF = {
    joins.BROADCAST_BYTES_SETTING: "-1",
    joins.HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


def day(day_number: float) -> datetime:
    """Return a UTC timestamp where day 1 is 2025-01-01. The fractional part sets the time of day."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_number - 1)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return create_literal_df(spark, schema, records)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_files(uri: str) -> dict[str, bytes]:
    root = local_path(uri)
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table, or list of dicts or tuples to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in result
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows, matching columns by position.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] + expected[len(actual) :]
    )[:3]


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0, "") if v is None or isinstance(v, float) else (1, _to_comparable(v))
        for v in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _to_comparable(value):
    return repr(value) if isinstance(value, list | dict) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted

"""Expose the stored silver and gold tables as catalog views for SQL-only analysts.

Each layer gets its own catalog database, such as ``stats_silver``, with one view per table. Views
store no data. Once a lake is published, each refresh points the views at the latest table versions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from vintagelake.errors import ConfigError
from vintagelake.functions.text import quoted_name
from vintagelake.operators.cleaning import union_all
from vintagelake.plans.datasets import CODE_LISTS, CODES
from vintagelake.sources.folders import Folder
from vintagelake.sources.history_tables import HISTORY_PARTS
from vintagelake.sources.tables import (
    ROWS_PART,
    Lake,
    TableVersion,
    create_literal_df,
    create_empty_df,
)

LAYERS = ("silver", "gold")
PUBLICATIONS = "audit.publications"

_DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, row_count bigint, null_count bigint, "
    "distinct_count bigint"
)


def publish(lake: Lake, prefix: str) -> None:
    """Create or replace the view ``<prefix>_<layer>.<table>`` for every stored table."""
    if not (prefix.isascii() and prefix.isidentifier()):
        raise ConfigError(
            f"{prefix!r}: a prefix may hold only letters, digits and underscores"
        )
    if prefix not in _get_published_prefixes(lake):
        lake.table(PUBLICATIONS).append(
            create_literal_df(lake.spark, "prefix string", [{"prefix": prefix}])
        )
    for layer in LAYERS:
        _create_database(lake, prefix, layer)
        for table_name in Folder(lake.spark, lake.location(layer)).names():
            if lake.table(f"{layer}.{table_name}").exists():
                _create_or_replace_view(lake, prefix, layer, table_name)


def refresh_views(lake: Lake, tables: Collection[str]) -> None:
    """Bring the views of tables such as ``silver.series`` up to date, if the lake is published."""
    for prefix in _get_published_prefixes(lake):
        for layer, _, table_name in (table.partition(".") for table in tables):
            if layer in LAYERS:
                _create_database(lake, prefix, layer)
                _create_or_replace_view(lake, prefix, layer, table_name)


def data_dictionary(spark: SparkSession, prefix: str) -> DataFrame:
    """Return exact row, null and distinct counts for every column of the published views.

    Each column is scanned and aggregated separately. Multiple distinct counts in one select would
    hash and shuffle each value in a wide row, with slots for all other columns and their counters.
    """

    def profile_table(layer: str, table: str) -> DataFrame:
        view = f"{prefix}_{layer}.{quoted_name(table)}"
        column_params = {
            f"name_{index}": name
            for index, name in enumerate(spark.table(view).columns)
        }
        selects = (
            f"SELECT :layer, :table, :{marker}, coalesce(sum(copies), 0), "
            "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0), count(value) "
            f"FROM (SELECT {column} AS value, count(*) AS copies FROM {view} GROUP BY {column})"
            for marker, column in zip(
                column_params, map(quoted_name, column_params.values()), strict=True
            )
        )
        query_params = column_params | {"layer": layer, "table": table}
        return spark.sql(" UNION ALL ".join(selects), query_params).toDF(
            *empty_df.columns
        )

    empty_df = create_empty_df(spark, _DICTIONARY_SCHEMA)
    profiles = [
        profile_table(layer, view.viewName)
        for layer in LAYERS
        for view in spark.sql(f"SHOW VIEWS IN {prefix}_{layer}").collect()
        if not view.isTemporary
    ]
    return union_all([empty_df, *profiles])


def _get_published_prefixes(lake: Lake) -> list[str]:
    table = lake.table(PUBLICATIONS)
    return [row.prefix for row in table.read().collect()] if table.exists() else []


def _create_database(lake: Lake, prefix: str, layer: str) -> None:
    # Dropping a database deletes its directory, so the location must not contain any table data.
    statement = f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer} LOCATION ?"
    lake.spark.sql(statement, [lake.location(f"catalog.{prefix}_{layer}")])


def _create_or_replace_view(
    lake: Lake, prefix: str, layer: str, table_name: str
) -> None:
    # All code list views expose the same two columns, regardless of the source column names.
    columns = f"({', '.join(CODES.columns)})" if table_name in CODE_LISTS else ""
    view = f"{prefix}_{layer}.{quoted_name(table_name)}"
    version = lake.table(f"{layer}.{table_name}").latest()
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {view} {columns} AS {_build_select_sql(version)}"
    )


def _build_select_sql(version: TableVersion) -> str:
    """Build the query for a table version, including open and closed rows for history tables.

    A schema cannot be inferred from an empty directory, so a zero-row select declares the types.
    """
    parts = [part for part in (ROWS_PART, *HISTORY_PARTS) if version.written_in(part)]
    column_types = {
        quoted_name(name): dtype for name, dtype in version.read(parts[0]).dtypes
    }
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    selects = [f"SELECT {typed_nulls} WHERE false"]
    for location in (
        location for part in parts for location in version.locations(part)
    ):
        if any(
            name.endswith(".parquet")
            for name in Folder(version.table.spark, location).names()
        ):
            selects.append(
                f"SELECT {', '.join(column_types)} FROM parquet.{quoted_name(location)}"
            )
    return " UNION ALL ".join(selects)

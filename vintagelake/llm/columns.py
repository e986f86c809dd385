"""Column helpers that keep operators independent of any extra columns in their input."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.text import quoted_name
from vintagelake.operators.cleaning import unused_column_name


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted_name(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it.

    An intermediate column does not guarantee this, because the optimizer inlines its expression
    into the filters and lambdas that reference it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = unused_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame,
    used_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that reads or updates ``used_cols``, returning only ``df``'s columns.

    All other columns are temporarily renamed so that the transform cannot overwrite them.
    """
    names = [
        name if name in used_cols else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*names)).select(*names).toDF(*df.columns)

"""Column validation, column name normalization and deterministic deduplication."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import SchemaError


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> DataFrame:
    """Return ``df``, or raise before any job starts if a column is missing. Extras are allowed."""
    if missing_cols := sorted({name for name in required if name not in df.columns}):
        raise SchemaError(
            f"{dataset} is missing {missing_cols}; available are {sorted(df.columns)}"
        )
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lowercase words joined by underscores; reject empty or duplicate names."""
    normalized_names = [
        "_".join(re.findall("[a-z0-9]+", name.lower())) for name in df.columns
    ]
    name_counts = Counter(normalized_names)
    renames = zip(df.columns, normalized_names, strict=True)
    if invalid_cols := [old for old, new in renames if not new or name_counts[new] > 1]:
        raise SchemaError(f"columns {invalid_cols} have no usable name of their own")
    return df.toDF(*normalized_names)


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Keep the highest-ranked row per key, ordered by ``order_by`` and then the remaining columns.

    Nulls sort lowest, and the result never depends on row order. Uses an aggregate rather than a
    window, so each task shuffles one candidate per key regardless of the number of duplicates.

    Only rows that satisfy ``where`` are considered. Use it instead of a filter when the condition
    reads an expensive column, which predicate pushdown would compute a second time.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by}),
    ]
    candidate = (
        F.struct(*sort_cols) if where is None else F.when(where, F.struct(*sort_cols))
    )
    deduplicated_df = df.groupBy(*keys).agg(F.max(candidate).alias("_winner"))
    return deduplicated_df.filter(F.col("_winner").isNotNull()).select(
        *(
            name if name in keys else F.col("_winner")[name].alias(name)
            for name in df.columns
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)

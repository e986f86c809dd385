"""Skew-aware joins between large fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vintagelake.functions.text import quoted_name
from vintagelake.operators.cleaning import unused_column_name
from vintagelake.operators.quality import has_null
from vintagelake.sources.scratch import checkpoint_dataframe

BROADCAST_BYTES_SETTING = "spark.vintagelake.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.vintagelake.hotKeyRows"

_ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_HOT_KEY_ROWS = 1_000_000
_BYTES_PER_HASHED_ROW = 64
_BYTES_PER_FIELD = 8
# Any key outside the 10,000 most frequent has under 0.01% of the rows and is not salted.
_MAX_SALTED_KEYS = 10_000
# Maximum Bloom filter size in 64-bit words. The false positive rate is 6% at 20 million keys.
_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and whether it is small enough to broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def measure(cls, df: DataFrame) -> Lookup:
        """Compare the size of ``df``, estimated in one pass, to ``spark.vintagelake.broadcastBytes``."""
        row_bytes = sum(
            map(_estimate_field_bytes, df.schema),
            F.lit(_BYTES_PER_HASHED_ROW).cast("long"),
        )
        total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
        return cls(
            df,
            total_bytes
            <= _get_int_setting(df, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES),
        )

    def part(self, condition: Column, *columns: Column | str) -> Lookup:
        """Filter and project this lookup without estimating its size again."""
        return Lookup(self.rows.filter(condition).select(*columns), self.small)


def join_lookup(
    facts_df: DataFrame,
    lookup: Lookup | DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join ``facts_df`` with a lookup, broadcasting or salting to avoid skew from hot keys.

    A small lookup is broadcast, so the facts are not shuffled at all. Otherwise the facts are
    counted by key, and every key with more than ``spark.vintagelake.hotKeyRows`` rows is salted
    with a hash of the ``spread_by`` columns; only those keys' lookup rows are replicated.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the copies of lookup rows")
    if isinstance(lookup, DataFrame):
        lookup = Lookup.measure(lookup)
    on = list(on)
    if lookup.small:
        return facts_df.join(F.broadcast(lookup.rows), on, how)

    num_salts_col, salt_col = (
        unused_column_name(facts_df, name) for name in ("_pieces", "_salt")
    )
    hot_keys_df = F.broadcast(_find_hot_keys(facts_df, on).toDF(*on, num_salts_col))
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    # The salt is deterministic, so a retried task sends each row to the same partition.
    # Rows with a null join key never match and can go to any partition.
    row_hash = F.xxhash64(*spread_by)
    row_salt = F.when(has_null(on), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted_df = (
        facts_df.join(hot_keys_df, on, "left")
        .withColumn(salt_col, row_salt)
        .drop(num_salts_col)
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    replicated_df = (
        lookup.rows.join(hot_keys_df, on, "left")
        .withColumn(salt_col, all_salts)
        .drop(num_salts_col)
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def join_dimension(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Like ``join_lookup``, for a dimension that grows with the facts, often beyond broadcast size.

    Counting keys first would compute expensive facts twice, so skew is left to adaptive query
    execution (AQE) when enabled. AQE splits skewed partitions only if both sides come directly from
    a shuffle, which checkpointing the dimension ensures.
    """
    lookup = Lookup.measure(checkpoint_dataframe(dimension_df))
    skew_join_enabled = all(
        facts_df.sparkSession.conf.get(name) == "true" for name in _ADAPTIVE_SETTINGS
    )
    if skew_join_enabled and not lookup.small:
        return facts_df.join(lookup.rows, list(on), how)
    return join_lookup(facts_df, lookup, on, how, spread_by=spread_by)


def prefilter_by_keys(df: DataFrame, keys: Lookup, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to rows matching ``keys`` without shuffling it; false positives may remain.

    If the keys are too large to broadcast, a Bloom filter of bounded size is used instead.
    """
    if keys.small:
        return df.join(F.broadcast(keys.rows.select(*on)), list(on), "left_semi")
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_FILTER_WORDS))
    bloom_filter_df = keys.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def join_with_prefilter(
    df: DataFrame, keys: Lookup | DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join wide rows with materialized, unique ``keys``, prefiltering to reduce the shuffle."""
    if isinstance(keys, DataFrame):
        keys = Lookup.measure(keys)
    if keys.small:
        return df.join(F.broadcast(keys.rows), list(on))
    return prefilter_by_keys(df, keys, on).join(keys.rows, list(on))


def join_group_values(
    df: DataFrame,
    group_values_df: DataFrame,
    group_cols: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the columns of ``group_values_df``, which has one row per group (one row if ungrouped)."""
    if group_cols:
        return join_lookup(df, group_values_df, group_cols, spread_by=spread_by)
    return df.withColumns(
        {
            name: group_values_df.select(name).scalar()
            for name in group_values_df.columns
        }
    )


def task_rows(df: DataFrame) -> int:
    """Return the per-task row limit for a key or group, as configured in the session of ``df``."""
    return _get_int_setting(df, HOT_KEY_ROWS_SETTING, _DEFAULT_HOT_KEY_ROWS)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes per row. Nested values are measured as JSON."""
    value = F.col(quoted_name(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(_BYTES_PER_FIELD)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 2 * _BYTES_PER_FIELD


def _find_hot_keys(facts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys too large for one task, checkpointed so both join sides see the same set."""
    salt_counts_df = facts_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / task_rows(facts_df)).alias("_pieces")
    )
    hot_keys_df = (
        salt_counts_df.filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(_MAX_SALTED_KEYS)
    )
    return checkpoint_dataframe(hot_keys_df)


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))

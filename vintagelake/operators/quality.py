"""Data quality rules: named SQL conditions that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError, InvalidKeysError

DROP = "drop"
WARN = "warn"

_MAX_ERROR_EXAMPLES = 5
_METRIC_TYPE = (
    "array<struct<rule_name:string,action:string,passed:bigint,failed:bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A condition that rows should meet. A null result counts as a failure."""

    name: str
    condition: str
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ConfigError(f"rule {self.name}: action must be {DROP!r} or {WARN!r}")

    def passes(self) -> Column:
        """Return a non-null boolean column indicating whether each row passes the rule."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


def not_null(*columns: str) -> tuple[Rule, ...]:
    """Build a ``<column>_not_null`` drop rule for each column."""
    return tuple(Rule(f"{name}_not_null", f"`{name}` IS NOT NULL") for name in columns)


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every drop rule. Warn rules are ignored."""
    return reduce(
        and_, (rule.passes() for rule in rules if rule.action == DROP), F.lit(True)
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the drop rules a row fails; empty for a valid row."""
    names = (F.when(~rule.passes(), rule.name) for rule in rules if rule.action == DROP)
    return F.concat_ws(",", *names)


def aggregate_rule_metrics(rules: Sequence[Rule]) -> Column:
    """Aggregate into an array with one ``struct<rule_name, action, passed, failed>`` per rule."""
    metrics = (
        F.struct(
            F.lit(rule.name),
            F.lit(rule.action),
            F.count_if(rule.passes()),
            F.count("*") - F.count_if(rule.passes()),
        )
        for rule in rules
    )
    return F.array(*metrics).cast(_METRIC_TYPE)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any aggregates in ``measures``.

    Keys containing a null do not identify a record, so they never count as duplicates.
    """
    extra_aggs = (measure.alias(name) for name, measure in (measures or {}).items())
    key_counts = df.groupBy(*keys).agg(
        F.count_if(~has_null(keys)).alias("row_count"), *extra_aggs
    )
    return key_counts.filter(F.col("row_count") > 1)


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return ~reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def require_unique_keys(df: DataFrame, keys: Sequence[str], dataset: str) -> DataFrame:
    """Return ``df`` unchanged, or raise with examples if any key is null or duplicated."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    invalid_keys = key_counts.filter((F.col("row_count") > 1) | has_null(keys))
    if examples := [row.asDict() for row in invalid_keys.take(_MAX_ERROR_EXAMPLES)]:
        raise InvalidKeysError(
            f"null or duplicate keys in {dataset}, for example {examples}"
        )
    return df

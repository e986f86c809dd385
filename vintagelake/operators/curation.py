"""Declarative curation: jobs are derived from the columns, keys and rules of a ``Dataset``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from vintagelake.errors import ConfigError
from vintagelake.functions import text
from vintagelake.operators import quality
from vintagelake.operators.cleaning import deduplicate_by_key, require_columns
from vintagelake.operators.grouping import Job, in_whole_groups

_PARSERS = {
    "text": text.clean,
    "upper": lambda raw_col: F.upper(text.clean(raw_col)),
    "int": lambda raw_col: text.to_whole_number(raw_col, "int"),
    "bigint": lambda raw_col: text.to_whole_number(raw_col, "bigint"),
    "double": text.to_finite_double,
}


@dataclass(frozen=True)
class Field:
    """A curated column's name, kind and, if named differently, raw source column.

    The kinds are ``text``, ``upper`` (upper-cased text), ``int``, ``bigint`` and ``double``.
    Spaces are trimmed; empty values and values that cannot be parsed as the kind become null.
    """

    name: str
    kind: str = "text"
    source: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _PARSERS:
            raise ConfigError(
                f"column {self.name}: kind must be one of {sorted(_PARSERS)}"
            )

    @property
    def raw_name(self) -> str:
        """The name of the raw column."""
        return self.source or self.name

    def parse(self, raw_type: DataType) -> Column:
        """Return an expression that cleans, casts and renames the raw column."""
        raw_col = F.col(f"`{self.raw_name}`")
        if self.kind in ("int", "bigint") and isinstance(raw_type, IntegralType):
            return raw_col.try_cast(self.kind).alias(self.name)
        return _PARSERS[self.kind](raw_col.cast("string")).alias(self.name)


@dataclass(frozen=True)
class Dataset:
    """Specification for curating raw data into one valid, typed row per key.

    Deduplication prefers rows that pass the drop rules, so an invalid duplicate never replaces a
    valid row. It then keeps the highest-ranked row, by ``prefer`` and the other fields in order.
    ``scope`` columns, such as a snapshot timestamp, pass through; each scope is curated separately.

    For a large materialized table, pass a subset of the keys as ``together`` where supported.
    ``in_whole_groups`` then partitions by those keys before deduplication, with the same result.
    """

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    rules: tuple[quality.Rule, ...] = ()
    prefer: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.keys:
            raise ConfigError(f"dataset {self.name} needs a key")
        if unknown_cols := sorted({*self.keys, *self.prefer} - set(self.columns)):
            raise ConfigError(f"dataset {self.name} has no columns {unknown_cols}")

    @property
    def columns(self) -> list[str]:
        """The curated column names, excluding scope columns."""
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        """The required raw column names, excluding scope columns."""
        return [field.raw_name for field in self.fields]

    def per(self, *scope: str) -> Dataset:
        """Return a copy that is curated separately for each value of the ``scope`` columns."""
        return replace(self, scope=scope)

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Return ``raw_df`` unchanged, or raise if a required column is missing."""
        return require_columns(raw_df, [*self.scope, *self.raw_columns], self.name)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Trim and cast every field without dropping any rows."""
        schema = self.check(raw_df).schema
        parsed_cols = (
            field.parse(schema[field.raw_name].dataType) for field in self.fields
        )
        return raw_df.select(*self.scope, *parsed_cols)

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass the drop rules, including duplicates."""
        return self.clean(raw_df).filter(quality.is_valid(self.rules))

    def survivors(
        self,
        raw_df: DataFrame,
        prunable: bool = False,
        together: Sequence[str] = (),
        then: Job | None = None,
    ) -> DataFrame:
        """Return each key's top-ranked row, valid or not, with ``raw_rows`` and ``valid_rows``.

        Uses a single aggregate, so duplicates of a hot key are combined before the shuffle.

        With ``prunable``, the first sort column is also computed as a plain maximum. A job that
        reads only that column gets a hash aggregate instead of a sort, but any other job shuffles
        it three times. See ``curate`` for ``then``.
        """
        sort_cols = [
            *self.prefer,
            *(c for c in self.columns if c not in {*self.keys, *self.prefer}),
        ]
        is_valid = F.col("_valid")
        agg_exprs = {
            name: F.max(F.struct(is_valid, *sort_cols))[name] for name in sort_cols
        }
        if sort_cols and prunable:
            first_sort_col = F.col(sort_cols[0])
            max_valid = F.max(F.when(is_valid, first_sort_col))
            agg_exprs[sort_cols[0]] = F.when(
                F.count_if(is_valid) > 0, max_valid
            ).otherwise(F.max(first_sort_col))

        def deduplicate(cleaned_df: DataFrame) -> DataFrame:
            survivors_df = (
                cleaned_df.withColumn("_valid", quality.is_valid(self.rules))
                # Put keys first: sorting is fastest with a high-cardinality leading column.
                .groupBy(*self.keys, *self.scope)
                .agg(
                    F.count("*").alias("raw_rows"),
                    F.count_if(is_valid).alias("valid_rows"),
                    *(expr.alias(name) for name, expr in agg_exprs.items()),
                )
                .select(*self.scope, *self.keys, "raw_rows", "valid_rows", *agg_exprs)
            )
            return survivors_df if then is None else then(survivors_df)

        return self._on_cleaned(raw_df, together, deduplicate)

    def keep_valid(self, survivors_df: DataFrame) -> DataFrame:
        """Return the rows of ``survivors_df`` that pass the drop rules, without count columns."""
        return survivors_df.filter("valid_rows > 0").select(*self.scope, *self.columns)

    def curate(
        self, raw_df: DataFrame, together: Sequence[str] = (), then: Job | None = None
    ) -> DataFrame:
        """Return one valid, typed row per scope and key: the valid ``survivors``, without counts.

        ``then`` is a follow-up transformation that runs in the same tasks, with no additional
        shuffle. It must not combine rows that differ in ``together``.
        """
        is_valid = quality.is_valid(self.rules)
        # With the scope last, ``then`` can process each key in time order without another sort.
        dedup_keys = (
            [*self.scope, *self.keys] if then is None else [*self.keys, *self.scope]
        )
        # Sorting is fastest with a high-cardinality leading column.
        dedup_keys.sort(key=lambda name: name not in together)

        def deduplicate(cleaned_df: DataFrame) -> DataFrame:
            curated_df = deduplicate_by_key(
                cleaned_df, dedup_keys, self.prefer, where=is_valid
            )
            return curated_df if then is None else then(curated_df)

        return self._on_cleaned(raw_df, together, deduplicate)

    def summarize(self, survivors_df: DataFrame) -> DataFrame:
        """Compute ``raw_rows``, ``rejected_rows``, ``curated_rows`` and ``rules`` metrics per scope.

        Rules are evaluated on each key's top-ranked row, so duplicates do not inflate their counts.
        """
        return survivors_df.groupBy(*self.scope).agg(
            F.lit(self.name).alias("dataset"),
            F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum(F.expr("raw_rows - valid_rows")), F.lit(0)).alias(
                "rejected_rows"
            ),
            F.count_if(F.col("valid_rows") > 0).alias("curated_rows"),
            quality.aggregate_rule_metrics(self.rules).alias("rules"),
        )

    def profile(self, raw_df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
        """Compute the ``summarize`` metrics from raw rows."""
        return self.summarize(self.survivors(raw_df, prunable=True, together=together))

    def rule_metrics(
        self, raw_df: DataFrame, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per scope and rule, with ``passed`` and ``failed`` from ``profile``."""
        return self.profile(raw_df, together).select(
            *self.scope, "dataset", F.inline("rules")
        )

    def with_failed_rules(self, raw_df: DataFrame) -> DataFrame:
        """Add ``failed_rules`` to the unmodified raw rows, listing the drop rules each one fails."""
        cleaned_df = self.per(*self.scope, "_raw").clean(
            raw_df.withColumn("_raw", F.struct("*"))
        )
        return cleaned_df.select(
            "_raw.*", quality.failed_rules(self.rules).alias("failed_rules")
        )

    def _on_cleaned(
        self, raw_df: DataFrame, together: Sequence[str], job: Job
    ) -> DataFrame:
        if unknown_keys := sorted(set(together) - {*self.scope, *self.keys}):
            raise ConfigError(f"dataset {self.name} has no keys {unknown_keys}")
        return in_whole_groups(self.clean(raw_df), together, job)

"""Configuration-driven source definitions.

A source is a ``[[source]]`` table in TOML::

    [[source]]
    name = "prices"                  # stored as onboarded.prices
    objects = '^prices\\.csv$'        # regex of objects to read; `sources` filters by source name
    channel = "downloads"            # or "responses"; defaults to both
    format = "delimited"             # or "json"
    options = { delimiter = ";" }    # also quoted and encoding; for json: array_field, strings_only
    keys = ["item"]
    history = 2                      # SCD type: 1 keeps the latest value, 2 every revision
    tracked = ["price"]              # change detection columns; defaults to all non-key columns
    delete_behaviors = ["delete"]    # "keep" retains keys that are missing from a delivery
    columns = [{ name = "item" }, { name = "price", kind = "double", source = "unit_price" }]
    rules = [{ name = "price_positive", condition = "price > 0", action = "drop" }]

Each delete behaviour writes to a separate table; ``keep`` writes to ``onboarded.keep.prices``.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError
from vintagelake.functions import payloads
from vintagelake.functions.text import join_sorted
from vintagelake.operators import quality
from vintagelake.operators.curation import Dataset, Field
from vintagelake.operators.history import HistorySpec
from vintagelake.sources import delimited
from vintagelake.sources.history_tables import Scd2Table, Scd1Table
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.tables import Lake

CHANNELS = ("downloads", "responses")
DELIVERY_KEY = [*OBJECT_KEY, "delivered_at"]
DELETE = "delete"

_ENCODINGS = ("UTF-8", "ISO-8859-1")
_FOLDERS = {DELETE: "onboarded", "keep": "onboarded.keep"}
_TABLE_TYPES = {1: Scd1Table, 2: Scd2Table}


@dataclass(frozen=True)
class DelimitedFormat(delimited.Dialect):
    """Delimited text with a header row. Columns are matched by normalised name."""

    name = "delimited"
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if not self.delimiter or self.encoding not in _ENCODINGS:
            raise ConfigError(
                f"delimited text needs a delimiter and an encoding of {_ENCODINGS}"
            )

    def judge(self, deliveries: DataFrame, dataset: Dataset) -> DataFrame:
        """Add an ``error`` column that flags null content or missing configured columns."""
        if self.encoding != "UTF-8":
            deliveries = deliveries.withColumn(
                "content", F.decode("content", self.encoding)
            )
        missing_columns = join_sorted(
            delimited.missing_names(F.col("content"), dataset.raw_columns, self)
        )
        schema_error = F.concat(
            F.lit("missing_columns: "), F.nullif(missing_columns, F.lit(""))
        )
        error = F.when(F.isnull("content"), "no_content").otherwise(schema_error)
        return deliveries.withColumn("error", error)

    def rows(self, valid_deliveries: DataFrame, dataset: Dataset) -> DataFrame:
        """Parse the deliveries into one raw row per data line."""
        return delimited.named_rows(valid_deliveries, dataset.raw_columns, self)


@dataclass(frozen=True)
class JsonFormat:
    """A JSON object with an array of records. Columns are matched by exact field name.

    With ``strings_only``, string columns accept only JSON strings; other values become null.
    """

    name = "json"
    array_field: str = "data"
    strings_only: bool = False

    def judge(self, deliveries: DataFrame, dataset: Dataset) -> DataFrame:
        """Replace ``content`` with its parsed records and set ``error`` for rejected payloads."""
        default_type = "string" if self.strings_only else "text"
        type_map = {"int": "int", "bigint": "bigint", "double": "text"}
        fields = {
            field.raw_name: type_map.get(field.kind, default_type)
            for field in dataset.fields
        }
        payload = payloads.read_records(F.col("content"), fields, self.array_field)
        error = F.nullif(F.col("content.verdict"), F.lit(payloads.ACCEPTED))
        parsed = deliveries.withColumn("content", payload)
        return parsed.withColumns({"error": error, "content": F.col("content.records")})

    def rows(self, valid_deliveries: DataFrame, dataset: Dataset) -> DataFrame:
        """Explode the deliveries into one raw row per record."""
        return valid_deliveries.select(*DELIVERY_KEY, F.inline("content"))


_FORMATS = {format_cls.name: format_cls for format_cls in (DelimitedFormat, JsonFormat)}


@dataclass(frozen=True)
class SourceConfig:
    """A source's settings for object selection, parsing, curation and history tracking."""

    dataset: Dataset
    format: DelimitedFormat | JsonFormat
    objects: str
    sources: str
    channel: str | None
    history_type: int
    tracked: tuple[str, ...]
    delete_behaviors: tuple[str, ...]

    def chooses(self) -> Column:
        """Return a predicate that matches this source's deliveries."""
        name_matches = F.col("source_name").rlike(self.sources)
        name_matches &= F.col("source_object").rlike(self.objects)
        return (
            name_matches & (F.col("channel") == self.channel)
            if self.channel
            else name_matches
        )

    def table(self, lake: Lake, behavior: str = DELETE) -> Scd2Table | Scd1Table:
        """Return this source's target table for the given delete behaviour."""
        apply_deletes = behavior == DELETE
        spec = HistorySpec(
            self.dataset.keys, self.tracked, "delivered_at", deletes=apply_deletes
        )
        target_table = lake.table(f"{_FOLDERS[behavior]}.{self.dataset.name}")
        return _TABLE_TYPES[self.history_type](target_table, spec.per(*OBJECT_KEY))


def parse_config(text: str) -> list[SourceConfig]:
    """Parse the ``[[source]]`` tables of a TOML document, rejecting missing or unknown settings."""
    try:
        configs = [
            _build_source_config(**entry)
            for entry in tomllib.loads(text).get("source", [])
        ]
    except (TypeError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"unusable source configuration: {error}") from error
    if len({config.dataset.name for config in configs}) < len(configs):
        raise ConfigError("every source needs a name of its own")
    return configs


def _build_source_config(
    *,
    name: str,
    format: str,
    keys: Sequence[str],
    columns: Sequence[Mapping],
    history: int,
    objects: str = "",
    sources: str = "",
    channel: str | None = None,
    options: Mapping | None = None,
    tracked: Sequence[str] | None = None,
    delete_behaviors: Sequence[str] = (DELETE,),
    prefer: Sequence[str] = (),
    rules: Sequence[Mapping] = (),
) -> SourceConfig:
    if not name.isidentifier():
        raise ConfigError(
            f"source {name!r}: a name may hold only letters, digits and underscores"
        )
    if format not in _FORMATS:
        raise ConfigError(f"source {name}: format must be one of {sorted(_FORMATS)}")
    if history not in _TABLE_TYPES:
        raise ConfigError(
            f"source {name}: history must be one of {sorted(_TABLE_TYPES)}"
        )
    if channel not in (*CHANNELS, None):
        raise ConfigError(f"source {name}: channel must be one of {CHANNELS}")
    if not delete_behaviors or not _FOLDERS.keys() >= set(delete_behaviors):
        raise ConfigError(
            f"source {name}: delete_behaviors must list some of {sorted(_FOLDERS)}"
        )
    dataset = Dataset(
        name,
        fields=tuple(Field(**column) for column in columns),
        keys=tuple(keys),
        rules=(*quality.not_null(*keys), *(quality.Rule(**rule) for rule in rules)),
        prefer=tuple(prefer),
        scope=tuple(DELIVERY_KEY),
    )
    non_key_columns = [column for column in dataset.columns if column not in keys]
    tracked = non_key_columns if tracked is None else tracked
    if invalid_columns := sorted(set(tracked) - set(non_key_columns)):
        raise ConfigError(f"source {name}: cannot track {invalid_columns}")
    parser = _FORMATS[format](**(options or {}))
    behaviors = tuple(dict.fromkeys(delete_behaviors))
    delivery_filters = objects, sources, channel
    return SourceConfig(
        dataset, parser, *delivery_filters, history, tuple(tracked), behaviors
    )

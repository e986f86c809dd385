"""Versioned Parquet tables, with a new numbered directory for every commit.

Parquet cannot be updated in place, and overwriting a directory that is being read loses data on
failure. Instead, a job writes a new version directory and commits it by adding a marker file::

    silver/observations/v000002/part=open/*.parquet
    silver/observations/v000002/part=closed/*.parquet
    silver/observations/v000002/_commit.json

Readers ignore directories without a commit marker. All parts of a version become visible together,
so a job can commit its new state and its log atomically. Tables assume a single writer: a job that
detects a concurrent commit aborts its own, but there is no lock.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vintagelake.errors import MissingTableError, WriteConflictError
from vintagelake.sources.folders import Folder
from vintagelake.sources.scratch import make_unique_scratch_path

ROWS_PART = "rows"

_COMMIT_MARKER = "_commit.json"
_VERSION_DIR_PATTERN = re.compile(r"v(\d{6,})")


def create_literal_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Missing columns default to null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass
class TableVersion:
    """A single table version, with the writer's commit metadata in ``notes``.

    ``parts`` maps each part to its schema and the version numbers that hold its rows: one for an
    overwritten part, many for an append-only log. Readers only need the latest commit marker.
    """

    table: VersionedTable
    number: int
    notes: dict
    parts: dict

    def locations(self, part: str = ROWS_PART) -> list[str]:
        """Return the Parquet directories that make up a part, oldest first."""
        if part not in self.parts:
            raise MissingTableError(f"no {part} have been stored at {self.table.uri}")
        return [
            f"{self.table.uri}/{_format_version_dir(n)}/part={part}"
            for n in self.parts[part]["versions"]
        ]

    def written_in(self, part: str = ROWS_PART) -> int:
        """Return the number of the last version that wrote to a part, or 0 if none has."""
        return self.parts[part]["versions"][-1] if part in self.parts else 0

    def read(self, part: str = ROWS_PART) -> DataFrame:
        """Read a part as of this version."""
        return self._scan(part, self.locations(part))

    def write(
        self, rows: DataFrame, part: str = ROWS_PART, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a part with ``rows`` and return them, read back from storage."""
        self.parts.pop(part, None)
        return self._store(rows, part, partition_by)

    def append(self, rows: DataFrame, part: str = ROWS_PART) -> DataFrame:
        """Append ``rows`` to a part and return only those rows, read back from storage."""
        return self._store(rows, part)

    def write_apart(
        self,
        rows: DataFrame,
        part_col: Column,
        replace: Sequence[str],
        append: Sequence[str] = (),
    ) -> None:
        """Write each row to the part named by ``part_col``, in a single partitioned write."""
        version_dir = Folder(
            self.table.spark, f"{self.table.uri}/{_format_version_dir(self.number)}"
        )
        rows.withColumn("part", part_col).write.parquet(
            version_dir.uri, "append", partitionBy="part"
        )
        for part in replace:
            self.parts.pop(part, None)
        for part in (*replace, *append):
            version_dir.make(f"part={part}")
            self._register(part, rows)

    def _store(
        self, rows: DataFrame, part: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._register(part, rows)
        path = self.locations(part)[-1]
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._scan(part, [path])

    def _register(self, part: str, rows: DataFrame) -> None:
        prior_versions = self.parts.get(part, {}).get("versions", [])
        self.parts[part] = {
            "schema": rows.schema.jsonValue(),
            "versions": [*prior_versions, self.number],
        }

    def _scan(self, part: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.parts[part]["schema"])
        return self.table.spark.read.schema(schema).parquet(*paths)


class VersionedTable:
    """A Parquet table with immutable versions. Existing files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_committed(self._numbers()) is not None

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        if version := self._newest_committed(self._numbers()):
            return version
        raise MissingTableError(f"no table has been stored at {self.uri}")

    def read(self, part: str = ROWS_PART) -> DataFrame:
        """Read a part as of the latest commit."""
        return self.latest().read(part)

    def read_or_empty(self, schema: str, part: str = ROWS_PART) -> DataFrame:
        """Read a part's ``schema`` columns, or return an empty DataFrame if it does not exist."""
        version = self._newest_committed(self._numbers())
        empty_df = create_empty_df(self.spark, schema)
        part_exists = version is not None and part in version.parts
        return version.read(part).select(*empty_df.columns) if part_exists else empty_df

    def write(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table's rows in one commit and return them, read back from storage."""
        with self.next_version(**notes) as version:
            return version.write(rows)

    def append(self, rows: DataFrame, part: str = ROWS_PART) -> DataFrame:
        """Append ``rows`` in one commit and return only those rows, read back from storage."""
        with self.next_version() as version:
            return version.append(rows, part)

    @contextmanager
    def next_version(self, **notes: object) -> Iterator[TableVersion]:
        """Open the next version; it is committed only if the ``with`` block exits normally."""
        version_numbers = self._numbers()
        base_version = self._newest_committed(version_numbers)
        # Skip version numbers used by failed runs, so their directories never need cleanup.
        next_number = max(version_numbers, default=0) + 1
        version = TableVersion(
            self, next_number, notes, dict(base_version.parts) if base_version else {}
        )
        yield version
        if self._newest_committed(self._numbers()) != base_version:
            raise WriteConflictError(f"another job has changed {self.uri}")
        marker_json = json.dumps({"notes": version.notes, "parts": version.parts})
        self._folder.publish_text(
            f"{_format_version_dir(version.number)}/{_COMMIT_MARKER}", marker_json
        )

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_DIR_PATTERN.fullmatch, self._folder.names())
        return [int(match[1]) for match in matches if match]

    def _newest_committed(self, version_numbers: list[int]) -> TableVersion | None:
        for number in sorted(version_numbers, reverse=True):
            marker_path = f"{_format_version_dir(number)}/{_COMMIT_MARKER}"
            if self._folder.holds(marker_path):
                return TableVersion(
                    self, number, **json.loads(self._folder.read_text(marker_path))
                )
        return None


class Lake:
    """The data lake's root directory, containing raw files and the tables of all layers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared checkpoint directory."""
        return cls(spark, make_unique_scratch_path(spark, "lake"))

    def location(self, name: str) -> str:
        """The folder for a dotted name such as ``silver.series``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> VersionedTable:
        """The table with a dotted name such as ``silver.series``, stored yet or not."""
        return VersionedTable(self.spark, self.location(name))


def _format_version_dir(number: int) -> str:
    return f"v{number:06d}"

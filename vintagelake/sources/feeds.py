"""Response validation and record parsing for polled JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions import payloads
from vintagelake.functions.text import content_hash
from vintagelake.operators.cleaning import deduplicate_by_key
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.scratch import checkpoint_dataframe

POLL_KEY = [*OBJECT_KEY, "fetched_at"]

_POPULATION_FIELDS = {
    "Nation": "string",
    "Nation ID": "string",
    "Year": "int",
    "Population": "bigint",
}


def with_verdict(responses: DataFrame) -> DataFrame:
    """Validate each ``body`` and add the ``verdict`` and ``record_count`` columns."""
    validation = payloads.inspect_payload(F.col("body"), canonical=False)
    validated = responses.withColumn("_payload", validation)
    return validated.select(
        *responses.columns, "_payload.verdict", "_payload.record_count"
    )


def with_canonical_form(responses: DataFrame, array_field: str = "data") -> DataFrame:
    """Add ``verdict``, ``record_count``, and ``canonical_json`` with its hash and size."""
    validation = payloads.inspect_payload(F.col("body"), array_field)
    validated = responses.withColumn("_payload", validation)
    return validated.select(*responses.columns, "_payload.*").withColumns(
        {
            "content_hash": content_hash("canonical_json"),
            "source_size": F.octet_length("canonical_json").cast("long"),
        }
    )


def deduplicate_accepted_polls(validated: DataFrame) -> DataFrame:
    """Keep the accepted response with the highest ``response_id`` per feed and fetch time."""
    return deduplicate_by_key(
        validated, POLL_KEY, ["response_id"], F.col("verdict") == payloads.ACCEPTED
    )


def get_latest_accepted(responses: DataFrame) -> DataFrame:
    """Return the ID and size of each feed's latest accepted response, by fetch time then ID."""
    size = F.octet_length("body").alias("size")
    validated = with_verdict(responses).select(
        *POLL_KEY, "response_id", "verdict", size
    )
    order_by = ["fetched_at", "response_id"]
    is_accepted = F.col("verdict") == payloads.ACCEPTED
    latest = deduplicate_by_key(validated, OBJECT_KEY, order_by, is_accepted)
    return checkpoint_dataframe(latest.select("response_id", "size"))


def with_population_records(responses: DataFrame, landed: bool = False) -> DataFrame:
    """Replace ``body`` with its ``verdict`` and, for accepted responses, its typed ``records``."""
    payload = payloads.read_records(F.col("body"), _POPULATION_FIELDS, landed=landed)
    parsed = responses.withColumn("_payload", payload)
    return parsed.select(*responses.drop("body").columns, "_payload.*")


def explode_population_records(parsed: DataFrame) -> DataFrame:
    """Explode the ``records`` array from ``with_population_records`` into one row per record."""
    fields = F.inline("records").alias("nation", "nation_id", "year", "population")
    return parsed.select(*parsed.drop("verdict", "records").columns, fields)

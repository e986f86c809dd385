"""Enforce ``doc_id`` uniqueness for the steps that filter documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.columns import named
from vintagelake.operators.joins import Lookup, join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and, for each id, keep the row whose ``text`` sorts last.

    Ties are broken by the other columns, so the result is independent of row order. Only ids are
    counted, and full rows are shuffled only for duplicate ids, one per id per task.
    """
    documents = documents.filter(F.isnotnull("doc_id"))
    counts_df = documents.groupBy("doc_id").count()
    duplicate_ids_df = checkpoint_dataframe(
        counts_df.filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return documents
    lookup = Lookup.measure(duplicate_ids_df)
    unique_df, duplicates_df = (
        join_lookup(documents, lookup, ["doc_id"], how, spread_by=["text"])
        for how in ("left_anti", "left_semi")
    )
    columns = list(map(named, documents.columns))
    row = F.struct(*columns)
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return unique_df.select(*columns).union(
        duplicates_df.groupBy("doc_id").agg(max_row).select("row.*")
    )

"""Detect renamed and mirrored files by matching content hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.text import content_hash
from vintagelake.operators.components import connected_components
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.scratch import checkpoint_dataframe


def group_by_shared_content(downloads: DataFrame) -> DataFrame:
    """Group objects that are linked, directly or transitively, by versions with identical content.

    Each object gets its group's minimum object key as the root, plus the ``group_size``. Empty
    content creates no links. Graph nodes are content hashes rather than objects: a file with a
    million mirrors is one node, and only changed objects add edges, one per additional version.
    """
    non_empty_hash = F.when(
        F.octet_length("content") > 0, F.unhex(content_hash("content"))
    )
    versions = checkpoint_dataframe(
        downloads.select(*OBJECT_KEY, non_empty_hash.alias("hash")).distinct()
    )
    objects = checkpoint_dataframe(
        versions.groupBy(*OBJECT_KEY).agg(F.min("hash").alias("node"))
    )
    edges = join_lookup(versions, objects, OBJECT_KEY, spread_by=["hash"]).select(
        "node", "hash"
    )

    with_components = join_lookup(
        objects, connected_components(edges), ["node"], spread_by=OBJECT_KEY
    )
    members = with_components.select(
        *OBJECT_KEY, F.coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*OBJECT_KEY)).alias("root"), F.count("*").alias("size")
    )
    return join_lookup(
        members, checkpoint_dataframe(groups), ["component"], spread_by=OBJECT_KEY
    ).select(
        *OBJECT_KEY,
        F.coalesce("root.source_name", "source_name").alias("root_source"),
        F.coalesce("root.source_object", "source_object").alias("root_object"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )

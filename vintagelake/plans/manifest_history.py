"""Build the manifest history from CDC records, tracking which raw file was current at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.history import HistorySpec
from vintagelake.plans import audit
from vintagelake.plans.manifest import REMOVED
from vintagelake.sources.history_tables import CdcHistoryTable
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.tables import Lake

MANIFEST_HISTORY = "audit.manifest_history"

_FILE_HISTORY_SPEC = HistorySpec(
    tuple(OBJECT_KEY), ("content_hash", "volume_path"), "last_seen_dt"
)


def update_history(lake: Lake, manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply manifest rows and updates in ``last_seen_dt`` order, and return the stored history.

    A ``removed`` status is treated as a delete. On timestamp ties, updates take precedence over
    manifest rows, and higher update IDs over lower ones. Records with a null ``last_seen_dt`` are
    quarantined in ``audit.unsequenced_records``.
    """
    records = manifest.unionByName(updates, allowMissingColumns=True)
    unsequenced = records.filter(F.isnull(_FILE_HISTORY_SPEC.version)).distinct()
    audit.append_new_findings(lake, "unsequenced_records", unsequenced)
    table = lake.table(MANIFEST_HISTORY)
    is_delete = F.col("status") == REMOVED
    return CdcHistoryTable(table, _FILE_HISTORY_SPEC, is_delete, ["update_id"]).apply(
        records
    )

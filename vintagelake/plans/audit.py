"""Write findings to audit tables and log them for operators."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.tables import Lake, create_literal_df

MODEL_METRICS = "audit.model_metrics"

_METRICS_SCHEMA = "model string, metric string, value double"

log = logging.getLogger("vintagelake")


def write_findings(lake: Lake, name: str, findings: DataFrame) -> DataFrame:
    """Write ``findings`` to ``audit.<name>``, warn if there are any, and return the stored rows."""
    table = lake.table(f"audit.{name}")
    stored = table.write(findings)
    log_findings(stored, name.replace("_", " "), table.uri)
    return stored


def append_new_findings(lake: Lake, name: str, findings: DataFrame) -> None:
    """Append any ``findings`` not already in ``audit.<name>`` and log a warning about them."""
    table = lake.table(f"audit.{name}")
    new_findings = findings.subtract(table.read()) if table.exists() else findings
    if not new_findings.isEmpty():
        log_findings(table.append(new_findings), name.replace("_", " "), table.uri)


def report_renamed_files(lake: Lake, receipts: DataFrame) -> None:
    """Record the actual path of each file that could not be stored under its original name."""
    renamed = receipts.select(*OBJECT_KEY, "volume_path", "stored_as").dropna(
        subset="stored_as"
    )
    append_new_findings(lake, "renamed_files", renamed)


def log_findings(
    findings: DataFrame, label: str, location: str, reason_col: str | None = None
) -> None:
    """Log a warning with the count and location of stored findings, if there are any.

    ``reason_col`` optionally names a low-cardinality column to group the counts by.
    """
    if reason_col is None:
        counts = findings.count()
    else:
        counts = dict(sorted(findings.groupBy(reason_col).count().collect()))
    if counts:
        log.warning("%s: %s, see %s", label, counts, location)


def record_metrics(lake: Lake, model: str, metrics: Mapping[str, float | None]) -> None:
    """Log a model's holdout metrics and append them to ``audit.model_metrics``."""
    log.info("%s on held-out data: %s", model, dict(metrics))
    rows = [
        {"model": model, "metric": name, "value": value}
        for name, value in metrics.items()
    ]
    lake.table(MODEL_METRICS).append(
        create_literal_df(lake.spark, _METRICS_SCHEMA, rows)
    )

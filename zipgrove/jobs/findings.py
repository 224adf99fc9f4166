"""Data quality reports for rows that a job can process but that need manual review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation

from zipgrove.operators.aggregates import count_rows, require_no_violations
from zipgrove.sources.warehouse import Warehouse
from zipgrove.tables import Table

log = logging.getLogger(__name__)


def report_findings(
    warehouse: Warehouse,
    table: Table,
    findings_df: DataFrame,
    description: str,
    strict: bool = False,
) -> None:
    """Overwrite `table` with this run's findings. If any exist, log the count; fail if `strict`."""
    observation = Observation()
    stored_df = warehouse.replace(table, findings_df.observe(observation, count_rows()))
    if row_count := observation.get["row_count"]:
        log.warning("%d %s; see table %s", row_count, description, table.name)
        if strict:
            require_no_violations(stored_df, description)

"""Upsert row-level edits into the stored log and maintain its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.edits import (
    edits_to_versions,
    log_to_versions,
    build_row_history,
    get_superseding_versions,
)
from matledger.schemas import CELL_COLUMNS
from matledger.sources.keyed import KeyedTable
from matledger.sources.warehouse import Snapshot, Warehouse

# Deletes are kept as tombstones so that an older, late-arriving edit cannot restore the row.
LOG_VERSIONS = KeyedTable("log_versions", ("row_no",))
LOG_HISTORY = "log_history"


def initialize_log(warehouse: Warehouse, log_df: DataFrame) -> None:
    """Store the base log that edits are merged into, unless it already exists."""
    with warehouse.publishing() as txn:
        if LOG_VERSIONS.name not in txn:
            LOG_VERSIONS.upsert(txn, log_to_versions(log_df))


def merge_edits(warehouse: Warehouse, edits_df: DataFrame) -> None:
    """Merge edits into the stored log. Batches may arrive out of order or be replayed."""
    with warehouse.publishing() as txn:
        current_df = LOG_VERSIONS.read(
            txn, matching=edits_df.select("row_no").distinct()
        )
        updates_df = get_superseding_versions(edits_to_versions(edits_df), current_df)
        LOG_VERSIONS.upsert(txn, updates_df.drop("replaced"))


def read_log(snapshot: Snapshot) -> DataFrame:
    """Return the log with edits applied, including the ``last_edit_id`` of each edited row."""
    active_df = LOG_VERSIONS.read(snapshot).filter(~F.col("is_delete"))
    return active_df.select(
        "row_no", "sheet_id", *CELL_COLUMNS, F.col("edit_id").alias("last_edit_id")
    )


def rebuild_history(
    warehouse: Warehouse, log_df: DataFrame, edits_df: DataFrame
) -> None:
    """Overwrite ``log_history`` with every version of each edited row."""
    with warehouse.publishing() as txn:
        txn.replace(LOG_HISTORY, build_row_history(log_df, edits_df))

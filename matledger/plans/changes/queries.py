"""Change queries. Those that modify a table write to a scratch copy and read the result back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.jobs import edits, marts
from matledger.jobs.backfill import BACKFILL_RUNS, backfill_loads
from matledger.jobs.loads import preview_refresh
from matledger.jobs.setup import create_tables
from matledger.jobs.upkeep import (
    summarize_orphan_rows,
    quarantine_orphan_rows,
    repair_double_counts,
)
from matledger.operators.repairs import compare_repair_counts
from matledger.schemas import MOVE
from matledger.sources.tables import open_tables, create_scratch_warehouse


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which stored classes a load of the log would add, remove or change.

    A dry run to review before a reload. One row per old or new visit of the sheets that would
    load. For a visit on both sides, three flags indicate whether its notes, positions or moves
    differ; slot order is ignored, but duplicates count.
    """
    tables = open_tables(spark, data_dir)
    return preview_refresh(tables["attendance_log"], tables)


def merge_log_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edits into the log, applying each row's latest edit regardless of arrival order.

    Edits are ordered by device time and then by id. A delete removes the row, and any other edit
    upserts the full row. Cells are not validated. ``last_edit_id`` is null for rows that were
    never edited.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "merge")
    edits.initialize_log(warehouse, tables["attendance_log"])
    edits.merge_edits(warehouse, tables["log_edits"])
    return edits.read_log(warehouse.snapshot())


def backfill_weekly_loads(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 12)
) -> DataFrame:
    """Backfill missed weekly runs, and return each run's outcome for every sheet it processed.

    Runs are scheduled at noon New York time, weekly from ``first_day``, and read the log with the
    edits received by then. The first run processes all sheets in the log, and every run processes
    those with new edits. A sheet is either ``loaded``, or has ``failed`` and keeps its existing
    facts; the counts are its row counts after that run.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "backfill")
    create_tables(warehouse, tables)
    backfill_loads(warehouse, tables["attendance_log"], tables["log_edits"], first_day)
    return warehouse.snapshot()[BACKFILL_RUNS]


def log_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each edited row, for auditing past reports.

    The original row is version 1, with no ``edit_id`` or ``valid_from``. Each edit closes the
    previous version and, unless it is a delete, opens a new one. Redelivered edits are
    deduplicated.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "history")
    edits.rebuild_history(warehouse, tables["attendance_log"], tables["log_edits"])
    return warehouse.snapshot()[edits.LOG_HISTORY]


def incremental_mart_update(
    spark: SparkSession, data_dir: str, batch_from: date = date(2024, 10, 16)
) -> DataFrame:
    """Build the attendance mart from classes before ``batch_from``, then merge in the rest.

    The update reads only the new classes and the stored mart, but matches a full rebuild.
    ``change`` marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "running-mart")
    attendance = tables["class_attendance"]
    classes = tables["class_catalog"]
    is_new = F.col("date") >= batch_from
    marts.merge_attendance_batch(
        warehouse, f"before {batch_from}", attendance.filter(~is_new), classes
    )
    marts.merge_attendance_batch(
        warehouse, f"from {batch_from}", attendance.filter(is_new), classes
    )
    return marts.read_running_mart(warehouse.snapshot())


def repair_double_counted_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts for moves with duplicate catalog names, and compare counts before and after.

    Within a visit, a move's true count is the highest row count among the ids that share its name.
    One row per move name and year; a move entered in two slots still counts twice.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "repair")
    repair_double_counts(warehouse, tables, MOVE)
    return compare_repair_counts(tables, warehouse.snapshot(), MOVE)


def repair_dangling_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan fact rows whose class, skill or attendance does not exist.

    One row per fact table and sheet, counting the rows retained and those quarantined under the
    first reason that applies. Afterwards the stored facts satisfy all their declared foreign keys.
    """
    warehouse = create_scratch_warehouse(spark, "repair")
    quarantine_orphan_rows(warehouse, open_tables(spark, data_dir))
    return summarize_orphan_rows(warehouse.snapshot())

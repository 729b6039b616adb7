"""End-to-end loads, followed by their individual steps for debugging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.functions import cells
from matledger.jobs import catalogs, loads
from matledger.jobs.setup import create_tables
from matledger.jobs.weekly import run_weekly
from matledger.operators import facts, log
from matledger.operators.marts import union_marts
from matledger.plans import DEFAULT_LOAD_TIME
from matledger.schemas import CELL_COLUMNS, MOVE, POSITION, SkillKind, get_skill_kind
from matledger.sources.tables import open_tables, read_table, create_scratch_warehouse

EXAMPLE_ADDITIONS = {
    "move": [
        {"name": name, "type": "Throw"}
        for name in ("Lantern Spin", "Twin Bellows", "Tinker's Latch", "Millstone Drop")
    ],
    "position": [{"name": "Bellows Seat"}],
    "class": [
        {"name": "free rounds", "type": "Solo", "duration": 60, "location": "Online"}
    ],
}


def weekly_refresh(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Do the whole weekly run (setup, load, marts) and return every athlete's stored marts.

    This is what a scheduler starts so that the dashboard follows the sheets. The stored tables fill
    a new warehouse, each faultless sheet of the log replaces its facts, and the marts are rebuilt.
    Rows are as in ``materialize_marts``. A second run leaves them the same.
    """
    root = create_scratch_warehouse(spark, "weekly").root
    warehouse = run_weekly(
        spark, open_tables(spark, data_dir), root, load_time=load_time
    )
    return union_marts(warehouse.snapshot())


def full_refresh(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Overwrite the facts of each valid sheet in the log and return every sheet's load status.

    One row per existing or incoming sheet. ``status`` is ``loaded``, ``failed`` (an invalid date,
    an unknown name or a duplicate visit) or ``kept`` (not in the incoming log). Only loaded sheets
    have ``deleted_rows``. The other counts come from the published fact tables.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "refresh")
    create_tables(warehouse, tables)
    loads.refresh_sheets(warehouse, tables["attendance_log"], load_time)
    return loads.summarize_refresh(
        tables["attendance_log"], tables, warehouse.snapshot()
    )


def extend_catalogs(
    spark: SparkSession,
    data_dir: str,
    additions: catalogs.CatalogAdditions = EXAMPLE_ADDITIONS,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Add catalog entries and load the log, so sheets that failed on those names pass validation.

    One row per ``catalog`` and entry. New entries are marked ``added`` and get ids above the
    current maximum; existing names are skipped. ``num_fact_rows`` counts the entry's attendance,
    move or position rows after the load.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "extended")
    create_tables(warehouse, tables)
    catalogs.extend_catalogs(warehouse, additions, load_time)
    loads.refresh_sheets(warehouse, tables["attendance_log"], load_time)
    return catalogs.summarize_catalog_usage(tables, warehouse.snapshot())


def load_class_attendance(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Fully reload the attendance fact table from the valid sheets.

    One row per visit, with the load timestamp. A class name that maps to two ids produces two
    visits, and empty notes become null.
    """
    return _reload_table(spark, data_dir, "class_attendance", load_time)


def load_moves_practiced(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Fully reload the moves fact table from the valid sheets, with ids starting at 1.

    One row per non-empty slot and matching catalog id, so a move entered twice counts twice. Ids
    are consecutive, assigned by slot number and then by log order.
    """
    return _reload_table(spark, data_dir, MOVE.fact, load_time)


def load_positions_practiced(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Fully reload the positions fact table from the valid sheets, with ids starting at 1.

    Rows and ids follow the same rules as in ``load_moves_practiced``.
    """
    return _reload_table(spark, data_dir, POSITION.fact, load_time)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept the valid rows and return the quarantined rows with their rejection reasons.

    Validation is per row, so one typo does not block a whole sheet. The reasons are ``bad_date``,
    ``unknown_class``, ``unknown_position`` and ``unknown_move``. When a visit has several otherwise
    valid rows, all but the first are rejected as ``repeated``.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "quarantine")
    loads.quarantine_rows(warehouse, tables["attendance_log"], tables)
    quarantine_df = warehouse.snapshot()[loads.QUARANTINE]
    return quarantine_df.select("row_no", "sheet_id", "date", "class", "reasons")


def append_new_attendance(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Append new visits to the attendance table and return it, leaving existing rows unchanged.

    A cheap incremental load between full refreshes. Rows need a valid date and a known class; slots
    are not validated. Deduplication keeps the first row per visit, and reruns are idempotent.
    """
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "append")
    create_tables(warehouse, tables, ["class_attendance"])
    loads.append_attendance(
        warehouse, tables["attendance_log"], tables["class_catalog"], load_time
    )
    return warehouse.snapshot()["class_attendance"]


def normalize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert blank cells to null, parse dates and look up class ids, keeping all log rows.

    This is the first step of every load. Text is never trimmed or case-folded. Invalid dates and
    the ids of unmatched classes are null, and a name that maps to two ids produces two rows.
    """
    tables = open_tables(spark, data_dir)
    return log.normalize_log(tables["attendance_log"], tables["class_catalog"])


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log's blank cells to null, leaving all other values unchanged."""
    cleaned_df = log.blank_cells_to_null(read_table(spark, data_dir, "attendance_log"))
    return cleaned_df.select("row_no", "sheet_id", *CELL_COLUMNS)


def parse_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string alongside its parsed date."""
    log_df = read_table(spark, data_dir, "attendance_log")
    return log_df.select(
        "row_no", "date", cells.parse_log_date(F.col("date")).alias("day")
    )


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's class name with every matching catalog id, or null if unmatched."""
    tables = open_tables(spark, data_dir)
    resolved_df = log.resolve_ids(
        tables["attendance_log"], tables["class_catalog"], "class"
    )
    return resolved_df.select("row_no", "class", "class_id")


def unpivot_slots(
    spark: SparkSession, data_dir: str, skill_type: str = "move"
) -> DataFrame:
    """Unpivot the log to one row per slot, including empty slots."""
    log_df = read_table(spark, data_dir, "attendance_log")
    return log.unpivot_slots(
        log_df, get_skill_kind(skill_type), keep=["row_no", "sheet_id"]
    )


def drop_empty_slots(
    spark: SparkSession, data_dir: str, skill_type: str = "move"
) -> DataFrame:
    """Unpivot the log to one row per non-empty slot."""
    log_df = read_table(spark, data_dir, "attendance_log")
    return log.unpivot_filled_slots(
        log_df, get_skill_kind(skill_type), keep=["row_no", "sheet_id"]
    )


def attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage attendance rows from the full log, before invalid sheets are rejected."""
    return facts.attendance_rows(normalize_log(spark, data_dir), keep=["row_no"])


def staged_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage move rows from the full log, before invalid sheets are rejected."""
    return _stage_skill_rows(spark, data_dir, MOVE)


def staged_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage position rows from the full log, before invalid sheets are rejected."""
    return _stage_skill_rows(spark, data_dir, POSITION)


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to the staged move rows, in slot and sheet order."""
    return facts.assign_skill_row_ids(staged_moves(spark, data_dir), MOVE)


def audit_columns(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Add audit columns with the load timestamp to the staged attendance rows."""
    return facts.add_audit_columns(attendance_rows(spark, data_dir), load_time)


def _reload_table(
    spark: SparkSession, data_dir: str, table: str, load_time: datetime
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "reload")
    loads.reload_fact(warehouse, table, tables["attendance_log"], tables, load_time)
    return warehouse.snapshot()[table]


def _stage_skill_rows(
    spark: SparkSession, data_dir: str, skill: SkillKind
) -> DataFrame:
    catalog_df = read_table(spark, data_dir, skill.catalog)
    return facts.build_skill_rows(
        normalize_log(spark, data_dir), catalog_df, skill, keep=["row_no"]
    )

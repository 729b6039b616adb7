"""Streaming ingestion of log rows and export files into fact tables."""

from __future__ import annotations

from datetime import UTC, datetime
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.jobs.exports import (
    EXPORT_FAULTS,
    RECORD_ORDER,
    validate_worksheets,
    scan_worksheets,
)
from matledger.jobs.loads import QUARANTINE, prune_catalogs, replace_sheets
from matledger.jobs.setup import add_missing_tables
from matledger.operators.facts import stage_combined_facts
from matledger.operators.log import normalize_log
from matledger.operators.stacking import union_by_name
from matledger.operators.validation import faulty_rows
from matledger.operators.worksheets import SNAPSHOT_ORDER, get_record_rows
from matledger.schemas import CATALOG_TABLES, Tables
from matledger.sources.export_files import find_empty_export_files
from matledger.sources.keyed import KeyedTable
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction, Snapshot
from matledger.streaming.arrivals import Inbox
from matledger.streaming.publishing import StreamJob

LOG_FACTS = "log_facts"
EMPTY_EXPORTS = "empty_exports"
EXPORT_STATUS = KeyedTable("export_status", ("sheet_id",))


def log_ingest(log: DataFrame, catalogs: Tables) -> StreamJob:
    """Build a job that appends valid rows' facts to ``log_facts`` and quarantines invalid rows."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        invalid_df = faulty_rows(batch_df, catalogs)
        normalized_df = normalize_log(
            batch_df.join(invalid_df, "row_no", "anti"), catalogs["class_catalog"]
        )
        facts = stage_combined_facts(normalized_df, catalogs)
        txn.append_all(
            {LOG_FACTS: facts, QUARANTINE: batch_df.join(invalid_df, "row_no")}
        )

    return StreamJob("log_ingest", log, apply_batch, itemgetter(LOG_FACTS))


def export_refresh(landing_zone: Inbox, catalogs: Tables) -> StreamJob:
    """Build a job that loads each sheet's latest valid CSV file, regardless of arrival order.

    The job produces the same six base tables as a batch load: ``catalogs`` are copied in at the
    start, and each batch atomically replaces its sheets' rows in the three fact tables.
    ``export_status`` records each sheet's current file, and ``export_faults`` the validation errors.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        add_missing_tables(
            txn, {table: catalogs[table] for table in CATALOG_TABLES.values()}
        )
        parsed_df = scan_worksheets(
            batch_df.union(_find_new_empty_files(txn, landing_zone))
        )
        pruned_catalogs = prune_catalogs(get_record_rows(parsed_df), txn)
        files, records, errors = validate_worksheets(parsed_df, pruned_catalogs)
        errors = materialize(errors, "export-faults")
        status = materialize(
            _compute_export_status(txn, files, errors), "export-status"
        )
        EXPORT_STATUS.upsert(txn, status)
        txn.append(EXPORT_FAULTS, errors)
        updated_sheets = status.join(files, "export_id", "semi")
        latest_records = records.join(status, "export_id", "semi")
        replace_sheets(
            txn,
            updated_sheets,
            latest_records,
            RECORD_ORDER,
            datetime.now(UTC),
            pruned_catalogs,
        )

    settings = landing_zone.listing_settings()
    return StreamJob(
        "export_refresh",
        landing_zone.exports(),
        apply_batch,
        export_summary,
        settings=settings,
    )


def export_summary(snapshot: Snapshot) -> DataFrame:
    """Return each sheet's file counts, current export and attendance row count."""
    attendance = snapshot["class_attendance"]
    row_counts = attendance.groupBy("sheet_id").agg(
        F.count("*").alias("attendance_rows")
    )
    status = EXPORT_STATUS.read(snapshot).drop("exported_at")
    return status.join(row_counts, "sheet_id", "left").fillna(0, ["attendance_rows"])


def _find_new_empty_files(txn: Transaction, landing_zone: Inbox) -> DataFrame:
    """Record and return unprocessed zero-byte files, which trigger a batch but produce no rows."""
    empty_files = materialize(
        find_empty_export_files(landing_zone.spark, landing_zone.folder), "empty-files"
    )
    txn.create(EMPTY_EXPORTS, empty_files.schema)
    new_files = empty_files.join(txn[EMPTY_EXPORTS], "file", "anti").select(
        empty_files.columns
    )
    txn.append(EMPTY_EXPORTS, new_files)
    return new_files


def _compute_export_status(
    txn: Transaction, files: DataFrame, errors: DataFrame
) -> DataFrame:
    failed_exports = errors.select("export_id", F.lit(1).alias("num_failed")).distinct()
    is_valid = F.col("num_failed").isNull()
    status_dfs = [
        files.join(failed_exports, "export_id", "left").select(
            "sheet_id",
            F.lit(1).alias("num_files"),
            "num_failed",
            *(
                F.when(is_valid, F.col(column)).alias(column)
                for column in SNAPSHOT_ORDER
            ),
        )
    ]
    if EXPORT_STATUS.name in txn:
        status_dfs.append(EXPORT_STATUS.read(txn, matching=files.select("sheet_id")))
    by_sheet = union_by_name(status_dfs).groupBy("sheet_id")
    return by_sheet.agg(
        F.sum("num_files").alias("num_files"),
        F.zeroifnull(F.sum("num_failed")).alias("num_failed"),
        F.max(F.struct(*SNAPSHOT_ORDER)).alias("newest"),
    ).select("sheet_id", "num_files", "num_failed", "newest.*")

"""CSV export queries. File-based ones first unpack ``sheet_exports`` into a scratch folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.jobs.exports import (
    EXPORT_FAULTS,
    PUBLISHED_EXPORTS,
    ingest_exports,
    parse_exports,
    scan_worksheets,
)
from matledger.jobs.loads import report_faults
from matledger.jobs.marts import rebuild_marts
from matledger.jobs.setup import create_tables
from matledger.operators import worksheets
from matledger.operators.facts import wide_log
from matledger.operators.marts import union_marts
from matledger.plans import DEFAULT_LOAD_TIME
from matledger.schemas import CATALOG_TABLES, SKILLS, VISIT_KEY
from matledger.sources.export_files import (
    read_export_files,
    unpack_exports,
    write_sheets,
)
from matledger.sources.scratch import materialize, create_scratch_folder
from matledger.sources.tables import (
    open_tables,
    read_table,
    create_scratch_warehouse,
    ensure_min_partitions,
)
from matledger.sources.warehouse import Warehouse


def worksheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the exported logs, parsing each file with its own header.

    Files with missing or duplicate headers produce no rows, and their errors are reported per column.
    """
    parsed_df = scan_worksheets(_unpack_and_read_exports(spark, data_dir))
    with create_scratch_warehouse(spark, "scan").publishing() as txn:
        report_faults(txn, EXPORT_FAULTS, worksheets.find_file_errors(parsed_df))
    return worksheets.get_record_rows(parsed_df)


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's normalized headers and any missing, duplicate or ignored ones.

    Shows which headers to rename before loading. Normalization turns ``Move #1`` into ``move1``.
    A file is ``accepted`` if it has all ten columns and its normalized headers are unique.
    """
    return worksheets.validate_headers(_read_archived_exports(spark, data_dir)).select(
        "export_id", "sheet_id", "cleaned", "missing", "repeated", "ignored", "accepted"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header spelling with its normalized column name and occurrence count."""
    headers_df = worksheets.add_headers(_read_archived_exports(spark, data_dir))
    pairs_df = headers_df.select(F.inline(F.arrays_zip("headers", "cleaned"))).toDF(
        "header", "cleaned"
    )
    return pairs_df.groupBy("header", "cleaned").agg(F.count("*").alias("num_columns"))


def check_export_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation errors, with the reason and the offending header or value."""
    return parse_exports(
        _read_archived_exports(spark, data_dir), open_tables(spark, data_dir)
    ).faults


def ingest_sheet_exports(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Publish each sheet's latest valid file and return its attendance with skill counts.

    Each file is parsed with its own header and validated with the same rules as a log sheet. An
    invalid file is reported and the load falls back to an older valid one; a valid file with no
    rows clears its sheet. One row per published visit, with its source ``export_id``.
    """
    snapshot = _ingest_into_warehouse(spark, data_dir, load_time).snapshot()
    visits_df = snapshot["class_attendance"].join(
        snapshot[PUBLISHED_EXPORTS], "sheet_id"
    )
    visits_df = visits_df.select(*VISIT_KEY, "export_id", "notes")
    for skill in SKILLS:
        counts_df = (
            snapshot[skill.fact]
            .groupBy(*VISIT_KEY)
            .agg(F.count("*").alias(f"num_{skill.name}s"))
        )
        visits_df = visits_df.join(counts_df, list(VISIT_KEY), "left")
    return visits_df.fillna(0)


def exports_to_marts(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to fact tables to persisted per-athlete marts."""
    warehouse = _ingest_into_warehouse(spark, data_dir, load_time)
    rebuild_marts(warehouse)
    return union_marts(warehouse.snapshot())


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed records between consecutive snapshots of each sheet.

    A spike in removals often indicates a corrupted sheet. One row per file with valid headers,
    ordered by export time within its sheet. Records are matched on the text of their ten cells,
    regardless of position, and duplicates are matched one-to-one.
    """
    return worksheets.count_snapshot_changes(_read_archived_exports(spark, data_dir))


def rebuild_wide_log(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Pivot the fact tables back into wide-format sheets and write them as CSV to a new folder.

    Lets athletes export their data in a format that can be reloaded. One row per visit, with slots
    filled left to right. ``num_overflow`` counts the skills that exceed the available slots.
    """
    sheets_df = materialize(wide_log(open_tables(spark, data_dir)), "wide-log")
    write_sheets(
        sheets_df, csv_folder or f"{create_scratch_folder(spark, 'sheets')}/csv"
    )
    return sheets_df


def _read_archived_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return worksheets.filter_log_exports(
        ensure_min_partitions(read_table(spark, data_dir, "sheet_exports"))
    )


def _unpack_and_read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = create_scratch_folder(spark, "exports")
    unpack_exports(_read_archived_exports(spark, data_dir), folder)
    return read_export_files(spark, folder)


def _ingest_into_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime
) -> Warehouse:
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "ingest")
    create_tables(
        warehouse, {table: tables[table] for table in CATALOG_TABLES.values()}
    )
    ingest_exports(warehouse, _unpack_and_read_exports(spark, data_dir), load_time)
    return warehouse

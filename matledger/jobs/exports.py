"""Load exported worksheets into the fact tables."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from matledger.jobs.loads import replace_sheets, report_faults
from matledger.operators.stacking import union_by_name
from matledger.operators.validation import load_faults, filter_valid_rows
from matledger.operators.worksheets import (
    EXPORT_COLUMNS,
    find_file_errors,
    get_file_rows,
    get_latest_exports,
    drop_superseded_exports,
    parse_worksheets,
    get_record_rows,
)
from matledger.schemas import Tables
from matledger.session import session_defaults
from matledger.sources.export_files import SMALL_FILE_SETTINGS
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Warehouse

EXPORT_FAULTS = "export_faults"
PUBLISHED_EXPORTS = "published_exports"
RECORD_ORDER = ("export_id", "record_no")


class ParsedExports(NamedTuple):
    files: DataFrame
    records: DataFrame
    faults: DataFrame


def scan_worksheets(exports: DataFrame) -> DataFrame:
    """Read and parse each file once, materializing the result for all downstream steps."""
    passthrough_cols = [column for column in exports.columns if column == "file"]
    with session_defaults(exports.sparkSession, SMALL_FILE_SETTINGS):
        return materialize(parse_worksheets(exports, passthrough_cols), "worksheets")


def parse_exports(exports: DataFrame, catalogs: Tables) -> ParsedExports:
    """Parse exports into files, records, and validation errors for their headers and cells."""
    return validate_worksheets(scan_worksheets(exports), catalogs)


def validate_worksheets(parsed_df: DataFrame, catalogs: Tables) -> ParsedExports:
    """Like :func:`parse_exports`, but takes the output of :func:`scan_worksheets`."""
    files_df = get_file_rows(parsed_df)
    records_df = get_record_rows(parsed_df)
    errors_df = union_by_name(
        [
            find_file_errors(parsed_df),
            load_faults(records_df, catalogs, unit="export_id"),
        ]
    )
    return ParsedExports(files_df.select(*EXPORT_COLUMNS), records_df, errors_df)


def ingest_exports(
    warehouse: Warehouse, exports: DataFrame, load_time: datetime
) -> None:
    """Replace each sheet's facts with the contents of its latest valid export.

    ``published_exports`` tracks the current file for each sheet, so already loaded and older files
    are skipped before parsing. Validation errors for rejected files are written to
    ``export_faults``.
    """
    with warehouse.publishing() as txn:
        txn.create(PUBLISHED_EXPORTS, exports.select(*EXPORT_COLUMNS).schema)
        published_df = txn[PUBLISHED_EXPORTS]
        files_df, records_df, errors_df = parse_exports(
            drop_superseded_exports(exports, published_df), txn
        )
        valid_files_df = filter_valid_rows(
            files_df, report_faults(txn, EXPORT_FAULTS, errors_df), "export_id"
        )
        latest_exports_df = materialize(
            get_latest_exports(valid_files_df), "newer-exports"
        )
        if not latest_exports_df.isEmpty():
            txn.retract(PUBLISHED_EXPORTS, latest_exports_df.select("sheet_id"))
            txn.append(PUBLISHED_EXPORTS, latest_exports_df)
            latest_records_df = records_df.join(latest_exports_df, "export_id", "semi")
            replace_sheets(
                txn, latest_exports_df, latest_records_df, RECORD_ORDER, load_time
            )

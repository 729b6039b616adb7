"""Jobs that write the marts for all athletes and serve the dashboard from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators import reports
from matledger.operators.marts import (
    compute_attendance_mart_changes,
    build_marts,
    compute_class_totals,
    roll_up_months,
)
from matledger.operators.sizing import task_count
from matledger.schemas import (
    ATTENDANCE_MART,
    MART_TABLES,
    PERIOD_COLUMNS,
    SHEET_KEY,
    Tables,
)
from matledger.sources.keyed import KeyedTable
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction, Snapshot, Warehouse

LOAD_TIMES = "load_times"
DASHBOARD_TABLES = (*MART_TABLES, LOAD_TIMES)
RUNNING_MART = KeyedTable(
    "running_attendance_metrics", ("sheet_id", "metric_name", *PERIOD_COLUMNS)
)

_MERGED_BATCHES = "folded_attendance_batches"


def rebuild_marts(warehouse: Warehouse, tables: Tables | None = None) -> None:
    """Atomically replace the three marts and the per-sheet load times.

    They are built from the base ``tables``, which default to the current warehouse snapshot.
    """
    if tables is None:
        tables = warehouse.snapshot()
    derived = build_marts(tables) | {
        LOAD_TIMES: reports.load_times(tables["class_attendance"])
    }
    with warehouse.publishing() as txn:
        # Sort so that single-sheet queries can skip data using Parquet min/max statistics.
        txn.replace_all(
            {name: df.sortWithinPartitions("sheet_id") for name, df in derived.items()}
        )


def read_dashboard(
    snapshot: Tables, sheet_id: int | None = None, view: str | None = None
) -> DataFrame:
    """Return dashboard pages from the stored marts, optionally filtered by sheet and view."""
    tables = {
        name: _filter_by_sheet(snapshot[name], sheet_id) for name in DASHBOARD_TABLES
    }
    return reports.build_dashboard_pages(
        tables, tables[LOAD_TIMES], view, _get_task_count(tables, sheet_id)
    )


def read_page(
    snapshot: Tables, sheet_id: int | None = None, view: str | None = None
) -> DataFrame:
    """Return the tiles, months, bars and headlines of one or all pages, using only the marts."""
    tables = {name: _filter_by_sheet(snapshot[name], sheet_id) for name in MART_TABLES}
    return reports.build_page_elements(tables, view, _get_task_count(tables, sheet_id))


def read_metric(snapshot: Tables, sheet_id: int, metric_name: str, view: str) -> int:
    """Return one attendance metric for a sheet. Raise ``LookupError`` if it is missing or null."""
    return reports.metric_value(
        _filter_by_sheet(snapshot[ATTENDANCE_MART], sheet_id), metric_name, view
    )


def merge_attendance_batch(
    warehouse: Warehouse, batch_id: str, attendance_df: DataFrame, classes_df: DataFrame
) -> None:
    """Incrementally merge a batch into the running mart without reading earlier attendance.

    Only changed rows are written. Idempotent: an already merged ``batch_id`` is skipped.
    """
    with warehouse.publishing() as txn:
        merged_batch_ids = txn.properties.setdefault(_MERGED_BATCHES, [])
        if batch_id not in merged_batch_ids:
            _upsert_running_mart(txn, attendance_df, classes_df)
            merged_batch_ids.append(batch_id)


def read_running_mart(snapshot: Snapshot) -> DataFrame:
    """Return the running mart with the ``change`` that the latest batch made to each row."""
    change = F.when(F.col("is_latest"), F.col("change")).otherwise("unchanged")
    mart_df = RUNNING_MART.read_flagged(snapshot, "is_latest")
    return mart_df.withColumn("change", change).drop("is_latest")


def _upsert_running_mart(
    txn: Transaction, attendance_df: DataFrame, classes_df: DataFrame
) -> None:
    tables = {"class_attendance": attendance_df, "class_catalog": classes_df}
    batch_df = compute_class_totals(tables, ["sheet_id", "month_index"])
    if RUNNING_MART.name in txn:
        batch_df = materialize(batch_df, "batch-totals")
        existing_df = RUNNING_MART.read(txn, matching=batch_df.select(*SHEET_KEY))
        changes_df = compute_attendance_mart_changes(existing_df, batch_df)
    else:
        changes_df = roll_up_months(batch_df, SHEET_KEY).withColumn(
            "change", F.lit("inserted")
        )
    RUNNING_MART.upsert(txn, changes_df)


def _filter_by_sheet(df: DataFrame, sheet_id: int | None) -> DataFrame:
    return df if sheet_id is None else df.filter(F.col("sheet_id") == sheet_id)


def _get_task_count(tables: Tables, sheet_id: int | None) -> int | None:
    return task_count(*tables.values()) if sheet_id is None else None

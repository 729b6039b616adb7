"""Jobs that load the attendance log into the fact tables."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.operators.constraints import MAX_EXAMPLES, enforce_fact_constraints
from matledger.operators.facts import (
    ROW_COUNT_COLUMNS,
    compare_facts,
    assign_skill_row_ids,
    count_rows_per_sheet,
    stage_facts,
    add_audit_columns,
    find_new_attendance,
)
from matledger.operators.log import normalize_log
from matledger.operators.stacking import union_by_name
from matledger.operators.validation import load_faults, filter_valid_rows, refused_rows
from matledger.schemas import (
    AUDIT_COLUMNS,
    CELL_COLUMNS,
    FACT_TABLES,
    SCHEMAS,
    SKILLS,
    Tables,
)
from matledger.session import map_concurrently
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

LOAD_FAULTS = "load_faults"
ACCEPTED_ROWS = "accepted_rows"
QUARANTINE = "quarantine"
LOG_ORDER = ("row_no",)

_SKILL_BY_FACT = {skill.fact: skill for skill in SKILLS}


class RowCounts(NamedTuple):
    deleted: int
    inserted: int


def refresh_sheets(
    warehouse: Warehouse, log_df: DataFrame, load_time: datetime
) -> None:
    """Replace the facts of each sheet in the log that passes validation.

    Other sheets are unchanged. Validation errors are committed with the facts, as ``load_faults``.
    """
    with warehouse.publishing() as txn:
        errors_df = report_faults(txn, LOAD_FAULTS, load_faults(log_df, txn))
        sheets_df = filter_valid_rows(log_df.select("sheet_id").distinct(), errors_df)
        replace_sheets(
            txn, sheets_df, filter_valid_rows(log_df, errors_df), LOG_ORDER, load_time
        )


def preview_refresh(log_df: DataFrame, tables: Tables) -> DataFrame:
    """Dry-run :func:`refresh_sheets` and return a per-visit diff for the sheets it would load."""
    sheets_df = filter_valid_rows(
        log_df.select("sheet_id").distinct(), load_faults(log_df, tables)
    )
    sheets_df = materialize(sheets_df, "loaded-sheets")
    old_facts = {
        table: tables[table].join(sheets_df, "sheet_id", "semi")
        for table in FACT_TABLES
    }
    return compare_facts(
        _stage_log(log_df.join(sheets_df, "sheet_id", "semi"), tables), old_facts
    )


def prune_catalogs(log_df: DataFrame, catalogs: Tables) -> Tables:
    """Filter the class catalog to the classes in ``log_df`` and hint a shuffle hash join.

    The class catalog grows with the number of gyms. A job that loads many batches would otherwise
    broadcast the full catalog for every join in every batch. Other catalogs are returned unchanged.
    """
    names_df = materialize(
        log_df.select(F.col("class").alias("name")).distinct(), "class-names"
    )
    pruned_df = materialize(
        catalogs["class_catalog"].join(names_df, "name", "semi"), "named-classes"
    )
    return ChainMap({"class_catalog": pruned_df.hint("shuffle_hash")}, catalogs)


def replace_sheets(
    txn: Transaction,
    sheets_df: DataFrame,
    valid_df: DataFrame,
    row_order: Sequence[str],
    load_time: datetime | Column,
    catalogs: Tables | None = None,
) -> None:
    """Replace the facts of the sheets in ``sheets_df`` using the log rows in ``valid_df``.

    Old rows are retracted and new rows appended, so other sheets' rows are not rewritten.
    Constraints are checked on new rows only, since existing rows may be orphaned. New ids continue
    from the maximum stored id, and repeating a load yields the same ids. Names are looked up in
    ``catalogs``, which defaults to the transaction's own catalogs.
    """
    if catalogs is None:
        catalogs = txn
    # All three facts read both inputs, so materialize them to run their upstream joins only once.
    normalized_df = normalize_log(
        valid_df, catalogs["class_catalog"], keep=[*row_order, "sheet_id"]
    )
    inputs = [sheets_df.select("sheet_id"), add_audit_columns(normalized_df, load_time)]
    sheets_df, normalized_df = map_concurrently(
        txn.spark, partial(materialize, label="load"), inputs
    )
    staged = stage_facts(normalized_df, catalogs, keep=[*row_order, *AUDIT_COLUMNS])

    def write_new_rows(table: str) -> DataFrame:
        txn.retract(table, sheets_df)
        num_old_folders = len(txn.folders(table))
        _append_fact(txn, table, staged[table], row_order)
        return txn.read(table, txn.folders(table)[num_old_folders:])

    new_facts = dict(
        zip(FACT_TABLES, map_concurrently(txn.spark, write_new_rows, FACT_TABLES))
    )
    enforce_fact_constraints(ChainMap(new_facts, catalogs))


def reload_fact(
    warehouse: Warehouse,
    table: str,
    log_df: DataFrame,
    catalogs: Tables,
    load_time: datetime,
) -> RowCounts:
    """Truncate one fact table and reload it from the valid sheets. Ids restart at 1."""
    if table not in FACT_TABLES:
        raise ValueError(
            f"Unknown fact table {table!r}; choose from {', '.join(FACT_TABLES)}"
        )
    with warehouse.publishing() as txn:
        errors_df = report_faults(txn, LOAD_FAULTS, load_faults(log_df, catalogs))
        staged = _stage_log(filter_valid_rows(log_df, errors_df), catalogs)
        txn.create(table, SCHEMAS[table])
        fact_df = add_audit_columns(staged[table], load_time)
        return RowCounts(
            txn.truncate(table), _append_fact(txn, table, fact_df, LOG_ORDER)
        )


def quarantine_rows(warehouse: Warehouse, log_df: DataFrame, catalogs: Tables) -> None:
    """Split the log into ``accepted_rows`` and a ``quarantine`` table with rejection reasons."""
    with warehouse.publishing() as txn:
        quarantine_df = report_faults(txn, QUARANTINE, refused_rows(log_df, catalogs))
        txn.replace(ACCEPTED_ROWS, log_df.join(quarantine_df, "row_no", "anti"))


def append_attendance(
    warehouse: Warehouse, log_df: DataFrame, classes_df: DataFrame, load_time: datetime
) -> int:
    """Append the log's visits that are not yet stored and return the number of rows inserted."""
    with warehouse.publishing() as txn:
        new_visits_df = find_new_attendance(log_df, classes_df, txn["class_attendance"])
        return txn.append(
            "class_attendance", add_audit_columns(new_visits_df, load_time)
        )


def report_faults(txn: Transaction, table: str, errors_df: DataFrame) -> DataFrame:
    """Write an error report for sheet owners, log a few examples and return the stored table."""
    if count := txn.replace(table, errors_df):
        json_df = txn[table].drop(*CELL_COLUMNS).select(F.to_json(F.struct("*")))
        examples = " ".join(row[0] for row in json_df.take(MAX_EXAMPLES))
        logger.warning(
            "%s in %s lists %d faults, such as %s", table, txn.root, count, examples
        )
    return txn[table]


def summarize_refresh(log_df: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """Summarize :func:`refresh_sheets` per sheet as ``loaded``, ``failed`` or ``kept``."""
    count_cols = list(ROW_COUNT_COLUMNS.values())
    summary_dfs = [
        log_df.select("sheet_id", F.lit(True).alias("handed_in")),
        after[LOAD_FAULTS].select("sheet_id", F.lit(True).alias("failed")),
        count_rows_per_sheet(before).select(
            "sheet_id", sum(map(F.col, count_cols)).alias("old_rows")
        ),
        count_rows_per_sheet(after),
    ]
    status = F.when(F.bool_or("failed"), "failed").when(
        F.bool_or("handed_in"), "loaded"
    )
    by_sheet = union_by_name(summary_dfs, fill_missing=True).groupBy("sheet_id")
    return by_sheet.agg(
        status.otherwise("kept").alias("status"),
        F.when(status == "loaded", F.sum("old_rows")).alias("deleted_rows"),
        *(F.sum(column).alias(column) for column in count_cols),
    ).fillna(0)


def _stage_log(log_df: DataFrame, catalogs: Tables) -> Tables:
    return stage_facts(
        normalize_log(log_df, catalogs["class_catalog"]), catalogs, keep=LOG_ORDER
    )


def _append_fact(
    txn: Transaction, table: str, df: DataFrame, row_order: Sequence[str]
) -> int:
    if table in _SKILL_BY_FACT:
        first_id = txn.greatest_id(table) + 1
        df = assign_skill_row_ids(
            df, _SKILL_BY_FACT[table], row_order, first_id, AUDIT_COLUMNS
        )
    return txn.append(table, df.select(SCHEMAS[table].names))

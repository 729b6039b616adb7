"""Backfill missed weekly loads from the log and its subsequent edits.

All missed runs are computed together, so cost scales with the edited sheets rather than the number
of weeks. A valid row version is validated and counted once, however many runs include it, and only
the last successful load of each sheet is written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.jobs.loads import replace_sheets, report_faults
from matledger.operators.edits import VERSION_ORDER, edits_to_versions, log_to_versions
from matledger.operators.facts import (
    ROW_COUNT_COLUMNS,
    count_rows_per_sheet,
    stage_facts,
)
from matledger.operators.habits import LOAD_HOUR, LOAD_ZONE
from matledger.operators.log import normalize_log
from matledger.operators.ranking import get_first_per_group
from matledger.operators.sizing import repartition_by_keys, task_count
from matledger.operators.stacking import union_by_name
from matledger.operators.validation import load_faults, suspect_rows
from matledger.schemas import CELL_COLUMNS, Tables
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Warehouse

BACKFILL_RUNS = "backfill_runs"
BACKFILL_FAULTS = "backfill_faults"

_LOAD_KEY = ["sheet_id", "run_at"]
_VALIDITY_COLUMNS = ["since", "until"]
_MICROS_PER_WEEK = 7 * 24 * 3600 * 10**6


def backfill_loads(
    warehouse: Warehouse, log_df: DataFrame, edits_df: DataFrame, first_day: date
) -> None:
    """Publish the facts that weekly runs starting on ``first_day`` would have produced.

    The first run loads the sheets in ``log_df``, and every run loads those with newly received
    edits. A sheet that fails validation keeps its last successful load and that load's timestamp.
    Outcomes per run and sheet are written to ``backfill_runs``, and errors to ``backfill_faults``.
    """
    snapshot = warehouse.snapshot()
    scheduled_edits_df = edits_df.withColumn(
        "run_at", _next_run_timestamp(F.col("received_at"), first_day)
    )
    base_versions_df = log_to_versions(log_df).withColumn(
        "run_at", _run_timestamp(F.lit(first_day))
    )
    edit_versions_df = edits_to_versions(scheduled_edits_df, keep=["run_at"])
    with warehouse.publishing() as txn:
        loads_df = materialize(
            union_by_name([base_versions_df, edit_versions_df])
            .select(*_LOAD_KEY)
            .distinct(),
            "loads",
        )
        intervals_df = materialize(
            _build_validity_intervals(base_versions_df, edit_versions_df),
            "version-spans",
        )
        suspect_df = materialize(
            suspect_rows(intervals_df.drop("notes"), snapshot), "suspect-rows"
        )
        suspect_by_load_df = _join_as_of_loads(loads_df, suspect_df)
        errors_df = load_faults(
            suspect_by_load_df.withColumn("load", F.struct(*_LOAD_KEY)),
            snapshot,
            unit="load",
        )
        errors_df = report_faults(
            txn, BACKFILL_FAULTS, errors_df.select("load.*", "*").drop("load")
        )
        failed_loads_df = errors_df.select(*_LOAD_KEY).distinct()
        valid_loads_df = materialize(
            loads_df.join(failed_loads_df, _LOAD_KEY, "anti"), "good-loads"
        )
        txn.replace(
            BACKFILL_RUNS,
            _compute_load_outcomes(loads_df, valid_loads_df, intervals_df, snapshot),
        )

        latest_loads_df = valid_loads_df.groupBy("sheet_id").agg(
            F.max("run_at").alias("run_at")
        )
        latest_rows_df = _join_as_of_loads(latest_loads_df, intervals_df)
        replace_sheets(
            txn, latest_loads_df, latest_rows_df, ["run_at", "row_no"], F.col("run_at")
        )


def _run_timestamp(day: Column) -> Column:
    time_parts = [F.lit(part) for part in (LOAD_HOUR, 0, 0, LOAD_ZONE)]
    return F.make_timestamp(F.year(day), F.month(day), F.day(day), *time_parts)


def _next_run_timestamp(timestamp: Column, first_day: date) -> Column:
    """Return the first run time at or after ``timestamp``. The local hour is fixed across DST."""
    start_date = F.lit(first_day)
    week_offset = F.round(
        (F.unix_micros(timestamp) - F.unix_micros(_run_timestamp(start_date)))
        / _MICROS_PER_WEEK
    )
    nearest_date = F.date_add(
        start_date, 7 * F.greatest(week_offset.cast("int"), F.lit(0))
    )
    return _run_timestamp(
        F.when(timestamp <= _run_timestamp(nearest_date), nearest_date).otherwise(
            nearest_date + 7
        )
    )


def _build_validity_intervals(
    base_versions_df: DataFrame, edit_versions_df: DataFrame
) -> DataFrame:
    """Return row versions with their ``[since, until)`` run intervals; null means open-ended."""

    def get_latest_per_run(versions_df: DataFrame) -> DataFrame:
        return get_first_per_group(
            versions_df, ["row_no", "run_at"], *map(F.desc, VERSION_ORDER)
        )

    # Deduplicate to one edit per row and run, so the number of runs bounds the window sizes below.
    versions_df = union_by_name(
        [base_versions_df, get_latest_per_run(edit_versions_df)]
    )
    latest_df = get_latest_per_run(
        repartition_by_keys(versions_df, ["row_no"], task_count(versions_df))
    )
    row_window = Window.partitionBy("row_no").orderBy("run_at")
    version = F.struct(*VERSION_ORDER)
    effective_df = latest_df.withColumn(
        "decides", version == F.max(version).over(row_window)
    ).filter("decides")
    intervals_df = effective_df.withColumn(
        "until", F.lead("run_at").over(row_window)
    ).filter(~F.col("is_delete"))
    return intervals_df.withColumnRenamed("run_at", "since").select(
        "sheet_id", *_VALIDITY_COLUMNS, "row_no", *CELL_COLUMNS
    )


def _join_as_of_loads(loads_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each load to the rows of its sheet that are in effect at its ``run_at``."""
    joined_df = intervals_df.join(loads_df, "sheet_id")
    return joined_df.filter(
        "since <= run_at AND (until IS NULL OR run_at < until)"
    ).drop(*_VALIDITY_COLUMNS)


def _compute_load_outcomes(
    loads_df: DataFrame,
    valid_loads_df: DataFrame,
    intervals_df: DataFrame,
    snapshot: Tables,
) -> DataFrame:
    """Return each load's ``status`` and its sheet's resulting row count in each fact table."""
    count_cols = list(ROW_COUNT_COLUMNS.values())
    counts_struct = F.struct(*(F.zeroifnull(name).alias(name) for name in count_cols))
    normalized_df = normalize_log(
        intervals_df, snapshot["class_catalog"], keep=["sheet_id", *_VALIDITY_COLUMNS]
    )
    interval_counts_df = count_rows_per_sheet(
        stage_facts(normalized_df, snapshot, keep=_VALIDITY_COLUMNS),
        by=["sheet_id", *_VALIDITY_COLUMNS],
    )
    load_counts_df = (
        _join_as_of_loads(valid_loads_df, interval_counts_df)
        .groupBy(*_LOAD_KEY)
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    loaded_df = valid_loads_df.join(load_counts_df, _LOAD_KEY, "left").select(
        *_LOAD_KEY, counts_struct.alias("loaded")
    )
    initial_counts_df = count_rows_per_sheet(snapshot).select(
        "sheet_id", counts_struct.alias("given")
    )

    sheet_window = Window.partitionBy("sheet_id").orderBy("run_at")
    forward_filled_counts = F.coalesce(
        F.last("loaded", ignorenulls=True).over(sheet_window), "given"
    )
    status = (
        F.when(F.col("loaded").isNull(), "failed").otherwise("loaded").alias("status")
    )
    joined_df = loads_df.join(loaded_df, _LOAD_KEY, "left").join(
        initial_counts_df, "sheet_id", "left"
    )
    outcomes_df = joined_df.withColumn("standing", forward_filled_counts)
    return outcomes_df.select("run_at", "sheet_id", status, "standing.*").fillna(
        0, count_cols
    )

"""Streaming jobs over the change feed of athletes' log edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matledger.functions.cells import parse_log_date
from matledger.functions.periods import month_label
from matledger.operators.edits import (
    VERSION_ORDER,
    edits_to_versions,
    log_to_versions,
    get_superseding_versions,
)
from matledger.operators.skew import deduplicate_stream
from matledger.operators.stacking import union_by_name
from matledger.sources.keyed import KeyedTable
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction
from matledger.streaming.publishing import StreamJob

ROW_MONTHS_TABLE = KeyedTable("row_months", ("row_no",))
MONTHLY_COUNTS_TABLE = KeyedTable("monthly_counts", ("sheet_id", "month"))
SESSIONS_TABLE = KeyedTable("edit_sessions", ("sheet_id", "started_at"))
LATENESS_TABLE = KeyedTable("edit_lateness", ("period_start",))

_MINUTE_MICROS = 60_000_000
SESSION_GAP_MICROS = 30 * _MINUTE_MICROS
LATE_THRESHOLD_MICROS = 60 * _MINUTE_MICROS


def monthly_counts(log: DataFrame, edits: DataFrame) -> StreamJob:
    """Build a job that maintains monthly class counts per sheet, seeded from the stored ``log``.

    ``row_months`` tracks the month each row is counted in, so an edit decrements the previous
    month and increments the new one.
    """

    def apply_batch(txn: Transaction, versions: DataFrame) -> None:
        if ROW_MONTHS_TABLE.name not in txn:
            ROW_MONTHS_TABLE.upsert(txn, _select_row_months(log_to_versions(log)))
            initial_rows = ROW_MONTHS_TABLE.read(txn).withColumn(
                "num_classes", F.lit(1)
            )
            MONTHLY_COUNTS_TABLE.upsert(txn, _sum_classes_by_month(initial_rows))
        current_versions = ROW_MONTHS_TABLE.read(
            txn, matching=versions.select("row_no").distinct()
        )
        newer_versions = materialize(
            get_superseding_versions(versions, current_versions), "newer-versions"
        )
        increments = newer_versions.select(
            "sheet_id", "month", F.lit(1).alias("num_classes")
        )
        decrements = newer_versions.select(
            "replaced.sheet_id", "replaced.month", F.lit(-1)
        )
        deltas = increments.union(decrements)
        existing_counts = MONTHLY_COUNTS_TABLE.read(
            txn, matching=deltas.select("sheet_id", "month")
        )
        updated_counts = _sum_classes_by_month(union_by_name([existing_counts, deltas]))
        MONTHLY_COUNTS_TABLE.upsert(
            txn, updated_counts, deleted=F.col("num_classes") == 0
        )
        ROW_MONTHS_TABLE.upsert(txn, newer_versions.drop("replaced"))

    version_stream = _select_row_months(edits_to_versions(edits))
    return StreamJob(
        "monthly_counts", version_stream, apply_batch, MONTHLY_COUNTS_TABLE.read
    )


def sessions(edits: DataFrame) -> StreamJob:
    """Build a job that sessionizes edits per sheet. A late edit may extend or merge sessions.

    Spark's session windows would need a watermark, or would rewrite all sessions in every batch.
    Instead, new edits are merged with the stored sessions of the affected sheets.
    """

    def apply_batch(txn: Transaction, new_edits: DataFrame) -> None:
        # Edits in one gap-sized bucket share a session, so elapsed time bounds the spans per sheet.
        time_bucket = F.floor(F.unix_micros("edited_at") / SESSION_GAP_MICROS)
        spans = _merge_spans(
            new_edits.select(
                "sheet_id",
                time_bucket.alias("session"),
                F.col("edited_at").alias("started_at"),
                F.col("edited_at").alias("ended_at"),
                F.lit(1).alias("num_edits"),
                (F.col("op") == "delete").cast("int").alias("num_deletes"),
            )
        )
        spans = materialize(spans, "edit-spans")
        SESSIONS_TABLE.create(txn, spans.schema)
        existing_sessions = SESSIONS_TABLE.read(txn, matching=spans.select("sheet_id"))
        SESSIONS_TABLE.exchange(
            txn,
            existing_sessions,
            _sessionize_spans(union_by_name([existing_sessions, spans])),
        )

    deduplicated_edits = deduplicate_stream(
        edits.select("edit_id", "sheet_id", "op", "edited_at"), ["edit_id"]
    )
    return StreamJob(
        "edit_sessions", deduplicated_edits, apply_batch, SESSIONS_TABLE.read
    )


def build_lateness_job(edits: DataFrame) -> StreamJob:
    """Build a job that tracks edit counts and delays in 24-hour windows sliding every six hours."""
    delay = F.unix_micros("received_at") - F.unix_micros("edited_at")
    window_stats = (
        deduplicate_stream(
            edits.select("edit_id", "edited_at", delay.alias("delay")), ["edit_id"]
        )
        .groupBy(
            F.window("edited_at", "24 hours", "6 hours")["start"].alias("period_start")
        )
        .agg(
            F.count("*").alias("num_edits"),
            F.count_if(F.col("delay") > LATE_THRESHOLD_MICROS).alias("num_late"),
            F.max("delay").alias("max_delay_micros"),
        )
    )
    return StreamJob(
        "edit_lateness",
        window_stats,
        LATENESS_TABLE.upsert,
        LATENESS_TABLE.read,
        output_mode="update",
    )


def _select_row_months(versions: DataFrame) -> DataFrame:
    month = F.when(~F.col("is_delete"), month_label(parse_log_date(F.col("date"))))
    return versions.select("row_no", "sheet_id", month.alias("month"), *VERSION_ORDER)


def _sum_classes_by_month(df: DataFrame) -> DataFrame:
    by_month = df.filter(F.col("month").isNotNull()).groupBy("sheet_id", "month")
    return by_month.agg(F.sum("num_classes").alias("num_classes"))


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    sheet_window = Window.partitionBy("sheet_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_gaps = spans.withColumn(
        "pause", F.unix_micros("started_at") - F.unix_micros(previous_max_end)
    )
    session_id = F.count_if(F.col("pause") > SESSION_GAP_MICROS).over(sheet_window)
    return _merge_spans(spans_with_gaps.withColumn("session", session_id))


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy("sheet_id", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("num_edits").alias("num_edits"),
        F.sum("num_deletes").alias("num_deletes"),
    )
    return merged.drop("session")

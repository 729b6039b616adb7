"""Queries that replay input through a streaming job in micro-batches and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.schemas import MOVE
from matledger.sources.tables import open_tables, read_table, create_scratch_warehouse
from matledger.streaming import edits, ingest, matching, metrics
from matledger.streaming.arrivals import replay_exports, replay_table
from matledger.streaming.publishing import StreamJob


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance, position and move facts of log rows that pass row-level validation.

    Rows are validated independently on arrival, so pasted duplicates pass. Invalid rows are
    quarantined. ``kind`` identifies the fact type of each row; attendance has slot 0.
    """
    log_stream = replay_table(spark, data_dir, "attendance_log")
    return _run_to_completion(
        ingest.log_ingest(log_stream, open_tables(spark, data_dir))
    )


def stream_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's current export and its failures after all CSV exports have arrived.

    The current export is the latest valid file, regardless of arrival order. There is one row per
    sheet; ``export_id`` is null until one of its files passes validation.
    """
    export_stream = replay_exports(spark, data_dir)
    return _run_to_completion(
        ingest.export_refresh(export_stream, open_tables(spark, data_dir))
    )


def stream_attendance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each athlete's attendance mart from the deduplicated log stream.

    A row is counted if it has a valid date and a known class, however late it arrives. The metrics
    and periods match those of the stored attendance mart.
    """
    log_stream = replay_table(spark, data_dir, "attendance_log")
    return _run_to_completion(
        metrics.attendance_metrics(
            log_stream, read_table(spark, data_dir, "class_catalog")
        )
    )


def stream_top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top-ten ranking of moves per month, per year and overall.

    Counts cover all athletes and include late rows. Ranks below 10 are kept, including ties, and
    a move that drops out of a ranking has its row deleted.
    """
    move_stream = replay_table(spark, data_dir, MOVE.fact)
    return _run_to_completion(
        metrics.top_moves(move_stream, read_table(spark, data_dir, MOVE.catalog))
    )


def stream_layoff_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every absence longer than three weeks, with the return date if there is one.

    An alert is open while ``returned_on`` is null, and is then measured up to the latest date seen.
    A late row that falls within an absence shortens, splits or retracts it.
    """
    return _run_to_completion(
        metrics.layoff_alerts(replay_table(spark, data_dir, "class_attendance"))
    )


def stream_edited_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged classes per sheet and month after applying all inserts, updates and deletes.

    The stored log is the initial state, and the latest edit to each row takes precedence. Updating
    a date can move a class to another month, and a month whose count reaches zero is deleted.
    """
    log_df = read_table(spark, data_dir, "attendance_log")
    return _run_to_completion(
        edits.monthly_counts(log_df, replay_table(spark, data_dir, "log_edits"))
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sheet's edits with a 30-minute inactivity gap; a session needs one reload.

    Sessions use event time from the device, so a late edit can extend a session or merge two.
    Redelivered edits are deduplicated. Returns one row per session, including open sessions.
    """
    return _run_to_completion(
        edits.sessions(replay_table(spark, data_dir, "log_edits"))
    )


def stream_edit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit counts and arrival latency per sliding 24-hour window.

    Windows slide every six hours in UTC, so each edit falls into four. An edit is late if its
    latency exceeds one hour. Redelivered edits are deduplicated.
    """
    return _run_to_completion(
        edits.build_lateness_job(replay_table(spark, data_dir, "log_edits"))
    )


def stream_match_moves_to_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the move and attendance streams, keeping unmatched rows from both sides.

    Either side may arrive first, with unbounded delay. A move is ``matched`` or ``no_attendance``;
    a visit without moves gets a single ``no_moves`` row.
    """
    streams = [
        replay_table(spark, data_dir, table)
        for table in ("class_attendance", MOVE.fact)
    ]
    return _run_to_completion(matching.match_moves(*streams))


def _run_to_completion(job: StreamJob) -> DataFrame:
    return job.read(
        job.catch_up(create_scratch_warehouse(job.stream.sparkSession, job.name))
    )

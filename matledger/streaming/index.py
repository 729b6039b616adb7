"""Registry of streaming job factories, each taking a landing zone and the static tables."""

from __future__ import annotations

from collections.abc import Callable

from matledger.schemas import MOVE, Tables
from matledger.streaming import edits, ingest, matching, metrics
from matledger.streaming.arrivals import Inbox
from matledger.streaming.publishing import StreamJob

STREAM_JOBS: dict[str, Callable[[Inbox, Tables], StreamJob]] = {
    "log_ingest": lambda landing_zone, tables: ingest.log_ingest(
        landing_zone.table("attendance_log"), tables
    ),
    "export_refresh": lambda landing_zone, tables: ingest.export_refresh(
        landing_zone, tables
    ),
    "attendance_metrics": lambda landing_zone, tables: metrics.attendance_metrics(
        landing_zone.table("attendance_log"), tables["class_catalog"]
    ),
    "top_moves": lambda landing_zone, tables: metrics.top_moves(
        landing_zone.table(MOVE.fact), tables[MOVE.catalog]
    ),
    "layoff_alerts": lambda landing_zone, _: metrics.layoff_alerts(
        landing_zone.table("class_attendance")
    ),
    "monthly_counts": lambda landing_zone, tables: edits.monthly_counts(
        tables["attendance_log"], landing_zone.table("log_edits")
    ),
    "edit_sessions": lambda landing_zone, _: edits.sessions(
        landing_zone.table("log_edits")
    ),
    "edit_lateness": lambda landing_zone, _: edits.build_lateness_job(
        landing_zone.table("log_edits")
    ),
    "move_matches": lambda landing_zone, _: matching.match_moves(
        landing_zone.table("class_attendance"), landing_zone.table(MOVE.fact)
    ),
}

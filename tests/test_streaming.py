"""Every streaming job must recover correctly from one failure before a commit and one after it."""

from datetime import date
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from matledger.jobs.marts import rebuild_marts
from matledger.operators.constraints import check_constraints
from matledger.plans.index import discover_queries, get_sql
from matledger.plans.streams import queries
from matledger.schemas import CATALOG_TABLES, FACT_TABLES, SCHEMAS
from matledger.sources.export_files import unpack_exports
from matledger.sources.files import Folder
from matledger.sources.warehouse import Warehouse
from matledger.streaming import ingest, metrics
from matledger.streaming.arrivals import Inbox, read_table_stream
from matledger.streaming.publishing import StreamJob
from tests import small
from tests.building import make_dataframe
from tests.comparing import assert_matches_sql, rows_of
from tests.small import make_export, make_log_row

STREAMING_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, monkeypatch, name
):
    original_publish = Folder.publish_text
    original_catch_up = StreamJob.catch_up
    # The first micro-batch succeeds. The next fails before its commit, then after it on retry.
    failure_points = [None, "before", "after"]

    def publish_with_failures(folder, file, text):
        failure_point = failure_points.pop(0) if failure_points else None
        if failure_point != "before":
            original_publish(folder, file, text)
        if failure_point:
            raise OSError("stopped for the test")

    def catch_up_after_failures(job, warehouse):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                original_catch_up(job, warehouse)
        return original_catch_up(job, warehouse)

    monkeypatch.setattr(Folder, "publish_text", publish_with_failures)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_after_failures)
    result = getattr(queries, name)(spark, awkward_dir)
    assert_matches_sql(result.toArrow(), get_sql(name), awkward_dir)


def test_running_stream_quarantines_invalid_rows(spark, warehouse, catalogs, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = ingest.log_ingest(
        read_table_stream(spark, str(inbox), "attendance_log", 10), catalogs
    )
    query = job.start(warehouse, every="100 milliseconds")
    try:
        rows = [
            make_log_row(1, "2023-01-01", "Morning"),
            make_log_row(2, "someday", "Morning"),
        ]
        small.log(spark, rows).write.mode("append").parquet(str(inbox))
        query.processAllAvailable()
    finally:
        query.stop()
    snapshot = warehouse.snapshot()
    assert rows_of(snapshot[ingest.LOG_FACTS], "row_no", "kind") == [(1, "attendance")]
    assert rows_of(snapshot[ingest.QUARANTINE], "date", "reasons") == [
        ("someday", ["bad_date"])
    ]


def test_only_newer_valid_export_replaces_facts(spark, warehouse, catalogs, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), files_per_batch=10)

    def ingest_exports(*exports):
        unpack_exports(
            make_dataframe(spark, "sheet_exports", list(exports)), inbox.folder
        )
        snapshot = ingest.export_refresh(inbox, catalogs).catch_up(warehouse)
        facts = zip(
            CATALOG_TABLES, (snapshot[table].collect() for table in FACT_TABLES)
        )
        return [[row[f"{kind}_id"] for row in rows] for kind, rows in facts]

    assert ingest_exports(
        make_export(1, ["2023-01-01,Morning,,Guard,,,Sweep"], day=2)
    ) == [[1], [1], [2]]
    stale_export = make_export(2, ["2023-01-01,Evening"], day=1)
    invalid_export = make_export(3, ["never,Evening"], day=3)
    assert ingest_exports(stale_export, invalid_export) == [[1], [1], [2]]
    assert ingest_exports(
        make_export(4, ["2023-01-01,Evening,,,,,Choke,Choke"], day=3)
    ) == [[2], [], [3, 3]]

    rebuild_marts(warehouse)
    snapshot = warehouse.snapshot()
    assert all(snapshot.schema(table) == SCHEMAS[table] for table in FACT_TABLES)
    assert check_constraints(snapshot).filter("NOT passed").isEmpty()
    assert (
        rows_of(snapshot["move_metrics"], "move", "metric_value") == [("Choke", 2)] * 2
    )


def test_empty_and_misnamed_files_are_reported_once(
    spark, warehouse, catalogs, tmp_path
):
    inbox = Inbox(
        spark,
        small.make_inbox_with_invalid_files(spark, tmp_path / "inbox"),
        files_per_batch=10,
    )
    job = ingest.export_refresh(inbox, catalogs)
    snapshot = job.catch_up(warehouse)
    assert (
        rows_of(snapshot[ingest.EXPORT_FAULTS].drop("occurrences"))
        == small.EXPECTED_INBOX_FAULTS
    )
    assert rows_of(job.read(snapshot)) == [(1, 2, 1, 1, 1)]
    unpack_exports(
        make_dataframe(spark, "sheet_exports", [make_export(3, [], header="")]),
        inbox.folder,
    )
    assert rows_of(job.read(job.catch_up(warehouse))) == [(1, 3, 2, 1, 1)]


def test_rejects_warehouse_with_missing_checkpoint(
    spark, warehouse, catalogs, tmp_path
):
    small.log(spark).write.parquet(inbox := str(tmp_path / "inbox"))
    job = ingest.log_ingest(
        read_table_stream(spark, inbox, "attendance_log", 10), catalogs
    )
    job.catch_up(warehouse)
    copytree(
        tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_patterns("_streams")
    )
    with pytest.raises(RuntimeError, match="not the checkpoint"):
        job.catch_up(Warehouse(spark, str(tmp_path / "copy")))


def test_alert_is_written_in_the_batch_that_triggers_it(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")

    def ingest_attendance(*attendance):
        rows = [
            {"sheet_id": sheet_id, "date": date(2023, 1, day)}
            for sheet_id, day in attendance
        ]
        make_dataframe(spark, "class_attendance", rows).write.mode("append").parquet(
            inbox
        )
        job = metrics.layoff_alerts(
            read_table_stream(spark, inbox, "class_attendance", 10)
        )
        return rows_of(metrics.ALERTS.read(job.catch_up(warehouse)))

    assert ingest_attendance((1, 1), (2, 22)) == []
    assert ingest_attendance((2, 23)) == [(1, date(2023, 1, 1), None)]
    assert ingest_attendance((1, 30)) == [(1, date(2023, 1, 1), date(2023, 1, 30))]
    assert ingest_attendance((1, 15)) == []

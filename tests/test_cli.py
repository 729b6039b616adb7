import pytest

from matledger.cli import main
from matledger.sources.export_files import unpack_exports
from matledger.sources.tables import open_tables
from matledger.streaming.arrivals import Inbox
from matledger.streaming.index import STREAM_JOBS
from tests import small
from tests.building import make_dataframe, write_tables
from tests.comparing import rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on the prod tier with the given input tables."""

    def run_command(*command, **tables):
        data_args = (
            ["--data", write_tables(tmp_path / command[0], tables)] if tables else []
        )
        main([*command, *data_args, "--warehouse", str(tmp_path), "--tier", "prod"])
        return open_tables(spark, str(tmp_path / "prod"))

    return run_command


def test_weekly_workflow_end_to_end(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", small.CATALOGS | {"attendance_log": small.LOG}
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--tier", "prod"]
    main(
        [
            "weekly",
            "--data",
            data_dir,
            *warehouse_args,
            "--load-time",
            "2024-01-07T12:00",
        ]
    )
    main(["dashboard", *warehouse_args, "--sheet", "1"])
    stdout = capsys.readouterr().out
    assert "4 months" in stdout and "2024-01-07 12:00:00 UTC" in stdout

    exports_df = make_dataframe(
        spark,
        "sheet_exports",
        [small.make_export(1, ["2023-01-01,Morning"], sheet_id=2)],
    )
    unpack_exports(exports_df, str(tmp_path / "inbox"))
    main(["ingest", *warehouse_args, "--exports", str(tmp_path / "inbox")])
    prod_dir = str(tmp_path / "warehouse" / "prod")
    output_dir = str(tmp_path / "output")
    main(["query", "classes_overall", "--data", prod_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).first().metric_value == 6

    main(["register", *warehouse_args])
    assert spark.table("matledger_prod.class_attendance").count() == 6
    main(["teardown", *warehouse_args])
    assert not spark.catalog.databaseExists("matledger_prod")


def test_check_fails_on_foreign_key_violation(run):
    orphan = {"sheet_id": 1, "date": small.LOAD_TIME.date(), "class_id": 99}
    run("weekly", "--operation", "setup", **small.CATALOGS, class_attendance=[orphan])
    with pytest.raises(
        SystemExit, match="^class_attendance refers to class_catalog: 1 rows fail$"
    ):
        run("check")
    assert run("set-aside").num_rows("class_attendance_set_aside") == 1
    run("check")


def test_new_move_appears_on_page_after_extend_and_catch_up(run, tmp_path, capsys):
    additions_path = tmp_path / "additions.json"
    additions_path.write_text('{"move": [{"name": "Knee Tap", "type": "Throw"}]}')
    run("seed", **small.CATALOGS)
    run("extend", "--additions", str(additions_path))
    log_rows = [small.make_log_row(1, "2023-01-01", "Morning", moves=["Knee Tap"])]
    run("catch-up", "--first-day", "2024-01-07", attendance_log=log_rows, log_edits=[])
    run("page", "--sheet", "1", "--view", "2023")
    assert "['Knee Tap'] was the most practiced move in 2023" in capsys.readouterr().out


def test_append_quarantine_and_merge_commands(spark, run, tmp_path):
    log_rows = [*small.LOG, small.make_log_row(6, "someday", "Morning")]
    run("seed", **small.CATALOGS)
    assert run("append", attendance_log=log_rows).num_rows("class_attendance") == 5
    assert rows_of(
        run("quarantine", attendance_log=log_rows)["quarantine"], "row_no"
    ) == [(6,)]

    delete_edit = {
        "edit_id": 1,
        "row_no": 6,
        "op": "delete",
        "edited_at": small.LOAD_TIME,
    }
    run(
        "merge",
        "--output",
        str(tmp_path / "edited"),
        attendance_log=log_rows,
        log_edits=[delete_edit],
    )
    assert spark.read.parquet(str(tmp_path / "edited")).count() == 5


def test_stream_resumes_from_previous_run(spark, tmp_path, capsys):
    inbox_dir = tmp_path / "inbox"
    data_dir = write_tables(tmp_path / "data", small.CATALOGS)
    path_args = [
        "--inbox",
        str(inbox_dir),
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "live"),
    ]
    for rows in (small.LOG[:2], small.LOG[2:]):
        small.log(spark, rows).write.mode("append").parquet(
            str(inbox_dir / "attendance_log")
        )
        main(["stream", "log_ingest", *path_args])
    assert "attendance" in capsys.readouterr().out
    assert open_tables(spark, str(tmp_path / "live"))["log_facts"].count() == 5 + 7 + 10


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_builds_from_landing_zone(spark, empty_dir, tmp_path, name):
    tables = open_tables(spark, empty_dir)
    for folder in (*tables, "worksheet-Attendance"):
        (tmp_path / folder).mkdir()
    job = STREAM_JOBS[name](Inbox(spark, str(tmp_path), files_per_batch=1), tables)
    assert job.name == name and job.stream.isStreaming


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["describe", "top_skills"])
    assert "ties" in capsys.readouterr().out
    main(["list"])
    assert "weekly_refresh: Do the whole weekly run" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])

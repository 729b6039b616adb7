"""Tests for extending catalogs, backfilling loads, quarantining orphan rows and reading dashboard pages."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from matledger.jobs import loads
from matledger.jobs.backfill import BACKFILL_FAULTS, BACKFILL_RUNS, backfill_loads
from matledger.jobs.catalogs import extend_catalogs
from matledger.jobs.marts import read_page, rebuild_marts
from matledger.jobs.setup import create_tables
from matledger.jobs.upkeep import (
    QUARANTINE_TABLES,
    summarize_orphan_rows,
    quarantine_orphan_rows,
)
from matledger.operators.constraints import (
    check_constraints,
    find_foreign_key_violations,
)
from matledger.schemas import FACT_TABLES, MOVE
from matledger.sources.files import Folder
from matledger.sources.namespace import folder_namespace, open_namespace
from tests import small
from tests.building import make_dataframe, write_tables
from tests.comparing import rows_of
from tests.small import LOAD_TIME, make_log_row

DAY = date(2023, 1, 1)


def utc(month, day, hour, second=0):
    return datetime(2024, month, day, hour, 0, second, tzinfo=UTC)


def moves(spark, *rows):
    columns = ("id", "sheet_id", "class_id", "move_id")
    return make_dataframe(
        spark, MOVE.fact, [dict(zip(columns, row), date=DAY) for row in rows]
    )


def test_sheet_with_unknown_names_loads_after_extending_catalogs(
    spark, warehouse, catalogs
):
    create_tables(warehouse, catalogs | {MOVE.fact: moves(spark, (1, 9, 50, 7))})
    log = small.log(spark, [make_log_row(1, "2023-01-01", "Noon", moves=["Knee Tap"])])
    loads.refresh_sheets(warehouse, log, LOAD_TIME)
    assert warehouse.snapshot().num_rows(loads.LOAD_FAULTS) == 2

    names = ("Zip", "Sweep", "Knee Tap", "Zip", "sweep")
    additions = {
        "move": [{"name": name, "type": "Throw"} for name in names],
        "class": [{"name": "Noon", "type": "Gi", "duration": 45, "location": "Main"}],
        "position": [],
    }
    added_counts = extend_catalogs(warehouse, additions, LOAD_TIME)
    assert added_counts == {"move": 3, "class": 1, "position": 0}
    snapshot = warehouse.snapshot()
    assert not any(extend_catalogs(warehouse, additions, LOAD_TIME).values())
    assert warehouse.snapshot().version == snapshot.version
    assert rows_of(snapshot[MOVE.catalog].filter("id <= 7")) == rows_of(
        catalogs[MOVE.catalog]
    )
    new_moves_df = snapshot[MOVE.catalog].filter(F.col("created_at") == LOAD_TIME)
    assert rows_of(new_moves_df, "id", "name") == [
        (8, "Zip"),
        (9, "Knee Tap"),
        (10, "sweep"),
    ]

    loads.refresh_sheets(warehouse, log, LOAD_TIME)
    assert rows_of(warehouse.snapshot()[MOVE.fact], "class_id", "move_id") == [
        (50, 7),
        (51, 9),
    ]


def test_unknown_catalog_or_missing_field_rejects_all_additions(warehouse):
    create_tables(warehouse)
    valid_additions = {"position": [{"name": "Turtle"}]}
    with pytest.raises(ValueError, match="Unknown catalog"):
        extend_catalogs(warehouse, valid_additions | {"belt": []}, LOAD_TIME)
    with pytest.raises(ValueError, match="needs a type"):
        extend_catalogs(
            warehouse, valid_additions | {"move": [{"name": "Zip"}]}, LOAD_TIME
        )
    assert extend_catalogs(warehouse, valid_additions, LOAD_TIME) == {"position": 1}
    assert rows_of(warehouse.snapshot()["position_catalog"], "id", "name") == [
        (1, "Turtle")
    ]


def test_backfill_keeps_last_successful_load_across_dst_change(
    spark, warehouse, catalogs
):
    def make_edit(edit_id, received_at, row, op="update", edited_hour=12):
        timestamps = {"received_at": received_at, "edited_at": utc(3, 1, edited_hour)}
        return row | timestamps | {"edit_id": edit_id, "op": op}

    # Noon in New York is 17:00 UTC on 3 March 2024, and 16:00 from 10 March on.
    run_times = [utc(3, 3, 17), utc(3, 10, 16), utc(3, 17, 16), utc(3, 24, 16)]
    first_row = make_log_row(1, "2023-01-01", "Morning", moves=["Sweep"])
    log = small.log(spark, [first_row, make_log_row(2, "never", "Morning", sheet_id=2)])
    edits = [
        make_edit(1, run_times[1], first_row | {"move2": "Choke"}),
        make_edit(
            2, utc(3, 10, 16, second=1), first_row | {"class": "?"}, edited_hour=11
        ),
        make_edit(
            3, utc(3, 20, 0), make_log_row(3, "1/1/2023", "Morning"), op="insert"
        ),
        make_edit(4, utc(3, 12, 0), {"row_no": 2, "sheet_id": 2}, op="delete"),
    ]
    create_tables(warehouse, catalogs | {MOVE.fact: moves(spark, (1, 2, 1, 1))})
    backfill_args = (
        warehouse,
        log,
        make_dataframe(spark, "log_edits", edits),
        date(2024, 3, 3),
    )
    backfill_loads(*backfill_args)
    snapshot = warehouse.snapshot()
    assert rows_of(
        snapshot[BACKFILL_RUNS].withColumn("run_at", F.unix_seconds("run_at"))
    ) == [
        (run_times[0].timestamp(), 1, "loaded", 1, 1, 0),
        (run_times[0].timestamp(), 2, "failed", 0, 1, 0),
        (run_times[1].timestamp(), 1, "loaded", 1, 2, 0),
        (run_times[2].timestamp(), 1, "loaded", 1, 2, 0),
        (run_times[2].timestamp(), 2, "loaded", 0, 0, 0),
        (run_times[3].timestamp(), 1, "failed", 1, 2, 0),
    ]
    facts_df = snapshot[MOVE.fact].select(
        "sheet_id", "move_id", F.col("updated_at") == run_times[2]
    )
    assert rows_of(facts_df) == [(1, 2, True), (1, 3, True)]
    assert check_constraints(snapshot).filter("NOT passed").isEmpty()

    backfill_loads(*backfill_args)
    assert all(
        rows_of(warehouse.snapshot()[fact]) == rows_of(snapshot[fact])
        for fact in FACT_TABLES
    )


def test_backfill_does_not_materialize_full_sheet_per_run(
    spark, warehouse, catalogs, monkeypatch
):
    written_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        write_parquet(writer, path)
        written_counts.append(
            spark.read.schema(writer._df.schema).parquet(path).count()
        )

    rows = [make_log_row(n, str(DAY + timedelta(n)), "Morning") for n in range(100)]
    # Row 0 is edited every week. It duplicates row 1 in week 4 and has an invalid date in week 6.
    date_overrides = {4: "1/2/2023", 6: "never"}
    edits = [
        make_log_row(0, date_overrides.get(week, str(DAY)), "Morning")
        | {"edit_id": week, "op": "update"}
        | dict.fromkeys(
            ["edited_at", "received_at"], utc(3, 3, 0) + timedelta(weeks=week)
        )
        for week in range(1, 11)
    ]
    create_tables(warehouse, catalogs)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    edits_df = make_dataframe(spark, "log_edits", edits)
    backfill_loads(warehouse, small.log(spark, rows), edits_df, date(2024, 3, 3))

    snapshot = warehouse.snapshot()
    assert [run[2:4] for run in rows_of(snapshot[BACKFILL_RUNS])] == [
        ("failed" if week in date_overrides else "loaded", 100) for week in range(11)
    ]
    assert rows_of(snapshot[BACKFILL_FAULTS], "reason", "value", "occurrences") == [
        ("bad_date", "never", 1),
        ("repeated", "2023-01-02 Morning", 2),
    ]
    assert max(written_counts) <= len(rows) + len(edits)


def test_orphan_row_quarantine_is_idempotent_and_atomic(
    spark, warehouse, catalogs, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    attendance = [
        {"sheet_id": 1, "date": DAY, "class_id": class_id} for class_id in (1, 99)
    ]
    moves_df = moves(
        spark, (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 99, 99), (4, 1, 2, 99), (5, 1, 2, 1)
    )
    facts = {
        "class_attendance": make_dataframe(spark, "class_attendance", attendance),
        MOVE.fact: moves_df,
    }
    create_tables(warehouse, catalogs | facts)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        quarantine_orphan_rows(warehouse, warehouse.snapshot())
    assert rows_of(warehouse.snapshot()[MOVE.fact]) == rows_of(moves_df)

    for version in (1, 1, None):
        quarantine_orphan_rows(warehouse, warehouse.snapshot(version))
    snapshot = warehouse.snapshot()
    assert rows_of(summarize_orphan_rows(snapshot)) == [
        ("class_attendance", 1, 1, 1, 0, 0),
        ("moves_practiced", 1, 2, 1, 1, 1),
    ]
    quarantined_df = snapshot[QUARANTINE_TABLES[MOVE.fact]]
    expected_reasons = [
        (3, "unknown_class"),
        (4, "unknown_skill"),
        (5, "no_attendance"),
    ]
    assert rows_of(quarantined_df, "id", "reason") == expected_reasons
    assert rows_of(snapshot[MOVE.fact].union(quarantined_df.drop("reason"))) == rows_of(
        moves_df
    )
    assert find_foreign_key_violations(snapshot).isEmpty()


def test_read_page_scans_only_marts_and_pushes_down_sheet_filter(
    spark, warehouse, catalogs
):
    create_tables(warehouse, catalogs)
    loads.refresh_sheets(warehouse, small.log(spark), LOAD_TIME)
    rebuild_marts(warehouse)
    page = read_page(warehouse.snapshot(), sheet_id=1, view="2022")

    scans = page._jdf.queryExecution().sparkPlan().collectLeaves()
    pushed_filters = [
        scans.apply(n).metadata().apply("PushedFilters") for n in range(scans.size())
    ]
    assert all("EqualTo(sheet_id,1)" in filters for filters in pushed_filters)
    assert all("_metrics/" in file for file in page.inputFiles())

    move_rows = [("Armbar", 2, None, 1), ("Choke", 1, None, 2), ("Sweep", 1, None, 3)]
    assert rows_of(page.drop("sheet_id", "dashboard_view")) == [
        *(("all_moves", *row) for row in move_rows),
        (
            "headlines",
            "move",
            None,
            "['Armbar'] was the most practiced move in 2022",
            None,
        ),
        (
            "headlines",
            "position",
            None,
            "['Guard'] was the most practiced position in 2022",
            None,
        ),
        ("months", "2022-11", 1, None, None),
        ("months", "2022-12", 1, None, None),
        ("positions", "Guard", 2, None, 1),
        ("positions", "Mount", 1, None, 2),
        ("tiles", "class_hours", 2.25, None, None),
        ("tiles", "classes_attended", 2, None, None),
        ("tiles", "time_spent_training", None, "2 months", None),
        *(("top_moves", *row) for row in move_rows),
    ]


def test_namespace_with_missing_table_is_rejected_and_files_are_preserved(
    spark, tmp_path
):
    with folder_namespace(spark, write_tables(tmp_path, small.CATALOGS)) as namespace:
        assert (
            open_namespace(spark, namespace, [MOVE.catalog])[MOVE.catalog].count() == 4
        )
        with pytest.raises(LookupError, match="no table class_attendance"):
            open_namespace(spark, namespace)
    assert (
        not spark.catalog.databaseExists(namespace)
        and len(list(tmp_path.iterdir())) == 3
    )

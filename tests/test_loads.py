from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from matledger.jobs import loads, weekly
from matledger.jobs.setup import create_tables
from matledger.jobs.upkeep import repair_double_counts
from matledger.operators.constraints import ConstraintError, enforce_fact_constraints
from matledger.operators.facts import add_audit_columns
from matledger.schemas import BASE_TABLES, FACT_TABLES, MART_TABLES, MOVE
from matledger.sources import warehouse as storage
from matledger.sources.namespace import (
    folder_namespace,
    open_namespace,
    register_tables,
)
from tests import small
from tests.building import make_dataframe
from tests.comparing import rows_of
from tests.small import LOAD_TIME, LOG, make_log_row


@pytest.fixture
def loaded(spark, warehouse, catalogs):
    create_tables(warehouse, catalogs)
    loads.refresh_sheets(warehouse, small.log(spark), LOAD_TIME)
    return warehouse


def collect_tables(warehouse, tables):
    snapshot = warehouse.snapshot()
    return {table: rows_of(snapshot[table]) for table in tables}


def test_skill_ids_are_assigned_in_slot_order(loaded):
    snapshot = loaded.snapshot()
    positions = [1, 1, 2, 1, 2, 2, 3]
    moves = [1, 1, 2, 1, 2, 2, 2, 3, 3, 4]
    assert rows_of(snapshot["positions_practiced"], "id", "position_id") == [
        *enumerate(positions, 1)
    ]
    assert rows_of(snapshot["moves_practiced"], "id", "move_id") == [
        *enumerate(moves, 1)
    ]
    notes = [
        note
        for *_, note in rows_of(
            snapshot["class_attendance"], "date", "class_id", "notes"
        )
    ]
    assert notes == ["first", None, " ", None, "full"]
    for table in FACT_TABLES:
        assert snapshot[table].filter(F.col("created_at") != LOAD_TIME).isEmpty()


def test_validation_errors_are_reported_and_reject_only_affected_sheets(spark, loaded):
    before = collect_tables(loaded, FACT_TABLES)
    log_rows = [
        make_log_row(1, "2023-05-01", "Morning"),
        make_log_row(2, "2023-05-02", "Morning", moves=["armbar"]),
        make_log_row(3, "2023-02-30", "Morning", sheet_id=2),
        make_log_row(4, "2023-05-01", "", sheet_id=3),
        make_log_row(5, "2023-05-01", "Morning", positions=[" "], sheet_id=4),
        make_log_row(6, "2023-05-01", "Morning", sheet_id=5),
        make_log_row(7, "5/1/2023", "Morning", sheet_id=5),
        make_log_row(8, "2023-05-01", "Morning", moves=["Choke"], sheet_id=6),
    ]
    loads.refresh_sheets(loaded, small.log(spark, log_rows), LOAD_TIME)
    snapshot = loaded.snapshot()
    assert rows_of(snapshot[loads.LOAD_FAULTS]) == [
        (1, "unknown_move", "armbar", 1),
        (2, "bad_date", "2023-02-30", 1),
        (3, "unknown_class", None, 1),
        (4, "unknown_position", " ", 1),
        (5, "repeated", "2023-05-01 Morning", 2),
    ]
    assert {
        t: rows_of(snapshot[t].filter("sheet_id != 6")) for t in FACT_TABLES
    } == before
    assert rows_of(
        snapshot["moves_practiced"].filter("sheet_id = 6"), "id", "move_id"
    ) == [(11, 3)]


def test_failed_load_preserves_previous_snapshot(spark, loaded, monkeypatch):
    def raise_error(*_):
        raise OSError("stopped")

    before = collect_tables(loaded, FACT_TABLES)
    short_log_df = small.log(spark, LOG[:1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loads, "enforce_fact_constraints", raise_error)
        loads.refresh_sheets(loaded, short_log_df, LOAD_TIME)
    assert collect_tables(loaded, FACT_TABLES) == before
    loads.refresh_sheets(loaded, short_log_df, LOAD_TIME)
    assert [loaded.snapshot().num_rows(table) for table in FACT_TABLES] == [1, 1, 2]


def test_load_does_not_rewrite_untouched_sheets(spark, loaded):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in root.glob("*_practiced/*/*.parquet")
        }

    root = Path(urlparse(loaded.root).path)
    mtimes_before = get_file_mtimes()
    rows_before = collect_tables(loaded, FACT_TABLES)
    for move in ("Sweep", "Choke"):
        row = make_log_row(1, "2024-01-01", "Morning", moves=[move], sheet_id=2)
        loads.refresh_sheets(loaded, small.log(spark, [row]), LOAD_TIME)
    new_files = [
        str(file) for file, _ in get_file_mtimes().items() - mtimes_before.items()
    ]
    assert rows_of(spark.read.parquet(*new_files), "sheet_id", "move_id") == [
        (2, 2),
        (2, 3),
    ]

    snapshot = loaded.snapshot()
    assert {
        table: rows_of(snapshot[table].filter("sheet_id = 1")) for table in FACT_TABLES
    } == rows_before
    assert rows_of(snapshot[MOVE.fact].filter("sheet_id = 2"), "id", "move_id") == [
        (11, 3)
    ]


def test_retracted_rows_stay_deleted_in_sql_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_LAYERS", 4)
    schema, expected = "key bigint, value bigint", {}
    with warehouse.publishing() as txn:
        txn.create("t", spark.createDataFrame([], schema).schema)
    with folder_namespace(spark, warehouse.root) as namespace:
        for changes in (
            {1: 1, 2: 1, 3: 1},
            {1: 2},
            {2: 3},
            {3: 4},
            {1: 0},
            {2: 6},
            {1: 7},
        ):
            upserts = [item for item in changes.items() if item[1]]
            with warehouse.publishing() as txn:
                txn.retract("t", spark.createDataFrame(zip(changes), "key bigint"))
                txn.append("t", spark.createDataFrame(upserts, schema))
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            snapshot = warehouse.snapshot()
            register_tables(snapshot, namespace)
            sql_df = open_namespace(spark, namespace, ["t"])["t"]
            assert rows_of(snapshot["t"]) == rows_of(sql_df) == sorted(expected.items())
            assert list(snapshot) == ["t"] and len(snapshot.layers("t")) <= 4
    assert not spark.catalog.databaseExists(namespace)


def test_each_constraint_violation_raises(loaded):
    tables = dict(loaded.snapshot())
    attendance_df = tables["class_attendance"]
    moves_df = tables["moves_practiced"]

    def inject_nulls(column, df):
        return df.withColumn(
            column, F.when(F.col("date") > date(2022, 12, 1), F.col(column))
        )

    cases = [
        ('"attendances":2', {"class_attendance": attendance_df.union(attendance_df)}),
        ('"attendances":0', {"class_attendance": attendance_df.filter("class_id = 1")}),
        (
            "without its key",
            {table: inject_nulls("date", tables[table]) for table in FACT_TABLES},
        ),
        ("unknown class", {"class_catalog": tables["class_catalog"].filter("id > 1")}),
        ("unknown move", {"moves_practiced": moves_df.withColumn("move_id", F.lit(9))}),
        ("unknown move", {"moves_practiced": inject_nulls("move_id", moves_df)}),
        (
            "repeated or missing id",
            {"moves_practiced": moves_df.withColumn("id", F.lit(1))},
        ),
        ("repeated or missing id", {"moves_practiced": inject_nulls("id", moves_df)}),
    ]
    for message, invalid_tables in cases:
        with pytest.raises(ConstraintError, match=message):
            enforce_fact_constraints(tables | invalid_tables)


def test_reload_fact_returns_row_counts_and_resets_ids(spark, loaded, catalogs):
    counts = loads.reload_fact(
        loaded, MOVE.fact, small.log(spark, LOG[4:]), catalogs, LOAD_TIME
    )
    assert counts == loads.RowCounts(deleted=10, inserted=4)
    assert rows_of(loaded.snapshot()[MOVE.fact], "id") == [(1,), (2,), (3,), (4,)]


def test_append_deduplicates_visits_and_is_idempotent(spark, loaded, catalogs):
    rows = [
        make_log_row(1, "2022-11-07", "Morning", "rewritten"),
        make_log_row(3, "2024-01-01", "Morning", "second"),
        make_log_row(2, "1/1/2024", "Morning", "first", moves=["no such move"]),
    ]
    args = loaded, small.log(spark, rows), catalogs["class_catalog"], LOAD_TIME
    assert [loads.append_attendance(*args) for _ in range(2)] == [1, 0]
    notes = dict(rows_of(loaded.snapshot()["class_attendance"], "date", "notes"))
    assert notes[date(2022, 11, 7)] == notes[date(2024, 1, 1)] == "first"


def test_every_row_is_either_accepted_or_quarantined(spark, warehouse, catalogs):
    rows = [
        make_log_row(1, "2023-01-01", "Morning", moves=["?"]),
        make_log_row(2, "2023-01-01", "Morning"),
        make_log_row(3, "1/1/2023", "Morning"),
        make_log_row(4, "soon", None, "kept raw", ["?"], ["?"]),
    ]
    loads.quarantine_rows(warehouse, small.log(spark, rows), catalogs)
    snapshot = warehouse.snapshot()
    assert rows_of(snapshot[loads.ACCEPTED_ROWS], "row_no") == [(2,)]
    assert rows_of(snapshot[loads.QUARANTINE], "row_no", "notes", "reasons") == [
        (1, "", ["unknown_move"]),
        (3, "", ["repeated"]),
        (
            4,
            "kept raw",
            ["bad_date", "unknown_class", "unknown_position", "unknown_move"],
        ),
    ]


def test_duplicate_catalog_name_double_counts_until_repaired(
    spark, warehouse, catalogs
):
    duplicate_df = make_dataframe(
        spark, "move_catalog", [{"id": 5, "name": "Sweep", "type": "Any"}]
    )
    create_tables(
        warehouse,
        catalogs | {"move_catalog": catalogs["move_catalog"].union(duplicate_df)},
    )
    loads.refresh_sheets(warehouse, small.log(spark), LOAD_TIME)
    assert warehouse.snapshot().num_rows(MOVE.fact) == 14
    repair_double_counts(warehouse, warehouse.snapshot(), MOVE)
    snapshot = warehouse.snapshot()
    assert rows_of(snapshot[MOVE.fact].groupBy("move_id").count()) == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]
    assert rows_of(snapshot[MOVE.catalog], "id") == [(1,), (2,), (3,), (4,)]


def test_weekly_run_stops_at_failed_stage_and_reruns_are_idempotent(
    spark, catalogs, tmp_path
):
    root = str(tmp_path)
    with pytest.raises(KeyError, match="attendance_log"):
        weekly.run_weekly(spark, catalogs, root, load_time=LOAD_TIME)
    assert set(weekly.open_tier_warehouse(spark, root).snapshot()) == set(BASE_TABLES)

    source = catalogs | {"attendance_log": small.log(spark)}
    tables = [*BASE_TABLES, *MART_TABLES]
    first_run = collect_tables(
        weekly.run_weekly(spark, source, root, load_time=LOAD_TIME), tables
    )
    assert [len(first_run[mart]) for mart in MART_TABLES] == [17, 8, 11]
    for stage in weekly.STAGES:
        warehouse = weekly.run_weekly(spark, source, root, stage, load_time=LOAD_TIME)
    assert collect_tables(warehouse, tables) == first_run
    assert len(weekly.open_tier_warehouse(spark, root, "prod").snapshot()) == 0


@pytest.mark.parametrize("choice", [{"operation": "deploy"}, {"tier": "staging"}])
def test_rejects_unknown_operation_or_tier(spark, tmp_path, choice):
    with pytest.raises(ValueError, match="Unknown"):
        weekly.run_weekly(spark, {}, str(tmp_path), **choice)
    assert not any(tmp_path.iterdir())


def test_load_time_must_be_timezone_aware(spark):
    with pytest.raises(ValueError, match="time zone"):
        add_audit_columns(spark.range(1), datetime(2024, 1, 1))

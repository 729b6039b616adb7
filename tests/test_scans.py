"""Check that load validations share table scans and still detect every violation."""

from datetime import date

import pytest

from matledger.operators import constraints, validation
from matledger.schemas import MOVE, POSITION
from matledger.sources.scratch import materialize
from matledger.sources.tables import open_tables
from tests import small
from tests.building import write_tables
from tests.comparing import rows_of
from tests.small import make_log_row

VISIT = {"sheet_id": 1, "date": date(2023, 1, 1), "class_id": 1}
VALID_FACTS = {
    "class_attendance": [VISIT],
    POSITION.fact: [VISIT | {"id": 1, "position_id": 1}],
    MOVE.fact: [VISIT | {"id": 1, "move_id": 1}],
}


def scans_of_sheets(rows) -> int:
    """Count the optimized plan's scans of tables that have a ``sheet_id`` column."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum("sheet_id" in scans.apply(n).toString() for n in range(scans.size()))


def test_class_and_skill_checks_reuse_key_check_scans(spark, tmp_path, monkeypatch):
    checks = {}
    monkeypatch.setattr(constraints, "refuse_violations", checks.update)
    tables = open_tables(spark, write_tables(tmp_path, small.CATALOGS | VALID_FACTS))
    constraints.enforce_fact_constraints(tables)
    assert all(df.isEmpty() for df in checks.values())
    # One visit-key scan for each of the three fact tables, plus an id scan for both skill tables.
    assert sum(map(scans_of_sheets, checks.values())) == 5


def test_row_with_multiple_violations_is_reported_once_per_constraint(spark, tmp_path):
    moves = [
        VISIT | {"id": 1, "class_id": None, "move_id": move} for move in (1, 9, 9, None)
    ]
    facts = VALID_FACTS | {POSITION.fact: [], MOVE.fact: moves}
    tables = open_tables(spark, write_tables(tmp_path, small.CATALOGS | facts))
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_fact_constraints(tables)
    assert str(exc_info.value).splitlines() == [
        "repeated or missing id in moves_practiced:"
        ' {"range":1,"first_id":1,"num_rows":4,"num_ids":1}',
        "unknown class: {}",
        'unknown move: {"move_id":9}',
        "unknown move: {}",
        "visit without its key or one attendance row:"
        ' {"sheet_id":1,"date":"2023-01-01","attendances":0}',
    ]


def test_invalid_date_check_reuses_duplicate_visit_scan(spark, catalogs, monkeypatch):
    scan_counts = []

    def count_scans(rows, label):
        scan_counts.append(scans_of_sheets(rows))
        return rows

    log_df = materialize(small.log(spark), "log")
    monkeypatch.setattr(validation, "materialize", count_scans)
    assert validation.suspect_rows(log_df, catalogs).isEmpty()
    assert scan_counts == [2]


def test_flags_rows_with_missing_or_duplicate_values(spark, catalogs):
    unflagged_rows = [
        make_log_row(1, "2023-01-01", "Morning"),
        make_log_row(1, "1/1/2023", "Morning", moves=["Sweep"]),
        make_log_row(2, "2023-01-01", "Morning", sheet_id=None),
    ]
    flagged_rows = [
        make_log_row(None, "2023-01-02", "Morning"),
        make_log_row(3, None, "Morning"),
        make_log_row(4, "", "Evening"),
        make_log_row(5, "never", "?", sheet_id=None),
        make_log_row(6, "2023-01-03", None),
        make_log_row(7, "2023-01-04", ""),
        make_log_row(8, "2023-01-05", "Morning", moves=["?"]),
        make_log_row(8, "1/5/2023", "Morning"),
        make_log_row(9, "2023-01-06", "Morning"),
        make_log_row(10, "1/6/2023", "Morning"),
    ]
    result_df = validation.suspect_rows(
        small.log(spark, unflagged_rows + flagged_rows), catalogs
    )
    assert rows_of(result_df) == rows_of(small.log(spark, flagged_rows))

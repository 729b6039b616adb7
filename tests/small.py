"""A synthetic five-row sheet, small enough to compute expected results by hand.

It covers ties, gaps between slots, a duplicate move, a class without skills and a year boundary.
"""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matledger.schemas import CELL_COLUMNS, MOVE, POSITION
from matledger.sources.export_files import unpack_exports, get_worksheet_folder
from tests.building import make_dataframe

LOAD_TIME = datetime(2024, 1, 7, 12, tzinfo=UTC)

CATALOGS = {
    "class_catalog": [
        {"id": 1, "name": "Morning", "type": "Gi", "duration": 75, "location": "Main"},
        {
            "id": 2,
            "name": "Evening",
            "type": "No Gi",
            "duration": 60,
            "location": "Main",
        },
        {"id": 3, "name": "Weekend", "type": "Gi", "duration": 60, "location": "Main"},
    ],
    "position_catalog": [
        {"id": position_id, "name": name}
        for position_id, name in enumerate(["Guard", "Mount", "Back"], 1)
    ],
    "move_catalog": [
        {"id": move_id, "name": name, "type": "Any"}
        for move_id, name in enumerate(["Armbar", "Sweep", "Choke", "O’Lock"], 1)
    ],
}


def make_log_row(
    row_no, date, class_name, notes="", positions=(), moves=(), sheet_id=1
) -> dict:
    row = {
        "row_no": row_no,
        "sheet_id": sheet_id,
        "date": date,
        "class": class_name,
        "notes": notes,
    }
    blank_slots = dict.fromkeys((*POSITION.slots, *MOVE.slots), "")
    return (
        row
        | blank_slots
        | dict(zip(POSITION.slots, positions))
        | dict(zip(MOVE.slots, moves))
    )


LOG = [
    make_log_row(1, "2022-11-07", "Morning", "first", ["Guard"], ["Armbar", "Sweep"]),
    make_log_row(
        2, "12/31/2022", "Evening", "", ["Guard", "Mount"], ["Armbar", "", "Choke"]
    ),
    make_log_row(3, "2023-01-01", "Morning", " ", ["Mount"], ["Sweep", "Sweep"]),
    make_log_row(4, "1/1/2023", "Evening"),
    make_log_row(
        5,
        "2023-11-06",
        "Morning",
        "full",
        ["Guard", "Mount", "Back"],
        ["Armbar", "Sweep", "Choke", "O’Lock"],
    ),
]

HEADER = "Date,Class,Notes,Position #1,Position #2,Position #3,Move #1,Move #2,Move #3,Move #4"


def make_export(
    export_id, lines, day=1, sheet_id=1, header=HEADER, worksheet="Attendance"
) -> dict:
    return {
        "export_id": export_id,
        "sheet_id": sheet_id,
        "worksheet": worksheet,
        "exported_at": datetime(2024, 1, day, tzinfo=UTC),
        "content": "\n".join([header, *lines]),
    }


_MISNAMED_FILES = ("1_1_1 (1).csv", "1_99999999999999999999_1.csv", "blank.csv")
EXPECTED_INBOX_FAULTS = [
    *((None, "misnamed_file", name) for name in _MISNAMED_FILES),
    *((2, "missing_header", column) for column in sorted(CELL_COLUMNS)),
]


def make_inbox_with_invalid_files(spark: SparkSession, inbox_dir: Path) -> str:
    """Write a valid export, a later zero-byte export and three misnamed files (the last empty)."""
    exports = [
        make_export(1, ["2023-01-01,Morning"]),
        make_export(2, [], day=2, header=""),
    ]
    unpack_exports(make_dataframe(spark, "sheet_exports", exports), str(inbox_dir))
    for name, content in zip(_MISNAMED_FILES, [exports[0]["content"], HEADER, ""]):
        Path(get_worksheet_folder(str(inbox_dir)), name).write_text(content)
    return str(inbox_dir)


def make_catalog_dfs(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        table: make_dataframe(spark, table, rows) for table, rows in CATALOGS.items()
    }


def log(spark: SparkSession, rows: list[dict] = LOG) -> DataFrame:
    return make_dataframe(spark, "attendance_log", rows)

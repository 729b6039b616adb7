"""A synthetic data set of edge cases that the schemas allow. All names and notes are fictional.

It covers extreme IDs, a skewed sheet with a third of the rows, empty, duplicate and punctuated
names, orphaned foreign keys, timestamps near the Unix epoch and DST changes, and malformed cells.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from matledger.schemas import CELL_COLUMNS, SKILLS

LARGE_ID = 2**62 + 1
SKEWED_SHEET_ID = 7
SHEET_IDS = [SKEWED_SHEET_ID] * 5 + [-LARGE_ID, -1, 0, 1, 2, 3, 4, 5, 6, LARGE_ID]
CLEAN_SHEET_IDS = {SKEWED_SHEET_ID, -LARGE_ID, 0, 2, 4, LARGE_ID}

CLASSES = [
    (1, "Dawn", "North", 60),
    (2, "Dusk", "North", 90),
    (3, "Dawn", "north", 45),
    (4, "Stream", "Online", 30),
    (5, 'Open, "Mat"', "", 0),
    (6, "", "North", 60),
    (7, "Never Held", "South", 60),
    (LARGE_ID, "Camp 🥋", "South", 600),
]
NAMES = {
    "position": ["Guard", "guard", "Guard", "Écluse", "", "𝒳 Seat", "ｚ Seat"],
    "move": ["Arm", "ARM", "O'Lock", "(+)", "霧返し", "a\\E.b", ""] + ["Arm Drag"] * 3,
}
NOTES = [
    None,
    None,
    "",
    " ",
    "NULL",
    'said "go", then\r\nleft\n\n',
    "#3 back\\slash\\",
    "ARM DRAG, then o'lock.",
    "disarm arm2 (+) a\\e.b",
    "x(+) 霧返し。",
    "long " * 9000 + "arm",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    " 2023-01-05",
    "2023-01-05\n",
    "1/5/23",
    "0000-01-01",
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2023, 3, 12, 16, 0, 0, 0, UTC),
    datetime(2023, 3, 12, 16, 0, 0, 1, UTC),
    datetime(2024, 9, 29, 2, 30, 0, 999_999, UTC),
]
DAYS = [date(2023, 3, 5), date(2023, 3, 11), date(2024, 2, 29), date(2024, 10, 15)] + [
    date(2021, 12, 31) + timedelta(days) for days in [1, *range(0, 1100, 34)]
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows_by_table = {
        "class_catalog": [
            {
                "id": key,
                "name": name,
                "location": gym,
                "duration": minutes,
                "type": f"T{key % 2}",
            }
            for key, name, gym, minutes in CLASSES
        ],
        "attendance_log": _generate_log_rows(rng),
        "sheet_exports": _generate_exports(rng),
    }
    rows_by_table["log_edits"] = _generate_edits(
        rng, [row["row_no"] for row in rows_by_table["attendance_log"]]
    )

    class_ids = [1, 1, 1, 2, 3, 4, 5, 6, LARGE_ID, 99]
    visits = {
        (rng.choice(SHEET_IDS), rng.choice(DAYS), rng.choice(class_ids))
        for _ in range(700)
    }
    visits = [
        dict(zip(("sheet_id", "date", "class_id"), visit)) for visit in sorted(visits)
    ]
    # A stream replays the rows in this order, so most of them arrive late.
    rng.shuffle(visits)
    rows_by_table["class_attendance"] = [
        visit | {"notes": rng.choice(NOTES[:-1]), "updated_at": rng.choice(TIMESTAMPS)}
        for visit in visits
        if rng.random() < 0.9
    ] + [
        {"sheet_id": 20, "date": DAYS[0], "class_id": 99, "notes": NOTES[-1]},
        {
            "sheet_id": 21,
            "date": date(1969, 12, 29),
            "class_id": 5,
            "updated_at": TIMESTAMPS[1],
        },
    ]
    visits += [visits[0]] * 40 + [{"sheet_id": 22, "date": DAYS[0], "class_id": 1}] * 5
    for skill in SKILLS:
        names = NAMES[skill.name]
        rows_by_table[skill.catalog] = [
            {"id": key, "name": name, "type": f"Family {key % 3}"}
            for key, name in enumerate(names)
        ]
        rows_by_table[skill.fact] = [
            rng.choice(visits)
            | {"id": key * 7 - 50, skill.id_column: rng.randint(-1, len(names))}
            for key in range(1100)
        ]
    return rows_by_table


def _generate_cells(rng: random.Random, day: date, is_clean: bool) -> dict:
    date_strings = [
        day.isoformat(),
        f"{day.month}/{day.day}/{day.year}",
        day.strftime("%m/%d/%Y"),
    ]
    cells = {
        "date": rng.choice(date_strings),
        "class": rng.choice([name for _, name, _, _ in CLASSES if name]),
        "notes": rng.choice(NOTES[:-1]),
    }
    for skill in SKILLS:
        cells |= {
            slot: rng.choice([None, "", *NAMES[skill.name]]) for slot in skill.slots
        }
    if not is_clean and rng.random() < 0.3:
        cells["date"] = rng.choice(INVALID_DATES)
    if not is_clean and rng.random() < 0.6:
        cells[rng.choice(CELL_COLUMNS[1:])] = rng.choice(
            [None, "", " ", "dawn", "Arm ", "Gaurd", "Armm"]
        )
    return cells


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = []
    for sheet_id in sorted(set(SHEET_IDS) - {6}) + [30]:
        is_clean = sheet_id in CLEAN_SHEET_IDS
        days = rng.sample(DAYS, 30) if is_clean else rng.choices(DAYS[:3], k=30)
        for day in days:
            rows.append(_generate_cells(rng, day, is_clean) | {"sheet_id": sheet_id})
    rng.shuffle(rows)
    row_numbers = [-LARGE_ID, *range(-5, len(rows) - 7), LARGE_ID]
    numbered_rows = zip(row_numbers, rows)
    return [
        row | {"row_no": n, "entered_at": rng.choice(TIMESTAMPS)}
        for n, row in numbered_rows
    ]


def _generate_edits(rng: random.Random, row_numbers: list[int]) -> list[dict]:
    edits = []
    for edit_id in range(240):
        offset = timedelta(
            minutes=30 * rng.randrange(90), microseconds=rng.randrange(2)
        )
        edited_at = datetime(1969, 12, 31, tzinfo=UTC) + offset
        op = rng.choice(["insert", "update", "delete", "DELETE"])
        edit = {
            "edit_id": edit_id,
            "row_no": rng.choice(
                [3, rng.choice(row_numbers), rng.randrange(1000, 1020)]
            ),
            "sheet_id": rng.choice(SHEET_IDS),
            "op": op,
            "edited_at": edited_at,
            "received_at": edited_at
            + timedelta(hours=rng.choice([-1, 0, 1, 1.001, 500])),
        }
        edits.append(
            edit
            if op == "delete"
            else edit | _generate_cells(rng, rng.choice(DAYS), False)
        )
    return edits + rng.sample(edits, 30)


def _generate_exports(rng: random.Random) -> list[dict]:
    contents = ["", "\n\r\n", "\ufeff", ",".join(CELL_COLUMNS)]
    for _ in range(40):
        columns = rng.sample(CELL_COLUMNS, len(CELL_COLUMNS))
        irregular_headers = [columns[1:], [*columns, "Año, #"], [*columns, "DATE"]]
        columns = rng.choice([columns] * 5 + irregular_headers)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        buffer.write(rng.choice(["", "\ufeff", "\n"]))
        writer.writerow(f" {name[:-1].title()} ({name[-1]})" for name in columns)
        is_clean = rng.random() < 0.7
        for day in rng.sample(DAYS[:8], 5) if is_clean else rng.choices(DAYS[:3], k=5):
            cells = _generate_cells(random.Random(day.toordinal()), day, is_clean)
            record = [cells.get(name) for name in columns]
            writer.writerow(
                rng.choice([record] * 8 + [record[:-1], [*record, "surplus"], []])
            )
        contents.append(buffer.getvalue())
    rng.shuffle(contents)
    return [
        {
            "export_id": index - 3,
            "sheet_id": rng.choice(SHEET_IDS),
            "worksheet": "attendance" if index % 15 == 14 else "Attendance",
            "exported_at": rng.choice(TIMESTAMPS[1:]),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]

"""Schemas, primary keys and foreign keys of the domain tables.

Each athlete keeps a *sheet* with one row per class attended. A *skill* is a move or a position,
a *slot* is one of a row's numbered skill cells, and a *visit* is one athlete in one class on one
day.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]
"""DataFrames by table name: a folder of tables, a warehouse snapshot or a plain dict."""


@dataclass(frozen=True)
class SkillKind:
    """A kind of skill and the table and column names derived from it."""

    name: str
    num_slots: int

    @property
    def slots(self) -> tuple[str, ...]:
        return tuple(f"{self.name}{number}" for number in range(1, self.num_slots + 1))

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def catalog(self) -> str:
        return f"{self.name}_catalog"

    @property
    def fact(self) -> str:
        return f"{self.name}s_practiced"

    @property
    def mart(self) -> str:
        return f"{self.name}_metrics"


POSITION = SkillKind("position", num_slots=3)
MOVE = SkillKind("move", num_slots=4)
SKILLS = (POSITION, MOVE)
SKILL_TYPES = tuple(skill.name for skill in SKILLS)

CELL_COLUMNS = ("date", "class", "notes", *POSITION.slots, *MOVE.slots)
SHEET_KEY = ("sheet_id",)
VISIT_KEY = ("sheet_id", "date", "class_id")
PERIOD_COLUMNS = ("aggregation_category", "aggregation_value")
AUDIT_COLUMNS = ("created_at", "updated_at")
METRIC_COLUMNS = ("metric_name", *PERIOD_COLUMNS, "metric_value")

CATALOG_TABLES = {
    "class": "class_catalog",
    "position": POSITION.catalog,
    "move": MOVE.catalog,
}
FACT_TABLES = ("class_attendance", POSITION.fact, MOVE.fact)
# In dependency order: parent tables come before the tables that reference them.
BASE_TABLES = (*CATALOG_TABLES.values(), *FACT_TABLES)
ATTENDANCE_MART = "class_attendance_metrics"
MART_TABLES = (ATTENDANCE_MART, POSITION.mart, MOVE.mart)

# The location of classes that are not held at a gym.
ONLINE = "Online"


def get_skill_kind(skill_type: str) -> SkillKind:
    """Return the skill kind for ``move`` or ``position``; raise ``ValueError`` otherwise."""
    for skill in SKILLS:
        if skill.name == skill_type:
            return skill
    raise ValueError(f"Unknown skill type {skill_type!r}; choose move or position")


def get_catalog_table_name(kind: str) -> str:
    """Return the class, position or move catalog's table name; raise ``ValueError`` otherwise."""
    if kind not in CATALOG_TABLES:
        raise ValueError(
            f"Unknown catalog {kind!r}; choose from {', '.join(CATALOG_TABLES)}"
        )
    return CATALOG_TABLES[kind]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_INSTANT = TimestampType()
_CELL_FIELDS = dict.fromkeys(CELL_COLUMNS, _TEXT)
_VISIT_FIELDS = {"sheet_id": _ID, "date": _DAY, "class_id": _ID}
_AUDIT_FIELDS = dict.fromkeys(AUDIT_COLUMNS, _INSTANT)

SCHEMAS: dict[str, StructType] = {
    "attendance_log": _build_schema(
        row_no=_ID, sheet_id=_ID, **_CELL_FIELDS, entered_at=_INSTANT
    ),
    "sheet_exports": _build_schema(
        export_id=_ID,
        sheet_id=_ID,
        worksheet=_TEXT,
        exported_at=_INSTANT,
        content=_TEXT,
    ),
    "log_edits": _build_schema(
        edit_id=_ID,
        row_no=_ID,
        sheet_id=_ID,
        op=_TEXT,
        **_CELL_FIELDS,
        edited_at=_INSTANT,
        received_at=_INSTANT,
    ),
    "class_catalog": _build_schema(
        id=_ID,
        type=_TEXT,
        duration=IntegerType(),
        location=_TEXT,
        name=_TEXT,
        **_AUDIT_FIELDS,
    ),
    "position_catalog": _build_schema(id=_ID, name=_TEXT, **_AUDIT_FIELDS),
    "move_catalog": _build_schema(id=_ID, type=_TEXT, name=_TEXT, **_AUDIT_FIELDS),
    "class_attendance": _build_schema(**_VISIT_FIELDS, notes=_TEXT, **_AUDIT_FIELDS),
    "positions_practiced": _build_schema(
        id=_ID, **_VISIT_FIELDS, position_id=_ID, **_AUDIT_FIELDS
    ),
    "moves_practiced": _build_schema(
        id=_ID, **_VISIT_FIELDS, move_id=_ID, **_AUDIT_FIELDS
    ),
}

PRIMARY_KEYS = {
    name: VISIT_KEY if name == "class_attendance" else ("id",) for name in BASE_TABLES
}

REQUIRED_COLUMNS = {
    name: tuple(
        column
        for column in SCHEMAS[name].names
        if column not in {"notes", *_AUDIT_FIELDS}
    )
    for name in BASE_TABLES
}


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of each table in ``children`` reference the primary key of ``parent``."""

    children: tuple[str, ...]
    columns: tuple[str, ...]
    parent: str


FOREIGN_KEYS = (
    ForeignKey(FACT_TABLES, ("class_id",), "class_catalog"),
    ForeignKey((POSITION.fact,), (POSITION.id_column,), POSITION.catalog),
    ForeignKey((MOVE.fact,), (MOVE.id_column,), MOVE.catalog),
    ForeignKey((POSITION.fact, MOVE.fact), VISIT_KEY, "class_attendance"),
)

"""Clean and reshape the wide-format log, which has one row per class and one column per slot.

Catalog joins have no broadcast hint. Spark broadcasts a catalog if it is small enough, and
otherwise uses a shuffle join and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.cells import blank_to_null, parse_log_date
from matledger.operators.stacking import union_by_name
from matledger.schemas import CATALOG_TABLES, CELL_COLUMNS, SKILLS, SkillKind, Tables


def blank_cells_to_null(log: DataFrame) -> DataFrame:
    """Replace every cell that is exactly ``""`` with null."""
    return log.withColumns({cell: blank_to_null(F.col(cell)) for cell in CELL_COLUMNS})


def clean_cells(log: DataFrame) -> DataFrame:
    """Replace blank cells with null and parse ``date``. Invalid dates become null."""
    cleaned = {cell: blank_to_null(F.col(cell)) for cell in CELL_COLUMNS}
    return log.withColumns({**cleaned, "date": parse_log_date(F.col("date"))})


def resolve_ids(
    df: DataFrame, catalog: DataFrame, kind: str, how: str = "left"
) -> DataFrame:
    """Add ``<kind>_id`` by joining the ``kind`` column to the catalog on exact name.

    A name that appears twice in the catalog produces two rows.
    """
    id_lookup = catalog.select(
        F.col("name").alias(kind), F.col("id").alias(f"{kind}_id")
    )
    return df.join(id_lookup, kind, how)


def normalize_log(
    log: DataFrame, classes: DataFrame, keep: Sequence[str] = ("row_no", "sheet_id")
) -> DataFrame:
    """Clean the log's cells and add ``class_id`` without dropping any rows."""
    date_col, class_col, *other_cols = CELL_COLUMNS
    resolved = resolve_ids(clean_cells(log), classes, "class")
    return resolved.select(*keep, date_col, class_col, "class_id", *other_cols)


def unpivot_slots(log: DataFrame, skill: SkillKind, keep: Sequence[str]) -> DataFrame:
    """Unpivot one skill kind to a row per ``slot`` number, including empty slots."""
    slot_cols = [
        F.col(slot).alias(str(number)) for number, slot in enumerate(skill.slots, 1)
    ]
    unpivoted = log.unpivot(list(keep), slot_cols, "slot", skill.name)
    return unpivoted.withColumn("slot", F.col("slot").cast("int"))


def unpivot_filled_slots(
    log: DataFrame, skill: SkillKind, keep: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`unpivot_slots` with a non-empty skill name."""
    return unpivot_slots(log, skill, keep).filter(F.col(skill.name) != "")


def unpivot_name_cells(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot every column that references a catalog into ``catalog`` and ``name``.

    Empty slots are dropped. An empty class is kept with a null name because a class is required.
    """
    name_cols = [F.col("class")]
    name_cols += [
        F.col(slot).alias(skill.name) for skill in SKILLS for slot in skill.slots
    ]
    unpivoted = log.unpivot(list(keep), name_cols, "catalog", "name")
    filtered = unpivoted.filter((F.col("name") != "") | (F.col("catalog") == "class"))
    return filtered.withColumn("name", blank_to_null(F.col("name")))


def union_catalogs(
    catalogs: Tables, kinds: Iterable[str] = CATALOG_TABLES
) -> DataFrame:
    """Union the given catalog kinds (all by default) as ``catalog``, ``name`` and ``id``."""
    return union_by_name(
        catalogs[CATALOG_TABLES[kind]].select(
            F.lit(kind).alias("catalog"), "name", "id"
        )
        for kind in kinds
    )

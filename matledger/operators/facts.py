"""Convert between the normalized log and the three fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.operators.log import (
    union_catalogs,
    unpivot_filled_slots,
    normalize_log,
    resolve_ids,
)
from matledger.operators.models import select_class_details, deduplicate_catalog
from matledger.operators.ordering import add_row_numbers
from matledger.operators.ranking import get_first_per_group, get_first_n_per_group
from matledger.operators.stacking import union_by_name
from matledger.schemas import (
    AUDIT_COLUMNS,
    CELL_COLUMNS,
    MOVE,
    POSITION,
    SKILL_TYPES,
    SKILLS,
    VISIT_KEY,
    SkillKind,
    Tables,
)
from matledger.sources.scratch import materialize

ROW_COUNT_COLUMNS = {
    "class_attendance": "attendance_rows",
    MOVE.fact: "move_rows",
    POSITION.fact: "position_rows",
}


def add_audit_columns(df: DataFrame, load_time: datetime | Column) -> DataFrame:
    """Set both audit columns to the timezone-aware ``load_time`` shared by all tables in a load."""
    if isinstance(load_time, datetime) and load_time.tzinfo is None:
        raise ValueError("The load time needs a time zone")
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, F.lit(load_time)))


def attendance_rows(normalized: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one attendance record per log row, including classes with no skills."""
    return normalized.select(*keep, *VISIT_KEY, "notes")


def build_skill_rows(
    normalized: DataFrame,
    catalog: DataFrame,
    skill: SkillKind,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per filled ``slot`` and matching catalog id. Unmatched names get a null id."""
    slots = unpivot_filled_slots(normalized, skill, [*keep, *VISIT_KEY])
    return resolve_ids(slots, catalog, skill.name).select(
        *keep, *VISIT_KEY, "slot", skill.id_column
    )


def stage_facts(
    normalized: DataFrame, catalogs: Tables, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Stage the rows of the three fact tables, without surrogate keys or audit columns."""
    staged = {"class_attendance": attendance_rows(normalized, keep)}
    for skill in SKILLS:
        staged[skill.fact] = build_skill_rows(
            normalized, catalogs[skill.catalog], skill, keep
        )
    return staged


def stage_combined_facts(normalized: DataFrame, catalogs: Tables) -> DataFrame:
    """Stage all three fact tables in one pass, tagged by ``kind``. Attendance rows use slot 0."""

    def make_entry(kind: str, slot: int, name: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(slot).alias("slot"), name.alias("name")
        )

    entries = [make_entry("attendance", 0, F.col("class"))]
    for skill in SKILLS:
        entries += [
            make_entry(skill.name, n, F.col(slot))
            for n, slot in enumerate(skill.slots, 1)
        ]
    unpivoted = normalized.select("*", F.inline(F.array(*entries))).filter(
        F.col("name").isNotNull()
    )
    skill_ids = union_catalogs(catalogs, SKILL_TYPES).toDF("kind", "name", "skill_id")
    return unpivoted.join(skill_ids, ["kind", "name"], "left").select(
        "row_no", "class_id", "kind", "slot", "skill_id", "sheet_id", "date"
    )


def assign_skill_row_ids(
    df: DataFrame,
    skill: SkillKind,
    row_order: Sequence[str] = ("row_no",),
    start: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive ids to staged skill rows, ordered by slot and then by ``row_order``."""
    numbered = add_row_numbers(
        df, ["slot", *row_order, "class_id", skill.id_column], start=start
    )
    return numbered.select("id", *VISIT_KEY, skill.id_column, *keep)


def find_new_attendance(
    log: DataFrame, classes: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the first log row of each visit not in ``existing``, skipping rows with a null key."""
    valid_df = normalize_log(log, classes).filter(
        "date IS NOT NULL AND class_id IS NOT NULL"
    )
    return attendance_rows(get_first_per_group(valid_df, VISIT_KEY, "row_no")).join(
        existing, list(VISIT_KEY), "anti"
    )


def count_rows_per_sheet(facts: Tables, by: Sequence[str] = ("sheet_id",)) -> DataFrame:
    """Count the rows per sheet in each of the three fact tables."""
    tagged = [
        facts[table].select(*by, F.lit(1).alias(column))
        for table, column in ROW_COUNT_COLUMNS.items()
    ]
    counts = [F.count(column).alias(column) for column in ROW_COUNT_COLUMNS.values()]
    return union_by_name(tagged, fill_missing=True).groupBy(*by).agg(*counts)


def compare_facts(new: Tables, old: Tables) -> DataFrame:
    """Classify each visit as ``added``, ``removed``, ``changed`` or ``unchanged``, with diff flags.

    Skills are compared as multisets: new rows count as +1 and old rows as -1, so any skill id with
    a non-zero sum is a difference.
    """
    join_keys = list(VISIT_KEY)
    flags = {skill: f"{skill.name}s_differ" for skill in SKILLS}
    signed_rows = union_by_name(
        facts[skill.fact].select(
            *VISIT_KEY,
            F.lit(skill.name).alias("skill_type"),
            F.col(skill.id_column).alias("skill_id"),
            F.lit(sign).alias("sign"),
        )
        for facts, sign in ((new, 1), (old, -1))
        for skill in SKILLS
    )
    # Only diff skills for existing sheets. Most sheets in a load are new and have no baseline.
    existing_sheets = old["class_attendance"].select("sheet_id").distinct()
    skill_diffs = (
        signed_rows.join(
            materialize(existing_sheets, "stored-sheets"), "sheet_id", "semi"
        )
        .groupBy(*VISIT_KEY, "skill_type", "skill_id")
        .agg(F.sum("sign").alias("balance"))
        .filter(F.col("balance") != 0)
        .groupBy(*VISIT_KEY)
        .agg(
            *(
                F.bool_or(F.col("skill_type") == s.name).alias(flag)
                for s, flag in flags.items()
            )
        )
    )

    def select_notes(facts: Tables, alias: str) -> DataFrame:
        return facts["class_attendance"].select(
            *VISIT_KEY, F.struct("notes").alias(alias)
        )

    joined = (
        select_notes(new, "new")
        .join(select_notes(old, "old"), join_keys, "full")
        .join(skill_diffs, join_keys, "left")
    )
    diff_exprs = {"notes_differ": ~F.col("new.notes").eqNullSafe(F.col("old.notes"))}
    diff_exprs |= {flag: F.coalesce(flag, F.lit(False)) for flag in flags.values()}
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.greatest(*diff_exprs.values()), "changed")
        .otherwise("unchanged")
    )
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    return joined.select(
        *VISIT_KEY,
        change_type.alias("change"),
        *(F.when(is_matched, expr).alias(name) for name, expr in diff_exprs.items()),
    )


def wide_log(tables: Tables) -> DataFrame:
    """Pivot the stored facts back to the wide sheet layout.

    ``num_overflow`` counts the skills that did not fit in a slot. Only the first id of each name is
    written, so reloading the result reproduces the same facts.
    """
    wide_df = tables["class_attendance"].join(
        _assign_skills_to_slots(tables), list(VISIT_KEY), "left"
    )
    wide_df = wide_df.join(
        select_class_details(tables["class_catalog"]), "class_id", "left"
    )
    for skill in SKILLS:
        for slot in skill.slots:
            name_lookup = (
                tables[skill.catalog].select("id", "name").toDF(f"{slot}_id", slot)
            )
            wide_df = wide_df.join(name_lookup, f"{slot}_id", "left")
    return wide_df.withColumn("date", F.col("date").cast("string")).select(
        "sheet_id",
        "class_id",
        *CELL_COLUMNS,
        F.zeroifnull("num_overflow").alias("num_overflow"),
    )


def _assign_skills_to_slots(tables: Tables) -> DataFrame:
    """Return one row per visit with the skill id for each slot and the overflow count."""
    dfs = []
    for skill in SKILLS:
        canonical_ids = (
            deduplicate_catalog(tables[skill.catalog])
            .select("id")
            .toDF(skill.id_column)
        )
        skill_rows = tables[skill.fact].join(canonical_ids, skill.id_column, "semi")
        ranked = get_first_n_per_group(
            skill_rows, VISIT_KEY, ["id"], skill.num_slots, "slot"
        )
        slot_cols = (
            F.when(F.col("slot") == n, F.col(skill.id_column)).alias(f"{slot}_id")
            for n, slot in enumerate(skill.slots, 1)
        )
        overflow_count = (F.count("*") - skill.num_slots).alias("num_overflow")
        dfs.append(ranked.select(*VISIT_KEY, *slot_cols))
        dfs.append(
            skill_rows.groupBy(*VISIT_KEY)
            .agg(overflow_count)
            .filter(F.col("num_overflow") > 0)
        )
    slot_aggs = (
        F.max(f"{slot}_id").alias(f"{slot}_id")
        for skill in SKILLS
        for slot in skill.slots
    )
    visits = union_by_name(dfs, fill_missing=True).groupBy(*VISIT_KEY)
    return visits.agg(*slot_aggs, F.sum("num_overflow").alias("num_overflow"))

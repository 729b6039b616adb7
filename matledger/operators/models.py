"""Fact tables joined to their catalogs. These models are analyst views and are never persisted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import month_label, year_label
from matledger.operators.ranking import get_first_per_group
from matledger.operators.stacking import union_by_name
from matledger.schemas import SKILLS, VISIT_KEY, SkillKind, Tables


def select_class_details(classes: DataFrame) -> DataFrame:
    """Select and rename class catalog columns for joining to attendance."""
    return classes.select(
        F.col("id").alias("class_id"),
        F.col("name").alias("class"),
        F.col("type").alias("class_type"),
        F.col("duration").alias("class_duration"),
        "location",
    )


def select_skill_names(catalog: DataFrame, skill: SkillKind) -> DataFrame:
    """Select and rename skill catalog columns for joining to the skill's fact table."""
    return catalog.select(
        F.col("id").alias(skill.id_column), F.col("name").alias(skill.name)
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate a catalog by name, keeping the row with the smallest id."""
    return get_first_per_group(catalog, ["name"], "id")


def build_attendance_model(tables: Tables) -> DataFrame:
    """Enrich attendance with period labels and class details, which are null for unknown ids."""
    classes = select_class_details(tables["class_catalog"])
    joined = tables["class_attendance"].join(classes, "class_id", "left")
    return joined.select(
        "sheet_id",
        "date",
        year_label("date").alias("year"),
        month_label("date").alias("month"),
        "class_id",
        "class",
        "class_type",
        "class_duration",
    )


def build_skill_model(tables: Tables, skill: SkillKind) -> DataFrame:
    """Enrich a skill fact table with the year and the skill name, which is null for unknown ids."""
    names = select_skill_names(tables[skill.catalog], skill)
    joined = tables[skill.fact].join(names, skill.id_column, "left")
    year = year_label("date").alias("year")
    return joined.select(
        "id", "sheet_id", "date", year, "class_id", skill.id_column, skill.name
    )


def get_known_skills(tables: Tables, skill: SkillKind) -> DataFrame:
    """Return the rows of :func:`build_skill_model` whose skill id exists in the catalog."""
    return build_skill_model(tables, skill).filter(F.col(skill.name).isNotNull())


def build_all_skills_model(tables: Tables) -> DataFrame:
    """Union both skill models into one table with ``skill_type``, ``skill_id`` and ``skill``."""
    return union_by_name(
        build_skill_model(tables, skill)
        .select(F.lit(skill.name).alias("skill_type"), "*")
        .withColumnsRenamed({skill.id_column: "skill_id", skill.name: "skill"})
        for skill in SKILLS
    )


def encode_skills(tables: Tables, skills: Sequence[SkillKind] = SKILLS) -> DataFrame:
    """Return the visit key, ``skill_type`` and hashed name ``code`` of every known skill row.

    Sets and pairs of skills are much cheaper to build from integer codes than from strings.
    """
    return union_by_name(
        tables[skill.fact]
        .select(*VISIT_KEY, F.col(skill.id_column).alias("id"))
        .join(_encode_catalog(tables, skill), "id")
        .select(*VISIT_KEY, "skill_type", "code")
        for skill in skills
    )


def build_skill_code_lookup(
    tables: Tables, skills: Sequence[SkillKind] = SKILLS
) -> DataFrame:
    """Map each ``code`` to its ``skill_type``, ``skill`` and a ``label`` such as ``move:Armbar``."""
    return (
        union_by_name(_encode_catalog(tables, skill) for skill in skills)
        .drop("id")
        .distinct()
    )


def _encode_catalog(tables: Tables, skill: SkillKind) -> DataFrame:
    # With a 64-bit hash, the collision probability is about 1 in 36 million for a million names.
    label = F.concat(F.lit(f"{skill.name}:"), "name")
    return tables[skill.catalog].select(
        "id",
        F.xxhash64(label).alias("code"),
        F.lit(skill.name).alias("skill_type"),
        F.col("name").alias("skill"),
        label.alias("label"),
    )

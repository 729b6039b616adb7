"""Fact table repairs: deduplicate double-counted rows and flag dangling foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.marts import count_skills_by_year
from matledger.operators.ranking import get_first_per_group
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.schemas import SKILLS, VISIT_KEY, SkillKind, Tables

# Listed in order of precedence.
DANGLING_REASONS = ("unknown_class", "unknown_skill", "no_attendance")


def deduplicate_skill_fact(tables: Tables, skill: SkillKind) -> DataFrame:
    """Deduplicate a skill fact table to one row per mention, using the smallest id for each name.

    A load writes a mention once for each catalog id with that name, so within a visit the id with
    the most rows has exactly one row per mention. Those rows are kept. Only rows with duplicate
    catalog names are shuffled.
    """
    fact_df = tables[skill.fact]
    catalog_df = tables[skill.catalog]
    id_col = skill.id_column
    name_stats_df = catalog_df.groupBy("name").agg(
        F.min("id").alias("first_id"), F.count("*").alias("ids")
    )
    duplicate_ids_df = catalog_df.join(name_stats_df.filter(F.col("ids") > 1), "name")
    duplicate_ids_df = duplicate_ids_df.select(F.col("id").alias(id_col), "first_id")

    affected_df = fact_df.join(duplicate_ids_df, id_col)
    counts_df = affected_df.groupBy(*VISIT_KEY, "first_id", id_col).count()
    most_frequent_ids_df = get_first_per_group(
        counts_df, [*VISIT_KEY, "first_id"], F.desc("count"), id_col
    )
    deduplicated_df = affected_df.join(
        most_frequent_ids_df, [*VISIT_KEY, id_col], "semi"
    )
    remapped_df = deduplicated_df.withColumn(id_col, F.col("first_id")).drop("first_id")
    return union_by_name(
        [fact_df.join(duplicate_ids_df, id_col, "anti"), remapped_df]
    ).select(fact_df.columns)


def compare_repair_counts(
    stored: Tables, repaired: Tables, skill: SkillKind
) -> DataFrame:
    """Return row counts per skill name and year, before and after the repair."""
    tables_by_count_col = {"stored_count": stored, "repaired_count": repaired}
    count_dfs = [
        count_skills_by_year(tables, skill).withColumnRenamed("count", count_col)
        for count_col, tables in tables_by_count_col.items()
    ]
    yearly_df = union_by_name(count_dfs, fill_missing=True).withColumn(
        "year", F.col("year").cast("string")
    )
    return yearly_df.groupBy(skill.name, "year").agg(
        *(F.sum(count_col).alias(count_col) for count_col in tables_by_count_col)
    )


def add_dangling_reason(tables: Tables, fact_name: str) -> DataFrame:
    """Add each fact row's first failed foreign key check as ``reason``, or null if all pass."""
    parent_key_dfs = [tables["class_catalog"].select("id").toDF("class_id")]
    for skill in SKILLS:
        if skill.fact == fact_name:
            parent_key_dfs.append(
                tables[skill.catalog].select("id").toDF(skill.id_column)
            )
            parent_key_dfs.append(tables["class_attendance"].select(*VISIT_KEY))
    df, reason_exprs = tables[fact_name], []
    for reason, keys_df in zip(DANGLING_REASONS, parent_key_dfs):
        key_counts_df = aggregate_for_skew_join(
            keys_df, keys_df.columns
        ).withColumnRenamed("num_rows", reason)
        df = df.join(key_counts_df, keys_df.columns, "left")
        reason_exprs.append(F.when(F.col(reason).isNull(), reason))
    return df.select(
        *tables[fact_name].columns, F.coalesce(*reason_exprs).alias("reason")
    )

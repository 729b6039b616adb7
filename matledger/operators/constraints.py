"""Checks for primary key, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.operators.stacking import union_by_name
from matledger.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SKILLS,
    VISIT_KEY,
    ForeignKey,
    SkillKind,
    Tables,
)

MAX_EXAMPLES = 5

_FAULT_COLUMN = "_fault"


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


def count_nulls(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute ``num_rows`` and ``num_null`` for the given columns, scanning each table once."""

    def count_for_table(table: str) -> DataFrame:
        null_counts = [
            F.count_if(F.col(column).isNull()).alias(column)
            for column in columns[table]
        ]
        counts = tables[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("num_rows"),
            *null_counts,
        )
        return counts.unpivot(
            ["table_name", "num_rows"], None, "column_name", "num_null"
        )

    return union_by_name(map(count_for_table, columns)).select(
        "table_name", "column_name", "num_rows", "num_null"
    )


def count_keys(tables: Tables) -> DataFrame:
    """Count the rows, distinct primary keys and duplicated primary keys of each base table."""

    def count_for_table(table: str) -> DataFrame:
        return (
            tables[table]
            .groupBy(*PRIMARY_KEYS[table])
            .count()
            .agg(
                F.lit(table).alias("table_name"),
                F.zeroifnull(F.sum("count")).alias("num_rows"),
                F.count("*").alias("num_keys"),
                F.count_if(F.col("count") > 1).alias("num_repeated_keys"),
            )
        )

    return union_by_name(map(count_for_table, PRIMARY_KEYS))


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its orphan row count."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        children = union_by_name(
            tables[child].select(F.lit(child).alias("child_table"), *key.columns)
            for child in key.children
        )
        parents = (
            tables[key.parent].select(*PRIMARY_KEYS[key.parent]).toDF(*key.columns)
        )
        return (
            children.groupBy("child_table", *key.columns)
            .agg(F.count("*").alias("num_rows"))
            .join(parents, list(key.columns), "anti")
            .withColumnRenamed(key.columns[-1], "missing_id")
            .withColumn("parent_table", F.lit(key.parent))
        )

    return union_by_name(map(find_orphans, FOREIGN_KEYS), fill_missing=True).select(
        "child_table", "parent_table", "sheet_id", "date", "missing_id", "num_rows"
    )


def check_constraints(tables: Tables) -> DataFrame:
    """Report whether each primary key, foreign key and not-null constraint ``passed``.

    Returns one row per base table constraint. ``num_violations`` counts the violating rows; for
    duplicate keys, it counts all but one row per key.
    """
    pk_results = count_keys(tables).select(
        "table_name", F.lit("primary key"), F.col("num_rows") - F.col("num_keys")
    )
    not_null_results = count_nulls(tables, REQUIRED_COLUMNS).select(
        "table_name", F.concat(F.lit("requires "), "column_name"), "num_null"
    )

    def summarize_fk(child: str, parent: str) -> Column:
        matches_fk = (F.col("child_table") == child) & (F.col("parent_table") == parent)
        return F.struct(
            F.lit(child).alias("table_name"),
            F.lit(f"refers to {parent}").alias("rule"),
            F.zeroifnull(F.sum(F.when(matches_fk, F.col("num_rows")))).alias(
                "num_violations"
            ),
        )

    fk_aggs = [
        summarize_fk(child, key.parent)
        for key in FOREIGN_KEYS
        for child in key.children
    ]
    fk_results = find_foreign_key_violations(tables).agg(
        F.array(*fk_aggs).alias("references")
    )
    results = (
        fk_results.select(F.inline("references"))
        .union(pk_results)
        .union(not_null_results)
    )
    return results.withColumn("passed", F.col("num_violations") == 0)


def enforce_fact_constraints(tables: Tables) -> None:
    """Raise if the three fact tables violate a not-null, primary key or foreign key constraint.

    Every load blocks on this, so the checks are combined. Requiring exactly one attendance row per
    visit covers that table's primary key and both foreign keys that reference it. The scans that
    check the keys also collect the referenced class and skill ids.
    """
    key_dfs = [
        tables[skill.fact].select(*VISIT_KEY, F.lit(0).alias("attendances"))
        for skill in SKILLS
    ]
    key_dfs.append(
        tables["class_attendance"].select(*VISIT_KEY, F.lit(1).alias("attendances"))
    )
    visits = (
        union_by_name(key_dfs)
        .groupBy(*VISIT_KEY)
        .agg(F.sum("attendances").alias("attendances"))
    )
    is_invalid = F.expr("attendances != 1 OR sheet_id IS NULL OR date IS NULL")
    message = _format_violation(
        "visit without its key or one attendance row", *visits.columns
    )
    class_ids = visits.select(
        "class_id", F.when(is_invalid, message).alias(_FAULT_COLUMN)
    )
    checks = {
        "unknown class": _find_unknown_ids(
            class_ids, "class_id", tables["class_catalog"]
        )
    }
    for skill in SKILLS:
        skill_ids = _check_id_uniqueness(tables[skill.fact], skill)
        checks[f"unknown {skill.name}"] = _find_unknown_ids(
            skill_ids, skill.id_column, tables[skill.catalog]
        )
    refuse_violations(checks)


def refuse_violations(checks: Mapping[str, DataFrame]) -> None:
    """Run the named checks as one query and raise with sample violations if any returns rows.

    A row with a non-null ``_fault`` is reported with that message instead of the check name.
    """

    def format_messages(name: str, violations: DataFrame) -> DataFrame:
        fault_cols = [_FAULT_COLUMN] if _FAULT_COLUMN in violations.columns else []
        return violations.select(
            F.coalesce(*fault_cols, _format_violation(name, "*")).alias("message")
        )

    examples = (
        union_by_name(starmap(format_messages, checks.items()))
        .orderBy("message")
        .take(MAX_EXAMPLES)
    )
    if examples:
        raise ConstraintError("\n".join(example.message for example in examples))


def _format_violation(rule: str, *columns: str) -> Column:
    return F.concat(F.lit(f"{rule}: "), F.to_json(F.struct(*columns)))


def _find_unknown_ids(df: DataFrame, column: str, catalog: DataFrame) -> DataFrame:
    """Return the ids missing from the catalog, plus any ``_fault`` messages already in ``df``."""
    # Emit each fault as a separate row with a null id so that it survives the anti join.
    exploded = df.select(
        column, F.explode(F.array(_FAULT_COLUMN, F.lit(None))).alias(_FAULT_COLUMN)
    )
    ids_and_faults = exploded.withColumn(
        column, F.when(F.isnull(_FAULT_COLUMN), F.col(column))
    ).distinct()
    return ids_and_faults.join(catalog.select("id").toDF(column), column, "anti")


def _check_id_uniqueness(df: DataFrame, skill: SkillKind) -> DataFrame:
    """Return the skill ids in each row id bucket, with a ``_fault`` for duplicate or null row ids.

    Only a bitmap and a set of skill ids per bucket are shuffled, rather than the full rows.
    """
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("id"))
    buckets = df.groupBy(F.bitmap_bucket_number("id").alias("range")).agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("num_rows"),
        F.bitmap_count(bitmap).alias("num_ids"),
        F.collect_set(skill.id_column).alias("skills"),
        F.bool_or(F.isnull(skill.id_column)).alias("lacks_skill"),
    )
    skill_ids = F.when(F.col("lacks_skill"), F.array_append("skills", None)).otherwise(
        F.col("skills")
    )
    rule = f"repeated or missing id in {skill.fact}"
    message = _format_violation(rule, "range", "first_id", "num_rows", "num_ids")
    fault = F.when(F.expr("num_rows != num_ids OR first_id IS NULL"), message)
    return buckets.select(
        F.explode(skill_ids).alias(skill.id_column), fault.alias(_FAULT_COLUMN)
    )

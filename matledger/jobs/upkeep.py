"""Maintenance jobs that repair stored facts and copy a sample for development."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.models import deduplicate_catalog
from matledger.operators.repairs import (
    DANGLING_REASONS,
    add_dangling_reason,
    deduplicate_skill_fact,
)
from matledger.operators.sampling import sample_sheets
from matledger.operators.stacking import union_by_name
from matledger.schemas import FACT_TABLES, SCHEMAS, SkillKind, Tables
from matledger.session import map_concurrently
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Warehouse

SAMPLED_SHEETS = "sampled_sheets"
QUARANTINE_TABLES = {fact: f"{fact}_set_aside" for fact in FACT_TABLES}


def repair_double_counts(
    warehouse: Warehouse, tables: Tables, skill: SkillKind
) -> None:
    """Deduplicate a skill's catalog by name and its fact table to one row per logged mention."""
    with warehouse.publishing() as txn:
        txn.replace_all(
            {
                skill.fact: deduplicate_skill_fact(tables, skill),
                skill.catalog: deduplicate_catalog(tables[skill.catalog]),
            }
        )


def quarantine_orphan_rows(warehouse: Warehouse, tables: Tables) -> None:
    """Remove rows with dangling foreign keys from the three fact tables.

    The same transaction appends them to ``<fact>_set_aside`` with their ``reason``, so no row is
    lost. Rerunning on the result quarantines nothing further.
    """
    with warehouse.publishing() as txn:

        def repair_fact(fact: str) -> None:
            flagged_df = materialize(add_dangling_reason(tables, fact), "judged-facts")
            orphans_df = flagged_df.filter(F.col("reason").isNotNull())
            quarantine = QUARANTINE_TABLES[fact]
            txn.append(
                quarantine,
                (
                    orphans_df.exceptAll(txn[quarantine])
                    if quarantine in txn
                    else orphans_df
                ),
            )
            txn.replace(
                fact, flagged_df.filter(F.col("reason").isNull()).drop("reason")
            )

        map_concurrently(warehouse.spark, repair_fact, FACT_TABLES)


def summarize_orphan_rows(tables: Tables) -> DataFrame:
    """Count rows kept or quarantined by :func:`quarantine_orphan_rows`.

    Returns one row per fact table and sheet, with a separate count for each quarantine reason.
    """
    dfs = [
        tables[fact].select(F.lit(fact), "sheet_id", F.lit("kept"))
        for fact in FACT_TABLES
    ]
    dfs += [
        tables[QUARANTINE_TABLES[fact]].select(F.lit(fact), "sheet_id", "reason")
        for fact in FACT_TABLES
    ]
    outcomes_df = union_by_name(df.toDF("table_name", "sheet_id", "fate") for df in dfs)
    counts = (
        F.count_if(F.col("fate") == outcome).alias(f"num_{outcome}")
        for outcome in ("kept", *DANGLING_REASONS)
    )
    return outcomes_df.groupBy("table_name", "sheet_id").agg(*counts)


def copy_sample(
    warehouse: Warehouse,
    tables: Tables,
    one_in: int = 10,
    seed: int = 0,
    whole: Iterable[str] = (),
) -> None:
    """Publish all facts for a random sample of sheets, along with the list of sampled sheets.

    Tables named in ``whole``, such as the catalogs, are copied in full.
    """
    with warehouse.publishing() as txn:
        txn.replace(
            SAMPLED_SHEETS, sample_sheets(tables["class_attendance"], one_in, seed)
        )
        copies = {table: tables[table] for table in whole}
        for table in FACT_TABLES:
            sampled_df = tables[table].join(txn[SAMPLED_SHEETS], "sheet_id", "semi")
            copies[table] = sampled_df.select(SCHEMAS[table].names)
        txn.replace_all(copies)

"""Report-only data quality checks. Each returns its findings as rows and rejects no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import constraints, spellings, validation
from matledger.operators.facts import stage_facts
from matledger.operators.log import normalize_log
from matledger.operators.marts import run_not_null_tests
from matledger.schemas import REQUIRED_COLUMNS
from matledger.sources.tables import open_tables


def check_sheet_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's validation errors, with the reason and the offending value."""
    tables = open_tables(spark, data_dir)
    return validation.load_faults(tables["attendance_log"], tables)


def check_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the class, position and move names in the log that have no matching catalog id.

    Any unmatched name fails its sheet, so catalog maintainers need to resolve each one. One row per
    ``catalog`` and exact spelling; an empty class has a null ``name``.
    """
    tables = open_tables(spark, data_dir)
    return validation.summarize_unmatched_names(tables["attendance_log"], tables)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits within each sheet, regardless of date format.

    These usually come from a row pasted twice. One row per duplicated visit, with its source
    ``row_nos``. Rows without a valid date or a known class have no visit key and are excluded.
    """
    tables = open_tables(spark, data_dir)
    return validation.repeated_visits(tables["attendance_log"], tables["class_catalog"])


def check_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check primary key uniqueness in each of the six stored tables."""
    return constraints.count_keys(open_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references from the fact tables to classes, skills and visits.

    Parquet does not enforce foreign keys, and tables copied at different times can be inconsistent.
    One row per child table, parent table and missing key, with the affected ``num_rows``.
    ``sheet_id`` and ``date`` are populated only for missing visits.
    """
    return constraints.find_foreign_key_violations(open_tables(spark, data_dir))


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all primary key, foreign key and not-null constraints on the six stored tables.

    Intended as a quality gate after a copy or repair. One row per table and ``rule``, including
    those that ``passed``; ``check_foreign_keys`` lists the values that violate a foreign key.
    """
    return constraints.check_constraints(open_tables(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls an unvalidated load would write to each required column derived from a cell.

    Measures the extent of bad data before anything is rejected. One row each for the date and class
    id of every fact table and one per skill id column, with the table's staged row count.
    """
    tables = open_tables(spark, data_dir)
    staged_facts = stage_facts(
        normalize_log(tables["attendance_log"], tables["class_catalog"]), tables
    )
    columns_to_check = {
        table: [
            column
            for column in REQUIRED_COLUMNS[table]
            if column not in ("id", "sheet_id")
        ]
        for table in staged_facts
    }
    return constraints.count_nulls(staged_facts, columns_to_check)


def check_model_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 22 not-null tests on the three models and the three marts.

    An id missing from its catalog appears here as a null name, which would render as an unlabeled
    bar in a chart. One row per model and column, with its ``num_null`` and whether it ``passed``.
    """
    return run_not_null_tests(open_tables(spark, data_dir))


def check_repeated_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog names and count the extra rows their join fan-out would add to a load.

    A load writes one row per matching id, so these names are double-counted. One row per name, with
    its ``ids`` and its usage count in the log, which may be zero.
    """
    tables = open_tables(spark, data_dir)
    return validation.compute_duplicate_name_fanout(tables["attendance_log"], tables)


def suggest_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog name within edit distance 2, if any, for each unmatched name.

    Matching ignores case and leading or trailing spaces, so ``distance`` may be 0. Ties go to the
    first name in code point order. One row per catalog and spelling.
    """
    tables = open_tables(spark, data_dir)
    return spellings.suggest_fixes(
        spellings.misspellings(tables["attendance_log"], tables), tables
    )


def apply_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the suggested spelling corrections to the log, so typos no longer fail their sheets.

    All rows are kept, and cells without a suggestion are unchanged. ``num_fixes`` counts each row's
    corrected cells, for review before the result is loaded in place of the log.
    """
    tables = open_tables(spark, data_dir)
    fixes_df = suggest_name_fixes(spark, data_dir)
    return spellings.correct_names(tables["attendance_log"], tables, fixes_df)


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched names into groups of spelling variants that one correction can resolve.

    A large group suggests a skill is missing from the catalog. Groups are connected components in
    which spellings are linked by a case-insensitive edit distance of at most 1. One row per
    spelling; ``group_name`` is the group's most frequent spelling.
    """
    tables = open_tables(spark, data_dir)
    return spellings.group_spelling_variants(
        spellings.misspellings(tables["attendance_log"], tables)
    )

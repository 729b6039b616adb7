"""Data quality checks that run on a log before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.cells import parse_log_date
from matledger.operators.log import (
    union_catalogs,
    clean_cells,
    unpivot_name_cells,
    resolve_ids,
)
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.schemas import CATALOG_TABLES, SKILL_TYPES, VISIT_KEY, Tables
from matledger.sources.scratch import materialize

BAD_DATE = "bad_date"
REPEATED = "repeated"
# Listed in reporting order.
CELL_ERROR_REASONS = (BAD_DATE, *(f"unknown_{kind}" for kind in CATALOG_TABLES))


def find_unmatched_cells(
    log: DataFrame, catalogs: Tables, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the class cells and non-empty slots that match no name in their catalog.

    The class catalog grows with the number of gyms, so joining it may need a shuffle. Slots are
    anti-joined to the small skill catalogs first, which keeps matched ones out of that shuffle.
    """
    cells = unpivot_name_cells(log, keep)
    for kinds in (SKILL_TYPES, ["class"]):
        cells = cells.join(union_catalogs(catalogs, kinds), ["catalog", "name"], "anti")
    return cells


def summarize_unmatched_names(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Summarize how often and where each unmatched name occurs. An empty class appears as null."""
    cells = find_unmatched_cells(log, catalogs, keep=["row_no", "sheet_id"])
    return cells.groupBy("catalog", "name").agg(
        F.count("*").alias("num_cells"),
        F.count_distinct("sheet_id").alias("num_sheets"),
        F.min("row_no").alias("first_row_no"),
    )


def find_cell_errors(
    log: DataFrame, catalogs: Tables, keep: Sequence[str]
) -> DataFrame:
    """Return one row per invalid cell, with the ``reason`` and the offending ``value``."""
    bad_dates = log.filter(parse_log_date(F.col("date")).isNull()).select(
        *keep, F.lit(BAD_DATE).alias("reason"), F.col("date").alias("value")
    )
    return union_by_name([bad_dates, _find_unknown_name_errors(log, catalogs, keep)])


def load_faults(log: DataFrame, catalogs: Tables, unit: str = "sheet_id") -> DataFrame:
    """Return the validation errors that block each sheet, or other atomic ``unit``, from loading.

    One row per unit, ``reason`` and offending ``value``, with its number of ``occurrences``.
    """
    is_bad_date = F.col("day").isNull()
    visits = (
        log.withColumn("day", parse_log_date(F.col("date")))
        .groupBy(
            unit,
            "day",
            F.when(is_bad_date, F.col("date")).otherwise(F.col("class")).alias("cell"),
        )
        .agg(F.count("*").alias("occurrences"))
    )
    is_duplicate = (F.col("occurrences") > 1) & (F.col("cell") != "")
    visit_errors = visits.filter(is_bad_date | is_duplicate).select(
        unit,
        F.when(is_bad_date, BAD_DATE).otherwise(REPEATED).alias("reason"),
        F.when(is_bad_date, F.col("cell"))
        .otherwise(F.concat_ws(" ", "day", "cell"))
        .alias("value"),
        "occurrences",
    )
    name_errors = _find_unknown_name_errors(log, catalogs, [unit]).groupBy(
        unit, "reason", "value"
    )
    return union_by_name(
        [visit_errors, name_errors.agg(F.count("*").alias("occurrences"))]
    )


def suspect_rows(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Return all rows of the visits that have an invalid cell or more than one ``row_no``.

    Whichever row versions a load reads, every error that :func:`load_faults` reports comes from
    these rows. Visits are keyed by hash, so a collision only adds valid rows.
    """

    def add_visit_hash(df: DataFrame) -> DataFrame:
        with_day = df.withColumn("_day", parse_log_date(F.col("date")))
        return with_day.withColumn("_visit", F.xxhash64("sheet_id", "_day", "class"))

    hashed_log = add_visit_hash(log)
    is_anomalous = (F.min("row_no") < F.max("row_no")) | F.bool_or(
        F.isnull("row_no") | F.isnull("_day")
    )
    anomalous_visits = (
        hashed_log.groupBy("_visit").agg(is_anomalous.alias("is_odd")).filter("is_odd")
    )
    # The aggregation above already catches bad dates, so they need no separate scan.
    cell_errors = find_cell_errors(log, catalogs, ["sheet_id", "date", "class"])
    name_errors = add_visit_hash(cell_errors.filter(F.col("reason") != BAD_DATE))
    visit_hashes = union_by_name(
        df.select("_visit") for df in (anomalous_visits, name_errors)
    )
    suspect_visits = materialize(visit_hashes.distinct(), "suspect-visits")
    return hashed_log.join(suspect_visits, "_visit", "semi").drop("_day", "_visit")


def filter_valid_rows(
    log: DataFrame, errors: DataFrame, unit: str = "sheet_id"
) -> DataFrame:
    """Keep the rows of the units that have no entry in ``errors``."""
    return log.join(aggregate_for_skew_join(errors, [unit]), unit, "anti")


def faulty_rows(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Validate each row independently and return the ``row_no`` and ``reasons`` of invalid ones.

    The result is materialized so that Spark knows its size and can join it to the log without
    shuffling the log.
    """
    reasons = F.array_intersect(
        F.lit(list(CELL_ERROR_REASONS)), F.collect_set("reason")
    )
    row_errors = (
        find_cell_errors(log, catalogs, ["row_no"])
        .groupBy("row_no")
        .agg(reasons.alias("reasons"))
    )
    return materialize(row_errors, "faulty-rows")


def refused_rows(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Return raw rows that are invalid or duplicate a visit's first valid row, with ``reasons``."""
    row_errors = faulty_rows(log, catalogs)
    valid_rows = log.join(row_errors, "row_no", "anti").withColumn(
        "day", parse_log_date(F.col("date"))
    )
    visit_key = ["sheet_id", "day", "class"]
    visits = valid_rows.groupBy(visit_key).agg(
        F.min("row_no").alias("first"), F.count("*").alias("count")
    )
    duplicate_visits = materialize(visits.filter(F.col("count") > 1), "repeated-visits")
    duplicate_rows = valid_rows.join(duplicate_visits, visit_key).filter(
        F.col("row_no") > F.col("first")
    )
    # Validation reads only a few columns, so only the final join carries the notes.
    rejections = row_errors.union(duplicate_rows.select("row_no", F.lit([REPEATED])))
    return log.join(materialize(rejections, "refused-rows"), "row_no").select(
        *log.columns, "reasons"
    )


def repeated_visits(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the attendance keys that occur in multiple log rows, with their row numbers.

    Keys are counted first, so row numbers are collected only for the few duplicates.
    """
    key = ["sheet_id", "date", "class"]
    cleaned = clean_cells(log)
    counts = cleaned.groupBy(*key).agg(F.count("date").alias("num_rows"))
    duplicate_keys = materialize(
        counts.filter(F.col("num_rows") > 1), "repeated-visits"
    )
    grouped = cleaned.join(duplicate_keys, key).groupBy(*key, "num_rows")
    duplicates = grouped.agg(F.sort_array(F.collect_list("row_no")).alias("row_nos"))
    return resolve_ids(duplicates, classes, "class", "inner").select(
        *VISIT_KEY, "num_rows", "row_nos"
    )


def find_duplicate_catalog_names(catalogs: Tables) -> DataFrame:
    """Return the names that map to multiple ``ids`` within a catalog."""
    grouped = union_catalogs(catalogs).groupBy("catalog", "name")
    return grouped.agg(F.sort_array(F.collect_list("id")).alias("ids")).filter(
        F.size("ids") > 1
    )


def compute_duplicate_name_fanout(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Count each duplicate catalog name's uses in the log and the rows its join fan-out adds."""
    name_key = ["catalog", "name"]
    duplicates = materialize(find_duplicate_catalog_names(catalogs), "repeated-names")
    usage = (
        unpivot_name_cells(log, keep=["sheet_id"])
        .join(duplicates, name_key, "semi")
        .groupBy(*name_key)
        .agg(
            F.count("*").alias("num_cells"),
            F.count_distinct("sheet_id").alias("num_sheets"),
        )
    )
    with_usage = duplicates.join(usage, name_key, "left").fillna(
        0, ["num_cells", "num_sheets"]
    )
    return with_usage.withColumn(
        "surplus_rows", F.col("num_cells") * (F.size("ids") - 1)
    )


def _find_unknown_name_errors(
    log: DataFrame, catalogs: Tables, keep: Sequence[str]
) -> DataFrame:
    return find_unmatched_cells(log, catalogs, keep).select(
        *keep,
        F.concat(F.lit("unknown_"), "catalog").alias("reason"),
        F.col("name").alias("value"),
    )

"""Queries for the models, the full marts, and the individual metrics across all athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.functions import periods
from matledger.jobs.marts import rebuild_marts
from matledger.operators import marts, models
from matledger.operators.marts import (
    CLASSES_METRIC,
    MINUTES_METRIC,
    MONTHS_METRIC,
    TIMES_PRACTICED_METRIC,
    select_metric,
)
from matledger.schemas import MOVE, POSITION, VISIT_KEY
from matledger.sources.tables import open_tables, read_table, create_scratch_warehouse


def attendance_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance enriched with class name, type, duration, year and month.

    This is the base table for analysis. One row per visit; visits whose class is missing from the
    catalog are kept, with null class columns.
    """
    return models.build_attendance_model(open_tables(spark, data_dir))


def moves_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move facts enriched with name and year."""
    return models.build_skill_model(open_tables(spark, data_dir), MOVE)


def positions_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position facts enriched with name and year."""
    return models.build_skill_model(open_tables(spark, data_dir), POSITION)


def skills_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the move and position facts, enriched with name and year.

    One row per skill fact row, keyed by ``skill_type`` and ``id``. Repeated skills are not
    deduplicated, and ``skill`` is null when the id is missing from the catalog.
    """
    return models.build_all_skills_model(open_tables(spark, data_dir))


def year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the year label that the marts group by."""
    attendance_df = read_table(spark, data_dir, "class_attendance")
    return attendance_df.select(*VISIT_KEY, periods.year_label("date").alias("year"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the month label that the marts group by."""
    attendance_df = read_table(spark, data_dir, "class_attendance")
    return attendance_df.select(*VISIT_KEY, periods.month_label("date").alias("month"))


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and persist the three per-athlete marts, and return the persisted rows.

    The dashboard reads these instead of the fact tables. One row per ``mart``, sheet, ``skill``,
    metric and period. Attendance has classes and minutes by month, year and overall, and active
    months by year and overall. Skills have practice counts by year and overall, with unknown ids
    grouped under a null name. Periods with no activity are omitted.
    """
    warehouse = create_scratch_warehouse(spark, "marts")
    rebuild_marts(warehouse, open_tables(spark, data_dir))
    return marts.union_marts(warehouse.snapshot())


def class_attendance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate classes, minutes and active months across all athletes by month, year and overall.

    One row per metric and period with attendance. Active months are computed by year and overall
    only. Classes missing from the catalog count as attended but contribute no minutes.
    """
    return marts.build_attendance_mart(open_tables(spark, data_dir))


def move_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each move was practiced across all athletes, by year and overall.

    One row per move name and period. Every fact row counts, ids that share a name are aggregated
    together, and unknown ids are grouped under a null ``move``.
    """
    return marts.build_skill_mart(open_tables(spark, data_dir), MOVE)


def position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each position was practiced across all athletes, by year and overall.

    One row per position name and period, following the same rules as ``move_metrics``.
    """
    return marts.build_skill_mart(open_tables(spark, data_dir), POSITION)


def classes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of classes attended per month."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), CLASSES_METRIC, "month"
    )


def classes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of classes attended per year."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), CLASSES_METRIC, "year"
    )


def classes_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of classes attended, or an empty DataFrame if there are none."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), CLASSES_METRIC, "overall"
    )


def minutes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class minutes per month."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), MINUTES_METRIC, "month"
    )


def minutes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class minutes per year."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), MINUTES_METRIC, "year"
    )


def minutes_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total class minutes."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), MINUTES_METRIC, "overall"
    )


def months_trained_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months per year with at least one class attended."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), MONTHS_METRIC, "year"
    )


def months_trained_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of months with at least one class attended."""
    return select_metric(
        class_attendance_metrics(spark, data_dir), MONTHS_METRIC, "overall"
    )


def moves_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's practice count per year."""
    return select_metric(move_metrics(spark, data_dir), TIMES_PRACTICED_METRIC, "year")


def moves_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's all-time practice count."""
    return select_metric(
        move_metrics(spark, data_dir), TIMES_PRACTICED_METRIC, "overall"
    )


def positions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's practice count per year."""
    return select_metric(
        position_metrics(spark, data_dir), TIMES_PRACTICED_METRIC, "year"
    )


def positions_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's all-time practice count."""
    return select_metric(
        position_metrics(spark, data_dir), TIMES_PRACTICED_METRIC, "overall"
    )

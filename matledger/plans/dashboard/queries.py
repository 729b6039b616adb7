"""Dashboard queries. When ``view`` is omitted, results cover ``Overall`` and every year."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.functions import periods, views
from matledger.jobs.marts import read_dashboard, read_page, rebuild_marts
from matledger.operators import marts, reports
from matledger.operators.ranking import TOP_CHART_RANK_LIMIT
from matledger.operators.reports import VIEW
from matledger.schemas import SHEET_KEY
from matledger.sources.namespace import folder_namespace, open_namespace
from matledger.sources.tables import open_tables, read_table, create_scratch_warehouse

# Two spellings of the overall view, two years with classes, one without, and a month.
EXAMPLE_VIEWS = ("Overall", "OVERALL", "2023", "2022", "1999", "2023-01")


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    sheet_id: int | None = None,
    view: str | None = None,
) -> DataFrame:
    """Rebuild the marts, and read each athlete's full dashboard from them for each view.

    One row per sheet and view with attendance: the three KPI tiles, the most practiced positions
    and moves including ties, the moves in the top-ten chart, the monthly series as ``2023-01=4``,
    and the sheet's last load time. Pass ``sheet_id`` and ``view`` for a single page.
    """
    warehouse = create_scratch_warehouse(spark, "dashboard")
    rebuild_marts(warehouse, open_tables(spark, data_dir))
    return read_dashboard(warehouse.snapshot(), sheet_id, view)


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    sheet_id: int | None = None,
    view: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the marts from a namespace, and return every element of each athlete's page.

    One row per sheet, view and element (a tile, month, headline or bar of the three charts),
    identified by ``section`` and ``label``. ``namespace`` is where the six base tables are
    registered; if omitted, the tables in ``data_dir`` are registered for the duration of the call.
    """
    warehouse = create_scratch_warehouse(spark, "page")
    with (
        nullcontext(namespace) if namespace else folder_namespace(spark, data_dir)
    ) as source_namespace:
        rebuild_marts(warehouse, open_namespace(spark, source_namespace))
    return read_page(warehouse.snapshot(), sheet_id, view)


def metric_lookup(
    spark: SparkSession, data_dir: str, requested: Sequence[str] = EXAMPLE_VIEWS
) -> DataFrame:
    """Look up each athlete's attendance metrics for the requested views, omitting empty ones.

    An integer selects that year and ``Overall`` (case-insensitive) selects all time; anything else
    matches nothing. One row per sheet, requested view and metric.
    """
    return reports.look_up_views(_load_attendance_mart(spark, data_dir), requested)


def resolve_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views available on each athlete's page, and the mart period each maps to."""
    attendance = read_table(spark, data_dir, "class_attendance")
    available_views = attendance.select(
        "sheet_id", F.explode(views.views_for_year(F.year("date"))).alias(VIEW)
    )
    resolved = available_views.distinct().withColumn(
        "period", views.resolve_view(F.col(VIEW))
    )
    return resolved.select("sheet_id", VIEW, "period.*")


def time_spent_training(
    spark: SparkSession, data_dir: str, view: str | None = None
) -> DataFrame:
    """Return each athlete's active months KPI, such as ``14 months``."""
    return _select_kpi(spark, data_dir, "time_spent_training", view)


def classes_attended(
    spark: SparkSession, data_dir: str, view: str | None = None
) -> DataFrame:
    """Return each athlete's classes attended KPI."""
    return _select_kpi(spark, data_dir, "classes_attended", view)


def class_hours(
    spark: SparkSession, data_dir: str, view: str | None = None
) -> DataFrame:
    """Return each athlete's class hours KPI."""
    return _select_kpi(spark, data_dir, "class_hours", view)


def classes_per_month(
    spark: SparkSession, data_dir: str, view: str | None = None
) -> DataFrame:
    """Return each athlete's line chart data: classes per active month, with one series per year.

    Each active month appears under ``Overall`` and under its own year. Inactive months have no row,
    and ``year`` and the two-digit ``month`` are strings.
    """
    return reports.classes_per_month(_load_monthly_classes(spark, data_dir), view)


def split_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each athlete's active month labels into ``year`` (series) and ``month`` (axis)."""
    months = _load_monthly_classes(spark, data_dir)
    year, month = periods.split_month_label(F.col("aggregation_value"))
    return months.select(
        "sheet_id", "aggregation_value", year.alias("year"), month.alias("month")
    )


def skill_counts(
    spark: SparkSession,
    data_dir: str,
    skill_type: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Count how often each athlete practiced each skill, optionally filtered by ``skill_type``."""
    return reports.skill_counts(
        marts.build_skill_marts(open_tables(spark, data_dir)), skill_type, view
    )


def skills_sorted(
    spark: SparkSession,
    data_dir: str,
    skill_type: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Return each athlete's skill counts with their sort order on the chart axis."""
    return reports.add_sort_order(skill_counts(spark, data_dir, skill_type, view))


def skill_rank(
    spark: SparkSession,
    data_dir: str,
    skill_type: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Return each athlete's full bar chart data: skill counts with rank and sort order.

    One row per sheet, skill type, view and known skill. Ties share a ``rank`` and leave a gap after
    it, while ``sort_order`` breaks ties by name. Ranks of 999 and above are excluded.
    """
    return reports.build_full_charts(skill_counts(spark, data_dir, skill_type, view))


def most_practiced(
    spark: SparkSession,
    data_dir: str,
    skill_type: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Return each athlete's most practiced skills, with one row per tied skill."""
    return reports.get_most_practiced(skill_counts(spark, data_dir, skill_type, view))


def most_practiced_headline(
    spark: SparkSession,
    data_dir: str,
    skill_type: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Build the headline above each athlete's charts that names their most practiced skills.

    One row per sheet, skill type and view, with all ``skills`` that tie for the highest count, as
    in ``['Guard', 'Mount'] were the most practiced positions in 2023``.
    """
    return reports.headlines(skill_counts(spark, data_dir, skill_type, view))


def top_skills(
    spark: SparkSession,
    data_dir: str,
    top_n: int = TOP_CHART_RANK_LIMIT,
    view: str | None = None,
) -> DataFrame:
    """Return each gym's moves and positions with a rank less than ``top_n``, including ties.

    Counts are aggregated over all of a gym's athletes, and rows with an unknown class or skill are
    excluded. The cutoff is exclusive, so a top ten has nine rows unless skills tie.
    """
    gym_marts = marts.build_skill_marts(open_tables(spark, data_dir), by=["location"])
    return reports.top_skills(reports.skill_counts(gym_marts, view=view), top_n)


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness: when each athlete's sheet was last loaded, and how stale it is.

    One row per sheet. ``last_updated`` is the load time in UTC, and ``days_behind`` is measured
    from the latest load of any sheet. Both are null for a sheet with no load timestamp.
    """
    return reports.compute_freshness(read_table(spark, data_dir, "class_attendance"))


def _load_attendance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_attendance_mart(open_tables(spark, data_dir), by=SHEET_KEY)


def _load_monthly_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.compute_monthly_class_metric(
        read_table(spark, data_dir, "class_attendance")
    )


def _select_kpi(
    spark: SparkSession, data_dir: str, kpi_column: str, view: str | None
) -> DataFrame:
    return reports.compute_kpis(_load_attendance_mart(spark, data_dir), view).select(
        "sheet_id", VIEW, kpi_column
    )

"""Per-athlete time series, streaks and milestones, plus cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import habits
from matledger.sources.tables import open_tables, read_table


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's monthly class counts with running totals and moving averages.

    One row per month from a sheet's first class to its last, including inactive months. The moving
    average covers up to three months, and ``change_from_last_year`` is null for the first twelve.
    """
    return habits.monthly_trend(read_table(spark, data_dir, "class_attendance"))


def attendance_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each athlete's monthly classes to detect rising or falling attendance.

    Uses least squares on sheets that span at least three months, counting inactive months as zero.
    ``slope`` is in classes per month, and ``r_squared`` is null for a constant series.
    """
    return habits.fit_trend_lines(read_table(spark, data_dir, "class_attendance"))


def training_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's streaks of consecutive training weeks and the gaps between them.

    Weeks start on Monday and are active if they have at least one class. One row per streak,
    including single-week streaks. ``is_longest`` flags every streak tied for the sheet's longest.
    """
    return habits.find_weekly_streaks(read_table(spark, data_dir, "class_attendance"))


def hour_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each athlete reached 10, 50, 100, 250, 500 and 1000 class hours.

    One row per milestone reached, with the cumulative class count at the end of that day and the
    days since the first class. Classes missing from the catalog contribute no time.
    """
    return habits.find_milestones(
        habits.compute_daily_totals(open_tables(spark, data_dir))
    )


def rolling_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing one-week and four-week training load to detect spikes.

    One row per sheet and day with a class. ``load_ratio`` is 1 for a steady load and 4 when the
    entire load falls in the last week; it is null when no minutes are known.
    """
    return habits.compute_rolling_load(
        habits.compute_daily_totals(open_tables(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the athletes in each monthly cohort who are active in each subsequent month.

    An athlete's cohort is the month of their first class. One row per cohort and ``months_since``,
    through the latest month in the data, including months with no attendance. Athletes who return
    after a gap count as retained again.
    """
    return habits.cohort_retention(read_table(spark, data_dir, "class_attendance"))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the classes entered too late for their weekly load.

    The deadline is noon New York time on the Sunday after the class. Rows without a valid date or
    an entry timestamp are excluded. ``max_delay_days`` is the month's longest delay.
    """
    return habits.summarize_late_entries(read_table(spark, data_dir, "attendance_log"))

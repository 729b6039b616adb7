"""Per-athlete attendance trends over time.

Attendance is always aggregated to one row per sheet and day, week or month before applying a
window function. Window partition size is therefore bounded by the date range, regardless of how
many rows a sheet has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.functions.periods import month_index, month_label, month_start, utc_date
from matledger.operators.log import clean_cells
from matledger.operators.marts import compute_class_totals
from matledger.schemas import Tables

MILESTONE_HOURS = (10, 50, 100, 250, 500, 1000)

# Schedule of the weekly load.
LOAD_WEEKDAY = "Sunday"
LOAD_HOUR = 12
LOAD_ZONE = "America/New_York"


def monthly_classes(attendance: DataFrame) -> DataFrame:
    """Return ``num_classes`` per sheet and active ``month_index``."""
    by_month = attendance.groupBy("sheet_id", month_index("date").alias("month_index"))
    return by_month.agg(F.count("*").alias("num_classes"))


def compute_daily_totals(tables: Tables) -> DataFrame:
    """``num_classes`` and ``minutes`` per sheet and day. An unknown class takes no minutes."""
    return compute_class_totals(tables, ["sheet_id", "date"]).fillna(0, ["minutes"])


def monthly_trend(attendance: DataFrame) -> DataFrame:
    """Compute monthly class counts with a running total, moving average and year-over-year change.

    Inactive months between a sheet's first and last active month are filled with zero.
    """
    month_window = Window.partitionBy("sheet_id").orderBy("month_index")
    active_month = F.col("month_index")
    fill_end_month = F.coalesce(
        F.lead(active_month).over(month_window) - 1, active_month
    )
    months = (
        monthly_classes(attendance)
        .withColumn("covered", F.sequence(active_month, fill_end_month))
        .select(
            "sheet_id",
            "num_classes",
            F.posexplode("covered").alias("idle", "month_index"),
        )
        .withColumn(
            "num_classes", F.when(F.col("idle") == 0, F.col("num_classes")).otherwise(0)
        )
    )
    num_classes = F.col("num_classes")
    return months.select(
        "sheet_id",
        month_label(month_start(F.col("month_index"))).alias("month"),
        num_classes,
        F.sum(num_classes).over(month_window).alias("running_classes"),
        F.avg(num_classes).over(month_window.rowsBetween(-2, 0)).alias("avg_3_months"),
        (num_classes - F.lag(num_classes, 12).over(month_window)).alias(
            "change_from_last_year"
        ),
    )


def fit_trend_lines(attendance: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each sheet's monthly class counts, with inactive months as zero.

    Inactive months add nothing to the sums over y, and the sums over x have closed forms, so no
    rows are generated for those months.
    """
    y = F.col("num_classes").cast("double")
    sums = (
        monthly_classes(attendance)
        .groupBy("sheet_id")
        .agg(
            (F.max("month_index") - F.min("month_index") + 1).alias("num_months"),
            F.sum(y).alias("y"),
            F.sum(y * y).alias("yy"),
            (F.sum(y * F.col("month_index")) - F.sum(y) * F.min("month_index")).alias(
                "xy"
            ),
        )
    )
    n = F.col("num_months").cast("double")
    mean_x = (n - 1) / 2
    ss_xx = n * (n * n - 1) / 12
    ss_yy = (n * F.col("yy") - F.col("y") * F.col("y")) / n
    ss_xy = F.col("xy") - mean_x * F.col("y")
    slope = ss_xy / ss_xx
    return sums.filter(F.col("num_months") >= max(min_months, 2)).select(
        "sheet_id",
        "num_months",
        slope.alias("slope"),
        (F.col("y") / n - slope * mean_x).alias("intercept"),
        F.try_divide(slope * ss_xy, ss_yy).alias("r_squared"),
    )


def find_weekly_streaks(attendance: DataFrame) -> DataFrame:
    """Find each sheet's streaks of consecutive active weeks. Weeks are keyed by their Monday."""
    sheet_window = Window.partitionBy("sheet_id")
    week_start = F.date_sub("date", F.weekday("date"))
    weeks = attendance.groupBy("sheet_id", week_start.alias("week")).count()
    # Gaps and islands: subtracting row_number weeks gives the same date throughout a streak.
    streak_key = F.date_sub(
        "week", F.row_number().over(sheet_window.orderBy("week")) * 7
    )
    streaks = (
        weeks.withColumn("run", streak_key)
        .groupBy("sheet_id", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("num_weeks"),
            F.sum("count").alias("num_classes"),
        )
    )
    gap_days = F.date_diff(
        "first_week", F.lag("last_week").over(sheet_window.orderBy("first_week"))
    )
    return streaks.drop("run").withColumns(
        {
            "idle_weeks_before": (gap_days / 7).cast("int") - 1,
            "is_longest": F.col("num_weeks") == F.max("num_weeks").over(sheet_window),
        }
    )


def find_milestones(
    daily_totals: DataFrame, hours: Sequence[int] = MILESTONE_HOURS
) -> DataFrame:
    """Find when each sheet first reached each ``hours`` milestone in :func:`compute_daily_totals`."""
    cumulative_window = Window.partitionBy("sheet_id").orderBy("date")
    running_totals = daily_totals.select(
        "sheet_id",
        F.col("date").alias("reached_on"),
        F.sum("minutes").over(cumulative_window).alias("total"),
        F.sum("num_classes").over(cumulative_window).alias("num_classes"),
        F.date_diff("date", F.min("date").over(cumulative_window)).alias("days_taken"),
    )
    candidates = running_totals.withColumn("hours", F.explode(F.lit(list(hours))))
    # All three columns increase monotonically, so their minima come from the same earliest day.
    min_aggs = [
        F.min(name).alias(name) for name in ("reached_on", "num_classes", "days_taken")
    ]
    reached = candidates.filter(F.col("total") >= F.col("hours") * 60)
    return reached.groupBy("sheet_id", "hours").agg(*min_aggs)


def compute_rolling_load(daily_totals: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day minutes and the ratio of the last week to the 4-week mean."""
    day_window = Window.partitionBy("sheet_id").orderBy("day")

    def rolling_minutes(days: int) -> Column:
        return (
            F.sum("minutes")
            .over(day_window.rangeBetween(1 - days, 0))
            .alias(f"minutes_{days}_days")
        )

    loads = daily_totals.withColumn("day", F.unix_date("date")).select(
        "sheet_id",
        "date",
        F.col("minutes").alias("minutes_day"),
        rolling_minutes(7),
        rolling_minutes(28),
    )
    ratio = F.try_divide(F.col("minutes_7_days") * 4, F.col("minutes_28_days"))
    return loads.withColumn("load_ratio", ratio)


def cohort_retention(attendance: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-month cohort, up to the latest month in the data."""
    first_month = F.min("month_index").over(Window.partitionBy("sheet_id"))
    active_counts = (
        monthly_classes(attendance)
        .withColumn("cohort", first_month)
        .groupBy(
            "cohort", (F.col("month_index") - F.col("cohort")).alias("months_since")
        )
        .count()
    )
    curves = active_counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "count"))).alias(
            "curve"
        )
    )
    latest_month = attendance.agg(month_index(F.max("date"))).scalar()
    months = curves.withColumn("age", latest_month - F.col("cohort")).withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    )
    cohort_size = F.col("curve")[0]
    num_active = F.zeroifnull(F.col("curve")[F.col("months_since")])
    return months.select(
        month_label(month_start(F.col("cohort"))).alias("cohort"),
        "months_since",
        cohort_size.alias("cohort_size"),
        num_active.alias("active_sheets"),
        (num_active / cohort_size).alias("retention"),
    )


def summarize_late_entries(log: DataFrame) -> DataFrame:
    """Summarize, per class month, the rows entered after the first weekly load after the class."""
    load_date = F.next_day("date", LOAD_WEEKDAY)
    time_parts = [F.lit(part) for part in (LOAD_HOUR, 0, 0, LOAD_ZONE)]
    cutoff = F.make_timestamp(
        F.year(load_date), F.month(load_date), F.day(load_date), *time_parts
    )
    valid_rows = clean_cells(log).filter(
        F.col("date").isNotNull() & F.col("entered_at").isNotNull()
    )
    delays = valid_rows.select(
        F.trunc("date", "month").alias("month"),
        F.when(F.col("entered_at") > cutoff, F.col("sheet_id")).alias("late_sheet"),
        F.date_diff(utc_date("entered_at"), "date").alias("delay"),
    )
    monthly = delays.groupBy("month").agg(
        F.count("*").alias("num_rows"),
        F.count("late_sheet").alias("num_late"),
        F.count_distinct("late_sheet").alias("num_late_sheets"),
        F.max("delay").alias("max_delay_days"),
    )
    return monthly.withColumn("month", month_label("month"))

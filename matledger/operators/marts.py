"""Build the three marts: long-format tables with one value per metric and period.

``by`` lists a mart's grouping columns: empty to aggregate across all athletes, or ``sheet_id`` for
per-athlete metrics. Each mart scans its fact table once and rolls the finest period up into the
coarser ones.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matledger.functions.periods import (
    month_index,
    month_label,
    month_start,
    periods_for_date,
    periods_for_year,
)
from matledger.operators.constraints import count_nulls
from matledger.operators.models import (
    build_attendance_model,
    select_class_details,
    build_skill_model,
    select_skill_names,
)
from matledger.operators.sizing import repartition_by_keys, task_count
from matledger.operators.stacking import union_by_name
from matledger.schemas import (
    ATTENDANCE_MART,
    METRIC_COLUMNS,
    PERIOD_COLUMNS,
    SHEET_KEY,
    SKILLS,
    SkillKind,
    Tables,
)

CLASSES_METRIC = "num_classes_attended"
MINUTES_METRIC = "num_class_minutes"
MONTHS_METRIC = "num_months_trained"
TIMES_PRACTICED_METRIC = "num_times_practiced"


def compute_class_totals(tables: Tables, by: Sequence[str]) -> DataFrame:
    """Aggregate attendance into ``num_classes`` and ``minutes`` per group.

    ``by`` may include ``sheet_id``, ``date``, ``year``, ``month_index``, ``location`` and
    ``class_type``. Unknown classes are counted but add no minutes. ``minutes`` is null if the
    group has no known class.
    """
    period_cols = {"year": F.year("date"), "month_index": month_index("date")}
    attendance = tables["class_attendance"].withColumns(
        {**period_cols, "num_classes": F.lit(1)}
    )
    if "sheet_id" not in by:
        # Pre-aggregate to a few rows per class so that popular classes do not skew the join.
        grain = [column for column in by if column in attendance.columns]
        attendance = attendance.groupBy("class_id", *grain).agg(
            F.count("*").alias("num_classes")
        )
    joined = attendance.join(
        select_class_details(tables["class_catalog"]), "class_id", "left"
    )
    return _group_fact_rows(joined, by).agg(
        F.sum("num_classes").alias("num_classes"),
        F.sum(F.col("num_classes") * F.col("class_duration")).alias("minutes"),
    )


def build_attendance_mart(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate classes and minutes by month, year and overall; active months by year and overall."""
    return roll_up_months(compute_class_totals(tables, [*by, "month_index"]), by)


def compute_monthly_class_metric(attendance: DataFrame) -> DataFrame:
    """Compute the monthly class count rows of the per-athlete attendance mart without a catalog."""
    monthly = attendance.groupBy(
        "sheet_id", F.trunc("date", "month").alias("month")
    ).count()
    labels = [F.lit(CLASSES_METRIC), F.lit("month"), month_label("month")]
    return monthly.select("sheet_id", *labels, "count").toDF(
        "sheet_id", *METRIC_COLUMNS
    )


def roll_up_months(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the attendance mart from one :func:`compute_class_totals` row per group and month."""
    periods = periods_for_date(month_start(F.col("month_index")))
    totals = _group_by_period(monthly, by, periods).agg(
        F.sum("num_classes").alias(CLASSES_METRIC),
        F.sum("minutes").alias(MINUTES_METRIC),
        F.count("*").alias(MONTHS_METRIC),
    )
    metrics = totals.unpivot(
        [*by, *PERIOD_COLUMNS],
        [CLASSES_METRIC, MINUTES_METRIC, MONTHS_METRIC],
        "metric_name",
        "metric_value",
    )
    is_month = F.col("aggregation_category") == "month"
    return metrics.filter(~is_month | (F.col("metric_name") != MONTHS_METRIC)).select(
        *by, *METRIC_COLUMNS
    )


def count_skills_by_year(
    tables: Tables,
    skill: SkillKind,
    by: Sequence[str] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Count skill fact rows per ``year`` and skill id, adding the skill name (null if unknown).

    ``by`` may include fact table columns and ``location``.
    """
    fact = tables[skill.fact].withColumn("year", F.year("date"))
    if "location" in by:
        fact = fact.join(select_class_details(tables["class_catalog"]), "class_id")
    counts = _group_fact_rows(fact, [*by, skill.id_column, "year"], num_tasks).count()
    return counts.join(
        select_skill_names(tables[skill.catalog], skill), skill.id_column, "left"
    )


def build_skill_mart(
    tables: Tables,
    skill: SkillKind,
    by: Sequence[str] = (),
    num_tasks: int | None = None,
) -> DataFrame:
    """Count times practiced per skill name, by year and overall. Unknown ids share a null name."""
    yearly = count_skills_by_year(tables, skill, by, num_tasks)
    periods = periods_for_year(F.col("year"))
    totals = _group_by_period(yearly, by, periods, skill.name, num_tasks=num_tasks).agg(
        F.lit(TIMES_PRACTICED_METRIC).alias("metric_name"),
        F.sum("count").alias("metric_value"),
    )
    return totals.select(*by, skill.name, *METRIC_COLUMNS)


def build_skill_marts(
    tables: Tables, by: Sequence[str] = SHEET_KEY
) -> dict[str, DataFrame]:
    """Build the move and position marts, keyed by mart name.

    The marts are co-partitioned so that rankings across both stay in the same small tasks.
    """
    num_tasks = task_count(*(tables[skill.fact] for skill in SKILLS))
    return {
        skill.mart: build_skill_mart(tables, skill, by, num_tasks) for skill in SKILLS
    }


def build_marts(tables: Tables, by: Sequence[str] = SHEET_KEY) -> dict[str, DataFrame]:
    """Build all three marts, keyed by mart name."""
    return {
        ATTENDANCE_MART: build_attendance_mart(tables, by),
        **build_skill_marts(tables, by),
    }


def union_marts(marts: Tables) -> DataFrame:
    """Union the three per-athlete marts, with a ``mart`` column identifying the source."""
    mart_dfs = {ATTENDANCE_MART: marts[ATTENDANCE_MART]}
    mart_dfs |= {
        s.mart: marts[s.mart].withColumnRenamed(s.name, "skill") for s in SKILLS
    }
    labelled = (df.withColumn("mart", F.lit(mart)) for mart, df in mart_dfs.items())
    return union_by_name(labelled, fill_missing=True).select(
        "mart", "sheet_id", "skill", *METRIC_COLUMNS
    )


def select_metric(mart: DataFrame, metric_name: str, category: str) -> DataFrame:
    """Filter a mart to one metric and aggregation category."""
    metric_rows = mart.filter(F.col("metric_name") == metric_name)
    return metric_rows.filter(F.col("aggregation_category") == category)


def compute_attendance_mart_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the mart rows ``inserted`` or ``updated`` by a batch of new monthly totals.

    ``existing`` holds the current mart rows for the sheets in the batch. Its monthly rows are used
    in place of the full history, so a month present in both inputs is still counted once.
    """

    def metric_value(name: str) -> Column:
        return F.when(F.col("metric_name") == name, F.col("metric_value"))

    existing_monthly = existing.filter(F.col("aggregation_category") == "month").select(
        "sheet_id",
        month_index(F.col("aggregation_value").cast("date")).alias("month_index"),
        metric_value(CLASSES_METRIC).alias("num_classes"),
        metric_value(MINUTES_METRIC).alias("minutes"),
    )
    monthly = (
        union_by_name([existing_monthly, batch])
        .groupBy("sheet_id", "month_index")
        .agg(
            F.sum("num_classes").alias("num_classes"), F.sum("minutes").alias("minutes")
        )
    )
    join_keys = ["sheet_id", "metric_name", *PERIOD_COLUMNS]
    old_values = existing.select(*join_keys, F.struct("metric_value").alias("old"))
    is_new = F.col("old").isNull()
    return (
        roll_up_months(monthly, SHEET_KEY)
        .join(old_values, join_keys, "left")
        .filter(is_new | ~F.col("metric_value").eqNullSafe(F.col("old.metric_value")))
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .drop("old")
    )


def run_not_null_tests(tables: Tables) -> DataFrame:
    """Run not-null tests on the required columns of the models and per-athlete marts."""
    attendance = build_attendance_model(tables).drop("sheet_id")
    models = {"int_class_attendance_joined": attendance}
    models |= {
        f"int_{s.fact}_joined": build_skill_model(tables, s).drop("id", *SHEET_KEY)
        for s in SKILLS
    }
    required_cols = {name: model.columns for name, model in models.items()}
    required_cols[ATTENDANCE_MART] = ["aggregation_category"]
    required_cols |= {
        skill.mart: [skill.name, "aggregation_category"] for skill in SKILLS
    }
    # Filtering to the failing rows lets Spark exclude all other rows from the mart rollups.
    failing_rows = {
        name: model.filter(reduce(operator.or_, map(F.isnull, required_cols[name])))
        for name, model in (models | build_marts(tables)).items()
    }
    return count_nulls(failing_rows, required_cols).select(
        F.col("table_name").alias("model"),
        "column_name",
        "num_null",
        (F.col("num_null") == 0).alias("passed"),
    )


def _group_fact_rows(
    fact: DataFrame, by: Sequence[str], num_tasks: int | None = None
) -> GroupedData:
    """Group fact rows, repartitioning to bound task size when ``by`` includes ``sheet_id``.

    The number of per-sheet groups grows with the fact table, and Spark would aggregate them in a
    few large tasks. Cross-sheet groups need no repartitioning because partial aggregation reduces
    them before the shuffle.
    """
    if "sheet_id" in by and (num_tasks := num_tasks or task_count(fact)):
        fact = repartition_by_keys(fact, SHEET_KEY, num_tasks)
    return fact.groupBy(*by)


def _group_by_period(
    totals: DataFrame,
    by: Sequence[str],
    periods: Column,
    *extra_keys: str,
    num_tasks: int | None = None,
) -> GroupedData:
    """Explode totals into the ``periods`` they contribute to and group by period.

    A group's row count is bounded by the date range and catalog size, so it is safe to repartition
    by group before exploding. Downstream rankings on the mart then need no additional shuffle.
    """
    partitioned = (
        repartition_by_keys(totals, by, num_tasks or task_count(totals))
        if by
        else totals
    )
    return partitioned.select("*", F.inline(periods)).groupBy(
        *by, *extra_keys, *PERIOD_COLUMNS
    )

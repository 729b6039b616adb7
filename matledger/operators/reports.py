"""Dashboard reports computed from the marts.

Every report takes a ``view``; ``None`` computes all views in one pass. Reports preserve their
mart's grouping columns, such as ``sheet_id`` or ``location``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.functions.periods import split_month_label, utc_date, utc_label
from matledger.functions.views import (
    headline,
    minutes_to_hours,
    format_months,
    resolve_view,
    view_label,
    views_for_year,
)
from matledger.operators.marts import (
    CLASSES_METRIC,
    MINUTES_METRIC,
    MONTHS_METRIC,
    TIMES_PRACTICED_METRIC,
    select_metric,
)
from matledger.operators.ranking import (
    FULL_CHART_RANK_LIMIT,
    TOP_CHART_RANK_LIMIT,
    filter_top_ranked,
)
from matledger.operators.sizing import repartition_by_keys
from matledger.operators.stacking import union_by_name
from matledger.schemas import (
    ATTENDANCE_MART,
    METRIC_COLUMNS,
    MOVE,
    PERIOD_COLUMNS,
    POSITION,
    SKILLS,
    Tables,
    get_skill_kind,
)

VIEW = "dashboard_view"


def filter_by_view(mart: DataFrame, view: str | None = None) -> DataFrame:
    """Return a mart's rows for one view or all views, labelled with their ``dashboard_view``."""
    if view is None:
        condition = F.col("aggregation_category") != "month"
    else:
        condition = _is_period(resolve_view(F.lit(view)))
    return mart.filter(condition).withColumn(
        VIEW, view_label(F.col("aggregation_value"))
    )


def look_up_views(mart: DataFrame, views: Sequence[str]) -> DataFrame:
    """Return the mart rows for each requested view, labelled with the view string as given."""
    requested_views = F.array(
        *(
            F.struct(F.lit(v).alias(VIEW), resolve_view(F.lit(v)).alias("period"))
            for v in views
        )
    )
    candidates_df = filter_by_view(mart).select(
        *mart.columns, F.inline(requested_views)
    )
    return candidates_df.filter(_is_period(F.col("period"))).select(
        *_get_mart_group_columns(mart), VIEW, *METRIC_COLUMNS
    )


def metric_value(mart: DataFrame, metric_name: str, view: str) -> int:
    """Return a metric's value in a view, which may be zero.

    Raises ``LookupError`` unless exactly one row matches and its value is non-null.
    """
    rows = (
        filter_by_view(mart, view).filter(F.col("metric_name") == metric_name).take(2)
    )
    if len(rows) != 1 or rows[0].metric_value is None:
        raise LookupError(f"No single value of {metric_name} in the view {view!r}")
    return rows[0].metric_value


def tiles(months: Column, classes: Column, minutes: Column) -> list[Column]:
    """Build the dashboard's three KPI tile columns from the attendance metrics."""
    return [
        format_months(months).alias("time_spent_training"),
        classes.alias("classes_attended"),
        minutes_to_hours(minutes).alias("class_hours"),
    ]


def compute_kpis(mart: DataFrame, view: str | None = None) -> DataFrame:
    """Compute the three KPI tiles for each view from the attendance mart."""
    months, classes, minutes = (
        F.max(F.when(F.col("metric_name") == name, F.col("metric_value")))
        for name in (MONTHS_METRIC, CLASSES_METRIC, MINUTES_METRIC)
    )
    return (
        filter_by_view(mart, view)
        .groupBy(*_get_mart_group_columns(mart), VIEW)
        .agg(*tiles(months, classes, minutes))
    )


def classes_per_month(mart: DataFrame, view: str | None = None) -> DataFrame:
    """Return a view's monthly class counts for the line chart. Inactive months are not filled in."""
    year, month = split_month_label(F.col("aggregation_value"))
    monthly_df = select_metric(mart, CLASSES_METRIC, "month").select(
        *_get_mart_group_columns(mart),
        F.explode(views_for_year(year.cast("int"))).alias(VIEW),
        "metric_name",
        "aggregation_category",
        month.alias("month"),
        F.col("metric_value").alias("num_classes"),
        year.alias("year"),
    )
    return (
        monthly_df
        if view is None
        else monthly_df.filter(F.col(VIEW) == view_label(F.lit(view.lower())))
    )


def skill_counts(
    marts: Tables, skill_type: str | None = None, view: str | None = None
) -> DataFrame:
    """Return each known skill's practice count in a view, for ``move``, ``position`` or both."""
    skills = SKILLS if skill_type is None else [get_skill_kind(skill_type)]
    count_dfs = []
    for skill in skills:
        mart = marts[skill.mart]
        count_dfs.append(
            filter_by_view(mart, view).select(
                *_get_mart_group_columns(mart.drop(skill.name)),
                F.lit(skill.name).alias("skill_type"),
                VIEW,
                F.col(skill.name).alias("skill"),
                F.col("metric_value").alias(TIMES_PRACTICED_METRIC),
            )
        )
    return union_by_name(count_dfs).filter(F.col("skill").isNotNull())


def top_skills(
    counts_df: DataFrame, top_n: int = TOP_CHART_RANK_LIMIT, inclusive: bool = False
) -> DataFrame:
    """Return each chart's skills with ``rank < top_n``, or ``rank <= top_n`` if ``inclusive``.

    By default, a top ten without ties therefore has nine skills.
    """
    return filter_top_ranked(
        counts_df,
        _get_chart_key_columns(counts_df),
        TIMES_PRACTICED_METRIC,
        top_n,
        inclusive,
    )


def add_sort_order(counts_df: DataFrame) -> DataFrame:
    """Add the ``sort_order`` of each chart's bars: by descending count, then by name."""
    chart_window = Window.partitionBy(*_get_chart_key_columns(counts_df)).orderBy(
        F.desc(TIMES_PRACTICED_METRIC), "skill"
    )
    return counts_df.withColumn("sort_order", F.row_number().over(chart_window))


def build_full_charts(counts_df: DataFrame) -> DataFrame:
    """Return all bars within the full chart's rank limit, with their ``rank`` and ``sort_order``."""
    # Both windows order by count first, so they share a single sort.
    bars_df = filter_top_ranked(
        add_sort_order(counts_df),
        _get_chart_key_columns(counts_df),
        TIMES_PRACTICED_METRIC,
        FULL_CHART_RANK_LIMIT,
    )
    return bars_df.select(*counts_df.columns, "rank", "sort_order")


def get_most_practiced(counts_df: DataFrame) -> DataFrame:
    """Return every skill tied for the highest count in its chart."""
    return top_skills(counts_df, 1, inclusive=True).drop("rank")


def headlines(counts_df: DataFrame) -> DataFrame:
    """Return one row per chart with its most practiced ``skills`` and a ``headline`` naming them."""
    top_skills_by_chart = get_most_practiced(counts_df).groupBy(
        *_get_chart_key_columns(counts_df), TIMES_PRACTICED_METRIC
    )
    skill_lists_df = top_skills_by_chart.agg(
        F.sort_array(F.collect_list("skill")).alias("skills")
    )
    headline_text = headline(F.col("skills"), F.col("skill_type"), F.col(VIEW))
    return skill_lists_df.withColumn("headline", headline_text)


def load_times(
    attendance: DataFrame, group_cols: Sequence[str] = ("sheet_id",)
) -> DataFrame:
    """Return each group's latest load time, as ``updated_at``, and its ``last_class_date``."""
    return attendance.groupBy(*group_cols).agg(
        F.max("updated_at").alias("updated_at"), F.max("date").alias("last_class_date")
    )


def compute_freshness(attendance: DataFrame) -> DataFrame:
    """Return each sheet's last load time and its lag in days behind the latest load overall."""
    latest_load_date = attendance.agg(utc_date(F.max("updated_at"))).scalar()
    return load_times(attendance).select(
        "sheet_id",
        utc_label("updated_at").alias("last_updated"),
        "last_class_date",
        F.date_diff(latest_load_date, utc_date("updated_at")).alias("days_behind"),
    )


def build_dashboard_pages(
    marts: Tables,
    load_times_df: DataFrame,
    view: str | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Build one row of page data per sheet and view. ``load_times_df`` comes from `load_times`."""
    page_key = ["sheet_id", VIEW]
    attendance = marts[ATTENDANCE_MART]

    month_entry = F.concat(
        "year", F.lit("-"), "month", F.lit("="), F.col("num_classes").cast("string")
    )
    monthly_series = classes_per_month(attendance, view).groupBy(*page_key)
    monthly_series = monthly_series.agg(
        F.sort_array(F.collect_list(month_entry)).alias("monthly_classes")
    )

    def collect_ranked_skills(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("rank", "skill")))
        )["skill"]

    is_move, is_position = (
        F.col("skill_type") == skill.name for skill in (MOVE, POSITION)
    )
    is_top_ranked = F.col("rank") == 1
    skill_list_exprs = {
        "top_positions": collect_ranked_skills(is_position & is_top_ranked),
        "top_moves": collect_ranked_skills(is_move & is_top_ranked),
        "move_chart": collect_ranked_skills(is_move),
    }
    charts = top_skills(
        repartition_by_keys(skill_counts(marts, view=view), page_key, num_tasks)
    ).groupBy(*page_key)
    charts = charts.agg(
        *(column.alias(name) for name, column in skill_list_exprs.items())
    )

    kpis_df = compute_kpis(attendance, view)
    pages_df = (
        kpis_df.join(monthly_series, page_key)
        .join(charts, page_key, "left")
        .join(load_times_df, "sheet_id", "left")
    )
    return pages_df.select(
        *kpis_df.columns,
        *(F.coalesce(name, F.array()).alias(name) for name in skill_list_exprs),
        "monthly_classes",
        utc_label("updated_at").alias("last_updated"),
    )


def build_page_elements(
    marts: Tables, view: str | None = None, num_tasks: int | None = None
) -> DataFrame:
    """Build one row per tile, month, bar or headline for each sheet and view with attendance."""
    page_key = ["sheet_id", VIEW]

    def select_elements(
        df: DataFrame, section: Column | str, label: Column, **display_cols: Column
    ) -> DataFrame:
        aliased_cols = (column.alias(name) for name, column in display_cols.items())
        return df.select(
            *page_key,
            F.lit(section).alias("section"),
            label.alias("label"),
            *aliased_cols,
        )

    kpis_df = compute_kpis(marts[ATTENDANCE_MART], view)
    numeric_kpis_df = kpis_df.unpivot(
        page_key, ["classes_attended", "class_hours"], "label", "value"
    )
    monthly_df = classes_per_month(marts[ATTENDANCE_MART], view)
    # Page keys are unique, so the inner join acts as a filter. Spark would push a semi join below
    # the repartition.
    active_pages_df = repartition_by_keys(
        kpis_df.select(*page_key), page_key, num_tasks
    )
    counts_df = repartition_by_keys(
        skill_counts(marts, view=view), page_key, num_tasks
    ).join(active_pages_df, page_key)
    chart_sections = (
        F.when(F.col("skill_type") == POSITION.name, F.lit(["positions"]))
        .when(F.col("rank") < TOP_CHART_RANK_LIMIT, F.lit(["all_moves", "top_moves"]))
        .otherwise(F.lit(["all_moves"]))
    )
    bar_cols = {
        "value": F.col(TIMES_PRACTICED_METRIC),
        "sort_order": F.col("sort_order"),
    }
    element_dfs = [
        select_elements(
            kpis_df,
            "tiles",
            F.lit("time_spent_training"),
            text=F.col("time_spent_training"),
        ),
        select_elements(numeric_kpis_df, "tiles", F.col("label"), value=F.col("value")),
        select_elements(
            monthly_df,
            "months",
            F.concat_ws("-", "year", "month"),
            value=F.col("num_classes"),
        ),
        select_elements(
            build_full_charts(counts_df),
            F.explode(chart_sections),
            F.col("skill"),
            **bar_cols,
        ),
        select_elements(
            headlines(counts_df),
            "headlines",
            F.col("skill_type"),
            text=F.col("headline"),
        ),
    ]
    return union_by_name(element_dfs, fill_missing=True).select(
        *page_key, "section", "label", "value", "text", "sort_order"
    )


def _is_period(period: Column) -> Column:
    category_matches, value_matches = (
        F.col(name) == period[name] for name in PERIOD_COLUMNS
    )
    return category_matches & value_matches


def _get_mart_group_columns(mart: DataFrame) -> list[str]:
    return [column for column in mart.columns if column not in METRIC_COLUMNS]


def _get_chart_key_columns(counts_df: DataFrame) -> list[str]:
    return [
        column
        for column in counts_df.columns
        if column not in ("skill", TIMES_PRACTICED_METRIC, "rank")
    ]

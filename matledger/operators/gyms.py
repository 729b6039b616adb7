"""Attendance metrics by gym and scheduled class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import month_start
from matledger.functions.views import views_for_year
from matledger.operators.marts import compute_class_totals
from matledger.operators.models import select_class_details
from matledger.operators.ranking import (
    TOP_CHART_RANK_LIMIT,
    filter_top_ranked_in_large_groups,
)
from matledger.operators.reports import VIEW, tiles
from matledger.schemas import Tables
from matledger.sources.scratch import materialize

MIX_DIMENSIONS = ("location", "class_type", "year")


def compute_gym_kpis(tables: Tables) -> DataFrame:
    """Compute the dashboard KPIs and athlete count for each gym and view."""
    monthly = compute_class_totals(tables, ["location", "sheet_id", "month_index"])
    year = F.year(month_start(F.col("month_index")))
    return (
        monthly.filter(F.col("location").isNotNull())
        .withColumn(VIEW, F.explode(views_for_year(year)))
        .groupBy("location", VIEW)
        .agg(
            *tiles(
                F.count_distinct("month_index"), F.sum("num_classes"), F.sum("minutes")
            ),
            F.count_distinct("sheet_id").alias("num_sheets"),
        )
    )


def compute_view_totals(tables: Tables, by: list[str]) -> DataFrame:
    """Sum ``num_classes`` and ``minutes`` per group and dashboard view."""
    views = F.explode(views_for_year(F.col("year")))
    yearly = compute_class_totals(tables, [*by, "year"]).withColumn(VIEW, views)
    return yearly.groupBy(*by, VIEW).agg(
        F.sum("num_classes").alias("num_classes"),
        F.zeroifnull(F.sum("minutes")).alias("minutes"),
    )


def build_leaderboard(tables: Tables, top_n: int = TOP_CHART_RANK_LIMIT) -> DataFrame:
    """Rank athletes by minutes per gym and view, keeping ranks less than ``top_n``."""
    totals = compute_view_totals(tables, ["location", "sheet_id"]).filter(
        F.col("location").isNotNull()
    )
    totals = materialize(totals, "gym-totals")
    top_athletes = filter_top_ranked_in_large_groups(
        totals, ["location", VIEW], "minutes", top_n
    )
    return top_athletes.withColumnRenamed("group_size", "num_sheets").select(
        "location", VIEW, "sheet_id", "num_classes", "minutes", "rank", "num_sheets"
    )


def class_mix(tables: Tables) -> DataFrame:
    """Aggregate classes, minutes and athletes over a cube of gym, class type and year."""
    per_sheet = compute_class_totals(tables, [*MIX_DIMENSIONS, "sheet_id"])
    grouped_dimensions = (
        F.when(F.grouping(dimension) == 0, dimension) for dimension in MIX_DIMENSIONS
    )
    cube = per_sheet.cube(*MIX_DIMENSIONS).agg(
        F.concat_ws(",", *grouped_dimensions).alias("grouped_by"),
        F.sum("num_classes").alias("num_classes"),
        F.sum("minutes").alias("minutes"),
        F.count_distinct("sheet_id").alias("num_sheets"),
    )
    return cube.withColumn("year", F.col("year").cast("string")).select(
        "grouped_by", *MIX_DIMENSIONS, "num_classes", "minutes", "num_sheets"
    )


def compute_class_headcounts(tables: Tables) -> DataFrame:
    """Compute session headcount statistics per class. A class has at most one session per day."""
    sessions = tables["class_attendance"].groupBy("class_id", "date").count()
    headcounts = sessions.groupBy("class_id").agg(
        F.count("*").alias("num_sessions"),
        F.sum("count").alias("total_attendance"),
        F.median("count").alias("median_headcount"),
        F.max("count").alias("peak_headcount"),
        F.min_by("date", F.struct(-F.col("count"), "date")).alias("peak_date"),
    )
    classes = select_class_details(tables["class_catalog"]).select("class_id", "class")
    joined = classes.join(headcounts, "class_id", "left")
    return joined.fillna(0, ["num_sessions", "total_attendance"])

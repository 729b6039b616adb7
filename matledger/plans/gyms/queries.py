"""Gym-level queries. A gym is any ``location`` in the class catalog, including ``Online``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import gyms
from matledger.sources.tables import open_tables


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active months, classes, hours and athletes for each gym, per year and overall.

    These are the dashboard KPIs at gym level. Classes missing from the catalog are not attributed
    to any gym. ``num_sheets`` is a distinct count of athletes, so it is not additive across years.
    """
    return gyms.compute_gym_kpis(open_tables(spark, data_dir))


def location_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top athletes by minutes at each gym, per year and overall, including ties.

    Keeps rows with a rank less than 10, matching the dashboard charts. ``num_sheets`` is the total
    number of athletes ranked, before this filter.
    """
    return gyms.build_leaderboard(open_tables(spark, data_dir))


def class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate classes, minutes and athletes by gym, class type and year, with all subtotals.

    ``grouped_by`` lists the row's grouping columns and is empty for the grand total. It
    distinguishes subtotals from classes missing from the catalog, since both contain nulls.
    """
    return gyms.class_mix(open_tables(spark, data_dir))


def class_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and peak headcount of every scheduled class, including unattended ones.

    Supports schedule planning. A session is one class on one day with at least one attendee. One
    row per class id; ``peak_date`` is the earliest date with the peak headcount.
    """
    return gyms.compute_class_headcounts(open_tables(spark, data_dir))

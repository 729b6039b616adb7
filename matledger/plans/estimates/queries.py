"""Approximate queries. See :mod:`matledger.operators.sketches` for sketch sizes and error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import sketches
from matledger.sources.tables import open_tables, read_table, create_scratch_warehouse


def approx_move_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per move and month, then estimate distinct athletes per period from them.

    Distinct counts are not additive across months, but sketches are mergeable, so yearly rollups
    need no rescan of the fact tables. ``approx_sheets`` is typically within 1%;
    ``num_times_practiced`` is exact.
    """
    warehouse = create_scratch_warehouse(spark, "audiences")
    with warehouse.publishing() as txn:
        txn.replace(
            "move_audiences",
            sketches.build_monthly_audience_sketches(open_tables(spark, data_dir)),
        )
    return sketches.estimate_audience_sizes(warehouse.snapshot()["move_audiences"])


def approx_move_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of the athlete sets for each pair of moves.

    One row per pair of practiced moves, in name order, including pairs with no overlap. The error
    is typically about 1% of the union size.
    """
    return sketches.estimate_audience_overlaps(open_tables(spark, data_dir))


def approx_training_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of class minutes, per year and overall, as a benchmark for athletes.

    One row per view and percentile from 10 to 99. ``minutes`` is an observed athlete total, not an
    interpolated value, and ``num_sheets`` is exact.
    """
    return sketches.estimate_training_quantiles(open_tables(spark, data_dir))


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log before a load: missing values, length and cardinality per column.

    One row for each of the ten cell columns, computed in a single scan. Only ``approx_distinct`` is
    an estimate.
    """
    return sketches.profile_cells(read_table(spark, data_dir, "attendance_log"))


def approx_frequent_log_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the class, position and move names that account for at least 1% of their cells.

    Finds the heavy hitters without keeping a count for every typo. Names slightly below the
    threshold may also appear. ``total_cells`` is exact.
    """
    return sketches.find_frequent_names(read_table(spark, data_dir, "attendance_log"))

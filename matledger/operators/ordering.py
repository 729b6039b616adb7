"""Distributed row numbering and lead values that avoid sorting all rows in a single task.

A window function sends each group, or the whole table if unpartitioned, to one task. These
operators instead range-partition the rows into sorted partitions of similar size and exchange only
per-partition summaries. The partitions are materialized first because their boundaries are sampled
and would change on recomputation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.sources.scratch import materialize

# monotonically_increasing_id stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], column: str = "id", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``column``, ordered by ``order_by`` and starting at ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collect one count per shuffle partition. JSON encoding keeps the offsets a single plan literal.
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_range")
    ]
    return sorted_df.withColumn(column, partition_offset + F.col("_place")).drop(
        "_range", "_place"
    )


def add_lead_and_ordinal(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    counted: Column | None = None,
) -> DataFrame:
    """Add a lead value and a running count within each ordered group, for groups of any size.

    ``next_<value_col>`` is the ``value_col`` of the group's next row; ``value_col`` must not contain
    nulls. ``ordinal`` is the running count of the group's rows that satisfy ``counted``.
    """
    count_expr = F.count("*") if counted is None else F.count_if(counted)
    sorted_df = _range_partition_and_sort(df, [group_col, *order_by])

    partition_stats_df = sorted_df.groupBy(group_col, "_range").agg(
        count_expr.alias("_count"), F.min_by(value_col, "_place").alias("_first")
    )
    group_window = Window.partitionBy(group_col).orderBy("_range")
    boundary_df = partition_stats_df.select(
        group_col,
        "_range",
        (F.sum("_count").over(group_window) - F.col("_count")).alias("_before"),
        F.lead("_first").over(group_window).alias("_after"),
    )
    # Only a partition's first and last groups can span partitions: at most two rows each to broadcast.
    boundary_df = F.broadcast(
        boundary_df.filter((F.col("_before") > 0) | F.col("_after").isNotNull())
    )

    partition_window = Window.partitionBy(group_col, "_range").orderBy("_place")
    return sorted_df.join(boundary_df, [group_col, "_range"], "left").select(
        *df.columns,
        F.coalesce(F.lead(value_col).over(partition_window), "_after").alias(
            f"next_{value_col}"
        ),
        (count_expr.over(partition_window) + F.coalesce("_before", F.lit(0))).alias(
            "ordinal"
        ),
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": row_offset}
    )
    return materialize(indexed_df, "sorted-ranges")

"""Top-N selection per group, and ranking that handles ties like the dashboard's charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_CHART_RANK_LIMIT = 10
FULL_CHART_RANK_LIMIT = 999


def get_first_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit in each task before the shuffle, so groups can be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= count)


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, for groups of any size."""
    return get_first_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def rank_within(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``measure``, with gaps after ties.

    Intended for groups of bounded size, such as one row per catalog name.
    """
    return df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(measure)))
    )


def filter_top_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    top_n: int,
    inclusive: bool = False,
) -> DataFrame:
    """Return rows with ``rank < top_n``, or ``rank <= top_n`` if ``inclusive``, including all ties."""
    max_rank = top_n if inclusive else top_n - 1
    return rank_within(df, group_cols, measure).filter(F.col("rank") <= max_rank)


def filter_top_ranked_in_large_groups(
    df: DataFrame, group_cols: Sequence[str], measure: str, top_n: int
) -> DataFrame:
    """Apply :func:`filter_top_ranked` semantics to groups of any size, and add ``group_size``.

    Ranks the distinct values of an integer ``measure`` instead of the rows. Their cardinality is
    low: rows that sum to n have at most about sqrt(2n) distinct values.
    """
    value_counts_df = df.groupBy(*group_cols, measure).agg(F.count("*").alias("_tied"))
    group_window = Window.partitionBy(*group_cols)
    num_higher = F.sum("_tied").over(group_window.orderBy(F.desc(measure))) - F.col(
        "_tied"
    )
    ranks_df = value_counts_df.select(
        *group_cols,
        measure,
        (num_higher + 1).alias("rank"),
        F.sum("_tied").over(group_window).alias("group_size"),
    )
    top_ranks_df = ranks_df.filter(F.col("rank") < top_n).withColumn(
        "rank", F.col("rank").cast("int")
    )
    return df.join(top_ranks_df, [*group_cols, measure])

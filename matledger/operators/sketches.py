"""Approximate aggregations using bounded-size sketches that support map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import periods_for_date
from matledger.operators.gyms import compute_view_totals
from matledger.operators.log import blank_cells_to_null, unpivot_name_cells
from matledger.operators.marts import TIMES_PRACTICED_METRIC
from matledger.operators.models import get_known_skills
from matledger.operators.ordering import add_row_numbers
from matledger.operators.reports import VIEW
from matledger.schemas import CELL_COLUMNS, MOVE, PERIOD_COLUMNS, Tables

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A theta sketch keeps the 2 ** 13 smallest hashes, giving a standard error of 1.1%. The result
# depends only on the set of values, not on their order or on duplicates.
_THETA_LG_NOM_ENTRIES = 13
# About 2 MB per block when the sketches are full.
_SKETCHES_PER_BLOCK = 32
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The error in frequent item counts is less than 3.5 / 10,000 of the total.
_MAX_ITEMS_TRACKED = 10_000


def build_monthly_audience_sketches(tables: Tables) -> DataFrame:
    """Return the row count and a theta sketch of sheet ids for each move and ``month``."""
    by_move_and_month = get_known_skills(tables, MOVE).groupBy(
        "move", F.trunc("date", "month").alias("month")
    )
    return by_move_and_month.agg(
        F.count("*").alias(TIMES_PRACTICED_METRIC),
        F.theta_sketch_agg("sheet_id", _THETA_LG_NOM_ENTRIES).alias("audience"),
    )


def estimate_audience_sizes(monthly_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct athletes per move by month, year and overall, using only the sketches."""
    by_move_and_period = monthly_sketches_df.select(
        "*", F.inline(periods_for_date("month"))
    ).groupBy("move", *PERIOD_COLUMNS)
    return by_move_and_period.agg(
        F.sum(TIMES_PRACTICED_METRIC).alias(TIMES_PRACTICED_METRIC),
        _estimate_distinct_count(
            F.theta_union_agg("audience", _THETA_LG_NOM_ENTRIES)
        ).alias("approx_sheets"),
    )


def estimate_audience_overlaps(tables: Tables) -> DataFrame:
    """Estimate, for each pair of moves, how many athletes practiced either and how many both.

    Facts are first aggregated to one sketch per move, so the pairwise cost depends only on catalog
    size. Sketches are joined in fixed-size blocks, so each is replicated per block, not per move.
    """
    sketch = F.theta_sketch_agg("sheet_id", _THETA_LG_NOM_ENTRIES)
    audiences = get_known_skills(tables, MOVE).groupBy("move")
    audiences = audiences.agg(
        sketch.alias("sketch"), _estimate_distinct_count(sketch).alias("size")
    )
    numbered_df = add_row_numbers(audiences, ["move"], column="number", start=0)
    block_id = F.floor(F.col("number") / _SKETCHES_PER_BLOCK)
    last_block_id = F.lit((numbered_df.count() - 1) // _SKETCHES_PER_BLOCK)
    audience = F.struct("move", "sketch", "size")
    left_df = numbered_df.select(
        block_id, F.explode(F.sequence(block_id, last_block_id)), audience
    )
    right_df = numbered_df.select(
        F.explode(F.sequence(F.lit(0), block_id)), block_id, audience
    )
    join_keys = ["block_a", "block_b"]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would try to broadcast.
    pairs_df = left_df.toDF(*join_keys, "a").join(
        right_df.toDF(*join_keys, "b").hint("merge"), join_keys
    )

    intersection_size = F.least(
        _estimate_distinct_count(F.theta_intersection("a.sketch", "b.sketch")),
        "a.size",
        "b.size",
    )
    union_size = F.col("a.size") + F.col("b.size") - F.col("both")
    return (
        pairs_df.filter(F.col("a.move") < F.col("b.move"))
        .withColumn("both", intersection_size)
        .select("a.move", "b.move", union_size, "both")
        .toDF("move_a", "move_b", "approx_either", "approx_both")
    )


def estimate_training_quantiles(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of minutes per athlete in each view, with a rank error of at most 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        compute_view_totals(tables, ["sheet_id"])
        .groupBy(VIEW)
        .agg(
            F.count("*").alias("num_sheets"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("minutes", fractions, accuracy=10_000).alias("minutes"),
        )
    )
    exploded_df = quantiles_df.select(
        VIEW, "num_sheets", F.inline(F.arrays_zip("percentile", "minutes"))
    )
    return exploded_df.select(VIEW, "percentile", "num_sheets", "minutes")


def profile_cells(log: DataFrame) -> DataFrame:
    """Compute each cell column's empty count, max length and approximate cardinality in one scan."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("num_rows"),
            (F.count("*") - F.count(column)).alias("num_empty"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)).alias(
                "approx_distinct"
            ),
        )
        for column in CELL_COLUMNS
    ]
    return (
        blank_cells_to_null(log)
        .agg(F.array(*profiles).alias("cells"))
        .select(F.inline("cells"))
    )


def find_frequent_names(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return names that account for at least ``min_share`` of the class, position or move cells.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = F.expr(
        f"approx_top_k(name, {int(1 / threshold) + 1}, {_MAX_ITEMS_TRACKED})"
    )
    top_by_kind_df = (
        unpivot_name_cells(log)
        .filter(F.col("name").isNotNull())
        .groupBy(F.col("catalog").alias("kind"))
        .agg(F.count("*").alias("total_cells"), top_k.alias("top"))
    )
    name_counts_df = top_by_kind_df.select(
        "kind", "total_cells", F.inline("top").alias("name", "approx_cells")
    )
    frequent_df = name_counts_df.filter(
        F.col("approx_cells") >= F.col("total_cells") * threshold
    )
    return frequent_df.select("kind", "name", "total_cells", "approx_cells")


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.rint(F.theta_sketch_estimate(sketch)).cast("bigint")

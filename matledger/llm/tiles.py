"""Partition the pairwise comparisons for each join key into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.operators.skew import broadcast_if_small

TILE_KEY = ["pairing", "left_block", "right_block"]
# Sentinel cluster id for rows that are not known to belong to any cluster.
UNCLUSTERED = -(1 << 63)


def in_different_crowds(one: Column, other: Column) -> Column:
    return (one != other) | (one == UNCLUSTERED)


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    should_compare: Callable[[Column, Column], Column],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the rows of both sides into tiles identified by the ``TILE_KEY`` columns.

    Both sides must have ``id``, ``key`` and ``group`` columns. A left and a right row with the same
    key share exactly one tile if their groups satisfy ``should_compare``, and none otherwise. Each
    tile holds at most about ``block_rows`` rows per side, even for a hot key.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        grouped = df.groupBy("key", F.col("group").alias(f"{side}_group"))
        return grouped.agg(F.ceil(F.count("*") / block_rows).alias(f"{side}_blocks"))

    group_pairs = count_blocks(left, "left").join(count_blocks(right, "right"), "key")
    group_pairs = group_pairs.filter(
        should_compare(F.col("left_group"), F.col("right_group"))
    )
    pairs_with_ids = group_pairs.withColumn("pairing", F.monotonically_increasing_id())
    group_pairs = broadcast_if_small(pairs_with_ids, "pairings")

    def replicate_rows(df: DataFrame, side: str, other: str) -> DataFrame:
        group_col = f"{side}_group"
        joined = df.withColumnRenamed("group", group_col).join(
            group_pairs, ["key", group_col]
        )
        other_block_ids = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return joined.select(
            *df.drop("key", "group").columns,
            "pairing",
            F.pmod(F.xxhash64("id"), f"{side}_blocks").alias(f"{side}_block"),
            other_block_ids.alias(f"{other}_block"),
        )

    return replicate_rows(left, "left", "right"), replicate_rows(right, "right", "left")

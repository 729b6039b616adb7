"""Stratified sampling of athletes to build a smaller dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import year_label
from matledger.operators.ordering import add_row_numbers


def sample_sheets(attendance: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` sheets, rounded up, stratified by first year of attendance.

    Sheets are selected in the order of a seeded hash, so the sample does not depend on partitioning
    or row order. ``weight`` is the number of sheets that each sampled sheet represents.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    sheets_df = attendance.groupBy("sheet_id").agg(
        year_label(F.min("date")).alias("first_year")
    )
    hashed_df = sheets_df.withColumn("lot", F.xxhash64(F.lit(seed), "sheet_id"))
    numbered_df = add_row_numbers(
        hashed_df, ["first_year", "lot", "sheet_id"], column="place"
    )
    strata_df = numbered_df.groupBy("first_year").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("size"),
        F.ceil(F.count("*") / one_in).alias("quota"),
    )
    # The strata table has one row per calendar year, so it is safe to broadcast.
    return (
        numbered_df.join(F.broadcast(strata_df), "first_year")
        .filter(F.col("place") - F.col("first_place") < F.col("quota"))
        .select(
            "sheet_id", "first_year", (F.col("size") / F.col("quota")).alias("weight")
        )
    )

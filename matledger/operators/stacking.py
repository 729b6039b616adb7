"""Helpers for unioning DataFrames with compatible schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)

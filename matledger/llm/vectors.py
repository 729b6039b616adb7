"""Validate and normalize embeddings for similarity comparison."""

from __future__ import annotations

from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a valid ``embedding``, and their count.

    A valid embedding is finite, non-zero and has the most common dimension. Ties are broken in
    favor of the smaller dimension.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    valid_df = embeddings.filter(
        F.forall("embedding", F.isnotnull) & (max_abs > 0) & (max_abs < inf)
    )
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    return valid_df.filter(F.size("embedding") == dimension), count


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

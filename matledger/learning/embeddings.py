"""Embeddings for moves and positions, learned from skill co-occurrence.

Factorizing the positive pointwise mutual information (PPMI) matrix of skills and their contexts
approximates skip-gram training (Levy and Goldberg, 2014). The matrix is kept as a sparse table and
factorized by subspace iteration: each step is a join, and only the Gram matrix is collected.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.operators.models import encode_skills, build_skill_code_lookup
from matledger.operators.ranking import get_first_n_per_group
from matledger.schemas import Tables
from matledger.sources.scratch import materialize

_POWER_ITERATIONS = 5


def embed_skills(tables: Tables, size: int = 16, num_related: int = 5) -> DataFrame:
    """Return each practiced skill with its embedding ``vector`` and ``related`` skills.

    Related skills are the exact nearest neighbors by cosine similarity among co-occurring skills.
    """
    ppmi_df = materialize(
        _compute_ppmi(_count_cooccurrences(encode_skills(tables))), "skill-information"
    )
    vectors_df = materialize(
        _factorize(ppmi_df, size).join(build_skill_code_lookup(tables), "code"),
        "skill-vectors",
    )

    contexts_df = vectors_df.select("code", "label", "vector").toDF(
        "context", "neighbor", "other"
    )
    candidates_df = ppmi_df.filter(F.col("code") != F.col("context")).join(
        vectors_df, "code"
    )
    similarity = F.try_divide(
        _dot_product("vector", "other"), F.sqrt(_dot_product("other", "other"))
    )
    order_by = [F.desc(similarity), "neighbor"]
    nearest_df = get_first_n_per_group(
        candidates_df.join(contexts_df, "context"),
        ["code"],
        order_by,
        num_related,
        "rank",
    )
    ranked_neighbors = F.sort_array(F.collect_list(F.struct("rank", "neighbor")))[
        "neighbor"
    ]
    related_df = nearest_df.groupBy("code").agg(ranked_neighbors.alias("related"))
    return vectors_df.join(related_df, "code", "left").select(
        "skill_type",
        "skill",
        "vector",
        F.coalesce("related", F.array()).alias("related"),
    )


def _count_cooccurrences(practice_df: DataFrame) -> DataFrame:
    """Count how often each pair of skills occurs on the same or adjacent training days."""
    daily_df = practice_df.groupBy("sheet_id", "date").agg(
        F.collect_set("code").alias("codes")
    )
    next_codes = F.lead("codes").over(Window.partitionBy("sheet_id").orderBy("date"))
    forward_df = materialize(
        daily_df.withColumn(
            "ahead", F.concat("codes", F.coalesce(next_codes, F.array()))
        )
        .withColumn("code", F.explode("codes"))
        .withColumn("context", F.explode("ahead"))
        .groupBy("code", "context")
        .count(),
        "skill-contexts",
    )
    symmetric_df = forward_df.union(forward_df.select("context", "code", "count"))
    return symmetric_df.groupBy("code", "context").agg(F.sum("count").alias("count"))


def _compute_ppmi(counts_df: DataFrame) -> DataFrame:
    """Compute the PPMI of each ``code`` and ``context`` pair as ``information``."""
    marginals_df = counts_df.groupBy("code").agg(
        F.sum("count").cast("double").alias("own")
    )
    total_count = counts_df.agg(F.sum("count")).scalar()
    joined_df = counts_df.join(marginals_df, "code").join(
        marginals_df.toDF("context", "theirs"), "context"
    )
    lift = F.col("count") / F.col("own") / F.col("theirs") * total_count
    ppmi = F.log(F.greatest(lift, F.lit(1.0)))
    return joined_df.select("code", "context", ppmi.alias("information"))


def _factorize(ppmi_df: DataFrame, size: int) -> DataFrame:
    """Project each matrix row onto the top ``size`` components and return it as ``vector``."""
    initial_vector = F.array(
        *(F.hash("code", F.lit(axis)) / 2**31 for axis in range(size))
    )
    vectors_df = ppmi_df.select("code").distinct().withColumn("vector", initial_vector)
    product = F.array(
        *(F.sum(F.col("information") * F.col("basis")[i]) for i in range(size))
    )
    basis = F.col("vector")
    for iteration in range(_POWER_ITERATIONS):
        if iteration:
            basis = _orthonormalize(vectors_df, size)
        contexts_df = vectors_df.select(
            F.col("code").alias("context"), basis.alias("basis")
        )
        product_df = (
            ppmi_df.join(contexts_df, "context")
            .groupBy("code")
            .agg(product.alias("vector"))
        )
        vectors_df = materialize(product_df, "skill-factors")
    return vectors_df


def _orthonormalize(vectors_df: DataFrame, size: int) -> Column:
    """Return the ``vector`` column rotated and scaled so that its dimensions are orthonormal."""
    by_axis = vectors_df.select(
        "vector", F.posexplode("vector").alias("axis", "value")
    ).groupBy("axis")
    gram_df = by_axis.agg(
        *(F.sum(F.col("value") * F.col("vector")[i]) for i in range(size))
    )
    gram = np.zeros((size, size))
    for axis, *products in gram_df.collect():
        gram[axis] = products
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # A rank-deficient matrix has near-zero eigenvalues; zero out those components.
    eigenvalues[eigenvalues <= 1e-12 * eigenvalues.max()] = np.inf
    axes_json = F.lit(
        json.dumps((eigenvectors / np.sqrt(eigenvalues)).T[::-1].tolist())
    )
    return F.transform(
        F.from_json(axes_json, "array<array<double>>"),
        lambda axis: _dot_product("vector", axis),
    )


def _dot_product(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )

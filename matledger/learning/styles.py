"""Clustering and similarity search over the moves that athletes practice."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.marts import TIMES_PRACTICED_METRIC
from matledger.operators.models import encode_skills
from matledger.operators.neighbors import find_nearest_neighbors
from matledger.operators.skills import compute_type_mix
from matledger.schemas import MOVE, Tables
from matledger.sources.scratch import materialize

# Sheets with fewer moves have too little data for a reliable profile.
MIN_MOVES = 20


def cluster_styles(tables: Tables, num_styles: int = 6, seed: int = 0) -> DataFrame:
    """Return each sheet's k-means ``cluster`` by move type shares and centroid ``distance``."""
    shares = F.sort_array(F.collect_list(F.struct("move_type", "share")))["share"]
    profiles = compute_type_mix(tables).groupBy("sheet_id")
    profiles = profiles.agg(
        F.sum(TIMES_PRACTICED_METRIC).alias("num_moves"), shares.alias("shares")
    )
    profiles = materialize(profiles.filter(F.col("num_moves") >= MIN_MOVES), "profiles")
    if profiles.isEmpty():
        placeholder_cols = {"cluster": F.lit(0), "distance": F.lit(0.0)}
        return profiles.select("sheet_id", "num_moves").withColumns(placeholder_cols)
    profiles = profiles.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(
        k=num_styles, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
    )
    clustered_df = kmeans.fit(profiles).transform(profiles)

    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, center: F.pow(share - center, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster.
    centroids_df = F.broadcast(clustered_df.groupBy("cluster").agg(centroid))
    return clustered_df.join(centroids_df, "cluster").select(
        "sheet_id", "num_moves", "cluster", distance.alias("distance")
    )


def find_similar_repertoires(tables: Tables, count: int = 5) -> DataFrame:
    """Find each sheet's nearest neighbors by cosine similarity of counts per move name."""
    counts_df = encode_skills(tables, [MOVE]).groupBy("sheet_id", "code").count()
    repertoires_df = counts_df.groupBy(F.col("sheet_id").alias("id")).agg(
        F.collect_list(F.struct("code", "count")).alias("moves"),
        F.sum("count").alias("num_moves"),
    )
    vectors_df = repertoires_df.filter(F.col("num_moves") >= MIN_MOVES).select(
        "id",
        F.col("moves.code").alias("dimensions"),
        F.col("moves.count").alias("weights"),
    )
    return find_nearest_neighbors(vectors_df, count).toDF(
        "sheet_id", "neighbor_id", "similarity", "rank"
    )

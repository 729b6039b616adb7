"""Community detection in weighted graphs by greedy modularity maximization.

This is the method of Clauset, Newman and Moore (2004), with merges applied in parallel. In each
iteration, every community selects its closest neighbor and merges into it, unless that neighbor
is itself selected to merge into another community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.graphs import connected_components
from matledger.operators.ranking import get_first_per_group
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.sources.scratch import materialize


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` to a ``community``, labeled by its smallest member.

    ``edges`` contains source, target and a positive weight, with every edge in both directions.
    Two communities merge only if the weight between them exceeds ``resolution`` times the weight
    expected under the null model.
    """
    graph = edges.toDF("node", "target", "weight")
    nodes = graph.select("node").distinct()
    null_model_scale = resolution / (graph.agg(F.sum("weight")).first()[0] or 1)
    merges = []
    while True:
        merges.append(materialize(_find_merges(graph, null_model_scale), "merges"))
        if merges[-1].isEmpty():
            break
        for endpoint in ("node", "target"):
            joined = graph.join(merges[-1].toDF(endpoint, "joins"), endpoint, "left")
            graph = joined.withColumn(endpoint, F.coalesce("joins", endpoint)).drop(
                "joins"
            )
        contracted = graph.groupBy("node", "target").agg(
            F.sum("weight").alias("weight")
        )
        graph = materialize(contracted, "community-links")
    with_roots = nodes.join(
        connected_components(union_by_name(merges), "node", "target"), "node", "left"
    )
    return with_roots.select("node", F.coalesce("root", "node").alias("community"))


def _find_merges(edges: DataFrame, null_model_scale: float) -> DataFrame:
    """Return the communities to merge in this iteration, each with its merge ``target``."""
    degrees = aggregate_for_skew_join(
        edges, ["node"], F.sum("weight").alias("own")
    ).drop("num_rows")
    degree_product = F.col("own") * F.col("theirs")
    # Round so that floating-point summation order cannot affect tie-breaking.
    closeness = F.round(
        (F.col("weight") - null_model_scale * degree_product) / F.sqrt(degree_product),
        9,
    )
    candidates = (
        edges.filter(F.col("node") != F.col("target"))
        .join(degrees, "node")
        .join(degrees.toDF("target", "theirs"), "target")
        .select("node", "target", closeness.alias("closeness"))
        .filter(F.col("closeness") > 0)
    )
    best_neighbors = get_first_per_group(
        candidates, ["node"], F.desc("closeness"), "target"
    ).drop("closeness")
    # In a mutual pair, the smaller id is the merge target. Every iteration has such a pair.
    mutual_pairs = best_neighbors.join(
        best_neighbors.toDF("target", "node"), ["node", "target"], "semi"
    )
    merge_targets = mutual_pairs.filter(F.col("target") < F.col("node")).select(
        "target"
    )
    return best_neighbors.join(merge_targets, "target", "semi").select("node", "target")

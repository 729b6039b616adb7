"""Connected components and PageRank on a DataFrame of undirected edges.

Both algorithms materialize their state in the shared scratch directory, which keeps query plans
short and lets them recover from executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.session import register_pickle_by_value
from matledger.sources.scratch import materialize

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000

_BATCHES_PER_CONTRACTION = 200
_STEPS_PER_CONVERGENCE_CHECK = 6
_MAX_BROADCAST_EDGES = 250_000


class GroupedEdges(NamedTuple):
    """Compact representation of all-to-all edges between two groups or within one group.

    ``members`` has columns ``node`` and ``group``. ``edges`` has columns ``group``, ``target`` and
    ``weight``, and must include both directions of each edge and a self-loop for every group.
    """

    members: DataFrame
    edges: DataFrame

    def weighted_sums(self, values: DataFrame) -> DataFrame:
        """Return the weighted ``sum`` of neighbor values per ``node``, including its self-loop."""
        per_group = (
            values.toDF("node", "value").join(self.members, "node").groupBy("group")
        )
        messages = per_group.agg(F.sum("value").alias("value")).join(
            self.edges, "group"
        )
        weighted_sum = F.sum(F.col("value") * F.col("weight")).alias("sum")
        group_sums = aggregate_for_skew_join(
            messages, ["target"], weighted_sum
        ).withColumnRenamed("target", "group")
        return self.members.join(group_sums, "group").select("node", "sum")

    def without_loops(self) -> DataFrame:
        """Return negative-weight edges that cancel each member's self-loop."""
        self_loops = self.members.join(
            self.edges.where(F.col("group") == F.col("target")), "group"
        )
        return self_loops.select("node", "node", -F.col("weight"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in few
    iterations even on long chains. Each task also contracts its edges locally, which eliminates
    most iterations.
    """
    endpoints = (src_col, dst_col)
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    while True:
        links = links.where(F.col("node") != F.col("root")).distinct()
        links = materialize(
            links.mapInPandas(_contract_batches, links.schema), "components"
        )
        if _has_converged(links):
            return links
        links = _small_star(_large_star(links))


def contract_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-root nodes and their roots, like :func:`connected_components` but in memory."""
    endpoints, node_ids = pd.factorize(edges.ravel(), sort=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(node_ids))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = root != np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[root[is_non_root]]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_task: int = EDGES_PER_TASK,
    groups: GroupedEdges | None = None,
) -> DataFrame:
    """Return each ``node`` with its ``total_weight`` and PageRank ``score`` (mean 1 per component).

    ``edges`` holds source, target and a positive weight, with every edge in both directions.
    ``groups`` may supply additional edges. The symmetry makes the eigenvalues real, so Chebyshev
    acceleration applies and needs about a third as many steps as plain power iteration. Iteration
    stops when no residual exceeds ``tolerance * (1 - damping)``, which guarantees that every score
    is within ``tolerance`` of its exact value.
    """
    edges = edges.toDF("node", "target", "weight")
    edges = materialize(
        edges.union(groups.without_loops()) if groups else edges, "edges"
    )
    weights = edges.select("node", "weight")
    if groups:
        weights = weights.union(
            groups.weighted_sums(groups.members.select("node", F.lit(1)))
        )
    # Salt high-degree nodes: replicate the score and join each copy to a subset of the edges.
    nodes = weights.groupBy("node").agg(
        F.sum("weight").alias("total_weight"),
        F.ceil(F.count("*") / edges_per_task).alias("parts"),
    )
    nodes = materialize(nodes.where(F.col("total_weight") > 0), "nodes")
    out_edges = edges.join(nodes, "node").select(
        "node",
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        "target",
        (F.col("weight") / F.col("total_weight")).alias("share"),
    )
    # A self-loop with a null share carries each node's own state into the next iteration.
    self_loops = nodes.select(
        "node", F.lit(0).alias("part"), F.col("node").alias("target")
    )
    transitions = materialize(
        union_by_name([out_edges, self_loops], fill_missing=True), "flows"
    )
    step = _build_pagerank_step(transitions, nodes, groups, damping)

    state = nodes.select(
        "node", "parts", F.lit(1.0).alias("current"), F.lit(1.0).alias("previous")
    )
    factors = _chebyshev_factors(damping)
    while True:
        # Grouped edges read the state a second time, so their steps cannot be chained in one plan.
        for factor in islice(factors, 1 if groups else _STEPS_PER_CONVERGENCE_CHECK):
            state = step(state, factor)
        state = materialize(state, "pagerank")
        residual = F.abs(F.col("score") - F.col("previous"))
        if state.where(residual > tolerance * (1 - damping)).isEmpty():
            return nodes.join(state, "node").select("node", "total_weight", "score")


def _build_pagerank_step(
    transitions: DataFrame,
    nodes: DataFrame,
    groups: GroupedEdges | None,
    damping: float,
) -> Callable[[DataFrame, float], DataFrame]:
    num_edges, has_salted_nodes = transitions.agg(
        F.count("*"), F.max("part") > 0
    ).first()
    # Without a join hint, Spark would rebroadcast the updated scores in every iteration.
    transitions = transitions.hint(
        "broadcast" if num_edges <= _MAX_BROADCAST_EDGES else "merge"
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    num_salts, current, previous = (
        F.max(F.when(F.col("share").isNull(), F.col(name)))
        for name in ("parts", "current", "previous")
    )
    score = F.sum(F.col("current") * F.col("share")) * damping + (1 - damping)
    target = F.col("target").alias("node")
    delta = score - previous
    state_cols = [
        num_salts.alias("parts"),
        score.alias("score"),
        current.alias("previous"),
    ]

    def step(state: DataFrame, factor: float) -> DataFrame:
        if has_salted_nodes:
            messages = state.withColumn("part", salt).join(
                transitions, ["node", "part"]
            )
        else:
            # The previous step left the scores partitioned by node, so this join needs no shuffle.
            messages = state.join(transitions, "node")
        if groups:
            normalized_score = F.col("current") / F.col("total_weight")
            group_messages = groups.weighted_sums(
                state.join(nodes, "node").select("node", normalized_score)
            )
            group_messages = group_messages.toDF("target", "current").withColumn(
                "share", F.lit(1.0)
            )
            messages = union_by_name([messages, group_messages], fill_missing=True)
        return messages.groupBy(target).agg(
            *state_cols, (previous + delta * factor).alias("current")
        )

    return step


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - spectral_radius * spectral_radius * factor / 4)
        yield factor


def _get_min_neighbors(links: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(
        links, ["node"], F.min("root").alias("smallest")
    ).drop("num_rows")


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbors = _get_min_neighbors(links).withColumnRenamed("node", "root")
    joined = links.join(min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    min_neighbors = _get_min_neighbors(links)
    neighbor_links = links.join(min_neighbors, "node").select("root", "smallest")
    return neighbor_links.union(min_neighbors).toDF("node", "root")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another root."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_node") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract bounded chunks of edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes, roots = contract_edges(pd.concat(chunk).to_numpy())
        yield pd.DataFrame({"node": nodes, "root": roots})

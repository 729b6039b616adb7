"""Approximate maximum inner product search with an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of long hashes with one bit per random hyperplane, so rows that share a
prefix form a contiguous range. A query descends each tree to its longest matching prefix. All
trees are then ascended together, one bit at a time, until they yield enough candidates, which are
scored exactly.

Rows are hash-partitioned into shards of bounded size, each with its own forest, and queries are
replicated to every shard in blocks. Each forest calibrates its candidate budget by querying a
sample of its own rows and comparing the results with brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import to_matrix, expand_spans
from matledger.llm.frames import select_unique_by_id
from matledger.llm.vectors import normalize_rows, filter_valid_vectors
from matledger.operators.ranking import get_first_n_per_group

_HASH_BITS = 48
_CALIBRATION_QUERIES = 64
_SEARCH_BATCH_SIZE = 2048
_SCORING_BATCH_SIZE = 32
_NEIGHBOR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class PrefixForest:
    """LSH forest for one shard, stored as one array with the tree index above the hash bits."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors = vectors
        shape = (trees, vectors.shape[1] + 1, _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self._hash(_project_to_unit_sphere(vectors)).T
        order = np.argsort(hashes, axis=1)
        self._hashes = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield each query's distinct row indices among its first ``budget`` or more matches."""
        for batch in np.array_split(queries, len(queries) // _SEARCH_BATCH_SIZE + 1):
            hashes = self._hash(np.pad(normalize_rows(batch), [(0, 0), (0, 1)]))
            for starts, ends in zip(*self._ascend(hashes, budget)):
                is_candidate = np.zeros(len(self._vectors), bool)
                is_candidate[self._rows[expand_spans(starts, ends - starts)]] = True
                yield np.flatnonzero(is_candidate)

    def budget_for(self, k: int, recall: float) -> int:
        """Estimate the candidate budget needed to reach ``recall`` on the ``k`` nearest rows."""
        n_rows = len(self._vectors)
        n_trees = len(self._planes)
        sample_rows = np.unique(
            np.linspace(0, n_rows - 1, _CALIBRATION_QUERIES).astype(np.int64)
        )
        scores = self._vectors[sample_rows] @ self._vectors.T
        scores[np.arange(len(sample_rows)), sample_rows] = -np.inf
        true_neighbors = np.argsort(-scores, axis=1)[:, :k]
        # This budget guarantees that at least one tree returns k rows other than the query itself.
        budget = n_trees * (k + 1)
        while budget < n_trees * n_rows:
            candidates = self.candidates(self._vectors[sample_rows], budget)
            if np.mean(list(map(np.isin, true_neighbors, candidates))) >= recall:
                break
            budget += budget // 2
        return budget

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points, bit_weights = points.astype(np.float32), 2.0 ** np.arange(_HASH_BITS)
        bits = np.column_stack(
            [(points @ planes > 0) @ bit_weights for planes in self._planes]
        )
        return np.arange(len(self._planes)) << _HASH_BITS | bits.astype(np.int64)

    def _ascend(self, hashes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Shorten each query's prefixes until its budget is met, and return its range per tree."""
        starts = self._places(hashes)
        ends = starts.copy()
        # The longest prefix match is adjacent to the insertion point of the query's hash.
        xor_prev, xor_next = (
            self._hashes.take(starts + step, mode="clip") ^ hashes for step in (-1, 0)
        )
        unmatched_bits = np.frexp(np.minimum(xor_prev, xor_next))[1]
        for shift in range(unmatched_bits.min(), _HASH_BITS + 1):
            under_budget = (ends - starts).sum(axis=1, keepdims=True) < budget
            active = under_budget & (unmatched_bits <= shift)
            # A range expands on one side only: to the left if the dropped bit is 1.
            expand_left = active & ((hashes & (2**shift // 2)) > 0)
            expand_right = active & ~expand_left
            starts[expand_left] = self._places(hashes[expand_left] >> shift << shift)
            ends[expand_right] = self._places(
                (hashes[expand_right] >> shift) + 1 << shift
            )
        return starts, ends

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Return insertion points, searching distinct hashes in sorted order for cache locality."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return np.searchsorted(self._hashes, unique_hashes)[inverse]


def find_nearest_neighbors(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 64,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product of each ``vec_id`` matching ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision. A query is never its own neighbor. Ties are broken by the
    smaller id, and if there are fewer than ``k`` other rows, all are returned. The fraction of true
    neighbors found is approximately ``recall`` or higher. Each task holds one shard of about
    ``shard_rows`` rows and about ``block_rows`` queries; for a given task size, the shuffle is
    smallest when the two are equal.

    Vectors that are null, zero, of an unexpected dimension, or have a null or non-finite component
    are excluded. Rows with a null id are dropped, and duplicate ids keep the smallest vector.
    Other columns are ignored, and empty input produces empty output.
    """

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOR_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"])
        query_ids = block["vec_id"].to_numpy()
        queries = to_matrix(block["embedding"])
        forest = PrefixForest(vectors, trees, seed)
        candidates = forest.candidates(queries, forest.budget_for(k, recall))
        results = []
        scored = _score_candidates_approx(vectors, queries, candidates)
        for query_id, query, (rows, approx_scores) in zip(query_ids, queries, scored):
            # Take k + 1 rows, since the query itself may be among the top results.
            rows, scores = _rerank_top_k(vectors, rows, approx_scores, query, k + 1)
            non_self = np.flatnonzero(ids[rows] != query_id)[:k]
            results.append(
                (
                    np.full(len(non_self), query_id),
                    ids[rows[non_self]],
                    scores[non_self],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), schema=_NEIGHBOR_SCHEMA
        )

    valid_df, n_rows = filter_valid_vectors(
        select_unique_by_id(embeddings, "vec_id", "embedding")
    )
    queries_df = valid_df.filter(is_query)
    n_partitions = {
        "shard": n_rows // shard_rows + 1,
        "block": queries_df.count() // block_rows + 1,
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        partitioned = df.withColumn(
            hash_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions[hash_col])).cast("int"),
        )
        replicated = partitioned.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_partitions[replica_col] - 1))),
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return replicated.toDF(*replicated.columns).groupBy(*n_partitions)

    tiles = group_by_tile(valid_df, "shard", "block").cogroup(
        group_by_tile(queries_df, "block", "shard")
    )
    neighbors = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    ranked = get_first_n_per_group(
        neighbors, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Map to unit vectors with one extra dimension, so angle to a query ranks by inner product.

    This is the reduction of Neyshabur and Srebro (2015). Applying the same shift and scale to all
    rows does not change their ranking.
    """
    scaled = vectors / np.abs(vectors).max()
    scaled -= scaled.mean(axis=0)
    scaled /= np.linalg.norm(scaled, axis=1).max() or 1
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _score_candidates_approx(
    vectors: np.ndarray, queries: np.ndarray, candidates: Iterator[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate rows and their scores, accurate up to rounding error.

    Fetching a vector costs far more than multiplying it, so each small batch of queries shares one
    copy of the union of its candidates and a single matrix multiplication.
    """
    for batch in np.array_split(queries, len(queries) // _SCORING_BATCH_SIZE + 1):
        batch_candidates = list(islice(candidates, len(batch)))
        is_candidate = np.zeros(len(vectors), bool)
        for rows in batch_candidates:
            is_candidate[rows] = True
        row_to_column = np.cumsum(is_candidate) - 1
        for rows, scores in zip(batch_candidates, batch @ vectors[is_candidate].T):
            yield rows, scores[row_to_column[rows]]


def _rerank_top_k(
    vectors: np.ndarray,
    rows: np.ndarray,
    approx_scores: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of ``rows`` and their exact scores. ``rows`` must be ascending."""
    if len(rows) > k:
        rows = rows[
            ~(
                approx_scores
                < np.partition(approx_scores, -k)[-k]
                - 1e-9 * np.abs(approx_scores).max()
            )
        ]
    # Sum left to right so that identical vectors get identical scores regardless of position.
    scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
    order = np.argsort(-scores, kind="stable")[:k]
    return rows[order], scores[order]

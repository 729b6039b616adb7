"""Tests for near-duplicate grouping and nearest-neighbor search, checked against brute force."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matledger.llm import embedding_duplicates, prefix_forest, queries
from matledger.llm.embedding_duplicates import group_duplicate_embeddings
from matledger.llm.multi_index import MultiIndex
from matledger.llm.prefix_forest import PrefixForest, find_nearest_neighbors
from matledger.llm.tiles import UNCLUSTERED, TILE_KEY, assign_tiles, in_different_crowds
from matledger.llm.vectors import normalize_rows
from tests.comparing import rows_of
from tests.faults import fail_first_attempt
from tests.llm.rows import embeddings

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, nan],
    [-inf, 1.0],
    [1.0, 0.0, None],
    [1.0],
]


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors):
    return embeddings(spark, enumerate(vectors.tolist()))


def compute_exact_adjacency(vectors):
    normalized = normalize_rows(vectors.astype(np.float32).astype(np.float64))
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(normalized), dtype=bool)


def compute_recall(neighbors, vectors, k):
    recalls = []
    for query_id, rows in neighbors.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        scores[query_id] = -inf
        recalls.append(rows.vec_id.isin(np.argsort(-scores)[:k]).mean())
    return np.mean(recalls)


def test_cells_are_probed_in_order_of_distance():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((500, 9)))
    index = MultiIndex(vectors, 7, cosine=0.8, recall=0.99, seed=0)
    cells, offsets = index.cells_to_visit(vectors)
    row_dists, col_dists = index._distances(vectors)
    by_distance = np.argsort(
        (row_dists[:, :, None] + col_dists[:, None]).reshape(500, -1), axis=1
    )
    for probed, expected in zip(np.split(cells, offsets[1:-1]), by_distance):
        assert probed.tolist() == expected[: len(probed)].tolist()
    assert 1 < len(cells) / 500 < 49 / 2


def test_each_cross_cluster_pair_is_joined_in_exactly_one_bounded_tile(spark):
    group = F.when(F.col("id") < 40, 1).when(F.col("id") < 50, 2).otherwise(UNCLUSTERED)
    df = spark.range(70).withColumns({"key": F.lit(0), "group": group})
    left_df, right_df = assign_tiles(df, df, in_different_crowds, block_rows=8)
    joined = left_df.join(
        right_df.withColumnRenamed("id", "other"), TILE_KEY
    ).toPandas()
    clusters = [{*range(40)}, {*range(40, 50)}]
    pairs = [
        (a, b)
        for a in range(70)
        for b in range(70)
        if not any({a, b} <= c for c in clusters)
    ]
    assert sorted(zip(joined.id, joined.other)) == pairs
    assert joined.groupby(TILE_KEY).size().max() <= 4 * 8 * 8


@pytest.mark.usefixtures("many_partitions")
def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((600, 32)))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    tight, loose = (
        make_vectors_at_cosine(base[[n] * 200], c, rng)
        for n, c in ((1, 0.995), (2, 0.975))
    )
    below_threshold = make_vectors_at_cosine(base[100:200], 0.949, rng)
    vectors = np.vstack(
        [base, *chain, tight, loose, below_threshold, loose[:9], 4 * base[5:9]]
    )

    input_df = fail_first_attempt(make_embeddings_df(spark, vectors).coalesce(2))
    result_df = group_duplicate_embeddings(
        input_df, recall=1, cell_rows=8, block_rows=64
    )
    adjacency = compute_exact_adjacency(vectors)
    roots = np.arange(len(vectors))
    for _ in range(25):
        roots = np.minimum(roots, np.where(adjacency, roots, len(roots)).min(axis=1))
    expected = zip(adjacency.sum(axis=1), roots)
    assert rows_of(result_df) == [
        (n, degree, root, n == root) for n, (degree, root) in enumerate(expected)
    ]


def test_pairs_just_above_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.951, rng)])
    result = group_duplicate_embeddings(
        make_embeddings_df(spark, vectors), cell_rows=32
    ).toPandas()
    assert result.n_links.max() == 1 and result.n_links.mean() >= 0.985


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tiled_counts = []

    def spy_assign_tiles(*args):
        tiled_dfs = assign_tiles(*args)
        tiled_counts.extend(df.count() for df in tiled_dfs)
        return tiled_dfs

    monkeypatch.setattr(embedding_duplicates, "assign_tiles", spy_assign_tiles)
    cluster = make_vectors_at_cosine(
        np.eye(16)[[0] * 5000], 0.995, np.random.default_rng(3)
    )
    groups = group_duplicate_embeddings(make_embeddings_df(spark, cluster)).groupBy(
        "n_links", "component_id"
    )
    assert rows_of(groups.count()) == [(4999, 0, 5000)] and tiled_counts == [0, 0]


def test_invalid_vectors_have_no_links(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (21, [5.0, 5.0]),
    ]
    rows += [
        (22, [3e38, 1e30]),
        (22, [3e38, 1e30]),
        (23, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    assert rows_of(group_duplicate_embeddings(embeddings(spark, rows))) == [
        *((n, 0, n, True) for n in range(16)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False), (23, 0, 23, True)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_fewer_than_two_valid_vectors(spark, rows):
    assert rows_of(group_duplicate_embeddings(embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
    assert rows_of(find_nearest_neighbors(embeddings(spark, rows), F.lit(True))) == []


def test_small_input_returns_all_neighbors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 0.0]),
        (13, [2.0, 1.0]),
        (12, [2.0, -1.0]),
    ]
    rows += [(11, [-3.0, 0.0]), (11, [-3.0, 0.0]), (None, [9.0, 9.0])]
    result_df = find_nearest_neighbors(
        embeddings(spark, rows), F.col("vec_id") <= 10, shard_rows=1
    )
    assert rows_of(result_df) == [(10, 1, 12, 2.0), (10, 2, 13, 2.0), (10, 3, 11, -3.0)]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_identical_vectors_are_ranked_by_smallest_id(spark):
    result_df = find_nearest_neighbors(
        make_embeddings_df(spark, np.ones((900, 5)) / 3), F.col("vec_id") == 1, k=3
    )
    assert rows_of(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_recall_on_full_table(spark, large_dir):
    source = pd.read_parquet(f"{large_dir}/embeddings.parquet").sort_values("vec_id")
    result = queries.nearest_vectors(spark, large_dir).toPandas()
    assert sorted(set(result.query_id)) == list(source.vec_id[::20])
    assert (
        compute_recall(result, np.stack(source.embedding).astype(np.float64), 20)
        >= 0.93
    )


def test_recall_across_shards_with_varying_norms(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((5000, 24)) + 1) * rng.lognormal(0, 0.7, (5000, 1))
    vectors = vectors.astype(np.float32)
    is_query = F.col("vec_id") % 50 == 0
    input_df = make_embeddings_df(spark, vectors)
    result_df = find_nearest_neighbors(
        input_df, is_query, 10, shard_rows=2000, block_rows=60
    )
    assert compute_recall(result_df.toPandas(), vectors.astype(np.float64), 10) >= 0.93


def test_candidates_are_independent_of_query_batch_size():
    vectors = np.random.default_rng(6).standard_normal((5000, 8))
    forest = PrefixForest(vectors, trees=4, seed=0)
    all_candidates = [rows.tolist() for rows in forest.candidates(vectors, 40)]
    assert all_candidates[::50] == [
        rows.tolist() for rows in forest.candidates(vectors[::50], 40)
    ]


def test_forest_returns_few_candidates_on_clustered_data():
    rng = np.random.default_rng(5)
    vectors = make_vectors_at_cosine(
        normalize_rows(rng.standard_normal((400, 64))).repeat(25, axis=0), 0.93, rng
    )
    forest = PrefixForest(vectors, trees=64, seed=0)
    candidates = list(forest.candidates(vectors[::25], forest.budget_for(20, 0.96)))
    assert np.mean([len(rows) for rows in candidates]) < 0.15 * len(vectors)
    assert (
        np.mean(
            [
                np.sum(rows // 25 == cluster_id)
                for cluster_id, rows in enumerate(candidates)
            ]
        )
        > 24
    )


def test_candidate_fetches_are_batched_across_queries():
    fetched = []

    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            fetched.append(np.asarray(self)[indices])
            return fetched[-1]

    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((500, 8))
    query_vectors = rng.standard_normal((100, 8))
    candidates = [np.flatnonzero(rng.random(300) < 0.5) for _ in query_vectors]
    scored = prefix_forest._score_candidates_approx(
        vectors.view(SpyArray), query_vectors, iter(candidates)
    )
    for query, expected_rows, (rows, approx_scores) in zip(
        query_vectors, candidates, scored, strict=True
    ):
        assert rows.tolist() == expected_rows.tolist()
        np.testing.assert_allclose(
            approx_scores, vectors[expected_rows] @ query, atol=1e-12
        )
    assert max(map(len, fetched)) <= 300
    assert sum(map(len, fetched)) < sum(map(len, candidates)) / 10


@pytest.mark.parametrize("budget", [1, 40, 700, 10_000])
def test_trees_return_rows_matching_longest_prefix_that_meets_budget(budget):
    rng = np.random.default_rng(8)
    forest = PrefixForest(
        rng.standard_normal((100, 6)).repeat(3, axis=0), trees=4, seed=0
    )
    tree_hashes = forest._hashes.reshape(4, -1)
    hashes = np.vstack(
        [tree_hashes.T[[0, 150, -1]], forest._hash(rng.standard_normal((30, 7)))]
    )
    for query_hashes, starts, ends in zip(hashes, *forest._ascend(hashes, budget)):
        for shift in range(49):
            matches = np.flatnonzero(
                tree_hashes >> shift == query_hashes[:, None] >> shift
            )
            if len(matches) >= budget:
                break
        assert [
            n for span in map(range, starts, ends) for n in span
        ] == matches.tolist()


def test_returns_k_neighbors_excluding_self_whether_or_not_self_is_in_top_k(spark):
    rows = [(n, [float(n), 0.0]) for n in range(1, 6)]
    rows += [(5, [9.0, 9.0]), (6, None), (None, [9.0, 9.0])]
    result_df = find_nearest_neighbors(
        embeddings(spark, rows), F.col("vec_id").isin(1, 3, 5, 6), k=2
    )
    assert rows_of(result_df) == [
        *[(1, 1, 5, 5.0), (1, 2, 4, 4.0), (3, 1, 5, 15.0), (3, 2, 4, 12.0)],
        *[(5, 1, 4, 20.0), (5, 2, 3, 15.0)],
    ]

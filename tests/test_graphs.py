import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from matledger.operators.graphs import connected_components, pagerank
from matledger.operators.meetings import count_shared_sessions
from matledger.operators.partners import (
    find_partner_circles,
    influence,
    find_regular_partners,
    find_top_partners,
)
from matledger.plans.index import get_sql
from matledger.plans.partners.queries import partner_influence
from tests.comparing import connect, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def exact_pagerank(edges):
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(out_weights, 1.0)
    for _ in range(200):
        next_scores = dict.fromkeys(out_weights, 0.15)
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return out_weights, scores


def exact_connected_components(sheets, edges):
    component = {sheet: sheet for sheet in sheets}
    for _ in sheets:
        for source, target, _ in edges:
            component[source] = min(component[source], component[target])
    sizes = Counter(component.values())
    degrees = Counter(edge[0] for edge in edges)
    return [
        (sheet, component[sheet], sizes[component[sheet]], degrees[sheet])
        for sheet in sheets
    ]


@pytest.mark.parametrize("crowd", [3, 50, 10**6])
@pytest.mark.parametrize("seats_per_tile", [25, 10**6])
def test_tiled_pair_counts_match_brute_force(spark, seats_per_tile, crowd):
    rng = random.Random(2)
    sheets = [-(2**62), *range(70), 2**62 + 1]
    sizes = [72, 60, 45] + [rng.randint(1, 6) for _ in range(60)]
    sessions = [
        (
            n % 2,
            date(1969, 12, 20) + timedelta(n // 2),
            rng.sample(sheets[-size - 25 :], size),
        )
        for n, size in enumerate(rng.sample(sizes, len(sizes)))
    ]
    days_by_pair = defaultdict(list)
    for _, day, roster in sessions:
        for pair in permutations(roster, 2):
            days_by_pair[pair].append(day)
    visits_df = spark.createDataFrame(
        [
            (sheet, day, class_id)
            for class_id, day, roster in sessions
            for sheet in roster
        ],
        "sheet_id bigint, date date, class_id bigint",
    )

    edges = sorted(
        (*pair, len(days)) for pair, days in days_by_pair.items() if len(days) >= 3
    )
    partnerships = find_regular_partners(visits_df, 3, seats_per_tile, crowd)
    assert rows_of(partnerships.links()) == edges
    circles_df = find_partner_circles(
        visits_df.select("sheet_id").distinct(), partnerships
    )
    assert rows_of(circles_df) == exact_connected_components(sheets, edges)
    expected = []
    for sheet in sheets:
        partner_days = {
            dst: days for (src, dst), days in days_by_pair.items() if src == sheet
        }
        sort_keys = [(len(days), max(days), -dst) for dst, days in partner_days.items()]
        top = enumerate(sorted(sort_keys, reverse=True)[:5], 1)
        expected += [
            (sheet, rank, -neg_id, count, last) for rank, (count, last, neg_id) in top
        ]
    assert rows_of(find_top_partners(visits_df, 5, seats_per_tile, crowd)) == expected


def test_large_session_avoids_pairwise_expansion(spark):
    sheets_df = spark.range(100_000).toDF("sheet_id")
    visits_df = sheets_df.withColumns(
        {"date": F.lit(date(2023, 1, 1)), "class_id": F.lit(1)}
    )
    stats_df = find_top_partners(visits_df, seats_per_tile=50_000).agg(
        F.count("*"), F.max("partner_id")
    )
    assert tuple(stats_df.first()) == (500_000, 5)
    assert find_regular_partners(visits_df).links().isEmpty()


@pytest.mark.parametrize("days", [2, 3])
def test_sheets_with_identical_sessions_form_one_cohort(spark, days):
    sheets_df = spark.range(20_000).toDF("sheet_id")
    session_date = F.explode(F.lit([date(2023, 1, day + 1) for day in range(days)]))
    visits_df = sheets_df.withColumns({"date": session_date, "class_id": F.lit(1)})
    stats_df = (
        find_top_partners(visits_df)
        .groupBy("shared_sessions")
        .agg(F.count("*"), F.max("partner_id"))
    )
    assert rows_of(stats_df) == [(days, 100_000, 5)]

    partnerships = find_regular_partners(visits_df)
    assert (
        partnerships.pairs.isEmpty() and partnerships.cohorts.edges.count() == days - 2
    )
    sizes_df = (
        find_partner_circles(sheets_df, partnerships)
        .groupBy("circle_size", "num_partners")
        .count()
    )
    assert rows_of(sizes_df) == [
        (20_000, 19_999, 20_000) if days == 3 else (1, 0, 20_000)
    ]
    scores_df = (
        influence(partnerships).groupBy("total_weight", F.round("influence", 6)).count()
    )
    assert rows_of(scores_df) == [(3 * 19_999, 1.0, 20_000)] * (days - 2)


def test_small_input_with_many_pairs_is_spread_across_partitions(spark):
    session_cols = {"class_id": F.lit(1), "day": F.lit(0), "marked": F.lit(False)}
    attendees_df = spark.range(1500).toDF("sheet_id").withColumns(session_cols)
    pairs_df = count_shared_sessions(attendees_df, lambda df: df, seats_per_tile=10_000)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1500 * 1499
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_influence_with_cohorts_matches_pairwise_pagerank(spark):
    rng = random.Random(5)
    rosters = [rng.sample(range(30), size) for size in [25] * 5 + [5] * 20]
    visits_df = spark.createDataFrame(
        [
            (sheet, date(2023, 1, 1), n)
            for n, roster in enumerate(rosters)
            for sheet in roster
        ],
        "sheet_id bigint, date date, class_id bigint",
    )
    pair_counts = Counter(
        pair for roster in rosters for pair in permutations(roster, 2)
    )
    out_weights, scores = exact_pagerank(
        [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )
    result_df = influence(find_regular_partners(visits_df, crowd=10))
    assert dict(rows_of(result_df, "sheet_id", "total_weight")) == out_weights
    assert dict(rows_of(result_df, "sheet_id", "influence")) == pytest.approx(
        scores, 1e-3
    )


@pytest.mark.parametrize("name", [int, str])
def test_connected_components_handles_long_chains_and_hub(spark, name):
    rng = random.Random(3)
    nodes = [name(2**62 + n) for n in rng.sample(range(10**6), 3000)]
    groups = [nodes[:2000], nodes[2000:2002], nodes[2002:2500], nodes[2500:]]
    edges = [edge for group in groups[:3] for edge in pairwise(group)]
    edges += [(nodes[-1], node) for node in groups[3]] + edges[:50]
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    expected_roots = [
        (node, min(group)) for group in groups for node in sorted(group)[1:]
    ]
    assert rows_of(components_df) == sorted(expected_roots)


def test_pagerank_is_within_tolerance_on_salted_star_pair_and_chain(spark):
    rng = random.Random(4)
    edges = [(0, leaf, rng.randint(3, 500)) for leaf in range(1, 300)] + [(400, 401, 3)]
    edges += [(node, node + 1, rng.randint(3, 500)) for node in range(299, 380)]
    edges += [(target, source, weight) for source, target, weight in edges]
    scores_df = pagerank(spark.createDataFrame(edges), edges_per_task=50)
    assert dict(rows_of(scores_df, "node", "score")) == pytest.approx(
        exact_pagerank(edges)[1], 1e-3
    )


def test_partner_influence_matches_exact_pagerank(spark, usual_dir):
    pairs = connect(usual_dir).sql(get_sql("shared_sessions")).filter("num_shared >= 3")
    out_weights, scores = exact_pagerank([row[:3] for row in pairs.fetchall()])
    result = rows_of(partner_influence(spark, usual_dir))
    assert {sheet: weight for sheet, weight, _ in result} == out_weights
    assert {sheet: score for sheet, _, score in result} == pytest.approx(scores, 1e-3)

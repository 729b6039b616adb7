import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matledger.llm import jaccard, queries
from matledger.llm.jaccard import near_duplicate_groups, similar_pairs
from matledger.llm.shingle_profiles import MAX_MATCHES, choose_match_counts
from matledger.llm.words import shingle_sets
from matledger.operators import skew
from tests.comparing import assert_matches_sql, rows_of
from tests.faults import fail_first_attempt
from tests.llm.rows import EDGE_CASE_TEXTS, documents

EDGE_CASE_TEXT_STRATEGY = st.text("aAÉé\x00 \n\xa0") | st.sampled_from(EDGE_CASE_TEXTS)


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def cluster_by_brute_force(texts, threshold, n):
    sets, roots = [shingles(text, n) for text in texts], list(range(len(texts)))
    for a, b in combinations(roots, 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return [(doc_id, len(sets[doc_id]), root) for doc_id, root in enumerate(roots)]


def generate_near_duplicates(seed):
    """Generate synthetic texts with dense clusters, chains of edits and a shared passage."""
    rng = random.Random(seed)

    def random_words(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    def mutate(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + random_words(rng.randint(1, 2))
            + text[pos + rng.randint(0, 2) :]
        )

    passage, texts = random_words(60), []
    for base_text in (
        passage + random_words(14),
        passage + random_words(14),
        random_words(40),
    ):
        texts += [base_text, *(mutate(base_text) for _ in range(45))]
    for _ in range(25):
        chain = [random_words(rng.randint(3, 90)) + passage[: rng.choice([0, 20, 60])]]
        for _ in range(rng.randint(0, 12)):
            chain.append(mutate(rng.choice(chain[-2:])))
        texts += rng.choices(chain, k=len(chain))
    texts += [passage + random_words(rng.randint(4, 12)) for _ in range(30)]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@settings(deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=2, max_size=4))
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 3)
    hashed = list(map(set, np.split(hashes, offsets[1:-1])))
    expected = [shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_long_words_are_hashed_without_truncation():
    texts = [
        "x" * length + suffix for length in (7, 8, 63, 64, 5000) for suffix in "ab"
    ]
    assert len(set(shingle_sets(pa.array(texts), 5)[0])) == len(texts)


def test_prefix_is_extended_only_while_estimated_cost_decreases():
    uniform = [10] * 100
    skewed = [10] * 23 + [10**6] * 77
    frequencies = np.array([*uniform, *skewed, 10, 10])
    offsets = np.array([0, 100, 200, 202])
    match_counts = choose_match_counts(frequencies, offsets, np.array([80, 80, 2]))
    assert match_counts.tolist() == [MAX_MATCHES, 3, 1]


@pytest.mark.parametrize(("threshold", "n"), [(0.8, 5), (0.9, 1), (0.55, 7)])
def test_groups_match_brute_force(spark, threshold, n):
    texts = generate_near_duplicates(seed=n)
    result_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), threshold, n, block_rows=16
    )
    assert rows_of(result_df) == cluster_by_brute_force(texts, threshold, n)


def test_similar_pairs_and_equivalence_classes_match_brute_force(spark):
    texts = [*generate_near_duplicates(seed=2), *EDGE_CASE_TEXTS * 2]
    links_df, members_df = similar_pairs(
        documents(spark, enumerate(texts)), block_rows=16
    )
    sets = list(map(shingles, texts))
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert rows_of(members_df) == [
        (n, len(sets[n]), class_id) for n, class_id in enumerate(class_ids)
    ]
    pairs = combinations(
        sorted({class_id for class_id in class_ids if sets[class_id]}), 2
    )
    scored = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs]
    assert rows_of(links_df) == [pair for pair in scored if pair[2] >= 0.8] != []


@pytest.mark.usefixtures("small_arrow_batches")
def test_groups_are_unchanged_without_broadcast_and_with_task_retries(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    texts = generate_near_duplicates(seed=0)
    result_df = near_duplicate_groups(
        fail_first_attempt(documents(spark, enumerate(texts)).coalesce(2))
    )
    assert rows_of(result_df) == cluster_by_brute_force(texts, 0.8, 5)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    letters = "a b c d e f g h i".split()
    rows = [
        *enumerate(
            [None, None, "", " \n", "Two words", "two\tWORDS ", "words two", "É", "é"]
        ),
        (10, " ".join(letters)),
        (11, " ".join(letters[:-1])),
        (12, " ".join(letters[:-2])),
        (-(2**62), "ZZ"),
        (20, "zz"),
        (20, "zz"),
        (20, "zzz"),
        (None, "zz"),
    ]
    assert rows_of(near_duplicate_groups(documents(spark, rows))) == [
        (-(2**62), 1, -(2**62)),
        *((doc_id, 0, doc_id) for doc_id in range(4)),
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8)],
        *[(10, 5, 10), (11, 4, 10), (12, 3, 12)],
        (20, 1, -(2**62)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows_of(near_duplicate_groups(documents(spark, []))) == []
    assert list(map(rows_of, similar_pairs(documents(spark, [])))) == [[], []]


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_links = jaccard._links
    candidate_counts = []

    def spy_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    words = [f"w{i}" for i in range(100)]
    rows = [
        (n, " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 :]]))
        for n in range(4000)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 4000)]
    assert sum(candidate_counts) < 30 * len(rows)


def test_full_table_matches_reference_sql(spark, usual_dir):
    result = queries.text_duplicates(spark, usual_dir).toArrow()
    assert_matches_sql(result, queries.get_reference_sql("text_duplicates"), usual_dir)

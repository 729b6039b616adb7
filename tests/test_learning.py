"""Evaluate models on holdout data and check that holdout rows do not leak into training."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matledger.learning import tagging
from matledger.learning.anomalies import score_sheets
from matledger.learning.dropout import predict_dropout
from matledger.learning.embeddings import embed_skills
from matledger.learning.forecast import forecast_attendance
from matledger.learning.recommendations import recommend_moves
from matledger.learning.topics import _build_word_pairs, extract_monthly_topics
from matledger.operators.neighbors import find_nearest_neighbors
from matledger.plans.index import get_sql
from matledger.plans.predictions import queries
from matledger.sources.tables import open_tables
from tests import small
from tests.building import make_dataframe
from tests.comparing import connect, rows_of


def practice(data_dir) -> pd.DataFrame:
    return (
        connect(data_dir).sql(get_sql("moves_joined")).filter("move IS NOT NULL").df()
    )


def before(tables, table, cutoff):
    return dict(tables) | {table: tables[table].where(F.col("date") < cutoff)}


def test_dropout_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    result = (
        queries.dropout_prediction(spark, large_dir).toPandas().set_index("sheet_id")
    )
    expected = connect(large_dir).sql(
        """SELECT sheet_id, count(*) FILTER (date < '2024-09-01') AS recent,
            max(date) < '2024-09-01'
        FROM class_attendance WHERE date BETWEEN '2024-07-07' AND '2024-11-30'
        GROUP BY sheet_id HAVING recent > 0 ORDER BY sheet_id"""
    )
    assert (
        list(result.drop(columns="probability").sort_index().itertuples())
        == expected.fetchall()
    )
    churned, retained = (
        result.probability[result.dropped_out == v].to_numpy() for v in (True, False)
    )
    assert (churned[:, None] > retained).mean() >= 0.8
    assert abs(result.probability.mean() - result.dropped_out.mean()) <= 0.06


def test_forecast_beats_last_month_baseline(spark, large_dir):
    result = queries.attendance_forecast(spark, large_dir).toPandas()
    visits = connect(large_dir).sql(get_sql("attendance_in_views"))
    months = visits.filter("dashboard_view = 'Overall'").select("location, month")
    counts = Counter(months.fetchall())
    assert all(
        row.actual_classes == counts[row.location, row.month]
        for row in result.itertuples()
    )
    baseline = [counts[location, "2024-09"] for location in result.location]
    forecasts = (result.forecast_classes, baseline)
    errors = [abs(result.actual_classes - forecast).sum() for forecast in forecasts]
    assert errors[0] < 0.9 * errors[1]


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    result = queries.move_recommendations(spark, large_dir).toPandas()
    rows = practice(large_dir)
    is_history = rows.date < "2024-07-01"
    seen = rows[is_history].groupby("sheet_id").move.agg(set)
    holdout = rows[~is_history].groupby("sheet_id").move.agg(set)
    popularity = Counter(move for moves in seen for move in moves)
    popular = sorted(popularity, key=lambda move: (-popularity[move], move))

    recommended = result.sort_values("rank").groupby("sheet_id")
    assert recommended.score.is_monotonic_decreasing.all()
    recommended = recommended.move.agg(set)
    assert all(len(recommended[sheet] - moves) == 5 for sheet, moves in seen.items())
    eval_sheets = seen.index.intersection(holdout.index)
    hits = sum(len(recommended[sheet] & holdout[sheet]) for sheet in eval_sheets)
    unseen = {
        sheet: [move for move in popular if move not in seen[sheet]]
        for sheet in eval_sheets
    }
    baseline_hits = sum(
        len(set(unseen[sheet][:5]) & holdout[sheet]) for sheet in eval_sheets
    )
    assert hits > 1.25 * baseline_hits


def test_recommends_all_candidates_when_few_exist(spark):
    histories = enumerate(["abcde", "abc", "a", "z"])
    rows = [(sheet, move) for sheet, moves in histories for move in moves]
    history_df = spark.createDataFrame(rows, "sheet_id bigint, move string")
    recommended = (
        recommend_moves(history_df, count=3)
        .toPandas()
        .sort_values("rank")
        .groupby("sheet_id")
    )
    assert recommended.move.sum().to_dict() == {0: "z", 1: "dez", 2: "bcd", 3: "abc"}


def test_recommends_rare_cooccurring_move_among_many_frequent_moves(spark):
    common = [
        (sheet, f"move {sheet % 300}/{n}") for sheet in range(1500) for n in range(10)
    ]
    rare = [(-1, "x"), (-2, "x"), (-2, "y"), (-3, "x"), (-3, "y")]
    history_df = spark.createDataFrame(common + rare, "sheet_id bigint, move string")
    recs = rows_of(
        recommend_moves(history_df).where("sheet_id = -1"), "rank", "move", "score"
    )
    assert len(recs) == 5 and recs[0][1] == "y" and recs[0][2] > 100 * recs[1][2] > 0


@pytest.mark.parametrize("data", ["usual_dir", "large_dir"])
def test_position_and_note_classifiers_beat_majority_class_baseline(
    spark, request, data
):
    def compute_accuracies(result_df):
        labeled = result_df.toPandas().iloc[:, -2:].dropna()
        actual = labeled.iloc[:, 0]
        predicted = labeled.iloc[:, 1]
        return (actual == predicted).mean(), actual.value_counts(normalize=True).max()

    data_dir = request.getfixturevalue(data)
    accuracy, baseline = compute_accuracies(queries.impute_positions(spark, data_dir))
    assert accuracy >= 2 * baseline
    accuracy, baseline = compute_accuracies(
        queries.notes_move_type_tagging(spark, data_dir)
    )
    assert accuracy >= baseline + 0.3


def test_future_rows_do_not_leak_into_predictions(spark, usual_dir):
    tables = open_tables(spark, usual_dir)
    cutoff = date(2024, 1, 1)
    for model, table, label_col in [
        (tagging.impute_positions, "positions_practiced", "actual_position"),
        (tagging.tag_notes, "moves_practiced", "actual_type"),
        (forecast_attendance, "class_attendance", "actual_classes"),
    ]:
        truncated = model(before(tables, table, cutoff), cutoff)
        assert rows_of(model(tables, cutoff).drop(label_col)) == rows_of(
            truncated.drop(label_col)
        )
    histories = [
        t["class_attendance"]
        for t in (tables, before(tables, "class_attendance", cutoff))
    ]
    full, truncated = (
        np.array(rows_of(predict_dropout(df, cutoff))) for df in histories
    )
    np.testing.assert_allclose(full, truncated, atol=1e-7, rtol=0)


def test_style_clusters_are_compact_with_exact_centroid_distances(spark, large_dir):
    result = (
        queries.training_style_clusters(spark, large_dir)
        .toPandas()
        .set_index("sheet_id")
    )
    types_sql = "SELECT sheet_id, type FROM moves_practiced JOIN move_catalog c ON c.id = move_id"
    rows = connect(large_dir).sql(types_sql).df()
    counts = pd.crosstab(rows.sheet_id, rows.type).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    result = result.sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert result.num_moves.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.97
    assert (result.distance**2).mean() <= 0.45 * profiles.var(ddof=0).sum()


def test_similar_repertoires_approximate_exact_nearest_neighbors(spark, large_dir):
    result = queries.approx_similar_repertoires(spark, large_dir).toPandas()
    rows = practice(large_dir)
    counts = rows.groupby(["sheet_id", "move"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))

    neighbor_counts = result.groupby("sheet_id").neighbor_id.nunique()
    assert neighbor_counts.to_dict() == dict.fromkeys(counts.index, 5)
    sheet_idx, neighbor_idx = (
        counts.index.get_indexer(result[col]) for col in ("sheet_id", "neighbor_id")
    )
    np.testing.assert_allclose(result.similarity, cosines[sheet_idx, neighbor_idx])
    assert result.similarity.sum() >= 0.98 * np.sort(cosines)[:, -5:].sum()


@pytest.mark.parametrize("size", [1, 4, 203])
def test_finds_neighbors_for_identical_vectors(spark, size):
    vectors_df = spark.range(size).withColumns(
        {"dimensions": F.lit([1, 2]), "weights": F.lit([3, 4])}
    )
    neighbors_df = find_nearest_neighbors(vectors_df, count=5, block_size=10).where(
        "id != neighbor"
    )
    assert neighbors_df.select("id", "neighbor").distinct().count() == size * min(
        5, size - 1
    )


def test_topics_recover_synthetic_themes_by_month(spark):
    # Synthetic notes: January is about injuries and February about tiredness.
    themes = {
        1: "knee sore ice brace swollen tape",
        2: "tired sleep drained yawning coffee slow",
    }
    rng = np.random.default_rng(0)
    notes = [
        {
            "date": date(2023, month, 1),
            "notes": "The " + " ".join(rng.choice(theme.split(), 4)),
        }
        for month, theme in themes.items()
        for _ in range(300)
    ]
    topics = extract_monthly_topics(
        make_dataframe(spark, "class_attendance", notes)
    ).toPandas()
    assert list(topics.groupby("month").share.sum()) == pytest.approx([1, 1])
    dominant = topics[topics.share > 0.9].sort_values("month")
    assert list(map(set, dominant.top_terms)) == [
        set(theme.split()) for theme in themes.values()
    ]


def test_rare_words_are_assigned_to_topic_of_cooccurring_words(spark):
    # Synthetic notes; "meniscus" and "hello" each occur once.
    texts = (
        ["knee sore ice"] * 9 + ["tired sleep coffee"] * 9 + ["meniscus knee", "hello"]
    )
    notes = [{"date": date(2023, 1, 1), "notes": text} for text in texts]
    topics_df = extract_monthly_topics(
        make_dataframe(spark, "class_attendance", notes), resolution=1
    )
    sizes = rows_of(topics_df.select(F.get("top_terms", 0), "num_words"))
    assert sizes == [(None, 1), ("coffee", 27), ("knee", 29)]


def test_finds_rare_topic_among_many_frequent_words(spark):
    # Synthetic notes built from generated words.
    common = [
        "".join(letters)
        for letters in product("bcdfghjkl", "aeiou", "qxz", "aeiou", "klmn")
    ]
    texts = [
        " ".join(common[start : start + 3]) for start in range(0, len(common), 3)
    ] * 5
    texts += ["The wrist is in a splint"] * 2
    notes = [{"date": date(2023, 1, 1), "notes": text} for text in texts]
    topics_df = extract_monthly_topics(make_dataframe(spark, "class_attendance", notes))
    assert len(common) > 2048 and topics_df.count() == len(common) // 3 + 1
    assert (["splint", "wrist"], 4) in rows_of(topics_df, "top_terms", "num_words")


def test_builds_all_word_pairs_for_long_sentence(spark):
    sentence_df = spark.createDataFrame(
        [([f"w{n}" for n in range(30)], 29)], ["terms", "count"]
    )
    assert rows_of(_build_word_pairs(sentence_df).groupBy("weight").count()) == [
        (1.0, 30 * 29)
    ]


def test_topics_have_multiple_terms_and_no_stop_words(spark, large_dir):
    top_terms = (
        queries.notes_topics(spark, large_dir).select("top_terms").dropna().distinct()
    )
    top_terms = [set(terms) for terms, in rows_of(top_terms)]
    assert all(len(terms) > 1 and not terms & {"also", "plus"} for terms in top_terms)
    assert 10 <= len(top_terms) <= 35 and any(
        {"sore", "ribs"} <= terms for terms in top_terms
    )


def test_embeds_rare_skills_among_many_frequent_skills(spark, catalogs):
    moves = [{"id": n, "name": f"m{n}", "type": "Any"} for n in range(-3, 2200)]
    moves_per_sheet = [range(start, start + 10) for start in range(0, 2200, 10)] * 4
    moves_per_sheet += [(-1, -2, 0), (-1, -2, 10), (-1, -2, 20), (-3,)]
    rows = [
        {"sheet_id": sheet, "date": date(2023, 1, 1), "move_id": move}
        for sheet, move_ids in enumerate(moves_per_sheet)
        for move in move_ids
    ]
    tables = catalogs | {
        "move_catalog": make_dataframe(spark, "move_catalog", moves),
        "moves_practiced": make_dataframe(spark, "moves_practiced", rows),
        "positions_practiced": make_dataframe(spark, "positions_practiced", []),
    }
    embeddings = embed_skills(tables).toPandas().set_index("skill")
    assert len(embeddings) == 2203 and all(map(np.any, embeddings.vector))
    assert embeddings.related["m-1"][0] == "move:m-2" and not len(
        embeddings.related["m-3"]
    )


def test_skills_practiced_together_are_related(spark, catalogs):
    moves = [{"id": n, "name": f"{'ab'[n % 2]}{n}", "type": "Any"} for n in range(12)]
    rng = np.random.default_rng(0)
    days = [date(2023, 1, 1) + timedelta(day) for day in range(15)]
    visits = [(sheet, day) for sheet in range(20) for day in days]
    rows = [
        {"sheet_id": sheet, "date": day, "move_id": int(2 * move + sheet % 2)}
        for sheet, day in visits
        for move in rng.integers(6, size=2)
    ]
    tables = catalogs | {
        "move_catalog": make_dataframe(spark, "move_catalog", moves),
        "moves_practiced": make_dataframe(spark, "moves_practiced", rows),
        "positions_practiced": make_dataframe(spark, "positions_practiced", []),
    }
    embeddings = embed_skills(tables, size=4).collect()
    assert len(embeddings) == 12
    for row in embeddings:
        assert len(row.vector) == 4
        assert [neighbor[: len("move:a")] for neighbor in row.related] == [
            f"move:{row.skill[0]}"
        ] * 5


def test_injected_anomalies_score_highest(spark, catalogs):
    def make_sheet_rows(sheet_id, author, names=("Morning",), **overrides):
        days = [f"2023-01-{day:02d}" for day in range(10, 30)]
        visits = [(day, name) for day in days for name in names]
        return [
            small.make_log_row(
                sheet_id * 100 + n, *visit, f"by {author}", sheet_id=sheet_id
            )
            | overrides
            for n, visit in enumerate(visits)
        ]

    rows = [
        row for sheet_id in range(40) for row in make_sheet_rows(sheet_id, sheet_id)
    ]
    rows += make_sheet_rows(50, author=0) + make_sheet_rows(
        51, 51, names=("Morning", "Evening", "Weekend")
    )
    rows += make_sheet_rows(52, 52, move1="Sweep")
    rows += make_sheet_rows(53, 53, entered_at=datetime(2022, 1, 1, tzinfo=UTC))
    scores_df = score_sheets(small.log(spark, rows), catalogs)
    assert rows_of(scores_df.where("score > 1"), "sheet_id", "main_signal") == [
        (0, "copied_rows"),
        (50, "copied_rows"),
        (51, "crowded_days"),
        (52, "repeated_slots"),
        (53, "entered_early"),
    ]


def test_same_move_in_different_slots_is_not_flagged_as_copied_or_repeated(
    spark, catalogs
):
    rows = [
        small.make_log_row(1, "2023-01-01", "Morning", "note", moves=["Sweep"]),
        small.make_log_row(2, "2023-01-02", "Morning", "note", moves=["", "", "Sweep"]),
        small.make_log_row(
            3, "2023-01-01", "Morning", "note", moves=["", "Sweep"], sheet_id=2
        ),
    ]
    scores_df = score_sheets(small.log(spark, rows), catalogs)
    assert rows_of(scores_df, "copied_rows", "repeated_slots") == [(0, 0), (0, 0)]

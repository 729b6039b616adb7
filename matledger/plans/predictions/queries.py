"""Queries with a cutoff date train only on earlier rows, holding out later ones for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.learning import dropout, styles, tagging
from matledger.learning.anomalies import score_sheets
from matledger.learning.embeddings import embed_skills
from matledger.learning.forecast import forecast_attendance
from matledger.learning.recommendations import recommend_moves
from matledger.learning.topics import extract_monthly_topics
from matledger.operators.models import get_known_skills
from matledger.schemas import MOVE
from matledger.sources.tables import open_tables, read_table


def dropout_prediction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict each active athlete's three-month dropout risk, alongside the actual outcome.

    Helps gyms target outreach. An athlete is active if they attended a class in the eight weeks
    before the cutoff. ``probability`` comes from a logistic regression on recency and frequency.
    """
    attendance_df = read_table(spark, data_dir, "class_attendance")
    labeled_df = dropout.add_dropout_labels(
        dropout.predict_dropout(attendance_df, cutoff_date), attendance_df, cutoff_date
    )
    return labeled_df.select("sheet_id", "recent_classes", "dropped_out", "probability")


def attendance_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast each gym's class attendance for the next three months, alongside the actuals.

    Seasonality is estimated across all gyms, and the total is allocated by each gym's recent share.
    Three rows per gym with a class before the cutoff.
    """
    return forecast_attendance(open_tables(spark, data_dir), cutoff_date)


def move_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend five moves to each athlete using collaborative filtering on practice history.

    Candidates are moves that the athlete has not practiced but another athlete has. ``rank`` 1 has
    the highest ``score``.
    """
    practice_df = get_known_skills(open_tables(spark, data_dir), MOVE)
    return recommend_moves(practice_df.filter(F.col("date") < cutoff_date))


def impute_positions(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each visit's main position from its moves, to impute empty position slots.

    One row per visit with a known move, on or after the cutoff. ``actual_position`` is the first
    position entered, if any, and ``predicted_position`` comes from a naive Bayes classifier.
    """
    return tagging.impute_positions(open_tables(spark, data_dir), cutoff_date)


def notes_move_type_tagging(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Classify each note by move type, including notes for visits whose slots are all empty.

    One row per note on or after the cutoff. ``actual_type`` is the type of the visit's first known
    move, if any. ``predicted_type`` is based only on the note text.
    """
    return tagging.tag_notes(open_tables(spark, data_dir), cutoff_date)


def training_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into six training styles by their distribution of move types.

    Runs k-means on the move type shares of sheets with at least 20 moves. A small ``distance`` to
    the centroid means the athlete is typical of the style.
    """
    return styles.cluster_styles(open_tables(spark, data_dir))


def approx_similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's five approximate nearest neighbors by move mix, across all gyms.

    Only sheets with at least 20 moves are included. ``similarity`` is the exact cosine similarity
    of the move count vectors, but the search may miss a closer neighbor.
    """
    return styles.find_similar_repertoires(open_tables(spark, data_dir))


def notes_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from athletes' notes and compute each topic's share of words per month.

    Topics are groups of words that frequently co-occur in sentences, labeled by ``top_terms``. One
    row per month and ``topic``; unassigned words are grouped under a null topic.
    """
    return extract_monthly_topics(read_table(spark, data_dir, "class_attendance"))


def skill_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each move and position, with its five most related skills.

    Skills have similar embeddings when they co-occur with the same other skills, on the same or
    adjacent training days. One row per practiced skill; ``related`` lists the exact nearest
    neighbors among the skills that have co-occurred with it.
    """
    return embed_skills(open_tables(spark, data_dir))


def unusual_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each sheet's logging and identify its strongest signal.

    A high ``score`` flags a sheet for review as possibly shared, copied or fabricated. One row per
    sheet, with the fraction of its rows that show each signal, such as several gyms on one day.
    """
    tables = open_tables(spark, data_dir)
    return score_sheets(tables["attendance_log"], tables)

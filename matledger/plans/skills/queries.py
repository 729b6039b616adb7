"""Skill queries. Skills are identified by catalog name; rows with an unknown id are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import skills
from matledger.sources.tables import open_tables


def skill_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year rank change of each move and position.

    Aggregated across all athletes. One row per skill and year in which it was practiced.
    ``previous_rank`` and ``places_gained`` are null unless it was practiced in the preceding year.
    """
    return skills.compute_rank_changes(open_tables(spark, data_dir))


def move_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's practice share and catalog coverage by move type.

    One row per athlete and type, including unpracticed types. ``share`` is the type's fraction of
    the athlete's practice, and ``coverage`` is the fraction of its catalog moves they have tried.
    """
    return skills.compute_type_mix(open_tables(spark, data_dir))


def skills_due_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skills that each athlete last practiced more than 90 days ago.

    A skill qualifies after three days of practice. Elapsed time is measured up to the athlete's own
    latest class, so skills do not become overdue just because the athlete stopped training.
    """
    return skills.find_skills_due_for_review(open_tables(spark, data_dir))


def position_move_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for positions and moves that co-occur in a visit.

    Only visits with both a position and a move count, and names are deduplicated per visit.
    ``confidence`` is P(move | position); a ``lift`` above 1 indicates a positive association.
    """
    return skills.compute_position_move_affinity(open_tables(spark, data_dir))


def move_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between moves on consecutive training days.

    A training day is any day with a known move, regardless of the gap to the next one. One row per
    observed pair of moves; the probabilities for each source move sum to 1.
    """
    return skills.transitions(open_tables(spark, data_dir))


def frequent_skill_sets(
    spark: SparkSession, data_dir: str, inverse_min_support: int = 500
) -> DataFrame:
    """Mine frequent itemsets of skills for use as lesson plans.

    One row per set of two or more skills, each formatted like ``move:Armbar``, that occurs in at
    least two visits and has a ``support`` of at least ``1 / inverse_min_support``. ``support`` is
    the set's share of the visits with any known skill.
    """
    return skills.find_frequent_skill_sets(
        open_tables(spark, data_dir), inverse_min_support
    )


def notes_move_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the moves mentioned in athletes' notes and flag whether they were also logged.

    Captures practice that is missing from the slots. Matching is case-insensitive and on whole
    words. One row per visit and mentioned move.
    """
    return skills.find_move_mentions(open_tables(spark, data_dir))

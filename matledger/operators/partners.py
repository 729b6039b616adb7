"""Training partner analysis: top partners, connected components of regular partners, and PageRank.

Pairing a session's attendees is quadratic in its size. Sheets that attended the same set of *large*
sessions are therefore grouped into a *cohort*, which represents them in those sessions. A pair's
shared session count is the count for their cohorts plus the small sessions that both attended.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.graphs import GroupedEdges, connected_components, pagerank
from matledger.operators.meetings import SESSION_KEY, count_shared_sessions
from matledger.operators.models import select_class_details
from matledger.operators.ranking import get_first_n_per_group
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.schemas import ONLINE, VISIT_KEY, Tables
from matledger.session import register_pickle_by_value
from matledger.sources.scratch import materialize

register_pickle_by_value(__name__)

MIN_REGULAR_SESSIONS = 3
ROWS_PER_TILE = 200_000
LARGE_SESSION_THRESHOLD = 500

_PAIR_KEY = ["sheet_id", "partner_id"]


class PartnerGraph(NamedTuple):
    """Graph of regular partners. Pairs that qualify on large sessions alone are stored by cohort.

    ``cohorts`` holds the edges for those pairs, or None if there are no large sessions. ``pairs``
    has ``sheet_id``, ``partner_id`` and ``weight`` in both directions. If a pair is also
    ``in_cohorts``, its weight counts only small sessions.
    """

    pairs: DataFrame
    cohorts: GroupedEdges | None

    def links(self) -> DataFrame:
        """Return every pair with its ``shared_sessions``. The output is quadratic in cohort size."""
        edge_dfs = [self.pairs.select(*_PAIR_KEY, "weight")]
        if self.cohorts:
            members_df, edges_df = self.cohorts
            expanded_df = edges_df.join(members_df.toDF("sheet_id", "group"), "group")
            expanded_df = expanded_df.join(
                members_df.toDF("partner_id", "target"), "target"
            )
            edge_dfs.append(
                expanded_df.where("sheet_id != partner_id").select(*_PAIR_KEY, "weight")
            )
        return (
            union_by_name(edge_dfs)
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("weight").alias("shared_sessions"))
        )


def in_person_visits(tables: Tables) -> DataFrame:
    """Return attendance records for known classes that are not held online.

    The result is materialized. Otherwise Spark would leave a skewed class in a single task to avoid
    a shuffle in the next step.
    """
    in_person_df = select_class_details(tables["class_catalog"]).where(
        F.col("location") != ONLINE
    )
    visits = (
        tables["class_attendance"]
        .join(in_person_df, "class_id", "semi")
        .select(*VISIT_KEY)
    )
    return materialize(visits, "in-person-visits")


def find_top_partners(
    visits: DataFrame,
    count: int = 5,
    seats_per_tile: int = ROWS_PER_TILE,
    crowd: int = LARGE_SESSION_THRESHOLD,
) -> DataFrame:
    """Return each sheet's top partners by shared sessions, breaking ties by recency, then by id."""
    order_by = [F.desc("shared_sessions"), F.desc("last_day"), "partner_id"]
    small_visits_df, members_df = _split_by_session_size(visits, crowd)
    pairs_df = count_shared_sessions(
        small_visits_df, partial(_get_top_n_per_sheet, count=count), seats_per_tile
    )
    if members_df is not None:
        # A top partner from large sessions only must be among the lowest ids of the top cohorts.
        top_cohorts_df = _count_cohort_pairs(
            members_df, partial(_get_top_n_per_sheet, count=count), seats_per_tile
        )
        first_members_df = get_first_n_per_group(
            members_df, ["cohort"], ["sheet_id"], count + 1, "place"
        )
        first_members_df = first_members_df.select("cohort", "sheet_id").toDF(
            "other", "partner_id"
        )
        candidates_df = top_cohorts_df.join(first_members_df, "other")
        candidates_df = materialize(
            get_first_n_per_group(
                candidates_df, ["cohort"], order_by, count + 1, "place"
            ),
            "offers",
        )
        large_pairs_df = members_df.join(candidates_df, "cohort").where(
            F.col("sheet_id") != F.col("partner_id")
        )
        all_pairs_df = union_by_name(
            [_add_large_session_counts(pairs_df, members_df), large_pairs_df],
            fill_missing=True,
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("shared_sessions", "last_day")
        )
        pairs_df = all_pairs_df.groupBy(*_PAIR_KEY).agg(*max_exprs)
    last_shared = F.date_from_unix_date("last_day").alias("last_shared")
    ranked_df = get_first_n_per_group(pairs_df, ["sheet_id"], order_by, count, "rank")
    return ranked_df.select(
        "sheet_id", "rank", "partner_id", "shared_sessions", last_shared
    )


def find_regular_partners(
    visits: DataFrame,
    min_sessions: int = MIN_REGULAR_SESSIONS,
    seats_per_tile: int = ROWS_PER_TILE,
    crowd: int = LARGE_SESSION_THRESHOLD,
) -> PartnerGraph:
    """Build the graph of sheets that share at least ``min_sessions`` sessions."""

    def filter_regular_pairs(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        return pairs_pdf[pairs_pdf["shared_sessions"] >= min_sessions]

    shared_count = F.col("shared_sessions")
    small_visits_df, members_df = _split_by_session_size(visits, crowd)
    pairs_df = count_shared_sessions(
        small_visits_df, filter_regular_pairs, seats_per_tile
    )
    large_session_count = F.lit(0)
    cohorts = None
    if members_df is not None:
        pairs_df = _add_large_session_counts(pairs_df, members_df)
        large_session_count = F.col("in_crowds")
        regular_members_df = members_df.where(F.size("sessions") >= min_sessions)
        edges_df = _count_cohort_pairs(
            regular_members_df, filter_regular_pairs, seats_per_tile
        ).drop("last_day")
        cohorts = GroupedEdges(
            regular_members_df.select("sheet_id", "cohort").toDF("node", "group"),
            materialize(edges_df.toDF("group", "target", "weight"), "cohort-links"),
        )
    in_cohorts = large_session_count >= min_sessions
    weight = (
        F.when(in_cohorts, shared_count - large_session_count)
        .otherwise(shared_count)
        .alias("weight")
    )
    regular_pairs_df = pairs_df.where(shared_count >= min_sessions)
    pairs_df = regular_pairs_df.select(
        *_PAIR_KEY, weight, in_cohorts.alias("in_cohorts")
    )
    return PartnerGraph(materialize(pairs_df, "links"), cohorts)


def find_partner_circles(sheets: DataFrame, graph: PartnerGraph) -> DataFrame:
    """Assign each sheet to a circle: its connected component, identified by the smallest sheet id."""
    edges_df = graph.pairs.where(~F.col("in_cohorts")).select(*_PAIR_KEY)
    partner_counts_df = edges_df.select("sheet_id", F.lit(1).alias("count"))
    if graph.cohorts:
        members_df, cohort_edges_df = graph.cohorts
        # A cohort's id is the id of one of its sheets, and every cohort has a self-loop.
        edges_df = edges_df.union(members_df).union(
            cohort_edges_df.select("group", "target")
        )
        unit_values_df = members_df.select("node", F.lit(1))
        neighbor_counts_df = GroupedEdges(
            members_df, cohort_edges_df.withColumn("weight", F.lit(1))
        ).weighted_sums(unit_values_df)
        partner_counts_df = partner_counts_df.union(
            neighbor_counts_df.select("node", F.col("sum") - 1)
        )
    undirected_edges_df = edges_df.where(F.col("sheet_id") > F.col("partner_id"))
    components_df = connected_components(undirected_edges_df, *_PAIR_KEY).toDF(
        "sheet_id", "circle_id"
    )
    degrees_df = partner_counts_df.groupBy("sheet_id").agg(
        F.sum("count").alias("num_partners")
    )
    member_counts_df = aggregate_for_skew_join(components_df, ["circle_id"]).toDF(
        "circle_id", "others"
    )
    return (
        sheets.join(degrees_df, "sheet_id", "left")
        .join(components_df, "sheet_id", "left")
        .withColumn("circle_id", F.coalesce("circle_id", "sheet_id"))
        .join(member_counts_df, "circle_id", "left")
        .select(
            "sheet_id",
            "circle_id",
            (F.zeroifnull("others") + 1).alias("circle_size"),
            F.zeroifnull("num_partners").alias("num_partners"),
        )
    )


def influence(graph: PartnerGraph) -> DataFrame:
    """Return each connected sheet's ``total_weight`` and ``influence`` (PageRank with a mean of 1)."""
    pagerank_df = pagerank(graph.pairs.drop("in_cohorts"), groups=graph.cohorts)
    return pagerank_df.toDF("sheet_id", "total_weight", "influence")


def _split_by_session_size(
    visits: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small-session visits, and each sheet's large ``sessions`` and ``cohort``, if any."""
    attendance_df = visits.select(
        "sheet_id", "class_id", F.unix_date("date").alias("day")
    )
    large_sessions_df = (
        attendance_df.groupBy(*SESSION_KEY).count().where(F.col("count") > crowd)
    )
    if large_sessions_df.isEmpty():
        return attendance_df.withColumn("marked", F.lit(False)), None
    large_sessions_df = materialize(large_sessions_df, "crowds")
    large_visits_by_sheet = attendance_df.join(
        large_sessions_df, SESSION_KEY, "semi"
    ).groupBy("sheet_id")
    sessions = F.sort_array(F.collect_list(F.struct("day", "class_id"))).alias(
        "sessions"
    )
    sheet_sessions_df = materialize(
        large_visits_by_sheet.agg(sessions), "crowded-sessions"
    )
    cohorts_df = aggregate_for_skew_join(
        sheet_sessions_df, ["sessions"], F.min("sheet_id").alias("cohort")
    )
    members_df = materialize(
        sheet_sessions_df.join(cohorts_df.drop("num_rows"), "sessions"), "cohorts"
    )
    small_visits_df = attendance_df.join(large_sessions_df, SESSION_KEY, "anti").join(
        members_df, "sheet_id", "left"
    )
    return (
        small_visits_df.select(
            *attendance_df.columns, F.col("cohort").isNotNull().alias("marked")
        ),
        members_df,
    )


def _count_cohort_pairs(
    members_df: DataFrame,
    pair_filter: Callable[[pd.DataFrame], pd.DataFrame],
    seats_per_tile: int,
) -> DataFrame:
    """Count shared sessions for the cohort pairs that pass ``pair_filter``, plus all self-pairs."""
    cohorts_df = members_df.where(F.col("sheet_id") == F.col("cohort"))
    attendance_df = cohorts_df.select(
        "sheet_id", F.inline("sessions"), F.lit(False).alias("marked")
    )
    self_pairs_df = cohorts_df.select(
        "sheet_id", "cohort", F.size("sessions"), F.array_max("sessions.day")
    )
    pairs_df = (
        count_shared_sessions(attendance_df, pair_filter, seats_per_tile)
        .drop("marked")
        .union(self_pairs_df)
    )
    return pairs_df.toDF("cohort", "other", "shared_sessions", "last_day")


def _add_large_session_counts(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add each pair's shared large sessions (``in_crowds``) to its small-session count."""
    for id_col in _PAIR_KEY:
        sessions_df = members_df.select("sheet_id", "sessions").toDF(
            id_col, f"of_{id_col}"
        )
        pairs_df = pairs_df.join(sessions_df, id_col, "left")
    common_sessions = F.array_intersect("of_sheet_id", "of_partner_id")
    large_session_count = F.zeroifnull(F.array_size(common_sessions))
    return pairs_df.select(
        *_PAIR_KEY,
        (F.col("shared_sessions") + large_session_count).alias("shared_sessions"),
        F.greatest("last_day", F.array_max(common_sessions["day"])).alias("last_day"),
        large_session_count.alias("in_crowds"),
    )


def _get_top_n_per_sheet(pairs_pdf: pd.DataFrame, count: int) -> pd.DataFrame:
    ascending_by_col = {"shared_sessions": False, "last_day": False, "partner_id": True}
    sorted_pdf = pairs_pdf.sort_values(
        list(ascending_by_col), ascending=list(ascending_by_col.values())
    )
    return sorted_pdf.groupby("sheet_id", sort=False).head(count)

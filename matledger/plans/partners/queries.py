"""Athletes share a *session* when they attend the same in-person class on the same day.

They are *regular partners* if they have shared at least three sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matledger.operators import partners
from matledger.sources.tables import open_tables


def training_partners(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each athlete's top partners by number of shared sessions.

    Up to ``count`` rows per athlete. Ties are broken by the most recent shared session, then by the
    lowest partner id. The counts are exact.
    """
    return partners.find_top_partners(
        partners.in_person_visits(open_tables(spark, data_dir)), count
    )


def training_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (circles) of the regular-partner graph, within and across gyms.

    One row per athlete. Each component is labeled with its minimum sheet id, and an athlete without
    regular partners forms a singleton component.
    """
    tables = open_tables(spark, data_dir)
    sheet_ids_df = tables["class_attendance"].select("sheet_id").distinct()
    return partners.find_partner_circles(
        sheet_ids_df, partners.find_regular_partners(partners.in_person_visits(tables))
    )


def partner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the regular-partner graph to identify a gym's most central athletes.

    Edges are weighted by shared sessions, and the damping factor is 0.85. ``influence`` averages 1
    in each connected component and is within 0.1% of the exact value. Athletes with no edges are
    omitted.
    """
    visits_df = partners.in_person_visits(open_tables(spark, data_dir))
    return partners.influence(partners.find_regular_partners(visits_df))

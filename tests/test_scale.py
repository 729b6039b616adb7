"""Test cluster-scale query plans, with auto-broadcast disabled and skewed partitions split."""

import pytest
from pyspark.sql import functions as F

from matledger.operators.skew import aggregate_for_skew_join
from matledger.plans.index import discover_queries, get_sql
from tests.comparing import assert_matches_sql

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture
def as_if_huge(spark):
    for setting, value in LARGE_SCALE_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in LARGE_SCALE_SETTINGS:
        spark.conf.unset(setting)


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "weekly_refresh",
        "load_moves_practiced",
        "quarantine_bad_rows",
        "skill_rank",
        "most_practiced_headline",
        "top_skills",
        "rebuild_wide_log",
        "export_changes",
        "log_row_history",
        "training_circles",
    ],
)
def test_results_do_not_depend_on_join_strategy(spark, awkward_dir, name):
    result_df = discover_queries()[name](spark, awkward_dir)
    assert_matches_sql(result_df.toArrow(), get_sql(name), awkward_dir)


@pytest.mark.usefixtures("as_if_huge")
def test_join_to_aggregate_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in get_final_plan(
        df.join(aggregate_for_skew_join(df, ["key"]), "key")
    )


def test_exploded_sketches_are_never_broadcast(spark, usual_dir):
    overlaps_df = discover_queries()["approx_move_audience_overlap"](spark, usual_dir)
    assert "Broadcast" not in get_final_plan(overlaps_df)

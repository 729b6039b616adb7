"""Memory-intensive stages scale their task count with input size without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from matledger.jobs.marts import LOAD_TIMES, read_dashboard, read_page, rebuild_marts
from matledger.operators import marts, reports, sizing, skills
from matledger.operators.meetings import SESSION_KEY, count_shared_sessions
from matledger.plans.index import discover_queries, get_sql
from matledger.schemas import FACT_TABLES, MART_TABLES, SCHEMAS
from tests.comparing import assert_matches_sql

ROW_COUNTS = (10**8, 10**9)
MAX_ROWS_PER_TASK = 500_000


def generate_tables(spark, catalogs, num_rows):
    """Return the catalogs plus synthetic fact tables of `num_rows` rows, 100 per sheet."""
    row_id = F.col("id")
    columns = {name: row_id % 3 + 1 for name in ("class_id", "move_id", "position_id")}
    columns["sheet_id"] = F.floor(row_id / 100)
    columns["date"] = F.date_from_unix_date((row_id % 1000).cast("int"))
    df = spark.range(num_rows).withColumns(columns)
    return catalogs | {fact: df.to(SCHEMAS[fact].toNullable()) for fact in FACT_TABLES}


def get_planned_shuffles(df):
    """Return (partition keys, task count) for each planned hash shuffle, last shuffle first.

    A shuffle whose partitions Spark may coalesce counts as one task.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), (\w+)", plan)
    return [
        (
            re.findall(r"(\w+)#", keys),
            int(count) if origin == "REPARTITION_BY_NUM" else 1,
        )
        for keys, count, origin in exchanges
    ]


def count_shuffle_tasks(df, *keys):
    return max(
        (
            count
            for shuffle_keys, count in get_planned_shuffles(df)
            if shuffle_keys == list(keys)
        ),
        default=1,
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_refresh",
        "skill_counts",
        "skill_rank",
        "move_transitions",
        "dashboard_page",
        "dashboard_report",
        "materialize_marts",
        "skills_due_for_review",
        "kpi_summary",
        "hour_milestones",
        "incremental_mart_update",
    ],
)
def test_results_are_independent_of_task_count(spark, usual_dir, monkeypatch, name):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 10_000)
    result = discover_queries()[name](spark, usual_dir)
    assert_matches_sql(result.toArrow(), get_sql(name), usual_dir)


def test_edge_case_marts_match_sql_with_many_tasks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(marts, "task_count", lambda *inputs: 7)
    result = discover_queries()["materialize_marts"](spark, awkward_dir)
    assert_matches_sql(result.toArrow(), get_sql("materialize_marts"), awkward_dir)


def test_task_count_is_none_for_small_or_unknown_size_inputs(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert sizing.task_count(spark.range(10), unknown_size_df) is None


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
@pytest.mark.parametrize("mart", MART_TABLES)
def test_mart_rollup_has_bounded_task_size(spark, catalogs, mart, num_rows):
    mart_tables = marts.build_marts(generate_tables(spark, catalogs, num_rows))
    assert (
        num_rows / count_shuffle_tasks(mart_tables[mart], "sheet_id")
        < MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
@pytest.mark.parametrize("mart", MART_TABLES)
def test_fact_counts_and_mart_rollup_share_one_shuffle(spark, catalogs, mart, num_rows):
    mart_tables = marts.build_marts(generate_tables(spark, catalogs, num_rows))
    assert [keys for keys, _ in get_planned_shuffles(mart_tables[mart])] == [
        ["sheet_id"]
    ]
    assert (
        num_rows / count_shuffle_tasks(mart_tables[mart], "sheet_id")
        < MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_class_totals_per_sheet_have_bounded_task_size(spark, catalogs, num_rows):
    tables = generate_tables(spark, catalogs, num_rows)
    totals = marts.compute_class_totals(tables, ["location", "sheet_id", "date"])
    assert (
        num_rows / min(num_tasks for _, num_tasks in get_planned_shuffles(totals))
        < MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_skill_ranking_reuses_count_partitioning(spark, catalogs, num_rows):
    counts = reports.skill_counts(
        marts.build_skill_marts(generate_tables(spark, catalogs, num_rows))
    )
    keys, num_tasks = get_planned_shuffles(reports.build_full_charts(counts))[0]
    assert keys == ["sheet_id"]
    assert 2 * num_rows / num_tasks < MAX_ROWS_PER_TASK


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_move_transitions_have_bounded_task_size(spark, catalogs, num_rows):
    transitions_df = skills.transitions(generate_tables(spark, catalogs, num_rows))
    assert (
        num_rows / count_shuffle_tasks(transitions_df, "sheet_id") < MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_page_chart_sort_has_bounded_task_size(spark, catalogs, num_rows):
    mart_tables = marts.build_marts(generate_tables(spark, catalogs, num_rows))
    assert (
        num_rows / count_shuffle_tasks(read_page(mart_tables), "sheet_id", reports.VIEW)
        < MAX_ROWS_PER_TASK
    )
    assert (
        count_shuffle_tasks(
            read_page(mart_tables, sheet_id=1), "sheet_id", reports.VIEW
        )
        == 1
    )


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_dashboard_top_ten_ranking_has_bounded_task_size(spark, catalogs, num_rows):
    tables = generate_tables(spark, catalogs, num_rows)
    mart_tables = marts.build_marts(tables) | {
        LOAD_TIMES: reports.load_times(tables["class_attendance"])
    }
    assert (
        num_rows
        / count_shuffle_tasks(read_dashboard(mart_tables), "sheet_id", reports.VIEW)
        < MAX_ROWS_PER_TASK
    )
    assert (
        count_shuffle_tasks(
            read_dashboard(mart_tables, sheet_id=1), "sheet_id", reports.VIEW
        )
        == 1
    )


def test_marts_are_written_by_many_tasks_with_each_sheet_in_one_file(
    spark, catalogs, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    cores = spark.sparkContext.defaultParallelism
    rebuild_marts(warehouse, generate_tables(spark, catalogs, 1000 * (cores + 8)))
    for mart in MART_TABLES:
        mart_df = warehouse.snapshot()[mart]
        assert len(mart_df.inputFiles()) > cores + 4
        assert mart_df.select(
            "sheet_id", F.input_file_name()
        ).distinct().count() == 10 * (cores + 8)


@pytest.mark.parametrize("num_seats", [10_000, 100_000])
def test_shared_session_task_size_is_bounded_by_tile_size(spark, num_seats):
    seats = spark.range(num_seats).selectExpr(
        "id AS sheet_id",
        "id DIV 20 AS class_id",
        "int(id % 10) AS day",
        "false AS marked",
    )
    pairs = count_shared_sessions(seats, lambda pairs: pairs, seats_per_tile=1_000)
    assert num_seats / count_shuffle_tasks(pairs, *SESSION_KEY) <= 1_000


@pytest.mark.parametrize("num_rows", ROW_COUNTS)
def test_skills_due_for_review_have_bounded_task_size(spark, catalogs, num_rows):
    due_df = skills.find_skills_due_for_review(
        generate_tables(spark, catalogs, num_rows)
    )
    assert (
        2 * num_rows / count_shuffle_tasks(due_df, "sheet_id", "code")
        < MAX_ROWS_PER_TASK
    )
    assert 3 * num_rows / count_shuffle_tasks(due_df, "sheet_id") < MAX_ROWS_PER_TASK

import re

import pytest
from pyspark.sql import functions as F

from matledger.jobs.marts import (
    merge_attendance_batch,
    read_dashboard,
    read_metric,
    read_running_mart,
)
from matledger.jobs.weekly import run_weekly
from matledger.operators import marts, reports
from matledger.schemas import ATTENDANCE_MART, MOVE
from matledger.sources.tables import open_tables
from tests import small
from tests.comparing import rows_of


@pytest.fixture(scope="module")
def stored(spark, catalogs, tmp_path_factory):
    source = catalogs | {"attendance_log": small.log(spark)}
    root = str(tmp_path_factory.mktemp("reports"))
    return run_weekly(spark, source, root, load_time=small.LOAD_TIME).snapshot()


def test_attendance_mart_metrics(stored):
    pivoted = stored[ATTENDANCE_MART].groupBy("aggregation_value").pivot("metric_name")
    assert rows_of(pivoted.max("metric_value")) == [
        ("2022", 135, 2, 2),
        ("2022-11", 75, 1, None),
        ("2022-12", 60, 1, None),
        ("2023", 210, 3, 2),
        ("2023-01", 135, 2, None),
        ("2023-11", 75, 1, None),
        ("overall", 345, 5, 4),
    ]


def test_unknown_class_is_counted_with_null_minutes(stored):
    tables = dict(stored) | {"class_catalog": stored["class_catalog"].filter("id != 2")}
    december_df = marts.build_attendance_mart(tables).filter(
        "aggregation_value = '2022-12'"
    )
    values = rows_of(december_df, "metric_name", "metric_value")
    assert values == [(marts.MINUTES_METRIC, None), (marts.CLASSES_METRIC, 1)]
    failed_df = marts.run_not_null_tests(tables).filter("NOT passed")
    assert rows_of(failed_df, "column_name", "num_null") == [
        ("class", 2),
        ("class_duration", 2),
        ("class_type", 2),
    ]


def test_read_dashboard_filters_by_sheet_and_view(stored):
    (page,) = read_dashboard(stored, sheet_id=1, view="2023").collect()
    assert page.asDict() == {
        "sheet_id": 1,
        "dashboard_view": "2023",
        "time_spent_training": "2 months",
        "classes_attended": 3,
        "class_hours": 3.5,
        "top_positions": ["Mount"],
        "top_moves": ["Sweep"],
        "move_chart": ["Sweep", "Armbar", "Choke", "O’Lock"],
        "monthly_classes": ["2023-01=2", "2023-11=1"],
        "last_updated": "2024-01-07 12:00:00 UTC",
    }
    assert read_dashboard(stored, view="OVERALL").count() == 1
    assert read_dashboard(stored, sheet_id=2).isEmpty()


def test_metric_lookup_raises_on_missing_or_null_but_allows_zero(stored):
    assert read_metric(stored, 1, marts.MINUTES_METRIC, "overall") == 345
    for view in ("2021", "2023-01"):
        with pytest.raises(LookupError):
            read_metric(stored, 1, marts.CLASSES_METRIC, view)
    zero_df, null_df = (
        stored[ATTENDANCE_MART].withColumn("metric_value", F.lit(v)) for v in (0, None)
    )
    assert reports.metric_value(zero_df, marts.MINUTES_METRIC, "2023") == 0
    with pytest.raises(LookupError):
        reports.metric_value(null_df, marts.MINUTES_METRIC, "2023")


def test_top_skills_cutoff_is_exclusive_by_default_and_keeps_ties(stored):
    def get_top_skills(view, **kwargs):
        top_df = reports.top_skills(
            reports.skill_counts(stored, "move", view), 3, **kwargs
        )
        return [skill for _, skill in rows_of(top_df, "rank", "skill")]

    assert get_top_skills("Overall") == ["Sweep", "Armbar"]
    assert get_top_skills("Overall", inclusive=True) == ["Sweep", "Armbar", "Choke"]
    assert get_top_skills("2023") == ["Sweep", "Armbar", "Choke", "O’Lock"]


def test_headlines_are_pluralized_correctly(stored):
    headlines = {
        row.headline
        for row in reports.headlines(reports.skill_counts(stored)).collect()
    }
    assert "['Guard', 'Mount'] were the most practiced positions overall" in headlines
    assert "['Sweep'] was the most practiced move in 2023" in headlines


def test_rejects_unknown_skill_type(stored):
    with pytest.raises(ValueError, match="Unknown skill type"):
        reports.skill_counts(stored, "class")


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(stored, warehouse):
    attendance_df = stored["class_attendance"]
    classes_df = stored["class_catalog"]
    batches = [
        "class_id = 1 AND date < '2023-02-01'",
        "date >= '2023-02-01'",
        "class_id = 2",
    ]
    for batch in [*batches, batches[2], batches[0]]:
        merge_attendance_batch(
            warehouse, batch, attendance_df.filter(batch), classes_df
        )
    running_mart_df = read_running_mart(warehouse.snapshot())
    assert rows_of(running_mart_df.drop("change")) == rows_of(stored[ATTENDANCE_MART])
    months_df = running_mart_df.filter(F.col("metric_name") == marts.MONTHS_METRIC)
    changes = rows_of(months_df, "aggregation_value", "change")
    assert changes == [
        ("2022", "updated"),
        ("2023", "unchanged"),
        ("overall", "updated"),
    ]


def test_marts_scan_fact_table_once_with_column_pruning(spark, usual_dir, capsys):
    tables = open_tables(spark, usual_dir)
    marts.build_attendance_mart(tables).explain("formatted")
    marts.build_skill_mart(tables, MOVE).explain("formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out) == [
        "date:date,class_id:bigint",
        "id:bigint,duration:int",
        "date:date,move_id:bigint",
        "id:bigint,name:string",
    ]

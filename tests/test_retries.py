"""Check that job output is unchanged when every input-reading task fails once and is retried."""

from matledger.jobs import edits
from matledger.jobs.weekly import run_weekly
from matledger.operators.marts import union_marts
from matledger.plans.index import get_sql
from matledger.schemas import SKILLS
from matledger.sources.tables import open_tables
from tests.comparing import assert_matches_sql
from tests.faults import fail_first_attempt


def test_weekly_run_does_not_lose_or_duplicate_rows_on_retry(
    spark, awkward_dir, tmp_path
):
    source = {
        name: fail_first_attempt(df)
        for name, df in open_tables(spark, awkward_dir).items()
    }
    snapshot = run_weekly(spark, source, str(tmp_path)).snapshot()
    assert_matches_sql(
        union_marts(snapshot).toArrow(), get_sql("weekly_refresh"), awkward_dir
    )
    for skill in SKILLS:
        assert snapshot[skill.fact].select(
            "id"
        ).distinct().count() == snapshot.num_rows(skill.fact)


def test_history_version_numbers_are_deterministic_on_retry(
    spark, awkward_dir, warehouse
):
    tables = open_tables(spark, awkward_dir)
    log_df = fail_first_attempt(tables["attendance_log"])
    edits_df = fail_first_attempt(tables["log_edits"])
    edits.rebuild_history(warehouse, log_df, edits_df)
    history_df = warehouse.snapshot()[edits.LOG_HISTORY]
    assert_matches_sql(history_df.toArrow(), get_sql("log_row_history"), awkward_dir)

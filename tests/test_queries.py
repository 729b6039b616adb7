"""Run every query on typical, edge-case and empty data, comparing with reference SQL if present."""

import pytest
from pyspark.sql import DataFrameWriter

from matledger.plans.index import discover_queries, has_sql, get_sql
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["usual_dir", "awkward_dir", "empty_dir"])
def test_query(spark, request, written, data, name):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    arrow_table = result_df.toArrow()

    for df in [result_df, *written] if data == "usual_dir" else [result_df]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for forbidden_node in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_node not in plan
    if data == "usual_dir":
        assert arrow_table.num_rows > 0
    if has_sql(name):
        assert_matches_sql(arrow_table, get_sql(name), data_dir)

import re

import pytest
from pyspark.sql import functions as F

from matledger.jobs.edits import merge_edits, read_log, initialize_log
from matledger.plans.index import get_sql
from matledger.session import session_defaults
from matledger.sources.keyed import KeyedTable
from matledger.sources.tables import open_tables
from matledger.sources.warehouse import Transaction
from tests import small
from tests.building import make_dataframe
from tests.comparing import assert_matches_sql, rows_of
from tests.small import LOAD_TIME, make_log_row

# For this table, the large-write threshold is 2,000 rows.
TABLE = KeyedTable("t", ("id",), rows_per_group=100)


def get_shuffle_types(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (hash|range)partitioning", plan)


def edit(edit_id, row_no, op="update"):
    row = make_log_row(row_no, "2023-01-01", "Morning")
    return row | {"edit_id": edit_id, "op": op, "edited_at": LOAD_TIME}


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, warehouse
):
    tables = open_tables(spark, awkward_dir)
    log_df = tables["attendance_log"]
    edits_df = tables["log_edits"]
    initialize_log(warehouse, log_df)
    with pytest.raises(Exception, match="stopped"):
        merge_edits(
            warehouse,
            edits_df.withColumn("notes", F.raise_error("stopped").cast("string")),
        )
    assert read_log(warehouse.snapshot()).count() == log_df.count()

    for batch_filter in (
        "op = 'delete'",
        "edit_id >= 100",
        "edit_id < 150",
        "op != 'delete'",
    ):
        initialize_log(warehouse, log_df)
        merge_edits(warehouse, edits_df.filter(batch_filter))
    merged = read_log(warehouse.snapshot()).toArrow()
    assert_matches_sql(merged, get_sql("merge_log_edits"), awkward_dir)


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        pytest.param("id", [], id="in order"),
        pytest.param("id DIV 500 * 3 % 8 * 500 + id % 500", [], id="in ordered pieces"),
        pytest.param("id * 7 % 4000", ["range"], id="scattered"),
        pytest.param("id * 7 % 4000 * 100", ["range"], id="scattered and sparse"),
        pytest.param("greatest(id, 1)", ["range", "hash"], id="one repeat"),
        pytest.param("if(id < 2, NULL, id)", ["range", "hash"], id="nulls"),
        pytest.param("if(id % 5 = 0, 0, id)", ["range", "hash"], id="hot key"),
    ],
)
def test_large_upsert_shuffles_only_when_needed(
    spark, warehouse, monkeypatch, key, expected
):
    shuffle_types = []
    original_append = Transaction.append

    def spy_append(txn, table, df, options):
        shuffle_types.extend(get_shuffle_types(df))
        return original_append(txn, table, df, options)

    monkeypatch.setattr(Transaction, "append", spy_append)
    input_df = spark.range(4000, numPartitions=4).select(F.expr(key).alias("id"))
    with warehouse.publishing() as txn:
        TABLE.upsert(txn, input_df)
    assert rows_of(TABLE.read(warehouse.snapshot())) == rows_of(input_df.distinct())
    assert shuffle_types == expected


def test_lookup_scans_few_rows_after_large_upsert_of_sorted_runs(spark, warehouse):
    table = KeyedTable("t", ("id",), rows_per_group=1000)
    key = F.expr("id DIV 12500 * 3 % 16 * 12500 + id % 12500").alias("id")
    lookup_keys_df = spark.range(5, 200_000, 13_000)
    with warehouse.publishing() as txn:
        table.upsert(
            txn, spark.range(200_000, numPartitions=4).select(key), F.col("id") == 5
        )

    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(warehouse.snapshot(), matching=lookup_keys_df)
        assert rows_of(matched_df) == rows_of(lookup_keys_df)[1:]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_read_after_single_merge_does_not_shuffle(spark, warehouse):
    initialize_log(warehouse, small.log(spark))
    merge_edits(
        warehouse,
        make_dataframe(spark, "log_edits", [edit(1, 2), edit(2, 2), edit(3, 9)]),
    )
    merged_df = read_log(warehouse.snapshot())
    assert rows_of(merged_df.filter("last_edit_id > 0"), "row_no", "last_edit_id") == [
        (2, 2),
        (9, 3),
    ]
    assert get_shuffle_types(merged_df) == []


@pytest.mark.parametrize("edited", [None, 1])
def test_edit_replaces_all_rows_with_duplicate_or_null_key(spark, warehouse, edited):
    row_numbers = [None, None, 1, 1, 2, 2]
    initialize_log(
        warehouse,
        small.log(spark, [make_log_row(n, None, "") for n in [*row_numbers, 3]]),
    )
    edits = [edit(7, edited), edit(7, edited), edit(8, 3, "delete")]
    merge_edits(warehouse, make_dataframe(spark, "log_edits", edits))
    merged_df = read_log(warehouse.snapshot())
    unedited_rows = rows_of(
        merged_df.filter("last_edit_id IS NULL"), "row_no", "date", "class"
    )
    assert unedited_rows == [(n, None, "") for n in row_numbers if n != edited]
    assert rows_of(merged_df.filter("last_edit_id > 0"), "row_no", "last_edit_id") == [
        (edited, 7)
    ]

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from matledger.jobs.setup import create_tables, seed_catalogs, tear_down
from matledger.operators.constraints import ConstraintError
from matledger.schemas import BASE_TABLES, SCHEMAS
from matledger.session import map_concurrently, session_defaults
from matledger.sources.keyed import KeyedTable
from matledger.sources.namespace import register_tables
from matledger.sources.scratch import materialize, get_shared_folder
from matledger.sources.tables import open_tables, read_catalog
from tests.building import make_dataframe
from tests.comparing import rows_of
from tests.small import LOAD_TIME


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_publish_is_atomic(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
        assert len(warehouse.snapshot()) == 0
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.publishing() as draft:
        draft.replace_all({"a": spark.range(9), "b": failing_df})
    assert [table.count() for _, table in sorted(warehouse.snapshot().items())] == [
        1,
        2,
    ]


def test_earlier_versions_stay_readable(spark, warehouse):
    for num_rows in (1, 2):
        with warehouse.publishing() as draft:
            draft.replace("a", spark.range(num_rows))
    assert warehouse.snapshot(1)["a"].count() == 1
    assert open_tables(spark, warehouse.root)["a"].count() == 2


def test_resolves_latest_version_and_lists_superseded_folders(spark, warehouse):
    for version in range(1, 10):
        with warehouse.publishing() as draft:
            draft.properties["version"] = version
            if version in (1, 2, 8):
                draft.replace("kept" if version == 1 else "replaced", spark.range(1))
        assert warehouse.snapshot().version == version
    assert warehouse.superseded_folders(2) == warehouse.snapshot(2).folders("replaced")
    assert warehouse.superseded_folders(3) == warehouse.superseded_folders(99) == []


def test_job_scratch_tables_are_cleaned_up_on_failure(spark, warehouse):
    def write_scratch_table(num_rows: int) -> Path:
        return Path(
            urlparse(materialize(spark.range(num_rows), "test").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_table(1)
    with pytest.raises(OSError, match="stopped"), warehouse.publishing():
        job_paths = [
            write_scratch_table(1),
            *map_concurrently(spark, write_scratch_table, [2, 3]),
        ]
        assert all(path.exists() for path in job_paths)
        raise OSError("stopped")
    assert unscoped_path.exists() and not any(path.exists() for path in job_paths)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publishing() as slow_writer:
        slow_writer.replace("a", spark.range(1))
        with warehouse.publishing() as fast_writer:
            fast_writer.replace("a", spark.range(2))
    assert warehouse.snapshot()["a"].count() == 2


def test_append_resolves_columns_by_name_and_truncate_preserves_schema(
    spark, warehouse
):
    with warehouse.publishing() as draft:
        assert draft.append("t", spark.sql("SELECT 1L AS a, 2L AS b")) == 1
        assert draft.append("t", spark.sql("SELECT 4 AS b, 3 AS a")) == 1
        assert rows_of(draft["t"]) == [(1, 2), (3, 4)]
        with pytest.raises(ValueError, match="has the columns"):
            draft.append("t", spark.sql("SELECT 1 AS a, 2 AS c"))
        assert draft.truncate("t") == 2
    truncated_df = warehouse.snapshot()["t"]
    assert (truncated_df.dtypes, truncated_df.count()) == (
        [("a", "bigint"), ("b", "bigint")],
        0,
    )


def test_keyed_table_compaction_keeps_latest_row_per_key(spark, warehouse):
    table, expected = KeyedTable("t", ("key",), max_writes=2), {}
    for changes in (
        {1: 1, None: 2},
        {1: 3, 2: 4},
        {None: 0, 3: 5},
        {1: 0},
        {None: 6},
        {1: 7},
    ):
        with warehouse.publishing() as draft:
            changes_df = spark.createDataFrame(
                list(changes.items()), "key int, value int"
            )
            table.upsert(draft, changes_df, deleted=F.col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        snapshot = warehouse.snapshot()
        assert set(rows_of(table.read(snapshot))) == set(expected.items())
        assert len(snapshot.folders("t")) <= 2


def test_small_upserts_are_merged_with_large_keyed_table_on_read(spark, warehouse):
    table = KeyedTable("t", ("key",))
    schema = "key int, value int"
    writes = [
        dict.fromkeys([None, *range(20)], 1),
        {None: 2, 3: 0, 4: 2},
        {4: 3, 20: 3},
    ]
    with warehouse.publishing() as draft:
        for changes in writes:
            changes_df = spark.createDataFrame(list(changes.items()), schema)
            table.upsert(draft, changes_df, deleted=F.col("value") == 0)
    expected = [item for item in (writes[0] | writes[1] | writes[2]).items() if item[1]]
    assert rows_of(table.read(warehouse.snapshot())) == expected


def test_small_batch_avoids_full_scan_and_rewrite_of_large_keyed_table(
    spark, warehouse
):
    table = KeyedTable("t", ("key",), max_writes=3, rows_per_group=1000)
    base_df = spark.range(200_000).select(
        F.col("id").alias("key"), F.lit(0).alias("value")
    )
    batch_df = spark.range(5, 200_000, 13_000).toDF("key")
    with warehouse.publishing() as draft:
        table.upsert(draft, base_df.repartition(4))
        (base_folder,) = draft.folders("t")
        for value in range(1, 6):
            table.upsert(
                draft,
                batch_df.withColumn("value", F.lit(value)),
                deleted=F.col("key") == 5,
            )
        assert draft.folders("t")[0] == base_folder and len(draft.folders("t")) <= 3

    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(warehouse.snapshot(), matching=batch_df)
        assert rows_of(matched_df) == [
            (key, 5) for key in range(13_005, 200_000, 13_000)
        ]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 20_000
    )


def test_upserts_within_one_version_apply_in_order(spark, warehouse):
    table = KeyedTable("t", ("id",))
    with warehouse.publishing() as draft:
        table.upsert(draft, spark.range(3))
        table.upsert(draft, spark.range(2), deleted=True)
    assert rows_of(table.read(warehouse.snapshot())) == [(2,)]


def test_seeding_assigns_sequential_ids_and_is_idempotent(spark, warehouse, catalogs):
    positions = [
        {"id": 90, "name": "b"},
        {"id": -4, "name": "z"},
        {"id": 17, "name": "b"},
    ]
    seeds = catalogs | {
        "position_catalog": make_dataframe(spark, "position_catalog", positions)
    }
    create_tables(warehouse)
    with pytest.raises(ConstraintError, match="repeated name"):
        seed_catalogs(warehouse, seeds, LOAD_TIME, unique_names=True)
    for _ in range(2):
        create_tables(warehouse)
        seed_catalogs(warehouse, seeds, LOAD_TIME)
    snapshot = warehouse.snapshot()
    assert snapshot.version == 2
    assert rows_of(read_catalog(snapshot, "position"), "id", "name") == [
        (1, "z"),
        (2, "b"),
        (3, "b"),
    ]
    with pytest.raises(ValueError, match="Unknown catalog"):
        read_catalog(snapshot, "class_attendance")


def test_namespace_reflects_registered_snapshot_and_teardown_preserves_files(
    spark, warehouse, catalogs, tmp_path
):
    create_tables(warehouse, catalogs)
    register_tables(warehouse.snapshot(), "club")
    with warehouse.publishing() as draft:
        draft.append("move_catalog", catalogs["move_catalog"])
    register_tables(warehouse.snapshot(), "club")
    assert spark.table("club.move_catalog").count() == 8
    assert all(
        spark.table(f"club.{table}").schema == SCHEMAS[table] for table in BASE_TABLES
    )

    files_before = list_files(tmp_path)
    for _ in range(2):
        tear_down(warehouse, "club")
    assert not spark.catalog.databaseExists("club")
    assert len(warehouse.snapshot()) == 0
    assert files_before <= list_files(tmp_path)
    with pytest.raises(ValueError, match="only letters"):
        tear_down(warehouse, "club` CASCADE")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )

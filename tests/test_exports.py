from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matledger.jobs.exports import EXPORT_FAULTS, PUBLISHED_EXPORTS, ingest_exports
from matledger.jobs.setup import create_tables
from matledger.operators.log import blank_cells_to_null
from matledger.operators.worksheets import parse_worksheets, get_record_rows
from matledger.plans.exports.queries import rebuild_wide_log
from matledger.schemas import CELL_COLUMNS, FACT_TABLES
from matledger.sources.export_files import read_export_files, unpack_exports
from tests import small
from tests.building import make_dataframe
from tests.comparing import rows_of
from tests.small import HEADER, LOAD_TIME, make_export


def test_archived_exports_round_trip_through_files(spark, tmp_path):
    worksheet = "Log / 2023 *"
    export_dir = str(tmp_path / "with space")
    rows = [
        make_export(-1, ['"a\r\nb",🥋'], sheet_id=2**62, worksheet=worksheet),
        make_export(2, ["other"]),
    ]
    archive_df = make_dataframe(spark, "sheet_exports", rows)
    assert [unpack_exports(archive_df, export_dir, worksheet) for _ in range(2)] == [
        1,
        1,
    ]
    files_df = read_export_files(spark, export_dir, worksheet).drop("file", "length")
    assert rows_of(files_df) == rows_of(
        archive_df.where("export_id = -1"), *files_df.columns
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_split_across_partitions_and_preserves_order(spark):
    lines = [f'2023-01-01,Morning,"{record_no}\n"' for record_no in range(1, 20_001)]
    records_df = get_record_rows(
        parse_worksheets(
            make_dataframe(spark, "sheet_exports", [make_export(1, lines)])
        )
    )
    rows = rows_of(records_df.select("record_no", "notes", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [
        (record_no, f"{record_no}\n") for record_no in range(1, 20_001)
    ]
    assert len({partition_id for *_, partition_id in rows}) > 1


@pytest.mark.usefixtures("many_partitions")
def test_only_large_files_in_directory_are_split_across_partitions(spark, tmp_path):
    exports = [
        make_export(size, ["2023-01-01,Morning"] * size) for size in (20_000, 40_000)
    ]
    unpack_exports(make_dataframe(spark, "sheet_exports", exports), str(tmp_path))
    records_df = get_record_rows(
        parse_worksheets(read_export_files(spark, str(tmp_path)))
    )
    partition_ids_df = records_df.select(
        "export_id", "record_no", F.spark_partition_id().alias("task")
    )
    small_file, large_file = (
        partition_ids_df.toPandas().groupby("export_id").nunique().itertuples()
    )
    assert (small_file.record_no, large_file.record_no) == (20_000, 40_000)
    assert small_file.task == 1 < large_file.task


def test_only_newer_valid_export_replaces_sheet(spark, warehouse, catalogs):
    def ingest(*exports):
        ingest_exports(
            warehouse, make_dataframe(spark, "sheet_exports", list(exports)), LOAD_TIME
        )
        snapshot = warehouse.snapshot()
        published_id = snapshot[PUBLISHED_EXPORTS].first().export_id
        return published_id, [snapshot.num_rows(table) for table in FACT_TABLES]

    create_tables(warehouse, catalogs)
    valid_export = make_export(1, ["2023-01-01,Morning,,Guard,,,Sweep,Sweep"], day=5)
    unknown_class_export = make_export(2, ["2023-01-01,Noon"], day=6)
    invalid_header_export = make_export(
        3, [], day=7, header=HEADER.replace("Notes", "CLASS")
    )
    assert ingest(valid_export, unknown_class_export, invalid_header_export) == (
        1,
        [1, 1, 2],
    )
    assert rows_of(
        warehouse.snapshot()[EXPORT_FAULTS], "export_id", "reason", "value"
    ) == [
        (2, "unknown_class", "Noon"),
        (3, "missing_header", "notes"),
        (3, "repeated_header", "class"),
    ]

    folders_before = warehouse.snapshot().folders("class_attendance")
    assert ingest(valid_export, make_export(4, [], day=4)) == (1, [1, 1, 2])
    assert warehouse.snapshot().folders("class_attendance") == folders_before
    assert ingest(make_export(5, [], day=5)) == (5, [0, 0, 0])


def test_ingest_reports_empty_and_misnamed_files_and_loads_valid_files(
    spark, warehouse, catalogs, tmp_path
):
    inbox_dir = small.make_inbox_with_invalid_files(spark, tmp_path / "inbox")
    create_tables(warehouse, catalogs)
    ingest_exports(warehouse, read_export_files(spark, inbox_dir), LOAD_TIME)
    snapshot = warehouse.snapshot()
    assert snapshot.num_rows("class_attendance") == 1
    assert (
        rows_of(snapshot[EXPORT_FAULTS], "export_id", "reason", "value")
        == small.EXPECTED_INBOX_FAULTS
    )


def test_rebuilt_sheets_round_trip_through_csv(spark, awkward_dir, tmp_path):
    sheets_df = rebuild_wide_log(spark, awkward_dir, str(tmp_path / "csv"))
    csv_texts = [
        file.read_bytes().decode() for file in Path(tmp_path / "csv").glob("*.csv")
    ]
    exports = [
        make_export(export_id, [], header=text)
        for export_id, text in enumerate(csv_texts)
    ]
    records_df = get_record_rows(
        parse_worksheets(make_dataframe(spark, "sheet_exports", exports))
    )
    assert rows_of(records_df, *CELL_COLUMNS) == rows_of(
        blank_cells_to_null(sheets_df), *CELL_COLUMNS
    )

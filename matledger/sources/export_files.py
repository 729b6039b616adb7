"""Read and write worksheet exports as CSV files in a folder.

CSV has no metadata section, so export metadata is encoded in the file path::

    <folder>/worksheet-<name>/<sheet id>_<export id>_<export time in microseconds>.csv

A file whose name does not match this pattern gets null ids and is reported instead of loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.sources.files import Folder

LOG_WORKSHEET = "Attendance"
# Spark's default file open cost of 4 MB would limit each task to a few dozen sheets.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}

_FILE_NAME_PATTERN = r"\A(-?\d+)_(-?\d+)_(-?\d+)\.csv\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def get_worksheet_folder(folder: str, worksheet: str = LOG_WORKSHEET) -> str:
    """Return the path of the folder that holds a worksheet's exports."""
    return f"{folder}/worksheet-{quote(worksheet, safe='')}"


def read_export_files(
    spark: SparkSession, folder: str, worksheet: str = LOG_WORKSHEET
) -> DataFrame:
    """Read one row per ``file``, with ``export_id``, ``sheet_id``, ``exported_at`` and ``content``.

    Filters on ``length`` (in bytes) are pushed down to the file listing, without opening files.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    non_empty_df = _files_to_exports(
        reader.load(get_worksheet_folder(folder, worksheet)), "length"
    )
    return non_empty_df.union(
        find_empty_export_files(spark, folder, worksheet).withColumn("length", F.lit(0))
    )


def find_empty_export_files(
    spark: SparkSession, folder: str, worksheet: str = LOG_WORKSHEET
) -> DataFrame:
    """Return the zero-byte export files, which Spark's readers silently skip."""
    uri = _to_arrow_uri(Folder(spark, get_worksheet_folder(folder, worksheet)))

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        files = file_system.get_file_info(FileSelector(path))
        names = [
            file.base_name
            for file in files
            if file.size == 0 and file.extension == "csv"
        ]
        yield pa.record_batch({"path": pa.array(names, pa.string())})

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_empty_files, "path string"
    )
    return _files_to_exports(files_df.withColumn("content", F.lit("")))


def stream_export_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    worksheet: str = LOG_WORKSHEET,
) -> DataFrame:
    """Stream the rows of :func:`read_export_files`, excluding empty files and ``length``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch)
    return _files_to_exports(reader.load(get_worksheet_folder(folder, worksheet)))


def unpack_exports(
    exports_df: DataFrame, folder: str, worksheet: str = LOG_WORKSHEET
) -> int:
    """Write each archived export of a worksheet to its own file and return the file count.

    Spark's writers cannot set file names, so tasks write through Arrow's file system API. Each
    file is written to a temporary path and then renamed, and task retries are idempotent.
    """
    target = Folder(exports_df.sparkSession, get_worksheet_folder(folder, worksheet))
    target.create()
    uri = _to_arrow_uri(target)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{path}/{name}")
            yield batch.select(["name"])

    file_name = F.format_string(
        "%d_%d_%d.csv", "sheet_id", "export_id", F.unix_micros("exported_at")
    )
    files_df = exports_df.filter(F.col("worksheet") == worksheet).select(
        file_name.alias("name"), "content"
    )
    return files_df.mapInArrow(write_files, "name string").count()


def write_sheets(df: DataFrame, folder: str) -> None:
    """Write wide-format rows to a new folder as CSV with a header, preserving text verbatim."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _to_arrow_uri(folder: Folder) -> str:
    return quote(folder.uri, safe="/:@").replace("s3a://", "s3://", 1)


def _files_to_exports(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    parts = [
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2, 3)
    ]
    has_valid_name = F.forall(F.array(*parts), F.isnotnull)
    sheet_id, export_id, exported_at = (F.when(has_valid_name, part) for part in parts)
    return files_df.select(
        export_id.alias("export_id"),
        sheet_id.alias("sheet_id"),
        F.timestamp_micros(exported_at).alias("exported_at"),
        F.when(has_valid_name, F.col("content").cast("string"))
        .otherwise("")
        .alias("content"),
        file_name.alias("file"),
        *extra_columns,
    )

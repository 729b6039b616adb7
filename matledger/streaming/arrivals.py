"""Streaming file sources for landing zones and for replaying stored tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matledger.schemas import SCHEMAS
from matledger.sources.export_files import stream_export_files, unpack_exports
from matledger.sources.files import Folder
from matledger.sources.scratch import create_scratch_folder
from matledger.sources.tables import read_table, ensure_min_partitions

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Inbox:
    """A folder that receives Parquet files in ``<table>/`` and CSV exports by worksheet."""

    spark: SparkSession
    folder: str
    files_per_batch: int

    def table(self, table: str) -> DataFrame:
        return read_table_stream(
            self.spark, f"{self.folder}/{table}", table, self.files_per_batch
        )

    def exports(self) -> DataFrame:
        return stream_export_files(self.spark, self.folder, self.files_per_batch)

    def listing_settings(self) -> dict[str, str]:
        """Return Spark settings that skip the parallel file listing job for a mounted folder.

        Listing on the driver is cheaper there. Remote stores have high latency and keep the job.
        """
        if not Folder(self.spark, self.folder).uri.startswith("file:"):
            return {}
        threshold = str(MAX_FILES_PER_BATCH)
        return {"spark.sql.sources.parallelPartitionDiscovery.threshold": threshold}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files under ``folder`` recursively, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    folder = f"{data_dir}/{table}.parquet"
    if _count_parquet_files(spark, folder) < num_batches:
        df = read_table(spark, data_dir, table)
        folder = f"{create_scratch_folder(spark, table)}/files"
        rows_per_file = _compute_chunk_size(df.count(), num_batches)
        # A batch may be a single file, so write one row group per core to allow parallel reads.
        rows_per_group = _compute_chunk_size(
            rows_per_file, spark.sparkContext.defaultParallelism
        )
        writer = df.write.option("parquet.block.row.count.limit", rows_per_group)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return read_table_stream(
        spark,
        folder,
        table,
        _compute_files_per_batch(_count_parquet_files(spark, folder), num_batches),
    )


def replay_exports(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> Inbox:
    """Unpack the archived log exports as CSV files into a temporary landing zone."""
    folder = create_scratch_folder(spark, "exports")
    num_files = unpack_exports(
        ensure_min_partitions(read_table(spark, data_dir, "sheet_exports")), folder
    )
    return Inbox(spark, folder, _compute_files_per_batch(num_files, num_batches))


def _compute_files_per_batch(num_files: int, num_batches: int) -> int:
    return min(_compute_chunk_size(num_files, num_batches), MAX_FILES_PER_BATCH)


def _compute_chunk_size(total: int, num_chunks: int) -> int:
    """Return ``total`` divided by ``num_chunks``, rounded up, with a minimum of 1."""
    return max(math.ceil(total / num_chunks), 1)


def _count_parquet_files(spark: SparkSession, folder: str) -> int:
    return Folder(spark, folder).count("*.parquet")

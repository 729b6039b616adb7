"""Read input tables by name."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from matledger.schemas import SCHEMAS, Tables, get_catalog_table_name
from matledger.sources.files import Folder
from matledger.sources.scratch import create_scratch_folder
from matledger.sources.warehouse import MANIFESTS_DIR, Warehouse


class TableFolder(Mapping[str, DataFrame]):
    """Tables stored as ``<folder>/<name>.parquet``, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        # Opening a table lists its files, so reuse the DataFrame to avoid repeated listings.
        if table not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[table])
            self._opened[table] = reader.parquet(f"{self._folder.uri}/{table}.parquet")
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in SCHEMAS and self._folder.has(f"{table}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the tables of a plain folder, or the latest snapshot of a warehouse."""
    folder = Folder(spark, data_dir)
    if folder.has(MANIFESTS_DIR):
        return Warehouse(spark, data_dir).snapshot()
    return TableFolder(spark, folder)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a folder or warehouse."""
    return open_tables(spark, data_dir)[table]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files across all cores before expensive per-row work.

    A table with at least one file per core is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def read_catalog(tables: Tables, kind: str) -> DataFrame:
    """Return the ``class``, ``position`` or ``move`` catalog; raise ``ValueError`` otherwise."""
    return tables[get_catalog_table_name(kind)]


def create_scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create an empty warehouse, deleted when its scratch scope or the application exits."""
    return Warehouse(spark, create_scratch_folder(spark, label))

"""Storage queries. A query that writes a table returns it as read back from storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.jobs import setup, upkeep
from matledger.operators.facts import count_rows_per_sheet
from matledger.operators.log import union_catalogs
from matledger.operators.stacking import union_by_name
from matledger.plans import DEFAULT_LOAD_TIME
from matledger.schemas import CATALOG_TABLES, FACT_TABLES, VISIT_KEY, Tables
from matledger.sources.namespace import folder_namespace, open_namespace
from matledger.sources.scratch import materialize
from matledger.sources.tables import (
    open_tables,
    read_catalog,
    read_table,
    create_scratch_warehouse,
)
from matledger.sources.warehouse import Warehouse


def migrate_and_seed(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Create a new namespace with the six base tables and seed its three catalogs.

    The input catalogs are the seed data, ordered by id. Each is renumbered from 1 and stamped with
    the load time; the fact tables stay empty. Returns one row per ``catalog`` and new ``id``.
    """
    tables = _register_and_open_tables(
        _create_seeded_warehouse(spark, data_dir, load_time)
    )
    catalog_dfs = [
        read_catalog(tables, kind).withColumn("catalog", F.lit(kind))
        for kind in CATALOG_TABLES
    ]
    return union_by_name(catalog_dfs, fill_missing=True).select(
        "catalog",
        "id",
        "name",
        "type",
        "duration",
        "location",
        "created_at",
        "updated_at",
    )


def seed_dimensions(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Seed the three catalogs and return the id assigned to each name."""
    return union_catalogs(
        _create_seeded_warehouse(spark, data_dir, load_time).snapshot()
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the six base tables in a namespace; return their columns and row counts."""
    warehouse = create_scratch_warehouse(spark, "created")
    setup.create_tables(warehouse, open_tables(spark, data_dir))
    return _summarize_tables(_register_and_open_tables(warehouse))


def table_append(
    spark: SparkSession, data_dir: str, table: str = "moves_practiced"
) -> DataFrame:
    """Append a table's rows, by column name, to an empty warehouse table."""
    warehouse = create_scratch_warehouse(spark, "appended")
    setup.create_tables(warehouse, names=[table])
    with warehouse.publishing() as txn:
        txn.append(table, read_table(spark, data_dir, table))
    return warehouse.snapshot()[table]


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the fact tables in a copy of the base tables; return columns and row counts."""
    warehouse = create_scratch_warehouse(spark, "truncated")
    setup.create_tables(warehouse, open_tables(spark, data_dir))
    with warehouse.publishing() as txn:
        for table in reversed(FACT_TABLES):
            txn.truncate(table)
    return _summarize_tables(warehouse.snapshot())


def source_table_scan(
    spark: SparkSession, data_dir: str, table: str = "class_attendance"
) -> DataFrame:
    """Read a table by name with its declared schema."""
    return read_table(spark, data_dir, table)


def dimension_id_scan(
    spark: SparkSession, data_dir: str, kind: str = "class"
) -> DataFrame:
    """Return the ids and names of the class, position or move catalog."""
    return read_catalog(open_tables(spark, data_dir), kind).select("id", "name")


def sample_sheets_for_dev(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Copy all facts for a 10% sample of athletes, stratified by start year; return their sheets.

    Sampling by athlete preserves referential integrity in the copy. ``weight`` is the number of
    sheets that a sampled sheet represents, and the counts are its row counts in the copy. The
    sample is deterministic for a given ``seed``.
    """
    warehouse = create_scratch_warehouse(spark, "sample")
    upkeep.copy_sample(warehouse, open_tables(spark, data_dir), one_in=10, seed=seed)
    snapshot = warehouse.snapshot()
    return snapshot[upkeep.SAMPLED_SHEETS].join(
        count_rows_per_sheet(snapshot), "sheet_id"
    )


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, load_time: datetime
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, "seeded")
    setup.create_tables(warehouse)
    setup.seed_catalogs(warehouse, open_tables(spark, data_dir), load_time)
    return warehouse


def _register_and_open_tables(warehouse: Warehouse) -> Tables:
    with folder_namespace(warehouse.spark, warehouse.root) as namespace:
        return open_namespace(warehouse.spark, namespace)


def _summarize_tables(tables: Tables) -> DataFrame:
    return union_by_name(
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(df.columns).alias("column_names"),
            F.count("*").alias("num_rows"),
        )
        for table, df in tables.items()
    )

"""Helpers for building test tables from partial rows. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matledger.schemas import SCHEMAS


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)

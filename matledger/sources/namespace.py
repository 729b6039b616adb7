"""Register warehouse tables in a Spark catalog namespace and read tables from one."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from matledger.schemas import BASE_TABLES, SCHEMAS, Tables
from matledger.sources.files import Folder
from matledger.sources.scratch import create_scratch_folder
from matledger.sources.tables import open_tables
from matledger.sources.warehouse import LAYER_COLUMN, RETRACTED_SUFFIX, Snapshot


def open_namespace(
    spark: SparkSession, namespace: str, table_names: Sequence[str] = BASE_TABLES
) -> Tables:
    """Return the registered tables by name. Raise ``LookupError`` if any is missing."""
    qualified_names = {
        table: _quote_identifier(namespace, table) for table in table_names
    }
    missing = [
        table
        for table, name in qualified_names.items()
        if not spark.catalog.tableExists(name)
    ]
    if missing:
        raise LookupError(
            f"The namespace {namespace} has no table {', '.join(missing)}"
        )
    return {table: spark.table(name) for table, name in qualified_names.items()}


def register_tables(snapshot: Snapshot, namespace: str) -> None:
    """Create the namespace and register each table of the snapshot in it.

    Each becomes an external table with an explicit schema, or a view if it has retracted rows.
    """
    spark = snapshot.spark
    _create_namespace(spark, namespace, f"{snapshot.root}/_namespace")
    for table in snapshot:
        name = _quote_identifier(namespace, table)
        layers = snapshot.layers(table)
        table_type = "VIEW" if len(layers) > 1 else "TABLE"
        if (existing_type := _get_table_type(spark, name)) not in (None, table_type):
            spark.sql(f"DROP {existing_type} {name}")
        if table_type == "VIEW":
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {_build_snapshot_sql(snapshot, table)}"
            )
        else:
            _create_or_relocate_table(
                spark,
                name,
                snapshot.schema(table),
                _build_location_pattern(snapshot, table, layers[0]),
            )


@contextmanager
def folder_namespace(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Register a folder's or warehouse's tables in a temporary namespace and yield its name."""
    namespace = f"matledger_{uuid.uuid4().hex}"
    tables = open_tables(spark, data_dir)
    try:
        if isinstance(tables, Snapshot):
            register_tables(tables, namespace)
        else:
            _create_namespace(
                spark, namespace, create_scratch_folder(spark, "namespace")
            )
            for table in tables:
                location = f"{Folder(spark, data_dir).uri}/{table}.parquet"
                _create_or_relocate_table(
                    spark, _quote_identifier(namespace, table), SCHEMAS[table], location
                )
        yield namespace
    finally:
        drop_namespace(spark, namespace, tables)


def drop_namespace(spark: SparkSession, namespace: str, tables: Iterable[str]) -> None:
    """Drop the tables in the given order, then the namespace. No data files are deleted."""
    name = _quote_identifier(namespace)
    if not spark.catalog.databaseExists(name):
        return
    for table in tables:
        if table_type := _get_table_type(spark, _quote_identifier(namespace, table)):
            spark.sql(f"DROP {table_type} {_quote_identifier(namespace, table)}")
    remaining_tables_df = spark.sql(f"SHOW TABLES IN {name}").filter("NOT isTemporary")
    if not remaining_tables_df.isEmpty():
        raise ValueError(f"The namespace {namespace} holds tables of another owner")
    # DROP SCHEMA deletes the schema's location, so point it at an empty scratch folder first.
    spark.sql(
        f"ALTER SCHEMA {name} SET LOCATION {_quote_literal(create_scratch_folder(spark, 'namespace'))}"
    )
    spark.sql(f"DROP SCHEMA {name}")


def _create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE``, ``VIEW`` or None. Raise for a managed table: dropping it deletes data."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(f"{name} is a table of another owner")
    return "VIEW" if table_type == "VIEW" else "TABLE"


def _create_or_relocate_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
    else:
        columns_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {_quote_literal(location)}"
        )


def _build_snapshot_sql(snapshot: Snapshot, table: str) -> str:
    """Build the SQL query equivalent to ``snapshot[table]``."""

    def build_source_sql(name: str, folders: Sequence[str]) -> str:
        if not folders:
            column_types = {
                field.name: field.dataType.simpleString()
                for field in snapshot.schema(name)
            }
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in column_types.items()
            )
            return f"(SELECT {', '.join(null_columns)} LIMIT 0)"
        return f"parquet.`{_build_location_pattern(snapshot, name, folders).replace('`', '``')}`"

    layers = enumerate(snapshot.layers(table))
    union_sql = " UNION ALL ".join(
        f"SELECT *, {i} AS {LAYER_COLUMN} FROM {build_source_sql(table, layer)}"
        for i, layer in layers
    )
    retractions_table = table + RETRACTED_SUFFIX
    join_conditions = (
        f"r.{c} {'<' if c == LAYER_COLUMN else '='} k.{c}"
        for c in snapshot.schema(retractions_table).names
    )
    return (
        f"SELECT * EXCEPT ({LAYER_COLUMN}) FROM ({union_sql}) r"
        f" ANTI JOIN {build_source_sql(retractions_table, snapshot.folders(retractions_table))} k ON {' AND '.join(join_conditions)}"
    )


def _build_location_pattern(
    snapshot: Snapshot, table: str, folders: Sequence[str]
) -> str:
    """Return a single path or glob pattern that matches exactly the given table folders."""
    if not folders:
        empty_folder = Folder(snapshot.spark, f"{snapshot.root}/{table}/empty")
        empty_folder.create()
        return empty_folder.uri
    if len(folders) == 1:
        return folders[0]
    folder_names = ",".join(folder.rpartition("/")[2] for folder in folders)
    return f"{snapshot.root}/{table}/{{{folder_names}}}"


def _quote_identifier(*parts: str) -> str:
    for part in parts:
        if not re.fullmatch(r"\w+", part, re.ASCII):
            raise ValueError(f"{part!r} may hold only letters, digits and underscores")
    return ".".join(f"`{part}`" for part in parts)


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"

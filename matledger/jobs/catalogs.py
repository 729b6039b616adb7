"""Append classes, positions and moves to existing catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matledger.operators.facts import add_audit_columns
from matledger.operators.models import deduplicate_catalog
from matledger.operators.ordering import add_row_numbers
from matledger.operators.stacking import union_by_name
from matledger.schemas import (
    CATALOG_TABLES,
    FACT_TABLES,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    Tables,
    get_catalog_table_name,
)
from matledger.session import map_concurrently
from matledger.sources.warehouse import Warehouse

CatalogAdditions = Mapping[str, Sequence[Mapping[str, Any]]]
"""New entries keyed by catalog kind, e.g. ``{"move": [{"name": "Knee Tap", "type": "Throw"}]}``."""


def extend_catalogs(
    warehouse: Warehouse, additions: CatalogAdditions, load_time: datetime
) -> dict[str, int]:
    """Append entries with new names and return the number added per catalog kind.

    Ids are assigned in input order, starting after the maximum id in the catalog or its fact
    tables, so an orphaned foreign key never resolves to a new entry. Existing entries are unchanged
    and reruns are idempotent. An unknown kind or a missing value rejects the whole batch.
    """
    candidate_dfs = {
        kind: _entries_to_df(warehouse.spark, get_catalog_table_name(kind), entries)
        for kind, entries in additions.items()
    }
    with warehouse.publishing() as txn:

        def append_new_entries(kind: str) -> int:
            table = get_catalog_table_name(kind)
            existing_df = txn[table].join(candidate_dfs[kind], "name", "semi")
            new_df = deduplicate_catalog(
                candidate_dfs[kind].join(existing_df, "name", "anti")
            )
            numbered_df = add_row_numbers(
                new_df, ["id"], start=_get_max_id(txn, table) + 1
            )
            return txn.append(table, add_audit_columns(numbered_df, load_time))

        return dict(
            zip(
                candidate_dfs,
                map_concurrently(warehouse.spark, append_new_entries, candidate_dfs),
            )
        )


def summarize_catalog_usage(before: Tables, after: Tables) -> DataFrame:
    """Return every entry with its ``catalog``, an ``added`` flag and its ``num_fact_rows``."""

    def summarize_catalog(kind: str, fact_table: str) -> DataFrame:
        usage_df = after[fact_table].groupBy(F.col(f"{kind}_id").alias("id")).count()
        previous_ids_df = before[CATALOG_TABLES[kind]].select(
            "id", F.lit(False).alias("added")
        )
        catalog_df = after[CATALOG_TABLES[kind]].withColumn("catalog", F.lit(kind))
        return catalog_df.join(previous_ids_df, "id", "left").join(
            usage_df, "id", "left"
        )

    return union_by_name(
        map(summarize_catalog, CATALOG_TABLES, FACT_TABLES), fill_missing=True
    ).select(
        *("catalog", "id", "name", "type", "duration", "location"),
        F.col("added").isNull().alias("added"),
        F.zeroifnull("count").alias("num_fact_rows"),
    )


def _entries_to_df(
    spark: SparkSession, table: str, entries: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Convert entries to a DataFrame, using each entry's list index as its ``id``."""
    columns = {"id": pa.array(range(len(entries)), pa.int64())}
    for column in REQUIRED_COLUMNS[table][1:]:
        columns[column] = [entry.get(column) for entry in entries]
        if None in columns[column] or "" in columns[column]:
            raise ValueError(f"Every addition to {table} needs a {column}")
    schema = StructType([SCHEMAS[table][column] for column in columns])
    return spark.createDataFrame(pa.table(columns), schema)


def _get_max_id(tables: Tables, catalog_table: str) -> int:
    (foreign_key,) = (fk for fk in FOREIGN_KEYS if fk.parent == catalog_table)
    child_id_dfs = [
        tables[child].select(*foreign_key.columns).toDF("id")
        for child in foreign_key.children
    ]
    return (
        union_by_name([tables[catalog_table].select("id"), *child_id_dfs])
        .agg(F.max("id"))
        .first()[0]
        or 0
    )

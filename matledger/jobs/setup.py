"""Jobs that create, seed and drop the base tables. Every step is idempotent."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from matledger.operators.constraints import refuse_violations
from matledger.operators.facts import add_audit_columns
from matledger.operators.ordering import add_row_numbers
from matledger.operators.validation import find_duplicate_catalog_names
from matledger.schemas import BASE_TABLES, CATALOG_TABLES, SCHEMAS, Tables
from matledger.session import map_concurrently
from matledger.sources.namespace import drop_namespace
from matledger.sources.warehouse import Transaction, Warehouse


def create_tables(
    warehouse: Warehouse,
    source: Tables | None = None,
    names: Iterable[str] = BASE_TABLES,
) -> None:
    """Create missing base tables with their schemas, populated from ``source`` where available."""
    with warehouse.publishing() as txn:
        add_missing_tables(txn, {} if source is None else source, names)


def add_missing_tables(
    txn: Transaction, source: Tables, names: Iterable[str] = BASE_TABLES
) -> None:
    """Create missing tables like :func:`create_tables`, but within an open transaction."""
    missing = [table for table in names if table not in txn]
    for table in missing:
        txn.create(table, SCHEMAS[table])
    txn.append_all({table: source[table] for table in missing if table in source})


def seed_catalogs(
    warehouse: Warehouse,
    seeds: Tables,
    load_time: datetime,
    order_by: str = "id",
    unique_names: bool = False,
) -> None:
    """Populate each empty catalog from its seed data, assigning ids from 1 in ``order_by`` order.

    Duplicate names cause loads to double-count; set ``unique_names`` to reject them.
    """
    with warehouse.publishing() as txn:

        def seed_table(table: str) -> None:
            catalog_df = add_audit_columns(
                add_row_numbers(seeds[table], [order_by]), load_time
            )
            txn.append(table, catalog_df.select(SCHEMAS[table].names))

        empty_tables = [
            table for table in CATALOG_TABLES.values() if txn.num_rows(table) == 0
        ]
        map_concurrently(warehouse.spark, seed_table, empty_tables)
        if unique_names:
            refuse_violations({"repeated name": find_duplicate_catalog_names(txn)})


def tear_down(warehouse: Warehouse, namespace: str) -> None:
    """Drop derived, child and parent tables in that order, then the namespace. Files are kept."""
    with warehouse.publishing() as txn:
        derived_tables = [table for table in txn if table not in BASE_TABLES]
        drop_order = [*derived_tables, *reversed(BASE_TABLES)]
        drop_namespace(warehouse.spark, namespace, drop_order)
        for table in drop_order:
            txn.drop(table)
        txn.properties.clear()

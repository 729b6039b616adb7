"""Weekly pipeline: set up the tables, load the submitted sheets and rebuild the marts."""

from __future__ import annotations

import logging
import time
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from matledger.jobs.loads import refresh_sheets
from matledger.jobs.marts import rebuild_marts
from matledger.jobs.setup import create_tables
from matledger.schemas import Tables
from matledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TIERS = ("dev", "prod")
STAGES = ("setup", "load", "marts")
OPERATIONS = ("all", *STAGES)


def open_tier_warehouse(spark: SparkSession, root: str, tier: str = "dev") -> Warehouse:
    """Return the warehouse for the ``dev`` or ``prod`` tier under ``root``."""
    if tier not in TIERS:
        raise ValueError(f"Unknown tier {tier!r}; choose from {', '.join(TIERS)}")
    return Warehouse(spark, f"{root}/{tier}")


def run_weekly(
    spark: SparkSession,
    source: Tables,
    root: str,
    operation: str = "all",
    tier: str = "dev",
    load_time: datetime | None = None,
) -> Warehouse:
    """Run all stages in order, or a single stage, and return the tier's warehouse.

    ``source`` provides the ``attendance_log`` and the initial base tables for a new warehouse.
    Each stage commits its tables atomically, and a failure aborts the remaining stages. Rerunning
    after a failure produces the same tables as an uninterrupted run.
    """
    if operation not in OPERATIONS:
        raise ValueError(
            f"Unknown operation {operation!r}; choose from {', '.join(OPERATIONS)}"
        )
    warehouse = open_tier_warehouse(spark, root, tier)
    effective_load_time = load_time or datetime.now(UTC)
    stages = {
        "setup": lambda: create_tables(warehouse, source),
        "load": lambda: refresh_sheets(
            warehouse, source["attendance_log"], effective_load_time
        ),
        "marts": lambda: rebuild_marts(warehouse),
    }
    for stage in STAGES if operation == "all" else [operation]:
        start_time = time.monotonic()
        stages[stage]()
        logger.info("Stage %s took %.1f s", stage, time.monotonic() - start_time)
    return warehouse

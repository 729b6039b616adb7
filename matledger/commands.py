"""Subcommand handlers. Their docstrings are used as the CLI help text."""

from __future__ import annotations

import inspect
import json
import os
from argparse import Namespace

from pyspark.sql import SparkSession

from matledger.jobs import (
    backfill,
    catalogs,
    edits,
    exports,
    loads,
    marts,
    setup,
    upkeep,
)
from matledger.jobs.weekly import run_weekly, open_tier_warehouse
from matledger.operators.constraints import check_constraints
from matledger.plans.index import discover_queries
from matledger.schemas import CATALOG_TABLES, Tables, get_skill_kind
from matledger.session import build_session
from matledger.sources.database import Database
from matledger.sources.export_files import read_export_files
from matledger.sources.namespace import register_tables
from matledger.sources.tables import open_tables
from matledger.sources.warehouse import Warehouse
from matledger.streaming.arrivals import Inbox
from matledger.streaming.index import STREAM_JOBS

_JDBC_ENV_VARS = {
    "user": "MATLEDGER_DB_USER",
    "password": "MATLEDGER_DB_PASSWORD",
    "driver": "MATLEDGER_DB_DRIVER",
}


def seed(args: Namespace) -> None:
    """Initialize an empty warehouse: create the six base tables and seed the three catalogs."""
    warehouse = _open_warehouse(args)
    setup.create_tables(warehouse)
    setup.seed_catalogs(
        warehouse,
        _open_source_tables(args),
        args.load_time,
        unique_names=args.unique_names,
    )


def extend(args: Namespace) -> None:
    """Add classes, positions or moves to the catalogs so that sheets referencing them can load.

    The additions are JSON such as {"move": [{"name": "Knee Tap", "type": "Throw"}]}. Names that
    already exist are skipped.
    """
    additions = json.loads(args.additions.read_text(encoding="utf-8"))
    added_counts = catalogs.extend_catalogs(
        _open_warehouse(args), additions, args.load_time
    )
    for kind, count in added_counts.items():
        print(f"Added {count} to the {kind} catalog")


def weekly(args: Namespace) -> None:
    """Create missing tables, load the submitted sheets, and rebuild the marts.

    A sheet that fails validation keeps its existing facts. Errors are written to load_faults.
    """
    source_tables = _open_source_tables(args)
    warehouse_root = args.warehouse
    run_weekly(
        _get_spark_session(),
        source_tables,
        warehouse_root,
        args.operation,
        args.tier,
        args.load_time,
    )


def catch_up(args: Namespace) -> None:
    """Backfill missed weekly loads from the log and its edits, and rebuild the marts.

    The outcome for each run and sheet is written to backfill_runs.
    """
    warehouse = _open_warehouse(args)
    source_tables = _open_source_tables(args)
    log_df = source_tables["attendance_log"]
    edits_df = source_tables["log_edits"]
    backfill.backfill_loads(warehouse, log_df, edits_df, args.first_day)
    marts.rebuild_marts(warehouse)


def ingest(args: Namespace) -> None:
    """Load the latest valid CSV export for each sheet, and rebuild the marts.

    Validation errors for rejected files are written to export_faults.
    """
    warehouse = _open_warehouse(args)
    files_df = read_export_files(warehouse.spark, args.exports, args.worksheet)
    exports.ingest_exports(warehouse, files_df, args.load_time)
    marts.rebuild_marts(warehouse)


def append(args: Namespace) -> None:
    """Append logged classes that are missing from attendance, leaving existing rows unchanged."""
    warehouse = _open_warehouse(args)
    log_df = _open_source_tables(args)["attendance_log"]
    classes_df = warehouse.snapshot()["class_catalog"]
    print(
        f"Appended {loads.append_attendance(warehouse, log_df, classes_df, args.load_time)} rows"
    )


def quarantine(args: Namespace) -> None:
    """Validate each log row and split the log into the accepted_rows and quarantine tables."""
    warehouse = _open_warehouse(args)
    loads.quarantine_rows(
        warehouse, _open_source_tables(args)["attendance_log"], warehouse.snapshot()
    )


def merge(args: Namespace) -> None:
    """Merge row-level edits into the stored log so that sheets need not be resubmitted.

    The first run initializes the stored log. Out-of-order and duplicate edits are supported.
    """
    warehouse = _open_warehouse(args)
    source_tables = _open_source_tables(args)
    if "attendance_log" in source_tables:
        edits.initialize_log(warehouse, source_tables["attendance_log"])
    edits.merge_edits(warehouse, source_tables["log_edits"])
    if args.output is not None:
        edits.read_log(warehouse.snapshot()).write.parquet(args.output)


def stream(args: Namespace) -> None:
    """Stream files from a landing directory and publish each micro-batch exactly once.

    A restarted job resumes where it stopped. Without --every it processes the available files,
    shows the first rows of its result and exits.
    """
    landing_zone = Inbox(_get_spark_session(), args.inbox, args.files_per_batch)
    job = STREAM_JOBS[args.name](landing_zone, _open_source_tables(args))
    warehouse = Warehouse(_get_spark_session(), args.output)
    if args.every is None:
        job.read(job.catch_up(warehouse)).show()
    else:
        job.start(warehouse, args.every).awaitTermination()


def check(args: Namespace) -> None:
    """Check the base tables' key, foreign key and not-null constraints; fail on any violation."""
    # Safe to collect: there is only one row per declared constraint.
    violations = (
        check_constraints(_open_warehouse(args).snapshot())
        .filter("NOT passed")
        .collect()
    )
    if violations:
        lines = (
            f"{row.table_name} {row.rule}: {row.num_violations} rows fail"
            for row in violations
        )
        raise SystemExit("\n".join(sorted(lines)))


def repair(args: Namespace) -> None:
    """Fix double counting caused by duplicate skill names, and rebuild the marts."""
    warehouse = _open_warehouse(args)
    upkeep.repair_double_counts(
        warehouse, warehouse.snapshot(), get_skill_kind(args.skill_type)
    )
    marts.rebuild_marts(warehouse)


def set_aside(args: Namespace) -> None:
    """Quarantine orphaned fact rows in <fact>_set_aside, and rebuild the marts."""
    warehouse = _open_warehouse(args)
    upkeep.quarantine_orphan_rows(warehouse, warehouse.snapshot())
    marts.rebuild_marts(warehouse)


def sample(args: Namespace) -> None:
    """Replace the dev tier's tables with a random sample of the prod tier's athletes."""
    prod_snapshot = open_tier_warehouse(
        _get_spark_session(), args.warehouse, "prod"
    ).snapshot()
    dev_warehouse = open_tier_warehouse(_get_spark_session(), args.warehouse, "dev")
    upkeep.copy_sample(
        dev_warehouse,
        prod_snapshot,
        args.one_in,
        args.seed,
        whole=CATALOG_TABLES.values(),
    )
    marts.rebuild_marts(dev_warehouse)


def dashboard(args: Namespace) -> None:
    """Show one athlete's dashboard: tiles, most practiced skills, charts and load time."""
    dashboard_df = marts.read_dashboard(
        _open_warehouse(args).snapshot(), args.sheet, args.view
    )
    dashboard_df.show(truncate=False, vertical=True)


def page(args: Namespace) -> None:
    """Print every tile, month, bar and headline of one athlete's page as JSON Lines."""
    elements_df = marts.read_page(
        _open_warehouse(args).snapshot(), args.sheet, args.view
    )
    for element in elements_df.orderBy(
        "section", "sort_order", "label"
    ).toLocalIterator():
        print(json.dumps(element.asDict(), ensure_ascii=False))


def publish(args: Namespace) -> None:
    """Copy tables to the dashboard database, replacing them atomically.

    The user, password and JDBC driver class are read from MATLEDGER_DB_USER,
    MATLEDGER_DB_PASSWORD and MATLEDGER_DB_DRIVER, if set.
    """
    snapshot = _open_warehouse(args).snapshot()
    jdbc_properties = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(snapshot.spark, args.url, jdbc_properties, args.connections)
    database.replace_together({table: snapshot[table] for table in args.tables})


def register(args: Namespace) -> None:
    """Register the current tables for SQL access in the matledger_<tier> namespace."""
    register_tables(_open_warehouse(args).snapshot(), _get_namespace(args))


def restore(args: Namespace) -> None:
    """Roll the tables back to an earlier version. With -v, jobs log the versions they publish."""
    _open_warehouse(args).restore(args.version)


def superseded(args: Namespace) -> None:
    """List the folders that recent versions no longer reference, so that they can be expired."""
    for folder in _open_warehouse(args).superseded_folders(args.keep):
        print(folder)


def teardown(args: Namespace) -> None:
    """Drop the tables and their namespace without deleting the data files."""
    setup.tear_down(_open_warehouse(args), _get_namespace(args))


def query(args: Namespace) -> None:
    """Run a built-in query. The input data is never modified."""
    result_df = discover_queries()[args.name](_get_spark_session(), args.data)
    if args.output is None:
        result_df.show()
    else:
        result_df.write.parquet(args.output)


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def describe(args: Namespace) -> None:
    """Describe the purpose and output of a built-in query."""
    print(inspect.getdoc(discover_queries()[args.name]))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_source_tables(args: Namespace) -> Tables:
    return open_tables(_get_spark_session(), args.data)


def _open_warehouse(args: Namespace) -> Warehouse:
    return open_tier_warehouse(_get_spark_session(), args.warehouse, args.tier)


def _get_namespace(args: Namespace) -> str:
    return f"matledger_{args.tier}"

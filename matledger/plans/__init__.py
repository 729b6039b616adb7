"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` inputs or the root of a warehouse. Queries never
modify it; those that write tables use their own scratch warehouse.

Each subpackage defines its queries in ``queries.py``. Alongside it, ``<query>.sql`` holds an
equivalent in plain DuckDB SQL, which the tests use as the reference implementation.
"""

from datetime import UTC, datetime

# Default for queries that timestamp rows, fixed so that their results are deterministic.
DEFAULT_LOAD_TIME = datetime(2025, 1, 12, 17, tzinfo=UTC)

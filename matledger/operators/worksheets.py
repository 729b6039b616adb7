"""Parsing and validation of exported worksheets, using each file's own header.

An *export* is a row with ``export_id``, ``sheet_id``, ``exported_at`` and the CSV ``content``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.cells import blank_to_null, clean_header
from matledger.functions.csv_text import (
    csv_cells,
    split_csv_records,
    first_csv_record,
    unquote,
)
from matledger.operators.ordering import add_lead_and_ordinal
from matledger.operators.ranking import get_first_per_group
from matledger.schemas import CELL_COLUMNS
from matledger.sources.export_files import LOG_WORKSHEET
from matledger.sources.scratch import materialize

EXPORT_COLUMNS = ("export_id", "sheet_id", "exported_at")
# Sort key that orders a sheet's snapshots from oldest to newest.
SNAPSHOT_ORDER = ("exported_at", "export_id")

_RECORDS_PER_CHUNK = 2_000
_SMALL_FILE_BYTES = 1 << 19


def filter_log_exports(exports: DataFrame, worksheet: str = LOG_WORKSHEET) -> DataFrame:
    """Keep the archived exports of the log worksheet."""
    return exports.filter(F.col("worksheet") == worksheet)


def add_headers(exports: DataFrame) -> DataFrame:
    """Add each file's raw ``headers`` and their ``cleaned`` form, both in file order."""
    header_record = blank_to_null(first_csv_record(F.col("content")))
    headers = F.coalesce(F.transform(csv_cells(header_record), unquote), F.array())
    # A generator is evaluated once per file, whereas a projection is inlined into every filter.
    parsed = exports.select("*", F.explode_outer(F.array(headers)).alias("headers"))
    return parsed.withColumn("cleaned", F.transform("headers", clean_header))


def validate_headers(exports: DataFrame) -> DataFrame:
    """Add each file's ``missing``, ``repeated`` and ``ignored`` headers and an ``accepted`` flag."""
    cleaned = F.col("cleaned")
    required = F.lit(list(CELL_COLUMNS))
    duplicates = F.filter(
        cleaned, lambda name, index: F.array_position(cleaned, name) <= index
    )
    checks = {
        "missing": F.array_except(required, cleaned),
        "repeated": F.array_distinct(duplicates),
        "ignored": F.array_except(cleaned, required),
    }
    checked = add_headers(exports).withColumns(
        {name: F.sort_array(col) for name, col in checks.items()}
    )
    return checked.withColumn("accepted", F.size("missing") + F.size("repeated") == 0)


def find_header_errors(validated: DataFrame) -> DataFrame:
    """Return one row per rejected file and offending column, in the schema of log load errors."""
    error_columns = [
        F.col(name).alias(f"{name}_header") for name in ("missing", "repeated")
    ]
    unpivoted = validated.unpivot("export_id", error_columns, "reason", "columns")
    return unpivoted.select(
        "export_id",
        "reason",
        F.explode("columns").alias("value"),
        F.lit(1).cast("bigint").alias("occurrences"),
    )


def find_file_errors(parsed: DataFrame) -> DataFrame:
    """Return header errors, plus file name errors for exports that were read from a folder."""
    header_errors = find_header_errors(get_file_rows(parsed))
    if "file" not in parsed.columns:
        return header_errors
    misnamed = parsed.filter(F.col("export_id").isNull())
    return header_errors.union(
        misnamed.select("export_id", F.lit("misnamed_file"), "file", F.lit(1))
    )


def parse_worksheets(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each file into rows numbered by ``record_no``, in a single pass over its content.

    Row 0 is a file-level row that lists the ``missing`` and ``repeated`` headers. If there are
    none, the file's records follow in order with their ten cells, and empty cells become null.

    Only finding record boundaries needs the whole file in one task. Records are then repartitioned
    in chunks, so that one huge file does not skew cell parsing or any later stage. Small files
    with a known ``length`` are parsed in their input partition, without a shuffle.
    """
    is_small = (
        F.col("length") <= _SMALL_FILE_BYTES
        if "length" in exports.columns
        else F.lit(False)
    )
    chunk_id = F.floor(F.col("record_no") / _RECORDS_PER_CHUNK)
    is_record = F.col("record_no") > 0
    rows = (
        _split_raw_records(exports.filter(~is_small))
        .repartition("export_id", chunk_id)
        .union(_split_raw_records(exports.filter(is_small)))
        .withColumn("cells", F.when(is_record, csv_cells(F.col("record"))))
        .withColumns(
            {
                cell: F.get("cells", F.col("places")[i])
                for i, cell in enumerate(CELL_COLUMNS)
            }
        )
        .withColumns({cell: unquote(F.col(cell)) for cell in CELL_COLUMNS})
    )
    return rows.select(
        *EXPORT_COLUMNS,
        *keep,
        *(
            F.when(~is_record, F.col(name)).alias(name)
            for name in ("missing", "repeated")
        ),
        F.col("record_no").cast("bigint"),
        *(blank_to_null(F.col(cell)).alias(cell) for cell in CELL_COLUMNS),
    )


def get_file_rows(parsed: DataFrame) -> DataFrame:
    """Return the file-level row of each validly named file from :func:`parse_worksheets`."""
    return parsed.filter((F.col("record_no") == 0) & F.col("export_id").isNotNull())


def get_record_rows(parsed: DataFrame) -> DataFrame:
    """Return the data records from :func:`parse_worksheets`."""
    return parsed.filter(F.col("record_no") > 0).select(
        "export_id", "record_no", "sheet_id", *CELL_COLUMNS
    )


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the latest snapshot of each sheet."""
    return get_first_per_group(exports, ["sheet_id"], *map(F.desc, SNAPSHOT_ORDER))


def drop_superseded_exports(
    exports: DataFrame, current_snapshots: DataFrame
) -> DataFrame:
    """Drop the exports that are no newer than their sheet's entry in ``current_snapshots``."""
    sort_key = F.struct(*SNAPSHOT_ORDER)
    joined = exports.join(
        current_snapshots.select("sheet_id", sort_key.alias("shown")),
        "sheet_id",
        "left",
    )
    return joined.filter(F.col("shown").isNull() | (sort_key > F.col("shown"))).select(
        exports.columns
    )


def count_snapshot_changes(exports: DataFrame) -> DataFrame:
    """Count the records each accepted file kept, added and removed since the previous snapshot.

    Every record is counted as new under its own export and as old under the sheet's next one, so a
    single aggregation diffs all snapshots without a self-join on records.
    """
    files = validate_headers(exports).filter("accepted").select(*EXPORT_COLUMNS)
    with_next_export = add_lead_and_ordinal(
        materialize(files, "files"), "sheet_id", SNAPSHOT_ORDER, "export_id"
    )
    successors = materialize(
        with_next_export.select("export_id", "next_export_id"), "successors"
    )
    is_record = F.col("record_no") > 0
    is_old = F.col("side") == 1
    counts = (
        parse_worksheets(exports.join(successors, "export_id"), keep=["next_export_id"])
        .select(
            "*",
            F.posexplode(F.array("export_id", "next_export_id")).alias(
                "side", "compared"
            ),
        )
        .filter(F.col("compared").isNotNull())
        .groupBy("compared", "sheet_id", *CELL_COLUMNS)
        .agg(
            F.count_if(is_record & ~is_old).alias("new"),
            F.count_if(is_record & is_old).alias("old"),
            F.max(F.when(is_old, F.col("export_id"))).alias("previous"),
        )
    )
    num_unchanged = F.least("new", "old")
    return counts.groupBy(F.col("compared").alias("export_id"), "sheet_id").agg(
        F.max("previous").alias("previous_export_id"),
        F.sum(num_unchanged).alias("num_kept"),
        F.sum(F.col("new") - num_unchanged).alias("num_added"),
        F.sum(F.col("old") - num_unchanged).alias("num_removed"),
    )


def _split_raw_records(exports: DataFrame) -> DataFrame:
    """Split each file into raw ``record`` strings, with the ten cells' indexes in ``places``."""
    cell_indexes = F.transform(
        F.lit(list(CELL_COLUMNS)), lambda cell: F.array_position("cleaned", cell) - 1
    )
    records = F.when(F.col("accepted"), split_csv_records(F.col("content"))).otherwise(
        F.lit([""])
    )
    validated = validate_headers(exports).withColumn(
        "places", cell_indexes.cast("array<int>")
    )
    return validated.select("*", F.posexplode(records).alias("record_no", "record"))

"""Column expressions for parsing and normalizing raw worksheet cells and headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"

# Accepted date formats besides yyyy-MM-dd. Maps a regex that matches the whole cell to a
# replacement that reorders its capture groups as year-month-day.
DATE_FORMAT_REWRITES = {r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z": "$3-$1-$2"}


def blank_to_null(cell: Column) -> Column:
    """Convert empty strings to null. Whitespace-only cells are left unchanged."""
    return F.when(cell != "", cell)


def parse_log_date(
    cell: Column, format_rewrites: Mapping[str, str] = DATE_FORMAT_REWRITES
) -> Column:
    """Parse a date, returning null unless the whole cell is a valid date in an accepted format.

    A plain cast would also accept padded values, timestamps and months without a day.
    """
    date_str = F.when(cell.rlike(_ISO_DATE_PATTERN), cell)
    for pattern, replacement in format_rewrites.items():
        date_str = date_str.when(
            cell.rlike(pattern), F.regexp_replace(cell, pattern, replacement)
        )
    is_year_zero = cell.contains("0000")
    return F.when(~is_year_zero, date_str).try_cast("date")


def clean_header(header: Column) -> Column:
    """Normalize a header to lowercase letters, digits and underscores: ``Move #1`` -> ``move1``."""
    return F.regexp_replace(F.lower(header), r"[^\p{L}\p{N}_]+", "")

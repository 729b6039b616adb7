"""Column expressions for splitting CSV text into records and cells.

Spark's CSV source applies one header to every file and rewrites line endings inside quoted cells.
Each worksheet has its own header and notes must be preserved verbatim, so these expressions are
used instead. All quantifiers are possessive, so matching runs in linear time and cannot overflow
the stack on long cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
# Skip an optional byte order mark and any empty lines, then capture one record.
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an ordered array of records, dropping line endings and empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def first_csv_record(text: Column) -> Column:
    """Return the first record of the CSV text, or ``""`` if there is none."""
    return F.regexp_extract(text, _RECORD_PATTERN, 1)


def csv_cells(record: Column) -> Column:
    """Split a record into an ordered array of cells without unquoting them."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",({_QUOTED_PATTERN}[^,]*+)"), 1
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)

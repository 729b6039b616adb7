"""Date formatting and arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def year_label(day: Column | str) -> Column:
    """Return the calendar year as a string."""
    return F.year(day).cast("string")


def month_label(day: Column | str) -> Column:
    """Format a date as a month label such as ``2023-01``."""
    return F.date_format(day, "yyyy-MM")


def split_month_label(label: Column) -> tuple[Column, Column]:
    """Split a label such as ``2023-01`` into year and two-digit month strings."""
    return F.left(label, F.length(label) - 3), F.right(label, F.lit(2))


def month_index(day: Column | str) -> Column:
    """Return a sequential integer index for the date's month.

    Grouping by this index is much cheaper than formatting a label for every row.
    """
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_label(timestamp: Column | str) -> Column:
    """An instant as ``2024-01-07 12:00:00 UTC``, without the fraction of a second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(utc_ntz.cast("string"), F.lit(" UTC"))


def periods_for_date(day: Column | str) -> Column:
    """Return an array of the month, year and overall aggregation periods for a date."""
    return _build_period_array(month=month_label(day), year=year_label(day))


def periods_for_year(year: Column) -> Column:
    """Return an array of the year and overall aggregation periods."""
    return _build_period_array(year=year.cast("string"))


def _build_period_array(**labels: Column) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(category).alias("aggregation_category"),
                label.alias("aggregation_value"),
            )
            for category, label in {**labels, "overall": F.lit("overall")}.items()
        )
    )

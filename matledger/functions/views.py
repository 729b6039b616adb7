"""Dashboard views and display formatting. A view is ``Overall`` or a year such as ``2023``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERALL = "Overall"


def resolve_view(view: Column) -> Column:
    """Map a requested view to a struct that identifies its aggregation period in the marts.

    An integer is treated as a year. Any other value is looked up in the overall category, so
    ``OVERALL`` matches and a month such as ``2023-01`` matches nothing.
    """
    category = F.when(view.try_cast("int").isNotNull(), "year").otherwise("overall")
    return F.struct(
        category.alias("aggregation_category"), F.lower(view).alias("aggregation_value")
    )


def view_label(aggregation_value: Column) -> Column:
    """Return the view label for a yearly or overall mart row."""
    return F.when(aggregation_value == "overall", OVERALL).otherwise(aggregation_value)


def views_for_year(year: Column) -> Column:
    """Return an array of the two views that include a year's data: overall and that year."""
    return F.array(F.lit(OVERALL), year.cast("string"))


def format_months(num_months: Column) -> Column:
    """Format a count as ``<n> months``. The dashboard uses the plural even for one month."""
    return F.concat(num_months.cast("string"), F.lit(" months"))


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to fractional hours without rounding."""
    return minutes / 60


def headline(skills: Column, skill_type: Column, view: Column) -> Column:
    """Build a headline such as ``['A', 'B'] were the most practiced moves in 2023``."""
    is_plural = F.size(skills) > 1
    return F.format_string(
        "['%s'] %s the most practiced %s%s %s",
        F.array_join(skills, "', '"),
        F.when(is_plural, "were").otherwise("was"),
        skill_type,
        F.when(is_plural, "s").otherwise(""),
        F.when(view == OVERALL, "overall").otherwise(F.concat(F.lit("in "), view)),
    )

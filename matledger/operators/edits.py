"""Process row-level edits to the log, which may arrive out of order or be duplicated.

A *version* is either the original row or one of its edits. Versions are ordered by ``edited_at``
and then ``edit_id``. Both are null for the original row, so it sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.ordering import add_lead_and_ordinal
from matledger.operators.ranking import get_first_per_group
from matledger.operators.stacking import union_by_name
from matledger.schemas import CELL_COLUMNS

VERSION_ORDER = ("edited_at", "edit_id")


def log_to_versions(log: DataFrame) -> DataFrame:
    """Convert log rows to their initial versions."""
    return log.select(
        "row_no",
        "sheet_id",
        *CELL_COLUMNS,
        F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("bigint").alias("edit_id"),
        F.lit(False).alias("is_delete"),
    )


def edits_to_versions(edits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert edits to versions. Any operation other than ``delete`` is a full-row upsert."""
    is_delete = (F.col("op") == "delete").alias("is_delete")
    return edits.select(
        "row_no", "sheet_id", *CELL_COLUMNS, *VERSION_ORDER, is_delete, *keep
    )


def get_superseding_versions(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest of each row's ``versions`` if it is newer than the ``current`` version.

    The superseded version is added as the ``replaced`` struct, which is null for new rows.
    """
    latest = get_first_per_group(versions, ["row_no"], *map(F.desc, VERSION_ORDER))
    replaced = current.select("row_no", F.struct("*").alias("replaced"))
    joined = latest.join(replaced, "row_no", "left")
    replaced_order = F.struct(*(f"replaced.{column}" for column in VERSION_ORDER))
    return joined.filter(F.struct(*VERSION_ORDER) > replaced_order)


def build_row_history(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the edited rows, with a validity interval per version.

    A delete closes the previous version and does not produce a row of its own.
    """
    originals = log_to_versions(log).join(
        edits.select("row_no").distinct(), "row_no", "semi"
    )
    versions = union_by_name([originals, edits_to_versions(edits).distinct()])
    is_upsert = ~F.col("is_delete")
    sequenced = add_lead_and_ordinal(
        versions, "row_no", VERSION_ORDER, "edited_at", counted=is_upsert
    )
    return sequenced.filter(is_upsert).select(
        "row_no",
        F.col("ordinal").cast("int").alias("version"),
        "edit_id",
        "sheet_id",
        *CELL_COLUMNS,
        F.col("edited_at").alias("valid_from"),
        F.col("next_edited_at").alias("valid_to"),
        F.col("next_edited_at").isNull().alias("is_current"),
    )
